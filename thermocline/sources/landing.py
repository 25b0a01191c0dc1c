"""Landed CSV reading files: typed parse with a quarantine, and a SQL-declared table.

A landed line is ``id,timestamp,temperature``. The line rule is applied by one
native expression (:func:`thermocline.functions.text.parse_reading_fields`), so a
line lands in exactly one of the two outputs whatever the grouping of files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.text import parse_exact_csv_fields, with_reading



def read_landing_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files of a folder, with the file's path."""
    return (spark.read.format("text").load(path)
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name")))


def stream_landing_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same as a stream: new files of the folder are picked up as they land."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("value").alias("line"),
                                    F.col("_metadata.file_path").alias("file_name"))


def parse_landing(lines: DataFrame, keep: tuple[str, ...] = ("line_no", "file_name", "arrived_at"),
                  line: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(readings, quarantine)`` from landed lines.

    Readings: ``keep`` columns plus ``id, timestamp, temperature`` of every valid
    line (resent copies stay separate rows). Quarantine: every other line with its
    ``keep`` columns and text unchanged.
    """
    parsed = with_reading(lines, "_r", line)
    readings = parsed.filter(F.col("_r").isNotNull()).select(
        *[c for c in keep if c in lines.columns],
        F.col("_r.id").alias("id"), F.col("_r.timestamp").alias("timestamp"),
        F.col("_r.temperature").alias("temperature"))
    quarantine = parsed.filter(F.col("_r").isNull()).select(
        *[c for c in keep if c in lines.columns], F.col(line))
    return readings, quarantine


def declare_csv_table(spark: SparkSession, lines: DataFrame, name: str, path: str, max_id_length: int = 20) -> DataFrame:
    """Declare a typed CSV table over landed lines in SQL DDL, with a processing-time column.

    Lines that split on ``,`` into exactly three fields with an id of 1 to ``max_id_length``
    characters, an integer and a decimal number (blanks around numbers allowed) are inserted into a
    new catalog table in ``path``, which enforces the id's length. The view ``name`` replaces
    any earlier one and adds ``pt``, the query's wall-clock time. Rejected lines are the view
    ``<name>_rejected``.
    """
    source, table = f"{name}_lines", f"{name}_{uuid.uuid4().hex}"
    lines.withColumn("_f", parse_exact_csv_fields("line", max_id_length)).createOrReplaceTempView(source)
    spark.sql(f"""
        CREATE TABLE {table} (line_no BIGINT, id VARCHAR({max_id_length}) NOT NULL, ts BIGINT, temperature DOUBLE)
        USING csv OPTIONS (ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', escape '"')
        LOCATION '{path}'""")
    spark.sql(f"""
        INSERT INTO {table} SELECT line_no, _f.id, _f.timestamp, _f.temperature FROM {source} WHERE _f IS NOT NULL""")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT *, current_timestamp() AS pt FROM {table}")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name}_rejected AS
        SELECT line_no, file_name, line FROM {source} WHERE _f IS NULL""")
    return spark.table(name)
