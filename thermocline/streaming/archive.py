"""Archive a topic as text files, one folder per hour, and mark the hours that are over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.text import format_reading
from thermocline.sinks.files import hour_bucket
from thermocline.sources.topic import parse_topic_readings
from thermocline.streaming import carried, core


def run_hourly_archive(records: DataFrame, out: str, checkpoint: str) -> None:
    """Append every valid reading as a text line to ``out/lines/bucket=<hour>``, the hour of its record time in UTC.

    Below its hour's folder each micro-batch has a folder of its own, which it replaces when it is
    repeated. The lines' positions in the topic lie beside them in ``out/positions``. An hour is
    complete once a record of a later hour has arrived; ``out/complete`` then names it, once.
    Ids with line breaks are left out, as a reader would take them for two lines.
    """
    valid, _ = parse_topic_readings(records)
    lines = valid.filter(~F.col("id").rlike("[\r\n]")).select("partition", "offset", hour_bucket("event_ts").alias("bucket"), format_reading().alias("line"))

    def step(df: DataFrame, before: carried.Tables, keep) -> tuple[carried.Tables, carried.Tables]:
        rows = keep(df)
        hours = rows.select("bucket").distinct().unionByName(before["open"]).distinct()
        newest = hours.agg(F.max("bucket")).first()[0]
        return ({"open": hours.filter(F.col("bucket") == F.lit(newest))},
                {"positions": rows, "complete": hours.filter(F.col("bucket") < F.lit(newest))})

    def text(df: DataFrame, epoch: int) -> None:
        """One folder per hour and batch; only the folders of this batch are replaced."""
        (df.select("bucket", F.lit(epoch).alias("epoch"), "line").hint("rebalance", "bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "epoch").text(f"{out}/lines"))

    carried.run(lines, out, checkpoint, {"open": "bucket string"}, step, first=text)


def complete_hours(spark: SparkSession, out: str) -> DataFrame:
    """The hours whose folders get no more lines."""
    return core.read_epochs(spark, f"{out}/complete").select("bucket")


def archived_lines(spark: SparkSession, out: str) -> DataFrame:
    """The text lines of complete hours: ``bucket`` and ``line``."""
    lines = spark.read.schema("line string, bucket string, epoch int").option("basePath", f"{out}/lines").text(f"{out}/lines")
    return lines.join(complete_hours(spark, out), "bucket").select("bucket", "line")


def archived_positions(spark: SparkSession, out: str) -> DataFrame:
    """The same lines with their ``partition`` and ``offset`` in the topic."""
    positions = core.read_epochs(spark, f"{out}/positions")
    return positions.join(complete_hours(spark, out), "bucket").select("partition", "offset", "bucket", "line")
