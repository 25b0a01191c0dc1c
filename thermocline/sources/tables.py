"""Readers for the standard tables of a data folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers pass an
explicit schema where one is declared, so nothing is inferred, and return lazy
DataFrames: Catalyst prunes the columns a job uses and pushes its filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocline import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any table of the folder by name."""
    return spark.read.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings: seq, id, timestamp (epoch s), temperature, arrived_at."""
    return spark.read.schema(S.READING_SCHEMA).parquet(table_path(data_dir, "readings"))


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed CSV lines: line_no, file_name, arrived_at, line."""
    return spark.read.schema(S.LINE_SCHEMA).parquet(table_path(data_dir, "reading_lines"))


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded records of the topic ``sensor`` in the stream reader's schema."""
    return spark.read.schema(S.TOPIC_SCHEMA).parquet(table_path(data_dir, "sensor_messages"))


def sensor_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded records as a stream, which delivers each file of the table once per checkpoint."""
    # Braces make the path a pattern: a stream takes a single file only that way.
    return spark.readStream.schema(S.TOPIC_SCHEMA).parquet(table_path(data_dir, "{sensor_messages}"))


def word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of text files: line_no, file_name, line."""
    return spark.read.schema(S.WORD_LINE_SCHEMA).parquet(table_path(data_dir, "word_lines"))


def sensor_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed upsert target's current rows: id, temperature."""
    return spark.read.schema(S.SENSOR_TEMP_SCHEMA).parquet(table_path(data_dir, "sensor_temp"))
