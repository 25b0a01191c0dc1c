"""Message topics: subscription, decoding of values and parsing of CSV readings.

Records have the stream reader's schema: ``partition, offset, topic, key, value,
timestamp, timestamp_type``. Reading from a broker needs the Kafka connector on
the classpath; the decoding and parsing functions work on any DataFrame of that
shape, such as recorded records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.text import decode_utf8, parse_exact_csv_fields, with_parsed, with_reading


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               stream: bool = True, group: str | None = None) -> DataFrame:
    """Subscribe to ``topic``. A stream resumes from its checkpointed offsets; with none
    stored it starts at ``starting`` (``latest`` by default, or ``earliest``)."""
    reader = spark.readStream if stream else spark.read
    r = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", starting))
    if group:
        r = r.option("kafka.group.id", group)
    df = r.load()
    return df.withColumnRenamed("timestampType", "timestamp_type")


def topic_lines(records: DataFrame) -> DataFrame:
    """One text line per record: ``partition, offset, line`` (invalid UTF-8 becomes U+FFFD)."""
    return records.select("partition", "offset", decode_utf8("value").alias("line"))


def parse_topic_readings(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(readings, quarantine)`` from CSV message values.

    Readings: ``partition, offset, id, timestamp, temperature, event_ts`` (the
    record time). Quarantine: ``partition, offset, value`` of undecodable records.
    """
    parsed = with_reading(records, "_r", decode_utf8("value"))
    readings = parsed.filter(F.col("_r").isNotNull()).select(
        "partition", "offset", F.col("_r.id").alias("id"), F.col("_r.timestamp").alias("timestamp"),
        F.col("_r.temperature").alias("temperature"), F.col("timestamp").alias("event_ts"))
    quarantine = parsed.filter(F.col("_r").isNull()).select("partition", "offset", "value")
    return readings, quarantine


def topic_csv_table(records: DataFrame) -> DataFrame:
    """Records read as a typed CSV table ``(id, timestamp, temperature)``: exactly three
    fields, an integer and a decimal number; other records are skipped."""
    parsed = with_parsed(records, "_r", parse_exact_csv_fields(decode_utf8("value"), None, False))
    return parsed.filter(F.col("_r").isNotNull()).select(
        "partition", "offset", F.col("_r.id").alias("id"), F.col("_r.timestamp").alias("timestamp"),
        F.col("_r.temperature").alias("temperature"))
