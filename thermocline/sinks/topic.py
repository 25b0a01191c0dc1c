"""Publishing messages to a topic.

The message DataFrame has ``value`` (string) and optionally ``key``. Writing to a
broker needs the Kafka connector on the classpath. Publishing is at-least-once:
a retried task can repeat messages, so consumers must tolerate duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def messages(df: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """The ``(key, value)`` payload; a null key when ``key`` is None."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.col(value).cast("string").alias("value"))


def publish(df: DataFrame, servers: str, topic: str, value: str = "value", key: str | None = None) -> None:
    """Write the messages of a batch DataFrame to ``topic``."""
    (messages(df, value, key).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_stream(df: DataFrame, servers: str, topic: str, checkpoint: str, value: str = "value",
                   key: str | None = None):
    """Start a streaming query that writes the messages of ``df`` to ``topic``."""
    return (messages(df, value, key).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
