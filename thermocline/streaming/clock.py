"""Windows of processing time that end by the clock, also when nothing more arrives.

A stream only notices that time has passed when a row tells it. So the rows are joined by the ticks
of a clock, which move the watermark and nothing else. A live clock is :func:`ticks`; recorded
input brings recorded ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermocline.functions.text import csv_field, double_text
from thermocline.sources.topic import parse_topic_readings
from thermocline.streaming import core


MINIMA = "id string, window_start timestamp, window_end timestamp, timestamp long, temperature double"


def ticks(spark: SparkSession) -> DataFrame:
    """A clock that ticks once a second: a stream with the time as ``timestamp``."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select("timestamp")


def clock_minima(records: DataFrame, clock: DataFrame, size: str = "15 seconds", grace: str = "0 seconds") -> DataFrame:
    """Each sensor's minimum temperature per window of record time, given out as soon as the window ends.

    ``clock`` is a stream of ticks (``timestamp``). Both streams together decide what time it is, so
    ``grace`` must cover how much later than a tick a record of the same time can be read. Ticks form
    groups without an id, which :func:`_publish` leaves out; a filter here would be moved before
    the watermark and take the ticks away from it.
    """
    valid, _ = parse_topic_readings(records)
    rows = valid.select("id", "timestamp", "temperature", F.struct("event_ts", "partition", "offset").alias("arrival"), F.col("event_ts").alias("at"))
    seen = rows.unionByName(clock.select(F.col("timestamp").alias("at")), allowMissingColumns=True).withWatermark("at", grace)
    minima = seen.groupBy("id", F.window("at", size).alias("w")).agg(
        F.max_by("timestamp", "arrival").alias("timestamp"), F.min("temperature").alias("temperature"))
    return minima.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "timestamp", "temperature")


def _publish(out: str, broker: tuple[str, str] | None):
    """Write a batch's results with their messages, and send these to ``broker`` (servers, topic)."""
    def write(batch: DataFrame, epoch: int) -> None:
        end = F.unix_seconds("window_end").cast("string")
        value = F.concat_ws(",", csv_field("id"), end, F.col("timestamp").cast("string"), double_text("temperature"))
        path = f"{out}/messages/epoch={epoch}"
        batch.filter("id is not null").withColumn("value", value).write.mode("overwrite").parquet(path)
        if broker:
            core.publish(batch.sparkSession, path, broker)
    return write


def run_clock_minima(records: DataFrame, clock: DataFrame, out: str, checkpoint: str, size: str = "15 seconds",
                     grace: str = "0 seconds", broker: tuple[str, str] | None = None) -> None:
    """:func:`clock_minima` of what has been recorded; open windows stay in the checkpoint. Invalid records go to ``out/quarantine``."""
    _, rejected = parse_topic_readings(records)
    core.run_available(rejected.writeStream.format("parquet").option("path", f"{out}/quarantine"), f"{checkpoint}/quarantine")
    w = clock_minima(records, clock, size, grace).writeStream.outputMode("append").foreachBatch(_publish(out, broker))
    core.run_available(w, f"{checkpoint}/windows")


def start_clock_minima(records: DataFrame, clock: DataFrame, out: str, checkpoint: str, size: str = "15 seconds",
                       grace: str = "5 seconds", every: str = "1 second", broker: tuple[str, str] | None = None) -> StreamingQuery:
    """The same as a query that runs until it is stopped, with a live clock."""
    w = clock_minima(records, clock, size, grace).writeStream.outputMode("append").foreachBatch(_publish(out, broker))
    return w.option("checkpointLocation", f"{checkpoint}/windows").trigger(processingTime=every).start()


def clock_minima_result(spark: SparkSession, out: str) -> DataFrame:
    return core.read_epochs(spark, f"{out}/messages", MINIMA).drop("epoch")
