"""Building blocks for Structured Streaming jobs: sources, exactly-once sinks, running a query.

Every stream keeps its progress (source offsets, operator state) in a checkpoint
folder, so a stopped or failed query resumes where it left off. Sinks are
idempotent per micro-batch: a batch that is replayed after a failure overwrites
the folder of its own epoch instead of adding rows twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from thermocline.sinks import topic

#: Keyed state of large streams does not fit in the JVM heap; RocksDB keeps it on
#: local disk and snapshots it into the checkpoint.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Select the RocksDB state store (needed by the stateful processors)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def read_folder(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files landing in ``folder`` (explicit schema; oldest files first)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, however long it takes, then stop; raise if the query failed."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")


def epoch_writer(path: str, before_commit: Callable[[int], None] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/epoch=<id>`` (overwrite).

    A replayed epoch replaces its own folder, so the sink is exactly-once.
    ``before_commit(epoch)`` runs after the write (a hook for tests that simulate a
    failure between writing and committing).
    """
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
        if before_commit is not None:
            before_commit(epoch)
    return write


def publish(spark: SparkSession, path: str, broker: tuple[str, str]) -> None:
    """Send the messages of a written table to a topic (servers, topic)."""
    topic.publish(spark.read.parquet(path), *broker)


def read_epochs(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`epoch_writer`, with their ``epoch``; a ``schema`` allows reading while the stream runs."""
    reader = spark.read.schema(f"{schema}, epoch int") if schema else spark.read
    return reader.option("basePath", path).parquet(f"{path}/epoch=*")


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The final table of an update-mode output: each key's row from its latest epoch."""
    rows = read_epochs(spark, path)
    values = [c for c in rows.columns if c not in (*keys, "epoch")]
    last = F.max_by(F.struct(*values), F.col("epoch"))
    return rows.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
