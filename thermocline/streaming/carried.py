"""Streams whose micro-batches hand tables on to the next one.

Some jobs need more from the past than Spark's own streaming operators keep: the last ten rows of a
key, rows that wait for earlier ones, totals to continue from. Here every micro-batch is an ordinary
job over its rows and the tables that the batch before it left in the checkpoint folder, so all
batch operators can be used, and a busy key is spread over tasks as they do it. A batch writes what
it hands on and what it puts out below its own number. Repeating it after a failure starts from the
same tables and replaces the same folders, so nothing is lost, doubled or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.streaming import core

Tables = dict[str, DataFrame]
#: ``step(rows, before, keep)`` returns the tables to hand on and the tables to put out. ``keep`` caches
#: a table that several results use, until the batch is done.
Step = Callable[[DataFrame, Tables, Callable[[DataFrame], DataFrame]], tuple[Tables, Tables]]


def run(rows: DataFrame, out: str, checkpoint: str, handed_on: dict[str, str], step: Step,
        broker: tuple[str, str] | None = None, before_commit: Callable[[int], None] | None = None,
        first: Callable[[DataFrame, int], None] | None = None) -> None:
    """Apply ``step`` to every micro-batch that is available, then stop.

    ``handed_on`` gives the schema of each table that a batch passes to the next one. Outputs lie in
    ``out/<name>/epoch=<number>``; rows of an output called ``messages`` (with a column ``value``) are
    also sent to the topic of ``broker`` (servers, topic). Repeated batches may send messages again;
    the written table has each once. ``first(rows, number)`` writes anything else, repeatably, before
    the outputs.
    """
    spark = rows.sparkSession

    def batch(df: DataFrame, epoch: int) -> None:
        kept: list[DataFrame] = []

        def keep(table: DataFrame) -> DataFrame:
            kept.append(table.persist())
            return kept[-1]

        before = {name: _table(spark, checkpoint, name, schema, epoch - 1) for name, schema in handed_on.items()}
        try:
            if first is not None:
                first(df, epoch)
            after, outputs = step(df, before, keep)
            for name, table in outputs.items():
                table.write.mode("overwrite").parquet(f"{out}/{name}/epoch={epoch}")
            for name, table in after.items():
                table.write.mode("overwrite").parquet(f"{checkpoint}/carried/{name}/epoch={epoch}")
        finally:
            for table in kept:
                table.unpersist()
        if broker and "messages" in outputs:
            core.publish(spark, f"{out}/messages/epoch={epoch}", broker)
        if before_commit is not None:
            before_commit(epoch)

    core.run_available(rows.writeStream.foreachBatch(batch), checkpoint)


def _table(spark: SparkSession, checkpoint: str, name: str, schema: str, epoch: int) -> DataFrame:
    if epoch < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{checkpoint}/carried/{name}/epoch={epoch}")


def last_epoch(spark: SparkSession, checkpoint: str) -> int:
    """The number of the last finished micro-batch of a stopped stream, -1 if there is none."""
    done = spark.read.text(f"{checkpoint}/commits").agg(F.max(F.col("_metadata.file_name").cast("int"))).first()[0]
    return -1 if done is None else done


def handed_on(spark: SparkSession, checkpoint: str, name: str, schema: str) -> DataFrame:
    """A table as the last micro-batch left it."""
    return _table(spark, checkpoint, name, schema, last_epoch(spark, checkpoint))
