"""Intermediate tables in the cluster's shared folder, and the removal of rows found in them."""

from __future__ import annotations

from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.session import run_dir

_open: ContextVar[WrittenTables | None] = ContextVar("open", default=None)


class WrittenTables:
    """Knows the tables that :func:`materialise` writes while it is open, and deletes those no longer needed."""

    def __init__(self) -> None:
        self._folders: list[str] = []

    def __enter__(self) -> WrittenTables:
        self._outer = _open.set(self)
        return self

    def __exit__(self, *error: object) -> None:
        _open.reset(self._outer)

    def add(self, folder: str) -> None:
        self._folders.append(folder)

    def keep_last(self, spark: SparkSession) -> None:
        """Delete all tables but the one written last."""
        *old, last = self._folders
        for folder in old:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        self._folders = [last]


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage and fixes generated numbers: later readers see the same rows even if the
    executors that computed them are lost.
    """
    path = run_dir(df.sparkSession, job)
    if written := _open.get():
        written.add(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_first(docs: DataFrame, members: DataFrame, group: list[str], row_id: Column, row_key: Column) -> DataFrame:
    """``docs`` with one row of each group; all columns stay.

    ``members`` has a row for each row of ``docs``: ``_id`` and ``_key``, which are ``row_id`` and
    ``row_key`` there, and the columns of its ``group``. The smallest id stays, null last, then the
    smallest key. Only rows that repeat both id and key have to be compared themselves.
    """
    order = F.struct(F.col("_id").isNull().alias("none"), "_id", "_key")
    rows = members.groupBy(*group, "_id", "_key").agg(F.count(F.lit(1)).alias("_n"))
    first = rows.groupBy(*group).agg(F.min(order).alias("_first"))
    marked = materialise(rows.join(first, group).select("_id", "_key", "_n", (order == F.col("_first")).alias("_stays")), "copies")
    same = row_id.eqNullSafe(F.col("_id")) & (row_key == F.col("_key"))
    kept = docs.join(marked.filter("not _stays").select("_id", "_key"), same, "left_anti")
    repeated = marked.filter("_stays and _n > 1").select("_id", "_key")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, same).dropDuplicates(["_id", "_key"]).drop("_id", "_key")
    return kept.join(repeated, same, "left_anti").unionByName(once)
