"""File sinks: text lines in time-bucket folders and declared headerless CSV tables.

Spark's file commit protocol writes each task's file under a temporary path and
moves it into place only when the job commits, so readers never see a partial
file as complete; a failed or retried task leaves no visible output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hour_bucket(col: Column | str, pattern: str = "yyyy-MM-dd--HH") -> Column:
    """The time-bucket folder name of a timestamp, in the session time zone (UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, pattern)


def write_text_buckets(df: DataFrame, path: str, bucket: str = "bucket", line: str = "line") -> None:
    """Write ``line`` as UTF-8 text, one folder ``bucket=<value>`` per bucket.

    Rows are rebalanced by bucket first, so each task writes few, large files;
    adaptive execution splits a bucket that holds far more rows than the others.
    """
    (df.select(bucket, line).hint("rebalance", bucket)
     .write.mode("errorifexists").partitionBy(bucket).text(path))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the declared columns; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the declared table: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv_table(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Insert rows into a headerless CSV table declared with ``schema`` (nulls as empty fields)."""
    conform(df, schema).write.mode("append").option("header", "false").csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless CSV table with its declared schema (no inference)."""
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)
