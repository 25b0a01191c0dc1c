"""Keyed aggregates: counts, means, top-k, approximate distinct counts and quantiles.

All of them aggregate partially before the shuffle, so a hot key costs one partial
row per input partition, not one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocline.schema import LOWEST_DOUBLE


def count_per_key(df: DataFrame, key: str = "id", out: str = "cnt") -> DataFrame:
    """Rows per non-null key."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def mean_per_key(df: DataFrame, key: str = "id", value: str = "temperature", out: str = "avg_temp") -> DataFrame:
    """Mean of the non-null values per non-null key (null when all are null)."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias(out))


def top2_per_key(df: DataFrame, key: str = "id", value: str = "temperature",
                 pad: float | None = LOWEST_DOUBLE, value_out: str = "temp") -> DataFrame:
    """The two highest values per key as rows ``(key, value_out, rank)``; ranks 1 and 2.

    Equal values count separately, so a maximum seen twice fills both ranks. With
    ``pad`` a key with one value gets ``pad`` at rank 2 (the lowest double by
    default); with ``pad=None`` it gets one row. The rank filter becomes a
    ``WindowGroupLimit`` that also runs before the shuffle, so at most two rows per
    key and input partition are exchanged.
    """
    v = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    top = v.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 2)
    if pad is None:
        return top.select(key, F.col(value).alias(value_out), F.col("rank").cast("int"))
    pairs = top.groupBy(key).agg(
        F.max(value).alias("_r1"),
        F.coalesce(F.max(F.when(F.col("rank") == 2, F.col(value))), F.lit(float(pad))).alias("_r2"))
    return pairs.select(key, F.inline(F.array(
        F.struct(F.col("_r1").alias(value_out), F.lit(1).alias("rank")),
        F.struct(F.col("_r2").alias(value_out), F.lit(2).alias("rank")))))


def approx_distinct(df: DataFrame, col: str, log2_buckets: int = 15, out: str = "distinct") -> DataFrame:
    """HyperLogLog estimate of the number of distinct values, within about half a percent.

    The sketches of all partitions are merged; more buckets make the estimate closer.
    """
    sketch = F.hll_sketch_agg(F.col(col), F.lit(log2_buckets))
    return df.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(out))


def approx_median_per_key(df: DataFrame, key: str = "id", value: str = "temperature",
                          accuracy: int = 10000, out: str = "median_temperature") -> DataFrame:
    """Per key: exact count and a median whose rank error is at most ``n / accuracy``.

    ``percentile_approx`` keeps a mergeable quantile summary, so partial summaries
    of a hot key are merged after the shuffle instead of sorting all its values.
    """
    v = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    return v.groupBy(key).agg(F.count(F.lit(1)).alias("readings"),
                              F.percentile_approx(value, 0.5, accuracy).alias(out))
