"""Connected components of a table of links, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.llm.storage import materialise


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node points its larger neighbours at its
    smallest one, then its smaller neighbours. Each step is an aggregate and an equi-join over the
    links, and the links end as stars around the smallest node after few rounds, also for long
    chains. Links to oneself and repeated links are allowed; an empty table gives an empty result.
    """
    state = materialise(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a <> b").distinct(), "components")
    before = None
    while True:
        both = state.union(state.select("b", "a"))
        large = both.join(_lowest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
        large = large.filter("a <> b").distinct()
        small = large.join(_lowest(large), "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", "low")).filter("a <> b").distinct()
        state = materialise(small, "components")
        now = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(state.select("b", "b").distinct())
