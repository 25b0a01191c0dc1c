"""Mix documents of several sources to target amounts, on a schedule that changes during training.

Every source has a weight that may change over training time. Its mean weight decides how many words
the mix takes from the source; the integral of its weight up to a moment decides how many of them
have been used by then. Turned round, that gives each document the moment at which it is due, and
the documents sorted by these moments are the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.llm.storage import materialise

WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which every source's shuffled documents are cut, so that running totals of a source
#: that holds most of the data are computed by many tasks.
PARTS = 4096


def _mean(schedule: Column) -> Column:
    """The mean of a weight that moves in straight lines between evenly spaced values."""
    inner = F.aggregate(schedule, F.lit(0.0), lambda total, w: total + w)
    ends = F.element_at(schedule, 1) + F.element_at(schedule, -1)
    return F.when(F.size(schedule) > 1, (inner - ends / 2) / (F.size(schedule) - 1)).otherwise(F.element_at(schedule, 1))


def due_at(share: Column, schedule: Column) -> Column:
    """The time from 0 to 1 at which ``share`` of the schedule's whole integral is reached."""
    steps = F.greatest(F.size(schedule) - 1, F.lit(1))

    def step(state: Column, i: Column) -> Column:
        a, b = F.get(schedule, i), F.coalesce(F.get(schedule, i + 1), F.get(schedule, i))
        left, area = state["left"], (a + b) / 2
        # Within a step the weight is a + (b - a) x; its integral up to x equals what is left.
        root = F.sqrt(F.greatest(a * a + 2 * (b - a) * left, F.lit(0.0)))
        x = F.when(left <= 0, F.lit(0.0)).otherwise(F.least(2 * left / (a + root), F.lit(1.0)))
        found = F.when(state["at"].isNull() & (left <= area), (i + x) / steps).otherwise(state["at"])
        return F.struct((left - area).alias("left"), found.alias("at"))

    start = F.struct((share * _mean(schedule) * steps).alias("left"), F.lit(None).cast("double").alias("at"))
    return F.aggregate(F.sequence(F.lit(0), steps - 1), start, step, lambda state: F.coalesce(state["at"], F.lit(1.0)))


def source_targets(sizes: DataFrame, schedule: Column, total: float, most: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with ``schedule`` and ``target``, the words to take.

    The targets add up to ``total`` times all sizes and follow the mean weights, but none exceeds
    ``most`` times its source; what a full source leaves over goes to the others by weight.
    Sources fill up in the order of size by weight, so one pass in that order finds the level at
    which the rest share. The table has one row per source.
    """
    named = sizes.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    s = named.withColumn("schedule", schedule.cast("array<double>")).withColumn("_weight", _mean(F.col("schedule")))
    s = s.withColumn("_most", F.col("source_size") * F.lit(float(most)))
    s = s.withColumn("_fill", F.when(F.col("_weight") > 0, F.col("_most") / F.col("_weight")).otherwise(F.lit(float("inf"))))
    order = Window.orderBy("_fill", "number")
    rest = F.sum("source_size").over(Window.partitionBy()) * total - (F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_most"))
    waiting = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    s = s.withColumn("_level", F.when(waiting > 0, rest / waiting))
    level = F.max(F.when(F.col("_fill") > F.col("_level"), F.col("_level"))).over(Window.partitionBy())
    return s.withColumn("target", F.when(F.col("_weight") > 0, F.least("_most", F.coalesce(level * F.col("_weight"), "_most"))).otherwise(F.lit(0.0))).select(
        "source", "source_size", "schedule", "target")


def mix(docs: DataFrame, schedule: Column, total: float = 1.5, most: float = 2.0, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", parts: int = PARTS) -> DataFrame:
    """One row per document: what the mix takes of it, and when.

    ``schedule`` is an array of weights, none below zero, at evenly spaced times from the start to
    the end of training. It is an expression over the sources' ``source``, ``source_size`` and
    ``number`` (their order by name from 0, null last).

    Returns the id, ``source``, ``size`` (words), ``source_size``, ``target`` (words to take from the
    source), ``taken`` (words taken of the document, repeats counted) and ``due``, the times from 0
    to 1 at which its first and further passes start. A source is read in a fixed random order, again
    from the start once it is used up; the document at the target is taken in part. So every source
    meets its target to the word, and no document is taken more often than ``most``, rounded up.

    Null and blank texts have size 0 and are never taken. A null source is a source of its own.
    Repeated ids are taken row by row. An empty table gives an empty result.
    """
    key = F.xxhash64(F.col(id_col))
    rows = materialise(docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("source"), key.alias("_order"),
        F.pmod(key, F.lit(parts)).alias("_part"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mixture")
    amounts = rows.groupBy("source", "_part").agg(F.sum("size").alias("_amount"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    before = amounts.withColumn("_before", F.sum("_amount").over(earlier) - F.col("_amount"))
    targets = source_targets(amounts.groupBy("source").agg(F.sum("_amount").alias("source_size")), schedule, total, most)
    before = before.join(targets, before["source"].eqNullSafe(targets["source"])).select(
        before["source"].alias("_source"), F.col("_part").alias("_in"), "_before", "source_size", "schedule", "target")
    placed = rows.join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_in")))
    inside = Window.partitionBy("source", "_part").orderBy("_order", "_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_before") + F.sum("size").over(inside) - F.col("size")
    passes = F.sequence(F.lit(0), F.greatest(F.ceil(F.lit(float(most))).cast("int") - 1, F.lit(0)))
    wanted = F.round("target").cast("long")
    placed = placed.withColumn("_start", start).withColumn(
        "_starts", F.transform(passes, lambda n: F.col("_start") + n * F.col("source_size")))
    taken = F.aggregate("_starts", F.lit(0).cast("long"),
                        lambda sum_, at: sum_ + F.greatest(F.least(wanted - at, F.col("size")), F.lit(0)))
    used = F.filter("_starts", lambda at: (at < wanted) & (F.col("size") > 0))
    return placed.select(F.col("_id").alias(id_col), "source", "size", "source_size", "target", taken.alias("taken"),
                         F.transform(used, lambda at: due_at(at / F.col("target"), F.col("schedule"))).alias("due"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The rows of :func:`mix` sorted by the time of their first pass, those not taken last."""
    return mixed.orderBy(F.get("due", F.lit(0)).asc_nulls_last(), mixed.columns[0])
