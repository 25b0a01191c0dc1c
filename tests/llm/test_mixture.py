"""Mixing sources to target amounts, against plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermocline.llm import mixture

WEIGHTS = [(6.0, 5.0, 4.0), (2.0, 2.0), (0.0, 1.0, 2.0)]


def schedule():
    return F.get(F.array(*[F.array(*map(F.lit, w)) for w in WEIGHTS]), (F.col("number") % 3).cast("int"))


def shared(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Deal out the words round by round; what a full source can't take is dealt again."""
    targets, left, waiting = [0.0] * len(sizes), total * sum(sizes), set(range(len(sizes)))
    while left > 1e-9 and waiting:
        unit = left / sum(weights[i] for i in waiting)
        left = 0.0
        for i in sorted(waiting):
            targets[i] += unit * weights[i]
            if targets[i] >= most * sizes[i]:
                left += targets[i] - most * sizes[i]
                targets[i] = most * sizes[i]
                waiting.discard(i)
    return targets


@pytest.mark.parametrize("parts", [1, 7, mixture.PARTS])
def test_targets_are_met_to_the_word(spark, docs, rows, parts):
    odd = docs.withColumn("source", F.when(F.col("doc_id") % 11 == 0, F.lit(None)).when(F.col("doc_id") % 3 > 0, "hot").otherwise(F.col("source")))
    odd = odd.unionByName(odd.filter("doc_id < 5"))  # repeated rows
    got = mixture.mix(odd, schedule(), 1.5, 2.0, parts=parts).collect()
    sizes: dict = {}
    texts = dict(((i, len((t or "").encode().split())) for i, t, *_ in rows))
    assert len(got) == len(rows) + 5 and all(r["size"] == texts[r.doc_id] for r in got)
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    means = [(5.0, 2.0, 1.0)[k % 3] for k in range(len(names))]
    for name, target in zip(names, shared([sizes[n] for n in names], means, 1.5, 2.0)):
        mine = [r for r in got if r.source == name]
        assert all(r.source_size == sizes[name] and abs(r.target - target) < 1e-6 for r in mine)
        assert abs(sum(r.taken for r in mine) - target) <= 0.5
    assert all(0 <= r.taken <= 2 * r["size"] and (r.taken > 0) == bool(r.due) for r in got)


def test_due_times_invert_the_integral_of_the_weight(spark):
    shares = [0.0, 0.01, 0.3, 0.5, 0.77, 1.0]
    for weights in (*WEIGHTS, (3.0,), (0.0, 0.0, 4.0), (1.0, 0.0, 0.0, 2.0)):
        times = spark.createDataFrame([(s,) for s in shares], "s double").select(
            "s", mixture.due_at(F.col("s"), F.array(*map(F.lit, weights))).alias("t")).collect()
        grid = np.linspace(0, 1, 200_001)
        density = np.interp(grid, np.linspace(0, 1, len(weights)), weights) if len(weights) > 1 else np.ones_like(grid)
        used = np.r_[0, np.cumsum((density[1:] + density[:-1]) / 2)]
        for r in times:
            assert abs(np.interp(r.t, grid, used / used[-1]) - r.s) < 1e-4


def test_order_follows_the_schedule(spark, docs, no_docs):
    mixed = mixture.in_training_order(mixture.mix(docs, schedule())).collect()
    first = [r.due[0] for r in mixed if r.due]
    assert first == sorted(first) and all(r.due for r in mixed[:len(first)])
    assert mixed == mixture.in_training_order(mixture.mix(docs.repartition(5), schedule())).collect()
    assert mixture.mix(no_docs, schedule()).count() == 0
