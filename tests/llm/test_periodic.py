"""Runs of repeated words against a search over all starts and periods."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from thermocline.llm import periodic


def all_runs(w: list, shortest: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch for every period, without those that have a smaller period."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(w) // 2 + 1):
        start = 0
        while start + p < len(w):
            end = start + p
            while end < len(w) and w[end] == w[end - p]:
                end += 1
            if end - start >= max(2 * p, shortest) and not any(
                    a <= start and end <= b for a, b in found if found[a, b] < p and p % found[a, b] == 0):
                found[start, end] = p
            start = end - p + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(r: random.Random) -> list[str]:
    words: list[str] = []
    while len(words) < r.randrange(1, 90):
        piece = [r.choice("abcd"[:r.randrange(1, 5)]) for _ in range(r.randrange(1, 9))]
        words += piece * r.randrange(1, 7)
    return words


def test_runs_equal_a_search_over_all_periods():
    r = random.Random(11)
    for shortest in (2, 5, 12):
        for _ in range(300):
            words = made_up(r)
            codes = np.unique(words, return_inverse=True)[1].astype(np.int64)
            assert periodic.runs(codes, shortest) == all_runs(words, shortest), words


def test_documents_with_odd_texts(spark, docs, no_docs, rows):
    r = random.Random(2)
    texts = [None, "", " \n", "a", " ".join(["a"] * 11), "\t".join(["a"] * 12), "x " * 40_000, "b\xa0c " * 30, *(" ".join(made_up(r)) for _ in range(80))]
    table = spark.createDataFrame([(i % 85, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = sorted((row.asDict(True) for row in periodic.collapse_runs(table).collect()), key=lambda d: (d["doc_id"], d["collapsed_text"]))
    want = []
    for i, t in enumerate(texts):
        w = (t or "").encode().split()
        found = [(0, 40_000, 1)] if len(w) == 40_000 else all_runs(w, 12)
        dropped = {k for start, length, period in found for k in range(start + period, start + length)}
        want.append({"doc_id": i % 85, "runs": [{"start": a, "length": b, "period": c} for a, b, c in found],
                     "collapsed_text": b" ".join(x for k, x in enumerate(w) if k not in dropped).decode()})
    assert got == sorted(want, key=lambda d: (d["doc_id"], d["collapsed_text"]))
    assert periodic.collapse_runs(no_docs).count() == 0 and periodic.collapse_runs(docs).count() == len(rows)


def test_longest_run_prefers_the_first(spark):
    runs = [[(5, 12, 3), (7, 20, 4), (7, 20, 2), (9, 20, 1)], [], None]
    table = spark.createDataFrame([(x,) for x in runs], "r array<struct<start: long, length: long, period: long>>")
    got = [row[0] and tuple(row[0]) for row in table.select(periodic.longest_run(F.col("r"))).collect()]
    assert got == [(7, 20, 2), None, None]
