"""Jobs whose result SQL cannot state: checked against brute-force Python, bounds or round trips."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from oracle import duck
from thermocline.functions.udf import java_hash_series
from thermocline.plans import aggregation, routing, words
from thermocline.plans.words import EXACT_DISTINCT_WORDS_SQL
from thermocline.operators.aggregates import approx_distinct
from thermocline.sources.tables import readings, word_lines

INT_RX = re.compile(r"[+-]?[0-9]+")
DEC_RX = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def jtrim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 32:
        i += 1
    while j > i and ord(s[j - 1]) <= 32:
        j -= 1
    return s[i:j]


def parse_line(line: str):
    """The landed-line rule, written out in plain Python."""
    f = line.split(",")
    if len(f) < 3 or not INT_RX.fullmatch(f[1]) or not -(1 << 63) <= int(f[1]) < (1 << 63):
        return None
    t = jtrim(f[2])
    if not DEC_RX.fullmatch(t):
        return None
    return f[0], int(f[1]), float(t)


def brute_rise_alerts(pdf: pd.DataFrame, interval_us: int = 10_000_000) -> set:
    out = set()
    end = int(pdf["clock"].max())
    for key, g in pdf.sort_values(["id", "arrived_at", "seq"]).groupby("id", sort=False):
        last, armed = 0.0, None
        for v, t in zip(g["temperature"], g["clock"]):
            if armed is not None and armed + interval_us <= t:
                out.add((key, armed, armed + interval_us))
                armed = None
            if v > last and armed is None:
                armed = t
            elif v < last:
                armed = None
            last = v
        if armed is not None and armed + interval_us <= end:
            out.add((key, armed, armed + interval_us))
    return out


def test_approx_distinct_words_within_two_percent(spark, sf01):
    est = words.approx_distinct_words(spark, sf01).first()["distinct_words"]
    exact = duck(EXACT_DISTINCT_WORDS_SQL, sf01)["distinct_words"][0]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_distinct_ignores_order_and_repeats(spark, sf001):
    wl = word_lines(spark, sf001)
    a = approx_distinct(words.tokens(wl), "word").first()[0]
    b = approx_distinct(words.tokens(wl.unionByName(wl).repartition(3)), "word").first()[0]
    assert a == b


def test_approx_median_rank_error(spark, sf01):
    got = {r.id: (r.readings, r.median_temperature) for r in aggregation.approx_median_temperature(spark, sf01).collect()}
    pdf = readings(spark, sf01).filter("id IS NOT NULL AND temperature IS NOT NULL").select(
        "id", "temperature").toPandas()
    for key, g in pdf.groupby("id"):
        vals = sorted(g["temperature"])
        n, med = got[key]
        assert n == len(vals)
        lo = sum(v < med for v in vals) + 1
        hi = sum(v <= med for v in vals)
        target = n / 2
        assert min(abs(r - target) for r in (lo, hi, max(lo, min(hi, round(target))))) <= 0.01 * n + 1


def test_scaled_hash_matches_python(spark, sf001):
    pdf = routing.scaled_hash_function(spark, sf001).toPandas()
    h = java_hash_series(pdf["id"]).astype("float64") * 1.23
    want = [None if pd.isna(v) else int(v) for v in h.clip(-2147483648.0, 2147483647.0)]
    got = [None if pd.isna(v) else int(v) for v in pdf["hash_code"]]
    assert got == want
