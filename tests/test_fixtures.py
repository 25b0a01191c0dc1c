"""Small exact cases: the nine classic sensor readings and boundary cases of each operator.

Readings arrive in ``seq`` order; ``arrived_at`` is one second per row unless a
case sets its own clock.
"""

from __future__ import annotations

import datetime as dt

import pytest

from thermocline.functions.text import scaled_hash
from thermocline.functions.udf import AverageTemperature, TopTwoTemperatures, aggregate_by_key, \
    flat_aggregate_by_key
from thermocline.operators import aggregates as A
from thermocline.operators import watermarks as WM
from thermocline.operators.lateral import lateral_split
from thermocline.operators.projections import route_channels, tag_high_low
from thermocline.schema import LOWEST_DOUBLE, READING_SCHEMA

T0 = dt.datetime(2024, 1, 1)

NINE = [("sensor_1", 1547718199, 55.9), ("sensor_6", 1547718201, 15.4), ("sensor_7", 1547718202, 6.7),
        ("sensor_10", 1547718205, 38.1), ("sensor_1", 1547718199, 32.2), ("sensor_1", 1547718199, 38.0),
        ("sensor_10", 1547718205, 32.2), ("sensor_10", 1547718205, 35.4), ("sensor_7", 1547718202, 31.0)]


def readings_df(spark, rows, clock=None):
    data = []
    for i, (sid, ts, t) in enumerate(rows, start=1):
        at = T0 + dt.timedelta(seconds=i) if clock is None else T0 + dt.timedelta(seconds=clock[i - 1])
        data.append((i, sid, ts, t, at))
    return spark.createDataFrame(data, READING_SCHEMA)


@pytest.fixture(scope="module")
def nine(spark):
    return readings_df(spark, NINE)


def by_seq(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_routing(nine):
    tagged = tag_high_low(nine, 30.0)
    assert sorted(r.seq for r in tagged.filter("tag = 'high'").collect()) == [1, 4, 5, 6, 7, 8, 9]
    assert sorted(r.seq for r in route_channels(nine).filter("channel = 'low-temp'").collect()) == [2, 3]


def test_top_two_native_and_user(nine):
    want = {("sensor_1", 1): 55.9, ("sensor_1", 2): 38.0, ("sensor_6", 1): 15.4, ("sensor_6", 2): LOWEST_DOUBLE,
            ("sensor_7", 1): 31.0, ("sensor_7", 2): 6.7, ("sensor_10", 1): 38.1, ("sensor_10", 2): 35.4}
    native = {(r.id, r.rank): r.temp for r in A.top2_per_key(nine).collect()}
    user = {(r.id, r.rank): r.temp for r in flat_aggregate_by_key(nine, "id", "temperature",
                                                                  TopTwoTemperatures()).collect()}
    assert native == want and user == want


def test_user_average(nine):
    got = {r.id: r.result for r in aggregate_by_key(nine, "id", "temperature", AverageTemperature()).collect()}
    assert got["sensor_1"] == pytest.approx(42.0333333, abs=1e-6)
    assert got["sensor_6"] == pytest.approx(15.4)
    assert got["sensor_7"] == pytest.approx(18.85)
    assert got["sensor_10"] == pytest.approx(35.2333333, abs=1e-6)


def test_scaled_hash_and_lateral_split(nine):
    hashes = {r.id: r.h for r in nine.select("id", scaled_hash("id").alias("h")).collect()}
    assert hashes == {"sensor_1": 1552401513, "sensor_6": 1552401520, "sensor_7": 1552401521,
                      "sensor_10": 579159025}
    pieces = lateral_split(nine, "id", "_", keep=("seq",)).collect()
    assert len(pieces) == 18
    assert {(r.word, r.length) for r in pieces if r.position == 0} == {("sensor", 6)}


# --------------------------------------------------------------------------- boundary cases


def test_top_two_equal_maximum(spark):
    df = readings_df(spark, [("a", 1, 7.0), ("a", 2, 7.0), ("a", 3, 3.0)])
    assert {r.rank: r.temp for r in A.top2_per_key(df).collect()} == {1: 7.0, 2: 7.0}


def test_lateness_classes(spark):
    rows = [("a", 1, 20.0), ("a", 6, 21.0), ("a", 2, 10.0), ("a", 66, 22.0), ("a", 3, 5.0)]
    df = readings_df(spark, rows)
    ev = WM.seconds_to_micros("timestamp")
    x = WM.classify_lateness(WM.arrival_watermark(df, ev, 1_000_000), ev, 5_000_000, 60_000_000)
    classes = {r.seq: r["class"] for r in x.collect()}
    assert classes == {1: "on_time", 2: "on_time", 3: "late_update", 4: "on_time", 5: "too_late"}
    firings = WM.window_firings(x, 5_000_000).filter("window_start = '1970-01-01 00:00:00'").orderBy("firing")
    assert [(r.firing, r.timestamp, r.temperature) for r in firings.collect()] == [(0, 1, 20.0), (1, 2, 10.0)]


def test_count_per_key_ignores_nulls_keeps_case(spark):
    df = readings_df(spark, [("a", 1, None), ("A", 1, 1.0), (None, 1, 1.0), (" a", 2, 3.0)])
    assert {r.id: r.cnt for r in A.count_per_key(df).collect()} == {"a": 1, "A": 1, " a": 1}
