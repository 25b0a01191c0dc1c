"""Jobs that continue across micro-batches equal a plain replay of all rows, wherever batches and runs end."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from test_streaming import Landing, same_rows
from thermocline.functions import udf as U
from thermocline.functions.text import format_reading
from thermocline.plans.words import word_count_running
from thermocline.schema import LINE_SCHEMA, READING_SCHEMA, TOPIC_SCHEMA, WORD_LINE_SCHEMA
from thermocline.sources.landing import parse_landing
from thermocline.sources.tables import reading_lines, readings, sensor_messages, word_lines
from thermocline.sources.topic import parse_topic_readings
from thermocline.streaming import archive, clock, core, jobs, keyed

FIRST, LAST = 946684800, 4102444800  # plausible event times


@pytest.fixture(scope="module")
def topic(spark, sf001):
    return sensor_messages(spark, sf001).persist()


@pytest.fixture(scope="module")
def arrivals(topic):
    """The topic's valid readings in arrival order."""
    return sorted(parse_topic_readings(topic)[0].collect(), key=lambda r: (r.event_ts, r.partition, r.offset))


def topic_landing(spark, topic, tmp_path):
    return Landing(spark, topic, str(tmp_path), order=("timestamp", "partition", "offset"))


def stream(spark, folder, schema=TOPIC_SCHEMA):
    return core.read_folder(spark, folder, schema, max_files_per_trigger=1)


def test_trailing_means(spark, topic, arrivals, tmp_path):
    land = topic_landing(spark, topic, tmp_path)
    land.run_in_two_parts(lambda s, o, c: keyed.run_trailing_means(stream(spark, s), o, c))
    open_ = keyed.trailing_means(spark, land.out).count()
    keyed.finish_trailing_means(spark, land.out, land.ck)
    newest, late, sensors = None, set(), defaultdict(list)
    for n, r in enumerate(arrivals):
        if not FIRST <= r.timestamp < LAST:
            continue
        if newest is not None and r.timestamp <= newest - 1:
            late.add((r.partition, r.offset))
        else:
            sensors[r.id].append((r.timestamp, n, r))
        newest = r.timestamp if newest is None else max(newest, r.timestamp)
    want = {}
    for rows in sensors.values():
        rows.sort(key=lambda x: x[:2])
        for i, (_, _, r) in enumerate(rows):
            group = [x[2].temperature for x in rows[max(0, i - 2):i + 1]]
            want[r.partition, r.offset] = (r.id, r.timestamp, len(group), sum(group) / len(group))
    got = {(r.partition, r.offset): (r.id, r.timestamp, r.cnt, r.avg_temperature) for r in keyed.trailing_means(spark, land.out).collect()}
    assert got.keys() == want.keys() and open_ < len(got)
    assert all(got[k][:3] == want[k][:3] and math.isclose(got[k][3], want[k][3]) for k in want)
    assert {(r.partition, r.offset) for r in core.read_epochs(spark, f"{land.out}/late").collect()} == late


def test_user_aggregates(spark, topic, tmp_path):
    land = topic_landing(spark, topic, tmp_path)
    functions = {"mean": U.AverageTemperature(), "top": U.TopTwoTemperatures()}
    land.run_in_two_parts(lambda s, o, c: keyed.run_accumulators(parse_topic_readings(stream(spark, s))[0], o, c, functions))
    valid = parse_topic_readings(topic)[0]
    got = {r.id: r.result for r in U.results(keyed.accumulated(spark, land.ck, "mean", functions["mean"]), "id", functions["mean"]).collect()}
    want = {r.id: r.result for r in U.aggregate_by_key(valid, "id", "temperature", functions["mean"]).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in want)
    same_rows(U.results(keyed.accumulated(spark, land.ck, "top", functions["top"]), "id", functions["top"]),
              U.flat_aggregate_by_key(valid, "id", "temperature", functions["top"]))


def test_hourly_archive(spark, topic, arrivals, tmp_path):
    land = topic_landing(spark, topic, tmp_path)
    land.run_in_two_parts(lambda s, o, c: archive.run_hourly_archive(stream(spark, s), o, c))
    newest = max(r.event_ts for r in arrivals if "\n" not in r.id).replace(minute=0, second=0, microsecond=0)
    valid = parse_topic_readings(topic)[0].filter(F.col("event_ts") < F.lit(newest))
    want = valid.select(F.date_format("event_ts", "yyyy-MM-dd--HH").alias("bucket"), format_reading().alias("line"))
    same_rows(archive.archived_lines(spark, land.out), want)
    assert archive.archived_positions(spark, land.out).distinct().count() == want.count()
    hours = [r.bucket for r in archive.complete_hours(spark, land.out).collect()]
    assert len(hours) == len(set(hours)) and all(os.path.isdir(f"{land.out}/lines/bucket={h}") for h in hours)


@pytest.mark.parametrize("size,slide", [(10, 2), (2, 2), (1, 1), (3, 5)])
def test_count_windows(spark, sf001, tmp_path, size, slide):
    lines = reading_lines(spark, sf001)
    land = Landing(spark, lines, str(tmp_path), order=("arrived_at", "line_no"))
    land.run_in_two_parts(lambda s, o, c: keyed.run_count_windows(stream(spark, s, LINE_SCHEMA), o, c, size, slide))
    valid, rejected = parse_landing(lines)
    seen, want = defaultdict(list), []
    for r in sorted(valid.collect(), key=lambda r: (r.arrived_at, r.line_no)):
        seen[r.id].append(r)
        if len(seen[r.id]) % slide == 0:
            window = seen[r.id][-size:]
            want.append((r.id, len(seen[r.id]), window[0].timestamp, min(x.temperature for x in window)))
    assert sorted(tuple(r) for r in keyed.count_windows(spark, land.out).collect()) == sorted(want)
    assert core.read_epochs(spark, f"{land.out}/quarantine").count() == rejected.count()


def test_hourly_rollup(spark, sf001, tmp_path):
    lines = reading_lines(spark, sf001)
    land = Landing(spark, lines.unionByName(lines.limit(200).withColumn("line_no", F.col("line_no") + 10**9)), str(tmp_path), order=("arrived_at", "line_no"))
    land.run_in_two_parts(lambda s, o, c: keyed.run_hourly_rollup(stream(spark, s, LINE_SCHEMA), o, c))
    assert_same(keyed.hourly_rollup(spark, land.out), keyed.HOURLY_ROLLUP_SQL, sf001)


def test_running_words(spark, sf001, tmp_path):
    land = Landing(spark, word_lines(spark, sf001), str(tmp_path), order=("line_no",))
    land.run_in_two_parts(lambda s, o, c: keyed.run_running_words(stream(spark, s, WORD_LINE_SCHEMA), o, c))
    same_rows(keyed.running_words(spark, land.out), word_count_running(spark, sf001))


def test_sensors_per_degree_with_a_repeated_batch(spark, sf001, tmp_path):
    data = readings(spark, sf001)
    land = Landing(spark, data, str(tmp_path))
    land.land(4)
    failed = []

    def fail_once(epoch):
        if epoch == 2 and not failed:
            failed.append(epoch)
            raise RuntimeError("made-up failure after the write")

    for _ in range(2):
        try:
            keyed.run_sensors_per_degree(stream(spark, land.landing, READING_SCHEMA), land.out, land.ck, fail_once)
        except Exception:
            assert failed
    last = {}
    for r in sorted(data.filter("id is not null and temperature is not null").collect(), key=lambda r: (r.arrived_at, r.seq)):
        last[r.id] = math.floor(r.temperature)
    assert failed and dict(keyed.sensors_per_degree(spark, land.ck).collect()) == Counter(last.values())
    changes = core.read_epochs(spark, f"{land.out}/changes").groupBy("degree").agg(F.sum("sensors").alias("n")).filter("n <> 0")
    assert dict(changes.collect()) == Counter(last.values())


def test_windows_closed_by_a_marker(spark, sf001, tmp_path):
    data = readings(spark, sf001)
    land = Landing(spark, data, str(tmp_path))
    land.run_in_two_parts(lambda s, o, c: jobs.run_marker_windows(spark, s, o, c, max_files=1))
    newest, windows, late = None, {}, set()
    for r in sorted(data.collect(), key=lambda r: (r.arrived_at, r.seq)):
        if r.id is None or r.temperature is None or r.timestamp is None or not FIRST <= r.timestamp < LAST:
            continue
        start = r.timestamp // 5 * 5
        if newest is not None and newest - 60 >= start + 5:
            late.add(r.seq)
        else:
            low = windows.get((r.id, start), (0, math.inf))[1]
            windows[r.id, start] = (r.timestamp, min(low, r.temperature))
        if r.id == "sensor_1":
            newest = r.timestamp if newest is None else max(newest, r.timestamp)
    want = {(i, s, *v) for (i, s), v in windows.items() if s + 5 <= newest - 60}
    got = jobs.closed_windows_result(spark, land.out).select("id", F.unix_seconds("window_start"), "timestamp", "temperature").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {r.seq for r in jobs.late_rows_result(spark, land.out).collect()} == late


def test_windows_end_by_the_clock_alone(spark, topic, arrivals, tmp_path):
    land = topic_landing(spark, topic, tmp_path)
    ticks = str(tmp_path / "ticks")
    tick = spark.createDataFrame([(arrivals[-1].event_ts + dt.timedelta(seconds=15),)], "timestamp timestamp")
    tick.limit(0).write.parquet(ticks)

    def run(source, out, ck):
        clock.run_clock_minima(stream(spark, source), core.read_folder(spark, ticks, tick.schema), out, ck)

    land.run_in_two_parts(run)
    want = {}
    for r in arrivals:
        start = r.event_ts.replace(second=r.event_ts.second // 15 * 15, microsecond=0)
        low = want.get((r.id, start), (0, math.inf))[1]
        want[r.id, start] = (r.timestamp, min(low, r.temperature))
    assert clock.clock_minima_result(spark, land.out).count() < len(want)
    tick.write.mode("append").parquet(ticks)
    run(land.landing, land.out, land.ck)
    got = clock.clock_minima_result(spark, land.out).collect()
    assert len(got) == len(want) and {(r.id, r.window_start): (r.timestamp, r.temperature) for r in got} == want


def wait_for(count, n, seconds=60):
    end = time.time() + seconds
    while count() < n and time.time() < end:
        time.sleep(0.5)
    return count()


def test_live_alerts_fire_without_further_readings(spark, tmp_path):
    source, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    now = dt.datetime.now()
    spark.createDataFrame([(1, "a", 0, 20.0, now), (2, "b", 0, 20.0, now), (3, "b", 0, 10.0, now)], READING_SCHEMA).coalesce(1).write.parquet(source)

    def alerts():
        return spark.read.schema("id string").parquet(out).count() if os.path.isdir(out) and os.listdir(out) else 0

    query = jobs.start_rise_alert(core.read_folder(spark, source, READING_SCHEMA), out, ck, interval_s=8)
    wait_for(lambda: bool(query.lastProgress and query.lastProgress.stateOperators), 1)
    assert alerts() == 0
    query.stop()  # the timer waits in the checkpoint
    query = jobs.start_rise_alert(core.read_folder(spark, source, READING_SCHEMA), out, ck, interval_s=8)
    try:
        assert wait_for(alerts, 1) == 1
    finally:
        query.stop()
    assert [r.id for r in spark.read.parquet(out).collect()] == ["a"]


def test_live_windows_end_without_further_records(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    record = (0, 1, "t", None, b"a,1748908765,20.5", dt.datetime.now(), 0)
    spark.createDataFrame([record], TOPIC_SCHEMA).write.parquet(source)
    query = clock.start_clock_minima(core.read_folder(spark, source, TOPIC_SCHEMA), clock.ticks(spark), out, str(tmp_path / "ck"), "2 seconds", "1 second")
    try:
        assert wait_for(lambda: clock.clock_minima_result(spark, out).count() if os.path.isdir(f"{out}/messages") else 0, 1) == 1
    finally:
        query.stop()
