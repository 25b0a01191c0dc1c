"""Streaming jobs equal their batch forms, also across a stop and resume and a replayed batch."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from thermocline.functions.text import java_split
from thermocline.operators import aggregates as A
from thermocline.sources.tables import readings
from thermocline.streaming import jobs


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


class Landing:
    """Readings cut into arrival-ordered files that land in two parts."""

    def __init__(self, spark, df, root, parts=4, order=("arrived_at", "seq")):
        staged = os.path.join(root, "staged")
        (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
         .write.parquet(staged))
        self.files = sorted(glob.glob(os.path.join(staged, "part-*.parquet")))
        self.landing, self.out, self.ck = (os.path.join(root, n) for n in ("landing", "out", "ck"))
        os.makedirs(self.landing)
        self.landed = 0

    def land(self, n):
        base = time.time() - 1000
        for f in self.files[self.landed:self.landed + n]:
            dst = os.path.join(self.landing, os.path.basename(f))
            shutil.copyfile(f, dst)
            os.utime(dst, (base + self.landed, base + self.landed))
            self.landed += 1

    def run_in_two_parts(self, run):
        self.land(len(self.files) // 2)
        run(self.landing, self.out, self.ck)
        self.land(len(self.files))
        run(self.landing, self.out, self.ck)
        run(self.landing, self.out, self.ck)  # nothing new: must change nothing


@pytest.fixture(scope="module")
def data(spark, sf001):
    return readings(spark, sf001)


def test_group_count_stream(spark, data, tmp_path):
    land = Landing(spark, data, str(tmp_path))
    land.run_in_two_parts(lambda s, o, c: jobs.run_group_count(spark, s, o, c, max_files=1))
    same_rows(jobs.group_count_result(spark, land.out), A.count_per_key(data))


def test_top_two_stream(spark, data, tmp_path):
    land = Landing(spark, data, str(tmp_path))
    land.run_in_two_parts(lambda s, o, c: jobs.run_top_two(spark, s, o, c))
    same_rows(jobs.top_two_result(spark, land.out), A.top2_per_key(data))


def test_side_channels_stream(spark, data, tmp_path):
    land = Landing(spark, data, str(tmp_path))
    land.run_in_two_parts(lambda s, o, c: jobs.run_side_channels(spark, s, o, c))
    want = data.filter("temperature IS NOT NULL").select(
        "seq", F.when(F.col("temperature") >= 30.0, "main").otherwise("low-temp").alias("channel"))
    same_rows(jobs.side_channels_result(spark, land.out), want)


@pytest.mark.parametrize("max_files", [None, 1])
def test_late_windows_stream_fires_corrects_and_expires(spark, data, tmp_path, max_files):
    from thermocline.functions.text import event_time_ok
    from thermocline.operators import watermarks as WM
    land = Landing(spark, data, str(tmp_path))
    land.run_in_two_parts(lambda s, o, c: jobs.run_late_windows(spark, s, o, c, max_files=max_files))
    valid = data.filter(F.col("id").isNotNull() & F.col("temperature").isNotNull() & event_time_ok("timestamp"))
    ev = WM.seconds_to_micros("timestamp")
    rows = WM.classify_lateness(WM.arrival_watermark(valid, ev, WM.MICROS), ev, 5 * WM.MICROS, 60 * WM.MICROS)
    got = jobs.late_windows_result(spark, land.out)
    assert got.filter("firing > 0").count() > 0
    same_rows(got, WM.window_firings(rows, 5 * WM.MICROS).select(got.columns))
    late = rows.filter(F.col("class") == WM.TOO_LATE).select("seq", "id", "timestamp", "temperature")
    same_rows(jobs.late_rows_result(spark, land.out).drop("window_start"), late)


def test_topic_window_table_equals_a_replay_record_by_record(spark, sf001, tmp_path):
    from thermocline.schema import TOPIC_SCHEMA
    from thermocline.sources.tables import sensor_messages
    from thermocline.sources.topic import parse_topic_readings
    from thermocline.streaming import core
    records = sensor_messages(spark, sf001)
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    middle = records.selectExpr("percentile_approx(unix_micros(timestamp), 0.5)").first()[0]
    for part in (f"unix_micros(timestamp) <= {middle}", f"unix_micros(timestamp) > {middle}"):
        records.filter(part).write.mode("append").parquet(landing)
        jobs.run_topic_windows(core.read_folder(spark, landing, TOPIC_SCHEMA), out, ck)
    want, late, newest = {}, 0, None
    valid = parse_topic_readings(records)[0].filter("timestamp >= 946684800 AND timestamp < 4102444800")
    for r in sorted(valid.collect(), key=lambda r: (r.event_ts, r.partition, r.offset)):
        start = r.timestamp // 5 * 5
        if newest is not None and newest - 1 >= start + 5 + 59.999:
            late += 1
        else:
            low = want.get((r.id, start), (0, r.temperature))[1]
            want[r.id, start] = (r.timestamp, min(low, r.temperature))
        newest = max(newest or 0, r.timestamp)
    got = {(r.id, int(r.window_start.timestamp())): (r.timestamp, r.temperature) for r in jobs.window_table_result(spark, out).collect()}
    assert got == want
    assert jobs.late_rows_result(spark, out).count() == late > 0


def test_text_files_batch_and_stream_word_counts(spark, sf001, tmp_path):
    from thermocline.plans.words import word_count
    from thermocline.sources.landing import read_landing_text, stream_landing_text
    from thermocline.sources.tables import word_lines
    lines = word_lines(spark, sf001)
    folder = str(tmp_path / "text")
    lines.select("line").repartition(3).write.text(folder)
    batch = word_count(read_landing_text(spark, folder))
    same_rows(batch, word_count(lines))
    stream = stream_landing_text(spark, folder, max_files_per_trigger=1)
    agg = stream.select(F.explode(java_split("line", " ")).alias("word")).groupBy("word").count()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    from thermocline.streaming import core
    core.run_available(agg.writeStream.outputMode("update").foreachBatch(core.epoch_writer(out)), ck)
    same_rows(core.latest_per_key(spark, out, ["word"]).select("word", "count"), batch)


def test_sessions_after_a_timestamp_in_milliseconds(spark, tmp_path):
    """A timestamp written in milliseconds by mistake must not make later readings late."""
    from thermocline.schema import READING_SCHEMA

    start = 1_748_822_400
    at = lambda n: dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=n)
    first = [(1, "a", start, 1.0, at(0)), (2, "a", start * 1000, 2.0, at(1))]
    second = [(3, "a", start + 10, 3.0, at(10)), (4, "b", start + 5000, 4.0, at(5000))]
    third = [(5, "b", start + 9000, 5.0, at(9000))]
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    for rows in (first, second, third):
        spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.run_event_sessions(spark, landing, out, ck)
    got = spark.read.parquet(out).select("id", "timestamp").collect()
    assert sorted(tuple(r) for r in got) == [("a", start), ("a", start + 10), ("b", start + 5000)]
