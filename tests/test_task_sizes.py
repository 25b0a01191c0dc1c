"""Large tables are shuffled into more partitions, so that no task has to sort or gather more rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from thermocline.functions.text import event_time_ok
from thermocline.operators import watermarks as WM
from thermocline.operators.scan import KeyedScan
from thermocline.plans import eventtime
from thermocline.sources.topic import parse_topic_readings
from thermocline.streaming import jobs, keyed


def _readings(spark):
    return spark.range(100).select(F.col("id").alias("seq"), F.when(F.col("id") >= 0, "a").alias("id"), F.col("id").alias("timestamp"),
                                   F.col("id").cast("double").alias("temperature"), F.timestamp_seconds("id").alias("arrived_at"))


def test_messages_are_parsed_once_per_row(spark):
    value = F.concat(F.lit("a,"), F.col("id") + 1_700_000_000, F.lit(",2.5")).cast("binary")
    records = spark.range(3).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), value.alias("value"), F.timestamp_seconds("id").alias("timestamp"))
    rows = parse_topic_readings(records)[0].filter(F.col("id").isNotNull() & event_time_ok("timestamp"))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [tuple(r)[2:5] for r in rows.orderBy("offset").collect()] == [("a", 1_700_000_000 + k, 2.5) for k in range(3)]


def test_trailing_means_of_a_busy_sensor_are_spread(spark):
    rows = _readings(spark).select("id", "timestamp", "temperature", F.col("arrived_at").alias("event_ts"), F.lit(0).alias("partition"),
                                   F.col("seq").alias("offset"), F.lit(False).alias("done"))
    spark.conf.set("thermocline.scan.chunkRows", "4")
    try:
        means = keyed._trailing_means(rows, 2)
        sizes = [n for n in means.rdd.glom().map(len).collect() if n]
        found = [(r["cnt"], r["avg_temperature"]) for r in means.orderBy("offset").collect()]
    finally:
        spark.conf.unset("thermocline.scan.chunkRows")
    assert max(sizes) < 50
    assert found == [(1, 0.0), (2, 0.5)] + [(3, k - 1.0) for k in range(2, 100)]


def test_watermarks_of_kept_rows_are_the_same_and_read_from_the_cache(spark):
    df = _readings(spark).withColumn("timestamp", F.when(F.col("seq") % 7 > 0, F.col("timestamp") * 37 % 50)).withColumn("arrived_at", F.timestamp_seconds(F.floor(F.col("seq") / 3)))
    ev, moves = WM.seconds_to_micros("timestamp"), F.col("seq") % 5 == 1
    kept = []

    def keep(table):
        kept.append(table.persist())
        return kept[-1]

    found, base = (WM.arrival_watermark(df, ev, 1, advances=moves, position="n", target_rows=rows, keep=k) for rows, k in ((8, keep), (1000, None)))
    leaves = found._jdf.queryExecution().withCachedData().collectLeaves()
    assert {leaves.apply(k).nodeName().split()[0] for k in range(leaves.size())} == {"InMemoryRelation"}
    columns = ("seq", "watermark_us", "n")
    assert sorted(found.select(*columns).collect(), key=lambda r: r["seq"]) == sorted(base.select(*columns).collect(), key=lambda r: r["seq"])
    for table in kept:
        table.unpersist()


def test_session_folds_read_the_readings_twice_after_measuring_them(spark, tmp_path):
    _readings(spark).withColumn("timestamp", F.col("timestamp") + 1_700_000_000).write.parquet(f"{tmp_path}/readings.parquet")
    spark.conf.set("thermocline.scan.chunkRows", "4")
    try:
        folds = eventtime.event_session_delta_fold(spark, str(tmp_path))
        assert folds._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
        assert folds.count() == 100
    finally:
        spark.conf.unset("thermocline.scan.chunkRows")


def test_windows_are_aggregated_without_sorting_their_rows(spark):
    accepted = _readings(spark).select("id", F.lit(0).cast("long").alias("window_start_us"), "timestamp", "temperature",
                                       F.lit("on_time").alias("class"), (F.col("seq") + 1).alias("position"))
    windows = jobs._window_state(spark.createDataFrame([], jobs.WINDOW_STATE), accepted, ["id", "window_start_us"], F.lit(True))
    assert "SortAggregate" not in windows._jdf.queryExecution().toString()
    assert [(r["timestamp"], r["on_time_min"], r["fires"]) for r in windows.collect()] == [(99, 0.0, True)]


def test_only_busy_keys_are_cut_into_chunks(spark):
    quiet = _readings(spark).withColumn("id", F.col("seq").cast("string"))
    scan = KeyedScan(_readings(spark).unionByName(quiet), ["id"], ["arrived_at", "seq"], target_rows=8)
    assert {r["id"] for r in scan.summary(F.count("seq")).collect()} == {"a"}
    chunks = {r["id"]: r["n"] for r in scan.rows.groupBy("id").agg(F.countDistinct("_chunk").alias("n")).collect()}
    assert chunks.pop("a") >= 25 and set(chunks.values()) == {1}


def _hashes_its_carry(table):
    plan = table._jdf.queryExecution().toString()
    return "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
