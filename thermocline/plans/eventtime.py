"""Event-time and processing-time jobs: watermarks, lateness, time and session windows.

Event time is the readings' ``timestamp`` in epoch seconds; rows with a null or
implausible event time (outside 2000-2100) are left out of event-time jobs. The
watermark of a row is the highest event time among earlier arrivals
``(arrived_at, seq)`` minus a delay, shared by all sensors.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocline.functions.text import event_time_ok
from thermocline.operators import watermarks as WM
from thermocline.operators import windows as W
from thermocline.operators.scan import scan_bounds
from thermocline.schema import ARRIVAL
from thermocline.session import run_dir, use_utc
from thermocline.sources.tables import readings

US = WM.MICROS


# --------------------------------------------------------------------------- watermarks

def bounded_watermark(spark: SparkSession, data_dir: str, delay_s: float = 1.0) -> DataFrame:
    """Each reading with the bounded-out-of-orderness watermark in force when it arrived."""
    x = WM.watermark_frame(readings(spark, data_dir), delay_s)
    return x.select("seq", "event_ts", "watermark")


BOUNDED_WATERMARK_SQL = """
SELECT seq, to_timestamp("timestamp") AS event_ts,
       make_timestamp(max("timestamp") OVER (ORDER BY arrived_at, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000000 - 1000000) AS watermark
FROM readings WHERE "timestamp" >= 946684800 AND "timestamp" < 4102444800
"""


def ascending_watermark_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings taken as ascending in event time, with the ones that break it flagged."""
    x = WM.watermark_frame(readings(spark, data_dir), 0.0)
    return x.select("seq", "event_ts", "watermark",
                    F.coalesce(F.col("event_ts") < F.col("watermark"), F.lit(False)).alias("out_of_order"))


ASCENDING_WATERMARK_DISORDER_SQL = """
WITH m AS (
  SELECT seq, "timestamp",
         max("timestamp") OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM readings WHERE "timestamp" >= 946684800 AND "timestamp" < 4102444800)
SELECT seq, to_timestamp("timestamp") AS event_ts, to_timestamp(wm) AS watermark,
       coalesce("timestamp" < wm, false) AS out_of_order
FROM m
"""


def periodic_watermark_custom(spark: SparkSession, data_dir: str, bound_s: float = 60.0) -> DataFrame:
    """Hand-written periodic watermark: highest event time seen so far minus ``bound_s``."""
    x = WM.watermark_frame(readings(spark, data_dir), bound_s)
    return x.select("seq", "event_ts", "watermark")


PERIODIC_WATERMARK_CUSTOM_SQL = BOUNDED_WATERMARK_SQL.replace("- 1000000)", "- 60000000)")


def punctuated_watermark(spark: SparkSession, data_dir: str, marker: str = "sensor_1",
                         bound_s: float = 60.0) -> DataFrame:
    """Punctuated watermark: only the marker sensor's readings advance it, to their time - bound."""
    x = WM.watermark_frame(readings(spark, data_dir), bound_s,
                           advances=F.coalesce(F.col("id") == F.lit(marker), F.lit(False)))
    return x.select("seq", "event_ts", "watermark")


PUNCTUATED_WATERMARK_SQL = """
SELECT seq, to_timestamp("timestamp") AS event_ts,
       make_timestamp(max(CASE WHEN id = 'sensor_1' THEN "timestamp" END) OVER (ORDER BY arrived_at, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000000 - 60000000) AS watermark
FROM readings WHERE "timestamp" >= 946684800 AND "timestamp" < 4102444800
"""


# --------------------------------------------------------------------------- lateness

def _classified(spark: SparkSession, data_dir: str, size_s: int = 5, delay_s: float = 1.0,
                lateness_s: int = 60) -> DataFrame:
    r = readings(spark, data_dir).filter(
        F.col("id").isNotNull() & F.col("temperature").isNotNull() & event_time_ok("timestamp"))
    ev = WM.seconds_to_micros("timestamp")
    x = WM.arrival_watermark(r, ev, int(delay_s * US))
    return WM.classify_lateness(x, ev, size_s * US, lateness_s * US)


def _routed(spark: SparkSession, data_dir: str, out_dir: str | None, job: str, size_s: int, delay_s: float,
            lateness_s: int) -> tuple[DataFrame, DataFrame]:
    """Accepted readings and those that come too late, written apart in one pass."""
    path = out_dir or run_dir(spark, job)
    x = _classified(spark, data_dir, size_s, delay_s, lateness_s).select(
        "seq", "id", "timestamp", "temperature", "arrived_at", "window_start_us", "class")
    x.withColumn("output", F.when(F.col("class") == WM.TOO_LATE, "late").otherwise("main")).write.mode("errorifexists").partitionBy("output").parquet(path)
    written = spark.read.schema(T.StructType([*x.schema, T.StructField("output", T.StringType())])).parquet(path)
    return tuple(written.filter(F.col("output") == o).drop("output") for o in ("main", "late"))


def late_window_minimum(spark: SparkSession, data_dir: str, size_s: int = 5, delay_s: float = 1.0,
                        lateness_s: int = 60, out_dir: str | None = None) -> DataFrame:
    """5 s windows with allowed lateness: the on-time result and one correction per late row.

    Firing 0 covers a window's on-time rows. Every late row accepted within the
    allowed lateness fires again over all accepted rows arrived so far: its own
    timestamp (it is the last arrival) and the running minimum. Rows later than
    that go to the late output in ``out_dir``.
    """
    main, _ = _routed(spark, data_dir, out_dir, "late_window_minimum", size_s, delay_s, lateness_s)
    return WM.window_firings(main, size_s * US)


_CLASSIFIED_SQL = """
WITH r AS (
  SELECT *, "timestamp" * 1000000 AS ev FROM readings
  WHERE id IS NOT NULL AND temperature IS NOT NULL
    AND "timestamp" >= 946684800 AND "timestamp" < 4102444800),
w AS (
  SELECT *, max(ev) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 1000000 AS wm,
         (ev // 5000000) * 5000000 AS ws
  FROM r),
c AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 4999000 THEN 'on_time'
                 WHEN wm < ws + 4999000 + 60000000 THEN 'late_update'
                 ELSE 'too_late' END AS class
  FROM w)
"""

LATE_WINDOW_MINIMUM_SQL = _CLASSIFIED_SQL + """,
a AS (SELECT * FROM c WHERE class <> 'too_late'),
l AS (
  SELECT *, min(temperature) OVER x AS mn,
         sum(CASE WHEN class = 'late_update' THEN 1 ELSE 0 END) OVER x AS firing
  FROM a WINDOW x AS (PARTITION BY id, ws ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING))
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       0 AS firing, last("timestamp" ORDER BY arrived_at, seq) AS "timestamp", min(temperature) AS temperature
FROM a WHERE class = 'on_time' GROUP BY id, ws
UNION ALL
SELECT id, make_timestamp(ws), make_timestamp(ws + 5000000), CAST(firing AS INTEGER), "timestamp", mn
FROM l WHERE class = 'late_update'
"""


def late_rows_output(spark: SparkSession, data_dir: str, size_s: int = 5, delay_s: float = 1.0,
                     lateness_s: int = 60, out_dir: str | None = None) -> DataFrame:
    """Readings too late for their window and its allowed lateness, from their own output in ``out_dir``."""
    _, late = _routed(spark, data_dir, out_dir, "late_rows_output", size_s, delay_s, lateness_s)
    return late.select("seq", "id", "timestamp", "temperature", F.timestamp_micros("window_start_us").alias("window_start"))


LATE_ROWS_OUTPUT_SQL = _CLASSIFIED_SQL + """
SELECT seq, id, "timestamp", temperature, make_timestamp(ws) AS window_start
FROM c WHERE class = 'too_late'
"""


def lateness_report(spark: SparkSession, data_dir: str, size_s: int = 5, delay_s: float = 1.0,
                    lateness_s: int = 60) -> DataFrame:
    """Readings per event-time hour and lateness class, to monitor feed delay."""
    use_utc(spark)
    x = _classified(spark, data_dir, size_s, delay_s, lateness_s)
    hour = F.date_trunc("hour", F.timestamp_seconds("timestamp"))
    return x.groupBy(hour.alias("hour"), "class").agg(F.count(F.lit(1)).alias("rows"))


LATENESS_REPORT_SQL = _CLASSIFIED_SQL + """
SELECT date_trunc('hour', to_timestamp("timestamp")) AS hour, class, count(*) AS rows
FROM c GROUP BY ALL
"""


# --------------------------------------------------------------------------- event-time windows

def _event_rows(spark: SparkSession, data_dir: str, delay_s: float) -> tuple[DataFrame, int]:
    """The valid readings with their watermark, and how many there are."""
    r = readings(spark, data_dir).filter(
        F.col("id").isNotNull() & F.col("temperature").isNotNull() & event_time_ok("timestamp"))
    ev = WM.seconds_to_micros("timestamp")
    bounds = scan_bounds(r, ARRIVAL[0])
    return WM.arrival_watermark(r, ev, int(delay_s * US), bounds=bounds).withColumn("_ev", ev), bounds[2]


def _delta_fold_windows(spark: SparkSession, data_dir: str, size_us: int, slide_us: int | None,
                        delay_s: float) -> DataFrame:
    x, _ = _event_rows(spark, data_dir, delay_s)
    if slide_us is None:
        win, groups = W.event_windows_us(x, F.col("_ev"), size_us), ["id", "window_start_us"]
    else:
        win, groups = W.event_window_blocks(x, "id", "_ev", size_us, slide_us, rows=readings(spark, data_dir).count()), ["id", "_block", "window_start_us"]
    end = F.col("window_start_us") + F.lit(size_us)
    kept = win.filter(F.col("watermark_us").isNull() | (F.col("watermark_us") < end - F.lit(1000)))
    folded = W.fold_in_order(kept, groups, ARRIVAL, ["timestamp", "temperature"], W.delta_reducer())
    return folded.select("id", F.timestamp_micros("window_start_us").alias("window_start"),
                         F.timestamp_micros(F.col("window_start_us") + size_us).alias("window_end"),
                         F.col("_acc.timestamp").alias("timestamp"),
                         F.col("_acc.temperature").alias("temperature"))


def event_tumbling_delta_fold(spark: SparkSession, data_dir: str, size_s: float = 15,
                              delay_s: float = 1000) -> DataFrame:
    """15 s event-time tumbling windows per sensor, late rows dropped, folded with ``delta``."""
    return _delta_fold_windows(spark, data_dir, int(size_s * US), None, delay_s)


def event_sliding_delta_fold(spark: SparkSession, data_dir: str, size_s: float = 2,
                             slide_s: float = 0.5, delay_s: float = 1000) -> DataFrame:
    """2 s event-time windows every 500 ms per sensor, late rows dropped, folded with ``delta``."""
    return _delta_fold_windows(spark, data_dir, int(size_s * US), int(slide_s * US), delay_s)


def _delta_fold_sql(size_us: int, slide_us: int, copies: int) -> str:
    return f"""
WITH r AS (
  SELECT *, "timestamp" * 1000000 AS ev FROM readings
  WHERE id IS NOT NULL AND temperature IS NOT NULL
    AND "timestamp" >= 946684800 AND "timestamp" < 4102444800),
w AS (
  SELECT *, max(ev) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 1000000000 AS wm
  FROM r),
x AS (
  SELECT w.*, (ev // {slide_us}) * {slide_us} - k * {slide_us} AS ws
  FROM w, range(0, {copies}) t(k)),
k AS (SELECT * FROM x WHERE ws + {size_us} > ev AND (wm IS NULL OR wm < ws + {size_us} - 1000)),
f AS (
  SELECT id, ws, list_reduce(list({{'timestamp': "timestamp", 'temperature': temperature}}
                                  ORDER BY arrived_at, seq),
         lambda a, b: {{'timestamp': CAST(trunc(b.temperature - a.temperature) AS BIGINT),
                        'temperature': CAST(least(a."timestamp", b."timestamp") AS DOUBLE)}}) AS acc
  FROM k GROUP BY id, ws)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + {size_us}) AS window_end,
       acc."timestamp" AS "timestamp", acc.temperature AS temperature
FROM f
"""


EVENT_TUMBLING_DELTA_FOLD_SQL = _delta_fold_sql(15_000_000, 15_000_000, 1)
EVENT_SLIDING_DELTA_FOLD_SQL = _delta_fold_sql(2_000_000, 500_000, 4)


def event_session_delta_fold(spark: SparkSession, data_dir: str, gap_s: float = 0.5,
                             delay_s: float = 1000) -> DataFrame:
    """Per-sensor event-time sessions (gap 500 ms), late rows dropped, folded with ``delta``."""
    gap = int(gap_s * US)
    x, rows = _event_rows(spark, data_dir, delay_s)
    kept = x.filter(F.col("watermark_us").isNull() | (F.col("watermark_us") < F.col("_ev") + F.lit(gap)))
    s = W.sessionize(kept, "id", "_ev", gap, step=US, rows=rows)
    out = W.fold_in_order(s, ["id", "session_start"], ARRIVAL, ["timestamp", "temperature"],
                          W.delta_reducer(), extra=[F.max("_ev").alias("_last")])
    return out.select("id", F.timestamp_micros("session_start").alias("session_start"),
                      F.timestamp_micros(F.col("_last") + gap).alias("session_end"),
                      F.col("_acc.timestamp").alias("timestamp"),
                      F.col("_acc.temperature").alias("temperature"))


EVENT_SESSION_DELTA_FOLD_SQL = """
WITH r AS (
  SELECT *, "timestamp" * 1000000 AS ev FROM readings
  WHERE id IS NOT NULL AND temperature IS NOT NULL
    AND "timestamp" >= 946684800 AND "timestamp" < 4102444800),
w AS (
  SELECT *, max(ev) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 1000000000 AS wm
  FROM r),
k AS (SELECT * FROM w WHERE wm IS NULL OR wm < ev + 500000),
g AS (SELECT *, CASE WHEN lag(ev) OVER (PARTITION BY id ORDER BY ev, seq) IS NULL
                       OR ev - lag(ev) OVER (PARTITION BY id ORDER BY ev, seq) > 500000 THEN 1 ELSE 0 END AS st
      FROM k),
s AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY ev, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g),
f AS (
  SELECT id, sid, min(ev) AS s0, max(ev) AS s1,
         list_reduce(list({'timestamp': "timestamp", 'temperature': temperature} ORDER BY arrived_at, seq),
         lambda a, b: {'timestamp': CAST(trunc(b.temperature - a.temperature) AS BIGINT),
                       'temperature': CAST(least(a."timestamp", b."timestamp") AS DOUBLE)}) AS acc
  FROM s GROUP BY id, sid)
SELECT id, make_timestamp(s0) AS session_start, make_timestamp(s1 + 500000) AS session_end,
       acc."timestamp" AS "timestamp", acc.temperature AS temperature
FROM f
"""


def session_first_min(spark: SparkSession, data_dir: str, gap_s: int = 1) -> DataFrame:
    """Per-sensor event-time sessions (gap 1 s): first arrival's timestamp, minimum temperature."""
    r = readings(spark, data_dir).filter(
        F.col("id").isNotNull() & F.col("temperature").isNotNull() & F.col("timestamp").isNotNull())
    s = W.sessionize(r, "id", "timestamp", gap_s, parts=[
        F.max("timestamp").alias("_last"), F.min(F.struct(*ARRIVAL, "timestamp")).alias("_first"), F.min("temperature").alias("temperature")])
    g = s.groupBy("id", "session_start").agg(F.max("_last").alias("_last"), F.min("_first")["timestamp"].alias("timestamp"),
                                             F.min("temperature").alias("temperature"))
    return g.select("id", F.timestamp_seconds("session_start").alias("session_start"),
                    F.timestamp_seconds(F.col("_last") + gap_s).alias("session_end"),
                    "timestamp", "temperature")


SESSION_FIRST_MIN_SQL = """
WITH k AS (SELECT * FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL AND "timestamp" IS NOT NULL),
g AS (SELECT *, CASE WHEN lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) IS NULL
                       OR "timestamp" - lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) > 1
                     THEN 1 ELSE 0 END AS st
      FROM k),
s AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY "timestamp", seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, make_timestamp(min("timestamp") * 1000000) AS session_start,
       make_timestamp((max("timestamp") + 1) * 1000000) AS session_end,
       first("timestamp" ORDER BY arrived_at, seq) AS "timestamp", min(temperature) AS temperature
FROM s GROUP BY id, sid
"""


def tumble_count_window_end(spark: SparkSession, data_dir: str, size_s: int = 10,
                            delay_s: float = 1.0) -> DataFrame:
    """Per sensor, readings per 10 s event-time tumbling window with its end (table DSL)."""
    r = readings(spark, data_dir).filter(F.col("id").isNotNull() & event_time_ok("timestamp"))
    x = WM.arrival_watermark(r, WM.seconds_to_micros("timestamp"), int(delay_s * US))
    x = x.withColumn("ts", F.timestamp_seconds("timestamp")).withColumn("tw", F.window("ts", f"{size_s} seconds"))
    kept = x.filter(F.col("watermark_us").isNull()
                    | (F.col("watermark_us") < F.unix_micros(F.col("tw.end")) - F.lit(1000)))
    return kept.groupBy("id", "tw").agg(F.count("id").alias("cnt")).select(
        "id", "cnt", F.col("tw.end").alias("window_end"))


def _count_window_sql(size_s: int, slide_s: int) -> str:
    copies = -(-size_s // slide_s)
    return f"""
WITH r AS (
  SELECT *, "timestamp" * 1000000 AS ev FROM readings
  WHERE id IS NOT NULL AND "timestamp" >= 946684800 AND "timestamp" < 4102444800),
w AS (
  SELECT *, max(ev) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 1000000 AS wm
  FROM r),
x AS (SELECT w.*, ("timestamp" // {slide_s}) * {slide_s} - k * {slide_s} AS ws FROM w, range(0, {copies}) t(k))
SELECT id, count(*) AS cnt, to_timestamp(ws + {size_s}) AS window_end
FROM x WHERE ws + {size_s} > "timestamp" AND (wm IS NULL OR wm < (ws + {size_s}) * 1000000 - 1000)
GROUP BY id, ws
"""


TUMBLE_COUNT_WINDOW_END_SQL = _count_window_sql(10, 10)

#: Spark SQL of :func:`hop_count_window_end` over a view with ``id, ts, watermark``.
HOP_COUNT_SPARK_SQL = """
SELECT id, count(*) AS cnt, w.end AS window_end
FROM (SELECT id, window(ts, '{size} seconds', '{slide} seconds') AS w, watermark FROM {view})
WHERE watermark IS NULL OR watermark < w.end - INTERVAL 1 MILLISECOND
GROUP BY id, w
"""


def hop_count_window_end(spark: SparkSession, data_dir: str, size_s: int = 10, slide_s: int = 4,
                         delay_s: float = 1.0, view: str = "hop_readings") -> DataFrame:
    """Per sensor, readings per 10 s window sliding every 4 s with its end, through SQL.

    The watermark is attached first (a distributed prefix maximum), then the
    windowed count is plain Spark SQL over a view.
    """
    r = readings(spark, data_dir).filter(F.col("id").isNotNull() & event_time_ok("timestamp"))
    x = WM.arrival_watermark(r, WM.seconds_to_micros("timestamp"), int(delay_s * US))
    x.select("id", F.timestamp_seconds("timestamp").alias("ts"),
             F.timestamp_micros("watermark_us").alias("watermark")).createOrReplaceTempView(view)
    return spark.sql(HOP_COUNT_SPARK_SQL.format(size=size_s, slide=slide_s, view=view))


HOP_COUNT_WINDOW_END_SQL = _count_window_sql(10, 4)


# --------------------------------------------------------------------------- processing time

def _processing(spark: SparkSession, data_dir: str, size: str) -> DataFrame:
    r = readings(spark, data_dir).filter(F.col("temperature").isNotNull())
    return W.processing_windows(r, size, None, "id", "arrived_at")


def processing_tumbling_min(spark: SparkSession, data_dir: str, size: str = "15 seconds") -> DataFrame:
    """15 s processing-time windows per sensor: last arrival's timestamp, minimum temperature."""
    g = _processing(spark, data_dir, size).groupBy("id", "window").agg(*W.last_min())
    return g.select("id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "timestamp", "temperature")


def processing_sliding_min(spark: SparkSession, data_dir: str, size: str = "15 seconds",
                           slide: str = "5 seconds") -> DataFrame:
    """15 s processing-time windows every 5 s per sensor: last arrival's timestamp, minimum."""
    size_us, slide_us = (pd.Timedelta(t) // pd.Timedelta(microseconds=1) for t in (size, slide))
    r = readings(spark, data_dir).filter(F.col("id").isNotNull() & F.col("temperature").isNotNull())
    win = W.event_window_blocks(r.withColumn("_at", F.unix_micros("arrived_at")), "id", "_at", size_us, slide_us,
                                rows=readings(spark, data_dir).count())
    g = win.groupBy("id", "_block", "window_start_us").agg(*W.last_min())
    return g.select("id", F.timestamp_micros("window_start_us").alias("window_start"),
                    F.timestamp_micros(F.col("window_start_us") + F.lit(size_us)).alias("window_end"), "timestamp", "temperature")


def processing_tumbling_avg(spark: SparkSession, data_dir: str, size: str = "15 seconds") -> DataFrame:
    """Mean temperature per sensor and 15 s processing-time window (mergeable sum and count)."""
    g = _processing(spark, data_dir, size).groupBy("id", "window").agg(
        F.avg("temperature").alias("avg_temperature"))
    return g.select("id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "avg_temperature")


def _processing_sql(size_us: int, slide_us: int, agg: str) -> str:
    copies = -(-size_us // slide_us)
    return f"""
WITH r AS (SELECT *, epoch_us(arrived_at) AS pt FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL),
x AS (SELECT r.*, (pt // {slide_us}) * {slide_us} - k * {slide_us} AS ws FROM r, range(0, {copies}) t(k))
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + {size_us}) AS window_end, {agg}
FROM x WHERE ws + {size_us} > pt GROUP BY id, ws
"""


_LAST_MIN = 'last("timestamp" ORDER BY arrived_at, seq) AS "timestamp", min(temperature) AS temperature'
PROCESSING_TUMBLING_MIN_SQL = _processing_sql(15_000_000, 15_000_000, _LAST_MIN)
PROCESSING_SLIDING_MIN_SQL = _processing_sql(15_000_000, 5_000_000, _LAST_MIN)
PROCESSING_TUMBLING_AVG_SQL = _processing_sql(15_000_000, 15_000_000, "avg(temperature) AS avg_temperature")
