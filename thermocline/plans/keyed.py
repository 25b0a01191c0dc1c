"""Per-sensor jobs in arrival order: rolling reduces, change streams, alerts, count and row windows.

Arrival order is ``(arrived_at, seq)``. Every job here is built on the chunked
keyed scan, so the hot sensor is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators import rolling as R
from thermocline.operators import windows as W
from thermocline.sources.tables import readings


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir).filter(F.col("id").isNotNull() & F.col("temperature").isNotNull())


def rolling_coldest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reading, the sensor's coldest reading so far (ties: earliest arrival)."""
    out = R.rolling_min_by(_valid(spark, data_dir), "id", "temperature", carry_cols=["timestamp"])
    return out.select("seq", "id", F.col("min_row.seq").alias("min_seq"),
                      F.col("min_row.timestamp").alias("min_timestamp"),
                      F.col("min_row.v").alias("min_temperature"))


ROLLING_COLDEST_READING_SQL = """
WITH r AS (SELECT * FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL),
m AS (
  SELECT seq, id,
         min({'t': temperature, 'a': arrived_at, 's': seq, 'ts': "timestamp"})
           OVER (PARTITION BY id ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) AS b
  FROM r)
SELECT seq, id, b.s AS min_seq, b.ts AS min_timestamp, b.t AS min_temperature FROM m
"""


def rolling_min_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling reduce per sensor: (id, timestamp + 1, minimum so far); the first reading unchanged."""
    out = R.rolling_reduce_min(_valid(spark, data_dir), "id", "temperature", "timestamp")
    return out.select("seq", "id", "timestamp", "temperature")


ROLLING_MIN_REDUCE_SQL = """
WITH r AS (SELECT * FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL),
m AS (
  SELECT seq, id, "timestamp", temperature,
         row_number() OVER (PARTITION BY id ORDER BY arrived_at, seq) AS rn,
         min(temperature) OVER (PARTITION BY id ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) AS mn
  FROM r)
SELECT seq, id,
       CASE WHEN rn = 1 THEN "timestamp" ELSE "timestamp" + 1 END AS "timestamp",
       CASE WHEN rn = 1 THEN temperature ELSE mn END AS temperature
FROM m
"""


def retract_stream_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor count as additions and retractions, one change set per arriving reading."""
    r = readings(spark, data_dir).filter(F.col("id").isNotNull())
    return R.retract_count(r, "id").select("seq", "is_add", "id", "cnt")


RETRACT_STREAM_COUNT_SQL = """
WITH m AS (
  SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY arrived_at, seq) AS n
  FROM readings WHERE id IS NOT NULL)
SELECT seq, true AS is_add, id, n AS cnt FROM m
UNION ALL
SELECT seq, false AS is_add, id, n - 1 AS cnt FROM m WHERE n > 1
"""


def retract_stream_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor running mean as a change stream; an unchanged mean emits nothing."""
    out = R.retract_average(_valid(spark, data_dir), "id", "temperature")
    return out.select("seq", "is_add", "id", F.col("avg_value").alias("avg_temp"))


RETRACT_STREAM_AVERAGE_SQL = """
WITH r AS (SELECT *, CAST(temperature AS DECIMAL(18,2)) AS d FROM readings
           WHERE id IS NOT NULL AND temperature IS NOT NULL),
m AS (
  SELECT seq, id, d,
         row_number() OVER w AS n,
         sum(d) OVER (PARTITION BY id ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) AS s
  FROM r WINDOW w AS (PARTITION BY id ORDER BY arrived_at, seq))
SELECT seq, true AS is_add, id, CAST(s AS DOUBLE) / n AS avg_temp FROM m
WHERE n = 1 OR d * (n - 1) <> s - d
UNION ALL
SELECT seq, false AS is_add, id, CAST(s - d AS DOUBLE) / (n - 1) AS avg_temp FROM m
WHERE n > 1 AND d * (n - 1) <> s - d
"""


def retract_stream_top2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's top two as a change stream: retract both old ranks, add both new ones."""
    out = R.retract_top2(_valid(spark, data_dir), "id", "temperature")
    return out.select("seq", "is_add", F.col("rank").cast("int"), "id", F.col("top_value").alias("temp"))


RETRACT_STREAM_TOP2_SQL = """
WITH m AS (
  SELECT seq, id, arrived_at,
         max(temperature, 2) OVER (PARTITION BY id ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) AS top
  FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL),
p AS (
  SELECT seq, id, t1, t2, lag(t1) OVER w AS p1, lag(t2) OVER w AS p2, row_number() OVER w AS n
  FROM (SELECT seq, id, arrived_at, top[1] AS t1, coalesce(top[2], -1.7976931348623157e308) AS t2 FROM m)
  WINDOW w AS (PARTITION BY id ORDER BY arrived_at, seq)),
c AS (SELECT * FROM p WHERE n = 1 OR t1 <> p1 OR t2 <> p2)
SELECT seq, true AS is_add, 1 AS rank, id, t1 AS temp FROM c
UNION ALL SELECT seq, true, 2, id, t2 FROM c
UNION ALL SELECT seq, false, 1, id, p1 FROM c WHERE n > 1
UNION ALL SELECT seq, false, 2, id, p2 FROM c WHERE n > 1
"""


def keyed_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-sensor value, map and reducing state of the state-demo reduce."""
    out = R.keyed_state_snapshot(_valid(spark, data_dir), "id", "temperature", "timestamp")
    return out.select("id", "readings", "value_state", "map_sensor_1",
                      "reduced_timestamp", "reduced_temperature")


KEYED_STATE_SNAPSHOT_SQL = """
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, seq) AS n
  FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL)
SELECT id, count(*) AS readings,
       max(CASE WHEN n > 1 THEN 0.0 END)::DOUBLE AS value_state,
       max(CASE WHEN n > 1 THEN 1.0 END)::DOUBLE AS map_sensor_1,
       last("timestamp" ORDER BY n) FILTER (WHERE n > 1) AS reduced_timestamp,
       min(CASE WHEN n > 1 THEN temperature END) AS reduced_temperature
FROM m GROUP BY id
"""


def temperature_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Alerts where consecutive readings of a sensor differ by at least ``threshold``."""
    out = R.jump_alerts(_valid(spark, data_dir), threshold, "id", "temperature")
    return out.select("seq", "id", "previous", "current")


TEMPERATURE_JUMP_ALERT_SQL = """
WITH m AS (
  SELECT seq, id, temperature AS current,
         lag(temperature) OVER (PARTITION BY id ORDER BY arrived_at, seq) AS previous
  FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL)
SELECT seq, id, previous, current FROM m
WHERE previous IS NOT NULL AND abs(current - previous) >= 10.0
"""


def over_rows_count_avg(spark: SparkSession, data_dir: str, preceding: int = 2) -> DataFrame:
    """Per reading: count and mean over it and the two readings before it (event-time order)."""
    r = _valid(spark, data_dir).filter(F.col("timestamp").isNotNull())
    rows = W.row_blocks(r.select("seq", "id", "timestamp", "temperature"), preceding, "id", ("timestamp", "seq"))
    frame = W.last_rows(preceding, "id")
    return (rows.withColumn("cnt", F.count("temperature").over(frame))
            .withColumn("avg_temperature", F.avg("temperature").over(frame))
            .filter(~F.col("_copy")).select("seq", "id", "timestamp", "cnt", "avg_temperature"))


#: The Spark SQL form of :func:`over_rows_count_avg` over a view of readings.
OVER_ROWS_COUNT_AVG_SPARK_SQL = """
SELECT seq, id, `timestamp`,
       count(temperature) OVER w AS cnt,
       avg(temperature) OVER w AS avg_temperature
FROM {view}
WHERE id IS NOT NULL AND temperature IS NOT NULL AND `timestamp` IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY `timestamp`, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

OVER_ROWS_COUNT_AVG_SQL = """
SELECT seq, id, "timestamp",
       count(temperature) OVER w AS cnt,
       avg(temperature) OVER w AS avg_temperature
FROM readings
WHERE id IS NOT NULL AND temperature IS NOT NULL AND "timestamp" IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY "timestamp", seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def over_rows_count_avg_sql(spark: SparkSession, data_dir: str, view: str = "readings_view") -> DataFrame:
    """The SQL form of :func:`over_rows_count_avg` (a plain OVER window)."""
    readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(OVER_ROWS_COUNT_AVG_SPARK_SQL.format(view=view))


def count_window_min(spark: SparkSession, data_dir: str, size: int = 2) -> DataFrame:
    """Tumbling count windows of ``size`` readings per sensor: first timestamp, minimum temperature."""
    tagged = W.count_tumbling(_valid(spark, data_dir), size, "id")
    g = tagged.groupBy("id", "window_no").agg(
        F.count(F.lit(1)).alias("_rows"), *W.first_min("timestamp", "temperature"))
    return g.filter(F.col("_rows") == size).select("id", "window_no", "timestamp", "temperature")


COUNT_WINDOW_MIN_SQL = """
WITH m AS (
  SELECT *, (row_number() OVER (PARTITION BY id ORDER BY arrived_at, seq) - 1) // 2 AS window_no,
         row_number() OVER (PARTITION BY id ORDER BY arrived_at, seq) AS n
  FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL)
SELECT id, window_no, first("timestamp" ORDER BY n) AS "timestamp", min(temperature) AS temperature
FROM m GROUP BY id, window_no HAVING count(*) = 2
"""


def count_sliding_window_min(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    """On every ``slide``-th reading, the last ``size`` readings: first timestamp, minimum temperature."""
    rows = W.row_blocks(_valid(spark, data_dir).select("seq", "id", "timestamp", "temperature", "arrived_at"), size - 1, "id")
    frame = W.last_rows(size - 1, "id")
    return (rows.withColumn("_first", F.first("timestamp").over(frame)).withColumn("_lowest", F.min("temperature").over(frame))
            .filter(~F.col("_copy") & (F.col("_n") % slide == 0))
            .select("id", F.col("_n").alias("row_no"), F.col("_first").alias("timestamp"), F.col("_lowest").alias("temperature")))


COUNT_SLIDING_WINDOW_MIN_SQL = """
WITH m AS (
  SELECT id, "timestamp", temperature,
         row_number() OVER (PARTITION BY id ORDER BY arrived_at, seq) AS n
  FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL),
f AS (
  SELECT id, n AS row_no,
         first_value("timestamp") OVER w AS "timestamp",
         min(temperature) OVER w AS temperature
  FROM m WINDOW w AS (PARTITION BY id ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT id, row_no, "timestamp", temperature FROM f WHERE row_no % 2 = 0
"""
