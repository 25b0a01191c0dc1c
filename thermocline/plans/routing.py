"""Jobs that project, filter, rename, tag, route and merge readings.

Each job reads the ``readings`` table of a data folder and returns a lazy
DataFrame; none of them shuffles. The ``*_SQL`` constants state the same results
in plain SQL over the table (used as independent checks in the test suite).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.text import scaled_hash
from thermocline.operators import projections as P
from thermocline.sources.tables import readings


def sql_view_filter(spark: SparkSession, data_dir: str, sensor: str = "sensor_1",
                    view: str = "readings_view") -> DataFrame:
    """One sensor's id and temperature, selected with SQL over a named view.

    The view name is registered (or replaced) in the session; the query is plain
    Spark SQL. :func:`sensor_filter_dsl` is the same query as column expressions.
    """
    readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, id, temperature FROM {view} WHERE id = :sensor",
                     args={"sensor": sensor})


def sensor_filter_dsl(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """The column-expression form of :func:`sql_view_filter`."""
    return P.filter_key(readings(spark, data_dir), sensor).select("seq", "id", "temperature")


SQL_VIEW_FILTER_SQL = """
SELECT seq, id, temperature FROM readings WHERE id = 'sensor_1'
"""


def rename_reorder_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields chosen by name and renamed: timestamp as ts, id as myId, then temperature."""
    return P.rename_fields(readings(spark, data_dir),
                           [("timestamp", "ts"), ("id", "myId"), ("temperature", "temperature")],
                           keep=["seq"])


RENAME_REORDER_COLUMNS_SQL = """
SELECT seq, "timestamp" AS ts, id AS myId, temperature FROM readings
"""


def positional_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record ``(id, timestamp, temperature)`` renamed by position to ``myId, ts``; the rest dropped."""
    return P.fields_by_position(readings(spark, data_dir), ["myId", "ts"],
                                record=["id", "timestamp", "temperature"])


POSITIONAL_SCHEMA_SQL = """
SELECT id AS myId, "timestamp" AS ts FROM readings
"""


def high_low_split_select(spark: SparkSession, data_dir: str, threshold: float = 30.0,
                          select: Sequence[str] = ("high", "low")) -> DataFrame:
    """Readings tagged ``high`` (temperature >= threshold) or ``low``; the selected tags kept."""
    tagged = P.tag_high_low(readings(spark, data_dir), threshold)
    return P.select_tags(tagged, select).select("seq", "id", "temperature", "tag")


HIGH_LOW_SPLIT_SELECT_SQL = """
SELECT seq, id, temperature, CASE WHEN temperature >= 30.0 THEN 'high' ELSE 'low' END AS tag
FROM readings WHERE temperature IS NOT NULL
"""


def low_temperature_side_output(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Readings routed to ``main`` (>= threshold) or the side output ``low-temp``."""
    routed = P.route_channels(readings(spark, data_dir), threshold)
    return routed.select("seq", "channel", "id", "timestamp", "temperature")


LOW_TEMPERATURE_SIDE_OUTPUT_SQL = """
SELECT seq, CASE WHEN temperature >= 30.0 THEN 'main' ELSE 'low-temp' END AS channel,
       id, "timestamp", temperature
FROM readings WHERE temperature IS NOT NULL
"""


def union_high_low_all(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """The high stream, the low stream and the full stream merged, duplicates kept."""
    r = readings(spark, data_dir).select("seq", "id", "timestamp", "temperature")
    high, low = F.col("temperature") >= threshold, F.col("temperature") < threshold
    return P.merge_selections(r, high, low, F.lit(True))


UNION_HIGH_LOW_ALL_SQL = """
SELECT seq, id, "timestamp", temperature FROM readings WHERE temperature >= 30.0
UNION ALL SELECT seq, id, "timestamp", temperature FROM readings WHERE temperature < 30.0
UNION ALL SELECT seq, id, "timestamp", temperature FROM readings
"""


def connect_high_low_status(spark: SparkSession, data_dir: str, threshold: float = 30.0,
                            high_label: str = "warning", low_label: str = "normal") -> DataFrame:
    """High ``(id, temperature)`` pairs and low whole readings mapped to ``(id, temperature, status)``."""
    r = readings(spark, data_dir)
    high = r.filter(F.col("temperature") >= threshold).select("seq", "id", "temperature")
    low = r.filter(F.col("temperature") < threshold)
    return P.connect_map(
        high, low,
        [F.col("seq"), F.col("id"), F.col("temperature"), F.lit(high_label).alias("status")],
        [F.col("seq"), F.col("id"), F.col("temperature"), F.lit(low_label).alias("status")])


CONNECT_HIGH_LOW_STATUS_SQL = """
SELECT seq, id, temperature, CASE WHEN temperature >= 30.0 THEN 'warning' ELSE 'normal' END AS status
FROM readings WHERE temperature IS NOT NULL
"""


def event_time_column(spark: SparkSession, data_dir: str, unit: str = "seconds") -> DataFrame:
    """Readings with an appended event-time attribute ``ts`` from the epoch timestamp."""
    r = readings(spark, data_dir).select("seq", "id", "timestamp", "temperature")
    return P.event_time(r, "timestamp", unit, "ts")


EVENT_TIME_COLUMN_SQL = """
SELECT seq, id, "timestamp", temperature, to_timestamp("timestamp") AS ts FROM readings
"""


def scaled_hash_function(spark: SparkSession, data_dir: str, factor: float = 1.23) -> DataFrame:
    """Each reading's id mapped by the scalar function ``(int)(hashCode(id) * factor)``."""
    r = readings(spark, data_dir)
    return r.select("seq", "id", F.col("timestamp").alias("ts"),
                    scaled_hash("id", factor).alias("hash_code"))
