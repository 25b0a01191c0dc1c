"""Per-sensor aggregates: counts, means, top two, approximate median."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocline.operators import aggregates as A
from thermocline.sources.tables import readings


def readings_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor id (exact ids; repeated readings and null temperatures counted)."""
    return A.count_per_key(readings(spark, data_dir), "id", "cnt")


def readings_per_sensor_sql(spark: SparkSession, data_dir: str, view: str = "readings_view") -> DataFrame:
    """The SQL form of :func:`readings_per_sensor` over a named view."""
    readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, count(id) AS cnt FROM {view} WHERE id IS NOT NULL GROUP BY id")


READINGS_PER_SENSOR_SQL = """
SELECT id, count(*) AS cnt FROM readings WHERE id IS NOT NULL GROUP BY id
"""


def two_highest_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's highest and second-highest temperature as ranks 1 and 2 (lowest double pads)."""
    return A.top2_per_key(readings(spark, data_dir), "id", "temperature", value_out="temp")


TWO_HIGHEST_TEMPERATURES_SQL = """
WITH r AS (
  SELECT id, temperature,
         row_number() OVER (PARTITION BY id ORDER BY temperature DESC) AS rn
  FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL)
SELECT id, max(temperature) AS temp, 1 AS rank FROM r GROUP BY id
UNION ALL
SELECT id, coalesce(max(CASE WHEN rn = 2 THEN temperature END), -1.7976931348623157e308) AS temp, 2 AS rank
FROM r GROUP BY id
"""


def approx_median_temperature(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per sensor: exact reading count and a median temperature within 1/accuracy rank error."""
    return A.approx_median_per_key(readings(spark, data_dir), "id", "temperature", accuracy)
