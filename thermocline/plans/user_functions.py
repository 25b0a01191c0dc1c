"""Jobs that run user-defined functions, next to their native equivalents.

The native forms are what the other jobs use; these show the extension points
(scalar, table, aggregate and table-aggregate functions) on the same data, in the
column-expression API and in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions import udf as U
from thermocline.operators.lateral import lateral_split
from thermocline.plans.aggregation import TWO_HIGHEST_TEMPERATURES_SQL
from thermocline.sources.tables import readings


def lateral_id_split(spark: SparkSession, data_dir: str, separator: str = "_") -> DataFrame:
    """Each reading joined laterally with the pieces of its id: (id, ts, word, length) rows."""
    r = readings(spark, data_dir).withColumnRenamed("timestamp", "ts")
    return lateral_split(r, "id", separator, keep=("seq", "id", "ts"))


LATERAL_ID_SPLIT_SQL = r"""
WITH t AS (
  SELECT seq, id, "timestamp" AS ts,
         CASE WHEN id = '' THEN [''] WHEN rtrim(id, '_') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(id, '_'), '_') END AS parts
  FROM readings WHERE id IS NOT NULL)
SELECT seq, id, ts, position, word,
       CAST(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM (SELECT seq, id, ts, CAST(unnest(range(len(parts))) AS INTEGER) AS position, unnest(parts) AS word FROM t)
"""


def table_function_split(spark: SparkSession, data_dir: str, separator: str = "_") -> DataFrame:
    """The user table function ``split(id, sep)`` joined laterally to each reading (DSL form)."""
    r = readings(spark, data_dir).select("seq", "id", F.col("timestamp").alias("ts"))
    return U.with_table_function(r, "id", U.SplitTableFunction, separator)


TABLE_FUNCTION_SPLIT_SQL = LATERAL_ID_SPLIT_SQL


def table_function_split_sql(spark: SparkSession, data_dir: str, separator: str = "_",
                             view: str = "readings_view", name: str = "split_id") -> DataFrame:
    """The SQL form of :func:`table_function_split`: ``LATERAL split_id(id, sep)``."""
    spark.udtf.register(name, U.SplitTableFunction)
    readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT r.seq, r.id, r.timestamp AS ts, t.position, t.word, t.length "
        f"FROM {view} r, LATERAL {name}(r.id, :sep) t", args={"sep": separator})


def user_aggregate_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor by the user aggregate function (partial, then merged)."""
    r = readings(spark, data_dir)
    return U.aggregate_by_key(r, "id", "temperature", U.AverageTemperature(), out="avg_temp")


USER_AGGREGATE_AVERAGE_SQL = """
SELECT id, avg(temperature) AS avg_temp FROM readings WHERE id IS NOT NULL GROUP BY id
"""


def user_aggregate_average_sql(spark: SparkSession, data_dir: str, view: str = "readings_view",
                               name: str = "avg_temp") -> DataFrame:
    """The SQL form of :func:`user_aggregate_average`, the function registered for SQL."""
    spark.udf.register(name, U.grouped_agg_udf(U.AverageTemperature()))
    readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, {name}(temperature) AS avg_temp FROM {view} "
                     f"WHERE id IS NOT NULL GROUP BY id")


def table_aggregate_top2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's top two temperatures from the user table aggregate (two slots per key)."""
    r = readings(spark, data_dir).filter(F.col("temperature").isNotNull())
    out = U.flat_aggregate_by_key(r, "id", "temperature", U.TopTwoTemperatures())
    return out.select("id", "temp", F.col("rank").cast("int"))


#: The user table aggregate must equal the native top two.
TABLE_AGGREGATE_TOP2_SQL = TWO_HIGHEST_TEMPERATURES_SQL
