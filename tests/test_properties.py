"""Laws: chunking never changes a result; DSL and SQL forms agree; equivalent operators agree."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from thermocline.plans import aggregation, keyed, routing, user_functions
from thermocline.sources.tables import readings


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def valid(spark, sf001):
    return readings(spark, sf001).filter(F.col("id").isNotNull() & F.col("temperature").isNotNull())


def test_dsl_and_sql_forms_agree(spark, sf001):
    same_rows(routing.sql_view_filter(spark, sf001), routing.sensor_filter_dsl(spark, sf001))
    same_rows(aggregation.readings_per_sensor(spark, sf001), aggregation.readings_per_sensor_sql(spark, sf001))
    same_rows(keyed.over_rows_count_avg(spark, sf001), keyed.over_rows_count_avg_sql(spark, sf001))
    same_rows(user_functions.table_function_split(spark, sf001),
              user_functions.table_function_split_sql(spark, sf001))


def test_user_average_dsl_sql_and_builtin(spark, sf001):
    dsl = {r.id: r.avg_temp for r in user_functions.user_aggregate_average(spark, sf001).collect()}
    sql = {r.id: r.avg_temp for r in user_functions.user_aggregate_average_sql(spark, sf001).collect()}
    builtin = {r.id: r.a for r in readings(spark, sf001).filter("id IS NOT NULL").groupBy("id")
               .agg(F.avg("temperature").alias("a")).collect()}
    assert dsl.keys() == sql.keys() == builtin.keys()
    for k in dsl:
        if builtin[k] is None:
            assert dsl[k] is None and sql[k] is None
        else:
            assert dsl[k] == pytest.approx(builtin[k]) and sql[k] == pytest.approx(builtin[k])


def test_channels_partition_the_input(spark, sf001):
    routed = routing.low_temperature_side_output(spark, sf001)
    n = readings(spark, sf001).filter("temperature IS NOT NULL").count()
    assert routed.count() == n
    assert routed.select("seq").distinct().count() == n


def test_applying_a_change_stream_gives_the_batch_count(spark, sf001):
    changes = keyed.retract_stream_count(spark, sf001)
    net = changes.groupBy("id").agg(F.sum(F.when(F.col("is_add"), F.col("cnt")).otherwise(-F.col("cnt")))
                                    .alias("cnt"))
    same_rows(net, aggregation.readings_per_sensor(spark, sf001))


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_native_plans_have_no_python_and_no_single_partition(spark, sf001):
    for job in (keyed.rolling_coldest_reading, keyed.retract_stream_top2, keyed.temperature_jump_alert):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan
        assert "SinglePartition" not in plan
