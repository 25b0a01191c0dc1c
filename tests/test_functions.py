"""Column expressions: Java-compatible split, length and hash, number text, line parsing, decoding."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from thermocline.functions import text as X
from thermocline.functions import udf as U
from thermocline.functions.udf import java_hash_series, java_split_py


def _col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_java_split_edges(spark):
    rows = _col(spark, [" a  b  ", "", "  ", None, "x y", "a"]).select(
        "s", X.java_split("s", " ").alias("t")).collect()
    got = {r.s: r.t for r in rows}
    assert got[" a  b  "] == ["", "a", "", "b"]
    assert got[""] == [""]
    assert got["  "] == []
    assert got[None] is None
    assert got["x y"] == ["x", "y"]


def test_java_split_matches_plain_python_split(spark):
    rnd = random.Random(7)
    values = ["".join(rnd.choice("ab_ ") for _ in range(rnd.randint(0, 8))) for _ in range(300)]
    rows = _col(spark, values).select("s", X.java_split("s", "_").alias("t")).collect()
    for r in rows:
        assert r.t == java_split_py(r.s, "_"), r.s


def test_utf16_length(spark):
    rows = _col(spark, ["", "abc", "😀", "１２", "é"]).select("s", X.utf16_length("s").alias("n")).collect()
    assert {r.s: r.n for r in rows} == {"": 0, "abc": 3, "😀": 2, "１２": 2, "é": 1}


def test_string_hash_known_values(spark):
    ids = ["", "hello", "😀", "polygenelubricants", "sensor_1", "sensor_6", "sensor_7", "sensor_10", None]
    rows = _col(spark, ids, "id string").select("id", X.scaled_hash("id").alias("h")).collect()
    got = {r.id: r.h for r in rows}
    assert got[""] == 0
    assert got["hello"] == 121969656
    assert got["😀"] == 2180665
    assert got["polygenelubricants"] == -2147483648
    assert (got["sensor_1"], got["sensor_6"], got["sensor_7"], got["sensor_10"]) == \
        (1552401513, 1552401520, 1552401521, 579159025)
    assert got[None] is None


def test_string_hash_random_strings(spark):
    rnd = random.Random(3)
    values = []
    for _ in range(500):
        n = rnd.randint(0, 20)
        values.append("".join(chr(rnd.choice([rnd.randint(32, 126), rnd.randint(0x80, 0xD7FF),
                                                rnd.randint(0x10000, 0x10FFFF)])) for _ in range(n)))
    pdf = _col(spark, values, "id string").select("id", X.java_string_hash("id").alias("h")).toPandas()
    assert pdf["h"].astype("int64").tolist() == java_hash_series(pdf["id"]).astype("int64").tolist()


def _plain(v: float) -> str:
    r = repr(v)
    if "e" in r:
        d = format(Decimal(r), "f")
        return d if "." in d else d + ".0"
    return r


@pytest.mark.parametrize("values", [
    [31.0, 1e7, 12345678.9, 0.001, 0.0009, -2.5e10, -127.0, 85.0, 0.1, 9999999.0, 3e10, -0.0, 24.39],
])
def test_double_text_shortest_plain(spark, values):
    rnd = random.Random(5)
    values = values + [round(rnd.uniform(-200, 200), 2) for _ in range(500)]
    rows = _col(spark, values, "v double").select("v", X.double_text("v").alias("t")).collect()
    for r in rows:
        assert r.t == _plain(r.v), (r.v, r.t)


def test_parse_reading_fields(spark):
    # Made-up lines, most of them deliberately malformed, for this test.
    lines = ["a,1,2.0,x", "a,1", "a,x,2.0", "s,+12, 31. \r", "s, 12,3", "s,12,.5e3",
             "s,99999999999999999999,1", "s,1,NaN", "id,timestamp,temperature", "", "s;1;2.0", "s,1,N/A"]
    rows = _col(spark, lines).select("s", X.parse_reading_fields("s").alias("p")).collect()
    got = {r.s: r.p for r in rows}
    assert tuple(got["a,1,2.0,x"]) == ("a", 1, 2.0)
    assert tuple(got["s,+12, 31. \r"]) == ("s", 12, 31.0)
    assert tuple(got["s,12,.5e3"]) == ("s", 12, 500.0)
    for bad in ["a,1", "a,x,2.0", "s, 12,3", "s,99999999999999999999,1", "s,1,NaN",
                "id,timestamp,temperature", "", "s;1;2.0", "s,1,N/A"]:
        assert got[bad] is None, bad


def test_decode_utf8_replaces_invalid_bytes(spark):
    # Made-up byte strings with deliberately broken UTF-8 sequences, for this test.
    raw = [b"a\xffb\xe2\x82", b"\xc3\x28x", b"\xf0\x9f\x98", b"ok", b""]
    df = spark.createDataFrame([(bytearray(b),) for b in raw], "v binary")
    got = [r.d for r in df.select(X.decode_utf8("v").alias("d")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in raw]


def test_format_reading_and_csv_field(spark):
    df = spark.createDataFrame([("sensor_7", 1547718202, 31.0), (None, None, None), ('a,"b', 1, 1e7)],
                               "id string, timestamp long, temperature double")
    rows = df.select(X.format_reading().alias("line"), X.csv_field("id").alias("f")).collect()
    assert rows[0].line == "SensorReading(sensor_7,1547718202,31.0)"
    assert rows[1].line == "SensorReading(null,null,null)"
    assert rows[2].line == 'SensorReading(a,"b,1,10000000.0)'
    assert rows[2].f == '"a,""b"'


def test_saturating_casts(spark):
    df = spark.createDataFrame([(1e300,), (-1e300,), (float("nan"),), (-3.9,), (None,)], "v double")
    rows = df.select(X.saturating_int(F.col("v")).alias("i"), X.saturating_long(F.col("v")).alias("l")).collect()
    assert [r.i for r in rows] == [2147483647, -2147483648, 0, -3, None]
    assert [r.l for r in rows] == [9223372036854775807, -9223372036854775808, 0, -3, None]


def test_user_aggregates_merge_a_hot_key_from_many_partitions(spark):
    from thermocline.functions import udf as U
    df = spark.range(3000, numPartitions=7).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('s', id % 500) END AS id", "CAST(id AS DOUBLE) AS t")
    want = {r.id: (r.mean, r.top) for r in df.groupBy("id").agg(F.avg("t").alias("mean"), F.max("t").alias("top")).collect()}
    for held in (2, 100_000):
        mean = U.aggregate_by_key(df, "id", "t", U.AverageTemperature(), held_keys=held).collect()
        assert {r.id: r.result for r in mean} == {k: pytest.approx(v[0]) for k, v in want.items()} and len(mean) == len(want)
        top = U.flat_aggregate_by_key(df, "id", "t", U.TopTwoTemperatures(), held_keys=held).filter("rank = 1").collect()
        assert {r.id: r.temp for r in top} == {k: v[1] for k, v in want.items()} and len(top) == len(want)


def test_scalar_user_function_from_columns_and_sql(spark):
    from thermocline.functions import udf as U
    from thermocline.functions.text import scaled_hash
    hashed = U.scaled_hash_udf(1.23)
    U.register_scalar(spark, "scaled_hash_of", hashed)
    df = spark.createDataFrame([("sensor_1",), ("",), (None,), ("\U0001F600",)], "id string")
    df.createOrReplaceTempView("ids")
    want = [r[0] for r in df.select(scaled_hash("id", 1.23)).collect()]
    assert [r[0] for r in df.select(hashed("id")).collect()] == want
    assert [r[0] for r in spark.sql("SELECT scaled_hash_of(id) FROM ids").collect()] == want


@udtf(returnType="n int, last boolean")
class CountAndTell:
    """Returns nothing for some values and a last row when it ends."""

    def __init__(self):
        self.seen = 0

    def eval(self, values: list, skip: int):
        self.seen += len(values)
        return None if len(values) == skip else iter([(len(values), False)])

    def terminate(self):
        yield self.seen, True


def test_table_functions_keep_their_whole_contract(spark):
    """Made-up rows for a function without rows for a value, with a last row, and over a column of arrays."""
    df = spark.createDataFrame([(1, [1, 2]), (2, [3]), (3, [1, 2]), (4, None)], "seq long, v array<int>")
    got = sorted(tuple(r) for r in U.with_table_function(df, "v", CountAndTell, 1).select("seq", "n", "last").collect())
    assert [r for r in got if not r[2]] == [(1, 2, False), (3, 2, False)]
    assert any(r[2] for r in got) and 4 not in {r[0] for r in got}  # the last row comes once for each task
