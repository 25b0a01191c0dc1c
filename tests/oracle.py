"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` over the folder's tables; timestamps come back as epoch microseconds."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = []
    for c, t in zip(rel.columns, rel.types):
        q = '"' + c.replace('"', '""') + '"'
        cols.append(f"epoch_us({q}) AS {q}" if "TIMESTAMP" in str(t) else q)
    pdf = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").df()
    for c in pdf.columns:
        if pd.api.types.is_integer_dtype(pdf[c]) or (pdf[c].dtype == float and pdf[c].isna().all()):
            pdf[c] = pdf[c].astype("Int64")
    return pdf


def spark_rows(spark_df) -> pd.DataFrame:
    """Collect a Spark result; timestamps as epoch microseconds (far-future values survive)."""
    from pyspark.sql import functions as F
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp"
            else F.col(f.name) for f in spark_df.schema.fields]
    pdf = spark_df.select(*cols).toPandas()
    for f in spark_df.schema.fields:
        if f.dataType.typeName() in ("long", "integer", "short", "byte", "timestamp"):
            pdf[f.name] = pdf[f.name].astype("Int64")
    return pdf


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _cell_equal(a, b, rel: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if isinstance(a, float) or isinstance(b, float):
        if b is None or (isinstance(b, float) and math.isnan(b)):
            return False
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _row_key(row) -> list:
    out = []
    for v in row:
        if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.9e}"))
        else:
            out.append((0, str(v)))
    return out


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    got = _norm(spark_rows(spark_df))
    want = _norm(duck(sql, data_dir))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    cols = list(got.columns)

    gs = got.astype(object).where(got.notna(), None)
    ws = want.astype(object).where(want.notna(), None)
    gs = sorted(map(tuple, gs.values.tolist()), key=_row_key)
    ws = sorted(map(tuple, ws.values.tolist()), key=_row_key)
    for i, (a, b) in enumerate(zip(gs, ws)):
        for c, x, y in zip(cols, a, b):
            assert _cell_equal(x, y, rel), f"row {i} col {c}: spark {a} vs sql {b}"
    return len(gs)
