"""Run a function over whole texts in Arrow batches, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARROW = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(),
         "runs": pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))}
SPARK = {"long": T.LongType(), "double": T.DoubleType(), "string": T.StringType(), "binary": T.BinaryType(), "boolean": T.BooleanType(),
         "runs": T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))}
#: Bytes of text that become Python objects at the same time; a longer text is handled alone.
AT_ONCE = 2 << 20


def slices(texts: pa.Array, at_once: int = AT_ONCE) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive runs of texts with about ``at_once`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = total = 0
    for i, n in enumerate(sizes):
        if i > start and total + n > at_once:
            yield start, i - start
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield start, len(sizes) - start


def map_texts(docs: DataFrame, id_col: str, text_col: str, columns: dict[str, str],
              prepare: Callable[[], Callable[[list[str]], list]]) -> DataFrame:
    """The id of each row with ``columns`` (name to type) computed from its text; null texts are "".

    ``prepare`` runs once per task and returns the function that turns a list of texts into one list
    or array per column.
    """
    names = [id_col, *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for start, n in slices(batch.column(1)):
                part = batch.slice(start, n)
                values = compute(part.column(1).to_pylist())
                arrays = [pa.array(v, ARROW[kind]) for v, kind in zip(values, columns.values())]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names)

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *(T.StructField(n, SPARK[k]) for n, k in columns.items())])
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, schema)
