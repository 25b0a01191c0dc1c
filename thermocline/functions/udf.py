"""User-defined functions: scalar, table, aggregate and table-aggregate extension points.

Native column expressions are the default everywhere; these hooks run the user's
Python where a job needs custom logic. All of them move data as Arrow batches.

* :func:`scalar_udf` wraps a vectorized ``pandas.Series -> pandas.Series`` function.
* :class:`SplitTableFunction` is a Python UDTF (``LATERAL f(col)`` in SQL).
* :class:`AggregateFunction` and :class:`TableAggregateFunction` are accumulator
  protocols (create, accumulate, merge, result/emit). :func:`aggregate_by_key`
  and :func:`flat_aggregate_by_key` run them in two phases: every input partition
  is reduced to one accumulator per key (``mapInPandas``), and only those partial
  accumulators are shuffled, sorted by key and merged as they stream by. A hot key
  therefore never sends all its rows to one Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.udtf import UserDefinedTableFunction

from thermocline.schema import LOWEST_DOUBLE


# --------------------------------------------------------------------------- scalar

def scalar_udf(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """A vectorized scalar function usable on columns and registrable for SQL."""
    return pandas_udf(fn, return_type)


def java_hash_series(s: pd.Series) -> pd.Series:
    """Java ``String.hashCode`` over a Series of strings (None stays None)."""
    def one(v: Any) -> Any:
        if v is None:
            return None
        h = 0
        data = v.encode("utf-16-be", "surrogatepass")
        for i in range(0, len(data), 2):
            h = (31 * h + ((data[i] << 8) | data[i + 1])) & 0xFFFFFFFF
        return h - (1 << 32) if h >= (1 << 31) else h
    return s.map(one)


def scaled_hash_udf(factor: float = 1.23) -> Callable[..., Column]:
    """The scalar user function ``(int)(hashCode(s) * factor)`` as a pandas UDF."""
    def scaled(s: pd.Series) -> pd.Series:
        h = java_hash_series(s).astype("float64") * factor
        clipped = h.clip(-2147483648.0, 2147483647.0)
        return clipped.map(lambda v: None if pd.isna(v) else int(v)).astype("Int32")
    return pandas_udf(scaled, "int")


def register_scalar(spark: SparkSession, name: str, fn: Callable[..., Column]) -> None:
    """Make a scalar UDF callable from SQL as ``name(...)``."""
    spark.udf.register(name, fn)


# --------------------------------------------------------------------------- table function

def java_split_py(s: str, sep: str) -> list[str]:
    """Java ``String.split`` with a literal separator: trailing empty pieces dropped."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@udtf(returnType="position int, word string, length int")
class SplitTableFunction:
    """Table function: the pieces of a string split on a literal separator.

    Yields ``(position, word, length)`` per piece, ``length`` in UTF-16 code units;
    a null string yields nothing.
    """

    def eval(self, s: str | None, sep: str):
        if s is None:
            return
        for i, w in enumerate(java_split_py(s, sep)):
            yield i, w, len(w.encode("utf-16-be", "surrogatepass")) // 2


def with_table_function(df: DataFrame, column: str, function: UserDefinedTableFunction, *args: Any) -> DataFrame:
    """Each row joined with the rows that a table function returns for its ``column`` and ``args``.

    Spark's lateral call runs the function once per distinct value, so a frequent value costs no more
    than a rare one; the function must be deterministic. Rows for which it returns nothing, and rows
    without a value, are left out.
    """
    values = df.select(F.col(column).alias("_value")).filter("_value IS NOT NULL").distinct()
    called = values.lateralJoin(function(F.col("_value").outer(), *map(F.lit, args)))
    return df.join(called, df[column] == called["_value"]).drop("_value")


# --------------------------------------------------------------------------- aggregates

class AggregateFunction:
    """Accumulator protocol of a user aggregate function.

    ``accumulator`` lists the accumulator's fields as ``(name, spark type)``;
    ``accumulate`` folds a batch of values (a ``pandas.Series``) into it, ``merge``
    combines two accumulators and ``result`` gives the final value.
    """

    accumulator: Sequence[tuple[str, str]] = ()
    result_type: str = "double"

    def create(self) -> tuple:
        raise NotImplementedError

    def accumulate(self, acc: tuple, values: pd.Series) -> tuple:
        raise NotImplementedError

    def merge(self, a: tuple, b: tuple) -> tuple:
        raise NotImplementedError

    def result(self, acc: tuple) -> Any:
        raise NotImplementedError

    def partial(self, pdf: pd.DataFrame, key: str, value: str) -> pd.DataFrame:
        """Accumulators of one batch, one row per key (override to vectorize).

        The default folds each key's values with :meth:`accumulate`.
        """
        names = [n for n, _ in self.accumulator]
        rows = [(k, *self.accumulate(self.create(), vals))
                for k, vals in pdf.groupby(key, sort=False, dropna=True)[value]]
        return pd.DataFrame(rows, columns=[key, *names])


class TableAggregateFunction(AggregateFunction):
    """A user aggregate that emits several rows per key; ``emit`` returns a list of row tuples."""

    output: Sequence[tuple[str, str]] = ()

    def emit(self, acc: tuple) -> list[tuple]:
        raise NotImplementedError


class AverageTemperature(AggregateFunction):
    """Mean of the non-null values from a ``(sum, count)`` accumulator; null when empty."""

    accumulator = (("sum", "double"), ("count", "long"))
    result_type = "double"

    def create(self) -> tuple:
        return (0.0, 0)

    def accumulate(self, acc: tuple, values: pd.Series) -> tuple:
        v = values.dropna()
        return (acc[0] + float(v.sum()), acc[1] + int(v.count()))

    def merge(self, a: tuple, b: tuple) -> tuple:
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc: tuple) -> Any:
        return None if acc[1] == 0 else acc[0] / acc[1]

    def partial(self, pdf: pd.DataFrame, key: str, value: str) -> pd.DataFrame:
        g = pdf.groupby(key, sort=False, dropna=True)[value]
        return pd.DataFrame({"sum": g.sum(min_count=0).astype("float64"),
                             "count": g.count().astype("int64")}).rename_axis(key).reset_index()


class TopTwoTemperatures(TableAggregateFunction):
    """Two slots starting at the lowest double; emits ``(first, 1)`` and ``(second, 2)``.

    A value above the first slot moves the first to the second; a value above only
    the second replaces it. Equal values fill both slots.
    """

    accumulator = (("first", "double"), ("second", "double"))
    output = (("temp", "double"), ("rank", "int"))

    def create(self) -> tuple:
        return (LOWEST_DOUBLE, LOWEST_DOUBLE)

    def accumulate(self, acc: tuple, values: pd.Series) -> tuple:
        top = sorted([acc[0], acc[1], *values.dropna().nlargest(2).tolist()], reverse=True)
        return (top[0], top[1])

    def merge(self, a: tuple, b: tuple) -> tuple:
        top = sorted([a[0], a[1], b[0], b[1]], reverse=True)
        return (top[0], top[1])

    def result(self, acc: tuple) -> Any:
        return acc

    def emit(self, acc: tuple) -> list[tuple]:
        return [(acc[0], 1), (acc[1], 2)]

    def partial(self, pdf: pd.DataFrame, key: str, value: str) -> pd.DataFrame:
        v = pdf[[key, value]].dropna().sort_values(value, ascending=False, kind="stable")
        v["_r"] = v.groupby(key, sort=False).cumcount()
        top = v[v["_r"] < 2].pivot_table(index=key, columns="_r", values=value, aggfunc="first")
        out = pd.DataFrame({key: top.index,
                            "first": top.get(0, pd.Series(dtype="float64")).to_numpy(dtype="float64"),
                            "second": top.get(1, pd.Series(LOWEST_DOUBLE, index=top.index))
                            .fillna(LOWEST_DOUBLE).to_numpy(dtype="float64")})
        return out


#: Accumulators a task holds before it passes them on; bounds its memory when there are very many keys.
HELD_KEYS = 100_000


def _ddl(fields: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in fields)


def _partial(df: DataFrame, key: str, value: str, fn: AggregateFunction, held_keys: int) -> DataFrame:
    """Phase 1: one accumulator per key and input partition.

    A task merges the accumulators of its Arrow batches and passes them on once it
    holds more than ``held_keys`` of them.
    """
    names = [key, *(n for n, _ in fn.accumulator)]
    key_type = df.schema[key].dataType.simpleString()

    def accumulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[Any, tuple] = {}
        for pdf in batches:
            for k, *part in fn.partial(pdf, key, value)[names].itertuples(index=False, name=None):
                held[k] = fn.merge(held[k], tuple(part)) if k in held else tuple(part)
            if len(held) > held_keys:
                yield pd.DataFrame([(k, *acc) for k, acc in held.items()], columns=names)
                held = {}
        if held:
            yield pd.DataFrame([(k, *acc) for k, acc in held.items()], columns=names)

    return df.select(key, value).filter(F.col(key).isNotNull()).mapInPandas(
        accumulate, _ddl([(key, key_type), *fn.accumulator]))


def _merged(df: DataFrame, key: str, value: str, fn: AggregateFunction, finish: Callable[[tuple], list[tuple]],
            output: Sequence[tuple[str, str]], held_keys: int, before: DataFrame | None = None) -> DataFrame:
    """Phase 2: accumulators shuffled and sorted by key, merged one after the other.

    A task holds one key's accumulator and the results of one Arrow batch.
    """
    fields = [(key, df.schema[key].dataType.simpleString()), *output]
    names = [n for n, _ in fields]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def merge_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = None, fn.create()
        for pdf in batches:
            done: list[tuple] = []
            for k, *part in pdf.itertuples(index=False, name=None):
                if k != current:
                    if current is not None:
                        done.extend((current, *r) for r in finish(acc))
                    current, acc = k, fn.create()
                acc = fn.merge(acc, tuple(part))
            if done:
                yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([(current, *r) for r in finish(acc)], columns=names)

    parts = _partial(df, key, value, fn, held_keys)
    if before is not None:
        parts = parts.unionByName(before)
    return parts.repartition(n, key).sortWithinPartitions(key).mapInPandas(merge_sorted, _ddl(fields))


def aggregate_by_key(df: DataFrame, key: str, value: str, fn: AggregateFunction,
                     out: str = "result", held_keys: int = HELD_KEYS) -> DataFrame:
    """Run a user aggregate per key in two phases (partial per input partition, then merge per key)."""
    return _merged(df, key, value, fn, lambda acc: [(fn.result(acc),)], [(out, fn.result_type)], held_keys)


def flat_aggregate_by_key(df: DataFrame, key: str, value: str, fn: TableAggregateFunction,
                          held_keys: int = HELD_KEYS) -> DataFrame:
    """Run a user table aggregate per key in two phases; several output rows per key."""
    return _merged(df, key, value, fn, fn.emit, fn.output, held_keys)


def accumulator_schema(key: str, key_type: str, fn: AggregateFunction) -> str:
    return _ddl([(key, key_type), *fn.accumulator])


def accumulators(df: DataFrame, key: str, value: str, fn: AggregateFunction, before: DataFrame | None = None,
                 held_keys: int = HELD_KEYS) -> DataFrame:
    """One accumulator per key, merged with those of ``before``; :func:`results` turns them into values."""
    return _merged(df, key, value, fn, lambda acc: [acc], fn.accumulator, held_keys, before)


def results(accumulated: DataFrame, key: str, fn: AggregateFunction, out: str = "result") -> DataFrame:
    """The rows that a user aggregate gives for finished accumulators."""
    several = isinstance(fn, TableAggregateFunction)
    fields = [(key, accumulated.schema[key].dataType.simpleString()), *(fn.output if several else [(out, fn.result_type)])]

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(k, *r) for k, *acc in pdf.itertuples(index=False, name=None)
                    for r in (fn.emit(tuple(acc)) if several else [(fn.result(tuple(acc)),)])]
            yield pd.DataFrame(rows, columns=[n for n, _ in fields])

    return accumulated.select(key, *[n for n, _ in fn.accumulator]).mapInPandas(finish, _ddl(fields))


def grouped_agg_udf(fn: AggregateFunction) -> Callable[..., Column]:
    """The same user aggregate as a grouped-aggregate pandas UDF, callable from SQL.

    Spark hands such a UDF all values of a group at once (no partial phase), so it
    suits SQL over moderate groups; :func:`aggregate_by_key` is the scalable form.
    """
    def agg(values: pd.Series) -> float:
        return fn.result(fn.accumulate(fn.create(), values))
    return pandas_udf(agg, fn.result_type)

