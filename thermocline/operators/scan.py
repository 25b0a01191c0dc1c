"""Prefix computations per key in arrival order that do not pile a hot key into one task.

A running aggregate ordered by arrival (a rolling minimum, a change stream, the
previous reading of a sensor, a global watermark) is naturally a window
``partitionBy(key).orderBy(arrival)``. That sends every row of a key to one task,
and one sensor may hold a third of all rows. :class:`KeyedScan` splits each key's
arrival order into *chunks* of contiguous arrival time and computes the prefix in
two levels:

1. a small per-``(key, chunk)`` summary (partial-aggregated before its shuffle),
   from which a window over the summary table gives each chunk its *carry-in*:
   the aggregate of all earlier chunks of the same key;
2. a window per ``(key, chunk)`` over the rows themselves, combined with the
   carry-in that is joined on ``(key, chunk)``.

The chunk width is derived from the data so that one chunk of arrival time holds
about ``target_rows`` rows over *all* keys (for evenly spread arrivals); hence no
``(key, chunk)`` partition grows with the skew between keys. Only busy keys are cut: the others
fit in a task, so they are one chunk and need no summary. That keeps the summary table small
however many keys there are; with no key (a global prefix such as a watermark) it has
one row per chunk, which a single task scans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Rows of all keys per chunk of arrival time. One (key, chunk) window partition
#: never holds more, so it sorts and scans within one task's memory.
DEFAULT_CHUNK_ROWS = 1 << 20

CHUNK = "_chunk"

#: Session setting that overrides the default rows per chunk (tune it to the
#: memory of one task; smaller values also exercise the multi-chunk path).
CHUNK_ROWS_CONF = "thermocline.scan.chunkRows"


def position_of(df: DataFrame, order_col: str) -> Column:
    """A numeric position for chunking: microseconds for timestamps, else the value."""
    dtype = df.schema[order_col].dataType.typeName()
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(order_col).cast("timestamp"))
    return F.col(order_col).cast("long")


def chunk_bounds(df: DataFrame, position: Column, target_rows: int) -> tuple[int, int, int]:
    """``(low, width, rows)`` so that chunks of ``width`` hold about ``target_rows`` of the ``rows``.

    The width comes from the spread between the 1st and 99th percentile of the
    position, so a few far-off values (a zero or millisecond timestamp) do not
    stretch every chunk; they simply fall into chunks of their own. One aggregate
    job returns a few numbers; nothing else leaves the executors.
    """
    row = df.agg(F.count(position).alias("n"),
                 F.percentile_approx(position, [0.01, 0.99], 1000).alias("q"),
                 F.min(position).alias("lo")).first()
    n = row["n"]
    if not n:
        return 0, 1, 0
    q_lo, q_hi = row["q"]
    chunks = max(1, -(-int(n * 0.98) // target_rows))
    width = max(1, (q_hi - q_lo) // chunks + 1)
    return int(q_lo), int(width), int(n)


def resolve_chunk_rows(df: DataFrame, target_rows: int = DEFAULT_CHUNK_ROWS) -> int:
    """``target_rows``, or the session's :data:`CHUNK_ROWS_CONF` when left at the default."""
    if target_rows == DEFAULT_CHUNK_ROWS:
        return int(df.sparkSession.conf.get(CHUNK_ROWS_CONF, str(DEFAULT_CHUNK_ROWS)))
    return target_rows


def scan_bounds(df: DataFrame, order_col: str, target_rows: int = DEFAULT_CHUNK_ROWS) -> tuple[int, int, int]:
    """Chunk bounds of ``df`` along ``order_col``, to share between scans of the same rows."""
    return chunk_bounds(df, position_of(df, order_col), resolve_chunk_rows(df, target_rows))


def enough_partitions(df: DataFrame, rows: int, target_rows: int = DEFAULT_CHUNK_ROWS) -> int | None:
    """How many partitions hold ``rows`` rows at ``target_rows`` each; None if the session's number is enough."""
    n = -(-rows // resolve_chunk_rows(df, target_rows))
    return n if n > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def spread(df: DataFrame, rows: int, *keys: Column | str, target_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``df``, which has about ``rows`` rows, shuffled by ``keys`` if the session has too few partitions for it.

    A window or aggregate by ``keys`` then sorts no more rows in a task, however large the table.
    """
    n = enough_partitions(df, rows, target_rows)
    return df if n is None else df.repartition(n, *keys)


def busy_keys(df: DataFrame, key: str, rows: int, target_rows: int) -> Column:
    """True for the keys with more than an eighth of ``target_rows`` of the ``rows``.

    There can be no more than eight of them for every ``target_rows`` rows, so their list stays short.
    """
    if rows <= target_rows:
        return F.lit(False)
    many = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > target_rows // 8)
    found = [r[0] for r in many.select(key).collect() if r[0] is not None]
    return F.coalesce(F.col(key).isin(found), F.lit(False)) if found else F.lit(False)


class KeyedScan:
    """Rows tagged with a chunk of arrival time, plus helpers for the two-level prefix.

    ``keys`` has one column, or none for a prefix over all rows. ``order`` is the full arrival
    order (its first column is the one chunked); rows are expected to be filtered
    already, so every key and order column is non-null. ``dealt`` are the same rows, in as many
    partitions by key and chunk as they need. Summaries that Spark aggregates by sorting
    (``min_by``, ``max`` of a struct) should be taken from them.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 target_rows: int = DEFAULT_CHUNK_ROWS, bounds: tuple[int, int, int] | None = None):
        self.keys = list(keys)
        self.order = list(order)
        target_rows = resolve_chunk_rows(df, target_rows)
        pos = position_of(df, self.order[0])
        lo, width, self.count = bounds if bounds is not None else chunk_bounds(df, pos, target_rows)
        self.busy = busy_keys(df, *self.keys, self.count, target_rows) if self.keys else F.lit(True)
        chunk = F.floor((pos - F.lit(lo)) / F.lit(width)).cast("long")
        self.rows = df.withColumn(CHUNK, F.when(self.busy, chunk).otherwise(F.lit(0).cast("long")))
        self.dealt = spread(self.rows, self.count, *self.keys, CHUNK, target_rows=target_rows)

    # ---- windows
    def within(self, start: int | None = None, end: int = 0) -> WindowSpec:
        """Window over one (key, chunk) in arrival order, rows ``start..end`` (None = unbounded)."""
        w = Window.partitionBy(*self.keys, CHUNK).orderBy(*self.order)
        lo = Window.unboundedPreceding if start is None else start
        return w.rowsBetween(lo, end)

    def ordered(self) -> WindowSpec:
        """Window over one (key, chunk) in arrival order without a frame (for ``lag``)."""
        return Window.partitionBy(*self.keys, CHUNK).orderBy(*self.order)

    def before(self) -> WindowSpec:
        """Window over a key's chunk summaries: all chunks strictly before this one."""
        w = Window.partitionBy(*self.keys) if self.keys else Window.partitionBy()
        return w.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)

    # ---- carry-in
    def summary(self, *aggs: Column, source: DataFrame | None = None) -> DataFrame:
        """Per-(key, chunk) aggregates of the busy keys in ``source`` (default: the chunked rows)."""
        src = self.rows if source is None else source
        return src.filter(self.busy).groupBy(*self.keys, CHUNK).agg(*aggs)

    def carry(self, summary: DataFrame,
              combine: Callable[[WindowSpec], Sequence[Column]]) -> DataFrame:
        """Carry-in columns per (key, chunk), built by ``combine`` over :meth:`before`."""
        return summary.select(*self.keys, CHUNK, *combine(self.before()))

    def join(self, carry: DataFrame, rows: DataFrame | None = None) -> DataFrame:
        """Attach carry-in columns to the rows (null for a key's first chunk).

        The join hashes the small carry-in, so the rows are sorted only once, for the window.
        """
        src = self.dealt if rows is None else rows
        extra = [c for c in carry.columns if c not in (*self.keys, CHUNK)]
        return src.join(carry.hint("shuffle_hash"), [*self.keys, CHUNK], "left").select(*src.columns, *extra)


def running_count(scan: KeyedScan) -> DataFrame:
    """The chunked rows with ``_n``: 1-based position of each row within its key."""
    carry = scan.carry(scan.summary(F.count(F.lit(1)).alias("_c")),
                       lambda w: [F.sum("_c").over(w).alias("_carry_n")])
    return (scan.join(carry)
            .withColumn("_n", F.coalesce(F.col("_carry_n"), F.lit(0))
                        + F.row_number().over(scan.within()))
            .drop("_carry_n"))
