"""Event time, watermarks and lateness, replayed deterministically over recorded arrivals.

A watermark is assigned before any key split, so all keys share it. The replay
gives every row the watermark in force when it arrived: the highest event time
among *earlier* arrivals (over all keys) minus a delay, null before the first
row. That is a global prefix maximum in arrival order; it is computed with
:class:`~thermocline.operators.scan.KeyedScan` and no key, so each task scans one
chunk of arrival time and only one small row per chunk meets in a single task.

Times inside these operators are epoch microseconds (``long``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.functions.text import event_time_ok
from thermocline.operators.scan import CHUNK, DEFAULT_CHUNK_ROWS, KeyedScan
from thermocline.schema import ARRIVAL

MICROS = 1_000_000

#: Lateness classes of a row relative to its event-time window.
ON_TIME, LATE_UPDATE, TOO_LATE = "on_time", "late_update", "too_late"


def seconds_to_micros(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("long") * F.lit(MICROS)


def valid_event_seconds(df: DataFrame, field: str = "timestamp") -> DataFrame:
    """Rows with a plausible epoch-seconds event time (not null, 2000 <= t < 2100)."""
    return df.filter(event_time_ok(field))


def arrival_watermark(df: DataFrame, event_us: Column, delay_us: int, order: Sequence[str] = ARRIVAL,
                      advances: Column | None = None, out: str = "watermark_us",
                      target_rows: int = DEFAULT_CHUNK_ROWS, position: str | None = None,
                      bounds: tuple[int, int, int] | None = None,
                      keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``out``: highest ``event_us`` among earlier arrivals minus ``delay_us``.

    Only rows where ``advances`` holds move the watermark (a punctuated watermark);
    by default every row does. Null until some earlier row has moved it. ``position`` names
    a column for the rows' numbers in arrival order, from 1. ``bounds`` are the scan's, if known.
    ``keep`` caches a table. With it the rows are kept once they are in order within their chunks, and
    these are summarised from there instead of from ``df``.
    """
    ev = event_us if advances is None else F.when(advances, event_us)
    scan = KeyedScan(df.withColumn("_ev", ev), [], order, target_rows, bounds)
    inner = {"_prior": F.max("_ev").over(scan.within(None, -1)), "_row": F.row_number().over(scan.within())}
    kept = None if keep is None else keep(scan.dealt.withColumns(inner))
    carry = scan.carry(scan.summary(F.max("_ev").alias("_cmax"), F.count(F.lit(1)).alias("_cn"), source=kept),
                       lambda w: [F.max("_cmax").over(w).alias("_carry_max"), F.sum("_cn").over(w).alias("_carry_n")])
    if kept is None:
        x = scan.join(carry).withColumns(inner)
    else:  # one small row per chunk; counting them fills the cache before the join reads it on both sides
        carry = keep(carry)
        carry.count()
        x = kept.join(F.broadcast(carry), CHUNK, "left")
    number = F.coalesce(F.col("_carry_n"), F.lit(0)) + F.col("_row")
    return (x.withColumns({out: F.greatest("_carry_max", "_prior") - F.lit(int(delay_us))} | ({position: number} if position else {}))
            .drop("_ev", "_carry_max", "_carry_n", "_prior", "_row", CHUNK))


def tumbling_start_us(event_us: Column, size_us: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_us`` holding ``event_us``."""
    return F.floor(event_us / F.lit(size_us)).cast("long") * F.lit(size_us)


def classify_lateness(with_wm: DataFrame, event_us: Column, size_us: int, lateness_us: int,
                      wm: str = "watermark_us", out: str = "class") -> DataFrame:
    """Add ``window_start_us`` and the lateness class of each row for its tumbling window.

    With ``last`` = window end - 1 ms: ``on_time`` if the watermark is null or below
    ``last``, ``late_update`` if ``last <= wm < last + lateness``, else ``too_late``.
    """
    start = tumbling_start_us(event_us, size_us)
    last = start + F.lit(size_us - 1000)
    w = F.col(wm)
    cls = (F.when(w.isNull() | (w < last), F.lit(ON_TIME))
           .when(w < last + F.lit(int(lateness_us)), F.lit(LATE_UPDATE))
           .otherwise(F.lit(TOO_LATE)))
    return with_wm.withColumn("window_start_us", start).withColumn(out, cls)


def watermark_frame(df: DataFrame, delay_s: float, field: str = "timestamp",
                    order: Sequence[str] = ARRIVAL, advances: Column | None = None,
                    target_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Valid-event-time rows with ``event_ts`` and the arrival ``watermark`` as timestamps."""
    v = valid_event_seconds(df, field)
    ev = seconds_to_micros(field)
    x = arrival_watermark(v, ev, int(round(delay_s * MICROS)), order, advances, target_rows=target_rows)
    return (x.withColumn("event_ts", F.timestamp_seconds(F.col(field)))
            .withColumn("watermark", F.timestamp_micros(F.col("watermark_us"))))


def window_firings(classified: DataFrame, size_us: int, key: str = "id", time: str = "timestamp",
                   value: str = "temperature", order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Window results of classified rows: the on-time firing and one firing per late row.

    Firing 0 covers a window's ``on_time`` rows (time of the last arrival, minimum
    value). Each ``late_update`` row, in arrival order, fires again over all
    accepted rows arrived so far: its own time and the running minimum. Windows
    are small (one key, one window), so the running minimum is a plain window.
    """
    accepted = classified.filter(F.col("class") != TOO_LATE)
    arrival = F.struct(*[F.col(c) for c in order])
    on_time = (accepted.filter(F.col("class") == ON_TIME)
               .groupBy(key, "window_start_us")
               .agg(F.max_by(F.col(time), arrival).alias(time), F.min(value).alias(value))
               .withColumn("firing", F.lit(0)))
    w = Window.partitionBy(key, "window_start_us").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    late = (accepted
            .withColumn("_min", F.min(value).over(w))
            .withColumn("firing", F.sum((F.col("class") == LATE_UPDATE).cast("int")).over(w))
            .filter(F.col("class") == LATE_UPDATE)
            .select(key, "window_start_us", time, F.col("_min").alias(value), "firing"))
    both = on_time.unionByName(late)
    return both.select(key, F.timestamp_micros("window_start_us").alias("window_start"),
                       F.timestamp_micros(F.col("window_start_us") + size_us).alias("window_end"),
                       F.col("firing").cast("int"), time, value)
