"""Row-level operators: parsing, projection, renaming, filtering, tagging and routing.

None of them shuffles; they compile into the scan's whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.functions.text import parse_reading_fields


def parse_readings(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Typed readings from ``id,timestamp,temperature`` lines; invalid lines dropped.

    Use :func:`split_valid` to keep the invalid lines as well.
    """
    valid, _ = split_valid(lines, line, keep)
    return valid


def split_valid(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(readings, rejected)``: parsed readings and the lines that failed to parse.

    Both come from one parse expression, so every line lands in exactly one output.
    """
    parsed = lines.withColumn("_r", parse_reading_fields(line))
    valid = parsed.filter(F.col("_r").isNotNull()).select(
        *keep, F.col("_r.id").alias("id"), F.col("_r.timestamp").alias("timestamp"),
        F.col("_r.temperature").alias("temperature"))
    rejected = parsed.filter(F.col("_r").isNull()).drop("_r")
    return valid, rejected


def rename_fields(df: DataFrame, mapping: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Choose fields by name, in the given order, renaming each ``(source, target)``."""
    return df.select(*keep, *[F.col(src).alias(dst) for src, dst in mapping])


def fields_by_position(df: DataFrame, names: Sequence[str], record: Sequence[str] | None = None) -> DataFrame:
    """Rename the leading fields of a record by position and drop the rest.

    ``record`` fixes the record's field order (default: the DataFrame's columns).
    """
    fields = list(record) if record is not None else df.columns
    return df.select(*[F.col(f).alias(n) for f, n in zip(fields, names)])


def filter_key(df: DataFrame, value: str, key: str = "id") -> DataFrame:
    """Rows whose key equals ``value`` exactly (case, spaces and Unicode forms count)."""
    return df.filter(F.col(key) == F.lit(value))


def tag_high_low(df: DataFrame, threshold: float = 30.0, value: str = "temperature",
                 high: str = "high", low: str = "low", out: str = "tag") -> DataFrame:
    """Add ``out`` = ``high`` when ``value >= threshold``, ``low`` below, null for a null value."""
    v = F.col(value)
    return df.withColumn(out, F.when(v >= F.lit(float(threshold)), F.lit(high))
                         .when(v < F.lit(float(threshold)), F.lit(low)))


def select_tags(tagged: DataFrame, tags: Sequence[str], out: str = "tag") -> DataFrame:
    """Rows carrying any of ``tags`` (the split stream's ``select``)."""
    return tagged.filter(F.col(out).isin(list(tags)))


def route_channels(df: DataFrame, threshold: float = 30.0, value: str = "temperature",
                   main: str = "main", side: str = "low-temp", out: str = "channel") -> DataFrame:
    """Add the output channel: ``main`` at or above ``threshold``, ``side`` below.

    A null value goes to no channel and is dropped. Writing each channel is a filter
    on ``out``; in a stream one ``foreachBatch`` writes all channels from one read.
    """
    v = F.col(value)
    return (df.withColumn(out, F.when(v >= F.lit(float(threshold)), F.lit(main))
                          .when(v < F.lit(float(threshold)), F.lit(side)))
            .filter(F.col(out).isNotNull()))


def merge_selections(df: DataFrame, *conditions: Column) -> DataFrame:
    """The rows that meet each condition, merged with duplicates kept.

    A row comes out once for every condition that holds, so the input is read once.
    """
    times = sum((F.when(c, 1).otherwise(0) for c in conditions), F.lit(0))
    return df.select(*df.columns, F.explode(F.array_repeat(F.lit(0), times)).alias("_again")).drop("_again")


def connect_map(first: DataFrame, second: DataFrame,
                first_map: Sequence[Column], second_map: Sequence[Column]) -> DataFrame:
    """Map two differently shaped inputs to one schema and merge them (connect + co-map)."""
    return first.select(*first_map).unionByName(second.select(*second_map))


def event_time(df: DataFrame, field: str = "timestamp", unit: str = "seconds", out: str = "ts") -> DataFrame:
    """Append an event-time column from an epoch number in ``unit`` (seconds, millis, micros)."""
    conv = {"seconds": F.timestamp_seconds, "millis": F.timestamp_millis,
            "milliseconds": F.timestamp_millis, "micros": F.timestamp_micros}[unit]
    return df.withColumn(out, conv(F.col(field)))


def processing_time(df: DataFrame, out: str = "pt") -> DataFrame:
    """Append a wall-clock column: one value per query (per micro-batch in a stream)."""
    return df.withColumn(out, F.current_timestamp())
