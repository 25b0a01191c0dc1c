"""Lateral joins of a row with the pieces of one of its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.functions.text import java_split, utf16_length


def lateral_split(df: DataFrame, col: str, sep: str = "_", keep: tuple[str, ...] = ()) -> DataFrame:
    """Inner lateral join of each row with the pieces of ``col`` split on the literal ``sep``.

    One row per piece: ``keep`` columns, ``position`` (0-based), ``word`` and its
    ``length`` in UTF-16 code units. Leading and inner empty pieces are kept,
    trailing ones dropped; a row with no pieces (null, or only separators) yields
    nothing. Everything runs as native expressions plus a generator, with no
    shuffle.
    """
    x = df.select(*keep, F.posexplode(java_split(col, sep)).alias("position", "word"))
    return x.select(*keep, F.col("position").cast("int"), "word", utf16_length("word").alias("length"))
