"""Column expressions for text: splitting, hashing, number formatting, line parsing.

All of them are built from Spark's own functions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.schema import EVENT_SECONDS_MAX, EVENT_SECONDS_MIN


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --------------------------------------------------------------------------- split

def java_split(col: Column | str, sep: str, literal: bool = True) -> Column:
    """Split like Java's ``String.split(regex)``.

    Leading and inner empty pieces are kept, trailing empty pieces are dropped, an
    empty string gives one empty piece and a string made only of separators gives
    none. ``sep`` is a literal unless ``literal=False``, when it is a Java regex.
    A null input gives null, so ``explode`` yields no row for it.
    """
    s = _c(col)
    rx = re.escape(sep) if literal else sep
    # Spark's split keeps trailing empty pieces, so strip trailing separators first.
    stripped = F.regexp_replace(s, f"(?:{rx})+\\z", "")
    return (F.when(s.isNull(), F.lit(None))
            .when(s == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, rx, -1)))


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()`` counts it.

    Spark's ``length`` counts code points; a character outside the Basic
    Multilingual Plane (an emoji) is two UTF-16 units.
    """
    return (F.octet_length(F.encode(_c(col), "UTF-16BE")) / 2).cast("int")


# --------------------------------------------------------------------------- hash

def _hash_fold(col: Column | str, finish) -> Column:
    """Fold a string's UTF-16 units into ``h = (31 * h + unit) mod 2^32``, then ``finish(h)``.

    The fold runs code point by code point; a code point above U+FFFF contributes
    its two surrogate units. ``finish`` sees the folded value once, so whatever it
    derives is computed inside the same expression without repeating the fold.
    """
    m = F.lit(4294967296)

    def step(h: Column, cp: Column) -> Column:
        v = cp - 65536
        high = F.lit(0xD800) + F.shiftright(v, 10)
        low = F.lit(0xDC00) + F.pmod(v, F.lit(1024))
        pair = F.pmod(F.pmod(h * 31 + high, m) * 31 + low, m)
        return F.when(cp < 65536, F.pmod(h * 31 + cp, m)).otherwise(pair)

    code_points = F.transform(F.split(_c(col), "", -1), lambda c: F.ascii(c).cast("long"))
    return F.aggregate(code_points, F.lit(0).cast("long"), step, finish)


def _signed32(h: Column) -> Column:
    return F.when(h >= 2147483648, h - 4294967296).otherwise(h)


def java_string_hash(col: Column | str) -> Column:
    """Java's ``String.hashCode()``: sum of UTF-16 units times powers of 31, as int32.

    Empty gives 0, null gives null.
    """
    return _hash_fold(col, lambda h: _signed32(h).cast("int"))


def saturating_int(col: Column) -> Column:
    """Truncate a double toward zero into int32, saturating like Java's ``(int) d``."""
    clamped = F.least(F.greatest(col, F.lit(-2147483648.0)), F.lit(2147483647.0))
    return (F.when(col.isNull(), F.lit(None).cast("int"))
            .when(F.isnan(col), F.lit(0)).otherwise(clamped.cast("int")))


def saturating_long(col: Column) -> Column:
    """Truncate a double toward zero into int64, saturating like Java's ``(long) d``."""
    lo, hi = -9223372036854775808.0, 9223372036854775807.0
    clamped = F.least(F.greatest(col, F.lit(lo)), F.lit(hi))
    return (F.when(col.isNull(), F.lit(None).cast("long"))
            .when(F.isnan(col), F.lit(0).cast("long"))
            .when(col >= F.lit(hi), F.lit(9223372036854775807).cast("long"))
            .when(col <= F.lit(lo), F.lit(-9223372036854775808).cast("long"))
            .otherwise(clamped.cast("long")))


def scaled_hash(col: Column | str, factor: float = 1.23) -> Column:
    """``(int)(hashCode(id) * factor)``: a string hash scaled and truncated to int32 (saturating)."""
    return _hash_fold(col, lambda h: saturating_int(_signed32(h).cast("double") * F.lit(float(factor))))


# --------------------------------------------------------------------------- numbers as text

def double_text(col: Column | str) -> Column:
    """A double as the shortest decimal that reads back to it, never in exponent form.

    At least one digit follows the point (``31`` prints ``31.0``). Spark's cast to
    string gives Java's shortest digits but switches to ``1.0E7`` form outside
    [1e-3, 1e7); that form is rewritten here into plain positional notation.
    """
    s = _c(col).cast("string")
    rx = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, rx, 1)
    lead = F.regexp_extract(s, rx, 2)
    frac = F.regexp_extract(s, rx, 3)
    exp = F.regexp_extract(s, rx, 4)
    e = F.when(exp == "", F.lit(0)).otherwise(exp.cast("int"))
    digits = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(frac))
    n = F.length(digits)
    point = e + 1
    big = F.when(
        n <= point,
        F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")),
    ).otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."),
                         digits.substr(point + 1, n - point)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    plain = F.concat(sign, F.when(e >= 0, big).otherwise(small))
    return F.when(s.rlike("E"), plain).otherwise(s)


# --------------------------------------------------------------------------- CSV reading lines

#: Characters at or below U+0020, which Java's ``String.trim`` removes.
_BLANKS = r"[\x{0000}-\x{0020}]"
#: A decimal number with optional sign, fraction and exponent (no NaN, Infinity or hex).
DECIMAL_RX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
#: An optional sign and decimal digits, nothing else; ``$`` would allow a line break after them.
INTEGER_RX = r"^[+-]?[0-9]+\z"


def trim_blanks(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020, like Java's ``trim``."""
    return F.regexp_replace(col, f"^{_BLANKS}+|{_BLANKS}+$", "")


def parse_reading_fields(line: Column | str) -> Column:
    """Parse ``id,timestamp,temperature`` into a struct, or null when the line is invalid.

    The line is split on ``,``; it needs at least three fields and extra fields are
    ignored. Field 2 must be an optional sign and decimal digits that fit 64 bits;
    field 3, trimmed of characters at or below U+0020, must be a decimal number.
    Field 1 is the id, verbatim.
    """
    return _reading_of_parts(F.split(_c(line), ",", -1))


def _reading_of_parts(parts: Column) -> Column:
    f1, f2 = F.get(parts, 0), F.get(parts, 1)
    f3 = trim_blanks(F.get(parts, 2))
    ts = f2.try_cast("bigint")
    temp = f3.try_cast("double")
    ok = ((F.size(parts) >= 3) & f2.rlike(INTEGER_RX) & ts.isNotNull()
          & f3.rlike(DECIMAL_RX) & temp.isNotNull())
    return F.when(ok, F.struct(f1.alias("id"), ts.alias("timestamp"), temp.alias("temperature")))


def with_parsed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a costly column ``name`` that is computed once per row.

    Spark copies the expression of an ordinary column into every filter and field access that
    uses it, so a line would be parsed anew for each; it does not copy what a generator makes.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_reading(df: DataFrame, name: str, line: Column | str) -> DataFrame:
    """``df`` with :func:`parse_reading_fields` of ``line``, which is split and parsed once per row."""
    parts = with_parsed(df, "_parts", F.split(_c(line), ",", -1))
    return with_parsed(parts, name, _reading_of_parts(F.col("_parts"))).drop("_parts")


def parse_exact_csv_fields(line: Column | str, max_id_length: int | None = None,
                           blanks_in_integer: bool = True) -> Column:
    """Parse a line that must split on ``,`` into exactly three fields (a typed CSV row).

    Field 2 is an integer and field 3 a decimal number, blanks around either
    allowed when ``blanks_in_integer``; field 1 is the id verbatim, limited to
    ``max_id_length`` characters (at least one) when given. Returns a struct of
    ``id, timestamp, temperature`` or null when rejected.
    """
    parts = F.split(_c(line), ",", -1)
    f1 = F.get(parts, 0)
    f2 = trim_blanks(F.get(parts, 1)) if blanks_in_integer else F.get(parts, 1)
    f3 = trim_blanks(F.get(parts, 2))
    ts = f2.try_cast("bigint")
    temp = f3.try_cast("double")
    ok = ((F.size(parts) == 3) & f2.rlike(INTEGER_RX) & ts.isNotNull()
          & f3.rlike(DECIMAL_RX) & temp.isNotNull())
    if max_id_length is not None:
        ok = ok & (F.length(f1) >= 1) & (F.length(f1) <= max_id_length)
    return F.when(ok, F.struct(f1.alias("id"), ts.alias("timestamp"), temp.alias("temperature")))


def decode_utf8(col: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_c(col).cast("string"))


def event_time_ok(ts_seconds: Column | str) -> Column:
    """True for a plausible epoch-seconds event time (see :mod:`thermocline.schema`)."""
    t = _c(ts_seconds)
    return t.isNotNull() & (t >= EVENT_SECONDS_MIN) & (t < EVENT_SECONDS_MAX)


def format_reading(id_col: Column | str = "id", ts_col: Column | str = "timestamp",
                   temp_col: Column | str = "temperature") -> Column:
    """``SensorReading(id,timestamp,temperature)``, a null value printed as ``null``."""
    def txt(c: Column) -> Column:
        return F.coalesce(c, F.lit("null"))
    return F.concat(F.lit("SensorReading("), txt(_c(id_col)), F.lit(","),
                    txt(_c(ts_col).cast("string")), F.lit(","),
                    txt(double_text(temp_col)), F.lit(")"))


def csv_field(col: Column | str) -> Column:
    """A CSV field, quoted (inner quotes doubled) only when it holds a comma, quote or line break."""
    c = _c(col)
    return F.when(c.rlike("[,\"\r\n]"),
                  F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(c)
