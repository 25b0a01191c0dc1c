"""Word counts over lines of text files.

Tokens are the pieces of a line split on the single space character, as Java's
``String.split(" ")`` gives them: leading and inner empty tokens are kept,
trailing ones dropped, an empty line gives one empty token and a line of only
spaces none. Tabs and punctuation stay inside tokens; case is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.text import java_split
from thermocline.operators.aggregates import approx_distinct
from thermocline.operators.rolling import running_occurrences
from thermocline.sources.tables import word_lines


def tokens(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``position`` in the line and ``word``."""
    x = lines.select(*keep, F.posexplode(java_split(line, " ")).alias("position", "word"))
    return x.withColumn("position", F.col("position").cast("int"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences per token (partial counts per partition, then one shuffle by word)."""
    return tokens(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every space-separated token over all lines of the word files, case-sensitively."""
    return word_count(word_lines(spark, data_dir))


_TOKENS_SQL = """
WITH t AS (
  SELECT line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM word_lines),
k AS (SELECT line_no, CAST(unnest(range(len(parts))) AS INTEGER) AS position, unnest(parts) AS word FROM t)
"""

WORD_COUNT_BATCH_SQL = _TOKENS_SQL + "SELECT word, count(*) AS count FROM k GROUP BY word"


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token occurrence in (line_no, position) order, its count so far."""
    t = tokens(word_lines(spark, data_dir), keep=("line_no",))
    out = running_occurrences(t, "word", ("line_no", "position"))
    return out.select("line_no", "position", "word", "running_count")


WORD_COUNT_RUNNING_SQL = _TOKENS_SQL + """
SELECT line_no, position, word,
       row_number() OVER (PARTITION BY word ORDER BY line_no, position) AS running_count
FROM k
"""


def approx_distinct_words(spark: SparkSession, data_dir: str, log2_buckets: int = 15) -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens (the empty token included)."""
    return approx_distinct(tokens(word_lines(spark, data_dir)), "word", log2_buckets, "distinct_words")


#: Exact distinct-token count, against which the estimate's error bound is measured.
EXACT_DISTINCT_WORDS_SQL = _TOKENS_SQL + "SELECT CAST(count(DISTINCT word) AS DOUBLE) AS distinct_words FROM k"
