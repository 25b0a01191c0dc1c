"""Groups of documents with equal text, found by naming blocks.

Each normalised text is cut into blocks of a fixed number of bytes. The distinct blocks are
sorted and numbered, so a block's integer name stands for its bytes. Then the names of
neighbouring blocks are paired and the distinct pairs numbered again, which halves a document's
length each time, until one name is left per document. Two documents end with the same name after
the same number of steps exactly if their texts are equal; no hash decides it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.storage import keep_first, materialise

#: A run of blanks; equal texts may differ in these.
BLANKS = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 8192


def normalised(text: str | Column) -> Column:
    """The text with each run of blanks as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), BLANKS, " ")


def _named(rows: DataFrame, content: list[str]) -> DataFrame:
    """``rows`` with ``content`` replaced by ``name``: the number of that content in sorted order.

    Distinct contents are collected with a partial aggregate first, so a content that fills a third
    of the rows reaches its task once per upstream task; the join back is an equi-join whose skewed
    partitions Spark splits.
    """
    names = (rows.select(*content).distinct().sortWithinPartitions(*content)
             .withColumn("name", F.monotonically_increasing_id()))
    return rows.join(names, content).drop(*content)


def document_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per distinct (document id, text): ``_id``, ``_key`` (a hash that tells rows with
    the same id apart), ``_level`` and ``_name``; equal level and name mean equal texts."""
    text = docs.select(F.col(id_col).alias("_id"), normalised(text_col).alias("t"))
    body = text.select("_id", F.xxhash64("t").alias("_key"), F.encode("t", "UTF-8").alias("b"))
    count = F.greatest(F.ceil(F.octet_length("b") / block_bytes), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring("b", i * block_bytes + 1, F.lit(block_bytes)))
    blocks = body.select("_id", "_key", count.alias("n"), F.posexplode(cut).alias("pos", "block"))
    current = materialise(_named(blocks, ["block"]), "exact-dedup")
    done, level = [], 0
    while True:
        done.append(current.filter("n = 1").select("_id", "_key", F.lit(level).alias("_level"), F.col("name").alias("_name")))
        longer = current.filter("n > 1")
        if longer.isEmpty():
            break
        pairs = longer.groupBy("_id", "_key", "n", F.shiftright("pos", 1).alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        halved = pairs.withColumn("n", F.shiftright(F.col("n") + 1, 1))
        current, level = materialise(_named(halved, ["left", "right"]), "exact-dedup"), level + 1
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """One row per input row: ``_id``, ``_key`` (a hash of the text), its digest and the name of its text."""
    names = document_names(docs, id_col, text_col, block_bytes)
    t = normalised(text_col)
    rows = docs.select(F.col(id_col).alias("_row"), F.xxhash64(t).alias("_row_key"), F.sha2(t, 256).alias("text_sha256"))
    return rows.join(names, F.col("_row").eqNullSafe(F.col("_id")) & (F.col("_row_key") == F.col("_key"))).drop("_row", "_row_key")


def equal_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id among the rows of equal text, ``group_size`` their number and
    ``text_sha256`` the digest of the normalised text. Null texts count as empty. Rows that repeat
    both id and text are reported alike; rows that repeat an id with another text stand on their
    own. A null id is never kept before another id. An empty table gives an empty result.
    """
    rows = _grouped(docs, id_col, text_col, block_bytes)
    groups = rows.groupBy("_level", "_name").agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, ["_level", "_name"]).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the smallest id; all columns stay.

    Rows are told apart by id and text: an id that stands for several texts loses none of them, and of
    rows that repeat both one stays. Null ids come last.
    """
    return keep_first(docs, _grouped(docs, id_col, text_col, BLOCK_BYTES), ["_level", "_name"], F.col(id_col), F.xxhash64(normalised(text_col)))
