"""Near-duplicate documents by SimHash, with candidates found through a Golay code.

A fingerprint has 64 bits, one per bit position of its shingles' hashes. To find all pairs within
two bits, it is cut into three segments of at most 23 bits. Of two errors in three segments, some
segment has none while the next one (cyclically) has at most one. The binary Golay code places
every 23-bit word within three bits of exactly one codeword, so of two words one bit apart, the
codeword nearest to the first lies within four bits of the second. Each fingerprint therefore gets,
for each segment, keys made of that exact segment and the indices of the codewords near the next
one. An equi-join on these keys meets every pair, and a count of differing bits verifies it.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.llm.components import components
from thermocline.llm.storage import keep_first, materialise

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of length 23.
GENERATOR = 0b101011100011
#: Shingles whose bits are counted at once; bounds memory for very long texts.
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a whole text, 0 if it has no words.

    A-Z are lower-cased, words end at ASCII blanks, shingles of ``words`` words count as often as
    they occur, and a text with fewer words is one shingle. A bit is set if more than half of the
    shingles' hashes have it.
    """
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    n = max(1, len(w) - words + 1)
    ones = np.zeros(64, np.int64)
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else iter([b" ".join(w)])
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, _AT_ONCE):
        size = min(_AT_ONCE, n - start)
        h = np.fromiter((digest(next(shingles), SEED) for _ in range(size)), np.uint64, size)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """The id and ``fp``, the fingerprint as a signed long, of every row."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, words) for t in texts), np.uint64, len(texts)).view(np.int64))

    return docs.select(F.col(id_col), of(F.col(text_col)).alias("fp"))


def syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word modulo the generator; 0 for codewords."""
    s = words.astype(np.int64)
    for bit in range(22, 10, -1):
        s = np.where(s >> bit & 1, s ^ (GENERATOR << (bit - 11)), s)
    return s


@lru_cache(1)
def near_errors() -> np.ndarray:
    """For each of the 2,048 syndromes the error patterns of at most four bits that have it, the
    one of at most three bits first; rows are filled up with -1."""
    errors = np.array([sum(1 << b for b in bits) for k in range(5) for bits in combinations(range(23), k)])
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for e, s in zip(errors.tolist(), syndrome(errors).tolist()):
        found[s].append(e)
    out = np.full((1 << 11, max(map(len, found))), -1)
    for s, e in enumerate(found):
        out[s, :len(e)] = e
    return out


def search_keys(fps: np.ndarray, nearest_only: bool) -> list[np.ndarray]:
    """For each fingerprint its keys: segment number, exact segment, index of a codeword near the next one."""
    u = fps.view(np.uint64)
    parts = [((u >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    keys, used = [], []
    for i, exact in enumerate(parts):
        near = parts[(i + 1) % len(parts)]
        errors = near_errors()[syndrome(near)][:, :1 if nearest_only else None]
        index = (near[:, None] ^ np.maximum(errors, 0)) >> 11  # the upper 12 bits name a codeword
        keys.append((i << 34) | (exact[:, None] << 12) | index)
        used.append(errors >= 0)
    keys, used = np.concatenate(keys, 1), np.concatenate(used, 1)
    return [k[m] for k, m in zip(keys, used)]


def _keyed(fps: DataFrame, nearest_only: bool) -> DataFrame:
    @F.pandas_udf("array<long>")
    def keys(fp: pd.Series) -> pd.Series:
        return pd.Series(search_keys(fp.to_numpy(np.int64), nearest_only))

    return fps.select("fp", F.explode(keys("fp")).alias("key"))


def links(fps: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fp``) that differ in at most two bits."""
    a = _keyed(fps, True).select("key", F.col("fp").alias("a"))
    b = _keyed(fps, False).select("key", F.col("fp").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return a.join(b, "key").filter((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """One row per input row: ``_id``, ``_key`` (a hash of the text), ``fp``, ``component`` (a fingerprint
    that stands for its group) and ``component_id`` (the group's smallest id)."""
    text = F.col(text_col)
    marks = fingerprints(docs.select(F.struct(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_key")).alias("_row"), text.alias("_text")), "_row", "_text", words)
    marks = materialise(marks.select("_row.*", "fp"), "simhash")
    first = marks.groupBy("fp").agg(F.min("_id").alias("first_id"))
    joined = components(links(first.select("fp")))
    member = first.join(joined, first["fp"] == joined["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    lowest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marks.join(member.join(lowest, "component").drop("first_id"), "fp")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: the id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most two bits; ``component_id`` is the
    smallest id reachable over links. Copies share a fingerprint and enter the search once. Null and
    blank texts have fingerprint zero and are linked like any other; repeated ids are reported row
    by row; a null id gets the component of its fingerprint. An empty table gives an empty result.
    """
    return _grouped(docs, id_col, text_col, words).select(
        F.col("_id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_near_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest id; all columns stay.

    Rows are told apart by id and text: a repeated id loses no text of another group, and of rows that
    repeat both one stays. Null ids come last.
    """
    return keep_first(docs, _grouped(docs, id_col, text_col, SHINGLE_WORDS), ["component"], F.col(id_col), F.xxhash64(text_col))
