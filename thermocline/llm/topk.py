"""Exact top-k inner-product search with an impact-ordered index.

Vectors hold integers. Candidates are dealt into blocks by falling length, and a block is indexed by
impact: its postings (vector, dimension, value) are put into segments by the size of the value,
largest first. A search adds up one segment at a time. After each, what a candidate's remaining
postings can still add is at most the product of their length and the query's (Cauchy-Schwarz).
Candidates that cannot reach the k-th best guaranteed score are out, and the search stops once no
segment is left or few enough candidates remain that they can be rescored exactly, which decides the
result.

Each query first searches one block of the longest vectors. Its k-th best score there is a floor for
all others: blocks whose vectors are too short to reach it are never visited, and in the rest only
candidates that can reach it come back. Vectors of equal length leave no block out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.llm.storage import materialise

#: Vectors per block of candidates and of queries.
CANDIDATES, QUERIES = 8192, 2048
#: Queries searched at once in a block.
_AT_ONCE = 128
#: Share of a product of lengths that rounding may cost a sum.
_ROUNDING = 1e-12
#: What rounding may add to a length class.
_CLASS_ROUNDING = 1e-6


def usable(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``_id`` and ``_v``: floor(scale * x) of every component; vectors that are null or have null or
    non-finite components, and rows without an id, are left out."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(id_col).isNotNull() & v.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("_id"), F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("_v"))


def length_class(vector: str) -> Column:
    """The smallest whole c with length <= 2^(c/8); -1 for a vector of zeros."""
    squares = F.aggregate(vector, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    return F.coalesce(F.ceil(4 * F.log2(F.when(squares > 0, squares))), F.lit(-1)).cast("int")


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones are filled up with zeros, longer ones cut."""
    sizes = pc.list_value_length(column).to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out, inside = np.zeros((len(sizes), width)), place < width
    out[row[inside], place[inside]] = pc.list_flatten(column).to_numpy()[inside]
    return out


class ImpactIndex:
    """A block's postings in segments of falling impact; within a segment they are listed by dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        dimension, member = np.nonzero(self.vectors.T)
        value = self.vectors[member, dimension]
        impact = np.maximum(np.frexp(np.abs(value))[1], 3)  # powers of two; the smallest values share a segment
        self.segments: list[tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray]] = []
        left = np.zeros(len(ids))
        for level in np.unique(impact):  # from the smallest, so that each segment knows the length of what follows it
            inside = np.flatnonzero(impact == level)
            edges = np.flatnonzero(np.diff(dimension[inside])) + 1
            lists = [(int(dimension[i[0]]), member[i], value[i]) for i in np.split(inside, edges)]
            self.segments.insert(0, (lists, np.sqrt(left)))
            left = left + np.bincount(member[inside], value[inside] ** 2, len(ids))
        self.lengths = np.sqrt(left)

    def search(self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, and the ids and scores of its k best candidates other than itself.

        Candidates below the query's floor may be left out.
        """
        scores, norms = np.zeros((len(self.ids), len(queries))), np.sqrt((queries ** 2).sum(1))
        others = self.ids[:, None] != ids[None, :]
        scores[~others] = -np.inf
        possible, k_here = others, min(k, len(self.ids))
        for postings, rest in self.segments:
            for dimension, members, values in postings:
                scores[members] += np.outer(values, queries[:, dimension])
            slack = np.outer(rest + _ROUNDING * self.lengths, norms)
            reached = np.partition(scores - slack, -k_here, axis=0)[-k_here]
            possible = others & (scores + slack >= np.maximum(reached, floors))
            if possible.sum() <= 8 * k * len(queries):
                break
        for i, query in enumerate(queries):
            members = np.flatnonzero(possible[:, i])
            exact = self.vectors[members].astype(np.int64) @ query.astype(np.int64)
            best = np.lexsort((self.ids[members], -exact))[:k]
            yield int(ids[i]), self.ids[members[best]], exact[best]


def blocks_by_length(counts: dict[int, int], size: int) -> list[tuple[int, int, int]]:
    """Groups of length classes by falling length: the longest and the shortest class, and the number of blocks.

    Neighbouring classes with few vectors share a group.
    """
    groups, longest, n = [], None, 0
    for c in sorted(counts, reverse=True):
        longest, n = c if longest is None else longest, n + counts[c]
        if n >= size or c == min(counts):
            groups.append((longest, c, max(1, -(-n // size))))
            longest, n = None, 0
    return groups


def blocks_in_reach(groups: list[tuple[int, int, int]], vector: str, floor: str) -> Column:
    """How many blocks, from the longest vectors on, hold any whose product with ``vector`` can reach ``floor``."""
    ends = F.array(*map(F.lit, [0, *np.cumsum([g[2] for g in groups]).tolist()]))
    bound = lambda c: F.pow(F.lit(2.0), (c + _CLASS_ROUNDING) / 8)
    return F.get(ends, F.size(F.filter(F.array(*[F.lit(g[0]) for g in groups]),
                                       lambda longest: bound(longest) * bound(length_class(vector)) >= F.col(floor))))


def search(candidates: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best candidates.

    The score is the integer inner product; ties go to the smaller id, and candidates with the
    query's own id do not count. A query with fewer candidates returns them all. Ids must be whole
    numbers. Queries and candidates meet block by block, so a task holds one block of each. A query
    id that occurs several times is searched once, with its first vector in sorted order. Components
    beyond a shorter vector's end count as zero. Empty tables give an empty result.
    """
    c = materialise(usable(candidates, id_col, vector_col, scale).withColumn("_class", length_class("_v")), "vectors-by-length")
    q = usable(queries, id_col, vector_col, scale).groupBy("_id").agg(F.min("_v").alias("_v"))
    # One row per length class, of which there are a few hundred at most, whatever the number of vectors.
    classes = c.groupBy("_class").agg(F.count(F.lit(1)), F.max(F.size("_v"))).collect() or [(-1, 0, 0)]
    width, groups = max(r[2] for r in classes), blocks_by_length({r[0]: r[1] for r in classes}, CANDIDATES)
    blocks = [g[2] for g in groups]
    ends = np.cumsum(blocks).tolist()
    listed = lambda values: F.array(*map(F.lit, values))
    spread = lambda n: F.pmod(F.xxhash64("_id", "_v"), n).cast("int")

    group = F.size(F.filter(listed([g[1] for g in groups]), lambda shortest: shortest > F.col("_class")))
    c = c.select("_id", "_v", (F.get(listed([0, *ends]), group) + spread(F.get(listed(blocks), group))).alias("cb"))
    q = q.withColumn("qb", spread(F.lit(1 + q.count() // QUERIES))).withColumn("_first", F.col("qb") % blocks[0])

    def found(block: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if block.num_rows and asked.num_rows:
            index = ImpactIndex(block["_id"].to_numpy(), matrix(block["_v"], width))
            ids, vectors, floors = asked["_id"].to_numpy(), matrix(asked["_v"], width), asked["_floor"].to_numpy()
            for start in range(0, len(ids), _AT_ONCE):
                part = slice(start, start + _AT_ONCE)
                for query, members, scores in index.search(ids[part], vectors[part], floors[part], k):
                    out[0] += [query] * len(members)
                    out[1] += members.tolist()
                    out[2] += scores.tolist()
        return pa.table([pa.array(x, pa.int64()) for x in out], names=["query_id", "vec_id", "score"])

    def searched(asked: DataFrame) -> DataFrame:
        asked = asked.select("_id", "_v", "_floor", "qb", "cb")
        visited = c.join(asked.select("cb", F.col("qb").alias("_by")).distinct(), "cb")
        return visited.groupBy("cb", "_by").cogroup(asked.groupBy("cb", "qb")).applyInArrow(found, "query_id long, vec_id long, score long")

    met = searched(q.withColumn("_floor", F.lit(float("-inf"))).withColumn("cb", F.col("_first")))
    if ends[-1] > 1:
        met = materialise(met, "nearest-in-first-block")
        floors = met.groupBy(F.col("query_id").alias("_id")).agg(
            F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).alias("_floor"))
        known = q.join(floors, "_id", "left").withColumn("_floor", F.coalesce("_floor", F.lit(float("-inf"))))
        met = met.unionByName(searched(
            known.withColumn("_reach", blocks_in_reach(groups, "_v", "_floor")).withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(ends[-1] - 1))))
            .filter((F.col("cb") < F.col("_reach")) & (F.col("cb") != F.col("_first")))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
