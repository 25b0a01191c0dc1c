"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period p and at least two full periods that can't be
extended. The text's suffixes are sorted, and neighbours in that order are united by descending
length of their common beginning, like edges in Kruskal's algorithm. When two classes are united at
length l, two of their positions that become neighbours at a distance p of at most l start a stretch
of p + l words with period p, and p is its smallest, since a smaller one would have put a position
between them before. A run appears once at its first word, and the stretch then ends where it ends.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.texts import map_texts

#: Words of the shortest run.
SHORTEST = 12


def repeated_windows(words: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """The numbers of the texts in which some ``length`` words in a row occur twice."""
    name, width = pd.factorize(text * (words.max(initial=0) + 1) + words)[0], 1
    while width < length and len(name):
        step = min(width, length - width)
        name = pd.factorize(name[:-step] * (name.max() + 1) + name[step:])[0]
        width += step
    same = text[:len(name)] == text[len(text) - len(name):] if len(name) else np.zeros(0, bool)
    name, owner = name[same], text[:len(name)][same]
    return np.unique(owner[np.bincount(name, minlength=1)[name] > 1])


def sorted_suffixes(words: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order, by doubling the number of words compared."""
    n, width = len(words), 1
    order = np.argsort(words, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.searchsorted(words[order], words[order])
    open_ = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(open_):
        further = np.where(open_ + width < n, rank[np.minimum(open_ + width, n - 1)] + 1, 0)
        key = rank[open_] * (n + 1) + further
        by = np.argsort(key, kind="stable")
        key, at, old = key[by], open_[by], rank[open_[by]]
        place = np.arange(len(key))
        starts = np.r_[True, key[1:] != key[:-1]]
        first = np.maximum.accumulate(np.where(starts, place, 0))
        group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
        rank[at] = old + first - group
        alone = starts & np.r_[starts[1:], True]
        open_, width = at[~alone], 2 * width
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes


def common_lengths(words: list[int], suffixes: np.ndarray) -> np.ndarray:
    """For each suffix in sorted order the number of words that it begins with like the one before it."""
    n = len(words)
    before = np.empty(n, np.int64)
    before[suffixes[1:]], before[suffixes[0]] = suffixes[:-1], -1
    lengths, same = [0] * n, 0
    for i, j in enumerate(before.tolist()):
        if j < 0:
            same = 0
            continue
        while i + same < n and j + same < n and words[i + same] == words[j + same]:
            same += 1
        lengths[i] = same
        same = max(same - 1, 0)
    return np.array(lengths, np.int64)[suffixes]


def _united(few: list[int], many: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """Two ordered position sets as one, and the positions of different sets that are neighbours in it."""
    new = []
    for k, x in enumerate(few):
        at = bisect_left(many, x)
        if at and (k == 0 or few[k - 1] < many[at - 1]):
            new.append((many[at - 1], x))
        if at < len(many) and (k + 1 == len(few) or few[k + 1] > many[at]):
            new.append((x, many[at]))
    if len(few) > 8:
        return sorted(many + few), new  # joins two sorted stretches in linear time
    for x in few:
        many.insert(bisect_left(many, x), x)
    return many, new


def runs(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """All runs of at least ``shortest`` words as (start, length, period), by start, then period."""
    w, suffixes = words.tolist(), sorted_suffixes(words)
    lengths = common_lengths(w, suffixes)
    edges = np.flatnonzero(2 * lengths >= shortest)  # a run has at most half of its words before the first repeat
    edges = edges[np.argsort(-lengths[edges], kind="stable")]
    above: dict[int, int] = {}
    positions: dict[int, list[int]] = {}

    def find(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    found = []
    for edge, same, a, b in zip(edges.tolist(), lengths[edges].tolist(), suffixes[edges - 1].tolist(), suffixes[edges].tolist()):
        one, other = find(edge - 1), find(edge)
        few, many = positions.pop(one, None) or [a], positions.pop(other, None) or [b]
        if len(few) > len(many):
            few, many, one, other = many, few, other, one
        above[one] = other
        positions[other], new = _united(few, many)
        for i, j in new:
            if j - i <= same and j - i + same >= shortest and (i == 0 or w[i - 1] != w[j - 1]):
                found.append((i, j - i + same, j - i))
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _collapse(texts: list[str], shortest: int) -> tuple[list, list[str]]:
    split = [t.encode().split() for t in texts]
    sizes = np.array([len(w) for w in split])
    codes = pd.factorize(np.array([w for words in split for w in words], object))[0].astype(np.int64)
    ends = np.cumsum(sizes)
    found: list[list] = [[] for _ in split]
    for t in repeated_windows(codes, np.repeat(np.arange(len(split)), sizes), shortest // 2).tolist():
        found[t] = runs(codes[ends[t] - sizes[t]:ends[t]], shortest)
    return ([[dict(zip(("start", "length", "period"), r)) for r in f] for f in found],
            [b" ".join(collapsed(w, f) if f else w).decode() for w, f in zip(split, found)])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """One row per document: the id, ``runs`` and ``collapsed_text``.

    Words end at ASCII blanks. ``runs`` lists every run of at least ``shortest`` words, as ``start``
    (word number from 0), ``length`` and ``period``, by start, then period. ``collapsed_text`` holds
    the words that no run repeats after its first period, joined by one space. Null texts count as
    empty; texts without words have no runs; repeated ids are reported row by row. An empty table
    gives an empty result. Texts are handled one after the other, each whole, so memory grows with
    the longest text only.
    """
    return map_texts(docs, id_col, text_col, {"runs": "runs", "collapsed_text": "string"}, lambda: lambda texts: _collapse(texts, shortest))


def longest_run(found: Column) -> Column:
    """The run with most words; of equally long ones the first, then the one with the smallest period."""
    ranked = F.transform(found, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("small")))
    best = F.array_max(ranked)
    return F.when(best.isNotNull(), F.struct((-best["before"]).alias("start"), best["length"].alias("length"), (-best["small"]).alias("period")))
