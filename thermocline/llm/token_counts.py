"""Token counts of whole texts by merging byte pairs in numpy arrays, many words at a time.

The words of a batch of texts are held as one ragged array of symbols. In each step every word
finds its pair of lowest rank and merges all its occurrences; words without a pair that can merge
drop out. A token is always made by a merge of lower rank than those that use it, so merging all
words at once, each at its own rank, gives the same symbols as merging one pair after another.
What is left is counted, each distinct word once.
"""

from __future__ import annotations

import json
import re
import sys
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.llm.byte_pairs import WORDS, byte_of_symbol
from thermocline.llm.texts import map_texts

_words = regex.compile(WORDS).findall
#: Unicode's white space, as the vocabulary's word rule has it; Python's own class has more characters.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs of blanks with the non-blanks after them: no word crosses from one to the next.
_chunks = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+").findall
#: Characters of the longest chunk that is remembered, and bytes of all that a worker remembers; it forgets them all beyond that.
LONGEST, REMEMBERED = 64, 128 << 20
#: Bytes that an entry takes beside its chunk.
ENTRY = 130
NO_MERGE = np.int64(1) << 60


class Known(dict):
    """Token counts by chunk of text; chunks not known yet count as none and are noted in ``missed``."""

    def __init__(self) -> None:
        super().__init__()
        self.missed: list[str] = []
        self.held = 0

    def __missing__(self, chunk: str) -> int:
        self.missed.append(chunk)
        return 0


class MergeTable:
    """Ranks of mergeable pairs, looked up for whole arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        self.size = 1 + max(ids.values())
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.result = np.array([ids[a + b] for a, b in merges], np.int64)
        self.symbol = np.zeros(256, np.int64)
        for s, b in byte_of_symbol().items():
            self.symbol[b] = ids[s]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.known = Known()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.order[at], NO_MERGE)

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each word."""
        counts = np.array([len(w) for w in words], np.int64)
        symbols = self.symbol[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), counts)
        while len(symbols) > 1:
            rank = np.append(np.where(owner[1:] == owner[:-1], self.ranks(symbols[:-1], symbols[1:]), NO_MERGE), NO_MERGE)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            active = lowest < NO_MERGE
            if not active.any():
                break
            merge = active & (rank == lowest)
            # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
            at = np.flatnonzero(merge)
            first = np.r_[True, np.diff(at) > 1]
            run_start = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.result[rank[at]]
            np.subtract.at(counts, owner[at], 1)
            active[at + 1] = False
            symbols, owner = symbols[active], owner[active]
        return counts

    def learn(self, chunks: list[str]) -> dict[str, int]:
        """Count the tokens of new chunks: split into words, merge, add up. Short ones are remembered."""
        words = [_words(c) for c in chunks]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        counts = self.count([w.encode() for w in distinct]).tolist() if distinct else []
        new = {c: sum(counts[distinct[w]] for w in ws) for c, ws in zip(chunks, words)}
        short = {c: n for c, n in new.items() if len(c) <= LONGEST}
        self.known.update(short)
        self.known.held += sum(map(sys.getsizeof, short)) + ENTRY * len(short)
        return new

    def totals(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; a special token written in a text counts as one."""
        if self.known.held > REMEMBERED:
            self.known = Known()
        totals, new = [], []
        for t in texts:
            extra, parts = 0, [t]
            for s in self.special:
                extra += t.count(s)
                parts = [q for p in parts for q in p.split(s)]
            known = sum(map(self.known.__getitem__, chain.from_iterable(map(_chunks, parts))))
            totals.append(extra + known)
            new.append(self.known.missed)
            self.known.missed = []
        counts = self.learn(list(set(chain.from_iterable(new))))
        return [n + sum(map(counts.__getitem__, m)) for n, m in zip(totals, new)]


@lru_cache(2)
def merge_table(path: str) -> MergeTable:
    return MergeTable(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id, ``n_bytes`` of its UTF-8 text, ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``tokenizer_file`` holds a byte-level vocabulary with one special token at most and must lie at
    the same path on every executor. Null texts count as empty: no bytes, no tokens. Repeated rows
    are counted alike.
    """
    def prepare():
        table = merge_table(tokenizer_file)
        return lambda texts: [[len(t.encode()) for t in texts], table.totals(texts)]

    counted = map_texts(docs, id_col, text_col, {"n_bytes": "long", "n_tokens": "long"}, prepare)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
