"""Language identification by cross-parsing: text parses into few long phrases of its own language.

For every language a suffix automaton of labelled sample text recognises all its substrings. A text
is read phrase by phrase, each phrase the longest match the automaton allows from there. The fewer
phrases per letter, the closer the text is to the sample, and the language that needs the fewest
wins. The automaton and the restart after each phrase are one set of transitions, so numpy reads many
pieces of text in step.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Letters of sample text per language, and documents they may come from.
SAMPLE_LETTERS = 20_000
SAMPLE_DOCS = 40
#: Texts are parsed in pieces of this many letters; a phrase ends with its piece.
PIECE = 512
#: Texts parsed at the same time.
_AT_ONCE = 500


@lru_cache(1)
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a space for anything else."""
    points = [chr(i) for i in range(0x110000)]
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0x20 for c in points], np.uint32)


def letters(text: str) -> np.ndarray:
    """The code points of a text in lower case, each run of other characters as one space."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    table = letter_table()
    x = table[np.minimum(points, len(table) - 1)]
    return x[(x != 0x20) | np.r_[True, x[:-1] != 0x20]]


class Transitions(NamedTuple):
    """The transitions of an automaton, in space that grows with their number and not with the alphabet.

    The transition of ``state`` with ``letter`` lies at ``base[state] + letter`` if ``owner`` has the
    state there. Otherwise the phrase ends and the letter begins the next one, as ``root`` tells.
    """

    base: np.ndarray
    owner: np.ndarray
    move: np.ndarray
    root: np.ndarray


def automaton(sample: np.ndarray, alphabet: int) -> Transitions:
    """The transitions of a sample's substrings, restarting after each longest match.

    ``sample`` holds codes from 1 to ``alphabet - 1``; code 0 stands for letters of no sample. Entry
    ``2 * state + 1`` means that a phrase begins with this letter, ``2 * state`` that one goes on. A
    letter the sample lacks is a phrase of its own.
    """
    follow: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in sample.tolist():
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
        last = new
    root = np.ones(alphabet, np.int32)
    root[list(follow[0])] = 2 * np.fromiter(follow[0].values(), np.int32, len(follow[0])) + 1
    # States with many transitions are placed first, at random places that leave three quarters free.
    room, places = 4 * sum(map(len, follow)) + 1, random.Random(0)
    base = np.zeros(len(follow), np.int32)
    owner, move = np.full(room + alphabet, -1, np.int32), np.zeros(room + alphabet, np.int32)
    taken = bytearray(room + alphabet)
    for state in sorted(range(1, len(follow)), key=lambda s: -len(follow[s])):
        at = places.randrange(room)
        while any(taken[at + c] for c in follow[state]):
            at = places.randrange(room)
        base[state] = at
        for c, to in follow[state].items():
            taken[at + c], owner[at + c], move[at + c] = 1, state, 2 * to
    return Transitions(base, owner, move, root)


class Model:
    """Transition tables of all languages over one alphabet."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        texts = [letters(t) for _, t in samples]
        known = np.unique(np.concatenate(texts)) if texts else np.zeros(0, np.uint32)
        self.codes = np.zeros(len(letter_table()), np.int32)
        self.codes[known] = np.arange(1, len(known) + 1)
        self.tables = [automaton(self.codes[t], len(known) + 1) for t in texts]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of phrases of each text in each language, and its number of letters."""
        read = [letters(t) for t in texts]
        sizes = np.array([len(r) for r in read])
        count = np.array([np.count_nonzero(r != 0x20) for r in read])
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        out = np.zeros((len(self.tables), len(texts)), np.int64)
        if not len(owner):
            return out, count
        grid = np.full((len(owner), PIECE), -1, np.int32)
        row = 0
        for r, n in zip(read, pieces.tolist()):
            if n:
                grid[row:row + n].reshape(-1)[:len(r)] = self.codes[r]
                row += n
        order = np.argsort(-(grid >= 0).sum(1), kind="stable")  # longest pieces first, so that the rest drop out together
        columns, owner = np.ascontiguousarray(grid[order].T), owner[order]
        active = (columns >= 0).sum(1)
        for i, t in enumerate(self.tables):
            state, begun = np.zeros(len(owner), np.int32), np.zeros(len(owner), np.int64)
            for letter, n in zip(columns, active.tolist()):
                at = t.base[state[:n]] + letter[:n]
                step = np.where(t.owner[at] == state[:n], t.move[at], t.root[letter[:n]])
                begun[:n] += step & 1
                state[:n] = step >> 1
            out[i] = np.bincount(owner, begun, len(texts))
        return out, count


@lru_cache(2)
def model(samples: tuple[tuple[str, str], ...]) -> Model:
    return Model(samples)


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[tuple[str, str], ...]:
    """Sample text per language, from a bounded number of labelled documents.

    Takes ``SAMPLE_DOCS`` documents of each language in the order of a hash of their ids and keeps
    ``SAMPLE_LETTERS`` letters in equal shares, so the model has the same size whatever the corpus.
    Rows without a label or text are skipped.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("i"), F.col(lang_col).alias("l"), F.xxhash64(F.col(id_col)).alias("h"))
    order = Window.partitionBy("l").orderBy("h", "i")
    chosen = rows.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= SAMPLE_DOCS).select("i").distinct()
    share = SAMPLE_LETTERS // SAMPLE_DOCS
    ids = [r.i for r in chosen.collect()]
    texts = labelled.filter(F.col(id_col).isin(ids) & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("l"), F.col(id_col).alias("i"), F.substring(F.col(text_col), 1, 4 * share).alias("t")).collect()
    samples: dict[str, list[str]] = {}
    for r in sorted(texts, key=lambda r: (r.l, r.i, r.t or "")):
        samples.setdefault(r.l, []).append("".join(map(chr, letters(r.t or "")[:share])))
    return tuple((lang, " ".join(parts)) for lang, parts in samples.items())


def predictor(samples: tuple[tuple[str, str], ...]) -> Callable[..., Column]:
    """A function of a text column that gives ``lang_pred`` and ``score``; see :func:`identify`."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        m = model(samples)
        names, scores = [], [np.zeros(0)]
        for start in range(0, len(texts), _AT_ONCE):
            part = [t or "" for t in texts.iloc[start:start + _AT_ONCE]]
            phrases, count = m.phrases(part)
            if not m.languages:
                names += [UNKNOWN] * len(part)
                scores.append(np.zeros(len(part)))
                continue
            ranked = np.sort(phrases, 0)
            saved = 1 - ranked[0] / np.maximum(ranked[1], 1) if len(ranked) > 1 else np.ones(len(part))
            names += [m.languages[b] if n else UNKNOWN for b, n in zip(phrases.argmin(0), count)]
            scores.append(np.where(count > 0, saved, 0.0))
        return pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": np.concatenate(scores)})

    return predict


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id, ``lang_pred`` and ``score``.

    The whole text is read. ``score`` is the share of phrases that the winner saves against the next
    language, from 0 (a tie, which goes to the language first in the alphabet) to 1; with one language
    it is 1. Null texts and texts without a letter are ``und`` with score 0, as is everything if
    nothing was learned.
    """
    found = docs.select(F.col(id_col).alias(id_col), predictor(samples)(F.col(text_col)).alias("_found"))
    return found.select(id_col, "_found.lang_pred", "_found.score")
