"""Training sequences of a fixed length with hardly any padding.

Each document's tokens, with an end token, are cut into full windows and one rest. Windows are
sequences of their own. The rests are packed by a plan made from their length histogram alone:
combinations of two or three lengths that fill a window exactly are enumerated, a non-negative
least squares problem says how often to repeat each, and the repeats are rounded down to what the
histogram holds. The rests left over are packed greedily end to end, cutting the one that crosses
a window's end. The plan has a bounded size whatever the number of documents; each document finds
its place from its length and its number among the documents of that length.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from thermocline.llm.byte_pairs import PieceIds, byte_of_symbol
from thermocline.llm.storage import materialise
from thermocline.llm.texts import map_texts

WINDOW = 2048
END_ID = 1
#: Documents cut into pieces at the same time.
_AT_ONCE = 500
#: Letters up to here are old enough that all Unicode tables agree on them.
_LATIN_END = "ɐ"


class WordIds(PieceIds):
    """Encodes words of a vocabulary that drops white space, so that each word's ids stand on their own.

    Tokens that end a word carry a suffix in the vocabulary. Here a byte that UTF-8 never uses stands
    for it; it joins a word's last byte first, as those pairs have the lowest ids of all pairs.
    """

    END = b"\xff"

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.path = path
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = [t["content"] for t in spec["added_tokens"]]
        suffix, symbols = spec["model"]["end_of_word_suffix"], byte_of_symbol()
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.special:
                ends = token.endswith(suffix) and token != suffix
                ranks[bytes(symbols[c] for c in (token[:-len(suffix)] if ends else token)) + self.END * ends] = i
        self.merge = tiktoken.Encoding("words", pat_str=".", mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def words(self, text: str) -> list[bytes]:
        """The words of a text, with A-Z in lower case where the vocabulary makes them so anyway.

        Lower-casing first changes nothing but for accents that combine with a letter only in lower
        case, and for special tokens written in capitals.
        """
        data = text.encode()
        low = data.lower()
        return (data if b"\xcc" in data or b"\xcd" in data or b"<|" in data else low).split()

    def ids(self, piece: bytes) -> list[int]:
        word = piece.decode()
        if not piece.isascii() and max(word) >= _LATIN_END or "<" in word and any(s in word for s in self.special):
            return self.library.encode(word, add_special_tokens=False).ids
        if piece.isascii():
            word = word.lower()
        else:
            word = "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        out = []
        for part in [word] if word.isalpha() else self.split(word):
            out += self.merge(part.encode() + self.END)
        return out


@lru_cache(2)
def word_encoder(path: str) -> WordIds:
    return WordIds(path)


def combinations_filling(window: int, step: int) -> np.ndarray:
    """Rows of three lengths that add up to ``window``: all pairs (with a zero), and all triples
    whose smallest length is a multiple of ``step``."""
    rows = []
    for a in range(0, window // 3 + 1, step):
        b = np.arange(max(a, 1), (window - a) // 2 + 1)
        rows.append(np.stack([np.full_like(b, a), b, window - a - b], 1))
    return np.concatenate(rows)


def repeats(histogram: np.ndarray, combos: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How often to use each combination so that together they come close to the histogram.

    Non-negative least squares by multiplicative updates, which keep every count at zero or above.
    ``histogram[n]`` counts the rests of length n; entry 0 is not used.
    """
    def spread(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(combos[:, k], x, len(histogram)) for k in range(3))
        total[0] = 0
        return total

    h = histogram.astype(float)
    h[0] = 0
    wanted = h[combos].sum(1)
    x = h[combos].min(1, where=combos > 0, initial=np.inf) / 8
    for _ in range(rounds):
        x *= wanted / np.maximum(spread(x)[combos].sum(1), 1e-12)
    return x


class Plan:
    """Where the rests of each length go: ``runs[n]`` lists (first number, sequence, offset, uses
    per sequence) for the rests of length n, by their number among that length."""

    def __init__(self, histogram: np.ndarray, window: int = WINDOW, step: int = 64):
        left = histogram.astype(np.int64).copy()
        left[0] = 0
        combos = combinations_filling(window, step)
        wish = repeats(left, combos)
        whole = np.diff(np.floor(np.cumsum(wish) + 0.5), prepend=0).astype(np.int64)  # carries each remainder on
        runs: list[list[tuple[int, int, int, int]]] = [[] for _ in range(window)]
        taken, self.sequences = np.zeros(window, np.int64), 0
        for i in np.argsort(-whole, kind="stable")[:np.count_nonzero(whole)].tolist():
            lengths = [n for n in combos[i].tolist() if n]
            uses = {n: lengths.count(n) for n in lengths}
            times = min(int(whole[i]), *(int(left[n]) // u for n, u in uses.items()))
            if times <= 0:
                continue
            offset = 0
            for n, u in uses.items():
                runs[n].append((int(taken[n]), self.sequences, offset, u))
                offset += n * u
                taken[n] += u * times
                left[n] -= u * times
            self.sequences += times
        self.runs = [np.array(r, np.int64).reshape(-1, 4) for r in runs]
        self.planned = taken
        #: The rests left over lie end to end, by length; where those of each length begin.
        tokens = left * np.arange(window)
        self.stream = np.cumsum(tokens) - tokens
        self.stream_tokens = int(tokens.sum())
        self.window = window

    def place(self, length: int, number: int) -> list[tuple[int, int, int]]:
        """(sequence, offset, length) of each piece of the rest with this length and number."""
        if number < self.planned[length]:
            r = self.runs[length]
            first, sequence, offset, uses = r[np.searchsorted(r[:, 0], number, "right") - 1].tolist()
            return [(sequence + (number - first) // uses, offset + length * ((number - first) % uses), length)]
        at = int(self.stream[length]) + (number - int(self.planned[length])) * length
        pieces = []
        while length:
            n = min(length, self.window - at % self.window)
            pieces.append((self.sequences + at // self.window, at % self.window, n))
            at, length = at + n, length - n
        return pieces


def tokenized(docs: DataFrame, tokenizer_file: str, window: int, id_col: str, text_col: str, end_id: int = END_ID) -> DataFrame:
    """Each text's tokens followed by the end token, numbered within its task.

    ``_id``, ``ids``, ``rest`` (tokens after the last full window), ``block`` (the task), ``number``
    (among the rests of that length in the block) and ``windows`` (full ones earlier in the block).
    """
    def prepare():
        e, end = word_encoder(tokenizer_file), struct.pack("<I", end_id)
        seen, block, before = [0] * window, TaskContext.get().partitionId(), 0

        def number(texts: list[str]) -> list:
            nonlocal before
            ids, rows = [i + end for i in e.encode(map(e.words, texts))], []
            for i in ids:
                full, rest = divmod(len(i) // 4, window)
                rows.append((rest, block, seen[rest], before))
                seen[rest] += 1
                before += full
            return [ids, *zip(*rows)]

        return number

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    numbers = dict.fromkeys(("rest", "block", "number", "windows"), "long")
    return map_texts(rows, "_id", "_text", {"ids": "binary"} | numbers, prepare)


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens laid out in sequences of at most ``window`` tokens.

    One row per piece: the id, ``start`` (the document's tokens before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and ``padded_length``. Sequences have no gaps; only the last one can be shorter than the
    window, and is padded unless its length is a power of two. Null texts count as empty and consist
    of the end token. Rows that repeat an id are packed one by one; an empty table gives no pieces.
    """
    rows = materialise(tokenized(docs, tokenizer_file, window, id_col, text_col), "packing")
    size = F.octet_length("ids") / 4
    blocks = rows.groupBy("block", "rest").agg(F.count(F.lit(1)).alias("n"), F.sum(F.floor(size / window)).alias("w"))
    blocks = materialise(blocks, "packing")
    by_rest = blocks.groupBy("rest").agg(F.sum("n"), F.sum("w")).collect()  # at most one row per length
    histogram = np.zeros(window, np.int64)
    for rest, n, _ in by_rest:
        histogram[rest] = n
    plan = Plan(histogram, window)
    after = plan.sequences + -(-plan.stream_tokens // window)
    last, short = after - 1, plan.stream_tokens % window
    padded = short if short & (short - 1) == 0 else window
    # Numbers within blocks become numbers over all: sums over earlier blocks, in two levels so that no task gets all blocks.
    earlier = Window.partitionBy("rest").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    starts = starts.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("rest", "before"))).alias("before"), F.sum("w").alias("w"))
    group = F.floor(F.col("block") / 1000)
    groups = starts.groupBy(group.alias("g")).agg(F.sum("w").alias("w"))
    groups = groups.select("g", (F.coalesce(F.sum("w").over(Window.orderBy("g").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("base"))
    within = Window.partitionBy("g").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("g", group).join(groups, "g").select(
        "block", "before", (F.col("base") + F.coalesce(F.sum("w").over(within), F.lit(0))).alias("windows_before"))
    placed = rows.join(starts, "block").select(
        "_id", "ids", "rest", (F.col("number") + F.coalesce(F.col("before")[F.col("rest")], F.lit(0))).alias("number"),
        (F.col("windows") + F.col("windows_before")).alias("windows"))
    names = ("start", "length", "doc_tokens", "sequence_id", "offset", "padded_length")
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _AT_ONCE) for b in batches for i in range(0, b.num_rows, _AT_ONCE)):
            source, data, out = [], [], []
            rest, number, windows = (batch.column(i).to_pylist() for i in (2, 3, 4))
            for i, ids in enumerate(batch.column(1)):
                b = ids.as_py()
                total, start = len(b) // 4, 0
                pieces = [(after + windows[i] + k, 0, window) for k in range(total // window)]
                for sequence, offset, n in pieces + plan.place(rest[i], number[i]):
                    source.append(i)
                    data.append(b[4 * start:4 * (start + n)])
                    out.append((start, n, total, sequence, offset, padded if sequence == last and short else window))
                    start += n
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), pa.array(data, pa.binary()),
                                                  *(pa.array(c, pa.int64()) for c in zip(*out))], schema.names)

    return placed.mapInArrow(run, schema)
