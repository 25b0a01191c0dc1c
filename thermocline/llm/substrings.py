"""Removal of passages that an earlier document has too, exact at word level.

A window is a run of consecutive words. Documents are dealt into chunks of bounded size. Each chunk
describes its windows in a count-min sketch: several rows of counters, one counter per window and
row chosen by a hash. The sketches of all chunks are added up, a range of counters per task, and each
chunk learns which of its own counters reached two. A window whose smallest counter is one occurs
once in the corpus; counters only overestimate, so no repeated window is lost. Only the others go
into the second pass, which groups them by a 128-bit digest of their words and finds the first
document of each. The third removes the words that later documents repeat.

A chunk sends each distinct counter and window once, whatever the number of copies in it, and what
comes back is one bit for each, so a passage that every document has costs a task a row per chunk.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Bytes of text per chunk, about; a longer document is a chunk's only large one.
CHUNK_BYTES = 8 << 20
#: Rows of the sketch, and counters per row for each byte of text (a word has two bytes at least).
SKETCH_ROWS, COUNTERS_PER_BYTE = 2, 2
#: Odd multipliers of the polynomials that digest windows, and of the final mixing.
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_MIX = np.uint64(0xFF51AFD7ED558CCD)
#: Entries of the table in which a chunk looks up counters; a power of two.
_TABLE = 1 << 24
LAST_ID = np.iinfo(np.int64).max


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _MIX
    return x ^ (x >> np.uint64(29))


@dataclass
class Windows:
    """The windows of a chunk of documents: digests, where each starts, and in which document."""

    words: list[list[bytes]]
    first: np.ndarray   # index of each document's first word
    start: np.ndarray
    doc: np.ndarray
    digests: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None], size: int) -> Windows:
        words = [(t or "").encode().split() for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        first = np.cumsum(counts) - counts
        total = int(counts.sum())
        digest = xxhash.xxh3_64_intdigest
        h = np.fromiter(map(digest, chain.from_iterable(words)), np.uint64, total)
        doc = np.repeat(np.arange(len(words)), counts)
        start = np.flatnonzero(np.arange(total) + size <= (first + counts)[doc])
        sums = []
        for base in _BASES:
            hb, s = _mixed(h + base), np.zeros(max(0, total - size + 1), np.uint64)
            for k in range(size):
                s = s * base + hb[k:k + len(s)]
            sums.append(_mixed(s[start]))
        return cls(words, first, start, doc[start], (sums[0], sums[1]))


def _packed(values: np.ndarray) -> bytes:
    """Sorted numbers below 2^32 as differences, byte by byte in planes, which compress well."""
    return np.diff(values, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").reshape(-1), dtype=np.int64)


@dataclass(frozen=True)
class Layout:
    """How counters and digests are dealt to shards."""

    shards: int
    counters: int

    @property
    def per_shard(self) -> int:
        return -(-self.counters // self.shards)

    def counters_of(self, w: Windows) -> list[np.ndarray]:
        """For each row of the sketch, the counter of each window."""
        return [_mixed(w.digests[0] + np.uint64(r) * w.digests[1]) % np.uint64(self.counters) for r in range(SKETCH_ROWS)]

    def sketch(self, counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One row of a chunk's sketch: the counters in use, in order, and which of them exceed one."""
        x = np.sort(counters)
        new = np.flatnonzero(np.r_[True, x[1:] != x[:-1]][:len(x)])
        return x[new], np.diff(np.append(new, len(x))) > 1

    def ranges(self, counters: np.ndarray) -> np.ndarray:
        return np.searchsorted(counters, np.arange(self.shards + 1, dtype=np.uint64) * np.uint64(self.per_shard))


def _bits(x: np.ndarray) -> bytes:
    return np.packbits(x).tobytes()


def _from_bits(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


SHARD_ROWS = "shard long, chunk long, keys binary, extra binary"
CHUNK_ROWS = "chunk long, pass int, shard long, bits binary"


def _shard_table(rows: list[tuple[int, int, bytes, bytes]]) -> pa.Table:
    cols = list(zip(*rows)) or [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(cols, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names=["shard", "chunk", "keys", "extra"])


def _chunk_table(passed: int, chunks: list[int], shard: int, bits: list[bytes]) -> pa.Table:
    return pa.table([pa.array(chunks, pa.int64()), pa.array([passed] * len(chunks), pa.int32()), pa.array([shard] * len(chunks), pa.int64()),
                     pa.array(bits, pa.binary())], names=["chunk", "pass", "shard", "bits"])


def repeated_counters(rows: pa.Table) -> pa.Table:
    """Add up one shard of all chunks' sketches; for each chunk, which of its counters reached two."""
    keys = [_unpacked(b) for b in rows["keys"].to_pylist()]
    sizes = [len(k) for k in keys]
    twice = np.concatenate([_from_bits(b, n) for b, n in zip(rows["extra"].to_pylist(), sizes)])
    _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(inverse, 1 + twice)
    flags = np.split(total[inverse] >= 2, np.cumsum(sizes)[:-1])
    return _chunk_table(0, rows["chunk"].to_pylist(), rows["shard"][0].as_py(), [_bits(f) for f in flags])


def later_copies(rows: pa.Table) -> pa.Table:
    """Group one shard of all chunks' windows exactly; for each chunk, which of its windows start in an
    earlier document of another chunk."""
    parts = [np.frombuffer(b, "<u8").reshape(2, -1) for b in rows["keys"].to_pylist()]
    keys = np.concatenate(parts, 1)
    ids = np.concatenate([np.frombuffer(b, "<i8") for b in rows["extra"].to_pylist()])
    order = np.lexsort((ids, keys[1], keys[0]))
    new = np.r_[True, (keys[:, order[1:]] != keys[:, order[:-1]]).any(0)]
    earliest = np.empty_like(ids)
    earliest[order] = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    flags = np.split(earliest < ids, np.cumsum([p.shape[1] for p in parts])[:-1])
    return _chunk_table(1, rows["chunk"].to_pylist(), rows["shard"][0].as_py(), [_bits(f) for f in flags])


@dataclass
class Candidates:
    """The distinct windows of a chunk that may occur elsewhere, sorted by digest."""

    window: np.ndarray   # which windows of the chunk
    inverse: np.ndarray  # the distinct one of each
    keys: np.ndarray     # its digest, in two rows
    first_id: np.ndarray  # the smallest document id it starts in here

    @classmethod
    def of(cls, w: Windows, ids: np.ndarray, layout: Layout, bits: dict[int, bytes]) -> Candidates:
        likely = np.ones(len(w.start), bool)
        for r, counters in enumerate(layout.counters_of(w)):
            used, _ = layout.sketch(counters)
            edges = layout.ranges(used).tolist()
            flags = [_from_bits(bits[r * layout.shards + s], b - a) for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            # A small table by the counters' low bits; where two share an entry, both stay likely.
            hot = np.zeros(_TABLE, bool)
            hot[used[np.concatenate([np.zeros(0, bool), *flags])] % np.uint64(_TABLE)] = True
            likely &= hot[counters % np.uint64(_TABLE)]
        window = np.flatnonzero(likely)
        a, b, owner = w.digests[0][window], w.digests[1][window], ids[w.doc[window]]
        order = np.argsort(a)
        same_a = a[order[1:]] == a[order[:-1]]
        if (same_a & (b[order[1:]] != b[order[:-1]])).any():  # half a digest is not enough to tell windows apart
            order = np.lexsort((b, a))
            same_a = a[order[1:]] == a[order[:-1]]
        new = np.r_[True, ~same_a | (b[order[1:]] != b[order[:-1]])][:len(order)]
        inverse = np.empty(len(order), np.int64)
        inverse[order] = np.cumsum(new) - 1
        firsts = order[new]
        lowest = np.minimum.reduceat(owner[order], np.flatnonzero(new)) if len(order) else owner
        return cls(window, inverse, np.stack([a[firsts], b[firsts]]), lowest)

    def ranges(self, shards: int) -> list[int]:
        """Where each shard's digests begin; shards take equal ranges of the first half."""
        step = (1 << 64) // shards + 1
        return [*np.searchsorted(self.keys[0], np.arange(shards, dtype=np.uint64) * np.uint64(min(step, (1 << 64) - 1))).tolist(), self.keys.shape[1]]


def _ids(docs: pa.Table) -> np.ndarray:
    return np.array([LAST_ID if i is None else i for i in docs["_id"].to_pylist()], np.int64)


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                    chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per input row: the id, ``n_words``, ``n_removed`` and ``kept_text``.

    Words end at ASCII blanks and keep their form. Removed is each word covered by a window that also
    starts in a document with a smaller id; this is judged on the input, not on what is left. The
    kept words are joined by one space. Null texts have no words; texts shorter than a window stay
    whole; rows that repeat an id take nothing from each other; rows without an id count as last. An
    empty table gives an empty result.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    chunks = 1 + size // chunk_bytes
    layout = Layout(chunks, COUNTERS_PER_BYTE * size + 1024)
    rows = docs.select(F.pmod(F.xxhash64(id_col), F.lit(chunks)).alias("chunk"), F.col(id_col).cast("long").alias("_id"),
                       F.col(text_col).alias("_text"))
    dealt = rows.repartition(chunks, "chunk")

    def sketch(key: tuple, docs: pa.Table) -> pa.Table:
        w, chunk, out = Windows.of(docs["_text"].to_pylist(), window), key[0].as_py(), []
        for r, (counters, twice) in enumerate(map(layout.sketch, layout.counters_of(w))):
            edges = layout.ranges(counters).tolist()
            out += [(r * layout.shards + s, chunk, _packed((counters[a:b] - np.uint64(s * layout.per_shard)).astype(np.int64)), _bits(twice[a:b]))
                    for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return _shard_table(out)

    def bits_of(back: pa.Table, passed: int) -> dict[int, bytes]:
        return {s: b for s, p, b in zip(*(back[c].to_pylist() for c in ("shard", "pass", "bits"))) if p == passed}

    def candidates(key: tuple, docs: pa.Table, back: pa.Table) -> pa.Table:
        w = Windows.of(docs["_text"].to_pylist(), window)
        c = Candidates.of(w, _ids(docs), layout, bits_of(back, 0))
        edges = c.ranges(layout.shards)
        return _shard_table([(s, key[0].as_py(), c.keys[:, a:b].astype("<u8").tobytes(), c.first_id[a:b].astype("<i8").tobytes())
                             for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a])

    def remove(key: tuple, docs: pa.Table, back: pa.Table) -> pa.Table:
        w, ids = Windows.of(docs["_text"].to_pylist(), window), _ids(docs)
        c = Candidates.of(w, ids, layout, bits_of(back, 0))
        edges, bits = c.ranges(layout.shards), bits_of(back, 1)
        earlier = np.concatenate([np.zeros(0, bool), *(_from_bits(bits[s], b - a) for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a)])
        gone = earlier[c.inverse] | (c.first_id[c.inverse] < ids[w.doc[c.window]])
        starts = w.start[c.window[gone]]
        total = sum(map(len, w.words))
        change = np.bincount(starts, minlength=total + window) - np.bincount(starts + window, minlength=total + window)[:total + window]
        covered = np.cumsum(change)[:total] > 0
        kept, removed = [], []
        for ws, a in zip(w.words, w.first.tolist()):
            hit = covered[a:a + len(ws)]
            removed.append(int(hit.sum()))
            kept.append(b" ".join(x for x, h in zip(ws, hit.tolist()) if not h) if removed[-1] else b" ".join(ws))
        return pa.table([docs["_id"], pa.array([len(ws) for ws in w.words], pa.int64()), pa.array(removed, pa.int64()),
                         pa.array([k.decode() for k in kept], pa.string())], names=[id_col, "n_words", "n_removed", "kept_text"])

    sketches = dealt.groupBy("chunk").applyInArrow(sketch, SHARD_ROWS)
    repeated = sketches.groupBy("shard").applyInArrow(repeated_counters, CHUNK_ROWS)
    likely = dealt.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(candidates, SHARD_ROWS)
    copies = likely.groupBy("shard").applyInArrow(later_copies, CHUNK_ROWS)
    back = repeated.unionByName(copies)
    return dealt.groupBy("chunk").cogroup(back.groupBy("chunk")).applyInArrow(
        remove, f"{id_col} long, n_words long, n_removed long, kept_text string")
