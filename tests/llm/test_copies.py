"""Whole copies, near copies and shared passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from thermocline.llm import components, exact_dedup, simhash, substrings


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("block_bytes", [7, 8192])
def test_equal_texts(docs, rows, block_bytes):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(normal(text), []).append(i)
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.equal_text_groups(docs, block_bytes=block_bytes).collect()}
    assert got == {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_equal_texts_with_repeated_ids_and_null_ids(spark):
    d = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (None, "b"), (3, "a"), (3, "a")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in exact_dedup.equal_text_groups(d).collect())
    assert got == [("1", 1, 3, True), ("1", 1, 3, True), ("2", 1, 3, False), ("3", 1, 3, False), ("3", 1, 3, False), ("None", 1, 3, False)]


def test_keep_one_copy_keeps_all_columns(docs, rows, no_docs):
    kept = exact_dedup.keep_one_copy(docs)
    assert kept.columns == docs.columns
    texts = [normal(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({normal(r[1]) for r in rows})
    assert exact_dedup.keep_one_copy(no_docs).count() == 0


def slow_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def lowest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates(docs, rows, no_docs):
    marks = {i: slow_fingerprint(t) for i, t, *_ in rows}
    label = lowest_reachable(marks, [(a, b) for a, b in combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 2])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{marks[i]:016x}", label[i]) for i in marks}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_golay_keys_miss_no_pair(spark):
    """Every way to flip one bit, and many ways to flip two, among random fingerprints."""
    r = random.Random(3)
    start = [r.getrandbits(64) for _ in range(20)]
    near = [(f, f ^ (1 << a) ^ (0 if a == b else 1 << b)) for f in start for a in range(64) for b in r.sample(range(64), 8) + [a]]
    values = sorted({v for p in near for v in p})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    found = {(a, b) for a, b in simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()}
    as_signed = dict(zip(values, signed))
    assert {tuple(sorted((as_signed[a], as_signed[b]))) for a, b in near} <= found
    unsigned = lambda v: v & (1 << 64) - 1
    assert all((unsigned(a) ^ unsigned(b)).bit_count() <= 2 for a, b in found)


def test_components_of_chains_stars_and_loops(spark):
    r = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 180)] + [(7, i) for i in range(8, 40)] + [(5, 5), (60, 61), (61, 60), (60, 61)]
    r.shuffle(edges)
    got = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    want = lowest_reachable({n for e in edges for n in e if e[0] != e[1]}, [e for e in edges if e[0] != e[1]])
    assert got == want
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def without_repeats(rows, size=13):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][s:s + size]), i)
    out = {}
    for i, ws in words.items():
        gone = {k for s in range(len(ws) - size + 1) if first[tuple(ws[s:s + size])] < i for k in range(s, s + size)}
        out[i] = (len(ws), len(gone), b" ".join(w for k, w in enumerate(ws) if k not in gone).decode())
    return out


@pytest.mark.parametrize("chunk_bytes", [500, 8 << 20])
def test_passages(docs, rows, no_docs, chunk_bytes):
    got = {r.doc_id: tuple(r)[1:] for r in substrings.without_repeats(docs, chunk_bytes=chunk_bytes).collect()}
    want = without_repeats([r[:2] for r in rows])
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 500
    assert substrings.without_repeats(no_docs).count() == 0


def test_passages_with_repeated_and_null_ids(spark):
    text = " ".join(map(str, range(20)))
    d = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "x " + text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in substrings.without_repeats(d).collect())
    assert got == [("1", 0), ("1", 0), ("2", 20), ("None", 20)]


@pytest.mark.parametrize("keep", [exact_dedup.keep_one_copy, simhash.keep_one_near_copy])
def test_one_row_of_each_text_stays(spark, keep):
    """Ids that repeat, with other texts or the same, and null ids; equal texts are the only copies here."""
    r = random.Random(6)
    texts = [" ".join(r.choice("abcdefghijklmnopqrstuvwxyz") * 3 for _ in range(40)) for _ in range(12)]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[0]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (5, texts[3]),
            *[(r.choice((None, 7, 8, 9)), r.choice(texts[4:])) for _ in range(60)]]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, _key string, component string").repartition(4)
    got = keep(docs.select("doc_id", "text", "component"))
    assert got.columns == ["doc_id", "text", "component"]
    best = {t: min((i is None, i or 0) for i, u in rows if u == t) for t in {t for _, t in rows}}
    assert sorted((row.text, (row.doc_id is None, row.doc_id or 0)) for row in got.collect()) == sorted(best.items())
