"""Encoding, decoding, counting and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import struct
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from thermocline.llm import byte_pairs, packing, token_counts

PIECES = [" ", "  ", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", "\u3000", "a", "A", "the", "The", "\u00e9", "e\u0301", "\u00e0", "\u00df", "\u0130", "J\u030c",
          "\u03a3", "'s", "'", "!", "!!", "1", "\u0663", "aaaa", "\u65e5\u672c", "\U0001f44d", "<|endoftext|>", "<|ENDOFTEXT|>", "j\u030c", "T\u0308", "<|startoftext|>"]


@pytest.fixture(scope="module")
def texts(rows) -> list[str]:
    """Made-up mixtures of characters that tokenizers treat specially, and the documents' texts."""
    r = random.Random(2)
    return ["".join(r.choice(PIECES) for _ in range(r.randrange(25))) for _ in range(6000)] + [t or "" for _, t, *_ in rows]


def library_ids(path, texts):
    t = Tokenizer.from_file(path)
    return [e.ids for e in t.encode_batch(texts, add_special_tokens=False)], t


def test_byte_pairs_as_the_library(tokenizers, texts):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    want, library = library_ids(path, texts)
    v, e = byte_pairs.vocabulary(path), byte_pairs.encoder(path)
    got = e.encode([v.fragments(t.encode()) for t in texts])
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == want
    assert [v.decode(g) for g in got] == [library.decode(w, skip_special_tokens=False) for w in want]
    assert token_counts.merge_table(path).totals(texts) == [len(w) for w in want]


def test_runs_of_mixed_blanks_as_the_library(tokenizers):
    """Tokens such as blank, no-break space, blank, no-break space reach across single blanks."""
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    r = random.Random(4)
    texts = ["a \u00a0 \u00a0 b", *("a" + " \u00a0" * n + " b" for n in range(12)),
             *("".join(r.choice("  \u00a0\u00a0\u2003\u202f\u3000\n\x1f\x85a!") for _ in range(r.randrange(20))) for _ in range(4000))]
    want = [len(w) for w in library_ids(path, texts)[0]]
    assert token_counts.merge_table(path).totals(texts) == want
    v, e = byte_pairs.vocabulary(path), byte_pairs.encoder(path)
    assert [len(i) // 4 for i in e.encode([v.fragments(t.encode()) for t in texts])] == want


def test_long_texts_without_ascii_blanks_as_the_library(tokenizers):
    """Made-up texts whose words are long, with blanks of other kinds, apostrophes and special tokens."""
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    r = random.Random(9)
    signs = ["\u65e5\u672c", "\u8a9e", "\u3002", "\u3000", "\u2003", "\xa0", "'", "'s", "'ll", "!!", "\u00e9", "\u0301", "a", "12", "\U0001f44d", "\u0436\u0437", "\x85"]
    texts = ["".join(r.choice(signs) for _ in range(r.randrange(30, 200))) for _ in range(4000)]
    texts += [t + "<|endoftext|>" + t for t in texts[:50]]
    want, _ = library_ids(path, texts)
    v, e = byte_pairs.vocabulary(path), byte_pairs.encoder(path)
    assert [np.frombuffer(g, "<u4").tolist() for g in e.encode([v.fragments(t.encode()) for t in texts])] == want
    assert len(v.cut(("\u65e5\u672c\u8a9e" * 40).encode())) > 1


def test_memory_and_results_for_extreme_texts(spark, tokenizers):
    """Made-up texts: 5,000,000 blanks, a word of 1 MB, and many texts of ever new Chinese signs."""
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    v, e = byte_pairs.vocabulary(path), byte_pairs.encoder(path)
    for text, n in ((" " * 5_000_000, 5_000_000), ("a" * 1_000_000, 250_000)):
        ids, = e.encode([v.fragments(text.encode())])
        assert len(ids) == 4 * n and v.decode(ids) == text
    r = random.Random(1)
    table, words = token_counts.merge_table(path), packing.word_encoder(os.path.join(tokenizers, "word_bpe_49k.json"))
    for _ in range(30):
        texts = ["".join(chr(0x4e00 + r.randrange(20_000)) + " " * (r.random() < 0.1) for _ in range(3000)) for _ in range(10)]
        e.encode([v.fragments(t.encode()) for t in texts])
        words.encode(map(words.words, texts))
        table.totals(texts)
    for known, most in ((e, byte_pairs.REMEMBERED), (words, byte_pairs.REMEMBERED), (table.known, token_counts.REMEMBERED)):
        size = sys.getsizeof(known) + sum(sys.getsizeof(k) + sys.getsizeof(n) for k, n in known.items())
        assert size <= 1.2 * known.held + (1 << 20) and known.held <= most + (8 << 20) and max(map(len, known)) <= 64


def test_words_as_the_library(tokenizers, texts):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    e = packing.word_encoder(path)
    got = e.encode(map(e.words, texts))
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == library_ids(path, texts)[0]


def test_round_trip(tokenizers, docs, rows, no_docs):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    back = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path)
    assert dict(back.collect()) == {i: t or "" for i, t, *_ in rows}
    digests = {r.doc_id: r for r in byte_pairs.round_trip(docs, path).collect()}
    assert len(digests) == len(rows) and all(r.decoded_sha256 for r in digests.values())
    assert byte_pairs.round_trip(no_docs, path).count() == 0


def test_counts(tokenizers, docs, rows, no_docs):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    want = library_ids(path, [t or "" for _, t, *_ in rows])[0]
    got = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(docs, path, limit=60).collect()}
    assert got == {r[0]: (len((r[1] or "").encode()), len(w), len(w) > 60) for r, w in zip(rows, want)}
    assert token_counts.count_tokens(no_docs, path).count() == 0


@pytest.mark.parametrize("window", [16, 2048])
def test_packing_loses_and_repeats_nothing(tokenizers, docs, rows, no_docs, window):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    want = {r[0]: [*w, 1] for r, w in zip(rows, library_ids(path, [t or "" for _, t, *_ in rows])[0])}
    pieces = packing.pack(docs, path, window).collect()
    whole, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = list(struct.unpack(f"<{p.length}I", p.ids))
        assert p.start == len(whole.setdefault(p.doc_id, [])) and p.doc_tokens == len(want[p.doc_id])
        whole[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length, p.padded_length))
    assert whole == want
    short = 0
    for s in sequences.values():
        end = 0
        for offset, length, _ in sorted(s):
            assert offset == end
            end += length
        assert end <= window and {x[2] for x in s} == {end if end & (end - 1) == 0 else window}
        short += end < window
    assert short <= 1 and sorted(sequences) == list(range(len(sequences)))
    assert packing.pack(no_docs, path, window).count() == 0


def test_plan_fills_windows_with_few_cuts():
    """Most rests of a broad histogram find partners that fill a window exactly."""
    h = np.random.default_rng(0).poisson(400, 2048)
    plan = packing.Plan(h)
    assert plan.stream_tokens < 0.2 * (h * np.arange(2048)).sum()
    one = np.zeros(2048, np.int64)
    one[1500] = 1000
    assert packing.Plan(one).place(1500, 999)[-1][1] >= 0
