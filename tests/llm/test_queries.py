"""The operators on the standard tables: every digest and flag against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from thermocline.llm import queries

BLANKS = r"[\x20\x09-\x0D]+"


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str]:
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text or "" for r in rows}


def encoded(tokenizers: str, name: str, texts: dict[int, str]) -> tuple[dict[int, list[int]], Tokenizer]:
    library = Tokenizer.from_file(os.path.join(tokenizers, name))
    library.no_truncation()
    library.no_padding()
    return dict(zip(texts, (e.ids for e in library.encode_batch(list(texts.values()), add_special_tokens=False)))), library


def test_encoded_round_trip_and_counts(spark, odd, tokenizers, texts):
    ids, library = encoded(tokenizers, "byte_bpe_50k.json", texts)
    got = {r.doc_id: r for r in queries.encoded_round_trip(spark, odd).collect()}
    counts = {r.doc_id: tuple(r)[1:4] for r in queries.document_token_counts(spark, odd).collect()}
    assert got.keys() == counts.keys() == texts.keys()
    for i, text in texts.items():
        assert tuple(got[i])[1:4] == (len(ids[i]), sha256(struct.pack(f"<{len(ids[i])}I", *ids[i])), sha256(library.decode(ids[i], skip_special_tokens=False)))
        assert counts[i] == (len(text.encode()), len(ids[i]), len(ids[i]) > 512)


def test_packed_pieces(spark, odd, tokenizers, texts):
    ids, _ = encoded(tokenizers, "word_bpe_49k.json", texts)
    used = dict.fromkeys(texts, 0)
    for r in sorted(queries.packed_sequences(spark, odd).collect(), key=lambda r: (r.doc_id, r.start)):
        whole = [*ids[r.doc_id], 1]
        part = whole[r.start:r.start + r.length]
        assert r.start == used[r.doc_id] and r.doc_tokens == len(whole)
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
        used[r.doc_id] += r.length
    assert used == {i: len(x) + 1 for i, x in ids.items()}


def test_predicted_languages_mark_held_out_documents(spark, odd, texts):
    got = {r.doc_id: r for r in queries.predicted_languages(spark, odd).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        assert got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= got[i].score <= 1
        assert (got[i].lang_pred == "und") == (not any(c.isalpha() for c in text))


def test_passages_removed(spark, odd, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in sorted(texts.items())}
    seen, want = set(), {}
    for i, w in words.items():
        windows = [tuple(w[k:k + 13]) for k in range(len(w) - 12)]
        gone = {k + j for k, x in enumerate(windows) if x in seen for j in range(13)}
        seen.update(windows)
        want[i] = (len(w), len(gone), sha256(" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert {r.doc_id: tuple(r)[1:4] for r in queries.passages_removed(spark, odd).collect()} == want


def test_equal_documents(spark, odd, texts):
    groups: dict[str, list[int]] = {}
    for i, t in sorted(texts.items()):
        groups.setdefault(re.sub(BLANKS, " ", t), []).append(i)
    want = {i: (g[0], len(g), i == g[0], sha256(t)) for t, g in groups.items() for i in g}
    assert {r.doc_id: tuple(r)[1:5] for r in queries.equal_documents(spark, odd).collect()} == want


def test_mixed_sources(spark, odd, texts):
    rows = queries.mixed_sources(spark, odd).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    taken: dict = {}
    for r in rows:
        taken[r.source, r.target, r.source_size] = taken.get((r.source, r.target, r.source_size), 0) + r.taken
    assert all(abs(n - target) <= 0.5 and target <= 2 * size for (_, target, size), n in taken.items())
    assert abs(sum(taken.values()) - 1.5 * sum(r["size"] for r in rows)) < len(taken)
