"""Byte-pair encoding and decoding of whole texts, cut at boundaries no token can cross.

A merge only ever makes a token of the vocabulary, so a pair of neighbouring bytes that occurs in
no token always lies between two tokens. The encoder cuts texts where a non-blank byte meets a
blank and that pair occurs in no token, and long fragments also inside, wherever such a pair lies
between two characters. The fragments are encoded on their own, each distinct one once, and their
ids concatenated. Two kinds of cuts are left out, as they could change how the text splits into
words: the last blank of a run belongs to the word after it, so runs of blanks stay with what
follows, and an apostrophe may belong to the signs before it or to the letters after it.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermocline.llm.texts import map_texts

#: Bytes of the longest fragment that is remembered, and of all that a worker remembers; it forgets them all beyond that.
LONGEST, REMEMBERED = 64, 96 << 20
#: Bytes that an entry takes beside its fragment and ids.
ENTRY = 180
#: Fragments from this size on are left to the tokenizers library, whose time and stack stay small for them.
HUGE = 4096
#: How byte-level vocabularies split text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANKS = b" \t\n\r\x0b\x0c"
#: The last bytes of Unicode's other blanks in UTF-8.
BLANK_ENDS = bytes([0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F])


@lru_cache(1)
def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 characters as themselves and the other bytes,
    in order, as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class PieceIds(dict):
    """The token ids of each piece of text met so far, worked out when first asked for.

    Ids are kept as little-endian unsigned 32-bit integers.
    """

    held = 0

    def ids(self, piece: bytes) -> list[int]:
        raise NotImplementedError

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.ids(piece)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST:
            if self.held > REMEMBERED:
                self.clear()
                self.held = 0
            self[piece] = packed
            self.held += len(piece) + len(packed) + ENTRY
        return packed

    def encode(self, texts: Iterable[list[bytes]]) -> list[bytes]:
        """The ids of each text, given as its pieces."""
        return [b"".join(map(self.__getitem__, pieces)) for pieces in texts]


class FragmentIds(PieceIds):
    """Encodes fragments of a byte-level vocabulary."""

    def __init__(self, path: str):
        super().__init__()
        tokens = vocabulary(path)
        self.special = [s.encode() for s in tokens.special]
        self.path = path
        ranks = {t: i for i, t in enumerate(tokens.tokens) if i not in tokens.special.values()}
        self.merge = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def ids(self, piece: bytes) -> list[int]:
        if len(piece) >= HUGE or any(s in piece for s in self.special):
            return self.library.encode(piece.decode(), add_special_tokens=False).ids
        return self.merge(piece.decode())


@lru_cache(2)
def encoder(path: str) -> FragmentIds:
    return FragmentIds(path)


class ByteVocabulary:
    """The bytes of each token, and the cuts that follow from them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols = byte_of_symbol()
        self.special = special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(symbols[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}
        inside = {pair for t in tokens.values() for pair in zip(t, t[1:])}
        self.tokens = [b""] * (1 + max([*tokens, *special.values()]))
        for i, t in (tokens | {i: s.encode() for s, i in special.items()}).items():
            self.tokens[i] = t
        joined = {a for a, b in inside if b in BLANKS and a not in BLANKS}
        more = rb"(?:(?<=[" + b"".join(re.escape(bytes([a])) for a in sorted(joined)) + rb"])\s+\S+)*" if joined else b""
        self.split = re.compile(rb"\s*\S+" + more + rb"|\s+").findall
        self.written = [s.encode() for s in special]
        self.apart = np.ones((256, 256), bool)
        self.apart[tuple(np.array(sorted(inside)).T)] = False
        self.apart[list(BLANKS + BLANK_ENDS)] = False
        self.apart[:, [*range(0x80, 0xC0), ord("'")]] = False

    def fragments(self, text: bytes) -> list[bytes]:
        """The text in pieces that no token crosses."""
        pieces = self.split(text)
        if max(map(len, pieces), default=0) <= LONGEST:
            return pieces
        return [q for p in pieces for q in (self.cut(p) if len(p) > LONGEST else (p,))]

    def cut(self, piece: bytes) -> list[bytes]:
        """A long piece, cut between characters whose neighbouring bytes no token joins."""
        if any(s in piece for s in self.written):
            return [piece]
        b = np.frombuffer(piece, np.uint8)
        ends = [0, *(np.flatnonzero(self.apart[b[:-1], b[1:]]) + 1).tolist(), len(piece)]
        return [piece[i:j] for i, j in zip(ends, ends[1:])]

    def decode(self, ids: bytes) -> str:
        """The text of ids, with U+FFFD for bytes that are not UTF-8."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(2)
def vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and ``ids``: its text's token ids as little-endian unsigned 32-bit integers.

    ``tokenizer_file`` holds a byte-level vocabulary for the tokenizers library and must lie at the
    same path on every executor. Ids are those the library gives for the whole text without added
    special tokens; special tokens written in a text get their own id. Null texts count as empty and
    have no ids; repeated rows are encoded alike.
    """
    def prepare():
        v, e = vocabulary(tokenizer_file), encoder(tokenizer_file)
        return lambda texts: [e.encode(v.fragments(t.encode()) for t in texts)]

    return map_texts(docs, id_col, text_col, {"ids": "binary"}, prepare)


def decode_ids(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The id of each row and ``text``, decoded from its ids; special tokens are written out."""
    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return ids.map(vocabulary(tokenizer_file).decode, na_action="ignore")

    return encoded.select(id_col, text(F.col(ids_col)).alias("text"))


def round_trip(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``: digests of the encoded
    ids and of the text decoded from them, taken in one pass so that neither leaves its task."""
    def prepare():
        v, e = vocabulary(tokenizer_file), encoder(tokenizer_file)

        def digests(texts: list[str]) -> list:
            ids = e.encode(v.fragments(t.encode()) for t in texts)
            return [[len(i) // 4 for i in ids], [hashlib.sha256(i).hexdigest() for i in ids],
                    [hashlib.sha256(v.decode(i).encode()).hexdigest() for i in ids]]

        return digests

    return map_texts(docs, id_col, text_col, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, prepare)
