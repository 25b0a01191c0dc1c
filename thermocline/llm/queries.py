"""The operators applied to the standard tables: ``documents``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os
import secrets
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm import byte_pairs, exact_dedup, language, mixture, packing, pseudonyms, simhash, substrings, token_counts, topk, url_filter
from thermocline.sources.tables import load

#: Verdicts by host and path; the most specific rule decides.
PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(1)
def pseudonym_key() -> str:
    """The secret of the pseudonyms, from PSEUDONYM_KEY; without one, a new random secret that ends with the process."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by keyed pseudonyms."""
    return pseudonyms.replace_personal_values(load(spark, data_dir, "documents"), pseudonym_key())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return simhash.near_duplicates(load(spark, data_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a check sum of its tokens."""
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "padded_length")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packed_pieces(load(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page's address is allowed or blocked, and by which rule."""
    return url_filter.judge(load(spark, data_dir, "pages"), PAGE_RULES)


def encoded_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_pairs.round_trip(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled documents.

    ``held_out`` marks the remaining quarter, so accuracy can be measured on it.
    """
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2).alias("held_out"))
    found = language.identify(docs.select(F.struct("doc_id", "held_out").alias("row"), "text"), language.learn(docs.filter("not held_out")), "row")
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    kept = substrings.without_repeats(load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth embedding, among all others."""
    vectors = load(spark, data_dir, "embeddings")
    return topk.search(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one kept."""
    return exact_dedup.equal_text_groups(load(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by source to one and a half times their words, in training order.

    The first source by name weighs 5 on average and fades out, the second weighs 2 throughout, the
    third weighs 1 and comes in late; then the weights repeat.
    """
    weights = F.array(*[F.array(*map(F.lit, w)) for w in ((6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.0, 1.0, 2.0))])
    docs = load(spark, data_dir, "documents")
    mixed = mixture.mix(docs, F.get(weights, (F.col("number") % 3).cast("int")), total=1.5, most=2.0)
    return mixture.in_training_order(mixed).select("doc_id", "size", "source_size", "target", "taken", "source", "due")
