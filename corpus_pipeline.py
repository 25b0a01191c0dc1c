"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns a DataFrame; :func:`run` writes every
stage's result before the next one reads it, so a lost executor costs one stage at most. What only a
finished stage needed is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm import exact_dedup, language, pseudonyms, queries, simhash
from thermocline.llm.storage import WrittenTables, materialise
from thermocline.sources.tables import load


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go."""
    samples = language.learn(docs)
    if not samples:  # without labelled texts every language is unknown, which says nothing about a document
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predict = language.predictor(samples)
    return docs.filter(predict(F.col("text"))["lang_pred"] != language.UNKNOWN)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.keep_one_copy(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_near_copy(docs)


def without_personal_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal numbers, dates and addresses."""
    return pseudonyms.replace_personal_values(docs, queries.pseudonym_key())


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("language", identified_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_fingerprints),
    ("personal data", without_personal_values),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the packed pieces."""
    docs = load(spark, data_dir, "documents")
    with WrittenTables() as written:
        for name, stage in STAGES:
            docs = materialise(stage(spark, docs, data_dir), "corpus-pipeline/" + name.replace(" ", "-"))
            written.keep_last(spark)
    return docs
