"""The corpus pipeline on a table with odd rows."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from thermocline.llm import storage


def test_stages_keep_columns_and_clean_documents(spark, tokenizers, docs, no_docs):
    for start in (docs.drop("keep_id"), no_docs.drop("keep_id")):
        d, counts = start, [start.count()]
        for name, stage in corpus_pipeline.STAGES[:-1]:
            d = stage(spark, d, "")
            assert d.columns == start.columns
            counts.append(d.count())
        assert counts == sorted(counts, reverse=True)
        if counts[0]:
            assert counts[1] == counts[0] - 4  # null, empty, blank and letterless texts
            assert counts[2] < counts[1] and counts[4] == counts[3] > 40
        packed = corpus_pipeline.STAGES[-1][1](spark, d, "")
        assert packed.select("doc_id").distinct().count() == counts[4]


def test_only_the_result_is_left(spark, tokenizers, docs, tmp_path):
    docs.drop("keep_id").write.parquet(str(tmp_path / "documents.parquet"))
    with storage.WrittenTables() as other:
        before = storage.materialise(docs, "unrelated")
        packed = corpus_pipeline.run(spark, str(tmp_path))
        written = Path(packed.inputFiles()[0].removeprefix("file:")).parents[2]
        assert {f.parts[-2] for f in written.glob("*/*") if f.is_dir()} == {"packing"}  # also of earlier runs
        assert packed.select("doc_id").distinct().count() > 40 and before.count() == docs.count()
        other.keep_last(spark)
        assert before.count() == docs.count()


def test_documents_without_language_labels_stay(spark, docs, rows):
    kept = corpus_pipeline.identified_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, t, *_ in rows if any(c.isalpha() for c in t or "")}
