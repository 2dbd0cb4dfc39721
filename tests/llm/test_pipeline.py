"""The cleaning stages over odd, made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    text = "the wind came from the north and the ship stayed in the harbour for another day"
    rows = [(1, text, "en", "a"), (2, text.upper(), "en", None), (3, "12 34", None, "a"), (4, None, None, None), (5, text + " more", None, "b"), (6, "another short text about nothing", "en", "c")]
    schema = "doc_id long, text string, lang string, score string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0), (9, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.dtypes == spark.createDataFrame([], schema).dtypes
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert kept == {"toxicity": [1, 2, 3, 4, 5, 6], "language": [1, 2, 5, 6], "exact_copies": [2, 5, 6], "near_copies": [2, 6]}
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == 2


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
