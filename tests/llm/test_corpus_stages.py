"""Stages of the corpus pipeline on documents that have no id."""

from __future__ import annotations

import corpus_pipeline


def test_filtering_stages_keep_clean_documents_without_an_id(spark, texts, tmp_path):
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in ((1, texts[3]), (2, texts[5]), (None, texts[7]))], kind)
    spark.createDataFrame([(1, "an item that none of these documents quotes")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = [r.text for r in stage(spark, docs, str(tmp_path)).collect() if r.doc_id is None]
        assert kept == [texts[7]], stage.__name__


def test_rows_are_judged_as_rows(spark, texts, tmp_path):
    """A row that occurs twice is kept once; two texts under one id are two documents."""
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", "web", len(t)) for i, t in ((1, texts[3]), (1, texts[3]), (2, texts[5]), (2, texts[7]), (3, texts[5]))]
    for parts in (1, 2):
        docs = spark.createDataFrame(rows, kind).repartition(parts)
        kept = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
        assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, texts[3]), (2, texts[5]), (2, texts[7])])
        cut = corpus_pipeline.without_repeated_strings(spark, kept, str(tmp_path))
        assert sorted((r.doc_id, r.text) for r in cut.collect()) == sorted([(1, texts[3]), (2, texts[5]), (2, texts[7])])
