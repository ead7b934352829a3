"""The stages from raw documents to packed sequences, on small tables."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_of_many_copies_survives_whole(spark):
    copied = "first line of a copied text\nsecond line of it"
    texts = [copied] * 12 + [f"shared line\nown line {i} of text {i}" for i in range(12)] + ["second line of it\nand one of another text"] * 2
    documents = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], SCHEMA)
    cleaned = corpus_pipeline.drop_shared_lines(spark, documents, "")
    left = [r.text for r in corpus_pipeline.keep_one_of_each_group(spark, cleaned, "").collect()]
    assert left.count(copied) == left.count(texts[-1]) == 1 and len(left) == 14
    assert sum("shared line" in t for t in left) == 1


def test_rows_without_an_id_stay_and_repeated_rows_go(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(None, text("a")), (None, text("b")), (4, text("c")), (4, text("c")), (4, text("d")), (3, text("e")), (2, text("e")), (None, text("e"))]
    documents = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA)
    assert corpus_pipeline.keep_good_documents(spark, documents, "").count() == len(rows)
    left = corpus_pipeline.keep_one_of_each_group(spark, documents, "").collect()
    assert sorted((r.text, r.doc_id) for r in left) == [(text("a"), None), (text("b"), None), (text("c"), 4), (text("d"), 4), (text("e"), 2)]
