"""The corpus pipeline, end to end on a small folder of tables made for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from shelfstack.session import new_work_dir


def test_stages_keep_clean_documents_and_take_out_the_rest(spark):
    words = [f"word{k}" for k in range(400)]
    clean, other, item = " ".join(words[:60]), " ".join(words[100:160]), " ".join(words[200:220])
    rows = [
        (1, clean), (2, clean), (3, other + " " + item), (4, "too short"), (5, " ".join(words[300:360]) + " " + clean), (6, None), (None, other),
    ]
    root = new_work_dir(spark, "pipeline_test")
    docs = spark.createDataFrame([(i, t, "xa", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(got) == {1, 5, None} and all(r["decodes"] for r in got.values())
    assert got[5]["n_tokens"] < 2 * got[1]["n_tokens"]


def test_stages_leave_columns_of_the_caller_alone(spark):
    """Columns named like those the stages add inside, and an empty table."""
    text = " ".join(f"word{k}" for k in range(60))
    names = ["n_words", "failures", "hits", "found_items", "removed", "kept_text", "whole_text", "component_id", "body"]
    root = new_work_dir(spark, "pipeline_test")
    spark.createDataFrame([(1, "other words")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.createDataFrame([(1, text, "xa", "s", 7)], "doc_id long, text string, lang string, source string, n_chars long")
    for k, name in enumerate(names):
        docs = docs.withColumn(name, F.lit(-k))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).collect() == docs.collect()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0
