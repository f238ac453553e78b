"""The stages that filter documents, on made-up texts whose ids are null or repeat."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_survive_whatever_their_id(spark, scratch):
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choices("abcdefghijkl", k=6)) for _ in range(60))
    first, second, third, item = text(), text(), text(), text()
    rows = [(1, first), (1, first), (None, second), (3, third), (3, third + " " + item), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = corpus_pipeline.benchmark_decontamination(spark, corpus_pipeline.near_duplicates(spark, docs, scratch), scratch)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted([(1, first), (0, second), (3, third), (0, "")])
    short = corpus_pipeline.line_dedup(spark, docs.where(F.col("doc_id") == 1), scratch)
    assert [(r.doc_id, r.text) for r in short.collect()] == [(1, first)]
