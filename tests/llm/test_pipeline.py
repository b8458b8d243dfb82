"""Stages of the document pipeline."""

from __future__ import annotations

import corpus_pipeline


def test_copies_are_dropped_however_files_are_split(spark, scratch):
    words = "amber birch cedar dune ember fjord grove heath inlet juniper knoll lagoon".split()
    texts = [" ".join(f"{w}{i}" for w in words) for i in range(20)]
    rows = [(i, text) for i, text in enumerate(texts + texts[:10])]
    path = f"{scratch}/docs"
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6).write.parquet(path)
    docs = spark.read.parquet(path)
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    try:
        spark.conf.set(split, "1g")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        kept = corpus_pipeline.keep_one_of_each(spark, docs, scratch)
        spark.conf.set(split, "500")  # later jobs split the same files otherwise
        assert sorted(r["text"] for r in kept.collect()) == sorted(texts)
    finally:
        spark.conf.set(split, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")
