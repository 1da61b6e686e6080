"""The corpus pipeline over small made-up documents."""

import os
import random

import corpus_pipeline

WORDS = [f"{a}{b}" for a in ("river", "stone", "light", "cloud", "green", "road") for b in "abcdefghij"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(['the', 'of', 'and', 'in'])} {rng.choice(WORDS)}" for _ in range(n // 2))


def test_every_stage_takes_effect(spark, documents, scratch):
    leak = prose(999, 40)
    rows = [(i, prose(i, 160), "en", "ab"[i % 2]) for i in range(30)]
    rows += [(100, rows[0][1], "en", "a"), (None, rows[1][1], "en", "b"), (None, prose(70, 160), "en", "a"), (None, prose(70, 160), "en", "a")]
    rows += [(200, "%% $$ ## " * 60, "en", "a"), (201, "too short", "en", "a"), (202, None, None, None), (300, f"{prose(71, 100)} {leak} {prose(72, 100)}", "en", "b")]
    documents(rows).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs, kept = spark.read.parquet(os.path.join(scratch, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        place = os.path.join(scratch, name.replace(" ", "_"))
        stage(spark, docs, scratch).write.parquet(place)
        docs = spark.read.parquet(place)
        kept[name] = sorted((r.doc_id is None, r.doc_id or 0) for r in docs.select("doc_id").distinct().collect())
        if name == "near duplicates":
            assert docs.where("doc_id IS NULL").count() == 1  # one of two copies; the third row without id copies document 1
    clean = [(False, i) for i in range(30)]
    assert kept["quality rules"] == [*clean, (False, 100), (False, 300), (True, 0)]
    assert kept["near duplicates"] == [*clean, (False, 300), (True, 0)]
    assert kept["benchmark decontamination"] == [*clean, (True, 0)]
    assert set(kept["source mixing"]) <= set(kept["benchmark decontamination"])
    result = corpus_pipeline.run(spark, scratch)
    assert {(r.doc_id is None, r.doc_id or 0) for r in result.collect()} == set(kept["source mixing"])
    assert set(result.columns) >= {"doc_id", "text", "lang", "source", "n_chars", "shard", "slot"}


def test_no_documents(spark, documents, scratch):
    documents([]).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
