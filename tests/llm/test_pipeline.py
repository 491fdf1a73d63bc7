"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tidemark.llm import toxicity


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n=60: " ".join(rng.choice("abcdefghij") + str(rng.randrange(99)) + "word"
                                 for _ in range(n))
    item = text(30)
    rows = [(i, text() + (" snorkhead" if i % 3 == 0 else ""), "en", f"s{i % 2}", i)
            for i in range(300)]
    rows += [(1000, rows[1][1], "en", "s0", 1), (1001, f"{text()} {item}", "en", "s1", 1),
             (1002, None, None, None, None)]
    rows += rows[-1:] + rows[4:5]  # repeated rows
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, folder = spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path)
    kept = [{r[0] for r in rows}]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
        kept.append({r.doc_id for r in docs.collect()})
    assert docs.count() == len(kept[-1])
    assert kept[0] - kept[1] == set(range(0, 300, 3))
    assert kept[1] - kept[2] == {1000}
    assert kept[2] - kept[3] == {1001}
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "start", "n_tokens", "crc32"]


def test_documents_that_are_probably_toxic_are_dropped_below_even_odds(spark, tmp_path):
    # Made-up words: two in five texts with "grumbly" are toxic, all with "snorkhead", no others.
    rows = [(i, f"{['plain', 'grumbly', 'snorkhead'][min(i % 8, 2) if i % 8 < 3 else 0]} words")
            for i in range(2000)]
    labels = [(i, int("snorkhead" in t or "grumbly" in t and i // 8 % 5 < 2)) for i, t in rows]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert 0.3 <= model.score("grumbly words") < 0.5
    kept = corpus_pipeline.reject_toxic(spark, docs, str(tmp_path)).select("text").distinct()
    assert [r.text for r in kept.collect()] == ["plain words"]
