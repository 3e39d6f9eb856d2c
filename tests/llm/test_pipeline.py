"""Corpus stages on documents whose ids are missing or repeated."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_missing_and_repeated_ids(spark, out_root):
    """Texts and insults are made up for the test."""
    rng = random.Random(8)
    plain = lambda: " ".join(rng.choice(["sun", "moon", "star", "sea"]) + str(rng.randrange(90)) for _ in range(60))
    insult = lambda: plain() + " grobblet snarfwit " + plain() + " grobblet"
    labelled = [(i, insult() if i % 4 == 0 else plain()) for i in range(200)]
    good = [(None, plain()) for _ in range(5)] + [(900, plain()) for _ in range(5)]
    bad = [(None, insult()) for _ in range(5)] + [(900, insult()) for _ in range(5)]
    junk = [(None, "### " * 60), (900, "$$$ " * 60)]
    copies = [good[0], good[5], (901, good[6][1])]
    documents = spark.createDataFrame([(*r, "a") for r in labelled + good + bad + junk + copies],
                                      "doc_id long, text string, source string")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(
        f"{out_root}/labels.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_low_quality,
                  corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        documents = stage(spark, documents, out_root)
        assert documents.columns == ["doc_id", "text", "source"]
    rest = [(r.doc_id, r.text) for r in documents.collect() if r.doc_id is None or r.doc_id >= 900]
    assert sorted(rest, key=str) == sorted(good, key=str)


def test_whole_run_with_clashing_columns(spark, out_root, vocabulary_path):
    """From the tables to token ids; the documents have columns that the stages use themselves."""
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["sun", "moon"]) + str(rng.randrange(90)) for _ in range(60)) for _ in range(80)]
    rows = [(i, t, "a", i, i, "x", "y", i) for i, t in enumerate(texts + texts[:20])]
    schema = ("doc_id long, text string, source string, row_key long, mix_id long, document string, id string, "
              "copies long")
    labels = [(i, 0) for i in range(50)]
    for name, some in (("full", rows), ("empty", [])):
        folder = f"{out_root}/{name}"
        spark.createDataFrame(some, schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels if some else [], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        found = corpus_pipeline.run(spark, folder).collect()
        encoder = Tokenizer.from_file(vocabulary_path)
        assert {r.doc_id for r in found} == ({r[0] for r in rows[:80]} if some else set())
        assert all(r.ids == encoder.encode(texts[r.doc_id], add_special_tokens=False).ids for r in found)
