"""Held-out accuracy of the toxicity scores on words made up for the test."""

import random
import zlib

from fieldops.llm import toxicity


def _rows(rng):
    bad = ["grumblefoot", "snotwaffle", "mudbrain"]
    for i in range(600):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(rng.randrange(5, 60))]
        toxic = int(rng.random() < 0.3)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(bad)
        yield i, " ".join(words), toxic


def test_held_out_accuracy_and_odd_rows(spark, tmp_path):
    rows = list(_rows(random.Random(2)))
    labels = [(i, t) for i, _, t in rows] + [(None, 1), (3, None), (4, 7), (9999, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    odd = [(1000, None, 1), (1001, "", 1), (None, "abc", 1), (1002, "long text " * 20_000, 1)]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, score int")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    got = toxicity.run_toxicity_scores(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    truth = {i: t for i, _, t in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.95 * len(held)
    kept = toxicity.drop_toxic(spark, frame, str(tmp_path))
    assert kept.columns == frame.columns and kept.count() < len(rows)


def test_without_labels_nothing_is_toxic(spark):
    frame = spark.createDataFrame([(1, "a text of words")], "doc_id long, text string")
    model = toxicity.train(frame, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(frame, model, ["doc_id"]).first().score < 0.01


def test_scores_keep_the_true_share_when_the_sample_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAIN_TOXIC", 100)
    monkeypatch.setattr(toxicity, "TRAIN_CLEAN", 200)
    # Texts that tell nothing: each is toxic with the share of toxic labels, one in ten.
    frame = spark.range(4000).selectExpr("id AS doc_id", "'the same words' AS text", "int(id % 10 = 0) AS toxic")
    model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    assert 0.07 < model.score("the same words") < 0.13
