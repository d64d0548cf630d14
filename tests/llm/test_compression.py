"""Held-out accuracy of the compression classifier on made-up prose and junk."""

import random

import numpy as np

from sheaf.llm.compression import fit_curve, quality_scores


def make_tables(spark):
    rng = random.Random(6)
    prose = ["the", "river", "runs", "slowly", "under", "an", "old", "bridge", "and", "children",
             "watch", "boats", "pass", "while", "bells", "ring"]
    rows, labels = [], []
    for i in range(600):
        good = i % 3 > 0
        words = [rng.choice(prose) for _ in range(rng.randint(10, 150))]
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), "x"))
        labels.append((i, int(good)))
    rows += [(900, None, "x"), (901, "", "x"), (None, "the river runs", "x"), (902, "a" * 200_000, "x")]
    labels += [(1, 0), (None, 1), (2, None), (950, 1)]
    return (spark.createDataFrame(rows, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int"))


def test_tells_held_out_junk_from_prose(spark):
    docs, labels = make_tables(spark)
    got = quality_scores(docs, labels)
    assert got.columns == ["doc_id", "text", "held_out", "score", "predicted"]
    rows = got.collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(held) > 80
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held]) > 0.97


def test_without_labels_every_score_is_the_same(spark):
    docs, labels = make_tables(spark)
    assert quality_scores(docs, labels.limit(0)).select("score").distinct().count() == 1
    assert quality_scores(docs.limit(0), labels).collect() == []


def test_curve_recovers_a_known_one():
    random_ = np.random.Generator(np.random.PCG64(1))
    inputs = random_.standard_normal((20_000, 2))
    truth = random_.random(20_000) < 1 / (1 + np.exp(-(2 * inputs[:, 0] - inputs[:, 1] + 0.5)))
    assert np.allclose(fit_curve(inputs, truth, np.ones(20_000)), (2, -1, 0.5), atol=0.15)
