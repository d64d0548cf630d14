"""Scores of fitted models and late PageRank rounds, against values worked out with numpy.

The readings are made up: all features of a reading hold the same number, and
its label is 1 in the middle third of their range.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.functions.hashing import fold_of
from sheaf.plans import links, ratings, readings
from sheaf.sources.delimited import has_broken_fields, read_delimited, write_delimited
from sheaf.tables import SCHEMAS


@pytest.fixture(scope="module")
def middle_third(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("readings"))
    x = F.pmod(F.col("id") * 7919, F.lit(3000)) / 3000
    rows = spark.range(3000).select(
        F.col("id").alias("reading_id"), *(x.alias(f) for f in readings.FEATURES),
        x.between(1 / 3, 2 / 3).cast("int").alias("y"))
    assert rows.columns == SCHEMAS["eeg_readings"].names
    rows.write.parquet(f"{folder}/eeg_readings.parquet")
    return folder


def test_forest_finds_the_middle_third(spark, middle_third):
    found = {r.split: r for r in readings.random_forest_accuracy(spark, middle_third).collect()}
    rows = dict(readings.train_test_split(spark, middle_third).groupBy("split").count().collect())
    assert {name: r.rows for name, r in found.items()} == rows
    assert all(r.accuracy > 0.98 for r in found.values())


def test_tuning_prefers_trees_that_are_deep_enough(spark, middle_third):
    found = readings.tune_forest(spark, middle_third, trees=(1, 3), depths=(1, 4), folds=3).collect()
    scores = {(r.trees, r.max_depth): r.mean_accuracy for r in found}
    assert set(scores) == {(1, 1), (1, 4), (3, 1), (3, 4)}
    # One cut parts off a third at most, so a third of the readings stay wrong.
    assert all(0.6 < scores[n, 1] < 0.72 and scores[n, 4] > 0.97 for n in (1, 3))
    best, = [(r.trees, r.max_depth) for r in found if r.is_best]
    assert best == min(scores, key=lambda setting: (-scores[setting], setting))


def test_fold_errors_match_numpy(spark, sf0001):
    rows = np.array(ratings.rated_movies(spark, sf0001).select(
        fold_of(ratings.FOLD_SEED, "movie_id", 4).cast("double"), "rating",
        *ratings.RATING_FEATURES).collect())
    fold, y, x = rows[:, 0], rows[:, 1], rows[:, 2:]
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / x.std(axis=0)])
    found = {r.fold: r for r in ratings.cross_validate_regression(spark, sf0001).collect()}
    assert set(found) == set(fold)
    for k, r in found.items():
        weights = np.linalg.lstsq(x[fold != k], y[fold != k], rcond=None)[0]
        held = y[fold == k]
        off = held - x[fold == k] @ weights
        assert r.rows == len(held)
        assert r.mae == pytest.approx(np.abs(off).mean(), rel=1e-6)
        assert r.rse == pytest.approx((off ** 2).sum() / ((held - held.mean()) ** 2).sum(), rel=1e-6)


def test_late_pagerank_rounds_match_numpy(spark, sf0001):
    edges = np.array(links.ingest_packed_links(spark, sf0001).select("src", "dst").collect())
    nodes, ends = np.unique(edges, return_inverse=True)
    src, dst = ends.reshape(edges.shape).T
    out = np.bincount(src, minlength=len(nodes))
    score, expected = np.full(len(nodes), 1 / len(nodes)), {}
    for i in range(1, 51):
        score = 0.15 / len(nodes) + 0.85 * np.bincount(dst, score[src] / out[src], len(nodes))
        expected[i] = score
    tops = links.pagerank_top_snapshots(spark, sf0001).collect()
    assert {r.iterations for r in tops} == {10, 25, 50}
    for r in tops:
        scores = expected[r.iterations]
        assert r.score == pytest.approx(np.sort(scores)[-r.place], rel=1e-9)
        assert r.score == pytest.approx(scores[np.searchsorted(nodes, r.node_id)], rel=1e-9)


def test_only_files_with_broken_fields_are_read_whole(spark, scratch_dir):
    names = {"plain": ['say "hi"', "a, b", '"', None, ""], "broken": ["one\ntwo", 'x"']}
    for kind, texts in names.items():
        rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, name string")
        write_delimited(rows, f"{scratch_dir}/{kind}")
        broken = has_broken_fields(spark, f"{scratch_dir}/{kind}")
        assert broken == (kind == "broken")
        back = read_delimited(spark, f"{scratch_dir}/{kind}", rows.schema, multiline=broken)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
