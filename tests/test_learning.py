"""Checks against reference SQL over the test tables, plus small rows built here.

Rows built inside these tests (titles, names, texts, prices, brands) are made up
for the tests.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.operators import learning, models, trees
from sheaf.plans import ratings, readings
from sheaf.tables import EEG_FEATURES, read_table
from tests.oracle import assert_matches_sql

CASES = [
    (readings.train_test_split, readings.TRAIN_TEST_SPLIT_SQL),
    (readings.label_entropy, readings.LABEL_ENTROPY_SQL),
    (readings.mean_split_gains, readings.MEAN_SPLIT_GAINS_SQL),
    (readings.best_mean_split, readings.BEST_MEAN_SPLIT_SQL),
    (readings.normalize_rows, readings.NORMALIZE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_entropy_worked_example(spark):
    df = spark.createDataFrame([(0,)] * 3 + [(1,)] * 6, "y int")
    row = learning.label_entropy(df, "y").first()
    assert row.rows == 9 and round(row.entropy, 2) == 0.92


def test_gain_worked_example(spark):
    # Labels 0,0,0,1,1,1 split into 0,0 | 1,1,1,0 by a feature at its mean.
    rows = [(1.0, 0), (1.0, 0), (4.0, 0), (4.0, 1), (4.0, 1), (4.0, 1)]
    df = spark.createDataFrame(rows, "x0 double, y int")
    gains = learning.mean_split_gains(df, ["x0"], "y").first()
    assert (gains.left_rows, gains.right_rows) == (2, 4)
    assert gains.gain == pytest.approx(0.45915, abs=1e-5)


def _tree(spark, rows, features=("x0", "x1"), max_depth=10):
    schema = ", ".join(f"{f} double" for f in features) + ", y int"
    df = spark.createDataFrame(rows, schema)
    return {r.node: r for r in trees.fit_mean_split_trees(df, features, "y", max_depth).collect()}


def test_tree_root_split(spark):
    nodes = _tree(spark, [(0.0, 5.0, 0), (1.0, 5.0, 1)])
    assert (nodes[1].feature, nodes[1].threshold) == ("x0", 0.5)
    assert nodes[2].prediction == 0 and nodes[3].prediction == 1


def test_tree_identical_rows_make_one_leaf(spark):
    nodes = _tree(spark, [(1.0, 2.0, 0), (1.0, 2.0, 1), (1.0, 2.0, 1)])
    assert list(nodes) == [1]
    assert nodes[1].feature is None and nodes[1].prediction == 1 and nodes[1].rows == 3


def test_splits_without_gain_go_to_the_first_feature(spark):
    # Both features part the rows, and neither tells the labels apart.
    rows = [(a, b, y) for a in (0.0, 1.0) for b in (0.0, 1.0) for y in (0, 1)]
    nodes = _tree(spark, rows)
    assert len(nodes) == 7
    assert nodes[1].feature == "x0" and nodes[2].feature == nodes[3].feature == "x1"


def test_tree_with_missing_values_labels_and_rows(spark):
    nodes = _tree(spark, [(0.0, None, 0), (4.0, None, 1), (None, None, 1), (9.0, 9.0, None)])
    assert (nodes[1].rows, nodes[1].feature, nodes[1].threshold) == (3, "x0", pytest.approx(4 / 3))
    assert (nodes[2].rows, nodes[3].rows) == (1, 2)
    assert _tree(spark, []) == {}


def test_tree_accuracy_matches_brute_force(spark, sf001):
    df = readings.readings_with_split(spark, sf001).collect()
    x = np.array([[r[f] for f in EEG_FEATURES] for r in df])
    y = np.array([r.y for r in df])
    train = np.array([r.split == "train" for r in df])
    predict = _numpy_tree_fit(x[train], y[train])
    pred_all = np.array([predict(row) for row in x])
    expected = {s: float(np.mean(pred_all[mask] == y[mask]))
                for s, mask in (("train", train), ("test", ~train))}
    got = {r.split: r.accuracy for r in readings.mean_split_tree_accuracy(spark, sf001).collect()}
    assert got == pytest.approx(expected)


def _numpy_tree_fit(x, y, max_depth=10):
    """A brute-force recursive mean-split tree; returns a predict function."""
    def entropy(lab):
        _, c = np.unique(lab, return_counts=True)
        p = c / c.sum()
        return float(-(p * np.log2(p)).sum()) if len(lab) else 0.0

    def grow(idx, depth):
        vals, counts = np.unique(y[idx], return_counts=True)
        majority = int(vals[np.argmax(counts)])
        if len(vals) == 1 or depth == max_depth:
            return ("leaf", majority)
        h, best = entropy(y[idx]), None
        for f in range(x.shape[1]):
            t = x[idx, f].mean()
            left, right = idx[x[idx, f] <= t], idx[x[idx, f] > t]
            if len(left) == 0 or len(right) == 0:
                continue
            g = h - len(left) / len(idx) * entropy(y[left]) - len(right) / len(idx) * entropy(y[right])
            key = float(f"{g:.11e}") if g >= 1e-12 else 0.0
            if best is None or key > best[0]:
                best = (key, f, t, left, right)
        if best is None:
            return ("leaf", majority)
        _, f, t, left, right = best
        return ("split", f, t, grow(left, depth + 1), grow(right, depth + 1))

    tree = grow(np.arange(len(y)), 0)

    def predict(row):
        node = tree
        while node[0] == "split":
            node = node[3] if row[node[1]] <= node[2] else node[4]
        return node[1]

    return predict


def test_bootstrap_bounds(spark, sf001):
    draws = readings.bootstrap_samples(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    per_tree = draws.groupBy("tree").agg(F.sum("weight").alias("s"), F.count("*").alias("n"),
                                         F.avg((F.col("weight") == 0).cast("double")).alias("z"))
    for r in per_tree.collect():
        assert abs(r.s - r.n) <= 0.03 * r.n
        assert 0.34 <= r.z <= 0.40
    again = readings.bootstrap_samples(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    assert draws.repartition(3).exceptAll(again).count() == 0


def test_majority_vote_ties_to_smaller(spark):
    df = spark.createDataFrame([([0, 1],), ([1, 1, 0],), ([2, 0, 2, 0],)], "v array<int>")
    assert [r[0] for r in df.select(learning.majority_vote(F.col("v"))).collect()] == [0, 1, 0]


def test_bagged_forest_matches_brute_force(spark, sf001):
    rows = read_table(spark, sf001, "eeg_readings").orderBy("reading_id").collect()
    x, y = np.array([[r[f] for f in EEG_FEATURES] for r in rows]), np.array([r.y for r in rows])
    draws = np.zeros((len(rows), 10), dtype=int)
    place = {r.reading_id: i for i, r in enumerate(rows)}
    for r in readings.bootstrap_samples(spark, sf001).collect():
        draws[place[r.reading_id], r.tree] = r.weight
    votes = np.empty_like(draws)
    for tree in range(10):
        sample = np.repeat(np.arange(len(rows)), draws[:, tree])
        votes[:, tree] = list(map(_numpy_tree_fit(x[sample], y[sample]), x))
    right = 0
    for vote, draw, label in zip(votes, draws, y):
        vote = vote[draw == 0] if (draw == 0).any() else vote
        right += np.bincount(vote).argmax() == label
    got = readings.bagged_forest_oob_error(spark, sf001).first()
    assert got.accuracy == pytest.approx(right / len(rows), abs=2 / len(rows))
    assert got.error == pytest.approx(1 - got.accuracy)


def test_linear_regression_classifier_matches_numpy(spark, sf001):
    rows = readings.readings_with_split(spark, sf001).collect()
    x = np.array([[r[f] for f in EEG_FEATURES] for r in rows])
    y = np.array([r.y for r in rows], dtype=float)
    train = np.array([r.split == "train" for r in rows])
    design = np.hstack([np.ones((len(x), 1)), x])
    coef, *_ = np.linalg.lstsq(design[train], y[train], rcond=None)
    cls = (design @ coef >= 0.5).astype(int)
    expected = {"train": float(np.mean(cls[train] == y[train])),
                "test": float(np.mean(cls[~train] == y[~train]))}
    got = {r.split: r.accuracy for r in readings.linear_regression_classifier(spark, sf001).collect()}
    assert got == pytest.approx(expected, abs=2e-3)


def test_movie_regression_matches_numpy(spark, sf001):
    rows = ratings.rated_movies(spark, sf001).collect()
    x = np.array([[r[c] for c in ratings.RATING_FEATURES] for r in rows])
    y = np.array([r.rating for r in rows])
    design = np.hstack([np.ones((len(x), 1)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    p = design @ coef
    got = ratings.movie_rating_regression(spark, sf001).first()
    assert got.rows == len(y)
    assert got.mae == pytest.approx(np.mean(np.abs(y - p)), rel=1e-6)
    rse = np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2)
    assert got.rse == pytest.approx(rse, rel=1e-6) and got.r2 == pytest.approx(1 - rse, rel=1e-6)


def test_regression_metrics_worked_example(spark):
    from sheaf.operators.models import regression_metrics

    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "y double, prediction double")
    r = regression_metrics(df, "y").first()
    assert r.mae == pytest.approx(1 / 3) and r.rmse == pytest.approx(0.57735, abs=1e-5)
    assert (r.rae, r.rse, r.r2) == pytest.approx((0.5, 0.5, 0.5))


def test_cross_validate_regression_shape(spark, sf001):
    got = ratings.cross_validate_regression(spark, sf001).collect()
    assert sorted(r.fold for r in got) == [0, 1, 2, 3]
    assert sum(r.rows for r in got) == ratings.rated_movies(spark, sf001).count()


def test_pca_matches_numpy(spark, sf001):
    rows = read_table(spark, sf001, "eeg_readings").collect()
    x = np.array([[r[f] for f in EEG_FEATURES] for r in rows])
    centred = x - x.mean(axis=0)
    s = np.linalg.svd(centred, compute_uv=False)
    share = 100 * s ** 2 / np.sum(s ** 2)
    got = readings.pca_summary(spark, sf001).orderBy("component").collect()
    assert [r.singular_value for r in got] == pytest.approx(s[:10].tolist(), rel=1e-6)
    assert [r.variance_percent for r in got] == pytest.approx(share[:10].tolist(), rel=1e-6)


@pytest.mark.parametrize("job", [readings.random_forest_accuracy, readings.linear_svm,
                                 readings.rbf_svm])
def test_classifier_accuracies_in_range(spark, sf001, job):
    got = {r.split: (r.rows, r.accuracy) for r in job(spark, sf001).collect()}
    split = {r.split: r["count"] for r in
             readings.train_test_split(spark, sf001).groupBy("split").count().collect()}
    assert {k: v[0] for k, v in got.items()} == split
    assert all(0.0 <= v[1] <= 1.0 for v in got.values())


def test_feature_importance(spark, sf001):
    rows = readings.forest_feature_importance(spark, sf001).collect()
    assert sorted(r.feature for r in rows) == sorted(f"X{i}" for i in range(14))
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert sorted(r.place for r in rows) == list(range(1, 15))


def test_regression_classes_rules(spark):
    from sheaf.operators.models import regression_classes

    df = spark.createDataFrame([(-0.6,), (0.5,), (1.6,), (2.5,)], "p double")
    threshold = [r[0] for r in df.select(regression_classes(F.col("p"))).collect()]
    rounded = [r[0] for r in df.select(regression_classes(F.col("p"), "round")).collect()]
    assert threshold == [0, 1, 1, 1] and rounded == [-1, 0, 2, 2]


def test_ratios_are_null_for_equal_labels(spark):
    rows = spark.createDataFrame([(6.1, 6.0)] * 3 + [(6.1, 5.0)], "y double, prediction double")
    got = models.regression_metrics(rows, "y").first()
    assert (got.rows, got.rae, got.rse, got.r2) == (4, None, None, None)


def test_entropy_of_an_empty_table_has_zero_rows(spark):
    got = learning.label_entropy(spark.createDataFrame([], "y int"), "y").first()
    assert (got.rows, got.entropy) == (0, 0.0)


def test_forest_does_not_depend_on_the_input_layout(spark):
    rng = np.random.Generator(np.random.PCG64(3))
    points = rng.standard_normal((600, 2))
    rows = [(i, float(a), float(b), int(a * b > 0)) for i, (a, b) in enumerate(points)]
    data = spark.createDataFrame(rows, "id long, a double, b double, y int")

    def predictions(parts):
        train = models.training_rows(models.assemble(data.repartition(parts), ["a", "b"]), "id")
        model = models.random_forest(num_trees=3, max_depth=3, seed=1).fit(train)
        return [r.prediction for r in model.transform(train).orderBy("id").collect()]

    assert predictions(1) == predictions(5)
