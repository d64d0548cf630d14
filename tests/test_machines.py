"""Support vector machines on small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.operators import machines
from sheaf.operators.machines import LandmarkFeatures, Setting
from sheaf.plans import readings


def objective(x, y, c, weights, intercept):
    return (weights @ weights / 2 + c * np.maximum(1 - y * (x @ weights + intercept), 0).sum()) / (c * len(x))


@pytest.fixture(scope="module")
def clouds():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3)) * [1, 100, 0.01] + [5, 4000, 0]
    y = (x[:, 0] - 5 + (x[:, 1] - 4000) / 100 + 0.5 * rng.normal(size=600) > 0.2).astype(int)
    return x, y


def rows_of(spark, x, y, folds=3):
    data = [(i, *map(float, row), int(label), i % folds) for i, (row, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, ["id", *(f"x{i}" for i in range(x.shape[1])), "y", "fold"])


def test_no_point_nearby_is_better(spark, clouds):
    x, y = clouds
    rows = machines.feature_rows(rows_of(spark, x, y), ["x0", "x1", "x2"], "y", "id", "fold")
    settings = [Setting(c, fold) for c in (0.01, 1.0) for fold in (None, 1)]
    fitted = machines.train(rows, settings)
    rng = np.random.default_rng(4)
    spread = x.std(0)
    for setting, weights, intercept in zip(settings, fitted.weights, fitted.intercepts):
        seen = np.arange(len(x)) % 3 != (-1 if setting.without is None else setting.without)
        sign = np.where(y == 1, 1, -1)[seen]
        best = objective(x[seen], sign, setting.c, weights, intercept)
        for size in (1.0, 0.1, 0.01):
            for step in rng.normal(size=(300, 4)) * size:
                moved = weights + step[:3] / spread
                shift = intercept + step[3] - (moved - weights) @ x.mean(0)
                assert objective(x[seen], sign, setting.c, moved, shift) > best * (1 - 2e-3)
    shares = machines.left_out_accuracy(rows, fitted)
    for i in (1, 3):
        right = (x[1::3] @ fitted.weights[i] + fitted.intercepts[i] > 0) == (y[1::3] == 1)
        assert shares[i] == pytest.approx(right.mean()) and shares[i] > 0.85
    assert set(shares) == {1, 3}


def test_rows_of_one_class(spark, clouds):
    df = rows_of(spark, clouds[0], np.ones(600))
    rows = machines.feature_rows(df, ["x0", "x1"], "y", "id")
    fitted = machines.train(rows, [Setting(1.0)])
    predicted = machines.classify(df, ["x0", "x1"], fitted)
    assert predicted.select(F.min("prediction")).first()[0] == 1


def test_landmarks_come_closer_than_random_features():
    rng = np.random.default_rng(5)
    x, gamma = rng.normal(size=(300, 14)) * 0.5, 1 / 14
    exact = np.exp(-gamma * ((x[:, None] - x) ** 2).sum(-1))
    features = LandmarkFeatures(x[:100], gamma)(x)
    waves = np.sqrt(2 / 200) * np.cos(x @ rng.normal(0, np.sqrt(2 * gamma), (14, 200)) + rng.uniform(0, 2 * np.pi, 200))
    assert np.abs(features @ features.T - exact).mean() < 0.2 * np.abs(waves @ waves.T - exact).mean()


def test_search_prefers_the_kernel_that_fits(spark):
    rng = np.random.default_rng(6)
    radius, angle = np.repeat([0.5, 6.0], 200), rng.uniform(0, 2 * np.pi, 400)
    x = np.column_stack([radius * np.cos(angle), radius * np.sin(angle), *np.zeros((12, 400))])
    df = rows_of(spark, x, radius > 3).withColumnRenamed("id", "reading_id")
    found = {row[:2]: row[2:] for row in readings.search_penalties(df, ("linear", "rbf"), (0.1, 1.0), 3)}
    assert set(found) == {(kernel, c) for kernel in ("linear", "rbf") for c in (0.1, 1.0)}
    assert found["rbf", 1.0][0] > 0.99 and found["linear", 1.0][0] < 0.75
    assert all(0 <= deviation < 0.5 and seconds > 0 for _, deviation, seconds in found.values())


def test_search_over_penalties_and_folds(spark, sf001):
    rows = readings.tune_svm(spark, sf001).collect()
    assert [(r.kernel, r.c) for r in rows] == [(k, c) for k in ("linear", "rbf") for c in (0.01, 0.1, 1.0)]
    assert sum(r.is_best for r in rows) == 1
    best = next(r for r in rows if r.is_best)
    assert best.mean_accuracy == max(r.mean_accuracy for r in rows)
