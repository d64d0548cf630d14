"""Model jobs over the labelled sensor readings (features x0..x13, label y).

The split, folds and bootstrap draws hash the reading id with a seed, so they
never depend on partitioning.  Mean-split trees and forests grow by level-wise
sums; the library models (least squares, SVMs, PCA) are MLlib fits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.hashing import fold_of, split_label
from sheaf.operators import forests, learning, machines, models, trees
from sheaf.operators.profile import profile_columns
from sheaf.session import new_run_dir
from sheaf.sources.delimited import read_inferred
from sheaf.tables import EEG_FEATURES, needs_rows, read_table

FEATURES = list(EEG_FEATURES)
SPLIT_SEED = 100
TEST_SHARE = 0.3
FOLD_SEED = 7
FOREST_SEED = 42
BOOTSTRAP_SEED = 17
TREE_DEPTH = 10
ACCURACY = "split string, rows long, accuracy double"


def with_split(readings: DataFrame) -> DataFrame:
    return readings.withColumn("split", split_label(SPLIT_SEED, "reading_id", TEST_SHARE))


def readings_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(read_table(spark, data_dir, "eeg_readings"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 split: test when md5('100:<id>')'s prefix / 2^32 < 0.3."""
    return readings_with_split(spark, data_dir).select("reading_id", "split")


TRAIN_TEST_SPLIT_SQL = """
SELECT reading_id,
       CASE WHEN ('0x' || substr(md5('100:' || reading_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0
                 < 0.3 THEN 'test' ELSE 'train' END AS split
FROM eeg_readings
"""


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading count and base-2 entropy of the label."""
    return learning.label_entropy(read_table(spark, data_dir, "eeg_readings"), "y")


LABEL_ENTROPY_SQL = """
WITH c AS (SELECT y, count(*)::DOUBLE AS c FROM eeg_readings GROUP BY y),
t AS (SELECT sum(c) AS n FROM c)
SELECT CAST(t.n AS BIGINT) AS rows, coalesce(-sum(c.c / t.n * log2(c.c / t.n)), 0) AS entropy
FROM c, t GROUP BY t.n
"""


def mean_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information gain of splitting all readings on each feature at its mean."""
    return learning.mean_split_gains(read_table(spark, data_dir, "eeg_readings"), FEATURES, "y")


def best_mean_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature whose mean split has the highest gain (lowest index on ties)."""
    return learning.best_split(mean_split_gains(spark, data_dir), FEATURES)


def _gain_sql(f: str) -> str:
    return f"""SELECT * FROM (
  WITH m AS (SELECT avg({f}) AS t, count(*)::DOUBLE AS n FROM eeg_readings),
  cnt AS (SELECT ({f} <= m.t) AS is_left, y, count(*)::DOUBLE AS c
          FROM eeg_readings, m GROUP BY is_left, y),
  side AS (SELECT is_left, c, sum(c) OVER (PARTITION BY is_left) AS ns FROM cnt),
  hs AS (SELECT is_left, any_value(ns) AS ns, -sum(c / ns * log2(c / ns)) AS h
         FROM side GROUP BY is_left),
  allc AS (SELECT count(*)::DOUBLE AS c FROM eeg_readings GROUP BY y),
  h0 AS (SELECT -sum(c / (SELECT n FROM m) * log2(c / (SELECT n FROM m))) AS h FROM allc)
  SELECT '{f}' AS feature, (SELECT t FROM m) AS threshold,
    CAST(coalesce((SELECT ns FROM hs WHERE is_left), 0) AS BIGINT) AS left_rows,
    CAST(coalesce((SELECT ns FROM hs WHERE NOT is_left), 0) AS BIGINT) AS right_rows,
    (SELECT h FROM h0)
      - coalesce((SELECT ns / (SELECT n FROM m) * h FROM hs WHERE is_left), 0)
      - coalesce((SELECT ns / (SELECT n FROM m) * h FROM hs WHERE NOT is_left), 0) AS gain)"""


MEAN_SPLIT_GAINS_SQL = "\nUNION ALL\n".join(_gain_sql(f) for f in FEATURES)

BEST_MEAN_SPLIT_SQL = f"""
WITH g AS ({MEAN_SPLIT_GAINS_SQL}),
r AS (SELECT feature, CAST(substr(feature, 2) AS INTEGER) AS feature_index, threshold, gain,
             CAST(printf('%.11e', gain) AS DOUBLE) AS gk FROM g)
SELECT feature, feature_index, threshold, gain FROM r
ORDER BY gk DESC, feature_index LIMIT 1
"""


def fit_tree(spark: SparkSession, train: DataFrame, max_depth: int = TREE_DEPTH) -> DataFrame:
    return trees.fit_mean_split_trees(train, FEATURES, "y", max_depth=max_depth)


def fit_mean_split_tree(spark: SparkSession, data_dir: str,
                        max_depth: int = TREE_DEPTH) -> DataFrame:
    """A mean-split tree over all readings, stored as a node table."""
    readings = read_table(spark, data_dir, "eeg_readings")
    nodes = fit_tree(spark, readings, max_depth)
    return nodes.select("node", F.col("depth").cast("int"), "feature", "threshold", "rows",
                        "prediction")


def mean_split_tree_accuracy(spark: SparkSession, data_dir: str,
                             max_depth: int = TREE_DEPTH) -> DataFrame:
    """Train the mean-split tree on the training rows; accuracy on both splits."""
    readings = readings_with_split(spark, data_dir)
    nodes = fit_tree(spark, readings.where(F.col("split") == "train"), max_depth)
    scored = readings.withColumn("prediction", F.get(trees.tree_votes(nodes, FEATURES), F.lit(0)))
    return models.split_accuracy(scored)


def bootstrap_samples(spark: SparkSession, data_dir: str, trees: int = 10,
                      seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """How many times each reading enters each of ``trees`` bootstrap samples."""
    readings = read_table(spark, data_dir, "eeg_readings").select("reading_id")
    return learning.bootstrap_weights(readings, "reading_id", trees, seed)


def bagged_forest_oob_error(spark: SparkSession, data_dir: str, samples: int = 10,
                            seed: int = BOOTSTRAP_SEED, max_depth: int = TREE_DEPTH,
                            output_dir: str | None = None) -> DataFrame:
    """Fit a bagged forest of mean-split trees; accuracy and error out of bag.

    All trees grow together over the readings, which carry their draw in every
    sample; the node table of all trees is stored.  A reading is classified by
    the trees whose sample missed it (or by all trees when every sample holds
    it), ties to the smaller label.
    """
    readings = read_table(spark, data_dir, "eeg_readings")
    draws = learning.tree_weight_columns("reading_id", samples, seed)
    nodes = trees.fit_mean_split_trees(readings, FEATURES, "y", max_depth, draws,
                                       output_dir or new_run_dir(spark, "bagged_forest"))
    voted = readings.select("y", F.array(*draws).alias("draws"),
                            trees.tree_votes(nodes, FEATURES).alias("votes"))
    missed = F.filter("votes", lambda vote, tree: F.get("draws", tree) == 0)
    votes = F.when(F.size(missed) > 0, missed).otherwise(F.col("votes"))
    return (voted.select((learning.majority_vote(votes) == F.col("y")).cast("double")
                         .alias("correct"))
            .agg(F.avg("correct").alias("accuracy"))
            .select("accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error")))


def _train_test(spark: SparkSession, data_dir: str, normalize: bool = False):
    readings = readings_with_split(spark, data_dir)
    if normalize:
        readings = readings.select("reading_id", *models.normalized_columns(FEATURES), "y",
                                   "split")
    return readings


@needs_rows("eeg_readings", ACCURACY)
def linear_regression_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on the readings, thresholded at 0.5 as a classifier."""
    readings = _train_test(spark, data_dir)
    model = models.least_squares(readings.where(F.col("split") == "train"), FEATURES, "y")
    predicted = model.transform(models.assemble(readings, FEATURES))
    classes = predicted.withColumn("prediction", models.regression_classes(F.col("prediction")))
    return models.split_accuracy(classes)


def store_random_forest(spark: SparkSession, data_dir: str) -> str:
    """Fit the ten-tree forest on the training readings; returns the folder that holds it."""
    path = new_run_dir(spark, "forest")
    train = forests.training_rows(_train_test(spark, data_dir).where("split = 'train'"), FEATURES, "y",
                                  "reading_id", FOREST_SEED)
    forests.fit_forest(train, path, trees=10, max_depth=30, seed=FOREST_SEED)
    train.blocks.unpersist()
    return path


@needs_rows("eeg_readings", ACCURACY)
def random_forest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ten-tree forest fitted on the training rows; accuracy on both splits."""
    forest = forests.load_forest(spark, store_random_forest(spark, data_dir))
    return models.split_accuracy(
        forests.predict(forest, _train_test(spark, data_dir), FEATURES, ["y", "split"]))


@needs_rows("eeg_readings", "feature string, importance double, place int")
def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features named X<index> ranked by their importance in the fitted forest."""
    forest = forests.load_forest(spark, store_random_forest(spark, data_dir))
    values = forests.feature_importances(forest).tolist()
    ranked = sorted(range(len(values)), key=lambda i: (-values[i], i))
    place = {i: p + 1 for p, i in enumerate(ranked)}
    rows = [(f"X{i}", values[i], place[i]) for i in range(len(values))]
    return spark.createDataFrame(rows, "feature string, importance double, place int")


@needs_rows("eeg_readings", "trees int, max_depth int, mean_accuracy double, is_best boolean")
def tune_forest(spark: SparkSession, data_dir: str, trees=(10, 20, 50, 150, 200),
                depths=(1, 4, 7), folds: int = 10) -> DataFrame:
    """Ten-fold cross-validation of forests over tree counts and depths.

    Folds hash the reading id with their own seed.  The best setting (ties to
    fewer trees, then smaller depth) is refitted on all training rows.
    """
    readings = _train_test(spark, data_dir).where("split = 'train'").withColumn(
        "fold", fold_of(FOLD_SEED, "reading_id", folds))
    train = forests.training_rows(readings, FEATURES, "y", "reading_id", FOREST_SEED, "fold")
    scores = forests.cross_validate(train, folds, trees, depths, FOREST_SEED)
    best = min(scores, key=lambda setting: (-scores[setting], setting))
    forests.fit_forest(train, new_run_dir(spark, "best_forest"), *best, FOREST_SEED, rows_in_task=0)
    train.blocks.unpersist()
    rows = [(t, d, scores[t, d], (t, d) == best) for t in trees for d in depths]
    return spark.createDataFrame(
        rows, "trees int, max_depth int, mean_accuracy double, is_best boolean")


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's feature vector scaled to unit Euclidean length."""
    readings = read_table(spark, data_dir, "eeg_readings")
    return readings.select("reading_id", *models.normalized_columns(FEATURES), "y")


NORMALIZE_ROWS_SQL = "SELECT reading_id, " + ", ".join(
    f"CASE WHEN nrm = 0 THEN {f} ELSE {f} / nrm END AS {f}" for f in FEATURES) + \
    ", y FROM (SELECT *, sqrt(" + " + ".join(f"{f} * {f}" for f in FEATURES) + \
    ") AS nrm FROM eeg_readings)"

RBF_GAMMA = 1.0 / 14


def _kernel_features(train: DataFrame, kernel: str) -> machines.FeatureMap | None:
    """The features in which a kernel is a dot product; none for the linear one."""
    return (machines.choose_landmarks(train, FEATURES, "reading_id", RBF_GAMMA)
            if kernel == "rbf" else None)


def _svm_accuracy(spark: SparkSession, data_dir: str, kernel: str, c: float = 1.0) -> DataFrame:
    readings = _train_test(spark, data_dir, normalize=True)
    train = readings.where(F.col("split") == "train")
    mapped = _kernel_features(train, kernel)
    rows = machines.feature_rows(train, FEATURES, "y", "reading_id", feature_map=mapped)
    fitted = machines.train(rows, [machines.Setting(c)])
    rows.unpersist()
    return models.split_accuracy(machines.classify(readings, FEATURES, fitted, mapped))


@needs_rows("eeg_readings", ACCURACY)
def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear soft-margin SVM (C = 1) on normalised readings."""
    return _svm_accuracy(spark, data_dir, "linear")


@needs_rows("eeg_readings", ACCURACY)
def rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-kernel SVM (C = 1, gamma = 1/14) on normalised readings, by landmark features."""
    return _svm_accuracy(spark, data_dir, "rbf")


def search_penalties(train: DataFrame, kernels: Sequence[str], cs: Sequence[float],
                     folds: int) -> list[tuple[str, float, float, float, float]]:
    """Cross-validated SVMs: kernel, C, mean and deviation of the accuracy, seconds for a fit.

    ``train`` has the features, ``reading_id``, ``y`` and ``fold``.  All penalties
    and folds of a kernel are trained in the same passes; a fit's time is its
    share of them.  Folds without rows don't count.
    """
    found = []
    for kernel in kernels:
        rows = machines.feature_rows(train, FEATURES, "y", "reading_id", "fold",
                                     _kernel_features(train, kernel))
        fitted = machines.train(rows, [machines.Setting(c, fold) for c in cs for fold in range(folds)])
        shares = machines.left_out_accuracy(rows, fitted)
        rows.unpersist()
        for i, c in enumerate(cs):
            own = range(i * folds, (i + 1) * folds)
            right = [shares[j] for j in own if j in shares]
            if right:
                found.append((kernel, float(c), float(np.mean(right)), float(np.std(right)),
                              float(np.mean(fitted.seconds[list(own)]))))
    return found


@needs_rows("eeg_readings", "kernel string, c double, mean_accuracy double, std_accuracy double, "
            "mean_fit_seconds double, is_best boolean")
def tune_svm(spark: SparkSession, data_dir: str, cs: Sequence[float] = (0.01, 0.1, 1.0),
             kernels: Sequence[str] = ("linear", "rbf"), folds: int = 10) -> DataFrame:
    """Ten-fold cross-validation of linear and Gaussian-kernel SVMs over C.

    The best setting has the highest mean accuracy, ties to the earlier kernel
    and then the smaller C.  Without readings there are no rows.
    """
    readings = _train_test(spark, data_dir, normalize=True).where(F.col("split") == "train")
    found = search_penalties(readings.withColumn("fold", fold_of(FOLD_SEED, "reading_id", folds)),
                             kernels, cs, folds)
    best = max(found, key=lambda row: (row[2], -list(kernels).index(row[0]), -row[1]), default=None)
    return spark.createDataFrame(
        [(*row, row is best) for row in found],
        "kernel string, c double, mean_accuracy double, std_accuracy double, "
        "mean_fit_seconds double, is_best boolean")


@needs_rows("eeg_readings", "component int, variance_percent double, singular_value double")
def pca_summary(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Variance share and singular values of the first ``k`` principal components."""
    return models.pca_summary(read_table(spark, data_dir, "eeg_readings"), FEATURES, k)


def profile_readings_file(spark: SparkSession, path: str) -> DataFrame:
    """Profile every column of a headed text file whose column types are not declared."""
    return profile_columns(read_inferred(spark, path))


def _profile_sql(name: str, kind: str) -> str:
    finite = f"{name}::DOUBLE) FILTER (isfinite({name}::DOUBLE))"
    return (f"SELECT '{name}' AS column_name, '{kind}' AS data_type, count({name}) AS row_count, "
            f"min({finite} AS min_value, max({finite} AS max_value, avg({finite} AS mean_value, "
            f"stddev_samp({finite} AS stddev_value FROM eeg_readings")


PROFILE_READINGS_SQL = "\nUNION ALL\n".join(
    [_profile_sql("reading_id", "integer"), *(_profile_sql(f, "decimal") for f in FEATURES),
     _profile_sql("y", "integer")])
