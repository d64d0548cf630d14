"""Model fitting and evaluation with MLlib: regression, forests and PCA.

Features are assembled into vectors on the executors (VectorAssembler) and
every fit is a distributed MLlib job; only fitted models and per-split
metrics come back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def training_rows(df: DataFrame, key: str) -> DataFrame:
    """Persist ``df`` hash-partitioned and sorted by ``key``, for fits that read it many times.

    Seeded learners draw per partition, so a fixed layout makes a fit repeatable
    however its input was partitioned.  The number of partitions comes from the
    setting ``spark.sheaf.trainingPartitions`` (8 when unset); give a cluster
    about one for each core.
    """
    parts = int(df.sparkSession.conf.get("spark.sheaf.trainingPartitions", "8"))
    return (df.repartition(parts, key).sortWithinPartitions(key)
            .persist(StorageLevel.MEMORY_AND_DISK))


def normalized_columns(features: Sequence[str]) -> list[Column]:
    """Each feature divided by the row's Euclidean length; all-zero rows stay zero."""
    norm = F.sqrt(sum((F.col(f) * F.col(f) for f in features), F.lit(0.0)))
    return [F.when(norm == 0, F.col(f).cast("double")).otherwise(F.col(f) / norm).alias(f)
            for f in features]


def split_accuracy(predictions: DataFrame, label: str = "y", prediction: str = "prediction",
                   split: str = "split") -> DataFrame:
    """Rows and share of correct predictions per split."""
    correct = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return predictions.groupBy(split).agg(F.count(F.lit(1)).alias("rows"),
                                          F.avg(correct).alias("accuracy"))


def least_squares(train: DataFrame, features: Sequence[str], label: str):
    """Ordinary least squares with an intercept and no regularisation."""
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal")
    return lr.fit(assemble(train, features))


def regression_classes(prediction: Column, rule: str = "threshold",
                       cut: float = 0.5) -> Column:
    """Turn a regression output into a class.

    ``rule="threshold"`` gives 1 at or above ``cut`` and 0 below; ``"round"``
    rounds half to even without clamping, so classes such as -1 or 2 can
    appear.
    """
    if rule == "round":
        return F.bround(prediction, 0).cast("int")
    return (prediction >= F.lit(cut)).cast("int")


def regression_metrics(predictions: DataFrame, label: str, prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """Rows, MAE, RMSE, relative absolute and squared errors and R² (per group).

    Relative errors use the evaluated rows' own label mean; they and R² are
    null when all labels of a group are equal.
    """
    y, p = F.col(label).cast("double"), F.col(prediction)
    if by:
        joined = predictions.join(predictions.groupBy(*by).agg(F.avg(y).alias("_m")), list(by))
    else:
        joined = predictions.withColumn("_m", predictions.select(F.avg(y)).scalar())
    sums = joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.abs(y - p)).alias("_ae"), F.sum((y - p) * (y - p)).alias("_se"),
        F.sum(F.abs(y - F.col("_m"))).alias("_ad"),
        F.sum((y - F.col("_m")) * (y - F.col("_m"))).alias("_sd"),
        (F.min(y) < F.max(y)).alias("_varies"))
    rse = F.when(F.col("_varies"), F.col("_se") / F.col("_sd"))
    return sums.select(*by, "rows", (F.col("_ae") / F.col("rows")).alias("mae"),
                       F.sqrt(F.col("_se") / F.col("rows")).alias("rmse"),
                       F.when(F.col("_varies"), F.col("_ae") / F.col("_ad")).alias("rae"),
                       rse.alias("rse"), (F.lit(1.0) - rse).alias("r2"))


def random_forest(num_trees: int = 10, max_depth: int = 30, seed: int = 42,
                  label: str = "y") -> RandomForestClassifier:
    """Bagged trees with Gini impurity and sqrt(features) tried at each split."""
    return RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=num_trees,
                                  maxDepth=max_depth, impurity="gini",
                                  featureSubsetStrategy="sqrt", bootstrap=True, seed=seed)


def pca_summary(df: DataFrame, features: Sequence[str], k: int = 10) -> DataFrame:
    """Variance share and singular value of the first ``k`` principal components.

    Features are centred first (their means come from one aggregation), so
    the covariance MLlib accumulates is numerically safe for large offsets.
    Singular values of the centred n x d matrix are ``sqrt(lambda * (n - 1))``.
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   *[F.avg(f).alias(f"m_{f}") for f in features],
                   *[F.var_samp(f).alias(f"v_{f}") for f in features]).first()
    n = stats["n"]
    total = sum(stats[f"v_{f}"] or 0.0 for f in features)
    centred = df.select(*[(F.col(f) - F.lit(stats[f"m_{f}"])).alias(f) for f in features])
    model = PCA(k=k, inputCol="features", outputCol="pc").fit(assemble(centred, features))
    shares = [float(v) for v in model.explainedVariance.toArray()]
    rows = [(i + 1, 100.0 * s, math.sqrt(max(s * total * (n - 1), 0.0)))
            for i, s in enumerate(shares)]
    return df.sparkSession.createDataFrame(
        rows, "component int, variance_percent double, singular_value double")
