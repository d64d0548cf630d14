"""Least-squares models of movie ratings with error reports and cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.hashing import fold_of
from sheaf.operators import models
from sheaf.session import new_run_dir
from sheaf.tables import read_table

RATING_FEATURES = ["score", "votes", "wins_noms", "budget"]
FOLD_SEED = 7


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with a rating, a score and a budget; features as doubles."""
    movies = read_table(spark, data_dir, "movies")
    kept = movies.where(F.col("rating").isNotNull() & F.col("score").isNotNull()
                        & F.col("budget").isNotNull())
    return kept.select("movie_id", "rating",
                       *[F.col(c).cast("double").alias(c) for c in RATING_FEATURES])


def movie_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rating on score, votes, awards and budget; errors on the same rows."""
    rows = rated_movies(spark, data_dir)
    if rows.isEmpty():
        return spark.createDataFrame([], "rows long, mae double, rmse double, rae double, rse double, "
                                         "r2 double")
    model = models.least_squares(rows, RATING_FEATURES, "rating")
    predicted = model.transform(models.assemble(rows, RATING_FEATURES))
    return models.regression_metrics(predicted, "rating")


def cross_validate_regression(spark: SparkSession, data_dir: str, folds: int = 4) -> DataFrame:
    """Fold-wise errors: each fold is scored by a model fitted on the others.

    A movie's fold is md5('7:<id>')'s eight-digit prefix modulo ``folds``.
    The rows with their folds are written once and read by every fit.
    """
    path = f"{new_run_dir(spark, 'rating_folds')}/rows"
    rated_movies(spark, data_dir).withColumn(
        "fold", fold_of(FOLD_SEED, "movie_id", folds)).write.parquet(path)
    rows = spark.read.parquet(path)
    parts = [rows.limit(0).select("fold", "rating", F.lit(0.0).alias("prediction"))]
    for fold in range(0 if rows.isEmpty() else folds):
        model = models.least_squares(rows.where(F.col("fold") != fold), RATING_FEATURES, "rating")
        held = models.assemble(rows.where(F.col("fold") == fold), RATING_FEATURES)
        parts.append(model.transform(held).select("fold", "rating", "prediction"))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    metrics = models.regression_metrics(scored, "rating", by=["fold"])
    return metrics.select(F.col("fold").cast("int"), "rows", "mae", "rse")


def predict_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rating for every movie that lacks one, from the regression over the rated movies.

    It is null where the score or the budget is unknown, or no movie is rated.
    """
    rated = rated_movies(spark, data_dir)
    unrated = read_table(spark, data_dir, "movies").where(F.col("rating").isNull())
    predicted = F.lit(None).cast("double")
    if not rated.isEmpty():
        model = models.least_squares(rated, RATING_FEATURES, "rating")
        predicted = sum((F.lit(float(w)) * F.col(f) for w, f in zip(
            model.coefficients, RATING_FEATURES)), F.lit(float(model.intercept)))
    return unrated.select("movie_id", "name", predicted.alias("predicted_rating"))
