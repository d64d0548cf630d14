"""Label entropy, mean splits, bootstrap draws and majority votes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions.hashing import hash_unit


def entropy_from_counts(counts: Column, total: Column) -> Column:
    """Base-2 entropy from an array of class counts; 0 for an empty or pure set."""
    def term(acc, c):
        p = c / total
        return acc + F.when(c > 0, p * F.log2(p)).otherwise(F.lit(0.0))
    return F.when(total > 0, -F.aggregate(counts, F.lit(0.0), term)).otherwise(F.lit(0.0))


def gain_key(gain: Column) -> Column:
    """The gain rounded to 12 significant digits, so near-equal gains tie."""
    return F.format_string("%.11e", gain).cast("double")


def label_entropy(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Row count and base-2 label entropy, overall or per group."""
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).cast("double").alias("_c"))
    per = counts.groupBy(*by).agg(F.collect_list("_c").alias("_cs"), F.sum("_c").alias("_n"))
    return per.select(*by, F.coalesce(F.col("_n"), F.lit(0.0)).cast("bigint").alias("rows"),
                      entropy_from_counts(F.col("_cs"), F.col("_n")).alias("entropy"))


def _side_counts(rows: DataFrame, keys: list[str], features: Sequence[str], label: str,
                 weight: str, thresholds: dict[str, Column]) -> DataFrame:
    """Weighted label counts per key, feature index and side of the threshold."""
    sides = F.array(*[F.struct(F.lit(i).alias("f"),
                               (F.col(name) <= thresholds[name]).alias("left"))
                      for i, name in enumerate(features)])
    exploded = rows.select(*keys, label, weight, F.inline(sides))
    return exploded.groupBy(*keys, "f", "left", label).agg(F.sum(weight).alias("c"))


def _split_scores(side_counts: DataFrame, node_totals: DataFrame, keys: list[str],
                  label: str) -> DataFrame:
    """Information gain of every feature's split, with the side sizes."""
    per_side = side_counts.groupBy(*keys, "f", "left").agg(
        F.collect_list(F.col("c").cast("double")).alias("cs"), F.sum("c").alias("n_side"))
    per_side = per_side.withColumn("h_side", entropy_from_counts(F.col("cs"),
                                                                 F.col("n_side").cast("double")))
    per_feature = per_side.groupBy(*keys, "f").agg(
        F.sum(F.when(F.col("left"), F.col("n_side")).otherwise(0)).alias("n_left"),
        F.sum(F.when(~F.col("left"), F.col("n_side")).otherwise(0)).alias("n_right"),
        F.sum(F.when(F.col("left"), F.col("h_side")).otherwise(0.0)).alias("h_left"),
        F.sum(F.when(~F.col("left"), F.col("h_side")).otherwise(0.0)).alias("h_right"))
    scored = per_feature.join(node_totals, keys)
    n = F.col("n").cast("double")
    gain = (F.col("h") - F.col("n_left") / n * F.col("h_left")
            - F.col("n_right") / n * F.col("h_right"))
    return scored.withColumn("gain", gain)


def _node_totals(rows: DataFrame, keys: list[str], features: Sequence[str], label: str,
                 weight: str) -> DataFrame:
    """Per node: weighted size, label entropy, majority label and feature means."""
    w = F.col(weight)
    by_label = rows.groupBy(*keys, label).agg(
        F.sum(w).alias("c"), *[F.sum(w * F.col(f)).alias(f"s_{f}") for f in features])
    per_node = by_label.groupBy(*keys).agg(
        F.sum("c").alias("n"),
        F.collect_list(F.col("c").cast("double")).alias("cs"),
        F.max_by(F.col(label), F.struct(F.col("c"), -F.col(label))).alias("majority"),
        F.count(F.lit(1)).alias("classes"),
        *[F.sum(f"s_{f}").alias(f"s_{f}") for f in features])
    means = [(F.col(f"s_{f}") / F.col("n")).alias(f"mean_{f}") for f in features]
    return per_node.select(*keys, "n", "majority", "classes",
                           entropy_from_counts(F.col("cs"), F.col("n").cast("double")).alias("h"),
                           *means)


def mean_split_gains(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Gain of splitting all rows on each feature at its mean.

    Output: ``feature, threshold, left_rows, right_rows, gain`` (one row per
    feature, degenerate splits included with gain 0).
    """
    rows = df.select(*features, label, F.lit(1).cast("bigint").alias("_w"),
                     F.lit(0).alias("_k"))
    totals = _node_totals(rows, ["_k"], features, label, "_w")
    # One row of means, joined to every row as a broadcast.
    with_means = rows.join(F.broadcast(totals.select("_k", *[f"mean_{f}" for f in features])),
                           "_k")
    means = {f: F.col(f"mean_{f}") for f in features}
    counts = _side_counts(with_means, ["_k"], features, label, "_w", means)
    scores = _split_scores(counts, totals.select("_k", "n", "h"), ["_k"], label)
    names = F.array(*[F.lit(f) for f in features])
    thresholds = F.array(*[F.col(f"mean_{f}") for f in features])
    return scores.join(totals.select("_k", *[f"mean_{f}" for f in features]), "_k").select(
        F.get(names, F.col("f")).alias("feature"),
        F.get(thresholds, F.col("f")).alias("threshold"),
        F.col("n_left").cast("bigint").alias("left_rows"),
        F.col("n_right").cast("bigint").alias("right_rows"), "gain")


def best_split(gains: DataFrame, features: Sequence[str]) -> DataFrame:
    """The split with the highest gain; 12-digit ties go to the lowest index."""
    index = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature")) - 1
    ranked = gains.withColumn("feature_index", index.cast("int"))
    best = ranked.agg(F.max_by(F.struct("feature", "feature_index", "threshold", "gain"),
                               F.struct(gain_key(F.col("gain")), -F.col("feature_index")))
                      .alias("b"))
    return best.select("b.feature", "b.feature_index", "b.threshold", "b.gain")


# Poisson(1) cumulative probabilities P(K <= k) for k = 0..19; a uniform number
# u gives the draw K = the number of these thresholds that u reaches.
POISSON_ONE_CDF = tuple(
    sum(math.exp(-1.0) / math.factorial(j) for j in range(k + 1)) for k in range(20))


def poisson_weight(u: Column) -> Column:
    """A Poisson(1) draw from a uniform number by inverting the distribution."""
    total = F.lit(0)
    for threshold in POISSON_ONE_CDF:
        total = total + (u >= F.lit(threshold)).cast("int")
    return total


def bootstrap_weights(df: DataFrame, id_col: str, trees: int = 10, seed: int = 0) -> DataFrame:
    """How many times each row enters each tree's bootstrap sample.

    Each (tree, row) draw is Poisson(1), the limit of drawing n rows with
    replacement, from a hash of ``(seed, tree, id)``: repeatable, independent
    per tree and independent of partitioning.  Output: ``tree, <id>, weight``.
    """
    tree_ids = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    per_tree = df.select(F.col(id_col), tree_ids)
    u = hash_unit(F.lit(seed), F.col("tree"), F.col(id_col))
    return per_tree.select(F.col("tree").cast("int"), F.col(id_col),
                           poisson_weight(u).cast("int").alias("weight"))


def tree_weight_columns(id_col: str, trees: int, seed: int) -> list[Column]:
    """Per-row columns ``w_0 .. w_{trees-1}`` with the same draws as bootstrap_weights."""
    return [poisson_weight(hash_unit(F.lit(seed), F.lit(t), F.col(id_col))).alias(f"w_{t}")
            for t in range(trees)]


def majority_vote(votes: Column) -> Column:
    """The most frequent value of an array; ties go to the smaller value."""
    values = F.array_sort(F.array_distinct(votes))

    def pick(acc, v):
        count = F.size(F.filter(votes, lambda p: p == v))
        return F.when(count > acc["c"], F.struct(v.alias("v"), count.alias("c"))).otherwise(acc)

    start = F.struct(F.lit(None).cast("int").alias("v"), F.lit(0).alias("c"))
    return F.aggregate(values, start, pick)["v"]
