"""Mean-split decision trees, single or bagged, grown level by level.

A mean-split tree tries every feature at its mean over a node's rows and keeps
the split with the highest information gain.  MLlib splits on quantile bins, so
these trees are grown here.  They can also split one text column by equality.

The table stays as it is, one row per example with its weight in each tree.
Each level reads it twice: for the label counts and feature means of the new
nodes, and for the label counts at or below each mean.  A task finds the nodes
of its rows by walking the trees grown so far and returns one sum per node and
label, so no more than the size of a tree level is shuffled or reaches the
driver, which picks the splits.  For a text column, a third reading counts the
labels of each node and value; Spark compares the values, however many there
are, and only the best one of each node reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.session import new_run_dir

NODE_SCHEMA = ("tree int, node bigint, depth int, feature string, threshold double, rows bigint, "
               "prediction int, category string")
# Gains that differ only by rounding tie: they count to 12 significant digits, and as 0 below this.
LEAST_GAIN = 1e-12


class Forest(NamedTuple):
    """Nodes of all trees; tree ``t`` starts at node ``t``, and the right child follows the left."""

    feature: np.ndarray  # -1 at leaves
    threshold: np.ndarray
    left: np.ndarray
    categories: tuple[str, ...] = ()  # a split by equality has the place of its value as threshold
    by_equality: int = -1  # the feature that splits so

    def walk(self, tree: int, values: np.ndarray) -> np.ndarray:
        """The node at which each row of ``values`` ends; missing values go right."""
        at = np.full(len(values), tree)
        moving = np.arange(len(values))
        while len(moving := moving[self.feature[at[moving]] >= 0]):
            here = at[moving]
            feature, threshold = self.feature[here], self.threshold[here]
            value = values[moving, feature]
            low = np.where(feature == self.by_equality, value == threshold, value <= threshold)
            at[moving] = self.left[here] + ~low
        return at


def entropy(counts: np.ndarray) -> np.ndarray:
    """Base-2 entropy of class counts along the first axis; 0 for none."""
    share = counts / np.maximum(counts.sum(axis=0), 1)
    return -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=0)


def _examples(batch: pa.RecordBatch, forest: Forest, labels: np.ndarray, features: int
              ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The label places, feature values and tree weights of a batch of rows."""
    numbers = [c.to_numpy(zero_copy_only=False).astype(float)
               for name, c in zip(batch.schema.names, batch.columns) if name != "category"]
    columns = numbers[1:features + 1]
    if forest.by_equality >= 0:
        places = pc.index_in(batch.column("category"), value_set=pa.array(forest.categories, pa.string()),
                             skip_nulls=True)
        columns.append(places.fill_null(-1).to_numpy(zero_copy_only=False).astype(float))
    return np.searchsorted(labels, numbers[0]), np.column_stack(columns), numbers[features + 1:]


def _level_sums(forest: Forest, level: np.ndarray, labels: np.ndarray, features: int,
                means: np.ndarray | None):
    """Per node of ``level`` and label: the weight, and for each feature the weighted sum of its
    values or, with ``means``, the weight at or below the node's mean."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.full(len(forest.feature), -1)
        slots[level] = np.arange(len(level))
        sums = np.zeros((features + 1, len(level) * len(labels)))
        for batch in batches:
            label, values, weights = _examples(batch, forest, labels, features)
            for tree, weight in enumerate(weights):
                drawn = np.flatnonzero(weight > 0)
                slot = slots[forest.walk(tree, values[drawn])]
                drawn, slot = drawn[slot >= 0], slot[slot >= 0]
                weight, group = weight[drawn], slot * len(labels) + label[drawn]
                sums[0] += np.bincount(group, weight, sums.shape[1])
                for i in range(features):
                    value = values[drawn, i]
                    value = np.nan_to_num(value) if means is None else value <= means[slot, i]
                    sums[i + 1] += np.bincount(group, weight * value, sums.shape[1])
        held = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, sums[:, held])],
                                         names=["slot", *(f"s{i}" for i in range(features + 1))])
    return run


def _gather(rows: DataFrame, forest: Forest, level: np.ndarray, labels: np.ndarray, features: int,
            means: np.ndarray | None = None) -> np.ndarray:
    """The sums of all tasks as an array of node, label and feature (the weight comes first)."""
    names = [f"s{i}" for i in range(features + 1)]
    parts = rows.mapInArrow(_level_sums(forest, level, labels, features, means),
                            "slot long, " + ", ".join(f"{n} double" for n in names))
    sums = np.zeros((len(level) * len(labels), features + 1))
    for slot, *values in parts.groupBy("slot").agg(*(F.sum(n) for n in names)).collect():
        sums[slot] = values
    return sums.reshape(len(level), len(labels), features + 1)


def split_gains(counts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """The gain of each feature's split, minus infinity where it leaves a side empty."""
    left = below.sum(axis=0)
    right = counts.sum() - left
    gains = entropy(counts) - (left * entropy(below)
                               + right * entropy(counts[:, None] - below)) / counts.sum()
    return np.where((left > 0) & (right > 0), gains, -np.inf)


def best_feature(counts: np.ndarray, below: np.ndarray, tie: float | None = None) -> int | None:
    """The feature whose split gains most, the first of equals; None if no split parts the rows.

    ``counts`` holds a node's rows by label, ``below`` those at or below each
    feature's mean, by label and feature.  Gains are equal when they agree to 12
    significant digits or, with ``tie``, when they are no further apart than that.
    """
    gains = split_gains(counts, below)
    parting = np.flatnonzero(np.isfinite(gains))
    if tie is not None and len(parting):
        return int(parting[gains[parting] >= gains[parting].max() - tie][0])
    return max(parting.tolist(), default=None,
               key=lambda i: float(f"{gains[i]:.11e}") if gains[i] >= LEAST_GAIN else 0.0)


def _value_counts(forest: Forest, level: np.ndarray, labels: np.ndarray, features: int):
    """The weight of every node of ``level``, label and value of the category that occur together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.full(len(forest.feature), -1)
        slots[level] = np.arange(len(level))
        for batch in batches:
            label, values, weights = _examples(batch, forest, labels, features)
            encoded = batch.column("category").dictionary_encode()
            code, different = encoded.indices.fill_null(-1).to_numpy(), len(encoded.dictionary)
            for tree, weight in enumerate(weights):
                drawn = np.flatnonzero((weight > 0) & (code >= 0))
                slot = slots[forest.walk(tree, values[drawn])]
                drawn, slot = drawn[slot >= 0], slot[slot >= 0]
                group, at = np.unique((slot * len(labels) + label[drawn]) * different + code[drawn],
                                      return_inverse=True)
                slot, value = np.divmod(group, max(different, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot // len(labels)), pa.array(slot % len(labels)),
                     encoded.dictionary.take(pa.array(value)),
                     pa.array(np.bincount(at, weight[drawn], len(group)))],
                    names=["node", "label", "category", "n"])
    return run


def _entropy_column(counts: Sequence[Column], total: Column) -> Column:
    return -sum((F.when(c > 0, c / total * F.log2(c / total)).otherwise(0.0) for c in counts), F.lit(0.0))


def _best_values(rows: DataFrame, forest: Forest, level: np.ndarray, labels: np.ndarray, features: int,
                 counts: np.ndarray, rivals: np.ndarray, tie: float, path: str) -> dict[int, tuple[float, str]]:
    """For each node, the highest gain of a split by equality and the value to split at.

    That is the first value whose gain equals the highest one; ``rivals`` holds
    the best gain of other features, which a value must reach as well.
    """
    spark = rows.sparkSession
    names = [f"c{i}" for i in range(len(labels))]
    nodes = spark.createDataFrame(
        [(i, float(rival), *map(float, held)) for i, (rival, held) in enumerate(zip(rivals, counts))],
        "node long, rival double, " + ", ".join(f"all_{n} double" for n in names))
    held = (rows.mapInArrow(_value_counts(forest, level, labels, features),
                            "node long, label long, category string, n double")
            .groupBy("node", "category")
            .agg(*(F.sum(F.when(F.col("label") == i, F.col("n")).otherwise(0.0)).alias(n)
                   for i, n in enumerate(names))).join(nodes, "node"))
    equal, every = [F.col(n) for n in names], [F.col(f"all_{n}") for n in names]
    other = [a - e for a, e in zip(every, equal)]
    left, right, total = (sum(side[1:], side[0]) for side in (equal, other, every))
    gain = _entropy_column(every, total) - (left * _entropy_column(equal, left)
                                            + right * _entropy_column(other, right)) / total
    held.where(right > 0).select("node", "category", "rival", gain.alias("gain")).write.parquet(path)
    gains = spark.read.parquet(path)
    tops = gains.groupBy("node").agg(F.max("gain").alias("top"))
    best = (gains.join(tops, "node").where(F.col("gain") >= F.greatest("top", "rival") - tie)
            .groupBy("node", "top").agg(F.min("category").alias("category")))
    return {r.node: (r.top, r.category) for r in best.collect()}


def fit_mean_split_trees(df: DataFrame, features: Sequence[str], label: str, max_depth: int = 10,
                         weights: Sequence[Column] = (), run_dir: str | None = None,
                         tie: float | None = None, category: str | None = None) -> DataFrame:
    """Grow one mean-split tree per weight column (one tree of all rows without any).

    A weight says how often a row counts in that tree.  A node is a leaf when
    its labels are pure, it is at ``max_depth``, or no feature's mean split
    leaves both sides non-empty.  Nodes are numbered from 1 with children
    ``2k`` (left, value <= threshold) and ``2k + 1``.

    Returns the stored node table: ``tree, node, depth, feature, threshold,
    rows, prediction, category``, where ``rows`` is the weighted row count and
    ``prediction`` the majority label (ties to the smaller); feature and
    threshold are null at leaves.  Rows without a label take no part.  Missing
    values go right and add nothing to a mean.  No rows give no nodes.  ``tie``
    says which gains are equal, as in ``best_feature``.

    The text column ``category``, if given, splits by equality: rows with the
    node's ``category`` go left, all others right.  Its values compete in
    code-point order, after the features.
    """
    spark = df.sparkSession
    run_dir = run_dir or new_run_dir(spark, "mean_split_trees")
    weights, width = list(weights) or [F.lit(1)], len(features)
    (df.where(F.col(label).isNotNull())
     .select(F.col(label).alias("label"), *(F.col(f).alias(f"x{i}") for i, f in enumerate(features)),
             *(w.alias(f"w{t}") for t, w in enumerate(weights)),
             *([F.col(category).alias("category")] if category else []))
     .write.mode("overwrite").parquet(f"{run_dir}/rows"))
    rows = spark.read.parquet(f"{run_dir}/rows")
    labels = np.array(sorted(r.label for r in rows.select("label").distinct().collect()))

    trees = len(weights)
    forest = Forest(np.full(trees, -1), np.zeros(trees), np.full(trees, -1),
                    by_equality=width if category else -1)
    tie = LEAST_GAIN if category and tie is None else tie
    places = [(tree, 1) for tree in range(trees)]
    level, nodes = np.arange(trees if len(labels) else 0), []
    for depth in range(max_depth + 1):
        if not len(level):
            break
        sums = _gather(rows, forest, level, labels, width)
        counts = sums[:, :, 0]
        means = sums[:, :, 1:].sum(axis=1) / np.maximum(counts.sum(axis=1), 1)[:, None]
        mixed = np.flatnonzero((counts > 0).sum(axis=1) > 1) if depth < max_depth else level[:0]
        chosen, equal = {}, {}
        if len(mixed):
            below = _gather(rows, forest, level[mixed], labels, width, means[mixed])[:, :, 1:]
            chosen = {i: best_feature(counts[i], low, tie) for i, low in zip(mixed, below)}
            if category:
                rivals = np.array([split_gains(counts[i], low).max(initial=-np.inf)
                                   for i, low in zip(mixed, below)])
                found = _best_values(rows, forest, level[mixed], labels, width, counts[mixed], rivals, tie,
                                     f"{run_dir}/gains_{depth}")
                for at, (gain, value) in found.items():
                    gains = split_gains(counts[mixed[at]], below[at])
                    level_with = np.flatnonzero(gains >= max(gain, rivals[at]) - tie)
                    chosen[mixed[at]] = int(level_with[0]) if len(level_with) else width
                    equal[mixed[at]] = value
        categories = tuple(dict.fromkeys([*forest.categories, *equal.values()]))
        feature, threshold, left = (list(column) for column in forest[:3])
        children = []
        for i, at in enumerate(level):
            if not counts[i].any():
                continue  # a sample that drew no row
            split = chosen.get(i)
            name = mean = value = None
            if split == width:
                name, value = category, equal[i]
            elif split is not None:
                name, mean = features[split], float(means[i, split])
            nodes.append((*places[at], depth, name, mean, int(counts[i].sum()),
                          int(labels[counts[i].argmax()]), value))
            if split is not None:
                tree, number = places[at]
                bound = mean if value is None else categories.index(value)
                feature[at], threshold[at], left[at] = split, bound, len(places)
                children += [len(places), len(places) + 1]
                places += [(tree, 2 * number), (tree, 2 * number + 1)]
        grown = len(places) - len(feature)
        forest = Forest(np.array(feature + [-1] * grown), np.array(threshold + [0.0] * grown),
                        np.array(left + [-1] * grown), categories, forest.by_equality)
        level = np.array(children, dtype=int)
    spark.createDataFrame(nodes, NODE_SCHEMA).write.mode("overwrite").parquet(f"{run_dir}/nodes")
    return spark.read.schema(NODE_SCHEMA).parquet(f"{run_dir}/nodes")


def tree_votes(node_table: DataFrame, features: Sequence[str]) -> Column:
    """An array with the prediction of each tree, in the order of the trees.

    The fitted model, whose size the depth limit bounds, goes to every task.
    """
    nodes = sorted(node_table.collect(), key=lambda r: (r.node > 1, r.tree, r.node))
    index = {(r.tree, r.node): i for i, r in enumerate(nodes)}
    forest = Forest(
        np.array([-1 if r.feature is None else list(features).index(r.feature) for r in nodes]),
        np.array([math.nan if r.threshold is None else r.threshold for r in nodes]),
        np.array([index.get((r.tree, 2 * r.node), -1) for r in nodes]))
    trees = sum(r.node == 1 for r in nodes)
    predictions = np.array([r.prediction for r in nodes], dtype=np.int32)

    @F.pandas_udf("array<int>")
    def votes(values: pd.DataFrame) -> pd.Series:
        values = values.to_numpy(dtype=float)
        ends = [predictions[forest.walk(tree, values)] for tree in range(trees)]
        return pd.Series(list(np.column_stack(ends)) if ends else [[]] * len(values))

    return votes(F.struct(*features))
