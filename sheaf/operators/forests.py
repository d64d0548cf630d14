"""Random forests that grow with the cluster: bagged trees with Gini impurity.

Features are cut into quantile bins first, so a row is one byte for each
feature.  Large nodes are split level by level: every task counts its rows by
node, tried feature, bin and label, Spark adds the counts up for each tree, and
one split for each node comes to the driver.  Once a node has few enough rows
for one task, its rows are dealt there and its whole subtree grows in place, so
deep trees need no further passes.  Subtrees are stored as a table and never
pass the driver; scoring deals rows to their subtrees in the same way.

All draws hash the row's key, the tree and the node, so a forest depends neither
on partitioning nor on how many trees or levels are grown besides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.session import new_run_dir

BINS = 64
# A node with at most so many drawn rows grows its subtree in one task.
ROWS_IN_TASK = 200_000
# Training rows that one task counts in a level.
ROWS_IN_COUNT = 1_000_000
LEAST_GAIN = 1e-9
_STEP = 0x9E3779B97F4A7C15
_DRAWS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]) * 65536, np.arange(65536) + 0.5
).astype(np.uint8)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hash 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _times_drawn(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often each row enters the bootstrap sample of ``tree`` (Poisson with mean 1)."""
    return _DRAWS[_mixed(keys + np.uint64((tree + 1) * _STEP % 2 ** 64)) >> np.uint64(48)]


def _tried_features(seed: int, tree: np.ndarray | int, number: np.ndarray, features: int) -> np.ndarray:
    """The features tried at each node: the square root of their count, drawn anew for each node."""
    tried = math.ceil(math.sqrt(features))
    node = _mixed(np.asarray(number).astype(np.uint64) + _mixed(
        np.atleast_1d(np.asarray(tree)).astype(np.uint64) * np.uint64(_STEP) + np.uint64(seed)))
    ranks = _mixed(node[:, None] + np.arange(1, features + 1, dtype=np.uint64) * np.uint64(_STEP))
    return np.argsort(ranks, axis=1)[:, :tried]


def _purity(counts: np.ndarray) -> np.ndarray:
    """Rows less their Gini impurity times the rows, for label counts along the last axis."""
    return np.einsum("...i,...i->...", counts, counts) / np.maximum(counts.sum(axis=-1), 1)


def best_cuts(node: np.ndarray, value: np.ndarray, counts: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """The cut of each node that lowers Gini impurity most.

    ``node`` (0, 1, ... without gaps) and ``value`` are sorted, and ``counts`` has
    a column for each label.  Returns each node's gain times its rows (0 if no
    cut parts them) and the highest value that goes left.
    """
    start = np.flatnonzero(np.diff(node, prepend=-1))
    sums = np.cumsum(counts, axis=0)
    before = sums[start] - counts[start]
    every = np.append(sums[start[1:] - 1], sums[-1:], axis=0) - before
    left = sums - before[node]
    right = every[node] - left
    ends = np.append((node[1:] == node[:-1]) & (value[1:] != value[:-1]), False)
    gains = np.where(ends, _purity(left) + _purity(right) - _purity(every)[node], 0.0)
    best = np.maximum.reduceat(gains, start)
    at = np.flatnonzero(gains == best[node])
    first = at[np.flatnonzero(np.diff(node[at], prepend=-1))]
    return best, value[first]


class Nodes(NamedTuple):
    """Nodes of one or more trees; the right child follows the left."""

    feature: np.ndarray  # -1 at leaves
    cut: np.ndarray  # bins up to this one go left
    left: np.ndarray

    def looped(self) -> Nodes:
        """The same nodes with leaves that lead to themselves, for ``step``."""
        leaf = self.feature < 0
        return Nodes(np.where(leaf, 0, self.feature), np.where(leaf, BINS, self.cut).astype(np.uint8),
                     np.where(leaf, np.arange(len(leaf)), self.left))

    def step(self, at: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """The next node of every row (a column of ``bins``), in looped nodes."""
        value = bins.ravel().take(self.feature.take(at) * bins.shape[1] + np.arange(len(at)))
        return self.left.take(at) + (value > self.cut.take(at))

    def walk(self, root: int, bins: np.ndarray) -> np.ndarray:
        """The leaf at which each row (a column of ``bins``) ends."""
        at, moving = np.full(bins.shape[1], root), np.arange(bins.shape[1])
        while len(moving := moving[self.feature[at[moving]] >= 0]):
            here = at[moving]
            value = bins.ravel().take(self.feature[here] * bins.shape[1] + moving)
            at[moving] = self.left[here] + (value > self.cut[here])
        return at


def grow_subtree(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, labels: int, tree: int,
                 number: int, max_depth: int, seed: int) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """Grow the subtree below node ``number``: its nodes, their label counts, and gains by feature."""
    features, depth = len(bins), int(number).bit_length() - 1
    numbers, at, rows = np.array([number]), np.zeros(len(label), dtype=np.int64), np.arange(len(label))
    levels, gained, made = [], np.zeros(features), 1
    flat, width = bins.ravel(), bins.shape[1]
    while len(numbers):
        counts = np.bincount(at * labels + label[rows], weight[rows], len(numbers) * labels).reshape(-1, labels)
        feature, cut = np.full(len(numbers), -1), np.zeros(len(numbers), dtype=np.int64)
        mixed = np.flatnonzero((counts > 0).sum(axis=1) > 1) if depth < max_depth else numbers[:0]
        gain = np.zeros(len(mixed))
        place = np.full(len(numbers), -1)
        place[mixed] = np.arange(len(mixed))
        rows, at = rows[place[at] >= 0], place[at][place[at] >= 0]
        tried = _tried_features(seed, tree, numbers[mixed], features)
        for option in tried.T if len(mixed) else ():
            key = at * BINS + flat.take(option[at] * width + rows)
            order = np.argsort(key, kind="stable")
            held = np.zeros((len(order), labels))
            held[np.arange(len(order)), label[rows[order]]] = weight[rows[order]]
            found, value = best_cuts(*np.divmod(key[order], BINS), held)
            better = found > np.maximum(gain, LEAST_GAIN)
            gain[better] = found[better]
            feature[mixed[better]], cut[mixed[better]] = option[better], value[better]
        split = np.flatnonzero(feature >= 0)
        left = np.zeros(len(numbers), dtype=np.int64)
        left[split] = made + 2 * np.arange(len(split))
        np.add.at(gained, feature[mixed[gain > 0]], gain[gain > 0])
        levels.append((feature, cut, left, counts))
        here = mixed[at]
        rows, here = rows[feature[here] >= 0], here[feature[here] >= 0]
        right = flat.take(feature[here] * width + rows) > cut[here]
        at = left[here] - made + right
        numbers = (2 * numbers[split][:, None] + np.arange(2)).ravel()
        made, depth = made + len(numbers), depth + 1
    feature, cut, left, counts = (np.concatenate(parts) for parts in zip(*levels))
    return Nodes(feature, cut, left), counts, gained


def _binned(batch: pa.RecordBatch, cuts: np.ndarray) -> np.ndarray:
    """One byte for each feature (row) and example (column); missing values count as highest."""
    return np.array([np.searchsorted(c, batch.column(f"x{i}").to_numpy(zero_copy_only=False))
                     for i, c in enumerate(cuts)], dtype=np.uint8).reshape(len(cuts), -1)


class TrainingRows(NamedTuple):
    """Cached training rows in blocks: bins, label places, hashed keys and held-out folds as bytes."""

    blocks: DataFrame
    rows: int
    cuts: np.ndarray
    labels: list


def training_rows(df: DataFrame, features: Sequence[str], label: str, key: str, seed: int,
                  fold: str | None = None) -> TrainingRows:
    """Cut the features into bins and cache the rows that have a label."""
    df = df.where(F.col(label).isNotNull())
    counts = df.groupBy(label).count().orderBy(label).collect()
    labels, rows = [r[0] for r in counts], sum(r["count"] for r in counts)
    shares = [i / BINS for i in range(1, BINS)]
    cuts = np.array([found or [math.inf] * len(shares)
                     for found in df.approxQuantile(list(features), shares, 0.001)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [_binned(batch, cuts), np.searchsorted(labels, batch.column("label")).astype(np.uint8),
                       batch.column("key").to_numpy(), batch.column("fold").to_numpy().astype(np.int16)]
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()]) for c in columns],
                                             names=["bins", "label", "key", "fold"])

    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_IN_COUNT))
    blocks = (df.select(*(F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)),
                        F.col(label).alias("label"), F.xxhash64(F.lit(seed), key).alias("key"),
                        (F.col(fold) if fold else F.lit(-1)).cast("int").alias("fold"))
              .repartition(tasks).mapInArrow(pack, "bins binary, label binary, key binary, fold binary")
              .persist(StorageLevel.MEMORY_AND_DISK))
    return TrainingRows(blocks, rows, cuts, labels)


def _unpacked(batches: Iterator[pa.RecordBatch], features: int) -> list[np.ndarray] | None:
    """All rows of a task: bins, label places, hashed keys and folds."""
    blocks = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
    if not blocks:
        return None
    bins, *others = zip(*blocks)
    return [np.concatenate([np.frombuffer(b, np.uint8).reshape(features, -1) for b in bins], axis=1),
            *(np.frombuffer(b"".join(parts), kind)
              for parts, kind in zip(others, (np.uint8, np.uint64, np.int16)))]


class Top(NamedTuple):
    """The nodes split so far: tree ``t`` of all folds starts at node ``t``."""

    nodes: Nodes
    tree: np.ndarray
    number: np.ndarray  # 1 at the root, 2k and 2k + 1 below k
    counts: np.ndarray
    gains: np.ndarray


def grow_top(train: TrainingRows, trees: int, max_depth: int, seed: int, rows_in_task: int,
             folds: int = 0) -> Top:
    """Split all nodes of more than ``rows_in_task`` drawn rows, level by level.

    With ``folds`` there are so many forests of ``trees`` trees, each without the
    rows of its fold.
    """
    features, labels = len(train.cuts), len(train.labels)
    total, tasks = trees * max(folds, 1), train.blocks.sparkSession.sparkContext.defaultParallelism
    top = Top(Nodes(np.full(total, -1), np.zeros(total, dtype=np.int64), np.zeros(total, dtype=np.int64)),
              np.arange(total), np.ones(total, dtype=np.int64), np.zeros((total, labels)), np.zeros(total))
    level = np.arange(total if train.rows > rows_in_task else 0)
    for depth in range(max_depth):
        if not len(level):
            break
        nodes, paths, slots = top.nodes, top.nodes.looped(), np.full(len(top.tree), -1)
        first = np.searchsorted(top.tree[level], np.arange(total + 1))
        slots[level] = np.arange(len(level)) - first[top.tree[level]]
        numbers = top.number[level]

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = _unpacked(batches, features)
            for tree in range(trees) if held else ():
                bins, label, keys, fold = held
                drawn = np.flatnonzero(times := _times_drawn(keys, tree))
                bins, label, fold, times = np.ascontiguousarray(bins[:, drawn]), label[drawn], fold[drawn], times[drawn]
                places, counts = [], []
                for forest in range(max(folds, 1)):
                    place = forest * trees + tree
                    here = numbers[first[place]:first[place + 1]]
                    if not len(here):
                        continue
                    at = np.full(len(label), place)
                    for _ in range(depth):
                        at = paths.step(at, bins)
                    slot = slots.take(at)
                    rows = np.flatnonzero((slot >= 0) & (fold != forest) if folds else slot >= 0)
                    slot, weight, kind = slot[rows], times[rows], label[rows]
                    tried = _tried_features(seed, tree, here, features)
                    sums = [np.bincount((slot * BINS + bins.ravel().take(option.take(slot) * bins.shape[1] + rows))
                                        * labels + kind, weight, len(here) * BINS * labels)
                            for option in tried.T]
                    places.append(place)
                    counts.append(np.array(sums, dtype=np.int32).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(counts, pa.binary())],
                                                 names=["tree", "sums"])

        def choose(table: pa.Table) -> pa.Table:
            place = table.column("tree")[0].as_py()
            here = numbers[first[place]:first[place + 1]]
            tried = _tried_features(seed, place % trees, here, features)
            sums = sum(np.frombuffer(s.as_py(), np.int32).astype(float) for s in table.column("sums"))
            sums = sums.reshape(tried.shape[1], len(here), BINS, labels)
            below = sums.cumsum(axis=2)
            every = below[0, :, -1]
            gains = _purity(below) + _purity(every[:, None] - below) - _purity(every)[:, None]
            gains = gains.transpose(1, 0, 2).reshape(len(here), -1)
            best, node = gains.argmax(axis=1), np.arange(len(here))
            option, cut = np.divmod(best, BINS)
            gain = gains[node, best]
            feature = np.where(gain > LEAST_GAIN, tried[node, option], -1)
            below = below[option, node, cut]
            return pa.table({"place": np.arange(first[place], first[place + 1]), "feature": feature, "cut": cut,
                             "gain": gain, "every": list(every), "below": list(below)})

        # Sums are small for their work, so their tasks are not merged by size.
        found = (train.blocks.mapInArrow(count, "tree long, sums binary").repartition(tasks, "tree").groupBy("tree")
                 .applyInArrow(choose, "place long, feature long, cut long, gain double, "
                                       "every array<double>, below array<double>").toArrow().sort_by("place"))
        place, feature, cut, gain = (found.column(n).to_numpy() for n in ("place", "feature", "cut", "gain"))
        every, below = (np.array(found.column(n).to_pylist()).reshape(-1, labels) for n in ("every", "below"))
        top.counts[level[place]] = every
        split = np.flatnonzero(feature >= 0)
        into, grown = level[place[split]], len(top.tree)
        nodes.feature[into], nodes.cut[into], top.gains[into] = feature[split], cut[split], gain[split]
        nodes.left[into] = grown + 2 * np.arange(len(split))
        new = 2 * len(split)
        counts = np.stack([below[split], every[split] - below[split]], axis=1).reshape(new, labels)
        top = Top(Nodes(np.append(nodes.feature, np.full(new, -1)),
                        *(np.append(a, np.zeros(new, dtype=np.int64)) for a in nodes[1:])),
                  np.append(top.tree, np.repeat(top.tree[into], 2)),
                  np.append(top.number, (2 * top.number[into][:, None] + np.arange(2)).ravel()),
                  np.append(top.counts, counts, axis=0), np.append(top.gains, np.zeros(new)))
        large = (counts.sum(axis=1) > rows_in_task) & ((counts > 0).sum(axis=1) > 1)
        level = grown + np.flatnonzero(large)
        level = level[np.argsort(top.tree[level], kind="stable")]
    return top


PIECES = "tree int, root long, feature binary, cut binary, left binary, share binary, gains array<double>"


def fit_forest(train: TrainingRows, path: str, trees: int = 10, max_depth: int = 30, seed: int = 42,
               rows_in_task: int = ROWS_IN_TASK) -> None:
    """Fit a forest and store it at ``path``, to be read by ``load_forest``."""
    spark, features, labels = train.blocks.sparkSession, len(train.cuts), len(train.labels)
    top = grow_top(train, trees, max_depth, seed, rows_in_task)
    nodes, sums = top.nodes, top.counts.sum(axis=1)
    # Uncounted roots and small mixed nodes still grow; all other leaves are final.
    growing = (sums == 0) | ((sums <= rows_in_task) & ((top.counts > 0).sum(axis=1) > 1)
                             & (top.number < 2 ** max_depth))
    final = np.flatnonzero((nodes.feature < 0) & ~growing)
    leaves = spark.createDataFrame(
        [(int(top.tree[i]), int(top.number[i]), np.int16([-1]).tobytes(), bytes(1), bytes(4),
          (top.counts[i] / sums[i]).astype(np.float32).tobytes(), [0.0] * features) for i in final], PIECES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _unpacked(batches, features)
        for tree in range(trees) if held else ():
            bins, label, keys, _ = held
            drawn = np.flatnonzero(times := _times_drawn(keys, tree))
            bins, label, times = np.ascontiguousarray(bins[:, drawn]), label[drawn], times[drawn]
            ends = nodes.walk(tree, bins)
            order = np.argsort(ends, kind="stable")
            order = order[growing[ends[order]]]
            starts = np.flatnonzero(np.diff(ends[order], prepend=-1))
            groups = np.split(order, starts[1:])[:len(starts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(starts), tree), pa.int32()), pa.array(top.number[ends[order[starts]]]),
                 *(pa.array([part[..., rows].tobytes() for rows in groups], pa.binary())
                   for part in (bins, label, times))],
                names=["tree", "root", "bins", "label", "times"])

    def grow(table: pa.Table) -> pa.Table:
        tree, root = (table.column(n)[0].as_py() for n in ("tree", "root"))
        bins = np.concatenate([np.frombuffer(b.as_py(), np.uint8).reshape(features, -1)
                               for b in table.column("bins")], axis=1)
        label, times = (np.frombuffer(b"".join(table.column(n).to_pylist()), np.uint8) for n in ("label", "times"))
        found, counts, gains = grow_subtree(bins, label, times, labels, tree, root, max_depth, seed)
        share = counts / counts.sum(axis=1, keepdims=True)
        parts = (found.feature.astype(np.int16), found.cut.astype(np.uint8), found.left.astype(np.int32),
                 share.astype(np.float32))
        return pa.table({"tree": pa.array([tree], pa.int32()), "root": [root],
                         **{n: [p.tobytes()] for n, p in zip(("feature", "cut", "left", "share"), parts)},
                         "gains": [gains.tolist()]})

    (train.blocks.mapInArrow(deal, "tree int, root long, bins binary, label binary, times binary")
     .groupBy("tree", "root").applyInArrow(grow, PIECES).union(leaves).write.parquet(f"{path}/pieces"))
    spark.createDataFrame(
        [(i, *map(int, row[:5]), float(row[5])) for i, row in
         enumerate(zip(top.tree, top.number, nodes.feature, nodes.cut, nodes.left, top.gains))],
        "place long, tree long, number long, feature long, cut long, left long, gain double"
    ).write.parquet(f"{path}/top")
    spark.createDataFrame([(train.cuts.tolist(), [int(x) for x in train.labels])],
                          "cuts array<array<double>>, labels array<int>").write.parquet(f"{path}/bins")


class Forest(NamedTuple):
    """A stored forest: its bins, labels, upper nodes and the table of its subtrees."""

    cuts: np.ndarray
    labels: list
    top: Top
    trees: int
    pieces: DataFrame


def load_forest(spark: SparkSession, path: str) -> Forest:
    bins = spark.read.parquet(f"{path}/bins").first()
    top = spark.read.parquet(f"{path}/top").toArrow().sort_by("place")
    tree, number, feature, cut, left, gain = (c.to_numpy() for c in top.columns[1:])
    return Forest(np.array(bins["cuts"]), bins["labels"],
                  Top(Nodes(feature, cut, left), tree, number, np.zeros((0, 0)), gain),
                  int((number == 1).sum()), spark.read.parquet(f"{path}/pieces"))


def predict(forest: Forest, df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of every row with its ``prediction`` and that label's ``probability``.

    A row's probabilities are the mean of the label shares in the leaves it reaches.
    """
    cuts, top, trees = forest.cuts, forest.top, forest.trees
    width, labels = len(features), len(forest.labels)
    kept = df.select(F.struct(*keep).alias("kept")).schema["kept"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, others = _binned(batch, cuts), batch.select(["id", "kept"])
            for tree in range(trees):
                ends = top.nodes.walk(tree, bins)
                order = np.argsort(ends, kind="stable")
                starts = np.flatnonzero(np.diff(ends[order], prepend=-1))
                offsets = pa.array(np.append(starts, len(order)), pa.int32())
                sorted_rows = others.take(pa.array(order))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), tree), pa.int32()), pa.array(top.number[ends[order[starts]]]),
                     pa.array([bins[:, rows].tobytes() for rows in np.split(order, starts[1:])]),
                     *(pa.ListArray.from_arrays(offsets, c) for c in sorted_rows.columns)],
                    names=["tree", "root", "bins", "id", "kept"])

    def score(rows: pa.Table, piece: pa.Table) -> pa.Table:
        if not piece.num_rows:  # a tree whose sample drew no row has no say
            piece = pa.table({"feature": [np.int16([-1]).tobytes()], "cut": [bytes(1)], "left": [bytes(4)],
                              "share": [bytes(4 * labels)]})
        feature, cut, left, share = (
            np.frombuffer(piece.column(n)[0].as_py(), kind) for n, kind in
            (("feature", np.int16), ("cut", np.uint8), ("left", np.int32), ("share", np.float32)))
        nodes, share = Nodes(feature.astype(np.int64), cut, left), share.reshape(-1, labels).astype(float)
        bins = [np.frombuffer(b.as_py(), np.uint8).reshape(width, -1) for b in rows.column("bins")]
        found = share[nodes.walk(0, np.concatenate(bins, axis=1))] if bins else share[:0]
        flat = lambda name: pa.chunked_array([c.flatten() for c in rows.column(name).chunks],
                                             rows.schema.field(name).type.value_type)
        return pa.table({"id": flat("id"), "kept": flat("kept"),
                         **{f"s{i}": found[:, i] for i in range(labels)}})

    dealt = df.select(*(F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)),
                      F.monotonically_increasing_id().alias("id"), F.struct(*keep).alias("kept")).mapInArrow(
        deal, f"tree int, root long, bins binary, id array<long>, kept array<{kept}>")
    shares = [f"s{i}" for i in range(labels)]
    votes = dealt.groupBy("tree", "root").cogroup(forest.pieces.groupBy("tree", "root")).applyInArrow(
        score, f"id long, kept {kept}, " + ", ".join(f"{s} double" for s in shares))
    # Rounded, so that the order in which trees are added up never shows.
    total = sum((F.sum(s) for s in shares), F.lit(0.0))
    summed = votes.groupBy("id").agg(F.first("kept").alias("kept"), F.array(
        *(F.round(F.coalesce(F.try_divide(F.sum(s), total), F.lit(0.0)), 9) for s in shares)).alias("shares"))
    highest = F.array_max("shares")
    return summed.select("kept.*", F.element_at(
        F.array(*map(F.lit, forest.labels)), F.array_position("shares", highest).cast("int")).alias("prediction"),
        highest.alias("probability"))


def feature_importances(forest: Forest) -> np.ndarray:
    """Each feature's share of the impurity decrease, averaged over the trees."""
    width, gains = len(forest.cuts), np.zeros((forest.trees, len(forest.cuts)))
    inner = forest.top.nodes.feature >= 0
    np.add.at(gains, (forest.top.tree[inner], forest.top.nodes.feature[inner]), forest.top.gains[inner])
    below = forest.pieces.groupBy("tree").agg(*(F.sum(F.get("gains", F.lit(i))) for i in range(width)))
    for tree, *found in below.collect():
        gains[tree] += found
    gains /= np.maximum(gains.sum(axis=1, keepdims=True), LEAST_GAIN)
    return gains.sum(axis=0) / max(gains.sum(), LEAST_GAIN)


def cross_validate(train: TrainingRows, folds: int, trees: Sequence[int], depths: Sequence[int],
                   seed: int = 42) -> dict[tuple[int, int], float]:
    """Mean accuracy over the folds for every tree count and depth.

    A forest holds the smaller ones: its first trees, cut off at a lower depth, are
    those that would be grown alone.  So each fold grows the largest forest only.
    """
    most, deepest, features, labels = max(trees), max(depths), len(train.cuts), len(train.labels)
    top = grow_top(train, most, deepest, seed, 0, folds)
    paths, share = top.nodes.looped(), top.counts / np.maximum(top.counts.sum(axis=1, keepdims=True), 1)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _unpacked(batches, features)
        for fold in np.unique(held[3]) if held else ():
            rows = np.flatnonzero(held[3] == fold)
            bins, label = np.ascontiguousarray(held[0][:, rows]), held[1][rows]
            votes = {depth: np.zeros((len(rows), labels)) for depth in depths}
            for tree in range(most):
                at = np.full(len(rows), fold * most + tree, dtype=np.int64)
                for depth in range(deepest + 1):
                    if depth in votes:
                        votes[depth] += share[at]
                    at = paths.step(at, bins)
                for depth in depths if tree + 1 in trees else ():
                    right = int((votes[depth].round(9).argmax(axis=1) == label).sum())
                    yield pa.RecordBatch.from_pylist([{
                        "fold": int(fold), "trees": tree + 1, "depth": depth, "correct": right, "n": len(rows)}])

    found = (train.blocks.mapInArrow(check, "fold long, trees long, depth long, correct long, n long")
             .groupBy("fold", "trees", "depth").agg((F.sum("correct") / F.sum("n")).alias("accuracy"))
             .groupBy("trees", "depth").agg(F.avg("accuracy")).collect())
    return {(count, depth): accuracy for count, depth, accuracy in found}
