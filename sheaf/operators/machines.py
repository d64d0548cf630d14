"""Support vector machines: many soft-margin classifiers trained in the same passes.

All classifiers of a search (every penalty with every fold left out) are columns
of one weight matrix.  A pass over the rows returns each one's hinge loss,
gradient and curvature, summed in Spark; the driver holds nothing larger than
one such summary for each classifier.  It solves for the next weights with the
Levenberg-Marquardt rule: a step that doesn't lower the loss is taken back and
tried shorter.

The corner of the hinge is rounded off, less and less as the fit goes on, which
is what lets steps look at curvature.  The last width moves the mean loss by
half of it at most.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDING = (1.0, 0.1, 0.02)
TOLERANCE = 1e-5
PASSES = 100
NO_FOLD = -2
FeatureMap = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Setting:
    """A classifier to train: its penalty, and the fold it doesn't see."""

    c: float
    without: int | None = None


@dataclass(frozen=True)
class Machines:
    """Trained classifiers: weights (one row each), intercepts and the seconds each took."""

    settings: list[Setting]
    weights: np.ndarray
    intercepts: np.ndarray
    seconds: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights.T + self.intercepts


@dataclass(frozen=True)
class LandmarkFeatures:
    """Nystroem features: dot products approximate the kernel ``exp(-gamma |x - z|^2)``.

    The kernel is exact between ``landmarks`` and near them.
    """

    landmarks: np.ndarray
    gamma: float

    def kernel(self, rows: np.ndarray) -> np.ndarray:
        squares = (rows ** 2).sum(1)[:, None] + (self.landmarks ** 2).sum(1)
        return np.exp(-self.gamma * np.maximum(squares - 2 * rows @ self.landmarks.T, 0))

    def projection(self) -> np.ndarray:
        """Turns kernel values into features; directions lost in rounding are left out."""
        values, vectors = np.linalg.eigh(self.kernel(self.landmarks))
        kept = values > 1e-10 * values[-1]
        return vectors[:, kept] / np.sqrt(values[kept])

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.kernel(rows) @ self.projection()


def choose_landmarks(df: DataFrame, features: Sequence[str], key: str, gamma: float,
                     landmarks: int = 100) -> LandmarkFeatures:
    """Landmarks are the ``landmarks`` rows with the smallest hash of their ``key``."""
    rows = df.orderBy(F.xxhash64(key), key).limit(landmarks).select(*features).collect()
    return LandmarkFeatures(np.array(rows, dtype=float).reshape(-1, len(features)), gamma)


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def feature_rows(df: DataFrame, features: Sequence[str], label: str, key: str, fold: str | None = None,
                 feature_map: FeatureMap | None = None) -> DataFrame:
    """Persisted rows for training: ``x`` (mapped features), ``y`` (-1 or 1) and ``fold``.

    Rows with a null feature or label are left out.  They are spread by ``key``
    over ``spark.sheaf.trainingPartitions`` partitions (8 when unset).
    """
    parts = int(df.sparkSession.conf.get("spark.sheaf.trainingPartitions", "8"))
    rows = df.dropna(subset=[*features, label]).repartition(parts, key).select(
        F.array(*(F.col(f).cast("double") for f in features)).alias("x"),
        F.when(F.col(label) == 1, 1.0).otherwise(-1.0).alias("y"),
        (F.col(fold) if fold else F.lit(-1)).cast("int").alias("fold"))
    if feature_map is not None:
        def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = feature_map(_matrix(batch))
                    ends = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel())),
                         batch.column("y"), batch.column("fold")], names=["x", "y", "fold"])
        rows = rows.mapInArrow(mapped, rows.schema)
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def _summaries(centre: np.ndarray, scale: np.ndarray, asked: list[tuple[int, int, float, np.ndarray]]):
    """Sums for each asked (number, fold left out, rounding, weights): rows, loss, slope, curvature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.stack([w for *_, w in asked], axis=1)
        size = len(weights)
        found = np.zeros((len(asked), 2 + size + size * size))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.column_stack([(_matrix(batch) - centre) / scale, np.ones(batch.num_rows)])
            y, fold = batch.column("y").to_numpy(), batch.column("fold").to_numpy()
            short = 1 - y[:, None] * (x @ weights)
            for i, (_, without, width, _) in enumerate(asked):
                seen = fold != without
                z, rows, sign = short[seen, i], x[seen], y[seen]
                bent = (z > 0) & (z < width)
                loss = np.where(bent, z * z / (2 * width), np.maximum(z - width / 2, 0))
                slope = -rows.T @ (np.clip(z / width, 0, 1) * sign)
                found[i] += np.concatenate([[len(z), loss.sum()], slope,
                                            (rows[bent].T @ rows[bent] / width).ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array([number for number, *_ in asked], pa.int32()), pa.array(list(found))],
            names=["number", "sums"])
    return run


class _Search:
    """One classifier's way to its weights, in centred and scaled features."""

    def __init__(self, setting: Setting, scale: np.ndarray):
        self.setting, self.scale = setting, scale
        self.weights = self.next = np.zeros(len(scale) + 1)
        self.level, self.damping, self.best, self.promised = 0, 1e-3, None, 0.0

    @property
    def done(self) -> bool:
        return self.level == len(ROUNDING)

    def learn(self, sums: np.ndarray) -> None:
        """Take in what the last pass says about ``next`` and choose where to look then."""
        size, rows = len(self.weights), sums[0]
        ridge = np.append(1 / (self.setting.c * max(rows, 1) * self.scale ** 2), 0.0)
        loss = sums[1] / max(rows, 1) + ridge @ self.next ** 2 / 2
        slope = sums[2:2 + size] / max(rows, 1) + ridge * self.next
        curve = sums[2 + size:].reshape(size, size) / max(rows, 1) + np.diag(ridge)
        if self.best is not None:
            gain = (self.best[0] - loss) / self.promised
            self.damping = max(self.damping * (0.1 if gain > 0.7 else 1 if gain > 0.25 else 6), 1e-9)
        if self.best is None or loss < self.best[0]:
            self.weights, self.best = self.next, (loss, slope, curve)
        loss, slope, curve = self.best
        step = -np.linalg.solve(curve + self.damping * np.eye(size), slope)
        self.promised = -(slope @ step + step @ curve @ step / 2)
        self.next = self.weights + step
        if self.promised <= TOLERANCE * (loss + 0.01):
            self.level, self.best, self.next = self.level + 1, None, self.weights


def train(rows: DataFrame, settings: Sequence[Setting]) -> Machines:
    """Fit ``0.5 |w|^2 + c * sum(hinge)`` with a free intercept for every setting at once.

    ``rows`` comes from :func:`feature_rows`.  A classifier without rows, or
    with rows of one class, gives that class (0 without any) everywhere.
    """
    moments = rows.select(array_to_vector("x").alias("x")).agg(
        Summarizer.metrics("mean", "std").summary(F.col("x")).alias("s")).select("s.*").first()
    centre = moments["mean"].toArray() if moments["mean"] is not None else np.zeros(0)
    scale = moments["std"].toArray() if len(centre) else np.ones(0)
    scale = np.where(scale > 0, scale, 1.0)
    searches = [_Search(setting, scale) for setting in settings]
    seconds = np.zeros(len(settings))
    for _ in range(PASSES if len(centre) else 0):
        open_ = [i for i, search in enumerate(searches) if not search.done]
        if not open_:
            break
        start = time.perf_counter()
        asked = [(i, NO_FOLD if settings[i].without is None else settings[i].without,
                  ROUNDING[searches[i].level], searches[i].next) for i in open_]
        sums = (rows.mapInArrow(_summaries(centre, scale, asked), "number int, sums array<double>")
                .groupBy("number").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")))
        for number, total in sums.collect():
            searches[number].learn(total.toArray())
        seconds[open_] += (time.perf_counter() - start) / len(open_)
    scaled = np.array([search.weights for search in searches])
    weights = scaled[:, :-1] / scale
    return Machines(list(settings), weights, scaled[:, -1] - weights @ centre, seconds)


def left_out_accuracy(rows: DataFrame, machines: Machines) -> dict[int, float]:
    """Each classifier's share of right labels in the fold it didn't see; none without rows."""
    without = np.array([NO_FOLD if s.without is None else s.without for s in machines.settings])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch.column("fold").to_numpy()[:, None] == without
                right = (machines.margins(_matrix(batch)) > 0) == (batch.column("y").to_numpy()[:, None] > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(without))), pa.array(own.sum(0)), pa.array((own & right).sum(0))],
                    names=["number", "n", "good"])

    counts = rows.mapInArrow(run, "number long, n long, good long").groupBy("number").agg(
        F.try_divide(F.sum("good"), F.sum("n")).alias("share"))
    return {row["number"]: row["share"] for row in counts.collect() if row["share"] is not None}


def classify(df: DataFrame, features: Sequence[str], machines: Machines,
             feature_map: FeatureMap | None = None, prediction: str = "prediction") -> DataFrame:
    """Add the class (0 or 1) that the first of ``machines`` gives to every row."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for x in batches:
            rows = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
            mapped = rows if feature_map is None or not len(rows) else feature_map(rows)
            yield pa.array((machines.margins(mapped)[:, 0] > 0 if len(rows) else rows[:, 0])
                           .astype(np.int32))

    x = F.array(*(F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features))
    return df.withColumn(prediction, F.arrow_udf(run, "int")(x))
