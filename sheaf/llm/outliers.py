"""Quality rules: fixed limits, then robust multivariate outliers.

Texts are described by a few counts.  For every language and source, the
minimum covariance determinant estimate finds the centre and the covariance of
the most concentrated half of the texts, so junk cannot hide itself by widening
the spread, even if it is a third of them.  Texts too far from the centre, by
Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.llm.staging import stored
from sheaf.llm.words import SPACES, document_word_hashes, window_hashes
from sheaf.tables import read_table

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("word_length", "symbols", "dup_lines", "repeats")
# The least standard deviation of each feature, so that a feature which hardly
# varies in a group doesn't reject texts for a trifle.
FLOORS = (2.0, 0.12, 0.12, 0.12)
# Bytes that are not code points of words: white space and UTF-8 continuation bytes.
NOT_COUNTED = SPACES + bytes(range(0x80, 0xC0))
REPEATED_WINDOW = 5


def repeated_words(words: np.ndarray, length: int = REPEATED_WINDOW) -> int:
    """Words inside windows of ``length`` words that occur twice or more in the text."""
    windows = window_hashes(words, length)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    depth[starts] += 1
    depth[starts + length] -= 1
    return int(np.count_nonzero(np.cumsum(depth)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, words in zip(batch.column("text"), document_word_hashes(batch.column("text"))):
            data = (text.as_py() or "").encode()
            lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
            found.append((len(words), len(data.translate(None, NOT_COUNTED)),
                          len(data) - len(data.translate(None, SYMBOLS)),
                          len(lines) - len(set(lines)), repeated_words(words)))
        counts = np.array(found, dtype=np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(c) for c in np.ascontiguousarray(counts.T))],
            names=["row", *COUNTS])


def _features() -> list[Column]:
    """Counts as features whose spread doesn't depend much on a text's length."""
    words = F.greatest("n_words", F.lit(1)).cast("double")
    steady = F.sqrt(words / (1 + words / 100))
    return [(F.col("word_chars") / words - F.lit(5.0)) * steady, F.sqrt(F.col("n_symbols") / words),
            F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)]


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre and inverse covariance from the sums of one group per row."""
    size = len(FEATURES)
    pairs = list(combinations_with_replacement(range(size), 2))
    for batch in batches:
        centres, inverses = [], []
        for row in batch.to_pylist():
            centre = np.array([row[f"s{i}"] for i in range(size)]) / row["n"]
            spread = np.diag(np.square(FLOORS))
            for i, j in pairs:
                value = row[f"s{i}_{j}"] / row["n"] - centre[i] * centre[j]
                spread[i, j] += value
                spread[j, i] = spread[i, j]
            centres.append(centre.tolist())
            inverses.append(np.linalg.inv(spread).ravel().tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("group"), pa.array(centres, pa.list_(pa.float64())),
             pa.array(inverses, pa.list_(pa.float64()))], names=["group", "centre", "inverse"])


def _distance() -> Column:
    size = len(FEATURES)
    away = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    return sum(away[i] * away[j] * F.col("inverse")[i * size + j]
               for i in range(size) for j in range(size))


def chi_square_limit(size: int, deviations: float) -> float:
    """The chi-square value as unlikely as so many standard deviations (Wilson and Hilferty)."""
    part = 2 / (9 * size)
    return size * (1 - part + deviations * part ** 0.5) ** 3


def _blend(least_group: int):
    """Centre and inverse covariance from the estimates of ever smaller groups around the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(FEATURES)
        for batch in batches:
            centres, inverses = [], []
            for levels in batch.column("levels").to_pylist():
                centre, spread = np.zeros(size), np.zeros((size, size))
                for i, level in enumerate(levels):
                    share = level["n_texts"] / (level["n_texts"] + least_group) if i else 1.0
                    own = np.linalg.inv(np.reshape(level["inverse"], (size, size)))
                    centre += share * (np.array(level["centre"]) - centre)
                    spread += share * (max(level["scale"], 1.0) * own - spread)
                centres.append(centre.tolist())
                inverses.append(np.linalg.inv(spread).ravel().tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("fine"), pa.array(centres, pa.list_(pa.float64())),
                 pa.array(inverses, pa.list_(pa.float64()))], names=["fine", "centre", "inverse"])
    return run


def robust_estimates(points: DataFrame, steps: int = 5, share: float = 0.5) -> DataFrame:
    """Minimum covariance determinant estimates of each ``group``.

    ``points`` has ``group`` and the features.  Starting from the medians, each
    step takes the nearest ``share`` of a group's points and estimates centre
    and covariance from them, which never widens them.  Returns ``group``,
    ``centre``, ``inverse``, ``n_texts`` and ``scale``, by which the covariance
    grows to make the median squared distance that of normal data.
    """
    medians = points.groupBy("group").agg(
        F.array(*(F.percentile_approx(f, 0.5, 1000) for f in FEATURES)).alias("centre"))
    start = np.diag(1 / np.square(FLOORS)).ravel().tolist()
    model = stored(medians.withColumn("inverse", F.array(*map(F.lit, start))), "robust")
    sums = [F.count("*").alias("n"), *(F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)),
            *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"s{i}_{j}")
              for i, j in combinations_with_replacement(range(len(FEATURES)), 2))]
    for _ in range(steps):
        near = points.join(model, "group").select("group", *FEATURES, _distance().alias("far"))
        # Written before the join, so that a group of very many texts isn't sent to one task.
        limits = stored(near.groupBy("group").agg(
            F.percentile_approx("far", share, 1000).alias("limit")), "robust")
        model = stored(near.join(limits, "group").where("far <= limit").groupBy("group").agg(*sums)
                       .mapInArrow(_invert, "group string, centre array<double>, "
                                            "inverse array<double>"), "robust")
    middle = points.join(model, "group").groupBy("group").agg(
        F.count("*").alias("n_texts"),
        (F.percentile_approx(_distance(), 0.5, 1000)
         / chi_square_limit(len(FEATURES), 0)).alias("scale"))
    return model.join(middle, "group")


def apply_quality_rules(docs: DataFrame, least_group: int = 200, deviations: float = 3.0,
                        text_col: str = "text", lang_col: str = "lang",
                        source_col: str = "source") -> DataFrame:
    """Counts, ``base_failed``, ``distance`` and ``kept`` beside the columns of ``docs``.

    The text itself isn't among them.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated
    five-word windows.  The others are kept unless their squared Mahalanobis
    distance is over the chi-square limit.  Few texts say little about what is
    usual, so the estimate for a language and source is blended with that of the
    whole language, and this with that of all texts.  A group's own estimate
    weighs half at ``least_group`` such texts and more the larger it is.

    Null and empty texts have no words and fail.  Null languages and sources are
    values of their own.  The new columns replace columns of these names.
    """
    added = (*COUNTS, "base_failed", "distance", "kept")
    own = [c for c in docs.columns if c.lower() not in added and c != text_col]
    rows = docs.select(F.struct(
        F.struct(*own).alias("own"),
        F.to_json(F.struct(F.col(lang_col).alias("lang"), F.col(source_col).alias("source")))
        .alias("fine"), F.to_json(F.struct(F.col(lang_col).alias("lang"))).alias("coarse"))
        .alias("row"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["row"], *(T.StructField(c, T.LongType()) for c in COUNTS)])
    counted = stored(rows.mapInArrow(_count, schema).withColumn("base_failed", F.expr(
        "n_words < 10 or 100 * n_repeat_words > 20 * n_words")).select(
        "*", *(f.alias(n) for f, n in zip(_features(), FEATURES))), "text-counts")

    levels = F.array(F.lit("all"), F.concat(F.lit("c"), "row.coarse"),
                     F.concat(F.lit("f"), "row.fine"))
    points = counted.where("not base_failed").select(F.explode(levels).alias("group"), *FEATURES)
    estimates = stored(robust_estimates(stored(points, "points")), "estimates")
    around = (counted.select("row.fine", F.posexplode(levels).alias("level", "group")).distinct()
              .join(estimates, "group").groupBy("fine").agg(F.sort_array(F.collect_list(
                  F.struct("level", "n_texts", "centre", "inverse", "scale"))).alias("levels")))
    model = stored(around.mapInArrow(_blend(least_group), "fine string, centre array<double>, "
                                                          "inverse array<double>"), "usual-texts")
    judged = counted.withColumn("fine", F.col("row.fine")).join(model, "fine", "left")
    distance = _distance()
    limit = chi_square_limit(len(FEATURES), deviations)
    return judged.select(
        *(F.col("row.own")[c].alias(c) for c in own), *COUNTS, "base_failed",
        distance.alias("distance"),
        (~F.col("base_failed") & (F.coalesce(distance, F.lit(0.0)) <= limit)).alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    judged = apply_quality_rules(docs.select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "distance")
