"""Text classifier by compression against two dictionaries.

One zstandard dictionary is built from good labelled text and one from bad.  A
text that compresses better with the good one is more likely to be good.  A
logistic curve, fitted on labelled text that no dictionary has seen, turns the
difference of the two compressed sizes for each byte of text into a score.  It
also takes the compressed size itself, because a text that repeats one word
shrinks to nothing with either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.tables import read_table

BLOCK_BYTES = 1024
LEVEL = 3


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None
    if held:
        held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the weights of the logistic curve over the compressed sizes."""

    good: bytes
    bad: bytes
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def sizes(self, texts: list[bytes]) -> np.ndarray:
        """For each byte: what the good dictionary saves against the bad one, and its own size.

        Texts are compressed in blocks, so that a long text is judged by the
        dictionaries all the way and not by its own earlier parts.
        """
        good, bad, found = _compressor(self.good), _compressor(self.bad), []
        for text in texts:
            blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
            own = sum(len(good.compress(b)) for b in blocks)
            less = sum(len(bad.compress(b)) for b in blocks) - own
            found.append((less / len(text), min(own / len(text), 1.0)) if text else (0.0, 1.0))
        return np.array(found).reshape(-1, 2)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        *slopes, intercept = self.curve
        return 1 / (1 + np.exp(-np.clip(self.sizes(texts) @ slopes + intercept, -30, 30)))


def fit_curve(inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray,
              ridge: float = 1e-5) -> tuple[float, ...]:
    """Slopes and intercept of a weighted logistic regression, by Newton's method."""
    scale = np.append(np.maximum(np.abs(inputs).mean(axis=0), 1e-9), 1.0)
    inputs = np.column_stack([inputs, np.ones(len(inputs))]) / scale
    weights, found = weights / weights.sum(), np.zeros(inputs.shape[1])
    for _ in range(100):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (weights * (guess - labels)) + ridge * found
        curve = (inputs * (weights * guess * (1 - guess))[:, None]).T @ inputs
        found -= np.clip(np.linalg.solve(curve + ridge * np.eye(len(found)), slope), -2, 2)
    return tuple((found / scale).tolist())


def fit_model(samples: list[tuple[bytes, int]], shares: dict[int, float],
              dictionary_bytes: int = 1 << 18) -> CompressionModel:
    """Dictionaries from three quarters of the samples, the curve from the rest.

    ``shares`` says how common each label is outside the samples.
    """
    held = [i % 4 == 3 for i in range(len(samples))]
    parts = [[text for (text, label), out in zip(samples, held) if label == kind and not out]
             for kind in (1, 0)]
    model = CompressionModel(*(_dictionary(part, dictionary_bytes) for part in parts))
    rest = [sample for sample, out in zip(samples, held) if out]
    labels = np.array([label for _, label in rest])
    if len(set(labels.tolist())) < 2:
        share = min(max(shares.get(1, 0.5), 0.01), 0.99)
        return replace(model, curve=(0.0, 0.0, float(np.log(share / (1 - share)))))
    common = np.array([shares[1] / labels.mean() if x else shares[0] / (1 - labels.mean())
                       for x in labels])
    return replace(model, curve=fit_curve(model.sizes([text for text, _ in rest]), labels, common))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000) -> CompressionModel:
    """Fit on a bounded sample of labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1).  At most ``rows_per_label`` documents of each label
    are used, chosen by a hash of their id, with their whole texts.  Nulls and ids with
    both labels are left out.
    """
    clean = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
             .where("quality = other").select("doc_id", "quality"))
    counts = {r["quality"]: r["count"] for r in clean.groupBy("quality").count().collect()}
    shares = {k: n / sum(counts.values()) for k, n in counts.items()}
    order = F.xxhash64(F.lit("quality"), "doc_id")
    chosen = [clean.where(F.col("quality") == kind).orderBy(order, "doc_id").limit(rows_per_label)
              for kind in (0, 1)]
    samples = (docs.where("text is not null")
               .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
               .select("doc_id", "quality", "text").collect())
    samples.sort(key=lambda r: (r.doc_id * 0x9E3779B1 % 2 ** 32, r.doc_id, r.text))
    return fit_model([(r.text.encode(), r.quality) for r in samples], shares)


def _score(model: CompressionModel):
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(model.scores([(t.as_py() or "").encode() for t in batch]))
    return run


def score_quality(model: CompressionModel, text: Column) -> Column:
    """How likely each whole text is good, from 0 to 1; null counts as empty."""
    return F.arrow_udf(_score(model), "double")(text)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The columns of ``docs`` with ``held_out``, ``score`` and ``predicted``.

    Documents whose crc32 of the id is divisible by 5 are held out of training.
    ``predicted`` is 1 from ``threshold`` on.  The new columns replace columns
    of these names.  Null and empty texts get the score of a text that neither
    dictionary explains better.
    """
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string")) % 5 == 0, F.lit(False))
    model = train_quality_model(docs.select("doc_id", "text").where(~held_out("doc_id")),
                                labels.where(~held_out("doc_id")))
    own = [c for c in docs.columns if c.lower() not in ("held_out", "score", "predicted")]
    return (docs.select(*own, held_out("doc_id").alias("held_out"),
                        score_quality(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_scores(docs, read_table(spark, data_dir, "labels"))
