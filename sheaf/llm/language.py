"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and gives every position a
probability for each language.  A document's languages are pooled over all
positions of all its words.  A word always gets the same labels, so each
different word is read once and counted as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.tables import read_table

WORD_BYTES = 24  # longer words are read in pieces of this length
REMEMBERED_WORDS = 600_000
DOCS_AT_ONCE = 256


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def pad_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of byte values, with a leading space, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    codes = np.zeros((len(words), int(lengths.max(initial=1))), dtype=np.uint8)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.frombuffer(
        b"".join(b" " + w for w in words), np.uint8)
    return codes, lengths


def _reverse(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every row's first ``length`` columns in reverse order."""
    places = lengths[:, None] - 1 - np.arange(codes.shape[1])
    return np.take_along_axis(codes, np.maximum(places, 0).reshape(
        places.shape + (1,) * (codes.ndim - 2)), axis=1)


@dataclass
class Direction:
    """A gated recurrent layer; gates are ordered reset, update, candidate."""

    inputs: np.ndarray   # 256 x 3h
    states: np.ndarray   # h x 3h
    biases: np.ndarray   # h, inside the reset gate

    def run(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        size = len(self.states)
        state, memory = np.zeros((len(codes), size), np.float32), []
        out = np.empty((*codes.shape, size), np.float32)
        for t in range(codes.shape[1]):
            given, kept = self.inputs[codes[:, t]], state @ self.states
            gates = _sigmoid(given[:, :2 * size] + kept[:, :2 * size])
            reset, update = gates[:, :size], gates[:, size:]
            inner = kept[:, 2 * size:] + self.biases
            candidate = np.tanh(given[:, 2 * size:] + reset * inner)
            memory.append((state, reset, update, inner, candidate))
            state = out[:, t] = candidate + update * (state - candidate)
        return out, memory

    def gradients(self, codes: np.ndarray, memory: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time, from the gradient of every output."""
        size = len(self.states)
        inputs, states, biases = (np.zeros_like(x) for x in (self.inputs, self.states, self.biases))
        after = np.zeros((len(codes), size), np.float32)
        for t in range(codes.shape[1] - 1, -1, -1):
            state, reset, update, inner, candidate = memory[t]
            after = after + wanted[:, t]
            to_candidate = after * (1 - update) * (1 - candidate ** 2)
            to_update = after * (state - candidate) * update * (1 - update)
            to_reset = to_candidate * inner * reset * (1 - reset)
            to_inner = to_candidate * reset
            kept = np.concatenate([to_reset, to_update, to_inner], axis=1)
            np.add.at(inputs, codes[:, t], np.concatenate([to_reset, to_update, to_candidate], 1))
            states += state.T @ kept
            biases += to_inner.sum(axis=0)
            after = after * update + kept @ self.states.T
        return [inputs, states, biases]


@dataclass
class LanguageModel:
    """Two directions and the output layer over both."""

    languages: list[str]
    forward: Direction
    backward: Direction
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def new(cls, languages: list[str], size: int, random: np.random.Generator) -> LanguageModel:
        draw = lambda *shape: (random.standard_normal(shape) * shape[-2] ** -0.5).astype(np.float32)
        layers = [Direction(draw(256, 3 * size) * 4, draw(size, 3 * size), np.zeros(size, np.float32))
                  for _ in range(2)]
        return cls(languages, *layers, draw(2 * size, len(languages)),
                   np.zeros(len(languages), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [x for d in (self.forward, self.backward) for x in (d.inputs, d.states, d.biases)
                ] + [self.weights, self.offsets]

    def label(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log-probabilities of the languages at every position."""
        turned = _reverse(codes, lengths)
        ahead, first = self.forward.run(codes)
        back, second = self.backward.run(turned)
        states = np.concatenate([ahead, _reverse(back, lengths)], axis=2)
        scores = states @ self.weights + self.offsets
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True)), (
            turned, first, second, states)

    def gradients(self, codes: np.ndarray, lengths: np.ndarray, truth: np.ndarray):
        """Gradients of the mean cross-entropy over all positions."""
        labels, (turned, first, second, states) = self.label(codes, lengths)
        wanted = np.exp(labels)
        wanted[np.arange(len(codes)), :, truth] -= 1
        inside = (np.arange(codes.shape[1]) < lengths[:, None])[:, :, None]
        wanted = (wanted * inside / lengths.sum()).astype(np.float32)
        to_states, size = wanted @ self.weights.T, states.shape[2] // 2
        to_back = _reverse(to_states[:, :, size:], lengths) * inside
        return [*self.forward.gradients(codes, first, to_states[:, :, :size]),
                *self.backward.gradients(turned, second, to_back),
                np.tensordot(states, wanted, ([0, 1], [0, 1])), wanted.sum(axis=(0, 1))]

    def word_labels(self, words: list[bytes]) -> np.ndarray:
        """For each word, its log-probabilities added up over positions; ends in their number."""
        found = np.empty((len(words), len(self.languages) + 1), np.float32)
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        for part in np.array_split(order, max(1, len(words) // 4096)):
            codes, lengths = pad_words([words[i] for i in part])
            labels, _ = self.label(codes, lengths)
            labels[np.arange(codes.shape[1]) >= lengths[:, None]] = 0
            found[part, :-1], found[part, -1] = labels.sum(axis=1), lengths
        return found


def text_words(text: str) -> list[bytes]:
    """Lower-case words as bytes, long ones in pieces."""
    words = text.lower().encode().split()
    if all(len(w) <= WORD_BYTES for w in words):
        return words
    return [w[i:i + WORD_BYTES] for w in words for i in range(0, len(w), WORD_BYTES)]


def train_network(samples: list[tuple[str, str]], size: int = 24, steps: int = 700,
                  batch: int = 384, seed: int = 1) -> LanguageModel:
    """Train on (text, language) pairs with Adam, as many words of each language."""
    random = np.random.Generator(np.random.PCG64(seed))
    languages = sorted({language for _, language in samples})
    words = [[w for text, own in samples if own == language for w in text_words(text)] or [b""]
             for language in languages]
    model = LanguageModel.new(languages, size, random)
    parameters = model.parameters()
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        truth = random.integers(0, len(languages), batch)
        codes, lengths = pad_words([words[t][random.integers(len(words[t]))] for t in truth])
        rate = 0.01 * (1 - step / (steps + 1)) ** 0.5
        for p, g, m, s in zip(parameters, model.gradients(codes, lengths, truth), means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def train_language_model(docs: DataFrame, rows_per_language: int = 500,
                         **options) -> LanguageModel | None:
    """Train on a bounded sample of ``text`` with a known ``lang``.

    About ``rows_per_language`` different texts of each language are used, chosen
    by a hash of the text; all if there are fewer.  None
    without any such document.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("n")).collect()}
    if not counts:
        return None
    place = F.pmod(F.xxhash64(F.lit("language"), "text"), F.lit(1_000_000))
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (
        lang, -(-1_000_000 * rows_per_language // n)))), F.col("lang"))
    rows = known.where(place < share).distinct().collect()
    return train_network(sorted((r.text, r.lang) for r in rows), **options)


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[bytes, int] = {}
        labels = np.zeros((0, len(model.languages) + 1), np.float32)
        for batch in batches:
            names, scores = [], []
            for start in range(0, len(batch), DOCS_AT_ONCE):
                texts = [t or "" for t in batch.column("text")[start:start + DOCS_AT_ONCE].to_pylist()]
                if len(places) > REMEMBERED_WORDS:
                    places, labels = {}, labels[:0]
                known = len(places)
                rows = [np.array([places.setdefault(w, len(places)) for w in text_words(t)], np.int64)
                        for t in texts]
                if len(places) > known:
                    fresh = model.word_labels(list(places)[known:])
                    labels = np.concatenate([labels, fresh])
                for text, own in zip(texts, rows):
                    if not any(map(str.isalpha, text)):
                        names.append("und")
                        scores.append(0.0)
                        continue
                    total = labels[own].sum(axis=0, dtype=np.float64)
                    # Positions of a word depend on each other, so words count as one each.
                    pooled = total[:-1] / total[-1] * len(own)
                    pooled = np.exp(pooled - pooled.max())
                    names.append(model.languages[int(pooled.argmax())])
                    scores.append(float(pooled.max() / pooled.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["row", "lang_pred", "score"])
    return run


def predict_languages(docs: DataFrame, model: LanguageModel | None,
                      text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) beside the columns of ``docs`` without the text.

    They replace columns of these names.  Texts that are null or have no letter
    are ``und`` with score 0, and so is everything without a model.
    """
    own = [c for c in docs.columns if c.lower() not in ("lang_pred", "score") and c != text_col]
    if model is None:
        return docs.select(*own, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(F.struct(*own).alias("row"), F.col(text_col).alias("text"))
    schema = rows.select("row", F.lit("").cast("string").alias("lang_pred"),
                         F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(_predict(model), schema).select(
        *(F.col("row")[c].alias(c) for c in own), "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
