"""Removal of word sequences that an earlier document already holds.

Windows are compared level by level, from a short length on.  At each length only
the smallest window hash inside each full window is compared: equal full windows
share it, so nothing is missed and a few per cent of all windows cross the
network.  Only windows repeated at that length are extended to twice the length
and compared again, until the full length is reached or no candidate survives.

Neighbouring full windows that share their smallest half window form a run.
Runs with equal words are judged once, for the smallest document that holds
them; in every other document all their windows are repeats.  A passage that
very many documents share therefore costs one row per document, not one
comparison per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.staging import stored
from sheaf.llm.words import document_word_hashes, mix, sliding_min, window_hashes
from sheaf.tables import read_table

LAST_ID = 2 ** 63 - 1
#: Shorter sequences repeat in unrelated texts too often to rule anything out.
SHORTEST = 12


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def level_lengths(length: int) -> list[int]:
    """Window lengths below ``length``, each half of the next one (rounded up)."""
    lengths = [(length + 1) // 2]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _smallest(words: np.ndarray, short: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``short`` windows, and the smallest one inside every full window."""
    hashes = window_hashes(words, short)
    return hashes, sliding_min(hashes, length - short + 1)


def _short_windows(length: int, shorts: list[int]):
    """For every full window, its smallest hash at each level; equal rows of a text once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            keys, counts = [], np.zeros(len(ids), dtype=np.int64)
            for row, words in enumerate(document_word_hashes(batch.column("text"))):
                if len(words) >= length:
                    lows = np.stack([_smallest(words, short, length)[1] for short in shorts])
                    lows = lows[:, np.append(True, (lows[:, 1:] != lows[:, :-1]).any(axis=0))]
                    joint = lows[0]
                    for level in lows[1:]:
                        joint = mix(joint * np.uint64(3) + level)
                    keys.append(lows[:, np.unique(joint, return_index=True)[1]])
                    counts[row] = keys[-1].shape[1]
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [*map(_signed, np.concatenate(keys, axis=1)), pa.array(np.repeat(ids, counts))],
                    names=[*(f"key_{short}" for short in shorts), "id"])
    return run


def _runs(length: int):
    """Runs of full windows whose smallest half window is among the document's ``keys``."""
    half = (length + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            text_keys = batch.column("text_key").to_numpy()
            wanted = batch.column("keys")
            rows, starts, counts, blocks, windows = [], [], [], [], []
            for row, words in enumerate(document_word_hashes(batch.column("text"))):
                if len(words) < length:
                    continue
                halves, lows = _smallest(words, half, length)
                keys = wanted[row].values.to_numpy().view(np.uint64)
                first = np.flatnonzero(np.concatenate([[True], lows[1:] != lows[:-1]]))
                size = np.diff(np.append(first, len(lows)))
                keep = np.isin(lows[first], keys)
                first, size = first[keep], size[keep]
                if not len(first):
                    continue
                full = mix(halves[:len(lows)] * np.uint64(3) + halves[length - half:])
                inside = np.repeat(first - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
                held = full[inside + np.arange(len(inside))]
                order = np.arange(len(held)) - np.repeat(np.cumsum(size) - size, size)
                spread = mix(held + order.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                rows.append(np.full(len(first), row))
                starts.append(first)
                counts.append(size)
                blocks.append(np.add.reduceat(spread, np.cumsum(size) - size))
                windows.append(held)
            if rows:
                rows, counts = np.concatenate(rows), np.concatenate(counts)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array(text_keys[rows]),
                     pa.array(np.concatenate(starts).astype(np.int32)),
                     pa.array(counts.astype(np.int32)), _signed(np.concatenate(blocks)),
                     pa.ListArray.from_arrays(pa.array(ends), _signed(np.concatenate(windows)))],
                    names=["id", "text_key", "start", "count", "block", "windows"])
    return run


def repeated_windows(docs: DataFrame, length: int = 50) -> DataFrame:
    """Windows of ``length`` words that also start in a document with a smaller id.

    ``docs`` has ``id`` (never null) and ``text``.  Returns one row per group
    of neighbouring windows: ``id``, ``text_key`` (hash of the text, which
    tells rows with one id apart), ``start`` (word) and ``count`` (windows).
    """
    shorts = level_lengths(length)
    levels = [f"key_{short}" for short in shorts]
    alive = stored(docs.mapInArrow(_short_windows(length, shorts), ", ".join(f"{c} long" for c in [*levels, "id"])),
                   "short-windows")
    for level in levels:
        # Summaries are written before they are joined, so that Spark can split a very common key.
        repeated = stored(
            alive.groupBy(level).agg(F.min("id").alias("low"), F.max("id").alias("high"))
            .where("low < high").select(level), "repeated-windows")
        alive = stored(alive.join(repeated, level).select(*levels, "id"), "surviving-windows")
        if alive.isEmpty():
            break
    candidates = alive.groupBy("id").agg(F.collect_set(levels[-1]).alias("keys"))
    runs = stored(
        docs.withColumn("text_key", F.xxhash64("text")).join(candidates, "id")
        .select("id", "text_key", "text", "keys")
        .mapInArrow(_runs(length), "id long, text_key long, start int, count int, block long, "
                                   "windows array<long>"), "window-runs")

    holders = stored(runs.groupBy("block").agg(F.min("id").alias("holder"),
                                               F.first("windows").alias("windows")), "runs")
    parts = holders.select("block", "holder", F.posexplode("windows").alias("place", "window"))
    firsts = stored(parts.groupBy("window").agg(F.min("holder").alias("first"),
                                                F.max("holder").alias("last"))
                    .where("first < last").select("window", "first"), "shared-windows")
    partly = (parts.join(firsts, "window").where("first < holder")
              .groupBy("block").agg(F.collect_set("place").alias("places")))
    verdicts = stored(holders.select("block", "holder").join(partly, "block", "left"), "verdicts")
    placed = runs.drop("windows").join(verdicts, "block")
    whole = placed.where("id > holder").select("id", "text_key", "start", "count")
    single = (placed.where("id = holder and places is not null")
              .select("id", "text_key", "start", F.explode("places").alias("place"))
              .select("id", "text_key", (F.col("start") + F.col("place")).alias("start"),
                      F.lit(1).alias("count")))
    return whole.unionByName(single)


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            spans = batch.column("spans")
            for row, text in enumerate(batch.column("text")):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                drop = 0
                if spans[row].is_valid and len(spans[row]):
                    starts = spans[row].values.field("start").to_numpy()
                    ends = starts + spans[row].values.field("count").to_numpy() + length - 1
                    depth = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, ends, -1)
                    keep = np.cumsum(depth)[:-1] == 0
                    drop = len(words) - int(keep.sum())
                    words = [words[i] for i in np.flatnonzero(keep)]
                removed.append(drop)
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64())], names=["id", "text", "n_words", "n_removed"])
    return run


def remove_repeated_windows(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Drop every word covered by a window that an earlier document also holds.

    A window is ``length`` consecutive words; the document with the smallest id
    keeps it.  Windows are judged on the input, not on what is left.  Returns
    one row per input row: the id, ``text`` (kept words joined by one space),
    ``n_words`` and ``n_removed``.

    Null and empty texts have no words; shorter texts than a window stay whole.
    A null id ranks after all others.  Rows with one id are never repeats of
    each other.  Other columns are not read.  Windows are compared by 64-bit
    hashes of their two halves.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
                       F.col(text_col).alias("text"))
    spans = (repeated_windows(rows, length).groupBy("id")
             .agg(F.collect_list(F.struct("text_key", "start", "count")).alias("spans")))
    own = F.filter("spans", lambda s: s["text_key"] == F.xxhash64("text"))
    cut = (rows.join(spans, "id", "left").select("id", "text", own.alias("spans"))
           .mapInArrow(_cut(length), "id long, text string, n_words long, n_removed long"))
    return cut.select(F.when(F.col("id") != LAST_ID, F.col("id")).alias(id_col), "text",
                      "n_words", "n_removed")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once word sequences of earlier documents are cut."""
    kept = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
