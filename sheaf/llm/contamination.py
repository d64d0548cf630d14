"""Search of a corpus for passages of benchmark items, as a prefix-filtered set join.

An item is cut into windows of consecutive words.  A document holds a window
only if it holds each of the window's shingles, so one of them is enough to find
candidates: the one that is rarest in the corpus.  Documents are read twice, to
count the benchmark's shingles in them and to look up the chosen ones.  A hit
shingle tells where its window must start and end; the candidate is dropped if
that lies outside the document, and else verified over the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.membership import hash_filter, passes
from sheaf.llm.staging import stored
from sheaf.llm.words import document_word_hashes, text_buffers, window_hashes
from sheaf.tables import read_table

#: Letters (A-Z lower-cased), digits and all bytes beyond ASCII stay; the rest separates words.
_FOLDED = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)]
                   + list(range(128, 256)), dtype=np.uint8)
HITS = "array<struct<length:int,at:int,shingle:long,around:array<long>>>"


def _word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_buffers(column)
    folded = pa.Array.from_buffers(pa.large_string(), len(column),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(_FOLDED[data])])
    return document_word_hashes(folded)


def _signed(parts: list[np.ndarray]) -> pa.Array:
    return pa.array((np.concatenate(parts) if parts else np.zeros(0, np.uint64)).view(np.int64))


def _item_windows(window: int, shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, found, shingles, sizes = [], [], [], [], []
            for row, words in enumerate(_word_hashes(batch.column("text"))):
                length = min(window, len(words))
                if not length:
                    continue
                inner = window_hashes(words, min(shingle, length))
                found.append(window_hashes(words, length))
                size = len(inner) - len(found[-1]) + 1
                shingles.append(np.lib.stride_tricks.sliding_window_view(inner, size).ravel())
                rows.append(np.full(len(found[-1]), row))
                lengths.append(np.full(len(found[-1]), length))
                sizes.append(np.full(len(found[-1]), size))
            if rows:
                ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array(np.concatenate(rows))),
                     pa.array(np.concatenate(lengths).astype(np.int32)), _signed(found),
                     pa.ListArray.from_arrays(pa.array(ends), _signed(shingles))],
                    names=["item", "length", "window", "shingles"])
    return run


def _count_shingles(sizes: list[int], wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for words in _word_hashes(batch.column("text")):
                for size in sizes:
                    shingles = window_hashes(words, size)
                    held.append(shingles[passes(wanted.value, shingles)])
            if held:
                different, counts = np.unique(np.concatenate(held), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [_signed([different]), pa.array(counts.astype(np.int64))], names=["key", "n"])
    return run


def _find_shingles(lengths: list[int], shingle: int, wanted):
    """Each text's number of words and its hit shingles, with all windows around each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, hits, sizes, places, keys, around, widths = [], [], [], [], [], [], []
            for words in _word_hashes(batch.column("text")):
                totals.append(len(words))
                hits.append(0)
                for length in lengths:
                    windows = window_hashes(words, length)
                    if not len(windows):
                        continue
                    size = min(shingle, length)
                    shingles = window_hashes(words, size)
                    at = np.flatnonzero(passes(wanted.value, shingles))
                    starts = at[:, None] - np.arange(length - size + 1)
                    inside = (starts >= 0) & (starts < len(windows))
                    around.append(np.where(inside, windows[starts.clip(0, len(windows) - 1)],
                                           np.uint64(0)).ravel())
                    widths.append(np.full(len(at), length - size + 1))
                    sizes.append(np.full(len(at), length))
                    places.append(at)
                    keys.append(shingles[at])
                    hits[-1] += len(at)
            flat = [np.concatenate(part) if part else np.zeros(0, np.int64)
                    for part in (sizes, places, widths)]
            ends = np.concatenate([[0], np.cumsum(flat[2])]).astype(np.int32)
            found = pa.StructArray.from_arrays(
                [pa.array(flat[0].astype(np.int32)), pa.array(flat[1].astype(np.int32)), _signed(keys),
                 pa.ListArray.from_arrays(pa.array(ends), _signed(around))],
                names=["length", "at", "shingle", "around"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(np.array(totals, dtype=np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *hits]).astype(np.int32)), found)],
                names=["id", "row", "n_words", "hits"])
    return run


def contaminated_words(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """How much of every document comes from benchmark items, and from which.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as
    lower case.  An item's windows are its runs of ``window`` words; a shorter
    item is one window.  A document word is hit if an occurrence of any window
    covers it.  Returns one row per input row: the id, ``n_words``, ``n_hit``
    and ``items``, the sorted ids, as text, of the items with a window in it.

    Null and empty texts have no words, items without words no windows, and
    null item ids are not listed.  Repeated documents are judged alike;
    repeated items count once.  Other columns are not read.  Windows are
    compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    windows = stored(items.select(F.col(item_col).cast("string").alias("item"),
                                  F.col(item_text_col).alias("text"))
                     .mapInArrow(_item_windows(window, shingle),
                                 "item string, length int, window long, shingles array<long>"),
                     "item-windows")
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())
    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                        F.col(text_col).alias("text"))

    wanted = spark.sparkContext.broadcast(
        hash_filter(windows.select(F.explode("shingles").alias("key"))))
    sizes = sorted({min(shingle, length) for length in lengths})
    frequency = (texts.select("text").mapInArrow(_count_shingles(sizes, wanted), "key long, n long")
                 .groupBy("key").agg(F.sum("n").alias("n")))
    # A window with a shingle that no document holds cannot occur.
    rarest = stored(
        windows.select("length", "window", F.posexplode("shingles").alias("offset", "key")).distinct()
        .join(frequency, "key", "left").groupBy("length", "window")
        .agg(F.min(F.struct("n", "key", "offset")).alias("rarest"),
             F.bool_and(F.col("n").isNotNull()).alias("possible"))
        .where("possible").select("length", "window", F.col("rarest.key").alias("shingle"),
                                  F.col("rarest.offset").alias("offset")), "rarest-shingles")

    chosen = spark.sparkContext.broadcast(hash_filter(rarest.select(F.col("shingle").alias("key"))))
    searched = stored(texts.mapInArrow(
        _find_shingles(lengths, shingle, chosen),
        f"id {docs.schema[id_col].dataType.simpleString()}, row long, n_words long, hits {HITS}"),
        "searched-texts")
    start = F.col("at") - F.col("offset")
    occurrences = stored(
        searched.select("row", "n_words", F.inline("hits")).join(rarest, ["length", "shingle"])
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words"))
               & (F.get("around", "offset") == F.col("window")))
        .select("row", start.alias("start"), (start + F.col("length")).alias("end"), "length", "window"),
        "occurrences")

    # Ends are sorted with the starts, so each span adds what lies beyond the ones before.
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, span: F.struct(
            (seen["words"] + F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0)))
            .alias("words"), F.greatest(span["end"], seen["end"]).alias("end")),
        lambda seen: seen["words"].cast("long"))
    hit = occurrences.groupBy("row").agg(covered.alias("n_hit"))
    sources = (occurrences.select("row", "length", "window").distinct()
               .join(windows.select("length", "window", "item").distinct(), ["length", "window"])
               .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (searched.select("row", "id", "n_words").join(hit, "row", "left").join(sources, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document of the corpus."""
    found = contaminated_words(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
