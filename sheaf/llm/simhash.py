"""Near-duplicate groups by SimHash fingerprints.

Equal fingerprints are one row from the start.  Two fingerprints with at most
two different bits differ in at most two of their eight bytes, so they agree in
the other six: fingerprints meet in one bucket for each choice of two bytes
left out.  A bucket holds at most 65,536 different fingerprints, however many
documents there are.

Inside a bucket, a table of Hamming distances to fixed reference fingerprints
discards pairs: by the triangle inequality, close fingerprints are about
equally far from every reference.  The pairs left are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.staging import stored
from sheaf.operators.graph import connected_components
from sheaf.tables import read_table

REFERENCES = np.random.Generator(np.random.PCG64(11)).integers(
    0, 2 ** 64 - 1, size=24, dtype=np.uint64, endpoint=True)
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 17
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The majority of each bit over the hashes of all word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    shingle = min(shingle, len(words))
    starts, ends = starts[:len(words) - shingle + 1], ends[shingle - 1:]
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[s:e], HASH_SEED)
                           for s, e in zip(starts[part].tolist(), ends[part].tolist())],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0,
                                                                               dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")],
                              dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(prints.view(np.int64))], names=["id", "print"])
    return run


def close_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within ``distance`` bits, one for each but the first."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    until = np.searchsorted(table[:, 0], table[:, 0] + distance, side="right")
    widths = until - np.arange(len(prints)) - 1
    group = np.arange(len(prints))
    at, left, right = 0, [], []
    totals = np.cumsum(widths)
    while at < len(prints):
        stop = max(at + 1, int(np.searchsorted(totals, totals[at] - widths[at] + PAIRS_AT_ONCE)))
        width = widths[at:stop]
        a = np.repeat(np.arange(at, min(stop, len(prints))), width)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(width) - width, width)
        for column in range(1, table.shape[1]):
            near = np.abs(table[a, column] - table[b, column]) <= distance
            a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        left.append(a[near])
        right.append(b[near])
        at = stop
    a, b = np.concatenate(left), np.concatenate(right)
    while len(a):
        before = group.copy()
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, a, low)
        np.minimum.at(group, b, low)
        if np.array_equal(group, before):
            break
    linked = np.flatnonzero(group != np.arange(len(group)))
    return list(zip(prints[linked].view(np.int64).tolist(),
                    prints[group[linked]].view(np.int64).tolist()))


def _links(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for bucket in batch.column("prints"):
                links += close_links(bucket.values.to_numpy().view(np.uint64), distance)
            a, b = zip(*set(links)) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                             names=["a", "b"])
    return run


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint and the group of every document.

    Documents link when their fingerprints differ in at most ``distance`` (0 to
    2) bits; a group is everything reachable over links.  Returns one row per
    input row: the id, ``fingerprint`` (long) and ``component_id``, the smallest
    id of its group.

    A text of fewer words than a shingle is one shingle; null and empty texts
    have fingerprint zero and link like any other.  Null ids are never the
    smallest of a group that has others.  Other columns are not read.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2 bits")
    prints = stored(docs.select(F.col(id_col).cast("long").alias("id"),
                                F.col(text_col).alias("text"))
                    .mapInArrow(_fingerprints(shingle), "id long, print long"), "fingerprints")
    different = prints.groupBy("print").agg(F.min("id").alias("low"))

    masks = [~(0xFF << 8 * i | 0xFF << 8 * j) & (2 ** 64 - 1) for i, j in combinations(range(8), 2)]
    masks = F.array(*(F.lit(m - 2 ** 64 if m >= 2 ** 63 else m) for m in masks))
    buckets = (different.select("print", F.posexplode(masks).alias("choice", "mask"))
               .groupBy("choice", F.col("print").bitwiseAND(F.col("mask")).alias("rest"))
               .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
               .select("prints"))
    roots = connected_components(buckets.mapInArrow(_links(distance), "a long, b long"))

    members = roots.join(different, roots["node"] == different["print"])
    groups = members.groupBy("root").agg(F.min("low").alias("group_low"))
    linked = roots.join(groups, "root").select(F.col("node").alias("print"), "group_low")
    # Written before the join, so that Spark can split a fingerprint that very many texts share.
    classes = stored(different.join(linked, "print", "left").select(
        "print", F.coalesce("group_low", "low").alias("component_id")), "print-classes")
    return prints.join(classes, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")
