"""Reversible removal of lines that an earlier document already holds.

The index has two parts.  Cuckoo filters, one per shard of the line keys, hold
two bytes for each different line seen so far.  An exact table holds one
reference for each document and line.  A line that its filter has not met is
new and needs no lookup; only lines that a filter may know are counted exactly.
Deleting documents takes their references away, and takes a line out of its
filter with its last reference, so earlier decisions are undone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.llm.staging import stored
from sheaf.llm.words import SPACES, mix
from sheaf.tables import read_table

LAST_ID = 2 ** 63 - 1
SLOTS = 4


class CuckooFilter:
    """Approximate set of 64-bit keys with deletion: no false negatives, rare false positives.

    It grows by adding tables, each four times the size of the one before.
    """

    def __init__(self, tables: list[np.ndarray] | None = None):
        self.tables = tables or []
        self.used = [int(np.count_nonzero(t)) for t in self.tables]

    @staticmethod
    def _places(table: np.ndarray, keys: np.ndarray):
        mask = np.uint64(len(table) - 1)
        marks = ((keys >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = keys & mask
        return marks, first, first ^ (mix(marks.astype(np.uint64)) & mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), dtype=bool)
        for table in self.tables:
            marks, first, second = self._places(table, keys)
            found |= (table[first] == marks[:, None]).any(1) | (table[second] == marks[:, None]).any(1)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add different keys that the filter doesn't hold."""
        while len(keys):
            if not self.tables or self.used[-1] > 0.8 * self.tables[-1].size:
                size = 4 * len(self.tables[-1]) if self.tables else 256
                self.tables.append(np.zeros((size, SLOTS), dtype=np.uint16))
                self.used.append(0)
            room = max(1, int(0.85 * self.tables[-1].size) - self.used[-1])
            self._place(self.tables[-1], keys[:room])
            keys = keys[room:]

    def _place(self, table: np.ndarray, keys: np.ndarray) -> None:
        marks, at, _ = self._places(table, keys)
        self.used[-1] += len(keys)
        mask, turn = np.uint64(len(table) - 1), 0
        while len(marks):
            # One key for each bucket and turn; a full bucket gives up a mark, which moves on.
            rows, chosen = np.unique(at, return_index=True)
            free = table[rows] == 0
            full = ~free.any(1)
            slots = np.where(full, (turn + rows.astype(np.int64)) % SLOTS, free.argmax(1))
            moved = table[rows[full], slots[full]]
            table[rows, slots] = marks[chosen]
            waiting = np.ones(len(marks), dtype=bool)
            waiting[chosen] = False
            marks = np.concatenate([marks[waiting], moved])
            at = np.concatenate([at[waiting],
                                 rows[full] ^ (mix(moved.astype(np.uint64)) & mask)])
            turn += 1

    def remove(self, keys: np.ndarray) -> None:
        """Remove different keys that were added before."""
        for key in keys:
            for table in self.tables:
                marks, first, second = self._places(table, np.array([key], dtype=np.uint64))
                hit = next(((row, slot) for row in (int(first[0]), int(second[0]))
                            for slot in np.flatnonzero(table[row] == marks[0])), None)
                if hit:
                    table[hit] = 0
                    break

    def dump(self) -> bytes:
        return b"".join(t.tobytes() for t in self.tables)

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        tables, at, rows = [], 0, 256
        while at < len(data):
            part = np.frombuffer(data, np.uint16, rows * SLOTS, at).reshape(rows, SLOTS)
            tables.append(part.copy())
            at, rows = at + part.nbytes, 4 * rows
        return cls(tables)


def line_keys(lines: list[bytes], min_chars: int) -> list[int | None]:
    """Hash of each line, trimmed and with A-Z in lower case; None for shorter lines."""
    keys: list[int | None] = []
    for line in lines:
        key = line.strip(SPACES)
        long_enough = len(key) >= 4 * min_chars or (
            len(key) >= min_chars and len(key.decode()) >= min_chars)
        keys.append(xxhash.xxh3_64_intdigest(key) if long_enough else None)
    return keys


def _references(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                own = set(line_keys((text.as_py() or "").encode().lower().split(b"\n"), min_chars))
                own.discard(None)
                keys.extend(own)
                ids.extend([doc] * len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64))],
                names=["id", "key"])
    return run


def _local_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key of a batch, so that a line everyone has stays small."""
    for batch in batches:
        keys, times = np.unique(batch.column("key").to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times > 1)],
                                         names=["key", "again"])


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add keys to their shard's filter; pass on those it may have met, then the filters."""
    filters: dict[int, CuckooFilter] = {}
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        states = batch.column("filter")
        held = states.is_valid().to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(held):
            filters[int(shards[row])] = CuckooFilter.load(states[int(row)].as_py())
        keys = batch.column("key").fill_null(0).to_numpy().view(np.uint64)[~held]
        again = batch.column("again").fill_null(False).to_numpy(zero_copy_only=False)[~held]
        shards = shards[~held]
        order = np.lexsort((keys, shards))
        known = []
        for group in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
            if not len(group):
                continue
            own, first, times = np.unique(keys[group], return_index=True, return_counts=True)
            seen = filters.setdefault(int(shards[group[0]]), CuckooFilter())
            met = seen.contains(own)
            seen.add(own[~met])
            known += [own[met | (times > 1) | again[group][first]]]
        found = np.concatenate(known) if known else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(found), pa.int32()), pa.array(found.view(np.int64)),
             pa.nulls(len(found), pa.binary())], names=["shard", "key", "filter"])
    for shard, seen in filters.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), pa.nulls(1, pa.int64()),
             pa.array([seen.dump()], pa.binary())], names=["shard", "key", "filter"])


def _forget(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        states = []
        for state, keys in zip(batch.column("filter"), batch.column("keys")):
            held = CuckooFilter.load(state.as_py())
            if keys.is_valid:
                held.remove(keys.values.to_numpy().view(np.uint64))
            states.append(held.dump())
        yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(states, pa.binary())],
                                         names=["shard", "filter"])


@dataclass(frozen=True)
class LineIndex:
    """Lines held by a set of documents; every change gives a new index.

    ``references`` has one row (``id``, ``key``) for each document and
    different line, ``candidates`` the keys that a filter may have met before,
    ``filters`` one row (``shard``, ``filter``) for each shard.  A filter takes
    about 2.5 bytes for each different line; set ``shards`` so that it fits
    into a task.  Every line is in its filter or among the candidates.
    """

    shards: int = 512
    min_chars: int = 10
    references: DataFrame | None = None
    candidates: DataFrame | None = None
    filters: DataFrame | None = None

    def _shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents (``id``, ``text``) that the index doesn't hold yet."""
        added = stored(docs.select("id", "text")
                       .mapInArrow(_references(self.min_chars), "id long, key long"), "line-refs")
        rows = (added.select("key").mapInArrow(_local_keys, "key long, again boolean")
                .select(self._shard(), "key", "again", F.lit(None).cast("binary").alias("filter")))
        if self.filters is None:
            rows = rows.repartition("shard")
        else:
            held = self.filters.select("shard", F.lit(None).cast("long").alias("key"),
                                       F.lit(None).cast("boolean").alias("again"), "filter")
            rows = (rows.unionByName(held).repartition("shard")
                    .sortWithinPartitions(F.col("filter").isNull()))
        screened = stored(rows.mapInArrow(_screen, "shard int, key long, filter binary"),
                          "line-filters")
        candidates = screened.where("filter is null").select("key")
        references = added
        if self.references is not None:
            references = self.references.unionByName(added)
            candidates = self.candidates.union(candidates)
        return replace(self, references=references, candidates=candidates.distinct(),
                       filters=screened.where("filter is not null").select("shard", "filter"))

    def delete(self, ids: DataFrame) -> LineIndex:
        """Take the documents in ``ids`` (``id``) out again."""
        ids = ids.select("id").distinct()
        left = stored(self.references.join(ids, "id", "left_anti"), "line-refs")
        gone = (self.references.join(ids, "id", "left_semi").select("key").distinct()
                .join(left, "key", "left_anti").join(self.candidates, "key", "left_anti"))
        gone = gone.groupBy(self._shard()).agg(F.collect_list("key").alias("keys"))
        filters = stored(self.filters.join(gone, "shard", "left")
                         .mapInArrow(_forget, "shard int, filter binary"), "line-filters")
        return replace(self, references=left, filters=filters)

    def repeats(self) -> DataFrame:
        """Lines that a document with a smaller id holds too: ``id``, ``key``."""
        shared = stored(self.references.join(self.candidates, "key"), "shared-lines")
        # Written before the join, so that Spark can split a line that very many documents hold.
        counts = stored(shared.groupBy("key").agg(F.min("id").alias("first"),
                                                  F.max("id").alias("last"))
                        .where("first < last"), "line-counts")
        return shared.join(counts, "key").where("id > first").select("id", "key")


def _keep_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, dropped = [], [], []
            for text, drops in zip(batch.column("text"), batch.column("drops")):
                text = text.as_py()
                lines = (text or "").split("\n")
                total.append(len(lines))
                if drops.is_valid:
                    gone = set(drops.values.to_numpy().view(np.uint64).tolist())
                    keys = line_keys("\n".join(lines).encode().lower().split(b"\n"), min_chars)
                    lines = [line for line, key in zip(lines, keys) if key not in gone]
                    text = "\n".join(lines)
                dropped.append(total[-1] - len(lines))
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(total, pa.int64()),
                 pa.array(dropped, pa.int64())], names=["row", "text", "n_lines", "n_dropped"])
    return run


def remove_repeated_lines(docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id",
                          text_col: str = "text", shards: int = 512) -> DataFrame:
    """Drop lines that a document with a smaller id holds too.

    Lines are compared trimmed and with A-Z in lower case; those shorter than
    ``min_chars`` code points always stay.  Returns the columns of ``docs`` with
    the text that is left, then ``n_lines`` (before) and ``n_dropped``, which
    replace columns of these names.

    A null text stays null and counts as one empty line.  A null id ranks after
    all others; rows with one id are one document.
    """
    ranked = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
                         F.col(text_col).alias("text"),
                         F.struct(*(c for c in docs.columns if c != text_col)).alias("row"))
    index = LineIndex(shards=shards, min_chars=min_chars).insert(ranked)
    drops = index.repeats().groupBy("id").agg(F.collect_set("key").alias("drops"))
    schema = T.StructType([ranked.schema["row"], T.StructField("text", T.StringType()),
                           T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    kept = (ranked.join(drops, "id", "left").select("row", "text", "drops")
            .mapInArrow(_keep_lines(min_chars), schema))
    own = [F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c)
           for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return kept.select(*own, "n_lines", "n_dropped")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines of earlier documents are dropped."""
    kept = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))
