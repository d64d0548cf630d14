"""Exact top-k inner products over an impact-ordered index.

Vectors lie in blocks.  In a block, every component is a posting in the segment
of its impact (its size, quantised to powers of two; a segment holds one or more
neighbouring impacts).  A search adds up the segments from the highest impact
down, for many queries at a time.  What is left of a vector bounds how much its
score can still change.  Once the bounds and the scores found in earlier blocks
prove that only few vectors can be among the best, the remaining segments are
skipped and those few are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.llm.staging import stored
from sheaf.tables import read_table

INDEX_SCHEMA = ("block long, ids binary, copies binary, width int, kind string, "
                "segments array<struct<postings: binary, rest: binary>>")

# A segment ends once no more than this share of the length of all vectors is left.
LEFT = (0.2, 0.02, 0)


def quantised(vector: str, scale: int = 1024):
    """Components as floor(scale * x); null for vectors that hold a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(
        vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), int(lengths.max(initial=0))), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _index_block(table: pa.Table) -> pa.Table:
    table = table.sort_by("id")
    vectors = _matrix(table.column("vector"))
    kind = np.min_scalar_type(-1 - int(np.abs(vectors).max(initial=0)))
    levels = np.frexp(np.abs(vectors).astype(np.float64))[1]  # 0 for 0, else 1 + log2, rounded down
    left = np.square(vectors.astype(np.float64))
    whole, pending, segments = left.sum(), np.zeros(vectors.shape, bool), []
    limits = list(LEFT)
    for level in np.unique(levels[levels > 0])[::-1]:
        pending |= levels == level
        left[levels == level] = 0
        if left.sum() <= limits[0] ** 2 * whole:
            segments.append({"postings": np.where(pending, vectors, 0).astype(kind).tobytes(),
                             "rest": np.sqrt(left.sum(axis=1)).tobytes()})
            pending[:] = False
            while len(limits) > 1 and left.sum() <= limits[0] ** 2 * whole:
                limits.pop(0)
    # How many equal vectors with smaller ids lie in the block.
    same = (np.unique(vectors, axis=0, return_inverse=True)[1].ravel() if vectors.size
            else np.zeros(len(vectors), np.int64))
    order = np.argsort(same, kind="stable")
    ranked = same[order]
    copies = np.empty(len(vectors), np.int64)
    copies[order] = np.arange(len(vectors)) - np.searchsorted(ranked, ranked)
    parts = pa.list_(pa.struct([(c, pa.binary()) for c in ("postings", "rest")]))
    return pa.table({"block": table.column("block")[:1],
                     "ids": pa.array([table.column("id").to_numpy().tobytes()], pa.binary()),
                     "copies": pa.array([copies.tobytes()], pa.binary()),
                     "width": pa.array([vectors.shape[1]], pa.int32()),
                     "kind": pa.array([kind.str]),
                     "segments": pa.array([segments], parts)})


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """An index over ``id`` and ``vector`` (whole numbers), one row per block of vectors."""
    blocks = -(-vectors.count() // block_rows) or 1
    block = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias("block")
    return stored(vectors.select("id", "vector", block).repartition(blocks, "block").groupBy("block")
                  .applyInArrow(_index_block, INDEX_SCHEMA), "vector-index")


def _candidates(segments: list, queries: np.ndarray, least: np.ndarray, wanted: np.ndarray, k: int):
    """Which of some vectors may reach the score ``least`` of each query, as (query, vector) places."""
    lengths = np.sqrt(np.square(queries).sum(axis=1))
    scores, possible = np.zeros((len(queries), len(wanted))), None
    for postings, rest, length in segments:
        scores += queries @ postings.T
        # The rest of a vector changes its score by no more than the product of both lengths.
        slack = lengths * (rest * (1 + 1e-9) + 1e-9 * length) + 1
        if len(wanted) > k + 1 and np.isinf(least).any():
            # One of the k + 1 best may be the query itself.
            place = len(wanted) - k - 1
            least = np.maximum(least, np.partition(scores, place, axis=1)[:, place] - slack)
        possible = scores >= (least - slack)[:, None]
        possible &= wanted
        if np.count_nonzero(possible) <= 8 * len(queries):
            break
    return np.nonzero(np.broadcast_to(wanted, scores.shape) if possible is None else possible)


def best_of_block(block: dict, query_ids: np.ndarray, queries: np.ndarray, k: int, tops: np.ndarray,
                  rows_at_once: int = 1024):
    """For each query, the rows of a block that may be among its ``k`` best, scored exactly.

    ``tops`` has the ``k`` highest scores of each query in earlier blocks, highest
    first, and takes up those of this block.
    """
    ids = np.frombuffer(block["ids"], np.int64)
    # More than k copies with smaller ids (one may be the query itself) leave no place for a vector.
    wanted = np.frombuffer(block["copies"], np.int64) <= k
    width = max(block["width"], queries.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    postings = [np.pad(np.frombuffer(s["postings"], block["kind"]).reshape(len(ids), block["width"]),
                       ((0, 0), (0, width - block["width"]))).astype(np.int64) for s in block["segments"]]
    rests = [np.frombuffer(s["rest"], np.float64) for s in block["segments"]]
    vectors = sum(postings, np.zeros((len(ids), width), np.int64))
    lengths = np.sqrt(np.square(vectors.astype(np.float64)).sum(axis=1))
    asked, found = queries.astype(np.float64), []
    for start in range(0, len(ids), rows_at_once):
        rows = slice(start, start + rows_at_once)
        segments = ((p[rows].astype(np.float64), r[rows].max(), lengths[rows].max())
                    for p, r in zip(postings, rests))
        at, row = _candidates(segments, asked, np.nextafter(tops[:, -1], -np.inf), wanted[rows], k)
        row = row + start
        other = query_ids[at] != ids[row]
        at, row = at[other], row[other]
        exact = np.empty(len(at), dtype=np.int64)
        for part in range(0, len(at), 1 << 16):
            a, r = at[part:part + (1 << 16)], row[part:part + (1 << 16)]
            exact[part:part + (1 << 16)] = np.einsum("ij,ij->i", queries[a], vectors[r])
        order = np.lexsort((ids[row], -exact, at))
        at, row, exact = at[order], row[order], exact[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        best = rank < k
        at, row, exact = at[best], row[best], exact[best]
        new = np.full(tops.shape, -np.inf)
        new[at, rank[best]] = exact
        tops[:] = -np.sort(-np.hstack([tops, new]), axis=1)[:, :k]
        found.append((at, ids[row], exact))
    at, ids, exact = (np.concatenate(c) for c in zip(*found))
    last = exact >= np.nextafter(tops[at, -1], -np.inf)
    return query_ids[at[last]], ids[last], exact[last]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        highest: dict[int, np.ndarray] = {}  # The k best scores so far, for each group of queries.
        for batch in batches:
            for row in range(len(batch)):
                block = {c: batch.column(c)[row].as_py() for c in ("ids", "copies", "width", "kind",
                                                                   "segments")}
                group = batch.column("group")[row].as_py()
                asked = batch.column("queries")[row].values
                query_ids = asked.field("id").to_numpy()
                tops = highest.setdefault(group, np.full((len(query_ids), k), -np.inf))
                found = best_of_block(block, query_ids, _matrix(asked.field("vector")), k, tops)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found],
                                                 names=["query_id", "id", "score"])
    return run


def search_index(index: DataFrame, queries: DataFrame, k: int = 10,
                 queries_at_once: int = 1024) -> DataFrame:
    """The ``k`` best vectors for each query: ``query_id``, ``rank``, ``id``, ``score``.

    ``queries`` has ``id`` (unique) and ``vector``; a vector with the query's own
    id is no candidate.  Ties go to the smaller id.
    """
    groups = -(-queries.count() // queries_at_once) or 1
    asked = (queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
             .agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("queries")))
    highest = index.agg(F.max("block")).first()[0]
    if highest is None:
        asked, highest = asked.limit(0), 0
    pairs = asked.select("group", "queries", F.explode(F.sequence(F.lit(0), F.lit(highest))).alias("block"))
    # So many parts on both sides that every block can be searched by a task of its own.
    found = (pairs.repartition(highest + 1, "block").join(index.repartition(highest + 1, "block"), "block")
             .select("group", "ids", "copies", "width", "kind", "segments", "queries")
             .mapInArrow(_search(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, against all vectors."""
    table = read_table(spark, data_dir, "embeddings")
    vectors = (table.select(F.col("vec_id").alias("id"), quantised("embedding").alias("vector"))
               .where("id is not null and vector is not null"))
    queries = vectors.where("id % 100 = 0").groupBy("id").agg(F.min("vector").alias("vector"))
    return search_index(build_index(vectors), queries).withColumnRenamed("id", "vec_id")
