"""Packing of tokenised documents into fixed-length training sequences.

Documents are dealt into partitions and each is packed by best-fit decreasing.
Dual-feasible functions give a lower bound on the sequences a partition needs;
where the packing meets it, nothing can be gained and the partition is done.
The others give up their emptiest sequences.  Those are dealt together anew, a
whole sequence at a time, and packed again; the new packing is taken where it
needs fewer sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.staging import stored
from sheaf.tables import read_table

# Split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
PIECE_SCHEMA = "id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence long, place long, open boolean"


def byte_bpe_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """An encoder for a byte-level BPE tokenizer given as the text of its JSON file."""
    model = json.loads(tokenizer_json)
    vocabulary = model["model"]["vocab"]
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)]
              for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges must be in the order of their token ids")
    # Printable Latin-1 characters stand for their own byte, code points from 256 for the rest.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()
             if token not in special}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                 special_tokens=special)
    return lambda text: encoding.encode(text, allowed_special="all")


def _pieces(tokenizer_json: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe_encoder(tokenizer_json)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = array("I", encode(text.as_py() or ""))
                ids.append(end_id)
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["id", "piece", "start", "length", "ids_crc32"])
    return run


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length, longest first, each into the fullest bin that has room."""
    bins, count = np.empty(len(lengths), dtype=np.int64), 0
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has r left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            chosen, room, count = count, capacity, count + 1
        bins[item] = chosen
        with_room[room - length].append(chosen)
        if room > length:
            rooms |= 1 << room - length
    return bins


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for these lengths, from two families of dual-feasible functions."""
    sizes, counts = np.unique(lengths, return_counts=True)
    best = -(-int((sizes * counts).sum()) // capacity)
    for least in np.append(sizes[2 * sizes <= capacity], 0).tolist():
        # Lengths over capacity - least count as whole bins, those under least as nothing.
        whole = np.where(sizes > capacity - least, capacity, np.where(sizes < least, 0, sizes))
        best = max(best, -(-int((whole * counts).sum()) // capacity))
    for k in range(1, 33):
        # Rounds (k + 1) x length / capacity down to a multiple of 1 / k, unless it is whole.
        steps = (k + 1) * sizes
        scaled = np.where(steps % capacity == 0, k * sizes, steps // capacity * capacity)
        best = max(best, -(-int((scaled * counts).sum()) // (k * capacity)))
    return best


def _pack(capacity: int, turn: int):
    def run(table: pa.Table) -> pa.Table:
        # A fixed order, so that a task that runs again gives the same sequences.
        table = table.sort_by([(c, "ascending") for c in ("id", "piece", "ids_crc32", "length")])
        part = table.column("part")[0].as_py()
        lengths = table.column("length").to_numpy()
        bins = best_fit_decreasing(lengths, capacity)
        used, needed = int(bins.max()) + 1, bins_needed(lengths, capacity)
        sequence = (turn << 58) + (part << 26) + bins
        if turn:
            before = table.column("sequence").to_numpy()
            known, old = np.unique(before, return_inverse=True)
            if len(known) <= used:
                bins, used, sequence = old, len(known), before
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        filled = np.bincount(bins, weights=lengths).astype(np.int64)
        place = np.empty(len(bins), dtype=np.int64)
        place[order] = ends - lengths[order] - (np.cumsum(filled) - filled)[bins[order]]
        gap = used - needed
        given = np.zeros(used, dtype=bool)
        if gap > 0:
            given[np.argsort(filled, kind="stable")[:max(32, 8 * gap)]] = True
        return table.select(["id", "piece", "start", "length", "ids_crc32"]).append_column(
            "sequence", pa.array(sequence)).append_column(
            "place", pa.array(place)).append_column("open", pa.array(given[bins]))
    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0,
                   pieces_per_part: int = 4096, exchanges: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    A document is its tokens and then ``end_id``.  Longer ones are cut into
    full pieces, of which only the first may be shorter.  Returns one row per
    piece: the id, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Null and empty texts are one piece of length 1.  Repeated rows and null ids
    are packed like any other.  Other columns are not read.
    """
    pieces = stored(docs.select(F.col(id_col).cast("long").alias("id"),
                                F.col(text_col).alias("text"))
                    .mapInArrow(_pieces(tokenizer_json, capacity, end_id), PIECE_SCHEMA), "pieces")
    parts = -(-pieces.count() // pieces_per_part) or 1
    deal = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(parts)).alias("part")
    packed = stored(pieces.select("*", deal).groupBy("part")
                    .applyInArrow(_pack(capacity, 0), PACKED_SCHEMA), "packed")
    done = packed.where("not open")
    for turn in range(1, exchanges + 1):
        packed = packed.where("open")
        parts = -(-packed.count() // pieces_per_part)
        if not parts:
            break
        deal = F.pmod(F.xxhash64(F.lit(turn), "sequence"), F.lit(parts)).alias("part")
        packed = stored(packed.drop("open", "place").select("*", deal).groupBy("part")
                        .applyInArrow(_pack(capacity, turn), PACKED_SCHEMA), "packed")
        done = done.unionByName(packed.where("not open"))
    packed = done.unionByName(packed.where("open"))
    return packed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                         F.col("sequence").alias("sequence_id"), F.col("place").alias("offset"))


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer's file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer())
