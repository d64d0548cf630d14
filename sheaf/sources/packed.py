"""Decoding of packed binary edge lists stored as chunks of 8-byte records.

Each chunk's payload is a run of records, each a big-endian signed 32-bit
source followed by a big-endian signed 32-bit target.  Decoding stays in
built-in expressions: the payload is hex-encoded, cut into 16-digit records
and each 8-digit half is converted to a number.  A chunk is processed by one
task, so the work spreads over chunks; trailing bytes that do not make a
whole record are reported, not decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_BYTES = 8


def _signed_int32_from_hex(hex_text: Column) -> Column:
    unsigned = F.conv(hex_text, 16, 10).cast("bigint")
    return F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned) \
        .cast("int")


def _field(record_hex: Column, start: int, byte_order: str) -> Column:
    field = F.substring(record_hex, start, RECORD_BYTES)
    if byte_order == "little":
        field = F.regexp_replace(field, "(..)(..)(..)(..)", "$4$3$2$1")
    return _signed_int32_from_hex(field)


def decode_packed_edges(chunks: DataFrame, chunk_col: str = "chunk_id",
                        payload_col: str = "payload", byte_order: str = "big",
                        names: tuple[str, str] = ("src", "dst")) -> DataFrame:
    """One row per complete record: ``chunk_id, record`` and the two fields.

    The payload is hex-encoded once; every complete record is a run of 16
    hex digits, cut out by one regular-expression pass over the chunk, and
    only those short strings become rows.  A trailing partial record has
    fewer than 16 digits and yields nothing.  ``byte_order="little"`` reads
    little-endian fields, such as packed ``(node, degree)`` pairs.
    """
    hex_payload = F.hex(F.col(payload_col))
    records = F.regexp_extract_all(hex_payload, F.lit(f"([0-9A-F]{{{2 * RECORD_BYTES}}})"), 1)
    exploded = chunks.select(F.col(chunk_col).alias("chunk_id"),
                             F.posexplode(records).alias("record", "_rec"))
    rec = F.col("_rec")
    return exploded.select("chunk_id", F.col("record").cast("int"),
                           _field(rec, 1, byte_order).alias(names[0]),
                           _field(rec, RECORD_BYTES + 1, byte_order).alias(names[1]))


def truncated_chunks(chunks: DataFrame, chunk_col: str = "chunk_id",
                     payload_col: str = "payload") -> DataFrame:
    """Chunks whose payload ends with a partial record, with the leftover byte count."""
    leftover = F.pmod(F.length(F.col(payload_col)), F.lit(RECORD_BYTES))
    return (chunks.select(F.col(chunk_col).alias("chunk_id"), leftover.alias("leftover_bytes"))
            .where(F.col("leftover_bytes") > 0))
