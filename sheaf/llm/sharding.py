"""Shuffled training shards, written by a two-pass external shuffle.

The first pass scatters records by a seeded hash into buckets that fit into
memory.  The second shuffles each bucket (Fisher-Yates) and writes it.  Buckets
follow each other in one long random order, which is cut into shards whose
record counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.session import new_run_dir
from sheaf.tables import read_table

RECORD_BYTES = 16


def _shuffle(shards: int, seed: int, records: int):
    def run(table: pa.Table) -> pa.Table:
        # A fixed order first, so that a task that runs again gives the same shards.
        table = table.sort_by("key")
        bucket, first = table.column("bucket")[0].as_py(), table.column("first")[0].as_py()
        random = np.random.Generator(np.random.PCG64([seed, bucket]))
        position = first + np.arange(len(table), dtype=np.int64)
        shard = position * shards // records
        return (table.take(pa.array(random.permutation(len(table)))).select(["row"])
                .append_column("shard", pa.array(shard.astype(np.int32)))
                .append_column("slot", pa.array(position - -(-shard * records // shards))))
    return run


def write_shards(docs: DataFrame, path: str, shards: int = 40, seed: int = 1,
                 bucket_bytes: int = 16 << 20, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Write ``docs`` to ``path`` in random order, one folder per shard, and read them back.

    Returns the columns of ``docs`` with ``shard`` (from 0) and ``slot`` (place
    in its shard, from 0), which replace columns of these names.  The order
    depends on the seed, the ids and the texts only.

    Null ids and null or empty texts are records like any other, and so are
    repeated rows.  An empty table gives no shards.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + RECORD_BYTES
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    total = docs.agg(F.sum(size), F.count("*")).first()
    buckets = -(-(total[0] or 1) // bucket_bytes)
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    records = docs.select(F.struct(*own).alias("row"), key.alias("key"),
                          F.pmod(key, F.lit(buckets)).alias("bucket"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = records.groupBy("bucket").count().select(
        "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    schema = T.StructType([records.schema["row"], T.StructField("shard", T.IntegerType()),
                           T.StructField("slot", T.LongType())])
    shuffled = (records.join(firsts, "bucket").groupBy("bucket")
                .applyInArrow(_shuffle(shards, seed, total[1]), schema))
    shuffled = shuffled.select(*(F.col("row")[c].alias(c) for c in own), "slot", "shard")
    shuffled.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, read from the shards themselves."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    written = write_shards(docs, f"{new_run_dir(spark, 'shards')}/shards")
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
