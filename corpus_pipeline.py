"""From raw documents to packed training sequences.

Each stage works on what the one before kept.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.compression import quality_scores
from sheaf.llm.lines import remove_repeated_lines
from sheaf.llm.mixing import training_order
from sheaf.llm.packing import pack_documents, read_tokenizer
from sheaf.llm.simhash import near_duplicate_groups
from sheaf.llm.staging import stored
from sheaf.tables import read_table

#: A document that keeps less of its characters was a copy; what is left of it are scraps.
LEAST_LEFT = 0.2


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the compression classifier finds good."""
    scored = quality_scores(docs, read_table(spark, sf_dir, "labels"))
    return scored.where("predicted = 1").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line in the first document that holds it.

    Documents that lose more than four fifths of their text to earlier ones go.
    Those without repeated lines stay as they are, null texts too.
    """
    kept = remove_repeated_lines(docs.withColumn("chars_before", F.length("text"))).where(
        (F.col("n_dropped") == 0) | (F.length("text") >= LEAST_LEFT * F.col("chars_before")))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id.

    Ids may repeat or be null; a null id ranks after all others.
    """
    # Written, so that every later step sees the same row numbers.
    rows = stored(docs.select("*", F.monotonically_increasing_id().alias("row"),
                              F.xxhash64(*docs.columns).alias("content")), "numbered-rows")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content", "row")
    kept = (rows.select("row", rank.alias("rank")).join(near_duplicate_groups(rows, id_col="row"), "row")
            .groupBy("component_id").agg(F.min("rank")["row"].alias("row")))
    return rows.join(kept, "row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source to its target weight, in training order."""
    return training_order(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 2,048 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
