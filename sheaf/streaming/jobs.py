"""Structured Streaming jobs that keep aggregates current as rows arrive.

Each job reads a table's files as a stream under the declared schema, keeps
its running state in Spark's checkpointed state store, and writes every
micro-batch's changed keys to a ``ChangeLog`` folder named by the batch id.
On restart Spark resumes from the checkpoint; a batch that is replayed
overwrites its own folder, so no row is lost or counted twice.  The current
result is the newest row per key in the change log.

``run`` processes everything available and stops (``availableNow``), which is
how a scheduled incremental job runs; a long-running job can pass another
trigger.

State grows with the number of keys (and, for the deduplicating job, with
the number of distinct rows ever seen, since a copy may arrive at any time).
For large state, run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``),
which keeps state on executor disks instead of the JVM heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators import forests
from sheaf.operators.relational import top_k
from sheaf.plans import readings
from sheaf.session import new_run_dir
from sheaf.sources.upsert import ChangeLog, read_if_present
from sheaf.tables import SCHEMAS, needs_rows


def table_stream(spark: SparkSession, source_dir: str, table: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of ``table`` in a folder, oldest file first.

    Everything named ``<table>*.parquet`` is read under the table's declared
    schema, whether it is a file or a folder of part files.  A micro-batch takes
    all new files unless ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def run(updates: DataFrame, log: ChangeLog, checkpoint: str, trigger: dict | None = None):
    """Run a stream of changed keys into ``log`` until the input is drained."""
    writer = (updates.writeStream.outputMode("update").foreachBatch(log.write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()
    return query


def _state_dirs(spark: SparkSession, job: str, state_dir: str | None) -> tuple[str, str]:
    root = state_dir or new_run_dir(spark, job)
    return f"{root}/checkpoint", f"{root}/changes"


def inbound_weight_updates(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.col("weight").cast("bigint")).alias("weight_sum"))


def inbound_weight_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                          source_table: str = "trust_edges") -> DataFrame:
    """Per-node inbound weight totals kept current over a stream of ratings.

    Late rows count like any other (there is no watermark), and a restart
    with the same ``state_dir`` resumes exactly where the last run stopped.
    """
    checkpoint, changes = _state_dirs(spark, "inbound_weight_stream", state_dir)
    log = ChangeLog(changes, ["node"])
    run(inbound_weight_updates(table_stream(spark, data_dir, source_table)), log, checkpoint)
    return log.current(spark, ["node", "weight_sum"])


def weighted_degree_updates(edges: DataFrame, min_weight: int = 5) -> DataFrame:
    """Deduplicated ratings of at least ``min_weight`` summed per endpoint.

    The deduplication state keeps every distinct row seen, so a copy that
    arrives much later is still recognised.
    """
    kept = edges.where(F.col("weight") >= min_weight).dropDuplicates(
        ["src", "dst", "weight", "rated_at"])
    w = F.col("weight").cast("bigint")
    none = F.lit(None).cast("bigint")
    ends = kept.select(F.inline(F.array(
        F.struct(F.col("dst").alias("node"), w.alias("w_in"), none.alias("w_out")),
        F.struct(F.col("src").alias("node"), none.alias("w_in"), w.alias("w_out")))))
    return ends.groupBy("node").agg(F.sum("w_in").alias("weighted_in_degree"),
                                    F.sum("w_out").alias("weighted_out_degree"))


def weighted_degrees_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            source_table: str = "trust_edges") -> DataFrame:
    """Weighted degrees kept current over a stream of ratings, resent rows once."""
    checkpoint, changes = _state_dirs(spark, "weighted_degrees_stream", state_dir)
    log = ChangeLog(changes, ["node"])
    run(weighted_degree_updates(table_stream(spark, data_dir, source_table)), log, checkpoint)
    current = log.current(spark, ["node", "weighted_in_degree", "weighted_out_degree"])
    return current.withColumn("weighted_total_degree",
                              F.col("weighted_in_degree") + F.col("weighted_out_degree"))


def trigram_sum_updates(counts: DataFrame, min_occurrences: int = 400,
                        min_books: int = 15) -> DataFrame:
    kept = counts.where((F.col("occurrences") >= min_occurrences) & (F.col("books") >= min_books))
    return kept.groupBy("trigram").agg(F.sum("occurrences").alias("occurrences"),
                                       F.sum("books").alias("books"))


def top_trigram_ratio_stream(spark: SparkSession, data_dir: str, k: int = 20,
                             state_dir: str | None = None,
                             source_table: str = "trigram_counts") -> DataFrame:
    """The trigram ratio ranking, from running sums kept over a stream of rows."""
    checkpoint, changes = _state_dirs(spark, "trigram_ratio_stream", state_dir)
    log = ChangeLog(changes, ["trigram"])
    run(trigram_sum_updates(table_stream(spark, data_dir, source_table)), log, checkpoint)
    sums = log.current(spark, ["trigram", "occurrences", "books"])
    ratios = sums.select("trigram", F.try_divide(F.col("occurrences").cast("double"),
                                                 F.col("books").cast("double")).alias("ratio"))
    order = [F.col("ratio").desc(), F.col("trigram").asc()]
    return top_k(ratios, order, k).select("pos", "trigram", "ratio")


def latest_fetch_updates(pages: DataFrame, keys: Sequence[str] = ("movie_id", "page")) -> DataFrame:
    """Per (movie, page) the fetch with the greatest time, whatever order it arrives in."""
    pick = F.struct("fetched_at", "results")
    return pages.groupBy(*keys).agg(F.max_by(pick, pick).alias("latest")).select(
        *keys, F.col("latest.fetched_at").alias("fetched_at"),
        F.col("latest.results").alias("results"))


def similar_pages_stream_latest(spark: SparkSession, data_dir: str,
                                state_dir: str | None = None,
                                source_table: str = "similar_pages") -> DataFrame:
    """Flattened results of the latest fetch per movie and page, kept over a stream."""
    checkpoint, changes = _state_dirs(spark, "similar_pages_stream", state_dir)
    log = ChangeLog(changes, ["movie_id", "page"])
    run(latest_fetch_updates(table_stream(spark, data_dir, source_table)), log, checkpoint)
    latest = log.current(spark, ["movie_id", "page", "fetched_at", "results"])
    return latest.select("movie_id", "page", "fetched_at",
                         F.posexplode("results").alias("position", "r")).select(
        "movie_id", "page", "fetched_at", F.col("position").cast("int"),
        F.col("r.id").alias("result_id"), F.col("r.title").alias("result_title"))


SIMILAR_PAGES_LATEST_SQL = """
WITH l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id, page ORDER BY fetched_at DESC) AS rn
  FROM similar_pages) WHERE rn = 1)
SELECT movie_id, page, fetched_at, CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS position,
       unnest(results).id AS result_id, unnest(results).title AS result_title
FROM l
"""


def stored_forest(spark: SparkSession, data_dir: str, root: str) -> str:
    """The folder of the forest noted under ``root``; the first call fits it on the training readings.

    A forest counts as stored once its folder is noted in ``stored``, so one whose
    writing was interrupted is never loaded.
    """
    noted = read_if_present(spark, f"{root}/stored", "json")
    if noted is None:
        noted = spark.createDataFrame([(readings.store_random_forest(spark, data_dir),)], "path string")
        noted.write.json(f"{root}/stored")
    return noted.first()["path"]


LABELLED = "reading_id long, prediction int, probability double"


@needs_rows("eeg_readings", LABELLED)
def label_readings_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                          source_table: str = "eeg_readings") -> DataFrame:
    """Label the readings held out from training with a stored forest, as they arrive.

    A restart with the same ``state_dir`` loads the same forest and goes on after
    the last finished batch.  Every batch has its own folder in the table, so a
    batch that is run again adds no row twice.
    """
    root = state_dir or new_run_dir(spark, "label_readings_stream")
    path, log = stored_forest(spark, data_dir, root), ChangeLog(f"{root}/labelled", ["reading_id"])

    def label(batch: DataFrame, batch_id: int) -> None:
        forest = forests.load_forest(batch.sparkSession, path)
        log.write_batch(forests.predict(forest, batch, readings.FEATURES, ["reading_id"]), batch_id)

    new = readings.with_split(table_stream(spark, data_dir, source_table)).where("split = 'test'")
    (new.drop("y").writeStream.foreachBatch(label).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    labelled = read_if_present(spark, log.path)
    if labelled is None:
        return spark.createDataFrame([], LABELLED)
    return labelled.select("reading_id", "prediction", "probability")
