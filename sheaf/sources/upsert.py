"""Persistent tables that are safe to load again: merged histories and keyed upserts.

Both keep their files under a folder on shared storage and never rewrite data
in place, so a failed or repeated load leaves a consistent table:

* ``append_new_rows`` appends only rows not already present (full-row,
  null-safe comparison), so loading a batch twice changes nothing.
* ``KeyedTable`` keeps one current row per key.  Each upsert writes a new
  version folder and then records it in a small version log; readers take the
  newest recorded version, so a version is visible only once complete.
* ``ChangeLog`` is the sink of streaming jobs: each micro-batch's changed
  keys go to a folder named by the batch id, overwritten if the batch is
  replayed after a restart.  Reading folds new batches into a ``KeyedTable``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators.relational import latest_by_key


def read_if_present(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None if there is none yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_new_rows(batch: DataFrame, target: str, month_of: str | None = None) -> int:
    """Append the distinct rows of ``batch`` not yet in the table at ``target``.

    Rows compare on every column with nulls equal to nulls.  With ``month_of``,
    a time column, the table has one folder for each month, named by the column
    ``month`` (such as 201403, or 0 for null), and a batch is compared with the
    months it holds instead of the whole table.  Returns the number of rows
    appended.
    """
    spark = batch.sparkSession
    folders = ["month"] if month_of else []
    if month_of:
        batch = batch.withColumn("month", F.coalesce(
            100 * F.year(month_of) + F.month(month_of), F.lit(0)))
    fresh = batch.dropDuplicates()
    existing = read_if_present(spark, target)
    if existing is not None:
        if month_of:
            held = [r.month for r in batch.select("month").distinct().collect()]
            existing = existing.where(F.col("month").isin(held))
        cond = [fresh[c].eqNullSafe(existing[c]) for c in fresh.columns]
        fresh = fresh.join(existing, cond, "left_anti")
    staged = fresh.cache()
    added = staged.count()
    if added or existing is None:
        staged.write.mode("append").partitionBy(*folders).parquet(target)
    staged.unpersist()
    return added


class KeyedTable:
    """A table holding the row with the greatest ``order`` for each key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] | str, order: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self.order = order

    def _version(self) -> int | None:
        log = read_if_present(self.spark, f"{self.path}/_versions", "json")
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def current(self) -> DataFrame | None:
        version = self._version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/data/version={version}")

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Merge ``batch``: per key, the row with the greatest order wins."""
        version = self._version()
        merged = batch
        current = self.current()
        if current is not None:
            merged = current.unionByName(batch.select(*current.columns))
        values = [c for c in merged.columns if c not in self.key and c != self.order]
        latest = latest_by_key(merged, self.key, self.order, values).select(*merged.columns)
        new_version = 0 if version is None else version + 1
        latest.write.mode("overwrite").parquet(f"{self.path}/data/version={new_version}")
        self.spark.createDataFrame([(new_version,)], "version long").write.mode("append").json(
            f"{self.path}/_versions")
        return self.current()


class ChangeLog:
    """Per-batch rows of changed keys, folded into a table of each key's newest row."""

    def __init__(self, path: str, key: Sequence[str]):
        self.path = path.rstrip("/")
        self.key = list(key)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession, schema_columns: Sequence[str]) -> DataFrame:
        """The newest row of every key.

        Only batches written since the last call are read; a replayed batch
        holds the same rows as before, so it need not be folded in again.
        """
        newest = KeyedTable(spark, f"{self.path}-newest", self.key, "batch_id")
        changes, rows = spark.read.parquet(self.path), newest.current()
        if rows is not None:
            folded = rows.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
            changes = changes.where(F.col("batch_id") > folded)
        if rows is None or not changes.isEmpty():
            rows = newest.upsert(changes)
        return rows.select(*schema_columns)
