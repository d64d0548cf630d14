"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sheaf.session import new_run_dir


def stored(frame: DataFrame, job: str, *folders: str, **options: str) -> DataFrame:
    """Write a result that several later steps read, and read it back.

    This cuts the lineage and survives the loss of an executor.  Rows lie in a
    folder for each value of the columns ``folders``; ``options`` go to the writer.
    """
    path = f"{new_run_dir(frame.sparkSession, job)}/part"
    frame.write.partitionBy(*folders).options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
