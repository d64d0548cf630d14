"""Catalog helpers: named views and typed tables with a drop/create/load cycle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view and return its column description."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(f"DESCRIBE {name}")


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def recreate_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                   database: str | None = None) -> str:
    """Drop ``name`` if present and create it empty as a typed Parquet table.

    The table's files live at ``location``; a fresh location per run keeps a
    rerun from seeing files of an earlier run.  Returns the qualified name.
    """
    qualified = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} ({_ddl_columns(schema)}) USING parquet "
              f"LOCATION '{location}'")
    return qualified


def append_into(df: DataFrame, qualified: str) -> None:
    """Append rows to an existing table, matching columns by position and type."""
    target = df.sparkSession.table(qualified)
    ordered = df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                          for f in target.schema.fields])
    ordered.write.insertInto(qualified)


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The catalog's table listing (``SHOW TABLES``)."""
    return spark.sql(f"SHOW TABLES IN {database}" if database else "SHOW TABLES")


def table_row_counts(spark: SparkSession, names: Sequence[str],
                     database: str | None = None) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``."""
    parts = []
    for name in names:
        qualified = f"{database}.{name}" if database else name
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {qualified}")
    return spark.sql(" UNION ALL ".join(parts))
