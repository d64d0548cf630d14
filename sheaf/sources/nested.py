"""Nested records stored as JSON: stored service responses and yearly-change series.

Both read under a declared schema, so nested arrays and structs keep their
types without inference, and a field that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamps keep microseconds and an explicit offset through a write and read.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_nested_records(spark: SparkSession, path: str, schema: T.StructType,
                        multiline: bool = False) -> DataFrame:
    """Read JSON records (one per line, or whole documents with ``multiline``)."""
    return (spark.read.schema(schema).option("multiLine", str(multiline).lower())
            .option("mode", "PERMISSIVE").option("timestampFormat", TIMESTAMP_FORMAT)
            .json(path))


def write_nested_records(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write records as JSON lines, keeping nulls inside nested values."""
    (df.write.mode(mode).option("ignoreNullFields", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT).json(path))
