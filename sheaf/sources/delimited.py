"""Delimited text: edge lists, tolerant multi-file reads, quoted exports.

Readers always take a declared schema.  Writers quote with doubled double
quotes and keep leading and trailing spaces, so a value written and read back
is unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = False, mode: str = "FAILFAST",
                   multiline: bool = False) -> DataFrame:
    """Read delimited files under ``schema``.

    ``mode="FAILFAST"`` fails the job on a malformed field (edge lists);
    ``mode="PERMISSIVE"`` turns an unparsable field into null (tolerant
    corpus reads).  ``path`` may be a folder or a glob on any Hadoop URI.
    An empty field is null, a quoted empty one is empty text.
    """
    return (spark.read.schema(schema)
            .options(sep=sep, header=str(header).lower(), mode=mode, quote='"', escape='"',
                     multiLine=str(multiline).lower(), nullValue="\0", **_KEEP_SPACES)
            .csv(path))


def has_broken_fields(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the files at ``path`` holds a line break.

    The first line of such a record leaves a quote open, so it has an odd number
    of them.  Files without any can be split at lines and read by many tasks.
    """
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_edges(spark: SparkSession, path: str, schema: T.StructType,
               sep: str = "\t") -> DataFrame:
    """A headerless edge list; a malformed number fails the job."""
    return read_delimited(spark, path, schema, sep=sep, header=False, mode="FAILFAST")


def read_tolerant(spark: SparkSession, path: str, schema: T.StructType,
                  sep: str = "\t") -> DataFrame:
    """Headerless files where an unparsable field becomes null."""
    return read_delimited(spark, path, schema, sep=sep, header=False, mode="PERMISSIVE")


def read_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Delimited files with column types inferred from the data."""
    return spark.read.options(header=str(header).lower(), inferSchema="true").csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite",
                    quote_all: bool = False, header: bool = False) -> None:
    """Write headerless delimited text; values holding the separator or quotes are quoted."""
    (df.write.mode(mode)
     .options(sep=sep, header=str(header).lower(), quote='"', escape='"',
              quoteAll=str(quote_all).lower(), emptyValue='""', **_KEEP_SPACES)
     .csv(path))


def read_split_at_first(spark: SparkSession, path: str, sep: str = ",",
                        key_type: str = "bigint") -> DataFrame:
    """Read lines as ``(key, value)``, splitting each at its first separator only.

    Everything after the first separator is the value, so unquoted values may
    hold the separator.  A value written quoted (starting and ending with a
    double quote) is unquoted and its doubled quotes are undone; a quoted key
    loses its quotes before the cast.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), re.escape(sep), 2)
    split = lines.select(F.get(parts, 0).alias("raw_key"), F.get(parts, 1).alias("raw_value"))
    raw = F.col("raw_value")
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.expr("substring(raw_value, 2, length(raw_value) - 2)")
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(raw)
    key = F.regexp_replace(F.col("raw_key"), '^"|"$', "")
    return split.select(key.cast(key_type).alias("key"), value.alias("value"))
