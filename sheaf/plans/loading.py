"""Loading jobs: typed catalog tables, merged rating history, current county rates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sheaf.session import new_run_dir
from sheaf.sources.catalog import append_into, list_tables, recreate_table, table_row_counts
from sheaf.sources.delimited import has_broken_fields, read_delimited
from sheaf.sources.upsert import KeyedTable, append_new_rows
from sheaf.tables import read_table

MOVIE_TABLE = T.StructType([T.StructField("movie_id", T.LongType()),
                            T.StructField("name", T.StringType()),
                            T.StructField("score", T.IntegerType())])
CAST_TABLE = T.StructType([T.StructField("movie_id", T.LongType()),
                           T.StructField("cast_id", T.LongType()),
                           T.StructField("cast_name", T.StringType())])


def load_movie_tables(spark: SparkSession, movies_csv: str, cast_csv: str,
                      database: str = "movie_catalog",
                      location: str | None = None) -> DataFrame:
    """Drop, recreate and load the typed movie and credit tables from CSV.

    The headerless, quoted CSV files are read under the tables' declared
    types (a malformed number fails the load) and appended unchanged.  Only files
    with line breaks inside fields are read by one task each.
    Running the job again drops and reloads into fresh folders (dropping a
    table leaves its files), so it gives the same tables.
    Returns ``table_name, row_count`` for the listed tables.
    """
    root = location or new_run_dir(spark, "movie_catalog")
    load_id = uuid.uuid4().hex
    for name, schema, path in (("movies", MOVIE_TABLE, movies_csv),
                               ("movie_cast", CAST_TABLE, cast_csv)):
        qualified = recreate_table(spark, name, schema, f"{root}/{name}-{load_id}", database)
        rows = read_delimited(spark, path, schema, sep=",", multiline=has_broken_fields(spark, path))
        append_into(rows, qualified)
    listed = [r.tableName for r in list_tables(spark, database).collect()]
    names = [n for n in ("movies", "movie_cast") if n in listed]
    return table_row_counts(spark, names, database)


def append_trust_ratings(spark: SparkSession, data_dir: str,
                         history: str | None = None) -> DataFrame:
    """Merge the ratings into a persistent history table, skipping rows already there.

    Loading the same batch again appends nothing.  The history lies in monthly
    folders, so a batch meets only the months it holds.  Returns the history rows.
    """
    target = history or f"{new_run_dir(spark, 'rating_history')}/history"
    ratings = read_table(spark, data_dir, "trust_edges")
    append_new_rows(ratings, target, month_of="rated_at")
    return spark.read.schema(ratings.schema).parquet(target).select(*ratings.columns)


def latest_county_rates(spark: SparkSession, data_dir: str,
                        table_path: str | None = None) -> DataFrame:
    """Upsert the county rates into a keyed table: one current rate per census id."""
    path = table_path or f"{new_run_dir(spark, 'county_rates')}/table"
    table = KeyedTable(spark, path, "census_id", "load_seq")
    return table.upsert(read_table(spark, data_dir, "county_rates"))


APPEND_TRUST_RATINGS_SQL = "SELECT DISTINCT src, dst, weight, rated_at FROM trust_edges"

LATEST_COUNTY_RATES_SQL = """
SELECT census_id, poverty, load_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY census_id ORDER BY load_seq DESC) AS rn
  FROM county_rates) WHERE rn = 1
"""

LOAD_MOVIE_TABLES_SQL = """
SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'movie_cast', count(*) FROM movie_cast
"""
