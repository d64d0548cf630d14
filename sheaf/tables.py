"""Declared schemas of the workload's raw tables and a loader for them.

Every table is one Parquet file (or folder) named ``<table>.parquet`` inside a
data folder.  Reading under a declared schema keeps the jobs independent of
inference and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GROWTH_YEARS = (2013, 2014, 2015, 2016, 2017)
EEG_FEATURES = tuple(f"x{i}" for i in range(14))

SCHEMAS: dict[str, T.StructType] = {
    "trust_edges": T.StructType([
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("overview", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("votes", T.LongType()),
        T.StructField("wins_noms", T.IntegerType()),
        T.StructField("budget", T.DoubleType()),
        T.StructField("is_good_rating", T.IntegerType()),
    ]),
    "movie_cast": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("cast_id", T.LongType()),
        T.StructField("cast_name", T.StringType()),
    ]),
    "similar_pages": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("results", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("title", T.StringType()),
        ]))),
    ]),
    "trigram_counts": T.StructType([
        T.StructField("trigram", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("occurrences", T.LongType()),
        T.StructField("books", T.LongType()),
    ]),
    "eeg_readings": T.StructType(
        [T.StructField("reading_id", T.LongType())]
        + [T.StructField(name, T.DoubleType()) for name in EEG_FEATURES]
        + [T.StructField("y", T.IntegerType())]),
    "product_listings": T.StructType([
        T.StructField("listing_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    "crime_counts": T.StructType([
        T.StructField("report_id", T.LongType()),
        T.StructField("crime_type", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("bronx", T.IntegerType()),
        T.StructField("brooklyn", T.IntegerType()),
        T.StructField("manhattan", T.IntegerType()),
        T.StructField("queens", T.IntegerType()),
        T.StructField("staten_island", T.IntegerType()),
    ]),
    "area_population": T.StructType([
        T.StructField("area_id", T.LongType()),
        T.StructField("census_id", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("population_2012", T.LongType()),
        T.StructField("growth", T.StructType(
            [T.StructField(f"year_{y}", T.LongType()) for y in GROWTH_YEARS])),
    ]),
    "county_rates": T.StructType([
        T.StructField("census_id", T.StringType()),
        T.StructField("poverty", T.DoubleType()),
        T.StructField("load_seq", T.LongType()),
    ]),
    "packed_links": T.StructType([
        T.StructField("chunk_id", T.LongType()),
        T.StructField("payload", T.BinaryType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table, under its declared schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def needs_rows(name: str, schema: str) -> Callable:
    """Let a job whose model cannot be fitted without rows of a table return no rows then."""
    def decorate(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def run(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
            if read_table(spark, data_dir, name).isEmpty():
                return spark.createDataFrame([], schema)
            return job(spark, data_dir, *args, **options)
        return run
    return decorate
