"""Checks against reference SQL over the test tables, plus small rows built here.

Rows built inside these tests (titles, names, texts, prices, brands) are made up
for the tests.
"""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from sheaf.plans import loading, trigrams, trust
from sheaf.sources.delimited import write_delimited
from sheaf.sources.upsert import KeyedTable, append_new_rows
from sheaf.streaming import jobs
from sheaf.tables import read_table
from tests.oracle import assert_matches_sql


def test_load_movie_tables_round_trip(spark, sf001, scratch_dir):
    src = read_table(spark, sf001, "movies").select("movie_id", "name", "score")
    cast = read_table(spark, sf001, "movie_cast")
    write_delimited(src, f"{scratch_dir}/movies", sep=",")
    write_delimited(cast, f"{scratch_dir}/cast", sep=",")
    for _ in range(2):
        counts = loading.load_movie_tables(spark, f"{scratch_dir}/movies", f"{scratch_dir}/cast",
                                           database="test_catalog",
                                           location=f"{scratch_dir}/db")
        assert_matches_sql(counts, sf001, loading.LOAD_MOVIE_TABLES_SQL)
    loaded = spark.table("test_catalog.movies")
    assert loaded.exceptAll(src).count() == 0 and src.exceptAll(loaded).count() == 0


def test_append_ratings_is_idempotent(spark, sf001, scratch_dir):
    edges = read_table(spark, sf001, "trust_edges")
    target = f"{scratch_dir}/history"
    first = edges.where(F.col("src") % 2 == 0)
    second = edges.where(F.col("src") % 3 == 0)
    append_new_rows(first, target)
    append_new_rows(second, target)
    append_new_rows(first, target)
    assert append_new_rows(edges, target) >= 0
    assert append_new_rows(edges, target) == 0
    assert_matches_sql(spark.read.parquet(target), sf001, loading.APPEND_TRUST_RATINGS_SQL)


def test_keyed_table_upserts_in_any_order(spark, sf001, scratch_dir):
    rates = read_table(spark, sf001, "county_rates")
    table = KeyedTable(spark, f"{scratch_dir}/rates", "census_id", "load_seq")
    table.upsert(rates.where(F.col("load_seq") % 2 == 1))
    table.upsert(rates.where(F.col("load_seq") % 2 == 0))
    table.upsert(rates.where(F.col("load_seq") % 2 == 1))
    assert_matches_sql(table.current(), sf001, loading.LATEST_COUNTY_RATES_SQL)


def test_latest_county_rates_job(spark, sf001):
    assert_matches_sql(loading.latest_county_rates(spark, sf001), sf001,
                       loading.LATEST_COUNTY_RATES_SQL)


def _split_table(spark, data_dir, table, folder, parts):
    """Writes the table as several files named <table>_<n>.parquet, oldest first."""
    df = read_table(spark, data_dir, table)
    pieces = df.randomSplit([1.0] * parts, seed=3)
    for i, piece in enumerate(pieces):
        tmp = f"{folder}/tmp_{i}"
        piece.coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(tmp, name), os.path.join(folder, f"{table}_{i}.parquet"))


def _stream_in_two_runs(spark, data_dir, table, job, scratch_dir):
    """Runs a streaming job, then adds files and restarts it on the same state."""
    staged = f"{scratch_dir}/source"
    early = f"{scratch_dir}/early"
    os.makedirs(staged)
    os.makedirs(early)
    _split_table(spark, data_dir, table, early, 4)
    files = sorted(f for f in os.listdir(early) if f.startswith(table))
    for f in files[:2]:
        shutil.copy(os.path.join(early, f), staged)
    state = f"{scratch_dir}/state"
    job(spark, staged, state_dir=state)
    for f in files[2:]:
        shutil.copy(os.path.join(early, f), staged)
    job(spark, staged, state_dir=state)
    return job(spark, staged, state_dir=state)


def test_inbound_weight_stream_survives_restart(spark, sf001, scratch_dir):
    got = _stream_in_two_runs(spark, sf001, "trust_edges", jobs.inbound_weight_stream, scratch_dir)
    assert_matches_sql(got, sf001, trust.INBOUND_WEIGHT_SQL)


def test_weighted_degrees_stream_survives_restart(spark, sf001, scratch_dir):
    got = _stream_in_two_runs(spark, sf001, "trust_edges", jobs.weighted_degrees_stream,
                              scratch_dir)
    assert_matches_sql(got, sf001, trust.WEIGHTED_DEGREES_SQL)


def test_trigram_stream_survives_restart(spark, sf001, scratch_dir):
    got = _stream_in_two_runs(spark, sf001, "trigram_counts", jobs.top_trigram_ratio_stream,
                              scratch_dir)
    assert_matches_sql(got, sf001, trigrams.TOP_TRIGRAM_RATIO_SQL)


SIMILAR_LATEST_SQL = jobs.SIMILAR_PAGES_LATEST_SQL


def test_similar_pages_stream_survives_restart(spark, sf001, scratch_dir):
    got = _stream_in_two_runs(spark, sf001, "similar_pages", jobs.similar_pages_stream_latest,
                              scratch_dir)
    assert_matches_sql(got, sf001, SIMILAR_LATEST_SQL)


@pytest.mark.parametrize("job,sql", [
    (jobs.inbound_weight_stream, trust.INBOUND_WEIGHT_SQL),
    (jobs.weighted_degrees_stream, trust.WEIGHTED_DEGREES_SQL),
    (jobs.top_trigram_ratio_stream, trigrams.TOP_TRIGRAM_RATIO_SQL),
    (jobs.similar_pages_stream_latest, SIMILAR_LATEST_SQL),
])
def test_stream_jobs_on_table_folder(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_stream_of_a_table_stored_as_a_folder(spark, sf0001, scratch_dir):
    table = f"{scratch_dir}/source/trust_edges.parquet"
    edges = read_table(spark, sf0001, "trust_edges")
    edges.where("src % 2 = 0").repartition(3).write.parquet(table)
    job = lambda: jobs.inbound_weight_stream(spark, f"{scratch_dir}/source",
                                             state_dir=f"{scratch_dir}/state")
    job()
    edges.where("src % 2 = 1 or src is null").repartition(2).write.mode("append").parquet(table)
    assert_matches_sql(job(), sf0001, trust.INBOUND_WEIGHT_SQL)
