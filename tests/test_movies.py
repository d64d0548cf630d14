"""Checks against reference SQL over the test tables, plus small rows built here.

Rows built inside these tests (titles, names, texts, prices, brands) are made up
for the tests.
"""

import os

import pytest

from sheaf.plans import movies as mv
from tests.oracle import assert_matches_sql

CASES = [
    (mv.movie_score_proportion, mv.MOVIE_SCORE_PROPORTION_SQL),
    (mv.top_scored_movies, mv.TOP_SCORED_MOVIES_SQL),
    (mv.most_prolific_cast, mv.MOST_PROLIFIC_CAST_SQL),
    (mv.top_average_cast, mv.TOP_AVERAGE_CAST_SQL),
    (mv.good_collaboration, mv.GOOD_COLLABORATION_SQL),
    (mv.collaboration_mean, mv.COLLABORATION_MEAN_SQL),
    (mv.best_collaborators, mv.BEST_COLLABORATORS_SQL),
    (mv.lowest_budget_movie, mv.LOWEST_BUDGET_MOVIE_SQL),
    (mv.above_mean_popularity, mv.ABOVE_MEAN_POPULARITY_SQL),
    (mv.movie_column_extents, mv.MOVIE_COLUMN_EXTENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movie_reports_match_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def _write_tables(spark, folder, movies_rows, cast_rows):
    from sheaf.tables import SCHEMAS

    movie_fields = SCHEMAS["movies"].fieldNames()
    full = [tuple(row.get(f) for f in movie_fields) for row in movies_rows]
    spark.createDataFrame(full, SCHEMAS["movies"]).write.parquet(f"{folder}/movies.parquet")
    spark.createDataFrame(cast_rows, SCHEMAS["movie_cast"]).write.parquet(
        f"{folder}/movie_cast.parquet")


def test_collaboration_pairs_hand_case(spark, scratch_dir):
    # Pair (1, 2) shares movies scored 30, 40 and 50: kept, count 3, average 40.
    # Pair (3, 4) shares two movies scored 90: too few.  Movie 9 is missing, so
    # its credits drop; the repeated credit of member 5 doubles its pairs.
    movies = [{"movie_id": i, "name": f"m{i}", "score": s, "votes": 1, "wins_noms": 0}
              for i, s in [(1, 30), (2, 40), (3, 50), (4, 90), (5, 90), (6, None)]]
    cast = [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "b"), (3, 1, "a"), (3, 2, "b"),
            (4, 3, "c"), (4, 4, "d"), (5, 3, "c"), (5, 4, "d"),
            (6, 5, "e"), (6, 5, "e"), (6, 6, "f"), (4, 5, "e"), (4, 6, "f"),
            (9, 1, "a"), (9, 2, "b")]
    _write_tables(spark, scratch_dir, movies, cast)
    rows = sorted(tuple(r) for r in mv.good_collaboration(spark, scratch_dir).collect())
    # (5, 6) has two row pairs on movie 6, whose null score is skipped, and one
    # on movie 4 scored 90: count 3, average 90.
    assert rows == [(1, 2, 3, 40.0), (5, 6, 3, 90.0)]
    from sheaf.tables import read_table
    pairs = mv.collaboration_pairs(read_table(spark, scratch_dir, "movies"),
                                   read_table(spark, scratch_dir, "movie_cast"),
                                   min_count=0, min_average=0)
    got = {(r[0], r[1]): (r[2], r[3]) for r in pairs.collect()}
    assert got[(3, 4)] == (2, 90.0)
    assert got[(3, 5)] == (1, 90.0)


def test_good_collaboration_view_is_published(spark, sf0001):
    df = mv.good_collaboration(spark, sf0001, view_name="collab_view_test")
    described = [r[0] for r in spark.sql("DESCRIBE collab_view_test").collect()]
    assert described == ["cast_member_id1", "cast_member_id2", "movie_count",
                         "average_movie_score"]
    assert df.count() == spark.table("collab_view_test").count()
