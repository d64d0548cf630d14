"""Movie and cast reports: scores, prolific performers and collaborations.

Every job takes the session and a folder of Parquet tables and returns a
DataFrame.  Reference SQL constants beside a job state the same result in
plain SQL over the raw tables (registered as views under their table names);
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators.graph import steps_through_groups
from sheaf.operators.relational import cooccurring_pairs, top_k
from sheaf.operators.trees import fit_mean_split_trees
from sheaf.session import new_run_dir
from sheaf.sources.catalog import define_view
from sheaf.tables import read_table


def movie_score_proportion(spark: SparkSession, data_dir: str,
                           above: int = 50) -> DataFrame:
    """Percentage of movie rows whose score is strictly above ``above``.

    Null scores count in the denominator only; an empty table gives null.
    """
    movies = read_table(spark, data_dir, "movies")
    return movies.agg(F.try_divide(F.count_if(F.col("score") > above) * F.lit(100.0),
                                   F.count(F.lit(1))).alias("prop"))


MOVIE_SCORE_PROPORTION_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE score > 50) * 100.0 / count(*) END AS prop
FROM movies
"""


def top_scored_movies(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The ``k`` best-scoring movies: score descending (nulls last), name, id."""
    movies = read_table(spark, data_dir, "movies").select("movie_id", "name", "score")
    order = [F.col("score").desc_nulls_last(), F.col("name").asc_nulls_first(),
             F.col("movie_id").asc()]
    best = top_k(movies, order, k)
    return best.select("pos", F.col("movie_id").alias("id"), "name", "score")


TOP_SCORED_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, name ASC NULLS FIRST,
                                        movie_id) AS INTEGER) AS pos,
       movie_id AS id, name, score
FROM movies
ORDER BY pos
LIMIT 7
"""


def most_prolific_cast(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Performers with the most credit rows, with their smallest non-null name."""
    cast = read_table(spark, data_dir, "movie_cast")
    per_id = cast.groupBy("cast_id").agg(F.min("cast_name").alias("cast_name"),
                                         F.count(F.lit(1)).alias("movie_count"))
    order = [F.col("movie_count").desc(), F.col("cast_name").asc_nulls_first(),
             F.col("cast_id").asc()]
    return top_k(per_id, order, k).select("pos", "cast_id", "cast_name", "movie_count")


MOST_PROLIFIC_CAST_SQL = """
WITH per_id AS (
  SELECT cast_id, min(cast_name) AS cast_name, count(*) AS movie_count
  FROM movie_cast GROUP BY cast_id)
SELECT CAST(row_number() OVER (ORDER BY movie_count DESC, cast_name ASC NULLS FIRST,
                                        cast_id) AS INTEGER) AS pos,
       cast_id, cast_name, movie_count
FROM per_id ORDER BY pos LIMIT 5
"""


def top_average_cast(spark: SparkSession, data_dir: str, above: int = 50,
                     min_count: int = 3, k: int = 10) -> DataFrame:
    """Best average score over well-scored movies, among performers with enough."""
    movies = read_table(spark, data_dir, "movies").select("movie_id", "score")
    cast = read_table(spark, data_dir, "movie_cast")
    kept = cast.join(movies, "movie_id", "inner").where(F.col("score") > above)
    per_id = (kept.groupBy("cast_id")
              .agg(F.avg("score").alias("average_score"),
                   F.count(F.lit(1)).alias("_rows"),
                   F.min("cast_name").alias("cast_name"))
              .where(F.col("_rows") >= min_count))
    order = [F.col("average_score").desc(), F.col("cast_name").asc_nulls_first(),
             F.col("cast_id").asc()]
    return top_k(per_id, order, k).select("pos", "cast_id", "cast_name", "average_score")


TOP_AVERAGE_CAST_SQL = """
WITH kept AS (
  SELECT c.cast_id, c.cast_name, m.score
  FROM movie_cast c JOIN movies m ON c.movie_id = m.movie_id
  WHERE m.score > 50),
per_id AS (
  SELECT cast_id, avg(score) AS average_score, count(*) AS n, min(cast_name) AS cast_name
  FROM kept GROUP BY cast_id HAVING count(*) >= 3)
SELECT CAST(row_number() OVER (ORDER BY average_score DESC, cast_name ASC NULLS FIRST,
                                        cast_id) AS INTEGER) AS pos,
       cast_id, cast_name, average_score
FROM per_id ORDER BY pos LIMIT 10
"""


def collaboration_pairs(movies: DataFrame, cast: DataFrame, min_count: int = 3,
                        min_average: float = 40.0) -> DataFrame:
    """Pairs of performers sharing enough credits on well-scored movies.

    Credits join their movie first (credits without a movie drop out), then
    pair within each movie with the smaller cast id first.  ``movie_count`` is
    the number of credit-row pairs and ``average_movie_score`` the mean movie
    score over them, null scores skipped.
    """
    scored = cast.select("movie_id", "cast_id").join(
        movies.select("movie_id", "score"), "movie_id", "inner")
    pairs = cooccurring_pairs(scored, "movie_id", "cast_id", carry=["score"], least=min_count)
    weight = F.col("pair_rows")
    stats = (pairs.groupBy(F.col("member1").alias("cast_member_id1"),
                           F.col("member2").alias("cast_member_id2"))
             .agg(F.sum(weight).alias("movie_count"),
                  F.sum(F.col("score").cast("bigint") * weight).alias("_score_sum"),
                  F.sum(F.when(F.col("score").isNotNull(), weight)).alias("_scored")))
    stats = stats.withColumn("average_movie_score",
                             F.try_divide(F.col("_score_sum").cast("double"),
                                          F.col("_scored").cast("double")))
    return (stats.where((F.col("movie_count") >= min_count)
                        & (F.col("average_movie_score") >= min_average))
            .select("cast_member_id1", "cast_member_id2", "movie_count",
                    "average_movie_score"))


def good_collaboration(spark: SparkSession, data_dir: str, min_count: int = 3,
                       min_average: float = 40.0,
                       view_name: str = "good_collaboration") -> DataFrame:
    """Good collaboration pairs, published as a temporary view.

    The view's column description is produced with ``DESCRIBE`` so a caller
    can check the published shape.
    """
    movies = read_table(spark, data_dir, "movies")
    cast = read_table(spark, data_dir, "movie_cast")
    pairs = collaboration_pairs(movies, cast, min_count, min_average)
    define_view(pairs, view_name)
    return spark.table(view_name)


GOOD_COLLABORATION_SQL = """
WITH credits AS (
  SELECT c.movie_id, c.cast_id, m.score
  FROM movie_cast c JOIN movies m ON c.movie_id = m.movie_id)
SELECT a.cast_id AS cast_member_id1, b.cast_id AS cast_member_id2,
       count(*) AS movie_count, avg(a.score) AS average_movie_score
FROM credits a JOIN credits b ON a.movie_id = b.movie_id AND a.cast_id < b.cast_id
GROUP BY a.cast_id, b.cast_id
HAVING count(*) >= 3 AND avg(a.score) >= 40
"""


def collaboration_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of ``average_movie_score`` over all good pairs."""
    movies = read_table(spark, data_dir, "movies")
    cast = read_table(spark, data_dir, "movie_cast")
    pairs = collaboration_pairs(movies, cast)
    return pairs.agg(F.avg("average_movie_score").alias("avg_average_movie_score"))


COLLABORATION_MEAN_SQL = f"""
SELECT avg(average_movie_score) AS avg_average_movie_score
FROM ({GOOD_COLLABORATION_SQL}) pairs
"""


def best_collaborators(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Performers with the highest mean score over their good pairs.

    Each pair counts for both of its members; a member's name is the smallest
    non-null name over all of its credit rows.
    """
    movies = read_table(spark, data_dir, "movies")
    cast = read_table(spark, data_dir, "movie_cast")
    pairs = collaboration_pairs(movies, cast)
    sides = pairs.select(
        F.explode(F.array(F.col("cast_member_id1"), F.col("cast_member_id2"))).alias("cast_id"),
        "average_movie_score")
    scores = sides.groupBy("cast_id").agg(
        F.avg("average_movie_score").alias("collaboration_score"))
    names = cast.groupBy("cast_id").agg(F.min("cast_name").alias("cast_name"))
    named = scores.join(names, "cast_id", "left")
    order = [F.col("collaboration_score").desc(), F.col("cast_name").asc_nulls_first(),
             F.col("cast_id").asc()]
    return top_k(named, order, k).select("pos", "cast_id", "cast_name", "collaboration_score")


BEST_COLLABORATORS_SQL = f"""
WITH pairs AS ({GOOD_COLLABORATION_SQL}),
sides AS (
  SELECT cast_member_id1 AS cast_id, average_movie_score FROM pairs
  UNION ALL
  SELECT cast_member_id2 AS cast_id, average_movie_score FROM pairs),
scores AS (
  SELECT cast_id, avg(average_movie_score) AS collaboration_score FROM sides GROUP BY cast_id),
names AS (SELECT cast_id, min(cast_name) AS cast_name FROM movie_cast GROUP BY cast_id)
SELECT CAST(row_number() OVER (ORDER BY s.collaboration_score DESC, n.cast_name ASC NULLS FIRST,
                                        s.cast_id) AS INTEGER) AS pos,
       s.cast_id, n.cast_name, s.collaboration_score
FROM scores s LEFT JOIN names n ON s.cast_id = n.cast_id
ORDER BY pos LIMIT 5
"""


def lowest_budget_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie with the smallest known budget, ties to the smallest id."""
    movies = read_table(spark, data_dir, "movies").select("movie_id", "name", "budget")
    known = movies.where(F.col("budget").isNotNull())
    return known.orderBy(F.col("budget").asc(), F.col("movie_id").asc()).limit(1)


LOWEST_BUDGET_MOVIE_SQL = """
SELECT movie_id, name, budget FROM movies WHERE budget IS NOT NULL
ORDER BY budget, movie_id LIMIT 1
"""


def above_mean_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag movies whose popularity is strictly above the mean popularity.

    The mean is a scalar subquery: Spark runs the one-row aggregate as its own
    small job and inlines the value, so no join or single-partition step is
    needed.
    """
    movies = read_table(spark, data_dir, "movies").select("movie_id", "popularity")
    mean = movies.select(F.avg("popularity")).scalar()
    flag = F.when(F.col("popularity").isNull(), F.lit(None).cast("int")).otherwise(
        (F.col("popularity") > mean).cast("int"))
    return movies.select("movie_id", "popularity", flag.alias("above_mean"))


ABOVE_MEAN_POPULARITY_SQL = """
SELECT movie_id, popularity,
       CAST(popularity > (SELECT avg(popularity) FROM movies) AS INTEGER) AS above_mean
FROM movies
"""


MOVIE_MEASURES = ("score", "popularity", "rating", "votes", "wins_noms", "budget")


def movie_column_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each numeric movie measure, as numbers.

    One aggregation pass computes all twelve extents; ``stack`` then turns the
    single row into one row per measure.
    """
    movies = read_table(spark, data_dir, "movies")
    aggs = []
    for name in MOVIE_MEASURES:
        value = F.col(name).cast("double")
        aggs += [F.min(value).alias(f"min_{name}"), F.max(value).alias(f"max_{name}")]
    wide = movies.agg(*aggs)
    pieces = ", ".join(f"'{n}', min_{n}, max_{n}" for n in MOVIE_MEASURES)
    return wide.selectExpr(
        f"stack({len(MOVIE_MEASURES)}, {pieces}) AS (column_name, min_value, max_value)")


MOVIE_COLUMN_EXTENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, CAST(min({n}) AS DOUBLE) AS min_value, "
    f"CAST(max({n}) AS DOUBLE) AS max_value FROM movies"
    for n in MOVIE_MEASURES)


def cast_separation(spark: SparkSession, data_dir: str, start: int | None = None) -> DataFrame:
    """The fewest shared movies that connect each performer to ``start``.

    ``start`` is the performer with the most credits unless given.
    """
    cast = read_table(spark, data_dir, "movie_cast")
    if start is None:
        first = most_prolific_cast(spark, data_dir, 1).select("cast_id")
    else:
        first = spark.createDataFrame([(start,)], "cast_id long")
    return steps_through_groups(cast, "movie_id", "cast_id", first)


def performer_names(cast: DataFrame) -> DataFrame:
    """The most frequent name of every performer, without surrounding white space.

    Null and empty names don't count; ties go to the smallest name.
    """
    name = F.regexp_replace("cast_name", r"(?U)^\s+|\s+$", "")
    counts = (cast.groupBy("cast_id", "cast_name").agg(F.count("*").alias("times"))
              .groupBy("cast_id", F.when(name != "", name).alias("name"))
              .agg(F.sum("times").alias("times")))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("times"), "name")))
    return counts.groupBy("cast_id").agg(best["name"].alias("cast_name"))


def clean_movie_cast(spark: SparkSession, data_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """One credit per performer and movie, with one name per performer, written as a table.

    ``credit_rows`` says how many rows a credit had.  Credits of movies that the
    catalogue doesn't have are written beside them, unchanged.
    """
    cast = read_table(spark, data_dir, "movie_cast")
    known = read_table(spark, data_dir, "movies").select("movie_id")
    out = output_dir or new_run_dir(spark, "clean_movie_cast")
    cast.join(known, "movie_id", "left_anti").write.mode("overwrite").parquet(
        f"{out}/unknown_movies")
    credits = (cast.join(known, "movie_id", "left_semi").groupBy("movie_id", "cast_id")
               .agg(F.count("*").alias("credit_rows")))
    (credits.join(performer_names(cast), "cast_id", "left")
     .select("movie_id", "cast_id", "cast_name", "credit_rows")
     .write.mode("overwrite").parquet(f"{out}/credits"))
    return spark.read.parquet(f"{out}/credits")


CLEAN_MOVIE_CAST_SQL = r"""
WITH trimmed AS (SELECT cast_id, regexp_replace(cast_name, '^\s+|\s+$', '', 'g') AS name
                 FROM movie_cast),
counts AS (SELECT cast_id, name, count(*) AS n FROM trimmed WHERE name <> '' GROUP BY ALL),
names AS (SELECT cast_id, name FROM counts
          QUALIFY row_number() OVER (PARTITION BY cast_id ORDER BY n DESC, name) = 1)
SELECT c.movie_id, c.cast_id, any_value(names.name) AS cast_name, count(*) AS credit_rows
FROM movie_cast c LEFT JOIN names ON names.cast_id = c.cast_id
WHERE c.movie_id IN (SELECT movie_id FROM movies) GROUP BY c.movie_id, c.cast_id
"""


def good_rating_tree(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """A decision tree that tells well-rated movies from others, stored as a node table.

    Numbers split at their mean, the first genre by equality.
    """
    movies = read_table(spark, data_dir, "movies").withColumn("genre", F.get("genres", F.lit(0)))
    known = movies.dropna(subset=["is_good_rating", "score", "year", "budget", "genre"])
    nodes = fit_mean_split_trees(known, ["score", "year", "votes", "wins_noms", "budget"],
                                 "is_good_rating", max_depth, category="genre")
    return nodes.select("node", "depth", "feature", "threshold", "category", "rows", "prediction")
