"""Catalogue jobs: separation, clean credits, trees, groups, search and predictions.

Rows built inside these tests (names, brands, texts, movies) are made up for the tests.
"""

import math
import os
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.functions.cleaning import sound_key
from sheaf.operators import graph
from sheaf.operators.profile import profile_columns
from sheaf.operators.text import best_matches
from sheaf.operators.trees import fit_mean_split_trees
from sheaf.plans import listings, movies, ratings, readings
from sheaf.sources.delimited import read_inferred, write_delimited
from sheaf.sources.upsert import append_new_rows
from sheaf.tables import read_table
from tests.oracle import assert_matches_sql


def _distances(neighbours, start):
    found, queue = {start: 0}, deque([start])
    while queue:
        at = queue.popleft()
        for other in neighbours[at]:
            if other not in found:
                found[other] = found[at] + 1
                queue.append(other)
    return found


def test_steps_through_shared_groups(spark):
    casts = {1: [1, 2], 2: [2, 3], 3: [3, 1, 5], 4: [5, 6], 5: [7], 6: [1, 1]}
    rows = [(movie, who) for movie, cast in casts.items() for who in cast]
    start = spark.createDataFrame([(1,)], "who long")
    steps = graph.steps_through_groups(spark.createDataFrame(rows, "movie long, cast long"),
                                       "movie", "cast", start)
    assert dict(map(tuple, steps.collect())) == {1: 0, 2: 1, 3: 1, 5: 1, 6: 2, 7: None}


def test_cast_separation_matches_a_plain_search(spark, sf0001):
    members, neighbours = defaultdict(set), defaultdict(set)
    credits = read_table(spark, sf0001, "movie_cast").select("movie_id", "cast_id").collect()
    for movie, who in credits:
        members[movie].add(who)
    for cast in members.values():
        for who in cast:
            neighbours[who] |= cast
    start = movies.most_prolific_cast(spark, sf0001, 1).first().cast_id
    found = _distances(neighbours, start)
    steps = dict(map(tuple, movies.cast_separation(spark, sf0001).collect()))
    assert steps == {who: found.get(who) for who in {c.cast_id for c in credits}}


def test_one_name_for_each_performer(spark):
    rows = [(1, "Ann Lee "), (1, "Ann Lee"), (1, "ANN LEE"), (1, None), (2, " "), (2, None),
            (3, "B"), (3, "A")]
    names = movies.performer_names(spark.createDataFrame(rows, "cast_id long, cast_name string"))
    assert dict(map(tuple, names.collect())) == {1: "Ann Lee", 2: None, 3: "A"}


def test_group_metrics_worked_example(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (4, 5), (6, 6), (7, None), (1, 2)],
                                  "src long, dst long")
    found = {r.group_id: (r.nodes, r.diameter, r.average_path_length)
             for r in graph.group_path_metrics(edges).collect()}
    assert found == {1: (3, 2, pytest.approx(4 / 3)), 4: (2, 1, 1.0), 6: (1, 0, None)}
    assert graph.group_path_metrics(edges.where("src > 9")).count() == 0


def _entropy(labels):
    return -sum(n / len(labels) * math.log2(n / len(labels)) for n in Counter(labels).values())


def _grow(rows, node, depth, max_depth, out):
    """A tree by plain recursion; rows are (label, numbers, category)."""
    labels = [r[0] for r in rows]
    tests = []
    for i in range(len(rows[0][1])):
        mean = sum(r[1][i] for r in rows) / len(rows)
        tests.append((f"n{i}", mean, None, [r[1][i] <= mean for r in rows]))
    for value in sorted({r[2] for r in rows}):
        tests.append(("kind", None, value, [r[2] == value for r in rows]))
    scored = []
    for test in tests:
        left = [y for y, side in zip(labels, test[3]) if side]
        right = [y for y, side in zip(labels, test[3]) if not side]
        if left and right:
            scored.append((_entropy(labels) - (len(left) * _entropy(left) + len(right)
                                               * _entropy(right)) / len(rows), test))
    counts = Counter(labels)
    prediction = min(counts, key=lambda y: (-counts[y], y))
    if len(counts) == 1 or depth == max_depth or not scored:
        out[node] = (depth, None, None, None, len(rows), prediction)
        return
    best = max(gain for gain, _ in scored)
    name, mean, value, side = next(test for gain, test in scored if gain >= best - 1e-12)
    out[node] = (depth, name, mean and pytest.approx(mean), value, len(rows), prediction)
    _grow([r for r, s in zip(rows, side) if s], 2 * node, depth + 1, max_depth, out)
    _grow([r for r, s in zip(rows, side) if not s], 2 * node + 1, depth + 1, max_depth, out)


def test_category_tree_matches_plain_recursion(spark):
    random = np.random.default_rng(3)
    rows = []
    for _ in range(300):
        a, b, kind = int(random.integers(20)), int(random.integers(5)), "abcd"[random.integers(4)]
        rows.append((int((kind == "c") ^ (a > 12) ^ (random.random() < 0.1)), (a, b), kind))
    df = spark.createDataFrame([(y, *numbers, kind) for y, numbers, kind in rows],
                               "y int, n0 int, n1 int, kind string")
    expected = {}
    _grow(rows, 1, 0, 5, expected)
    nodes = fit_mean_split_trees(df, ["n0", "n1"], "y", max_depth=5, category="kind").collect()
    assert {r.node: (r.depth, r.feature, r.threshold, r.category, r.rows, r.prediction)
            for r in nodes} == expected


def test_split_among_very_many_values(spark):
    df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 'often', if(id % 50 = 1, null, concat('rare ', id))) as kind",
        "cast(id % 3 = 0 as int) as y")
    nodes = {r.node: r for r in fit_mean_split_trees(df, [], "y", 3, category="kind").collect()}
    assert (nodes[1].feature, nodes[1].category) == ("kind", "often")
    assert {k: (r.rows, r.prediction) for k, r in nodes.items() if k > 1} == {2: (2000, 1), 3: (4000, 0)}


def test_good_rating_tree_sizes_add_up(spark, sf001):
    nodes = {r.node: r for r in movies.good_rating_tree(spark, sf001).collect()}
    for k, node in nodes.items():
        if node.feature is None:
            assert 2 * k not in nodes and node.threshold is None and node.category is None
        else:
            assert nodes[2 * k].rows + nodes[2 * k + 1].rows == node.rows
            assert (node.feature == "genre") == (node.category is not None)
            assert (node.feature == "genre") == (node.threshold is None)


def test_sound_keys(spark):
    pairs = {"Robert": "R163", "RUPERT ": "R163", "Ashcraft": "A261", "Tymczak": "T522",
             "Pfister": "P236", "L'Oréal 24": "loréal 24", "--": "", " Ann  Lee": "A500 L000"}
    df = spark.createDataFrame([(k, v) for k, v in pairs.items()], "brand string, key string")
    for row in df.select("brand", "key", sound_key(F.col("brand")).alias("found")).collect():
        assert row.found == row.key, row.brand


def test_merged_brands_are_stable(spark, sf001):
    rows = [(1, "Robert"), (2, "Robert"), (3, "RUPERT "), (4, None), (5, "!"), (6, "?")]
    df = spark.createDataFrame(rows, "listing_id long, brand string")
    merged = dict(map(tuple, listings.merged_brands(df).collect()))
    assert merged == {"Robert": "Robert", "RUPERT ": "Robert", "!": "!", "?": "?"}
    once = listings.merge_brand_spellings(spark, sf001)
    assert once.count() == read_table(spark, sf001, "product_listings").count()
    again = listings.merged_brands(once.select(F.col("merged_brand").alias("brand")))
    assert again.where("brand <> merged_brand").isEmpty()


def test_predicted_ratings_match_least_squares(spark, sf001):
    names = ratings.RATING_FEATURES
    rows = read_table(spark, sf001, "movies").toPandas()
    known = rows.dropna(subset=["rating", "score", "budget"])
    design = np.column_stack([np.ones(len(known)), known[names].astype(float)])
    scale = design.std(axis=0) + (design.std(axis=0) == 0)
    weights = np.linalg.lstsq(design / scale, known["rating"], rcond=None)[0] / scale
    missing = rows[rows["rating"].isna()].set_index("movie_id")
    found = ratings.predict_missing_ratings(spark, sf001).collect()
    assert {r.movie_id for r in found} == set(missing.index)
    for row in found:
        values = missing.loc[row.movie_id, names].astype(float).to_numpy()
        if np.isnan(values).any():
            assert row.predicted_rating is None
        else:
            assert row.predicted_rating == pytest.approx(weights[0] + values @ weights[1:])


def test_profile_of_a_headed_text_file(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/readings"
    write_delimited(read_table(spark, sf001, "eeg_readings"), path, header=True)
    assert_matches_sql(readings.profile_readings_file(spark, path), sf001,
                       readings.PROFILE_READINGS_SQL)


def test_profile_kinds(spark, scratch_dir):
    rows = [("1.0", "1", "1E7", "x"), ("2.0", "2", "NaN", "2"), ("6.0", "3", "5", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    write_delimited(df.coalesce(1), f"{scratch_dir}/t", header=True)
    found = {r.column_name: tuple(r)[1:] for r in
             profile_columns(read_inferred(spark, f"{scratch_dir}/t")).collect()}
    assert found["a"] == ("decimal", 3, 1.0, 6.0, 3.0, pytest.approx(2.6458, abs=1e-4))
    assert found["b"][:2] == ("integer", 3)
    assert found["c"][:4] == ("decimal", 3, 5.0, 1e7)
    assert found["d"] == ("text", 2, None, None, None, None)


def test_search_ignores_case_order_and_repetition(spark, sf001):
    docs = read_table(spark, sf001, "movies").select("movie_id", "overview")
    first = best_matches(docs, "movie_id", "overview", "love story").collect()
    assert first == best_matches(docs, "movie_id", "overview", "STORY, Love love!").collect()
    assert len(first) == 10
    assert best_matches(docs, "movie_id", "overview", "...").count() == 0


def test_history_by_month_appends_only_new_rows(spark, scratch_dir):
    rows = spark.sql("""SELECT * FROM VALUES (1, TIMESTAMP '2014-03-01'), (2, TIMESTAMP '2014-04-01'),
                        (3, NULL), (3, NULL), (NULL, TIMESTAMP '2014-03-01') AS t(id, at)""")
    target = f"{scratch_dir}/history"
    assert append_new_rows(rows.where("id = 1"), target, month_of="at") == 1
    assert append_new_rows(rows, target, month_of="at") == 3
    assert append_new_rows(rows, target, month_of="at") == 0
    assert spark.read.parquet(target).count() == 4
