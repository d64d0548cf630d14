"""Forests give the same trees however their growth is dealt over tasks."""

import pytest
from pyspark.sql import functions as F

from sheaf.operators import forests


@pytest.fixture(scope="module")
def points(spark):
    """Points whose label is 1 where a and b are both high or both low; c says nothing."""
    a, b, c = (F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(1000)) / 1000 for name in "abc")
    return spark.range(600).select("id", a.alias("a"), b.alias("b"), c.alias("c"), F.pmod("id", F.lit(3)).alias("fold"),
                                   ((a > 0.5) == (b > 0.5)).cast("int").alias("y")).localCheckpoint()


def test_large_nodes_and_subtrees_make_one_forest(spark, points, scratch_dir):
    found = []
    for rows_in_task in (0, 100, 10_000):
        path = f"{scratch_dir}/{rows_in_task}"
        train = forests.training_rows(points, ["a", "b", "c"], "y", "id", 1)
        forests.fit_forest(train, path, 3, 6, 1, rows_in_task)
        forest = forests.load_forest(spark, path)
        twice = points.union(points)
        rows = forests.predict(forest, twice, ["a", "b", "c"], ["id", "y"]).orderBy("id").collect()
        assert len(rows) == 1200 and sum(r.y == r.prediction for r in rows) > 1080
        found.append((rows, forests.feature_importances(forest).round(9).tolist()))
    assert found[0] == found[1] == found[2]


def test_smaller_forests_are_scored_as_if_grown_alone(points):
    train = forests.training_rows(points, ["a", "b", "c"], "y", "id", 1, "fold")
    together = forests.cross_validate(train, 3, (1, 3), (1, 4), 1)
    assert together[1, 1] == pytest.approx(forests.cross_validate(train, 3, (1,), (1,), 1)[1, 1])
    assert together[3, 4] == pytest.approx(forests.cross_validate(train, 3, (3,), (4,), 1)[3, 4])
