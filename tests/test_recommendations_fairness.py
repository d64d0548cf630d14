"""Similar texts, next words, category prices, rater fairness and labels for new readings.

Texts, prices and ratings in these tests are made up.
"""

import os
import shutil

import pytest

from sheaf.operators.graph import fairness_and_goodness
from sheaf.operators.quantiles import exact_quantiles
from sheaf.plans import readings
from sheaf.streaming import jobs
from sheaf.tables import read_table


def test_quantiles_of_a_group_in_many_partitions(spark):
    values = spark.range(1001).selectExpr("'large' as name", "cast(id as double) as v", "2 as n").union(
        spark.sql("select * from values ('small', 10D, 1), ('small', 20D, 1), ('small', 40D, 1), "
                  "('small', null, 5), ('none', null, 1) as t(name, v, n)"))
    found = exact_quantiles(values.repartition(7), "name", "v", "n", {"low": 0.25, "mid": 0.5, "top": 1.0})
    assert {tuple(r) for r in found.collect()} == {("large", 250.0, 500.0, 1000.0),
                                                   ("small", 15.0, 20.0, 40.0)}


@pytest.mark.parametrize("edges_per_task", [1, 100])
def test_fairness_after_one_round(spark, edges_per_task):
    ratings = spark.createDataFrame([(1, 3, 1.0), (2, 3, 1.0), (4, 3, -1.0)],
                                    "src long, dst long, weight double")
    found = fairness_and_goodness(ratings, 1, edges_per_task=edges_per_task).collect()
    third = pytest.approx(1 / 3)
    assert {r.node: (r.goodness, r.fairness) for r in found} == {
        1: (None, pytest.approx(2 / 3)), 2: (None, pytest.approx(2 / 3)), 3: (third, None), 4: (None, third)}


def test_readings_are_labelled_once_over_restarts(spark, sf0001, scratch_dir):
    source, parts, state = (f"{scratch_dir}/{name}" for name in ("source", "parts", "state"))
    table = read_table(spark, sf0001, "eeg_readings")
    table.repartition(3).write.parquet(parts)
    os.makedirs(source)
    files = sorted(name for name in os.listdir(parts) if name.endswith(".parquet"))
    os.makedirs(f"{source}/eeg_readings.parquet")
    for name in files:
        shutil.copy(f"{parts}/{name}", f"{source}/eeg_readings.parquet/{name}")
        found = jobs.label_readings_stream(spark, source, state)
    held_out = readings.readings_with_split(spark, sf0001).where("split = 'test'")
    rows = found.collect()
    assert sorted(r.reading_id for r in rows) == sorted(r.reading_id for r in held_out.collect())
    assert all(0.5 <= r.probability <= 1 for r in rows)
    right = held_out.join(found, "reading_id").where("prediction = y").count()
    assert right > 0.5 * len(rows)
