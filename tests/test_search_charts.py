"""Checks against reference SQL over the test tables, plus small rows built here.

Rows built inside these tests (titles, names, texts, prices, brands) are made up
for the tests.
"""

import os

import pytest

from sheaf.operators import text
from sheaf.plans import charts


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, body string")


def test_term_match_is_whole_token(spark):
    docs = _docs(spark, ["Fight!", "fighting", "prize-fight", None, ""])
    assert text.count_term_matches(docs, "body", "fight").first()[0] == 2


def test_near_match_gap(spark):
    docs = _docs(spark, ["love a b c d e story", "love a b c d e f story", "Story, love",
                         "love love", "story"])
    got = sorted(r.id for r in text.near_matches(docs, "id", "body", "love", "story").collect())
    assert got == [0, 2]
    same = sorted(r.id for r in text.near_matches(docs, "id", "body", "love", "love").collect())
    assert same == [3]


def test_postings_fold_ascii_only(spark):
    docs = _docs(spark, ["Zoë LOVE été,x"])
    rows = [(r.pos, r.term) for r in text.text_postings(docs, "id", "body").collect()]
    assert rows == [(0, "zoë"), (1, "love"), (2, "été"), (3, "x")]


def test_scales_and_bins(spark):
    from pyspark.sql import functions as F

    from sheaf.functions.scales import scale_linear, scale_log, threshold_bin

    df = spark.createDataFrame([(0.0,), (10.0,), (1000.0,), (None,)], "v double")
    logs = [r[0] for r in df.select(scale_log(F.col("v"), (1, 100), (0, 1))).collect()]
    assert logs[:3] == pytest.approx([0.0, 0.5, 1.0]) and logs[3] is None
    flat = df.select(scale_linear(F.col("v"), (5, 5), (7, 9))).collect()
    assert [r[0] for r in flat] == [7.0, 7.0, 7.0, None]
    rates = spark.createDataFrame([(0.5,), (1.0,), (8.9,), (9.0,), (None,)], "p double")
    bins = [r[0] for r in rates.select(threshold_bin(F.col("p"), range(1, 10))).collect()]
    assert bins == [0, 1, 8, 9, None]


def test_growth_hand_case(spark):
    from sheaf.tables import SCHEMAS

    rows = [(1, "01001", "a", 100, (10, -11, None, 0, 5)), (2, None, "b", None, None)]
    areas = spark.createDataFrame(rows, SCHEMAS["area_population"])
    got = {(r.area_id, r.year): (r.change, r.base, r.growth_pct)
           for r in charts.growth_rows(areas).collect()}
    assert got[(1, 2013)] == (10, 100, 10.0)
    assert got[(1, 2014)] == (-11, 110, -10.0)
    assert got[(1, 2015)] == (None, 99, None)
    assert got[(1, 2017)] == (5, 99, pytest.approx(100 * 5 / 99))
    assert got[(2, 2013)] == (None, None, None)
