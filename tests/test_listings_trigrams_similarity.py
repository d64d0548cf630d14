"""Checks against reference SQL over the test tables, plus small rows built here.

Rows built inside these tests (titles, names, texts, prices, brands) are made up
for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from sheaf.functions.cleaning import fingerprint_key, keyword_flag, threshold_flag
from sheaf.plans import listings, trigrams
from sheaf.sources.delimited import write_delimited
from sheaf.tables import read_table
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_trigram_ratio_from_text(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    counts = read_table(spark, data_dir, "trigram_counts")
    path = os.path.join(scratch_dir, "counts")
    write_delimited(counts, path, sep="\t")
    got = trigrams.top_trigram_ratio_from_text(spark, path, output_dir=scratch_dir)
    assert_matches_sql(got, data_dir, trigrams.TOP_TRIGRAM_RATIO_SQL)


def test_trigram_hand_case(spark):
    rows = [("a b c", 1990, 400, 20), ("a b c", 1991, 800, 20), ("a b c", 1992, 399, 15),
            ("x y z", 1990, None, 30)]
    df = spark.createDataFrame(rows, "trigram string, year int, occurrences long, books long")
    assert [tuple(r) for r in trigrams.top_ratios(df).collect()] == [(1, "a b c", 30.0)]


def test_cleaning_flags(spark):
    df = spark.createDataFrame([("100", "wholesale"), ("100.5", "SALE"), ("x", None),
                                (None, "Offers"), (" 1.20E+02 ", "salesman"), ("NaN", "offer")],
                               "price string, description string")
    got = [tuple(r) for r in df.select(threshold_flag(F.col("price"), 100),
                                       keyword_flag(F.col("description"),
                                                    listings.OFFER_WORDS)).collect()]
    assert got == [(0, 1), (1, 0), (None, None), (None, 0), (1, 1), (None, 1)]


def test_fingerprint_key(spark):
    df = spark.createDataFrame([(" Roltu & Co ",), ("co roltu",), ("ROLTU&CO",), ("!!",)], "b string")
    keys = [r[0] for r in df.select(fingerprint_key(F.col("b"))).collect()]
    assert keys == ["co roltu", "co roltu", "roltuco", ""]


def _sequential_reverse_filter(cands):
    kept, out = set(), []
    for src, dst, pos in cands:
        if (dst, src) in kept:
            continue
        kept.add((src, dst))
        out.append((src, dst, pos))
    return out


def test_keep_first_direction_matches_sequential(spark):
    from sheaf.operators.relational import keep_first_direction

    # Ordered candidates with reverse pairs, repeats and self-pairs.
    cands = [(1, 2, 1), (2, 1, 2), (1, 2, 3), (3, 3, 4), (3, 3, 5), (2, 1, 6), (4, 5, 7),
             (5, 4, 8), (5, 4, 9), (6, 7, 10), (6, 7, 11), (7, 6, 12)]
    df = spark.createDataFrame(cands, "source long, target long, seq long")
    got = keep_first_direction(df, "source", "target", [F.col("seq")])
    assert sorted(tuple(r) for r in got.collect()) == sorted(_sequential_reverse_filter(cands))
