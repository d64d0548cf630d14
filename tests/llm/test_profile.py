"""The language mix of a corpus, on texts made up for the tests and on the test tables."""

import os

import duckdb
import pytest

from sheaf.llm.profile import CORPUS_LANGUAGE_MIX_SQL, corpus_language_mix, language_mix


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [("en", "a", "Red  fox, red"), ("en", "a", None), ("fr", "a", "oui"), ("fr", "a ", "　\n "),
         (None, "a", "a b -"), (None, None, ""), (None, None, "")],
        "lang string, source string, text string")
    assert {tuple(r) for r in language_mix(docs).collect()} == {
        ("en", "a", 2, 3, 3 / 7), ("fr", "a", 1, 1, 1 / 7), ("fr", "a ", 1, 0, 0.0),
        (None, "a", 1, 3, 3 / 7), (None, None, 2, 0, 0.0)}
    assert [r.word_share for r in language_mix(docs.where("text = ''")).collect()] == [None]
    assert language_mix(docs.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'")
    key = lambda row: tuple(str(v) for v in row[:2])
    expected = sorted(con.execute(CORPUS_LANGUAGE_MIX_SQL).fetchall(), key=key)
    found = sorted((tuple(r) for r in corpus_language_mix(spark, data_dir).collect()), key=key)
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in expected])
