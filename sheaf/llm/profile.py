"""What a corpus consists of: documents and words for each language and source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.tables import read_table


def language_mix(docs: DataFrame) -> DataFrame:
    """``documents``, ``words`` and ``word_share`` for every ``lang`` and ``source`` that occur.

    Null is a language and a source of its own.  A word is a run of characters
    other than Unicode white space; null and empty texts have none.  Equal texts
    count each time.  Shares are null when no text has a word.  A table without
    rows gives none.
    """
    # One letter for each word, then only the letters: long texts are never split into arrays.
    letters = F.regexp_replace(F.regexp_replace("text", r"(?U)\S+", "w"), r"(?U)\s+", "")
    per = docs.select("lang", "source", F.coalesce(F.length(letters), F.lit(0)).alias("n")).groupBy(
        "lang", "source").agg(F.count("*").alias("documents"), F.sum("n").alias("words"))
    total = F.sum("words").over(Window.partitionBy(F.lit(0)))
    return per.withColumn("word_share", F.try_divide(F.col("words").cast("double"), total.cast("double")))


def corpus_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, words and share of all words for each language and source."""
    return language_mix(read_table(spark, data_dir, "documents").select("lang", "source", "text"))


# Every character with the Unicode property White_Space.
_WORD_SQL = (r"[^\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}"
             r"\x{3000}]+")

CORPUS_LANGUAGE_MIX_SQL = f"""
WITH c AS (SELECT lang, source, count(*) AS documents,
                  CAST(coalesce(sum(len(regexp_extract_all(text, '{_WORD_SQL}'))), 0) AS BIGINT) AS words
           FROM documents GROUP BY lang, source)
SELECT lang, source, documents, words, words::DOUBLE / nullif(sum(words) OVER (), 0) AS word_share
FROM c
"""
