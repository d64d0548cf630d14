"""Full-text search over a text column: postings, term and proximity matches.

Matching works on tokens computed per row, so a document is never split
across tasks and no index has to be collected anywhere.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.text import fold_ascii_text, query_terms, tokens
from sheaf.operators.relational import top_k


def text_postings(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per token occurrence: ``id, pos, term`` (pos is 0-based)."""
    return docs.select(F.col(id_col).alias("id"),
                       F.posexplode(tokens(F.col(text_col))).alias("pos", "term"))


def count_term_matches(docs: DataFrame, text_col: str, term: str) -> DataFrame:
    """Number of rows whose text holds ``term`` as a whole token (ASCII case ignored)."""
    folded = fold_ascii_text(term)
    hit = F.exists(tokens(F.col(text_col)), lambda t: t == F.lit(folded))
    return docs.agg(F.count_if(hit).alias("count_overview"))


def near_matches(docs: DataFrame, id_col: str, text_col: str, a: str, b: str,
                 gap: int = 5) -> DataFrame:
    """Ids of rows where a token ``a`` and a token ``b`` have at most ``gap``
    tokens between them, in either order.

    Only occurrences of the two terms are kept.  Within a document, ordered by
    position, each occurrence looks back to the latest earlier occurrence of
    the other term; the closest pair of the two terms is always found that
    way, so no pairs of occurrences are formed.
    """
    fa, fb = fold_ascii_text(a), fold_ascii_text(b)
    hits = text_postings(docs, id_col, text_col).where(F.col("term").isin(fa, fb))
    before = Window.partitionBy("id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    last_a = F.max(F.when(F.col("term") == fa, F.col("pos"))).over(before)
    last_b = F.max(F.when(F.col("term") == fb, F.col("pos"))).over(before)
    dist = F.when(F.col("term") == fa, F.col("pos") - last_b).otherwise(F.col("pos") - last_a)
    if fa == fb:
        dist = F.col("pos") - last_a
    close = hits.select("id", dist.alias("d")).where(F.col("d").between(1, gap + 1))
    return close.select("id").distinct()


def document_frequency(docs: DataFrame, text_col: str) -> DataFrame:
    """Number of rows containing each folded term at least once."""
    distinct_terms = docs.select(F.explode(F.array_distinct(tokens(F.col(text_col)))).alias("term"))
    return distinct_terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_count"))


def best_matches(docs: DataFrame, id_col: str, text_col: str, query: str, k: int = 10,
                 saturation: float = 1.2, length_share: float = 0.75) -> DataFrame:
    """The ``k`` rows whose text matches the query best by BM25, with ``pos`` and ``score``.

    One term is enough to match.  A first pass counts the texts, their mean
    length and how many hold each term; the second scores them.  Scores that
    agree to nine significant digits tie, and ties go to the smaller id.
    """
    terms = query_terms(query)
    times_of = lambda term: F.size(F.filter("_tokens", lambda t: t == term))
    found = (docs.withColumn("_tokens", tokens(F.col(text_col)))
             .select(*docs.columns, F.size("_tokens").alias("_length"),
                     F.array(*map(times_of, terms)).cast("array<int>").alias("_times"))
             .where("_length > 0"))
    count, mean, *holding = found.agg(
        F.count("*"), F.avg("_length"),
        *(F.count_if(F.col("_times")[i] > 0) for i in range(len(terms)))).first()
    norm = saturation * (1 - length_share + length_share * F.col("_length") / F.lit(mean or 1.0))
    score = F.lit(0.0)
    for i, n in enumerate(holding):
        times = F.col("_times")[i]
        score += (math.log(1 + (count - n + 0.5) / (n + 0.5)) * (saturation + 1) * times
                  / (times + norm))
    scored = (found.where(F.exists("_times", lambda n: n > 0))
              .select(*docs.columns, score.alias("score")))
    order = [F.format_string("%.8e", "score").cast("double").desc(), F.col(id_col).asc()]
    return top_k(scored, order, k)
