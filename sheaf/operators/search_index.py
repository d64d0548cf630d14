"""A stored word index: built once, then searched without reading the texts.

The index has one row for each word of a text, with all its positions, in a
folder for each hash of the word.  A search reads the folders of its own words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.text import ordered_terms, tokens
from sheaf.operators.relational import top_k

FOLDERS = 64
POSTINGS = "term string, id long, places array<int>, length int, folder int"


def folder_of(term: str, folders: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(folders)).cast("int")


def store_index(docs: DataFrame, id_col: str, text_col: str, path: str, folders: int = FOLDERS) -> None:
    """Write the index of a text column to ``path``, with each text's number of words.

    Null and empty texts have no words.  Ids are integers and should be unique.
    """
    found = docs.select(F.col(id_col).cast("long").alias("id"), tokens(F.col(text_col)).alias("tokens"))
    postings = (found.select("id", F.size("tokens").alias("length"), F.posexplode("tokens").alias("pos", "term"))
                .groupBy("term", "id").agg(F.array_sort(F.collect_list("pos")).alias("places"),
                                           F.first("length").alias("length")))
    (postings.withColumn("folder", folder_of("term", folders))
     .repartition("folder", folder_of("id", 16)).sortWithinPartitions("folder", "term", "id")
     .write.partitionBy("folder").parquet(f"{path}/postings"))
    (found.where(F.size("tokens") > 0).agg(F.count("*").alias("texts"), F.avg(F.size("tokens")).alias("mean"),
                                           F.lit(folders).alias("folders")).write.parquet(f"{path}/totals"))


@dataclass(frozen=True)
class Search:
    """Words to find: anywhere, in a row (``phrase``), or two at most ``gap`` words apart."""

    terms: tuple[str, ...]
    phrase: bool = False
    gap: int | None = None

    @staticmethod
    def of(text: str) -> Search:
        """``"in quotes"`` is a phrase, ``a NEAR/5 b`` asks for nearness, and the rest for all words."""
        near = re.fullmatch(r"\s*(\S+)\s+NEAR/(\d+)\s+(\S+)\s*", text)
        if near:
            terms = (*ordered_terms(near[1]), *ordered_terms(near[3]))
            if len(terms) != 2:
                raise ValueError(f"NEAR takes two words: {text}")
            return Search(terms, gap=int(near[2]))
        quoted = re.fullmatch(r'\s*"(.*)"\s*', text, re.S)
        return Search(tuple(ordered_terms(quoted[1] if quoted else text)), phrase=bool(quoted))


def _postings(spark: SparkSession, path: str, terms: set[str]) -> DataFrame:
    """The postings of some words, from their folders only."""
    folders = spark.read.parquet(f"{path}/totals").first()["folders"]
    wanted = spark.createDataFrame([(t,) for t in sorted(terms)], "term string")
    held = [r[0] for r in wanted.select(folder_of("term", folders)).distinct().collect()]
    return spark.read.schema(POSTINGS).parquet(f"{path}/postings").where(
        F.col("folder").isin(held) & F.col("term").isin(sorted(terms)))


def find(spark: SparkSession, path: str, search: Search) -> DataFrame:
    """The ``id`` of each text that matches; a search without words matches none."""
    terms = sorted(set(search.terms))
    places = {term: f"places_{i}" for i, term in enumerate(terms)}
    found = _postings(spark, path, set(terms)).groupBy("id").agg(
        F.count("*").alias("held"),
        *(F.first(F.when(F.col("term") == term, F.col("places")), ignorenulls=True).alias(name)
          for term, name in places.items())).where((F.col("held") == len(terms)) & (F.col("held") > 0))
    if search.gap is not None:
        first, second = (F.col(places[term]) for term in search.terms)
        found = found.where(F.exists(first, lambda a: F.exists(
            second, lambda b: F.abs(a - b).between(1, search.gap + 1))))
    elif search.phrase and terms:
        # Where the phrase would have to start, by each of its words.
        def starts(i: int) -> Column:
            return F.transform(places[search.terms[i]], lambda place: place - i)

        common = reduce(F.array_intersect, map(starts, range(len(search.terms))))
        found = found.where(F.size(common) > 0)
    return found.select("id")


def find_all(spark: SparkSession, path: str, searches: list[str]) -> DataFrame:
    """The matches of each search: its place in the list, from 1, and ``id``."""
    found = spark.createDataFrame([], "search int, id long")
    for place, text in enumerate(searches, 1):
        found = found.union(find(spark, path, Search.of(text)).select(F.lit(place), "id"))
    return found


def ranked(spark: SparkSession, path: str, query: str, k: int = 10, saturation: float = 1.2,
           length_share: float = 0.75) -> DataFrame:
    """The ``k`` texts that match the words of ``query`` best by BM25: ``pos``, ``id``, ``score``."""
    totals = spark.read.parquet(f"{path}/totals").first()
    postings = _postings(spark, path, set(ordered_terms(query)))
    holding = postings.groupBy("term").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (totals["texts"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    times = F.size("places")
    norm = saturation * (1 - length_share + length_share * F.col("length") / F.lit(totals["mean"] or 1.0))
    scored = (postings.join(holding, "term").groupBy("id")
              .agg(F.sum(rarity * (saturation + 1) * times / (times + norm)).alias("score")))
    return top_k(scored, [F.format_string("%.8e", "score").cast("double").desc(), F.col("id").asc()], k)
