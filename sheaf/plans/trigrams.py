"""N-gram corpus jobs: ratio rankings and quarantine of incomplete rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.operators.relational import top_k
from sheaf.session import new_run_dir
from sheaf.sources.delimited import read_delimited, read_tolerant, write_delimited
from sheaf.tables import SCHEMAS, read_table

TRIGRAM_SCHEMA: T.StructType = SCHEMAS["trigram_counts"]
MIN_OCCURRENCES = 400
MIN_BOOKS = 15


def frequent_rows(counts: DataFrame, min_occurrences: int = MIN_OCCURRENCES,
                  min_books: int = MIN_BOOKS) -> DataFrame:
    """Yearly rows with enough occurrences and books; a null in either fails."""
    return counts.where((F.col("occurrences") >= min_occurrences) & (F.col("books") >= min_books))


def ratio_per_trigram(kept: DataFrame) -> DataFrame:
    """Sum of occurrences over sum of books per trigram (repeated rows count)."""
    return kept.groupBy("trigram").agg(
        F.try_divide(F.sum("occurrences").cast("double"), F.sum("books").cast("double"))
        .alias("ratio"))


def ratio_order():
    """Ratio descending, then trigram in code-point order."""
    return [F.col("ratio").desc(), F.col("trigram").asc()]


def top_ratios(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` trigrams with the highest ratio, ties by trigram."""
    return top_k(ratio_per_trigram(frequent_rows(counts)), ratio_order(), k).select(
        "pos", "trigram", "ratio")


def top_trigram_ratio_from_text(spark: SparkSession, counts_path: str, k: int = 20,
                                output_dir: str | None = None) -> DataFrame:
    """Rank trigrams from tab-separated yearly count files and write the top ``k``.

    The files are read under the declared schema with unparsable fields as
    null; the result is written as tab-separated ``pos, trigram, ratio`` lines
    and returned read back.
    """
    counts = read_tolerant(spark, counts_path, TRIGRAM_SCHEMA, sep="\t")
    out = f"{output_dir or new_run_dir(spark, 'trigram_ratio')}/top"
    write_delimited(top_ratios(counts, k), out, sep="\t")
    schema = T.StructType([T.StructField("pos", T.IntegerType()),
                           T.StructField("trigram", T.StringType()),
                           T.StructField("ratio", T.DoubleType())])
    return read_delimited(spark, out, schema, sep="\t")


TOP_TRIGRAM_RATIO_SQL = """
WITH r AS (SELECT trigram, sum(occurrences)::DOUBLE / sum(books)::DOUBLE AS ratio
           FROM trigram_counts WHERE occurrences >= 400 AND books >= 15 GROUP BY trigram)
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, trigram) AS INTEGER) AS pos, trigram, ratio
FROM r ORDER BY pos LIMIT 20
"""


def trigram_ratio_per_row(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Each kept yearly row carrying its trigram's ratio; the top ``k`` rows.

    Every kept row repeats its trigram's ratio, as flattening a grouped bag
    does.  The ratio and the kept-row count come from one aggregation per
    trigram (pre-aggregated before the shuffle, so a trigram present
    everywhere is no hot spot); each trigram then stands for
    ``min(rows, k)`` identical rows, since no more of them can reach the top
    ``k``.
    """
    kept = frequent_rows(read_table(spark, data_dir, "trigram_counts"))
    per = kept.groupBy("trigram").agg(
        F.try_divide(F.sum("occurrences").cast("double"), F.sum("books").cast("double"))
        .alias("ratio"), F.count(F.lit(1)).alias("_rows"))
    rows = per.select("trigram", "ratio", F.explode(
        F.sequence(F.lit(1), F.least(F.col("_rows"), F.lit(k)).cast("int"))).alias("_copy"))
    return top_k(rows, ratio_order(), k).select("pos", "trigram", "ratio")


TRIGRAM_RATIO_PER_ROW_SQL = """
WITH kept AS (SELECT * FROM trigram_counts WHERE occurrences >= 400 AND books >= 15),
r AS (SELECT trigram, sum(occurrences) OVER w::DOUBLE / sum(books) OVER w::DOUBLE AS ratio
      FROM kept WINDOW w AS (PARTITION BY trigram))
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, trigram) AS INTEGER) AS pos, trigram, ratio
FROM r ORDER BY pos LIMIT 20
"""


def quarantine_trigram_rows(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Pass complete rows on and set rows with a missing field apart.

    One write splits the rows by status into ``status=passed`` (the table of
    complete rows) and ``status=quarantined`` folders; the result is every
    input row with its status.
    """
    counts = read_table(spark, data_dir, "trigram_counts")
    incomplete = F.col("year").isNull() | F.col("occurrences").isNull() | F.col("books").isNull()
    status = F.when(incomplete, F.lit("quarantined")).otherwise(F.lit("passed"))
    out = f"{output_dir or new_run_dir(spark, 'trigram_quarantine')}/rows"
    marked = counts.withColumn("status", status)
    marked.write.mode("overwrite").partitionBy("status").parquet(out)
    return spark.read.schema(marked.schema).parquet(out).select("trigram", "year", "occurrences", "books", "status")


QUARANTINE_TRIGRAM_ROWS_SQL = """
SELECT trigram, year, occurrences, books,
       CASE WHEN year IS NULL OR occurrences IS NULL OR books IS NULL THEN 'quarantined'
            ELSE 'passed' END AS status
FROM trigram_counts
"""


def trigram_peak_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """First year of every trigram, and the year of its largest share of all occurrences.

    Shares, unlike counts, don't favour the years from which more text survives.
    """
    counts = read_table(spark, data_dir, "trigram_counts").where("year is not null")
    yearly = counts.where("occurrences <> 0").groupBy("trigram", "year").agg(
        F.sum("occurrences").alias("occurrences"))
    totals = yearly.groupBy("year").agg(F.sum("occurrences").alias("total"))
    shares = yearly.join(totals, "year").select(
        "trigram", F.col("year").cast("int"),
        F.try_divide(F.col("occurrences").cast("double"), F.col("total").cast("double"))
        .alias("share"))
    best = F.max(F.struct("share", (-F.col("year")).alias("before")))
    return (shares.groupBy("trigram").agg(F.min("year").alias("first_year"), best.alias("best"))
            .select("trigram", "first_year", (-F.col("best.before")).alias("peak_year"),
                    F.col("best.share").alias("peak_share")))


TRIGRAM_PEAK_YEARS_SQL = """
WITH yearly AS (SELECT trigram, year, sum(occurrences) AS n FROM trigram_counts
                WHERE year IS NOT NULL AND occurrences <> 0 GROUP BY trigram, year),
shares AS (SELECT trigram, year, n::DOUBLE / (sum(n) OVER (PARTITION BY year))::DOUBLE AS share
           FROM yearly),
ranked AS (SELECT *, min(year) OVER (PARTITION BY trigram) AS first_year,
                  row_number() OVER (PARTITION BY trigram ORDER BY share DESC, year) AS place
           FROM shares)
SELECT trigram, first_year, year AS peak_year, share AS peak_share FROM ranked WHERE place = 1
"""


def next_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` likeliest words after every word and every two words, by all years' trigrams.

    Rows whose trigram isn't three words with a single space between them are
    left out.  Ties go to the smallest word.  Counts are summed for each context
    and word first, and each task keeps only its best ``k`` of a context before
    they are shuffled, so a very frequent context stays small.
    """
    words = F.split("trigram", " ")
    counts = (read_table(spark, data_dir, "trigram_counts").where("occurrences > 0")
              .select(words.alias("w"), "occurrences")
              .where((F.size("w") == 3) & ~F.array_contains("w", "")))
    after = (counts.groupBy(F.col("w")[0].alias("first"), F.col("w")[1].alias("second"),
                            F.col("w")[2].alias("next_word")).agg(F.sum("occurrences").alias("n"))
             .select("next_word", "n", F.explode(F.array(
                 F.concat_ws(" ", "first", "second"), F.col("second"))).alias("context"))
             .groupBy("context", "next_word").agg(F.sum("n").alias("n")))
    totals = after.groupBy("context").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("context").orderBy(F.col("n").desc(), F.col("next_word").asc())
    best = after.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k)
    return best.join(totals, "context").select(
        "context", "pos", "next_word", (F.col("n") / F.col("total")).alias("probability"))


NEXT_WORDS_SQL = """
WITH w AS (SELECT string_split(trigram, ' ') AS w, occurrences AS n FROM trigram_counts
           WHERE occurrences > 0),
c AS (SELECT unnest([w[1] || ' ' || w[2], w[2]]) AS context, w[3] AS next_word, n FROM w
      WHERE len(w) = 3 AND NOT list_contains(w, '')),
s AS (SELECT context, next_word, sum(n) AS n FROM c GROUP BY ALL)
SELECT context, CAST(row_number() OVER (PARTITION BY context ORDER BY n DESC, next_word) AS INTEGER)
         AS pos, next_word, n::DOUBLE / (sum(n) OVER (PARTITION BY context))::DOUBLE AS probability
FROM s QUALIFY pos <= 3
"""
