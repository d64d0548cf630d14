"""Cleaning of marketplace listings: category columns, brands, price and offer flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.functions.cleaning import (bare_form, fill_missing, fingerprint_key, keyword_flag, parse_decimal,
                                      sound_key, split_parts, threshold_flag)
from sheaf.operators.graph import connected_components
from sheaf.operators.quantiles import exact_quantiles
from sheaf.session import new_run_dir
from sheaf.tables import read_table

# Words that mark a listing as an offer (case-sensitive substrings).
OFFER_WORDS = ("discount", "offer", "sale")
HIGH_PRICE = 100
MISSING_BRAND = "Unbranded"


def listing_flags(listings: DataFrame) -> DataFrame:
    """Adds ``high_priced`` and ``has_offer`` to the listings."""
    return listings.withColumns({
        "high_priced": threshold_flag(F.col("price"), HIGH_PRICE),
        "has_offer": keyword_flag(F.col("description"), OFFER_WORDS),
    })


def clean(listings: DataFrame, category_columns: int) -> DataFrame:
    """Category parts as columns, missing brands filled, and the two flags."""
    parts = split_parts(F.col("category_name"), "/")
    categories = [F.get(parts, i).alias(f"category_{i + 1}") for i in range(category_columns)]
    flagged = listing_flags(listings)
    return flagged.select("listing_id", *categories,
                          fill_missing(F.col("brand"), MISSING_BRAND).alias("brand"),
                          "high_priced", "has_offer")


def clean_listings(spark: SparkSession, data_dir: str,
                   output_dir: str | None = None) -> DataFrame:
    """Clean the listings and write them as a table.

    The number of category columns is the longest path's length, found by a
    one-row aggregate before the cleaning pass.
    """
    listings = read_table(spark, data_dir, "product_listings")
    depth = listings.select(F.max(F.size(split_parts(F.col("category_name"), "/")))).first()[0]
    cleaned = clean(listings, max(int(depth or 0), 1))
    out = f"{output_dir or new_run_dir(spark, 'clean_listings')}/listings"
    cleaned.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_PRICE_SQL = "CASE WHEN regexp_full_match(trim(price), " \
             "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') " \
             "THEN CAST(trim(price) AS DOUBLE) END"
_HIGH_SQL = f"CAST(({_PRICE_SQL}) > 100 AS INTEGER)"
_OFFER_SQL = ("CAST(contains(description, 'discount') OR contains(description, 'offer') "
              "OR contains(description, 'sale') AS INTEGER)")

CLEAN_LISTINGS_SQL = f"""
SELECT listing_id,
       string_split(category_name, '/')[1] AS category_1,
       string_split(category_name, '/')[2] AS category_2,
       string_split(category_name, '/')[3] AS category_3,
       string_split(category_name, '/')[4] AS category_4,
       coalesce(brand, 'Unbranded') AS brand,
       {_HIGH_SQL} AS high_priced,
       {_OFFER_SQL} AS has_offer
FROM product_listings
"""


def listing_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per value of each flag; per facet the counts add up to all listings."""
    flagged = listing_flags(read_table(spark, data_dir, "product_listings"))
    long = flagged.selectExpr(
        "stack(2, 'high_priced', high_priced, 'has_offer', has_offer) AS (facet, value)")
    return long.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("listings"))


LISTING_FACET_COUNTS_SQL = f"""
SELECT 'high_priced' AS facet, {_HIGH_SQL} AS value, count(*) AS listings
FROM product_listings GROUP BY 2
UNION ALL
SELECT 'has_offer' AS facet, {_OFFER_SQL} AS value, count(*) AS listings
FROM product_listings GROUP BY 2
"""


def brand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand spellings sharing a fingerprint key, for clusters of two or more.

    Rows are first counted per raw brand value, so the key and the cluster
    window only see one row per distinct spelling.
    """
    listings = read_table(spark, data_dir, "product_listings")
    per_value = (listings.where(F.col("brand").isNotNull())
                 .groupBy("brand").agg(F.count(F.lit(1)).alias("listings"))
                 .withColumn("cluster_key", fingerprint_key(F.col("brand"))))
    in_cluster = Window.partitionBy("cluster_key")
    sized = per_value.withColumn("cluster_values", F.count(F.lit(1)).over(in_cluster))
    return (sized.where((F.col("cluster_key") != "") & (F.col("cluster_values") >= 2))
            .select("cluster_key", "brand", "listings", "cluster_values"))


BRAND_CLUSTERS_SQL = """
WITH v AS (
  SELECT brand, count(*) AS listings,
         array_to_string(list_sort(list_distinct(list_filter(
           regexp_split_to_array(regexp_replace(lower(trim(brand)), '[^\\p{L}\\p{Nd}\\s]', '', 'g'),
                                 '\\s+'), lambda t: length(t) > 0))), ' ') AS cluster_key
  FROM product_listings WHERE brand IS NOT NULL GROUP BY brand),
c AS (SELECT *, count(*) OVER (PARTITION BY cluster_key) AS cluster_values FROM v)
SELECT cluster_key, brand, listings, cluster_values FROM c
WHERE cluster_key <> '' AND cluster_values >= 2
"""


def merged_brands(listings: DataFrame) -> DataFrame:
    """The commonest spelling for every brand, among those that sound alike: ``brand, merged_brand``.

    Ties go to the smallest spelling.  Brands without a letter or digit stay.
    """
    spellings = (listings.where(F.col("brand").isNotNull()).groupBy("brand")
                 .agg(F.count("*").alias("listings"))
                 .withColumn("sound", sound_key(F.col("brand"))))
    best = spellings.groupBy("sound").agg(
        F.min(F.struct(-F.col("listings"), "brand"))["brand"].alias("best"))
    return spellings.join(best, "sound").select(
        "brand", F.when(F.col("sound") == "", F.col("brand")).otherwise(F.col("best"))
        .alias("merged_brand"))


def merge_brand_spellings(spark: SparkSession, data_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Write the listings with a single name for brands that sound alike."""
    listings = read_table(spark, data_dir, "product_listings").select("listing_id", "brand")
    out = f"{output_dir or new_run_dir(spark, 'merged_brands')}/listings"
    (listings.join(merged_brands(listings), "brand", "left")
     .select("listing_id", "brand", "merged_brand").write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def slip_links(forms: DataFrame, least: int = 4) -> DataFrame:
    """Links between texts that one inserted, deleted or replaced character turns into each other.

    ``forms`` has distinct texts ``form``; those of fewer than ``least``
    characters have no links.  Returns hashes ``a`` and ``b``.  Texts that differ
    in the same place only are all linked to the smallest of them, which connects
    them without a link for each pair.
    """
    long = forms.where(F.length("form") >= least)
    i = F.col("i")
    cut = long.select("form", F.explode(F.sequence(F.lit(1), F.length("form"))).alias("i")).select(
        "form", "i", F.concat(F.substring("form", F.lit(1), i - 1),
                              F.substring("form", i + 1, F.length("form"))).alias("rest"))
    first = cut.groupBy("i", "rest").agg(F.min("form").alias("other"), F.count("*").alias("n"))
    replaced = cut.join(first.where("n > 1").drop("n"), ["i", "rest"]).select("form", "other")
    inserted = cut.select("form", "rest").distinct().join(
        long.select(F.col("form").alias("rest")), "rest").select("form", F.col("rest").alias("other"))
    return replaced.union(inserted).where("form <> other").select(
        F.xxhash64("form").alias("a"), F.xxhash64("other").alias("b"))


def misspelt_groups(listings: DataFrame) -> DataFrame:
    """Brand spellings that differ by a slip: ``brand``, ``listings`` and ``group_brand``.

    Spellings belong together when their letters and digits are equal, or when
    a chain of single slips leads from one to the other.  A group is named by its
    commonest spelling, ties to the smallest.  Brands that stand alone, null ones
    and those without a letter or digit are left out.
    """
    brands = (listings.where(F.col("brand").isNotNull()).groupBy("brand")
              .agg(F.count("*").alias("listings")).withColumn("form", bare_form(F.col("brand")))
              .where("form <> ''"))
    roots = connected_components(slip_links(brands.select("form").distinct()))
    grouped = (brands.withColumn("node", F.xxhash64("form")).join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    names = grouped.groupBy("root").agg(
        F.min(F.struct(-F.col("listings"), "brand"))["brand"].alias("group_brand"),
        F.count("*").alias("spellings"))
    return grouped.join(names.where("spellings > 1"), "root").select("brand", "listings", "group_brand")


def misspelt_brand_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of brands that differ by a missing space or a slip of one letter."""
    return misspelt_groups(read_table(spark, data_dir, "product_listings").select("brand"))


QUARTILES = {"lower_quartile": 0.25, "median_price": 0.5, "upper_quartile": 0.75}


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, priced listings and price quartiles of every category, at every level of the tree.

    A listing counts for each category on its path.  Listings are counted for
    each path and price first, so only different pairs are repeated for the
    levels.  Prices that are not finite numbers count as missing.
    """
    price = parse_decimal(F.col("price"))
    parts = split_parts(F.col("category_name"), "/")
    paths = (read_table(spark, data_dir, "product_listings").where(F.col("category_name").isNotNull())
             .groupBy("category_name", F.when(F.abs(price) < float("inf"), price).alias("price"))
             .agg(F.count("*").alias("n")))
    levels = paths.select("price", "n", parts.alias("parts"),
                          F.explode(F.sequence(F.lit(1), F.size(parts))).alias("level")).select(
        F.array_join(F.slice("parts", 1, F.col("level")), "/").alias("category"), "level", "price", "n")
    counts = levels.groupBy("category", "level").agg(
        F.sum("n").alias("listings"),
        F.sum(F.when(F.col("price").isNull(), 0).otherwise(F.col("n"))).alias("priced"))
    return counts.join(exact_quantiles(levels, "category", "price", "n", QUARTILES), "category", "left")


CATEGORY_PRICES_SQL = f"""
WITH p AS (SELECT string_split(category_name, '/') AS parts, {_PRICE_SQL} AS price
           FROM product_listings WHERE category_name IS NOT NULL),
l AS (SELECT parts, unnest(range(1, len(parts) + 1)) AS level,
             CASE WHEN isfinite(price) THEN price END AS price FROM p)
SELECT array_to_string(parts[1:level], '/') AS category, CAST(level AS INTEGER) AS level,
       count(*) AS listings, count(price) AS priced, quantile_cont(price, 0.25) AS lower_quartile,
       quantile_cont(price, 0.5) AS median_price, quantile_cont(price, 0.75) AS upper_quartile
FROM l GROUP BY 1, 2
"""
