"""Data preparation behind charts: heatmap cells, growth series, map bins, scales.

These jobs are row-wise expressions plus at most one aggregation; chart
domains that come from the data are scalar subqueries, which Spark evaluates
once as a small job and inlines as constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.scales import scale_linear, scale_log, scale_sqrt, threshold_bin
from sheaf.operators.relational import latest_by_key
from sheaf.session import new_run_dir
from sheaf.tables import GROWTH_YEARS, read_table

# Borough columns of the crime reports and the location names they stand for.
BOROUGHS = (("bronx", "Bronx"), ("brooklyn", "Brooklyn"), ("manhattan", "Manhattan"),
            ("queens", "Queens"), ("staten_island", "Staten Island"))

# The seven crime types of the reports, in their reporting spelling.
CRIME_TYPES = ("Murder", "Rape", "Robbery", "Felony Assault", "Burglary", "Grand Larceny",
               "Grand Larceny of Motor Vehicle")

# Upper bounds of the poverty-rate colour bins: bin = number of cuts <= rate.
POVERTY_CUTS = (1, 2, 3, 4, 5, 6, 7, 8, 9)


def _canonical_crime_type(col):
    spelling = F.create_map(*[x for t in CRIME_TYPES for x in (F.lit(t.lower()), F.lit(t))])
    return F.coalesce(F.try_element_at(spelling, F.lower(F.trim(col))), col)


def heatmap_cells(crime: DataFrame) -> DataFrame:
    """Unpivot borough columns and sum counts per crime type, year and borough.

    ``color_level`` is the cell's count over the largest count of any cell.
    """
    pieces = ", ".join(f"'{label}', {column}" for column, label in BOROUGHS)
    long = crime.select(_canonical_crime_type(F.col("crime_type")).alias("crime_type"), "year",
                        *[c for c, _ in BOROUGHS]).selectExpr(
        "crime_type", "year", f"stack({len(BOROUGHS)}, {pieces}) AS (location, cnt)")
    cells = long.groupBy("crime_type", "year", "location").agg(
        F.sum(F.col("cnt").cast("bigint")).alias("crime_count"))
    top = cells.select(F.max("crime_count")).scalar()
    return cells.withColumn("color_level",
                            F.try_divide(F.col("crime_count").cast("double"), top.cast("double")))


def crime_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap cells per crime type, year and borough, with a colour level."""
    return heatmap_cells(read_table(spark, data_dir, "crime_counts"))


_CRIME_CANON_SQL = "CASE lower(trim(crime_type)) " + " ".join(
    f"WHEN '{t.lower()}' THEN '{t}'" for t in CRIME_TYPES) + " ELSE crime_type END"

CRIME_HEATMAP_CELLS_SQL = f"""
WITH long AS (
  {" UNION ALL ".join(
      f"SELECT {_CRIME_CANON_SQL} AS crime_type, year, '{label}' AS location, {column} AS cnt "
      f"FROM crime_counts" for column, label in BOROUGHS)}),
cells AS (SELECT crime_type, year, location, CAST(sum(cnt) AS BIGINT) AS crime_count
          FROM long GROUP BY crime_type, year, location)
SELECT crime_type, year, location, crime_count,
       crime_count::DOUBLE / (SELECT max(crime_count) FROM cells) AS color_level
FROM cells
"""


def crime_year_slices(spark: SparkSession, data_dir: str, year: int = 2011,
                      output_dir: str | None = None) -> DataFrame:
    """Write heatmap cells partitioned by year and serve one year's slice.

    The read filters on the partition column, so only that year's folder is
    listed and scanned; colour levels stay relative to all years.
    """
    cells = crime_heatmap_cells(spark, data_dir)
    out = f"{output_dir or new_run_dir(spark, 'crime_cells')}/cells"
    cells.write.mode("overwrite").partitionBy("year").parquet(out)
    sliced = spark.read.schema(cells.schema).parquet(out).where(F.col("year") == year)
    return sliced.select("crime_type", F.col("year").cast("int"), "location", "crime_count",
                         "color_level")


CRIME_YEAR_SLICES_SQL = f"SELECT * FROM ({CRIME_HEATMAP_CELLS_SQL}) WHERE year = 2011"


def crime_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes per borough and per crime type in each year: the totals beside a year's heatmap."""
    cells = crime_heatmap_cells(spark, data_dir)
    sides = F.array(*(F.struct(F.lit(c).alias("total_of"), F.col(c).alias("label"))
                      for c in ("location", "crime_type")))
    return (cells.select(F.col("year").cast("int"), "crime_count", F.inline(sides))
            .groupBy("year", "total_of", "label").agg(F.sum("crime_count").alias("crime_count")))


CRIME_YEAR_TOTALS_SQL = f"""
WITH cells AS ({CRIME_HEATMAP_CELLS_SQL})
SELECT year, 'location' AS total_of, location AS label, CAST(sum(crime_count) AS BIGINT) AS crime_count
FROM cells GROUP BY year, location
UNION ALL
SELECT year, 'crime_type', crime_type, CAST(sum(crime_count) AS BIGINT)
FROM cells GROUP BY year, crime_type
"""


def _year_growth(i: int):
    """(change, base, growth_pct) expressions for the i-th growth year."""
    pop = F.col("population_2012")
    base = pop
    for y in GROWTH_YEARS[:i]:
        base = base + F.coalesce(F.col(f"growth.year_{y}"), F.lit(0))
    change = F.col(f"growth.year_{GROWTH_YEARS[i]}")
    pct = F.when(change.isNull() | pop.isNull() | F.col("growth").isNull() | (base == 0),
                 F.lit(None).cast("double")).otherwise(F.lit(100.0) * change / base)
    return change, base, pct


def _growth_years():
    """An array with the year, change, base and growth of every growth year."""
    structs = []
    for i, year in enumerate(GROWTH_YEARS):
        change, base, pct = _year_growth(i)
        structs.append(F.struct(F.lit(year).alias("year"), change.alias("change"),
                                base.alias("base"), pct.alias("growth_pct")))
    return F.array(*structs)


def growth_rows(areas: DataFrame) -> DataFrame:
    """One row per area and year: the change, the base before it and the growth.

    ``base`` is the 2012 population plus all earlier changes (null changes
    count as 0).  Each year's base is a plain sum of earlier struct fields, so
    no window or shuffle is needed.
    """
    rows = areas.select("area_id", F.inline(_growth_years()))
    return rows.select("area_id", F.col("year").cast("int"), "change", "base", "growth_pct")


def population_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly growth percentages per area from the base and nested changes."""
    return growth_rows(read_table(spark, data_dir, "area_population"))


POPULATION_GROWTH_RATES_SQL = " UNION ALL ".join(
    f"""SELECT area_id, {year} AS year, growth.year_{year} AS change,
       population_2012 {''.join(f' + coalesce(growth.year_{y}, 0)' for y in GROWTH_YEARS[:i])} AS base,
       CASE WHEN growth.year_{year} IS NULL OR population_2012 IS NULL OR growth IS NULL
              OR population_2012 {''.join(f' + coalesce(growth.year_{y}, 0)' for y in GROWTH_YEARS[:i])} = 0
            THEN NULL
            ELSE 100.0 * growth.year_{year} / (population_2012
                 {''.join(f' + coalesce(growth.year_{y}, 0)' for y in GROWTH_YEARS[:i])}) END
         AS growth_pct
FROM area_population""" for i, year in enumerate(GROWTH_YEARS))


def population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population in 2017: the 2012 base plus the five yearly changes."""
    areas = read_table(spark, data_dir, "area_population")
    total = F.col("population_2012")
    for year in GROWTH_YEARS:
        total = total + F.col(f"growth.year_{year}")
    return areas.select("area_id", "area_name", total.alias("population_2017"))


POPULATION_TOTALS_SQL = (
    "SELECT area_id, area_name, population_2012"
    + "".join(f" + growth.year_{y}" for y in GROWTH_YEARS)
    + " AS population_2017 FROM area_population")


def format_population_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels: the base population with thousands separators and the
    last year's growth as a percentage with two decimals."""
    areas = read_table(spark, data_dir, "area_population")
    _, _, last_pct = _year_growth(len(GROWTH_YEARS) - 1)
    rounded = F.round(last_pct, 2)
    rounded = F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)
    growth_label = F.when(last_pct.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string("%.2f%%", rounded))
    pop_label = F.when(F.col("population_2012").isNull(), F.lit(None).cast("string")).otherwise(
        F.format_number(F.col("population_2012"), 0))
    return areas.select("area_id", pop_label.alias("population_label"),
                        growth_label.alias("growth_label"))


FORMAT_POPULATION_LABELS_SQL = f"""
WITH g AS ({POPULATION_GROWTH_RATES_SQL})
SELECT a.area_id,
       CASE WHEN a.population_2012 IS NULL THEN NULL
            ELSE format('{{:,}}', a.population_2012) END AS population_label,
       CASE WHEN g.growth_pct IS NULL THEN NULL
            ELSE printf('%.2f%%', round(g.growth_pct, 2) + 0.0) END AS growth_label
FROM area_population a LEFT JOIN g ON a.area_id = g.area_id AND g.year = 2017
"""


def latest_rates(rates: DataFrame) -> DataFrame:
    """Current poverty rate per census id: the row with the greatest load_seq."""
    return latest_by_key(rates, "census_id", "load_seq", ["poverty"])


def county_poverty_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's current county poverty rate and its colour bin (0-9)."""
    areas = read_table(spark, data_dir, "area_population").select("area_id", "census_id")
    current = latest_rates(read_table(spark, data_dir, "county_rates")).drop("load_seq")
    joined = areas.join(current, "census_id", "left")
    return joined.select("area_id", "census_id", "poverty",
                         threshold_bin(F.col("poverty"), POVERTY_CUTS).alias("bin"))


COUNTY_POVERTY_BINS_SQL = """
WITH cur AS (SELECT census_id, arg_max(poverty, load_seq) AS poverty FROM county_rates
             GROUP BY census_id)
SELECT a.area_id, a.census_id, c.poverty,
       CASE WHEN c.poverty IS NULL THEN NULL ELSE
         CAST((c.poverty >= 1)::INT + (c.poverty >= 2)::INT + (c.poverty >= 3)::INT
              + (c.poverty >= 4)::INT + (c.poverty >= 5)::INT + (c.poverty >= 6)::INT
              + (c.poverty >= 7)::INT + (c.poverty >= 8)::INT + (c.poverty >= 9)::INT
              AS INTEGER) END AS bin
FROM area_population a LEFT JOIN cur c ON a.census_id = c.census_id
"""

# Fixed chart domains of the movie scatterplots.
WINS_DOMAIN = (0, 271)
BUDGET_DOMAIN = (50000, 200000000)
VOTES_DOMAIN = (32, 982571)
PLOT_Y = (380, 10)


def movie_scatter_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart coordinates of movie measures on linear, square-root and log scales."""
    movies = read_table(spark, data_dir, "movies")
    lo = movies.select(F.min("rating") - F.lit(0.5)).scalar()
    hi = movies.select(F.max("rating")).scalar()
    wins = F.col("wins_noms")
    label = F.when(F.col("is_good_rating") == 1, F.lit("good")).when(
        F.col("is_good_rating") == 0, F.lit("bad"))
    return movies.select(
        "movie_id",
        scale_linear(F.col("rating"), (lo, hi), (20, 400)).alias("x_rating"),
        scale_linear(wins, WINS_DOMAIN, PLOT_Y).alias("y_wins"),
        scale_sqrt(wins, WINS_DOMAIN, PLOT_Y).alias("y_wins_sqrt"),
        scale_log(wins, (1, WINS_DOMAIN[1]), PLOT_Y).alias("y_wins_log"),
        scale_linear(wins, WINS_DOMAIN, (10, 50)).alias("radius"),
        scale_linear(F.col("budget"), BUDGET_DOMAIN, PLOT_Y).alias("y_budget"),
        scale_linear(F.col("votes"), VOTES_DOMAIN, PLOT_Y).alias("y_votes"),
        label.alias("good_label"))


MOVIE_SCATTER_SCALES_SQL = """
WITH d AS (SELECT min(rating) - 0.5 AS a, max(rating) AS b FROM movies)
SELECT movie_id,
  CASE WHEN rating IS NULL THEN NULL WHEN d.b - d.a = 0 THEN 20
       ELSE 20 + (rating - d.a) / (d.b - d.a) * (400 - 20) END AS x_rating,
  380 + (wins_noms - 0) / (271 - 0) * (10 - 380) AS y_wins,
  380 + (sqrt(wins_noms) - 0) / (sqrt(271) - 0) * (10 - 380) AS y_wins_sqrt,
  380 + (ln(least(greatest(wins_noms, 1), 271)) - ln(1)) / (ln(271) - ln(1)) * (10 - 380)
    AS y_wins_log,
  10 + (wins_noms - 0) / (271 - 0) * (50 - 10) AS radius,
  380 + (budget - 50000) / (200000000 - 50000) * (10 - 380) AS y_budget,
  380 + (votes - 32) / (982571 - 32) * (10 - 380) AS y_votes,
  CASE is_good_rating WHEN 1 THEN 'good' WHEN 0 THEN 'bad' END AS good_label
FROM movies, d
"""


def eeg_channel_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from the origin of each reading's first two channels."""
    readings = read_table(spark, data_dir, "eeg_readings")
    return readings.select("reading_id", F.hypot("x0", "x1").alias("magnitude"))


EEG_CHANNEL_MAGNITUDE_SQL = """
SELECT reading_id, sqrt(x0 * x0 + x1 * x1) AS magnitude FROM eeg_readings
"""


def population_growth_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the growth line chart, with each area's own extremes.

    An area's years lie in one row, so its extremes need no shuffle; the shared
    axis needs one aggregation.
    """
    years = read_table(spark, data_dir, "area_population").select(
        "area_id", _growth_years().alias("years"))
    rates = F.transform("years", lambda y: y["growth_pct"])
    areas = years.select("area_id", "years", F.array_min(rates).alias("area_min"),
                         F.array_max(rates).alias("area_max"))
    lo, hi = (areas.select(f).scalar() for f in (F.min("area_min"), F.max("area_max")))
    points = areas.select("area_id", "area_min", "area_max", F.inline("years"))
    return points.select(
        "area_id", F.col("year").cast("int"), "growth_pct", "area_min", "area_max",
        (85.0 * (F.col("year") - GROWTH_YEARS[0])).alias("x"),
        scale_linear(F.col("growth_pct"), (lo, hi), (350, 0)).alias("y"))


POPULATION_GROWTH_LINES_SQL = f"""
WITH g AS ({POPULATION_GROWTH_RATES_SQL}),
a AS (SELECT area_id, year, growth_pct, min(growth_pct) OVER w AS area_min,
             max(growth_pct) OVER w AS area_max FROM g WINDOW w AS (PARTITION BY area_id)),
d AS (SELECT min(growth_pct) AS lo, max(growth_pct) AS hi FROM g)
SELECT area_id, year, growth_pct, area_min, area_max, 85.0::DOUBLE * (year - 2013) AS x,
       CASE WHEN growth_pct IS NULL THEN NULL WHEN lo = hi THEN 350
            ELSE 350 - 350 * (growth_pct - lo) / (hi - lo) END AS y
FROM a, d
"""
