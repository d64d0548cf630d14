"""Trust-network jobs: who rates whom, with signed integer weights.

The edge table is large and skewed (one hub receives a large share of all
ratings), so every job aggregates per node with map-side partial aggregation
and never joins the raw edges with themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.operators import graph
from sheaf.operators.relational import nodes_of
from sheaf.operators.sketches import estimated_path_metrics
from sheaf.session import new_run_dir
from sheaf.sources.delimited import read_delimited, read_edges, write_delimited
from sheaf.tables import read_table

# Schema of a headerless rating edge list: rater, rated node, weight.
EDGE_TEXT_SCHEMA = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("weight", T.LongType()),
])


def inbound_weight_from_text(spark: SparkSession, edges_path: str,
                             output_dir: str | None = None) -> DataFrame:
    """Total incoming weight per rated node, from and to tab-separated text.

    Reads a headerless ``src, dst, weight`` edge list (a malformed number
    fails the job), sums weights per target, writes ``node<TAB>weight_sum``
    lines and returns them read back under their declared schema.
    """
    edges = read_edges(spark, edges_path, EDGE_TEXT_SCHEMA, sep="\t")
    sums = graph.inbound_weight(edges)
    out = f"{output_dir or new_run_dir(spark, 'inbound_weight')}/weight_sums"
    write_delimited(sums, out, sep="\t")
    schema = T.StructType([T.StructField("node", T.LongType()),
                           T.StructField("weight_sum", T.LongType())])
    return read_delimited(spark, out, schema, sep="\t")


INBOUND_WEIGHT_SQL = """
SELECT dst AS node, CAST(sum(weight) AS BIGINT) AS weight_sum FROM trust_edges GROUP BY dst
"""


def degree_difference_histogram_from_text(spark: SparkSession, edges_path: str,
                                          output_dir: str | None = None) -> DataFrame:
    """Nodes per value of out-degree minus in-degree, from and to tab-separated text."""
    edges = read_edges(spark, edges_path, EDGE_TEXT_SCHEMA, sep="\t")
    hist = graph.value_histogram(graph.degree_difference(edges), "diff", "node_count")
    out = f"{output_dir or new_run_dir(spark, 'degree_histogram')}/histogram"
    write_delimited(hist, out, sep="\t")
    schema = T.StructType([T.StructField("diff", T.LongType()),
                           T.StructField("node_count", T.LongType())])
    return read_delimited(spark, out, schema, sep="\t")


DEGREE_DIFFERENCE_SQL = """
SELECT node, CAST(sum(d) AS BIGINT) AS diff FROM (
  SELECT src AS node, 1 AS d FROM trust_edges
  UNION ALL SELECT dst AS node, -1 AS d FROM trust_edges) GROUP BY node
"""

DEGREE_DIFFERENCE_HISTOGRAM_SQL = f"""
SELECT diff, count(*) AS node_count FROM ({DEGREE_DIFFERENCE_SQL}) GROUP BY diff
"""


def degree_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree minus in-degree per node, counting every rating row."""
    return graph.degree_difference(read_table(spark, data_dir, "trust_edges"))


def weighted_degrees(spark: SparkSession, data_dir: str, min_weight: int = 5) -> DataFrame:
    """Weighted degrees over deduplicated ratings of weight ``min_weight`` or more."""
    edges = read_table(spark, data_dir, "trust_edges")
    return graph.weighted_degrees(edges, min_weight=min_weight).select(
        "node", "weighted_in_degree", "weighted_out_degree", "weighted_total_degree")


WEIGHTED_DEGREES_SQL = """
WITH kept AS (SELECT DISTINCT src, dst, weight, rated_at FROM trust_edges WHERE weight >= 5),
ends AS (SELECT dst AS node, weight AS w_in, NULL AS w_out FROM kept
         UNION ALL SELECT src AS node, NULL AS w_in, weight AS w_out FROM kept),
agg AS (SELECT node, CAST(sum(w_in) AS BIGINT) AS weighted_in_degree,
               CAST(sum(w_out) AS BIGINT) AS weighted_out_degree FROM ends GROUP BY node)
SELECT node, weighted_in_degree, weighted_out_degree,
       weighted_in_degree + weighted_out_degree AS weighted_total_degree FROM agg
"""


def degree_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes with the largest weighted in, out and total degree."""
    return graph.degree_leaders(weighted_degrees(spark, data_dir))


DEGREE_LEADERS_SQL = f"""
WITH d AS ({WEIGHTED_DEGREES_SQL}),
long AS (SELECT node AS v, weighted_in_degree AS d, 'i' AS c FROM d
         UNION ALL SELECT node, weighted_out_degree, 'o' FROM d
         UNION ALL SELECT node, weighted_total_degree, 't' FROM d)
SELECT v, d, c FROM (
  SELECT v, d, c, row_number() OVER (PARTITION BY c ORDER BY d DESC, v) AS rn
  FROM long WHERE d IS NOT NULL) WHERE rn = 1
"""


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nodes of the trust network, from both edge ends."""
    return nodes_of(read_table(spark, data_dir, "trust_edges"))


GRAPH_NODES_SQL = """
SELECT src AS node FROM trust_edges UNION SELECT dst FROM trust_edges
"""


def trust_pagerank(spark: SparkSession, data_dir: str, iterations: int = 10,
                   damping: float = 0.85) -> DataFrame:
    """Unweighted, leaking PageRank of every node after ``iterations`` rounds."""
    edges = read_table(spark, data_dir, "trust_edges").select("src", "dst")
    ranks, _ = graph.pagerank(edges, damping=damping, iterations=iterations)
    return ranks.select("node", "score")


def trust_pagerank_redistributed(spark: SparkSession, data_dir: str, iterations: int = 10,
                                 damping: float = 0.85) -> DataFrame:
    """PageRank of the trust network with the rank of nodes without out-edges
    spread evenly over all nodes each round, so scores sum to 1."""
    edges = read_table(spark, data_dir, "trust_edges").select("src", "dst")
    ranks, _ = graph.pagerank(edges, damping=damping, iterations=iterations, redistribute=True)
    return ranks.select("node", "score")


def trust_path_metrics_sampled(spark: SparkSession, data_dir: str,
                               sources: int = 100) -> DataFrame:
    """Diameter lower bound and mean path length from a fixed sample of sources.

    Sources are the nodes with the smallest hex MD5 of their id text, so the
    sample is repeatable.  With all nodes reachable from a sample of sources
    the largest distance is a lower bound on the diameter, and the mean is an
    estimate of the all-pairs mean.
    """
    edges = read_table(spark, data_dir, "trust_edges").select("src", "dst")
    sample = graph.sample_sources(edges, sources)
    run_dir = new_run_dir(spark, "trust_paths")
    sample.write.mode("overwrite").parquet(f"{run_dir}/sample")
    sample = spark.read.parquet(f"{run_dir}/sample")
    counts = graph.bfs_distance_counts(edges, sample, run_dir=run_dir)
    metrics = graph.path_metrics_from_counts(counts).select(
        "reachable_pairs", F.col("diameter").alias("diameter_lower_bound"),
        "average_path_length")
    count = sample.select(F.count(F.lit(1))).scalar()
    return metrics.select(count.alias("sources"), "reachable_pairs", "diameter_lower_bound",
                          "average_path_length")


def trust_path_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diameter and mean path length from every node of the trust network, estimated by sketches."""
    return estimated_path_metrics(read_table(spark, data_dir, "trust_edges").select("src", "dst"))


def rater_fairness(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """How well each member is rated and how fairly each rates others.

    A row that is repeated in all columns is one rating; ratings without a
    weight from -10 to 10 are left out.
    """
    # Dealt by pair, rows need no second shuffle when equal ratings are counted.
    ratings = (read_table(spark, data_dir, "trust_edges").where("weight between -10 and 10")
               .repartition("src", "dst").distinct())
    return graph.fairness_and_goodness(
        ratings.select("src", "dst", (F.col("weight") / 10).alias("weight")), iterations)


_FAIRNESS_ROUND_SQL = """,
g{i} AS MATERIALIZED (SELECT dst AS node, avg(fairness * w) AS goodness
                      FROM r JOIN f{before} ON src = node GROUP BY dst),
f{i} AS MATERIALIZED (SELECT src AS node, 1 - avg(abs(w - goodness)) / 2 AS fairness
                      FROM r JOIN g{i} ON dst = node GROUP BY src)"""

RATER_FAIRNESS_SQL = f"""
WITH r AS MATERIALIZED (
  SELECT src, dst, weight / 10.0::DOUBLE AS w
  FROM (SELECT DISTINCT src, dst, weight, rated_at FROM trust_edges WHERE weight BETWEEN -10 AND 10)),
f0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS fairness FROM r)
{"".join(_FAIRNESS_ROUND_SQL.format(i=i, before=i - 1) for i in range(1, 11))}
SELECT node, goodness, fairness FROM g10 FULL JOIN f10 USING (node)
"""
