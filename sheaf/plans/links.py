"""Web-link graph jobs over packed binary edge chunks: ingest and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators import graph
from sheaf.session import new_run_dir
from sheaf.sources.packed import decode_packed_edges, truncated_chunks
from sheaf.tables import read_table


def ingest_packed_links(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Decode packed link chunks into a Parquet edge table.

    Chunks ending with a partial record are written to a ``truncated`` report
    table beside the edges (chunk id and leftover byte count).  Returns the
    decoded edges read back from the written table.
    """
    chunks = read_table(spark, data_dir, "packed_links")
    out = output_dir or new_run_dir(spark, "packed_links")
    truncated_chunks(chunks).write.mode("overwrite").parquet(f"{out}/truncated")
    decode_packed_edges(chunks).write.mode("overwrite").parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def truncated_link_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks with trailing bytes that do not form a whole record."""
    return truncated_chunks(read_table(spark, data_dir, "packed_links"))


TRUNCATED_LINK_CHUNKS_SQL = """
SELECT chunk_id, CAST(octet_length(payload) % 8 AS INTEGER) AS leftover_bytes
FROM packed_links WHERE octet_length(payload) % 8 > 0
"""


def _link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_packed_edges(read_table(spark, data_dir, "packed_links")).select("src", "dst")


def pagerank(spark: SparkSession, data_dir: str, iterations: int = 10,
             damping: float = 0.85) -> DataFrame:
    """Leaking PageRank of the link graph: rank of nodes without out-links is lost."""
    ranks, _ = graph.pagerank(_link_edges(spark, data_dir), damping=damping,
                              iterations=iterations)
    return ranks.select(F.col("node").cast("int").alias("node_id"), "score")


def pagerank_redistributed(spark: SparkSession, data_dir: str, iterations: int = 10,
                           damping: float = 0.85) -> DataFrame:
    """PageRank with the rank of nodes without out-links spread over all nodes."""
    ranks, _ = graph.pagerank(_link_edges(spark, data_dir), damping=damping,
                              iterations=iterations, redistribute=True)
    return ranks.select(F.col("node").cast("int").alias("node_id"), "score")


def pagerank_top_snapshots(spark: SparkSession, data_dir: str,
                           at: tuple[int, ...] = (10, 25, 50), k: int = 10) -> DataFrame:
    """The ``k`` best nodes after each iteration count in ``at``, from one run."""
    _, tops = graph.pagerank(_link_edges(spark, data_dir), iterations=max(at),
                             snapshots=at, top=k)
    return tops.select(F.col("iterations").cast("int"), F.col("place").cast("int"),
                       F.col("node").cast("int").alias("node_id"), "score")


# Reference SQL decoding the packed chunks with DuckDB's blob functions.
INGEST_PACKED_LINKS_SQL = """
WITH recs AS (
  SELECT chunk_id, hex(payload) AS hx, unnest(range(0, octet_length(payload) // 8)) AS record
  FROM packed_links)
SELECT chunk_id, CAST(record AS INTEGER) AS record,
       CAST(CASE WHEN v_src >= 2147483648 THEN v_src - 4294967296 ELSE v_src END AS INTEGER) AS src,
       CAST(CASE WHEN v_dst >= 2147483648 THEN v_dst - 4294967296 ELSE v_dst END AS INTEGER) AS dst
FROM (
  SELECT chunk_id, record,
         CAST(('0x' || substr(hx, record * 16 + 1, 8)) AS BIGINT) AS v_src,
         CAST(('0x' || substr(hx, record * 16 + 9, 8)) AS BIGINT) AS v_dst
  FROM recs)
"""


def _unrolled_pagerank_sql(iterations: int, redistribute: bool) -> str:
    """PageRank unrolled into chained CTEs, for checking against plain SQL."""
    ctes = [f"e AS MATERIALIZED (SELECT src, dst FROM ({INGEST_PACKED_LINKS_SQL}))",
            "nodes AS MATERIALIZED (SELECT src AS node FROM e UNION SELECT dst FROM e)",
            "n AS MATERIALIZED (SELECT count(*)::DOUBLE AS n FROM nodes)",
            "outdeg AS MATERIALIZED (SELECT src, count(*)::DOUBLE AS deg FROM e GROUP BY src)",
            "r0 AS MATERIALIZED (SELECT node, 1.0 / (SELECT n FROM n) AS score FROM nodes)"]
    for i in range(1, iterations + 1):
        lost = "0.0"
        if redistribute:
            lost = (f"(SELECT coalesce(sum(score), 0) FROM r{i-1} "
                    f"WHERE node NOT IN (SELECT src FROM outdeg))")
        ctes.append(
            f"c{i} AS MATERIALIZED (SELECT e.dst AS node, sum(r.score / o.deg) AS s FROM e "
            f"JOIN r{i-1} r ON e.src = r.node JOIN outdeg o ON e.src = o.src GROUP BY e.dst)")
        ctes.append(
            f"r{i} AS MATERIALIZED (SELECT nodes.node, (1 - 0.85) / (SELECT n FROM n) "
            f"+ 0.85 * {lost} / (SELECT n FROM n) + 0.85 * coalesce(c{i}.s, 0) AS score "
            f"FROM nodes LEFT JOIN c{i} ON nodes.node = c{i}.node)")
    return ("WITH " + ",\n".join(ctes)
            + f"\nSELECT CAST(node AS INTEGER) AS node_id, score FROM r{iterations}")


PAGERANK_SQL = _unrolled_pagerank_sql(10, redistribute=False)
PAGERANK_REDISTRIBUTED_SQL = _unrolled_pagerank_sql(10, redistribute=True)

