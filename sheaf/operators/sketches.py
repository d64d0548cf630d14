"""Path metrics of a whole network from mergeable distance sketches.

Every node keeps a small sketch of the nodes it can reach so far.  A round merges
into it the sketches of the nodes it links to, so the sum of all sizes after each
round says how many pairs lie at each distance.  A sketch has a fixed size, so the
work grows with the number of links, not of reachable pairs.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.operators.graph import (EDGES_PER_TASK, _join_state, _materialize, _salted_edges,
                                   bfs_distance_counts)
from sheaf.operators.relational import nodes_of
from sheaf.session import new_run_dir

# Bins of a sketch: the bits of a long.
BINS = 64


def _sizes(ranks: int) -> list[tuple[int, float]]:
    """The number of nodes for which a sketch is expected to have so many bits, for every count."""
    chance = np.array([2.0 ** -(r + 1) for r in range(ranks - 1)] + [2.0 ** -(ranks - 1)]) / BINS
    nodes = np.geomspace(0.5, BINS * 2.0 ** (ranks + 4), 20_000)
    bits = BINS * -np.expm1(np.outer(nodes, np.log1p(-chance))).sum(axis=1)
    return [(b, float(np.interp(b, bits, nodes)) if b else 0.0) for b in range(BINS * ranks + 1)]


def estimated_path_metrics(edges: DataFrame, src: str = "src", dst: str = "dst",
                           searched: int = 256) -> DataFrame:
    """Nodes, reachable pairs, mean shortest-path length and diameter of a directed network.

    A node's hash gives it one of 64 bins and a rank, each rank half as likely as
    the one before.  A sketch has a long for every rank, whose bits are the bins
    seen with it, so sketches merge by ``bit_or`` and the number of bits tells the
    size (probabilistic counting, Flajolet and Martin 1985).

    Nodes that reach the same others share their sketch's error of about 9 %, so
    it would not vanish in the sum over all nodes.  An exact search from
    ``searched`` nodes, drawn in proportion to their sizes, measures that error,
    and the sums are corrected by it.  With no more nodes than that the result is
    exact.  The diameter is the longest path found from these and from the
    ``searched`` nodes whose sketches changed last, so it is never too large.

    Repeated edges, self-loops and edges with a null end do not count as links.
    Returns one row: ``nodes``, ``reachable_pairs``, ``average_path_length`` and
    ``diameter``.
    """
    spark = edges.sparkSession
    run_dir = new_run_dir(spark, "path_sketches")
    # Sketches travel against the direction of the links.
    links = _materialize(edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
                         .where("a <> b").distinct(), run_dir, "links")
    ids = _materialize(nodes_of(edges, src, dst), run_dir, "nodes")
    nodes = ids.count()
    adjacent, salts = _salted_edges(links, "a", "b", [], run_dir, EDGES_PER_TASK)
    ranks = max(4, math.ceil(math.log2(nodes / BINS + 1)) + 4)
    words = [f"w{r}" for r in range(ranks)]
    sizes = F.broadcast(spark.createDataFrame(_sizes(ranks), "bits int, size double"))
    place = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(node), {BINS}) as int))")
    # The rank is the number of zeros that end the hash's other bits.
    rest = F.shiftrightunsigned(F.xxhash64("node"), 6)
    rank = F.least(F.bit_count(F.bitwise_not(rest).bitwiseAND(rest - 1)), F.lit(ranks - 1))
    state = _materialize(ids.select(
        "node", *[F.when(rank == r, place).otherwise(0).alias(w) for r, w in enumerate(words)],
        F.lit(1.0).alias("size"), F.lit(0.0).alias("walked"), F.lit(0).alias("since")),
        run_dir, "sketches_0")
    level = 0
    while nodes:
        level += 1
        news = (_join_state(state.where(F.col("since") == level - 1).select("node", *words), "node",
                            adjacent, salts, "a")
                .groupBy(F.col("b").alias("node")).agg(*[F.bit_or(w).alias(f"new_{w}") for w in words]))
        merged = [F.col(w).bitwiseOR(F.coalesce(f"new_{w}", F.lit(0))) for w in words]
        met = state.join(news, "node", "left").select(
            "node", *[m.alias(w) for m, w in zip(merged, words)], F.col("size").alias("before"), "walked",
            F.when(sum((m != F.col(w)).cast("int") for m, w in zip(merged, words)) > 0, level)
            .otherwise(F.col("since")).alias("since"),
            sum(F.bit_count(m) for m in merged).alias("bits"))
        size = F.when(F.col("since") == level, F.greatest("size", "before")).otherwise(F.col("before"))
        state = _materialize(met.join(sizes, "bits").select(
            "node", *words, size.alias("size"),
            (F.col("walked") + level * (size - F.col("before"))).alias("walked"), "since"),
            run_dir, f"sketches_{level % 2}")
        if state.where(F.col("since") == level).isEmpty():
            break
    adjacent.unpersist()

    others = F.col("size") - 1
    pairs, walked = state.agg(F.sum(others), F.sum("walked")).first()
    if not pairs:
        return spark.createDataFrame([(nodes, 0.0, None, None)], _METRICS)
    # The smallest of exponential draws with rates in proportion to size.
    turn = -F.log((F.pmod(F.xxhash64("node", F.lit("search")), F.lit(1 << 52)) + 1) / F.lit(2.0 ** 52 + 1))
    measured = _materialize(state.where(others > 0).orderBy(turn / others, "node").limit(searched)
                            .select(F.col("node").alias("source"), others.alias("others"), "walked"),
                            run_dir, "measured")
    latest = _materialize(state.orderBy(F.desc("since"), F.desc("size"), "node").limit(searched)
                          .select(F.col("node").alias("source")), run_dir, "latest")
    exact = bfs_distance_counts(links, measured.select("source"), "b", "a", f"{run_dir}/measured_paths")
    found, steps, diameter = exact.agg(F.sum("pairs"), F.sum(F.col("pairs") * F.col("dist")),
                                       F.max("dist")).first()
    sketched, sketched_steps = measured.agg(F.sum("others"), F.sum("walked")).first()
    longest = bfs_distance_counts(links, latest, "b", "a", f"{run_dir}/latest_paths").agg(
        F.max("dist")).first()[0]
    pairs, walked = pairs * found / sketched, walked * steps / sketched_steps
    return spark.createDataFrame([(nodes, pairs, walked / pairs, max(diameter, longest or 0))], _METRICS)


_METRICS = "nodes long, reachable_pairs double, average_path_length double, diameter int"
