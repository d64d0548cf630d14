"""Graph analytics on edge lists: degrees, PageRank and shortest-path metrics.

Degree jobs explode each edge into its two endpoints and aggregate once per
node, so a hub that receives a large share of all edges is pre-aggregated in
every map task before the shuffle.  The iterative jobs (PageRank, BFS) keep
the edge table cached and hash-partitioned by source, so each round shuffles
only the per-node state, and they write each round's state as a table in the
shared folder so a round never replays the whole loop after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.operators.relational import nodes_of, top_k
from sheaf.session import new_run_dir


def inbound_weight(edges: DataFrame, dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Sum of incoming weights per target, as 64-bit integers.

    No row is filtered or deduplicated; null weights add nothing, and a node
    whose incoming weights are all null gets null.
    """
    return edges.groupBy(F.col(dst).alias("node")).agg(
        F.sum(F.col(weight).cast("bigint")).alias("weight_sum"))


def weighted_degrees(edges: DataFrame, min_weight: int | None = 5, dedupe: bool = True,
                     src: str = "src", dst: str = "dst", weight: str = "weight",
                     missing_as_zero: bool = False) -> DataFrame:
    """Weighted in, out and total degree per node.

    Exact duplicate rows are removed first (when ``dedupe``), then rows below
    ``min_weight`` (and null weights) drop.  The total is null when a node is
    seen on one side only, unless ``missing_as_zero`` counts the other side as 0.
    """
    kept = edges
    if min_weight is not None:
        kept = kept.where(F.col(weight) >= min_weight)
    if dedupe:
        kept = kept.dropDuplicates()
    w = F.col(weight).cast("bigint")
    ends = kept.select(F.inline(F.array(
        F.struct(F.col(dst).alias("node"), w.alias("w_in"), F.lit(None).cast("bigint").alias("w_out")),
        F.struct(F.col(src).alias("node"), F.lit(None).cast("bigint").alias("w_in"), w.alias("w_out")))))
    per_node = ends.groupBy("node").agg(F.sum("w_in").alias("weighted_in_degree"),
                                        F.sum("w_out").alias("weighted_out_degree"))
    w_in, w_out = F.col("weighted_in_degree"), F.col("weighted_out_degree")
    if missing_as_zero:
        total = F.coalesce(w_in, F.lit(0)) + F.coalesce(w_out, F.lit(0))
    else:
        total = w_in + w_out
    return per_node.withColumn("weighted_total_degree", total)


def degree_leaders(degrees: DataFrame,
                   measures: Sequence[str] = ("weighted_in_degree", "weighted_out_degree",
                                              "weighted_total_degree")) -> DataFrame:
    """One row per measure: the node with the largest in ('i'), out ('o') and
    total ('t') degree, given as three column names.  Nulls never lead; ties
    go to the smallest id."""
    pieces = ", ".join(f"'{tag}', {col}" for tag, col in zip(("i", "o", "t"), measures))
    long = degrees.selectExpr(
        "node AS v", f"stack(3, {pieces}) AS (c, d)").where(F.col("d").isNotNull())
    best = long.groupBy("c").agg(F.max_by(F.struct("v", "d"), F.struct(F.col("d"), -F.col("v")))
                                 .alias("b"))
    return best.select(F.col("b.v").alias("v"), F.col("b.d").alias("d"), "c")


def degree_difference(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Out-degree minus in-degree per node; every row counts, zeros stay."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col(src).alias("node"), F.lit(1).cast("bigint").alias("d")),
        F.struct(F.col(dst).alias("node"), F.lit(-1).cast("bigint").alias("d")))))
    return ends.groupBy("node").agg(F.sum("d").alias("diff"))


def value_histogram(df: DataFrame, value: str, count_col: str) -> DataFrame:
    """Number of rows per distinct value of ``value``."""
    return df.groupBy(value).agg(F.count(F.lit(1)).alias(count_col))


def node_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Unweighted in, out and total degree per node; repeated edges count each time."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col(dst).alias("node"), F.lit(1).alias("is_in")),
        F.struct(F.col(src).alias("node"), F.lit(0).alias("is_in")))))
    per_node = ends.groupBy("node").agg(
        F.count_if(F.col("is_in") == 1).alias("in_degree"),
        F.count_if(F.col("is_in") == 0).alias("out_degree"))
    return per_node.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def average_degree(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Edges per node: ``edges``, ``nodes`` and ``average_degree``."""
    edge_count = edges.select(F.count(F.lit(1))).scalar()
    node_count = nodes_of(edges, src, dst).select(F.count(F.lit(1))).scalar()
    return edges.sparkSession.range(1).select(
        edge_count.alias("edges"), node_count.alias("nodes"),
        F.try_divide(edge_count.cast("double"), node_count.cast("double")).alias("average_degree"))


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _materialize(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage of an iteration, and the written table survives the
    loss of any executor, unlike a cached or locally checkpointed copy.  Nothing
    needs the shuffled rows any more, so they leave the executors' disks at once.
    Iterations write to two names in turn, which keeps two rounds at most.
    """
    path, conf = f"{run_dir}/{name}", df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(path)


# Edges a single task should handle for one source before the source is split.
EDGES_PER_TASK = 1_000_000


def _salted_edges(edges: DataFrame, a: str, b: str, weight_cols: list, run_dir: str,
                  edges_per_task: int) -> tuple[DataFrame, DataFrame]:
    """Cache edges partitioned by source and salt.

    A source with more than ``edges_per_task`` edges gets one salt for each so
    many edges, and its edges spread over them by a hash of the target; every
    other source has salt 0.  Per-node state joins the edges after being
    repeated once for each salt of its node.

    Returns ``(edges, salts)``.  The edges keep their partitioning and order, so
    iterations neither reshuffle nor sort them; ``salts`` lists only sources that
    are split, so few that joins broadcast it.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    degrees = edges.groupBy(a).agg(F.count(F.lit(1)).alias("_deg"))
    salts = _materialize(degrees.where(F.col("_deg") > edges_per_task).select(
        a, F.ceil(F.col("_deg") / F.lit(edges_per_task)).cast("int").alias("salts")),
        run_dir, "salts")
    salted = (edges.join(F.broadcast(salts), a, "left")
              .withColumn("salt", F.pmod(F.xxhash64(F.col(b)),
                                         F.coalesce(F.col("salts"), F.lit(1))).cast("int"))
              .select(a, b, "salt", *weight_cols)
              .repartition(parts, a, "salt").sortWithinPartitions(a, "salt")
              .persist(StorageLevel.MEMORY_AND_DISK))
    salted.count()  # Only joins planned after this know the partitioning and order.
    return salted, salts


def _join_state(state: DataFrame, key: str, edges: DataFrame, salts: DataFrame,
                a: str) -> DataFrame:
    """Join per-node state to the cached edges, repeating split nodes for each salt."""
    with_salts = (state.withColumnRenamed(key, a).join(F.broadcast(salts), a, "left")
                  .withColumn("salt", F.explode(F.sequence(
                      F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)))
                  .drop("salts"))
    return edges.join(with_salts, [a, "salt"])


def pagerank(edges: DataFrame, damping: float = 0.85, iterations: int = 10,
             redistribute: bool = False, src: str = "src", dst: str = "dst",
             snapshots: Sequence[int] = (), top: int = 10,
             run_dir: str | None = None, materialize_every: int = 5,
             edges_per_task: int = EDGES_PER_TASK, nodes: DataFrame | None = None):
    """Unweighted PageRank by power iteration with no convergence test.

    Nodes are the distinct endpoints (N of them), or the ids in the only column
    of ``nodes``, which must hold all endpoints; every edge row counts, so
    parallel edges weigh more and self-loops keep rank.  Each round sets
    ``r(v) = (1-d)/N + d * sum(r(u) / outdeg(u))`` over edges ``u -> v``.  Rank
    held by nodes without out-edges leaks unless ``redistribute`` spreads it
    evenly over all nodes.

    The state is written to the shared folder every ``materialize_every``
    rounds, at snapshot rounds and at the end, which bounds the plan's depth.
    Redistribution needs each round's dangling mass as a number, so then every
    round is written.

    Edges are cached partitioned by source and salted by out-degree, so the
    rank of a source with a huge out-degree is joined in several tasks.

    Returns ``(ranks, tops)``: ``ranks`` holds ``node, score`` after the last
    round and ``tops`` the best ``top`` nodes at each round listed in
    ``snapshots`` (``iterations, place, node, score``), or None.
    """
    spark = edges.sparkSession
    run_dir = run_dir or new_run_dir(spark, "pagerank")
    counted = _materialize(
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times")), run_dir, "links")
    ids = nodes_of(counted, "src", "dst", "node") if nodes is None else nodes.toDF("node").distinct()
    out = counted.groupBy("src").agg(F.sum("times").alias("out"))
    nodes = _materialize(ids.join(out, F.col("node") == F.col("src"), "left").select("node", "out"),
                         run_dir, "nodes")
    n = nodes.count()
    if n == 0:
        empty = nodes.select("node", F.lit(None).cast("double").alias("score"))
        return empty, empty.select(F.lit(0).alias("iterations"), F.lit(0).alias("place"), "node",
                                   "score") if snapshots else None
    # Each link carries its share of the source's rank.  A link to itself without
    # a share keeps every node in the sums, and nodes without out-edges give to null.
    shares = counted.join(out, "src").select("src", "dst", (F.col("times") / F.col("out")).alias("share"))
    shares = shares.unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                             F.lit(0.0).alias("share")))
    if redistribute:
        shares = shares.unionByName(nodes.where("out is null").select(
            F.col("node").alias("src"), F.lit(None).alias("dst"), F.lit(1.0).alias("share")))
    links, salts = _salted_edges(shares, "src", "dst", ["share"], run_dir, edges_per_task)
    ranks = nodes.select("node", F.lit(1.0 / n).alias("score"))
    tops = []
    for i in range(1, iterations + 1):
        teleport = (1.0 - damping) / n
        summed = _join_state(ranks, "node", links, salts, "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("score") * F.col("share")).alias("s"))
        if redistribute:
            summed = _materialize(summed, run_dir, f"sums_{i}")
            lost = summed.where("node is null").first()
            teleport += damping * (lost["s"] if lost else 0.0) / n
            summed = summed.where("node is not null")
        step = summed.select("node", (F.lit(teleport) + F.lit(damping) * F.col("s")).alias("score"))
        if not redistribute and (i % materialize_every == 0 or i in snapshots or i == iterations):
            ranks = _materialize(step, run_dir, f"ranks_{i}")
        else:
            ranks = step
        if i in snapshots:
            order = [F.col("score").desc(), F.col("node").asc()]
            tops.append(top_k(ranks, order, top, "place")
                        .select(F.lit(i).alias("iterations"), "place", "node", "score"))
    links.unpersist()
    top_frames = None
    if tops:
        top_frames = tops[0]
        for frame in tops[1:]:
            top_frames = top_frames.unionByName(frame)
    return ranks.select("node", "score"), top_frames


def fairness_and_goodness(ratings: DataFrame, iterations: int = 10, src: str = "src",
                          dst: str = "dst", weight: str = "weight", run_dir: str | None = None,
                          edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """How well every node is rated and how fairly it rates others: ``node, goodness, fairness``.

    Weights lie in [-1, 1], and every row is one rating.  All raters start with
    fairness 1.  In each round a node's goodness is the mean of the ratings it
    got, each times its rater's fairness; then a rater's fairness is 1 less half
    the mean distance of the ratings it gave from the goodness of their targets.
    Goodness is null for nodes nobody rated, fairness for those that rated nobody.

    The ratings are cached once by rater and once by target, salted by degree,
    so rounds only shuffle sums for each node.
    """
    run_dir = run_dir or new_run_dir(ratings.sparkSession, "fairness")
    counted = _materialize(
        ratings.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).alias("w"))
        .agg(F.count("*").alias("times")), run_dir, "ratings")
    given, given_salts = _salted_edges(counted, "src", "dst", ["w", "times"], f"{run_dir}/given",
                                       edges_per_task)
    got, got_salts = _salted_edges(counted, "dst", "src", ["w", "times"], f"{run_dir}/got",
                                   edges_per_task)
    mean = lambda amount: F.sum(amount * F.col("times")) / F.sum("times")
    fairness = counted.select(F.col("src").alias("node"), F.lit(1.0).alias("fairness")).distinct()
    for i in range(iterations):
        goodness = _materialize(
            _join_state(fairness, "node", given, given_salts, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(mean(F.col("fairness") * F.col("w")).alias("goodness")), run_dir, f"goodness_{i}")
        fairness = _materialize(
            _join_state(goodness, "node", got, got_salts, "dst")
            .groupBy(F.col("src").alias("node"))
            .agg((1 - mean(F.abs(F.col("w") - F.col("goodness"))) / 2).alias("fairness")),
            run_dir, f"fairness_{i}")
    given.unpersist()
    got.unpersist()
    return goodness.join(fairness, "node", "full").select("node", "goodness", "fairness")


def _source_bits(sources: DataFrame, run_dir: str, bits_per_word: int = 64) -> DataFrame:
    """Give every source a dense index and so a (word, bit) slot.

    Sources are range-partitioned and ranked inside their partition; the
    per-partition counts (one number per partition) give each partition's
    offset, so the index is dense without any single task seeing all
    sources.  The indexed table is written once so the index stays fixed.
    Index i maps to word ``i // 64`` and bit ``i % 64``.
    """
    ranged = (sources.select("source").distinct()
              .repartitionByRange("source")
              .withColumn("_p", F.spark_partition_id()))
    ranked = ranged.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_p").orderBy("source")) - 1)
    ranked = _materialize(ranked, run_dir, "sources_ranked")
    counts = sorted((r["_p"], r["n"]) for r in
                    ranked.groupBy("_p").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets += [F.lit(part), F.lit(total)]
        total += n
    offset = F.element_at(F.create_map(*offsets), F.col("_p")) if offsets else F.lit(0)
    index = (offset + F.col("_r")).cast("bigint")
    bit = F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(pmod(_i, {bits_per_word}) AS INT))")
    return ranked.withColumn("_i", index).select(
        F.col("source").alias("node"), F.floor(F.col("_i") / bits_per_word).cast("bigint")
        .alias("word"), bit.alias("bits"))


def bfs_distance_counts(edges: DataFrame, sources: DataFrame, src: str = "src",
                        dst: str = "dst", run_dir: str | None = None,
                        edges_per_task: int = EDGES_PER_TASK, directed: bool = True,
                        words_at_once: int = 1024,
                        groups: DataFrame | None = None) -> DataFrame:
    """Number of (source, node) pairs at each shortest distance.

    Multi-source BFS with bitsets (Then et al., "The More the Merrier:
    Efficient Multi-Source Graph Traversal", VLDB 2014): each node keeps the set
    of sources that have reached it as rows of up to ``ROW_WORDS`` 64-bit words.
    A level ORs the newest bits of every edge's tail into its head (``bit_or``),
    keeps the bits not reached before, and counts them with ``bit_count``.
    Edges are cached by source and salted, so a source with a very large
    out-degree is spread over several tasks.  Each level's sets are written as one
    table in the shared folder.  ``words_at_once`` words of 64 sources are searched
    together, which bounds the state to so many words for each node; then come
    the next.

    ``sources`` has one column ``source``.  Repeated edges and self-loops do
    not change distances.  Edges lead both ways unless ``directed``.  Returns
    ``dist, pairs`` for dist >= 1, and with ``groups`` (``node, group_id``) so
    many for each group of reached nodes, after ``group_id``.
    """
    spark = edges.sparkSession
    run_dir = run_dir or new_run_dir(spark, "bfs")
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    if not directed:
        pairs = pairs.union(pairs.select("b", "a"))
    pairs = _materialize(
        pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .distinct(), run_dir, "pairs")
    adj, salts = _salted_edges(pairs, "a", "b", [], run_dir, edges_per_task)
    # A source without links reaches nothing, so it needs no bit in the sets.
    linked = sources.select("source").join(pairs.select(F.col("a").alias("source")), "source", "left_semi")
    start = _materialize(_source_bits(linked, run_dir), run_dir, "sources")
    words = start.agg(F.max("word")).first()[0]
    found = None
    for first in range(0, 0 if words is None else words + 1, words_at_once):
        last = min(first + words_at_once - 1, words)
        width = min(ROW_WORDS, last - first + 1)
        batch = start.where(F.col("word").between(first, last)).groupBy(
            "node", F.floor((F.col("word") - first) / width).cast("int").alias("part")).agg(*[
                F.coalesce(F.bit_or(F.when(F.pmod(F.col("word") - first, F.lit(width)) == i,
                                           F.col("bits"))), F.lit(0).cast("long")).alias(f"new{i}")
                for i in range(width)])
        counts = _search_batch(batch, width, adj, salts, f"{run_dir}/from_{first}", groups)
        found = counts if found is None else found.unionByName(counts)
    adj.unpersist()
    keys = ["dist"] if groups is None else ["group_id", "dist"]
    if found is None:
        group = [] if groups is None else [groups.schema["group_id"]]
        return spark.createDataFrame([], T.StructType(
            group + [T.StructField("dist", T.IntegerType()), T.StructField("pairs", T.LongType())]))
    return found.groupBy(*keys).agg(F.sum("pairs").alias("pairs")).where(F.col("pairs") > 0)


# 64-bit words of a reached set in one row.
ROW_WORDS = 16


def _search_batch(start: DataFrame, width: int, adj: DataFrame, salts: DataFrame, run_dir: str,
                  groups: DataFrame | None) -> DataFrame:
    """Pairs that one batch of sources first reaches at each distance: ``dist, pairs``."""
    none, new = F.lit(0).cast("long"), [f"new{i}" for i in range(width)]
    fresh = " or ".join(f"{c} <> 0" for c in new)
    fields = [F.col(c).alias(f"old{i}") for i, c in enumerate(new)]
    state, level = _materialize(start.select("node", "part", *fields, *new), run_dir, "reached_0"), 0
    while True:
        level += 1
        heads = (_join_state(state.where(fresh).select("node", "part", *new), "node", adj, salts, "a")
                 .groupBy(F.col("b").alias("node"), "part")
                 .agg(*[F.bit_or(c).alias(f"come{i}") for i, c in enumerate(new)]))
        old = [F.coalesce(f"old{i}", none) for i in range(width)]
        come = [F.coalesce(f"come{i}", none) for i in range(width)]
        after = state.drop(*new).join(heads, ["node", "part"], "full").select(
            "node", "part", *[o.bitwiseOR(c).alias(f"old{i}") for i, (o, c) in enumerate(zip(old, come))],
            *[c.bitwiseAND(F.bitwise_not(o)).alias(f"new{i}") for i, (o, c) in enumerate(zip(old, come))])
        state = _materialize(after, run_dir, f"reached_{level % 2}")
        reached = state.where(fresh).select("node", sum(map(F.bit_count, new), F.lit(0)).cast("long")
                                            .alias("pairs"))
        if groups is not None:
            reached = reached.groupBy("node").agg(F.sum("pairs").alias("pairs")).join(
                groups, "node").groupBy("group_id")
        else:
            reached = reached.groupBy()
        counts = _materialize(reached.agg(F.sum("pairs").alias("pairs")).where("pairs > 0"), run_dir,
                              f"levels/dist={level}")
        if counts.isEmpty():
            break
    return adj.sparkSession.read.parquet(f"{run_dir}/levels").withColumn("dist", F.col("dist").cast("int"))


def path_metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Diameter, reachable pairs and mean path length from pair counts per distance."""
    total = F.sum("pairs")
    return counts.agg(F.max("dist").cast("int").alias("diameter"),
                      total.cast("bigint").alias("reachable_pairs"),
                      F.try_divide(F.sum(F.col("dist") * F.col("pairs")).cast("double"),
                                   total.cast("double")).alias("average_path_length"))


def sample_sources(edges: DataFrame, k: int, src: str = "src", dst: str = "dst") -> DataFrame:
    """The ``k`` nodes whose hex MD5 of the decimal id text is smallest."""
    nodes = nodes_of(edges, src, dst, "source")
    keyed = nodes.withColumn("_h", F.md5(F.col("source").cast("string")))
    return keyed.orderBy("_h", "source").limit(k).select("source")


def connected_components(edges: DataFrame, run_dir: str | None = None) -> DataFrame:
    """The smallest node reachable from every node that has an edge: ``node, root``.

    ``edges`` has long columns ``a`` and ``b``, taken without direction; edges
    with a null end are ignored, and so are self-loops.  Each round links
    neighbours to the smallest node they know of (the alternating large-star,
    small-star method), so the rounds grow with the logarithm of the largest
    component.
    """
    run_dir, turn = run_dir or new_run_dir(edges.sparkSession, "components"), 0

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = _materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                      F.least("a", "b").alias("b")).distinct(),
                         run_dir, "links_0")
    before, now = None, state(edges)
    while now[0] and now != before:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"),
                                                          F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.inline(F.array(
            F.struct("a", F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        edges = _materialize(small.where("a <> b").distinct(), run_dir, f"links_{turn}")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def group_path_metrics(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Size, diameter and mean path length of every group of linked nodes.

    Edges are links without direction.  Returns ``group_id`` (the smallest node
    of the group), ``nodes``, ``diameter`` (0 for a single node) and
    ``average_path_length`` (null for a single node).
    """
    run_dir = new_run_dir(edges.sparkSession, "group_paths")
    edges = _materialize(edges.select(F.col(src).cast("long").alias("a"),
                                      F.col(dst).cast("long").alias("b"))
                         .where("a is not null and b is not null"), run_dir, "edges")
    roots = connected_components(edges, f"{run_dir}/components")
    groups = _materialize(nodes_of(edges, "a", "b").join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("group_id")), run_dir, "groups")
    counts = bfs_distance_counts(edges, groups.select(F.col("node").alias("source")), "a", "b",
                                 f"{run_dir}/paths", directed=False, groups=groups)
    paths = counts.groupBy("group_id").agg(
        F.max("dist").alias("diameter"),
        (F.sum(F.col("dist") * F.col("pairs")) / F.sum("pairs")).alias("average_path_length"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("nodes"))
    return sizes.join(paths, "group_id", "left").select(
        "group_id", "nodes", F.coalesce("diameter", F.lit(0)).alias("diameter"),
        "average_path_length")


def steps_through_groups(members: DataFrame, group: str, member: str,
                         start: DataFrame) -> DataFrame:
    """The fewest shared groups that lead from ``start`` to every member: ``member, steps``.

    Two members are linked when a group holds both.  The search goes from
    members to their groups and from there to the groups' members, so no pairs
    are formed, and each group is entered once.  ``start`` has one column of
    members, which have 0 steps; members that no chain reaches have null.
    """
    spark = members.sparkSession
    run_dir = new_run_dir(spark, "group_steps")
    links = _materialize(members.select(F.col(group).alias("place"), F.col(member).alias("who"))
                         .distinct(), run_dir, "members")
    newest = _materialize(start.toDF("who").distinct(), run_dir, "reached/steps=0")
    entered, steps = None, 0
    while not newest.isEmpty():
        steps += 1
        places = links.join(newest, "who").select("place").distinct()
        if entered is not None:
            places = places.join(entered, "place", "left_anti")
        places = _materialize(places, run_dir, f"entered/steps={steps}")
        entered = spark.read.parquet(f"{run_dir}/entered").select("place")
        reached = spark.read.parquet(f"{run_dir}/reached").select("who")
        newest = _materialize(links.join(places, "place").select("who").distinct()
                              .join(reached, "who", "left_anti"),
                              run_dir, f"reached/steps={steps}")
    reached = spark.read.parquet(f"{run_dir}/reached")
    return links.select("who").distinct().join(reached, "who", "left").select(
        F.col("who").alias(member), F.col("steps").cast("int").alias("steps"))
