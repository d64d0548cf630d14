"""Checks against reference SQL over the test tables, plus small rows built here.

Rows built inside these tests (titles, names, texts, prices, brands) are made up
for the tests.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.operators import graph
from sheaf.plans import links, trust
from sheaf.sources.delimited import write_delimited
from sheaf.tables import read_table
from tests.oracle import assert_matches_sql

CASES = [
    (trust.weighted_degrees, trust.WEIGHTED_DEGREES_SQL),
    (trust.degree_leaders, trust.DEGREE_LEADERS_SQL),
    (trust.degree_difference, trust.DEGREE_DIFFERENCE_SQL),
    (trust.graph_nodes, trust.GRAPH_NODES_SQL),
    (links.ingest_packed_links, links.INGEST_PACKED_LINKS_SQL),
    (links.pagerank, links.PAGERANK_SQL),
    (links.pagerank_redistributed, links.PAGERANK_REDISTRIBUTED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_graph_jobs_match_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_edge_jobs_match_sql(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    edges = read_table(spark, data_dir, "trust_edges").select("src", "dst", "weight")
    path = os.path.join(scratch_dir, "edges")
    write_delimited(edges, path, sep="\t")
    assert_matches_sql(trust.inbound_weight_from_text(spark, path, scratch_dir + "/a"),
                       data_dir, trust.INBOUND_WEIGHT_SQL)
    hist = trust.degree_difference_histogram_from_text(spark, path, scratch_dir + "/b")
    assert_matches_sql(hist, data_dir, trust.DEGREE_DIFFERENCE_HISTOGRAM_SQL)
    rows = hist.collect()
    assert sum(r.diff * r.node_count for r in rows) == 0
    assert sum(r.node_count for r in rows) == trust.graph_nodes(spark, data_dir).count()


def _edges(spark, rows, schema="src long, dst long, weight long"):
    return spark.createDataFrame(rows, schema)


def test_inbound_weight_never_wraps(spark):
    df = _edges(spark, [(1, 9, 2_000_000_000), (2, 9, 2_000_000_000), (3, 8, None)])
    got = {r.node: r.weight_sum for r in graph.inbound_weight(df).collect()}
    assert got == {9: 4_000_000_000, 8: None}


def test_degree_leaders_hand_case(spark):
    a, b, c = 1, 2, 3
    df = _edges(spark, [(a, b, 9), (a, b, 9), (a, c, 9), (b, c, 5), (c, a, 4)])
    leaders = graph.degree_leaders(graph.weighted_degrees(df))
    assert sorted(tuple(r) for r in leaders.collect()) == sorted(
        [(c, 14, "i"), (a, 18, "o"), (b, 14, "t")])
    loose = graph.weighted_degrees(df, min_weight=None, missing_as_zero=True)
    totals = {r.node: r.weighted_total_degree for r in loose.collect()}
    assert totals[a] == 22


def test_degree_difference_histogram_hand_case(spark):
    df = _edges(spark, [(1, 2, 1), (1, 3, 1), (2, 3, 1), (4, 4, 1)])
    hist = graph.value_histogram(graph.degree_difference(df), "diff", "node_count")
    assert sorted(tuple(r) for r in hist.collect()) == [(-2, 1), (0, 2), (2, 1)]


def test_pagerank_single_edge(spark):
    df = spark.createDataFrame([(0, 1)], "src long, dst long")
    ranks, _ = graph.pagerank(df, iterations=1)
    got = {r.node: r.score for r in ranks.collect()}
    assert got == pytest.approx({0: 0.075, 1: 0.5})
    ranks, _ = graph.pagerank(df, iterations=1, redistribute=True)
    got = {r.node: r.score for r in ranks.collect()}
    assert got == pytest.approx({0: 0.2875, 1: 0.7125})


def _numpy_pagerank(src, dst, iterations, d=0.85):
    nodes = np.unique(np.concatenate([src, dst]))
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    s = np.array([index[v] for v in src])
    t = np.array([index[v] for v in dst])
    outdeg = np.bincount(s, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(iterations):
        contrib = np.bincount(t, weights=r[s] / outdeg[s], minlength=n)
        r = (1 - d) / n + d * contrib
    return dict(zip(nodes.tolist(), r.tolist()))


def test_trust_pagerank_matches_numpy(spark, sf001):
    edges = read_table(spark, sf001, "trust_edges").select("src", "dst").collect()
    src = np.array([e.src for e in edges])
    dst = np.array([e.dst for e in edges])
    expected = _numpy_pagerank(src, dst, 10)
    got = {r.node: r.score for r in trust.trust_pagerank(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for node, score in expected.items():
        assert got[node] == pytest.approx(score, rel=1e-9)
    assert sum(got.values()) <= 1.0 + 1e-9


def test_salted_pagerank_matches_numpy(spark, sf001):
    edges = read_table(spark, sf001, "trust_edges").select("src", "dst")
    rows = edges.collect()
    expected = _numpy_pagerank(np.array([r.src for r in rows]), np.array([r.dst for r in rows]), 3)
    ranks, _ = graph.pagerank(edges, iterations=3, edges_per_task=2)
    got = {r.node: r.score for r in ranks.collect()}
    assert got == pytest.approx(expected, rel=1e-9)


def test_trust_pagerank_redistributed_matches_numpy(spark, sf0001):
    rows = read_table(spark, sf0001, "trust_edges").select("src", "dst").collect()
    src = np.array([r.src for r in rows])
    dst = np.array([r.dst for r in rows])
    nodes = np.unique(np.concatenate([src, dst]))
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    s, t = np.array([index[v] for v in src]), np.array([index[v] for v in dst])
    outdeg = np.bincount(s, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(10):
        lost = r[outdeg == 0].sum()
        r = (1 - 0.85) / n + 0.85 * lost / n + 0.85 * np.bincount(
            t, weights=r[s] / outdeg[s], minlength=n)
    expected = dict(zip(nodes.tolist(), r.tolist()))
    got = {x.node: x.score for x in trust.trust_pagerank_redistributed(spark, sf0001).collect()}
    assert got == pytest.approx(expected, rel=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_pagerank_snapshots_are_consistent(spark, sf001):
    tops = links.pagerank_top_snapshots(spark, sf001).collect()
    assert {r.iterations for r in tops} == {10, 25, 50}
    ten = sorted((r.place, r.node_id, r.score) for r in tops if r.iterations == 10)
    full = links.pagerank(spark, sf001).orderBy(F.desc("score"), "node_id").limit(10).collect()
    assert [(p, n) for p, n, _ in ten] == [(i + 1, r.node_id) for i, r in enumerate(full)]


def test_packed_truncated_chunks_reported(spark, sf001):
    report = links.truncated_link_chunks(spark, sf001).collect()
    assert len(report) >= 1
    assert all(0 < r.leftover_bytes < 8 for r in report)


def _brute_paths(pairs):
    import collections

    adj = collections.defaultdict(set)
    nodes = set()
    for a, b in pairs:
        nodes |= {a, b}
        if a != b:
            adj[a].add(b)
    dists = []
    for s in nodes:
        seen = {s: 0}
        queue = collections.deque([s])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in seen:
                    seen[v] = seen[u] + 1
                    queue.append(v)
        dists += [d for v, d in seen.items() if v != s]
    return dists


def test_rounds_neither_sort_nor_move_cached_edges(spark, tmp_path):
    edges = spark.range(200).selectExpr("id % 20 AS a", "id AS b")
    cached, salts = graph._salted_edges(edges, "a", "b", [], str(tmp_path), 1000)
    state = spark.range(20).selectExpr("id AS node", "1.0D AS score")
    joined = graph._join_state(state, "node", cached, salts, "a")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above = plan[plan.index("SortMergeJoin"):plan.index("InMemoryRelation")]
    assert "Sort [" not in above and "Exchange" not in above, above
    assert joined.count() == 200
    cached.unpersist()


def test_path_search_of_self_loops_and_both_ways(spark):
    loops = spark.createDataFrame([(1, 1), (2, 2)], "src long, dst long")
    nodes = graph.nodes_of(loops).withColumnRenamed("node", "source")
    assert graph.bfs_distance_counts(loops, nodes).collect() == []
    line = spark.createDataFrame([(1, 2), (3, 2)], "src long, dst long")
    nodes = graph.nodes_of(line).withColumnRenamed("node", "source")
    got = graph.bfs_distance_counts(line, nodes, directed=False)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 4), (2, 2)]


def test_path_search_gives_no_bits_to_sources_without_links(spark, tmp_path):
    star = spark.createDataFrame([(0, i) for i in range(1, 100)] + [(1, 0)], "src long, dst long")
    nodes = graph.nodes_of(star).withColumnRenamed("node", "source")
    got = graph.bfs_distance_counts(star, nodes, run_dir=str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 100), (2, 98)]
    assert spark.read.parquet(str(tmp_path / "sources")).count() == 2


def test_pagerank_counts_given_nodes(spark):
    edges = spark.createDataFrame([(0, 3), (3, 0), (0, 3)], "src long, dst long")
    ranks, _ = graph.pagerank(edges, iterations=3, nodes=spark.range(5))
    got = {r.node: r.score for r in ranks.collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    assert got[1] == pytest.approx(0.15 / 5) and got[0] == pytest.approx(0.2)


def test_path_search_matches_brute_force(spark, sf001):
    edges = read_table(spark, sf001, "trust_edges").select("src", "dst").where(
        (F.col("src") < 400) & (F.col("dst") < 400))
    pairs = [(r.src, r.dst) for r in edges.collect()]
    dists = _brute_paths(pairs)
    nodes = graph.nodes_of(edges).withColumnRenamed("node", "source")
    m = graph.path_metrics_from_counts(graph.bfs_distance_counts(edges, nodes)).first()
    assert (m.reachable_pairs, m.diameter) == (len(dists), max(dists))
    assert m.average_path_length == pytest.approx(sum(dists) / len(dists))
    salted = graph.path_metrics_from_counts(
        graph.bfs_distance_counts(edges, nodes, edges_per_task=2, words_at_once=3)).first()
    assert (salted.reachable_pairs, salted.diameter) == (len(dists), max(dists))
    hand = spark.createDataFrame([(1, 2), (2, 3), (4, 5), (2, 3), (5, 5)], "src long, dst long")
    hand_nodes = graph.nodes_of(hand).withColumnRenamed("node", "source")
    h = graph.path_metrics_from_counts(graph.bfs_distance_counts(hand, hand_nodes)).first()
    assert (h.diameter, h.reachable_pairs, h.average_path_length) == (2, 4, 1.25)


def test_sampled_path_metrics_shape(spark, sf0001):
    row = trust.trust_path_metrics_sampled(spark, sf0001).first()
    assert row.sources == 100
    assert row.reachable_pairs > 0 and row.diameter_lower_bound >= 1


def test_packed_decoding_both_byte_orders(spark):
    import struct

    from sheaf.sources.packed import decode_packed_edges

    pairs = [(1, 2), (-5, 70000), (2 ** 31 - 1, -(2 ** 31))]
    big = b"".join(struct.pack(">ii", a, b) for a, b in pairs) + b"\x01\x02\x03"
    little = b"".join(struct.pack("<ii", a, b) for a, b in pairs)
    chunks = spark.createDataFrame([(1, bytearray(big)), (2, bytearray(little))],
                                   "chunk_id long, payload binary")
    got_big = decode_packed_edges(chunks.where("chunk_id = 1")).orderBy("record").collect()
    assert [(r.src, r.dst) for r in got_big] == pairs
    got_little = decode_packed_edges(chunks.where("chunk_id = 2"), byte_order="little",
                                     names=("node", "degree")).orderBy("record").collect()
    assert [(r.node, r.degree) for r in got_little] == pairs
