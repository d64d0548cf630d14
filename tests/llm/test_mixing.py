"""Targets against a step-by-step version; totals, repeats and order of the mix."""

import random
from collections import defaultdict

import pytest

from sheaf.llm.mixing import mix_sources, training_order


def slow_targets(sizes, weights, most):
    """Share by weight; fix sources at their ceiling and share again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > most * sizes[s]}
        for s in above or open_:
            target[s] = most * sizes[s] if above else level * weight[s]
        left -= sum(target[s] for s in above)
        open_ -= above or open_
    return target


def make_docs(spark):
    rng = random.Random(2)
    rows = []
    for source, count in (("a", 900), ("b", 80), ("c", 5), ("é", 300), (None, 200), ("d", 1)):
        for _ in range(count):
            text = rng.choice([" ", "\n", "\t "]).join("w" * rng.randint(1, 60))
            rows.append((len(rows), text, source, 7))
    rows += [(None, None, "a", 7), (5000, "", "b", 7), (5000, "", "b", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int"), rows


def test_totals_come_near_their_targets(spark):
    docs, rows = make_docs(spark)
    got = mix_sources(docs)
    assert got.columns == ["doc_id", "text", "source", "size", "source_size", "target", "copies",
                           "positions"]
    got = got.collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r["size"] == len((r.text or "").split()) and 0 <= r.copies == len(r.positions) <= 3
        assert all(0 <= p <= 1 for p in r.positions) and r.positions == sorted(r.positions)
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert target == pytest.approx(slow_targets(sizes, (5, 2, 1), 3))
    for source, words in taken.items():
        assert abs(words - target[source]) <= 60
    again = mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_few_large_documents_fill_their_target(spark):
    rng = random.Random(6)
    rows = [("big", 9000)] + [("few", rng.randint(40, 400)) for _ in range(10)] + [
        (f"s{i:02}", rng.randint(1, 300)) for i in range(12) for _ in range(rng.randint(1, 9))]
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(rows)],
                                 "doc_id long, text string, source string")
    sums = defaultdict(lambda: {0})
    taken, target, sizes = defaultdict(int), {}, defaultdict(int)
    for r in mix_sources(docs).collect():
        taken[r.source] += r["size"] * r.copies
        target[r.source], sizes[r.source] = r.target, r.source_size
        sums[r.source] |= {n + r["size"] for n in sums[r.source]}
    for source, words in taken.items():
        whole = target[source] // sizes[source] * sizes[source]
        best = min(abs(whole + n - target[source]) for n in sums[source])
        assert abs(words - target[source]) <= best + 0.03 * target[source], source


def test_order_follows_the_schedules(spark):
    docs, rows = make_docs(spark)
    order = [r.source for r in training_order(docs).select("source").collect()]
    half = len(order) // 2
    early = lambda s: sum(x == s for x in order[:half]) / max(1, order.count(s))
    assert early("a") > 0.55 > 0.45 > early("c")
    assert training_order(docs).columns == docs.columns


def test_empty_table(spark):
    docs = make_docs(spark)[0].limit(0)
    assert mix_sources(docs).collect() == []
    blank = spark.createDataFrame([(1, "", None)], "doc_id long, text string, source string")
    assert [r.copies for r in mix_sources(blank).collect()] == [0]
