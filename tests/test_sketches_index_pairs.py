"""Distance sketches, slips in spelling, the stored word index and pruned pairs.

Names and texts built here are made up for the tests.
"""

import random
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from sheaf.operators import search_index, sketches, text
from sheaf.operators.relational import cooccurring_pairs
from sheaf.operators.sketches import estimated_path_metrics
from sheaf.plans import listings


def exact_metrics(edges):
    follows = {}
    for a, b in edges:
        follows.setdefault(a, set()).add(b)
    nodes, lengths = {n for e in edges for n in e}, Counter()
    for start in nodes:
        seen, queue = {start: 0}, deque([start])
        while queue:
            at = queue.popleft()
            for other in follows.get(at, ()):
                if other not in seen:
                    seen[other] = seen[at] + 1
                    queue.append(other)
        lengths.update(d for d in seen.values() if d)
    pairs = sum(lengths.values())
    return len(nodes), pairs, sum(d * n for d, n in lengths.items()) / pairs, max(lengths)


def test_sketches_come_close_to_the_exact_metrics(spark):
    rng = random.Random(2)
    edges = [(rng.randint(1, 900), int(900 * rng.random() ** 2) + 1) for _ in range(2700)]
    edges += [(1000 + i, 1001 + i) for i in range(3)] + [(1003, 5), (7, 7), edges[0]]
    got = estimated_path_metrics(spark.createDataFrame(edges, "src long, dst long")).first()
    nodes, pairs, mean, diameter = exact_metrics(edges)
    assert got.nodes == nodes
    assert got.reachable_pairs == pytest.approx(pairs, rel=0.05)
    assert got.average_path_length == pytest.approx(mean, rel=0.05)
    assert diameter - 1 <= got.diameter <= diameter


def test_small_networks(spark):
    got = estimated_path_metrics(spark.createDataFrame([(1, 2), (2, 3), (4, 5)], "src long, dst long"))
    assert tuple(got.first()) == (5, 4.0, 1.25, 2)
    alone = estimated_path_metrics(spark.createDataFrame([(1, 1)], "src long, dst long"))
    assert tuple(alone.first()) == (1, 0.0, None, None)
    assert tuple(estimated_path_metrics(spark.createDataFrame([], "src long, dst long")).first()) == (
        0, 0.0, None, None)


def test_sketches_keep_two_rounds_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sketches, "new_run_dir", lambda *_: str(tmp_path))
    chain = spark.createDataFrame([(i, i + 1) for i in range(6)], "src long, dst long")
    assert tuple(sketches.estimated_path_metrics(chain).first()) == (7, 21.0, pytest.approx(8 / 3), 6)
    assert len(list(tmp_path.glob("sketches_*"))) == 2
    assert len(list(tmp_path.glob("measured_paths/from_0/reached_*"))) == 2


def slow_groups(brands):
    def form(brand):
        return "".join(c for c in brand.lower() if c.isalpha() or c.isdecimal())

    def near(a, b):
        if a == b:
            return True
        if min(len(a), len(b)) < 4 or abs(len(a) - len(b)) > 1:
            return False
        a, b = sorted((a, b), key=len)
        return (any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(a) < len(b)
                else sum(x != y for x, y in zip(a, b)) == 1)

    counts = Counter(b for b in brands if b and form(b))
    group = {b: b for b in counts}
    changed = True
    while changed:
        changed = False
        for a in counts:
            for b in counts:
                if group[b] < group[a] and near(form(a), form(b)):
                    group[a], changed = group[b], True
    out = []
    for brand, n in counts.items():
        members = [b for b in counts if group[b] == group[brand]]
        if len(members) > 1:
            out.append((brand, n, min(members, key=lambda b: (-counts[b], b))))
    return sorted(out)


def test_brand_groups_match_brute_force(spark):
    rng = random.Random(7)
    brands = [None, "", "--", "Red Kite", "Red Kite", "redkite", "Red Kitee ", "Blue", "abc", "abd", "ÉTOILE", "étoile"]
    for _ in range(60):
        name = "".join(rng.choices("abcé 1", k=rng.randint(3, 7)))
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(name))
            brands += [name, name[:at] + rng.choice(["", "b", name[at] + "c"]) + name[at + 1:]]
    found = listings.misspelt_groups(spark.createDataFrame([(b,) for b in brands], "brand string"))
    assert sorted(map(tuple, found.collect())) == slow_groups(brands)


def test_stored_index_answers_like_the_texts(spark, tmp_path):
    rng = random.Random(1)
    words = ["Love", "story", "her", "fox", "été", "a-b"]
    docs = spark.createDataFrame(
        [(i, " ".join(rng.choices(words, k=rng.randint(0, 12)))) for i in range(60)]
        + [(90, None), (91, "Her last love. Story ends")], "id long, body string")
    path = str(tmp_path / "index")
    search_index.store_index(docs, "id", "body", path)
    for gap, a, b in ((0, "love", "story"), (3, "fox", "FOX"), (5, "her", "été")):
        near = text.near_matches(docs, "id", "body", a, b, gap)
        found = search_index.find(spark, path, search_index.Search.of(f"{a} NEAR/{gap} {b}"))
        assert sorted(found.collect()) == sorted(near.collect())
    both = search_index.find_all(spark, path, ['"love story"', "love STORY", "", "unheard"])
    lower = {r.id: text.fold_ascii_text(r.body or "").replace(".", "").replace("-", " ").split() for r in docs.collect()}
    phrase = {i for i, ws in lower.items() if any(ws[j:j + 2] == ["love", "story"] for j in range(len(ws)))}
    held = {i for i, ws in lower.items() if {"love", "story"} <= set(ws)}
    assert {tuple(r) for r in both.collect()} == {(1, i) for i in phrase} | {(2, i) for i in held}
    best = text.best_matches(docs, "id", "body", "love fox", 10).select("pos", "id", F.round("score", 9))
    ranked = search_index.ranked(spark, path, "love fox", 10).select("pos", "id", F.round("score", 9))
    assert sorted(ranked.collect()) == sorted(best.collect())


def test_a_search_reads_the_folders_of_its_words(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two three four five six seven")], "id long, body string")
    search_index.store_index(docs, "id", "body", str(tmp_path / "index"))
    plan = search_index.find(spark, str(tmp_path / "index"), search_index.Search.of("two"))
    assert len(plan.inputFiles()) >= 1
    text_plan = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in text_plan and "folder" in text_plan.split("PartitionFilters: [")[1].split("]")[0]


def test_pruned_and_split_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 25), rng.randint(1, 60)) for _ in range(500)] + [(1, i) for i in range(60)]
    members = spark.createDataFrame(rows, "place long, who long")

    def totals(pairs, least):
        sums = pairs.groupBy("member1", "member2").agg(F.sum("pair_rows").alias("n")).where(F.col("n") >= least)
        return sorted(map(tuple, sums.collect()))

    slow = Counter((a, b) for g, a in rows for h, b in rows if g == h and a < b)
    for least in (1, 4):
        expected = sorted((a, b, n) for (a, b), n in slow.items() if n >= least)
        for size in (5000, 7):
            pairs = cooccurring_pairs(members, "place", "who", least=least, members_per_task=size)
            assert totals(pairs, least) == expected
