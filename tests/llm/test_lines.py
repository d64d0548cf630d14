"""Line removal against a brute-force version, and deletions undone."""

import random

import numpy as np

from sheaf.llm.lines import CuckooFilter, LineIndex, remove_repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key_of(line):
    key = line.strip(" \t\n\v\f\r").translate(LOWER)
    return key if len(key) >= 10 else None


def brute_force(rows):
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if key := key_of(line):
                first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (key_of(x) and first[key_of(x)] < i)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def make_rows():
    rng = random.Random(3)
    shared = [f"Shared Line number {i}" for i in range(30)] + ["short", "ÉÉÉÉÉÉÉÉÉ", "ééééééééééé", ""]
    rows = []
    for i in range(200):
        lines = [rng.choice(shared) if rng.random() < 0.5 else f"own {i} {rng.random()}"
                 for _ in range(rng.randint(0, 12))] + ["the line that every document has"]
        lines = [rng.choice([x, x.upper(), f"  {x}\t", x + "\r"]) for x in lines]
        rows.append((rng.randint(0, 150), "\n".join(lines)))
    return rows + [(900, None), (901, ""), (902, "\n\n"), (903, "x" * 2_000_000), rows[0]]


def test_matches_brute_force(spark):
    rows = make_rows()
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in rows],
                                 "doc_id long, text string, drops string, n_lines int")
    got = remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "drops", "n_lines", "n_dropped"]
    rows_out = sorted((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in got.collect())
    assert rows_out == brute_force(rows)


def test_insert_and_delete_are_reversible(spark):
    rows = [r for r in {i: (i, t) for i, t in make_rows()}.values()]
    docs = spark.createDataFrame(rows, "id long, text string")
    odd, even = docs.where("id % 2 = 1"), docs.where("id % 2 = 0")
    repeats = lambda index: sorted(tuple(r) for r in index.repeats().distinct().collect())
    whole = LineIndex(shards=3).insert(docs)
    grown = LineIndex(shards=3).insert(odd).insert(even)
    assert repeats(grown) == repeats(whole)
    assert repeats(grown.delete(even.select("id"))) == repeats(LineIndex(shards=3).insert(odd))
    again = grown.delete(even.select("id")).insert(even)
    assert repeats(again) == repeats(whole)


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    keys = np.random.Generator(np.random.PCG64(1)).integers(0, 2 ** 63, 60_000, dtype=np.uint64)
    held = CuckooFilter()
    for part in np.split(keys[:50_000], 10):
        held.add(part[~held.contains(part)])
    assert held.contains(keys[:50_000]).all()
    assert held.contains(keys[50_000:]).mean() < 0.01
    held = CuckooFilter.load(held.dump())
    held.remove(keys[:2_000])
    assert held.contains(keys[:2_000]).mean() < 0.01
    assert held.contains(keys[2_000:50_000]).mean() > 0.999


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_lines(docs).collect() == []
