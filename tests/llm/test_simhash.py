"""Fingerprints and groups against a brute-force version."""

import random

import numpy as np
import xxhash

from sheaf.llm.simhash import close_links, near_duplicate_groups


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(items):
    """Smallest id reachable for (id, fingerprint) rows, by repeated relaxation."""
    label = [i for i, _ in items]
    changed = True
    while changed:
        changed = False
        for x, (_, p) in enumerate(items):
            for y, (_, q) in enumerate(items):
                if (p ^ q).bit_count() <= 2 and label[y] < label[x]:
                    label[x], changed = label[y], True
    return label


def test_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(40):
        words = [f"W{rng.randint(0, 500)}é" for _ in range(rng.randint(1, 80))]
        for _ in range(rng.randint(1, 5)):
            copy = list(words)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows) * 7 % 211, " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE\ttwo"), rows[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, print int")
    got = sorted((r.doc_id, r.fingerprint % 2 ** 64, r.component_id)
                 for r in near_duplicate_groups(docs).collect())
    items = [(i, slow_fingerprint(t)) for i, t in rows]
    assert got == sorted((i, p, c) for (i, p), c in zip(items, slow_groups(items)))


def test_links_connect_all_close_fingerprints():
    rng = np.random.Generator(np.random.PCG64(2))
    base = rng.integers(0, 2 ** 63, 5, dtype=np.uint64)
    prints = np.unique(np.concatenate(
        [np.array([int(b) ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(12)], np.uint64)
         for b in base]))
    links = close_links(prints, 2)
    assert len(links) == len(prints) - len(base)
    assert all(((a ^ b) % 2 ** 64).bit_count() <= 24 for a, b in links)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []
