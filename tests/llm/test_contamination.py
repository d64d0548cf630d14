"""Benchmark passages against a brute-force version."""

import random
import re

from sheaf.llm.contamination import contaminated_words


def split_words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def slow_contamination(docs, items, window):
    out = []
    for doc_id, text in docs:
        words, hit, held = split_words(text), set(), set()
        for item_id, item in items:
            parts = split_words(item)
            size = min(window, len(parts))
            for i in range(len(parts) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == parts[i:i + size]:
                        hit.update(range(at, at + size))
                        held.update([str(item_id)] if item_id is not None else [])
        out.append((doc_id, len(words), len(hit), sorted(held)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(30)] + ["Éa", "a", "a", "the"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 4, 9, 10, 11, 30]))))
             for i in range(8, 24)]
    items += [(40, items[5][1] + " more"), (41, None), (42, "--"), (None, "w1 w2 w3 w4"), items[3],
              (43, "a " * 14)]
    docs = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randint(0, 30))
        for _ in range(rng.randint(0, 2)):
            passage = (rng.choice(items)[1] or "").split()
            at = rng.randint(0, len(passage))
            words += [w.upper() for w in passage[at:]] + rng.choices(vocabulary, k=2)
        docs.append((i, rng.choice([" ", ", ", "\n", "_"]).join(words)))
    docs += [(60, None), (61, ""), (62, "a a a a a a a a a a a a"), (None, docs[1][1]), docs[2]]
    found = contaminated_words(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, row int"),
        spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == slow_contamination(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert contaminated_words(docs.limit(0), items).collect() == []
    assert list(map(tuple, contaminated_words(docs, items.limit(0)).collect())) == [(1, 2, 0, [])]
