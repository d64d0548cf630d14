"""Word-window removal against a brute-force version."""

import random

from sheaf.llm.substrings import remove_repeated_windows


def brute_force(rows, length):
    holder = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for s in range(len(words) - length + 1):
            key = tuple(words[s:s + length])
            holder[key] = min(holder.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for s in range(len(words) - length + 1):
            if holder[tuple(words[s:s + length])] < i:
                gone.update(range(s, s + length))
        kept = b" ".join(w for p, w in enumerate(words) if p not in gone).decode()
        out.append((i, kept, len(words), len(gone)))
    return sorted(out)


def make_rows(seed, length):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(40)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(length - 2, 4 * length))]
                for _ in range(6)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [rng.choice(vocabulary) for _ in range(rng.randint(0, 2 * length))]
            words += rng.choice(passages)
            if words and rng.random() < 0.5:
                words[rng.randrange(len(words))] = "changed"
        rows.append((rng.randint(0, 50), rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(100, None), (101, ""), (102, "same " * 5000), (103, "same " * 70), rows[0],
             (104, "x" * 3_000_000), (105, "a b " * length)]
    return rows


def test_matches_brute_force(spark):
    for length in (50, 7):
        rows = make_rows(length, length)
        docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, "
                                                                   "n_words int")
        got = sorted(tuple(r) for r in remove_repeated_windows(docs, length).collect())
        assert got == brute_force(rows, length)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_windows(docs).collect() == []


def test_null_ids_rank_last(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (5, text)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in remove_repeated_windows(docs).collect()}
    assert got == {None: 60, 5: 0}
