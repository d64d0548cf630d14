"""Shards hold every record once; quality rules against brute-force counts."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sheaf.llm.outliers import apply_quality_rules
from sheaf.llm.sharding import write_shards


def test_shards_are_even_complete_and_shuffled(spark, tmp_path):
    rows = [(i // 2, f"text {i // 2}", i) for i in range(1003)] + [(None, None, 1), (None, "", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Slot int")
    first = write_shards(docs, str(tmp_path / "a"), shards=7, bucket_bytes=2000).collect()
    again = write_shards(docs.repartition(5), str(tmp_path / "b"), shards=7, bucket_bytes=2000)
    assert sorted(map(str, again.collect())) == sorted(map(str, first))
    assert Counter((r.doc_id, r.text) for r in first) == Counter(r[:2] for r in rows)
    slots = defaultdict(list)
    for r in first:
        slots[r.shard].append((r.slot, r.doc_id))
    assert sorted(slots) == list(range(7))
    assert all([s for s, _ in sorted(held, key=lambda x: x[0])] == list(range(len(held)))
               for held in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [i for _, i in sorted(slots[0], key=lambda x: x[0]) if i is not None]
    rising = sum(a < b for a, b in zip(order, order[1:])) / len(order)
    assert 0.3 < rising < 0.7
    assert write_shards(docs.limit(0), str(tmp_path / "c")).collect() == []


def brute_force(text):
    text = text or ""
    words = text.encode().split()
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i:i + 5])].append(i)
    repeated = {i + j for starts in windows.values() if len(starts) > 1 for i in starts
                for j in range(5)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_and_outliers(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdéfgh") for _ in range(rng.randint(1, 9))) for _ in range(500)]
    rows = []
    for i in range(900):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(1, 200))]
        if i % 10 == 0:
            words = [w + "***" for w in words]
        if i % 17 == 0:
            words = words[:7] * 5
        text = "".join(w + rng.choice([" ", " ", " ", "\n", "\n\n"]) for w in words)
        rows.append((i, text, rng.choice(["en", None]), "ab"[i % 2], "x"))
    rows += [(1000, None, None, None, "x"), (1001, "", "en", "z", "x"), (1002, "q " * 50_000, "en", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    got = apply_quality_rules(docs, least_group=150).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == brute_force(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        if r.base_failed:
            assert not r.kept
        elif r.n_words > 20:
            assert r.kept == (r.doc_id % 10 > 0)
    assert apply_quality_rules(docs.limit(0)).collect() == []


def made_up_texts(rng, count):
    """Texts of 40 to 150 invented words without symbols."""
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(40, 150))) for _ in range(count)]


def test_junk_copies_in_a_third_of_a_source_are_rejected(spark):
    texts = made_up_texts(random.Random(4), 401)
    # Made up for this test: one text with symbols on every word, copied 200 times.
    junk = " ".join(w + "***" for w in texts.pop().split())
    rows = [(text, "en", "a") for text in texts + [junk] * 200]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    got = apply_quality_rules(docs).groupBy((F.col("n_symbols") > 0).alias("junk"), "kept").count()
    counts = {(r["junk"], r["kept"]): r["count"] for r in got.collect()}
    assert (True, True) not in counts and counts[True, False] == 200
    assert counts[False, True] >= 396


def test_symbols_on_a_third_of_the_words_are_rejected(spark):
    texts = made_up_texts(random.Random(5), 400)
    # Made up for this test: every tenth text has a symbol on 30 to 50 % of its words.
    for i in range(0, 400, 10):
        words = texts[i].split()
        marked = -(-len(words) * (30 + i // 20) // 100)
        texts[i] = " ".join([w + "#" for w in words[:marked]] + words[marked:])
    docs = spark.createDataFrame([(text, "en", "a") for text in texts],
                                 "text string, lang string, source string")
    got = apply_quality_rules(docs).collect()
    assert not any(r.kept for r in got if r.n_symbols)
    assert sum(r.kept for r in got) >= 356


def test_verdicts_do_not_jump_when_a_source_grows(spark):
    rng = random.Random(6)
    usual = made_up_texts(rng, 300)
    # Made up for this test: source b has a symbol on every fifth word.
    marked = [" ".join(w + "#" * (i % 5 == 0) for i, w in enumerate(text.split()))
              for text in made_up_texts(rng, 200)]
    rows = [(i, text, lang, source) for lang, size in (("en", 199), ("de", 200))
            for source, texts in (("a", usual[:150]), ("b", marked[:size]), ("c", usual[150:]))
            for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    far = {(r.lang, r.source, r.doc_id): r.distance for r in apply_quality_rules(docs).collect()}
    for i in range(199):
        small, large = far["en", "b", i], far["de", "b", i]
        assert abs(small - large) < 0.1 * (1 + small)
