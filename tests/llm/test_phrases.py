"""Collocations against a brute-force version."""

import random
import re
from collections import Counter

from sheaf.llm.phrases import collocations


def slow_collocations(rows, least, inside, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    found = {}
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(10 ** 6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k)
                    for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang, words] = (score, a, counts[lang, words[:k]], counts[lang, words[k:]])
    kept = {}
    for (lang, words), value in found.items():
        held = any(len(longer) > len(words) and other == lang and 100 * found[other, longer][1] >= inside * value[1]
                   and any(longer[i:i + len(words)] == words for i in range(len(longer)))
                   for other, longer in found)
        if not held:
            kept.setdefault(lang, []).append((-value[0], -value[1], " ".join(words).encode(), value))
    return sorted((lang, rank, phrase.decode(), a, l, r, totals[lang], score)
                  for lang, values in kept.items()
                  for rank, (_, _, phrase, (score, a, l, r)) in enumerate(sorted(values)[:top], 1))


def test_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["New", "york", "the", "of", "Ünion", "a-b", "x", "état", "city", "is"]
    rows = []
    for _ in range(150):
        words = [rng.choice(vocabulary[:rng.randint(3, 10)]) for _ in range(rng.randint(0, 40))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "!?"]) for w in words)
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    rows += [("en", None), ("en", ""), (None, "..."), ("de", "one word"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, words int")
    for top in (2000, 7):  # ties fall on both sides of rank 7
        got = sorted(map(tuple, collocations(docs.repartition(3), least=4, top=top).collect()))
        assert got == slow_collocations(rows, 4, 50, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
