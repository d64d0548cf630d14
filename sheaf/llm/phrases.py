"""Mining of collocations: phrases whose words occur together unusually often.

Phrases are counted by dynamic itemset counting.  The corpus lies in a few
shards that are scanned in a circle.  Every scan counts phrases of all lengths
at once: a longer phrase joins in as soon as both phrases inside it (without
its last and without its first word) have reached the threshold, and it is
complete after one full circle.  Pairs therefore start during the first circle
of the words, and triples during that of the pairs.

A phrase that reaches the threshold in the whole corpus reaches its share of it
in some shard.  That is when it counts as frequent, so no sums over several
scans are needed on the way.  Frequent phrases are sent to the scans as a filter
of fixed size.  Counts travel as blocks of sorted keys, one for each range of
keys, which takes little more than the keys themselves.  A shard met again counts only phrases that its earlier scans
passed over, so every count is exact, however many phrases the filter lets
through by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.llm.membership import hash_filter, passes
from sheaf.llm.staging import stored
from sheaf.llm.words import document_word_hashes, mix
from sheaf.tables import read_table

WORDS_AT_ONCE, TEXT_AT_ONCE = 1 << 18, 1 << 22
#: Room for a million different words, where Parquet's usual dictionary ends at 131,072.
WORD_DICTIONARY = {"parquet.dictionary.page.size": str(1 << 23)}
#: About so many keys are summed at a time.
RANGE_KEYS = 1 << 19
#: Neighbouring rows share a place, so that a phrase's words are read once, not wherever it occurs.
PLACE_BITS = 11
BREAKS = r"[.,;:!?\n\x0B\f\r]+"
#: A break becomes a word of its own; no other word can hold this character.
BREAK = next(document_word_hashes(pa.array(["."])))[0]


def _pieces(texts: pa.Array) -> pa.Array:
    """Lower-cased texts with a word of its own for every break."""
    return pc.replace_substring_regex(pc.ascii_lower(texts.fill_null("")), BREAKS, " . ")


def parts(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of a batch whose sizes add up to ``limit`` at most, or one larger row."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(ends):
        room = (ends[at - 1] if at else 0) + limit
        stop = max(at + 1, int(np.searchsorted(ends, room, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from parts(batch, pc.binary_length(batch.column("text")), TEXT_AT_ONCE)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word hashes, each text ended by a break."""
    for batch in _by_text(batches):
        rows = [np.append(words, BREAK) for words in document_word_hashes(_pieces(batch.column("text")))]
        ends = np.cumsum([0] + [len(words) for words in rows]).astype(np.int32)
        hashes = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
        n = np.array([np.count_nonzero(words != BREAK) for words in rows], dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("shard"), batch.column("place"), batch.column("lang"), pa.array(n),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))],
            names=["shard", "place", "lang", "n", "words"])


def _phrase_keys(words: np.ndarray, langs: np.ndarray, longest: int
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, a key of every phrase in its language, and which ones hold no break."""
    keys, whole = mix(words * np.uint64(3) + langs), words != BREAK
    yield keys, whole
    for length in range(2, longest + 1):
        keys = mix(keys[:-1] * np.uint64(5) + words[length - 1:])
        whole = whole[:-1] & whole[1:]
        yield keys, whole


def _by_place(batches: Iterator[pa.RecordBatch]
              ) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Texts of one place at a time: the place, the words, their languages and the rows."""
    for batch in batches:
        places = batch.column("place").to_numpy()
        edges = np.flatnonzero(np.diff(places)) + 1
        for at, stop in zip([0, *edges], [*edges, len(places)]):
            same = batch.slice(at, stop - at)
            for part in parts(same, pc.list_value_length(same.column("words")), WORDS_AT_ONCE):
                lists = part.column("words")
                langs = np.repeat(part.column("lang_hash").to_numpy().view(np.uint64),
                                  pc.list_value_length(lists).to_numpy())
                yield int(places[at]), lists.flatten().to_numpy().view(np.uint64), langs, part


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])


def _scan(longest: int, found, before, count_words: bool, range_bits: int):
    """Count phrases whose inner phrases are in ``found``, but not those already so in ``before``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, words, langs, _ in _by_place(batches):
            counted = np.full(len(words), count_words)
            for length, (keys, whole) in enumerate(_phrase_keys(words, langs, longest), 1):
                wanted = np.sort(keys[whole & counted])
                starts = _runs(wanted)
                n = np.diff(np.append(starts, len(wanted))).astype(np.int32)
                different = wanted[starts]
                ranges = (different >> np.uint64(63 - range_bits) >> np.uint64(1)).astype(np.int64)
                edges = _runs(ranges)
                blocks = list(zip(edges.tolist(), [*edges[1:].tolist(), len(ranges)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(edges), length, np.int32)), pa.array(ranges[edges]),
                     pa.array(np.full(len(edges), place)),
                     pa.array([different[at:stop].tobytes() for at, stop in blocks], pa.binary()),
                     pa.array([n[at:stop].tobytes() for at, stop in blocks], pa.binary())],
                    names=["length", "range", "place", "keys", "n"])
                now, earlier = (np.zeros(len(keys), dtype=bool) if often is None
                                else passes(often.value, keys) for often in (found, before))
                counted = now[:-1] & now[1:] & ~(earlier[:-1] & earlier[1:])
    return run


def _sum_blocks(share: int):
    """Total counts in one range of keys, with a place for phrases that reach ``share``."""
    def run(group: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(blocks.column("keys").to_pylist()), np.uint64)
        n = np.frombuffer(b"".join(blocks.column("n").to_pylist()), np.int32)
        sizes = pc.binary_length(blocks.column("keys")).to_numpy() // 8
        order = np.argsort(keys)
        keys = keys[order]
        starts = _runs(keys)
        sums = np.add.reduceat(n[order], starts, dtype=np.int64)
        places = np.repeat(blocks.column("place").to_numpy(), sizes)[order[starts]]
        return pa.table({"key": keys[starts].view(np.int64),
                         "length": np.full(len(starts), group[0].as_py(), np.int32),
                         "n": sums, "place": np.where(sums >= share, places, -1)})
    return run


def _among(found):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            yield batch.filter(pa.array(passes(found.value, keys)))
    return run


def count_phrases(texts: DataFrame, longest: int = 3, least: int = 10,
                  shards: int = 2) -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``least`` times.

    ``texts`` has ``shard`` (0 to ``shards`` - 1), ``place`` (a number for neighbouring rows),
    ``lang``, ``n`` (words) and ``words`` (hashes, a break after each text).  Returns ``key``, ``length``, ``n``
    and ``place``, one of those where the phrase occurs.
    """
    spark = texts.sparkSession
    share = -(-least // shards)
    words = texts.agg(F.sum("n")).first()[0] or 0
    range_bits = (words // shards // RANGE_KEYS).bit_length()
    sums = (F.sum("n").alias("n"), F.max("place").alias("place"))
    found, filters, parts = None, [], []
    for step in range(longest * shards):
        before = filters[step - shards] if step >= shards else None
        filters.append(found)
        if before is not None and np.array_equal(found.value, before.value):
            continue
        part = stored(
            texts.where(F.col("shard") == step % shards)
            .select("place", F.xxhash64("lang").alias("lang_hash"), "words")
            .mapInArrow(_scan(longest, found, before, step < shards, range_bits),
                        "length int, range long, place long, keys binary, n binary")
            .groupBy("length", "range")
            .applyInArrow(_sum_blocks(share), "key long, length int, n long, place long"), "phrase-counts")
        parts.append(part)
        often = hash_filter(part.where(F.col("n") >= share))
        found = spark.sparkContext.broadcast(often if found is None else often | found.value)
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return (counts.mapInArrow(_among(found), counts.schema).groupBy("key", "length")
            .agg(*sums).where(F.col("n") >= least))


def _at_place(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    return mix(keys + places.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key for each phrase together with its place."""
    for batch in batches:
        keys = _at_place(batch.column("key").to_numpy().view(np.uint64), batch.column("place").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])


def _phrase_words(longest: int, wanted):
    """The word hashes of phrases, each read at its own place only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, words, langs, part in _by_place(batches):
            row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("words")).to_numpy())
            for length, (keys, whole) in enumerate(_phrase_keys(words, langs, longest), 1):
                at = np.flatnonzero(whole & passes(wanted.value, _at_place(keys, np.array([place]))))
                different, first = np.unique(keys[at], return_index=True)
                at = at[first]
                phrases = words[at[:, None] + np.arange(length)].ravel().view(np.int64)
                ends = np.arange(0, len(phrases) + 1, length, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(different.view(np.int64)), part.column("lang").take(pa.array(row[at])),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(phrases))],
                    names=["key", "lang", "words"])
    return run


def _spell(wanted):
    """The texts of words in the filter ``wanted``, once for each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, str] = {}
        for batch in _by_text(batches):
            texts, before = _pieces(batch.column("text")), len(known)
            for row, words in enumerate(document_word_hashes(texts)):
                split = None
                at = np.flatnonzero(passes(wanted.value, words))
                for place, word in zip(at.tolist(), words[at].view(np.int64).tolist()):
                    if word not in known:
                        split = split or texts[row].as_py().encode().split()
                        known[word] = split[place].decode()
            new = list(known.items())[before:]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in new], pa.int64()),
                                              pa.array([t for _, t in new], pa.string())],
                                             names=["hash", "word"])
    return run


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with the score of their weakest cut."""
    phrases = counts.where("length > 1").select("lang", "words", "length", F.col("n").alias("a"))
    part = counts.select("lang", F.col("words").alias("part"), "n")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumn("part", F.expr("slice(words, 1, k)"))
            .join(part.withColumnRenamed("n", "l"), ["lang", "part"])
            .withColumn("part", F.expr("slice(words, k + 1, length - k)"))
            .join(part.withColumnRenamed("n", "r"), ["lang", "part"]))
    # 38 digits hold a million times the square of 10 ** 16 occurrences.
    wide = {name: f"CAST({name} AS DECIMAL(38, 0))" for name in "alr"}
    score = F.expr(f"{wide['a']} * {wide['a']} * 1000000 div ({wide['l']} * {wide['r']})")
    return (cuts.withColumn("score", score).groupBy("lang", "words", "length", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "words", "length", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50,
                 top: int = 2000, shards: int = 2, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language, by how strongly their words belong together.

    A phrase has 2 to ``longest`` words of one piece between punctuation marks
    or line ends and occurs at least ``least`` times.  Cut in two, it scores
    ``1000000 * a * a / (l * r)``, rounded down, for ``a`` occurrences of the
    phrase and ``l`` and ``r`` of its parts; the weakest cut counts.  A phrase
    is left out if a longer one holds it and occurs at least ``inside`` per
    cent as often.  Ties go to the more frequent, then the smaller phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``.  A null language is ``und``; null and empty
    texts have no words; repeated rows count each time.  Other columns are not
    read.  Words are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    rows = docs.select(F.shiftright(F.monotonically_increasing_id(), PLACE_BITS).alias("place"),
                       F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                       F.col(text_col).alias("text"))
    texts = stored(rows.withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(shards)).cast("int"))
                   .mapInArrow(_encode, "shard int, place long, lang string, n long, words array<long>"),
                   "encoded-texts", "shard", **WORD_DICTIONARY)
    frequent = stored(count_phrases(texts, longest, least, shards), "frequent-phrases")
    wanted = spark.sparkContext.broadcast(hash_filter(frequent.mapInArrow(_places, "key long"), log_bits=28))
    phrases = (texts.select("place", "lang", F.xxhash64("lang").alias("lang_hash"), "words")
               .mapInArrow(_phrase_words(longest, wanted), "key long, lang string, words array<long>")
               .distinct())
    # Written before the joins, so that Spark can split very common words.
    counts = stored(frequent.join(phrases, "key").drop("key", "place"), "phrases")
    scored = stored(_scored(counts), "scored-phrases")

    inner = F.expr("flatten(transform(sequence(2, length - 1), m -> "
                   "transform(sequence(1, length - m + 1), i -> slice(words, i, m))))")
    longer = (scored.where("length > 2").select("lang", "a", F.explode(inner).alias("words"))
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    # Ties at the last rank stay until the phrases are spelt out.
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = stored(
        scored.join(longer, ["lang", "words"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
        .withColumn("rank", F.rank().over(strongest)).where(F.col("rank") <= top)
        .drop("rank", "longer", "length"), "strongest-phrases")

    used = best.select(F.explode("words").alias("key"))
    wanted = spark.sparkContext.broadcast(hash_filter(used))
    spelling = (rows.select("text").mapInArrow(_spell(wanted), "hash long, word string")
                .groupBy("hash").agg(F.min("word").alias("word")))
    in_order = F.array_sort(F.collect_list(F.struct("i", "word")))
    spelt = (best.select("lang", "words", F.posexplode("words").alias("i", "hash")).join(spelling, "hash")
             .groupBy("lang", "words")
             .agg(F.array_join(F.transform(in_order, lambda w: w["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(spelt, ["lang", "words"])
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(texts.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the corpus."""
    return collocations(read_table(spark, data_dir, "documents"))
