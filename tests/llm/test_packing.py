"""Pieces cover their documents exactly, sequences hold, and the bound is a bound."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sheaf.llm.packing import (best_fit_decreasing, bins_needed, byte_bpe_encoder, pack_documents,
                               read_tokenizer)


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer()


def test_encoder_matches_the_tokenizer_file(tokenizer_json):
    expected, encode = Tokenizer.from_str(tokenizer_json), byte_bpe_encoder(tokenizer_json)
    for text in ["", "It's  fine\n\n ok\t!", "a  b\n \nc   d", "日本語 ½ x²", "<|endoftext|> a",
                 "\x1c\x1d !\x85b　c", "x" * 5000, " " * 300]:
        assert encode(text) == expected.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_place(spark, tokenizer_json):
    rng, encode = random.Random(1), byte_bpe_encoder(tokenizer_json)
    rows = [(i, " ".join(rng.choice(["alpha", "beta", "é", "x1"])
                         for _ in range(rng.choice([3, 20, 60, 200])))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "y z " * 20_000), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, part int")
    got = pack_documents(docs, tokenizer_json, capacity=128, pieces_per_part=40).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        ids = np.array(encode(text or "") + [0], dtype="<u4")
        at = 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and (n == 0 or r.length == 128)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 128
    needed = bins_needed(np.array([r.length for r in got]), 128)
    assert needed <= len(sequences) <= 1.03 * needed


def test_repeated_rows_and_empty_table(spark, tokenizer_json):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    got = pack_documents(docs, tokenizer_json).collect()
    assert sorted(r.offset for r in got) == [0, got[0].length]
    assert pack_documents(docs.limit(0), tokenizer_json).collect() == []


def fewest_bins(lengths, capacity):
    """Exact optimum by search over which bin takes the next length."""
    best = [len(lengths)]

    def place(i, room):
        if len(room) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(room)
            return
        for b in {r: j for j, r in enumerate(room) if r >= lengths[i]}.values():
            place(i + 1, room[:b] + [room[b] - lengths[i]] + room[b + 1:])
        place(i + 1, room + [capacity - lengths[i]])

    place(0, [])
    return best[0]


def test_bound_never_exceeds_the_optimum():
    rng, tight = random.Random(4), 0
    for _ in range(300):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        bound, optimum = bins_needed(np.array(lengths), 20), fewest_bins(lengths, 20)
        bins = best_fit_decreasing(np.array(lengths), 20)
        assert bound <= optimum <= bins.max() + 1
        assert np.bincount(bins, weights=lengths).max() <= 20
        tight += bound == optimum
    assert tight > 270
