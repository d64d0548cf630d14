"""Top-k search against a brute-force version."""

import math

import numpy as np
import pyarrow as pa

from sheaf.llm.vectors import _index_block, best_of_block, build_index, quantised, search_index


def test_matches_brute_force(spark):
    random = np.random.Generator(np.random.PCG64(8))
    base = random.standard_normal((700, 16)) * random.choice([0.01, 0.3, 1], (700, 1))
    base[100:180] = base[100]
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(base)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [math.nan] * 16), (1003, [math.inf] * 16),
           (1004, []), (1005, [0.0] * 16), (1006, [2.0])]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = docs.select(docs.vec_id.alias("id"), quantised("embedding").alias("vector")).where(
        "vector is not null")
    held = {r.id: np.pad(np.array(r.vector, dtype=np.int64), (0, 16 - len(r.vector)))
            for r in vectors.collect()}
    assert held[5].tolist() == [math.floor(1024 * float(np.float32(x))) for x in base[5]]
    assert sorted(held) == [*range(700), 1004, 1005, 1006]
    got = search_index(build_index(vectors, block_rows=90), vectors.where("id % 20 = 0"), 10,
                       queries_at_once=8).collect()
    expected = []
    for query in [i for i in held if i % 20 == 0]:
        scores = sorted((-int(held[query] @ v), i) for i, v in held.items() if i != query)[:10]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "id long, vector array<long>")
    got = search_index(build_index(vectors), vectors.where("id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 11)]
    assert search_index(build_index(vectors.limit(0)), vectors.limit(0)).collect() == []


def test_few_candidates_are_left_after_earlier_blocks():
    random = np.random.Generator(np.random.PCG64(5))
    vectors = np.floor(random.standard_normal((4000, 64)) * 128).astype(np.int64)
    vectors[1000:3000] = vectors[7]  # made-up copies of one vector
    block = _index_block(pa.table({"id": np.arange(4000), "block": np.zeros(4000, np.int64),
                                   "vector": pa.array(list(vectors))})).to_pylist()[0]
    assert len(block["segments"]) <= 3
    asked = np.array([7, 8, 9])
    scores = vectors[asked] @ vectors.T
    scores[np.arange(3), asked] = -2 ** 60
    order = np.lexsort((np.broadcast_to(np.arange(4000), scores.shape), -scores))[:, :10]
    tops = np.full((3, 10), -np.inf)
    got = sorted(zip(*map(np.ndarray.tolist, best_of_block(block, asked, vectors[asked], 10, tops))),
                 key=lambda row: (row[0], -row[2], row[1]))
    for place, query in enumerate(asked.tolist()):
        best = [(i, score) for q, i, score in got if q == query][:10]
        assert best == [(i, scores[place, i]) for i in order[place].tolist()]
        assert tops[place].tolist() == [score for _, score in best]
    # Copies with larger ids than the best ten are not scored, nor is anything below earlier scores.
    assert len(got) < 100
    assert len(best_of_block(block, asked, vectors[asked], 10, 2 * tops)[0]) == 0
