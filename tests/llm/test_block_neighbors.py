"""The nearest vectors equal those of a search over all pairs."""

import math

import numpy as np

from ridewire.llm import block_neighbors

SCHEMA = "vec_id long, embedding array<float>, rank string, label int"


def _expected(vectors, k):
    result = []
    for q in (i for i in vectors if i % 3 == 0):
        a = vectors[q]
        scores = [(-float((a * b).sum() / (np.linalg.norm(a) * np.linalg.norm(b))), i) for i, b in vectors.items() if i != q and len(a) == len(b)]
        result += [(q, rank, i, round(-s, 12)) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def test_result_equals_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=16).astype(np.float32).astype(float) for i in range(400)}
    vectors |= {i: vectors[9] for i in range(400, 480)} | {i: vectors[10] * 2 for i in range(480, 490)} | {i: rng.normal(size=3).astype(np.float32).astype(float) for i in range(600, 604)}
    rows = [(i, v.tolist(), "x", 1) for i, v in vectors.items()]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] + [1.0] * 15]
    rows += [(900 + i, v, None, None) for i, v in enumerate(odd)] + [rows[7], rows[9], (None, rows[7][1], None, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for blocks in ((1024, 4096), (20, 50)):
        got = block_neighbors.nearest_neighbors(df, "id % 3 = 0", 5, query_block=blocks[0], candidate_block=blocks[1]).collect()
        assert sorted((r.query_id, r.rank, r.vec_id, round(r.score, 12)) for r in got) == _expected(vectors, 5)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], "", 0), (1, [1.0, 1.0], "", 0)], SCHEMA)
    got = block_neighbors.nearest_neighbors(two, "id % 2 = 0", 5).collect()
    assert [(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in got] == [(0, 1, 1, round(math.sqrt(0.5), 9))]
    assert block_neighbors.nearest_neighbors(two.limit(0), "id % 2 = 0").count() == 0


def test_query_blocks_are_never_broadcast(spark):
    rows = [(i, [1.0, float(i)], "", 0) for i in range(200)]
    found = block_neighbors.nearest_neighbors(spark.createDataFrame(rows, SCHEMA), "id % 2 = 0", query_block=10, candidate_block=10)
    assert len(found.collect()) == 500  # the plan changes as sizes become known
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
