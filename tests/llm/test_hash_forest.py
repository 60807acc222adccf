"""Nearest vectors against comparing all of them; the vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from fundlytics.llm.hash_forest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, shard int"


def rows(vectors: np.ndarray) -> list[tuple]:
    return [(i, v, "clash", 0) for i, v in enumerate(vectors.astype(np.float32).tolist())]


def all_pairs(vectors: np.ndarray, queries: list[int], k: int = 5) -> dict[int, list[int]]:
    v = vectors.astype(np.float32).astype(float)
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    return {q: [i for i in np.lexsort((np.arange(len(v)), -(unit @ unit[q]))).tolist() if i != q][:k] for q in queries}


def test_recall_over_several_shards(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((24_000, 48))
    vectors[:4000] = vectors[0] + 0.3 * vectors[:4000]  # a large group of near copies
    frame = spark.createDataFrame(rows(vectors), SCHEMA).repartition(4)
    truth = all_pairs(vectors, list(range(0, 24_000, 200)))
    found = {q: set() for q in truth}
    for r in nearest_vectors(frame, frame.where("vec_id % 200 = 0"), shard_rows=9000).collect():
        found[r.query_id].add(r.vec_id)
    assert all(len(f) == 5 for f in found.values())
    assert sum(len(found[q] & set(near)) for q, near in truth.items()) >= 0.9 * 5 * len(truth)


def test_order_scores_and_ties(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((300, 8))
    vectors[100:140] = vectors[7]
    frame = spark.createDataFrame(rows(vectors), SCHEMA)
    got = nearest_vectors(frame.union(frame.limit(20)), frame.where("vec_id % 7 = 0"), shard_rows=100).collect()
    exact = vectors.astype(np.float32).astype(float)
    truth = all_pairs(vectors, list(range(0, 300, 7)))
    truth[7] = [100, 101, 102, 103, 104]
    for q, near in truth.items():
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        if not 100 <= q < 140:
            assert [r.vec_id for r in mine] == near
        for r in mine:
            a, b = exact[q], exact[r.vec_id]
            assert math.isclose(r.score, a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs_tol=1e-12)


def test_odd_vectors_take_no_part(spark):
    odd = [
        (1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]), (6, [1.0, math.nan]),
        (7, [math.inf, 1.0]), (8, []), (None, [1.0, 0.0]), (9, [1.0, 0.0, 0.0]), (10, [-1e-300, 1e-300]), (11, [1e300, 0.0]),
    ]
    frame = spark.createDataFrame(odd, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, round(r.score, 9)) for r in nearest_vectors(frame, frame).collect()}
    half = round(math.sqrt(0.5), 9)
    assert [got[1, i] for i in (1, 2, 3)] == [(11, 1.0), (2, half), (10, -half)]
    assert [got[2, i] for i in (1, 2, 3)] == [(1, half), (11, half), (10, 0.0)]
    assert {q for q, _ in got} == {1, 2, 10, 11} and len(got) == 12
    assert nearest_vectors(frame.where("false"), frame).count() == nearest_vectors(frame, frame.where("false")).count() == 0
