"""Nearest vectors against an exhaustive search, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from photoledger.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, rank int, bucket string"


def exhaustive(vectors, asked, k):
    """``{query: [(id, distance), ...]}`` over plain arrays."""
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], dtype=np.float32).astype(float)
    out = {}
    for q in asked:
        d = np.sqrt(((x - x[ids == q][0]) ** 2).sum(1))
        out[q] = sorted((float(a), int(i)) for a, i in zip(d, ids) if i != q)[:k]
    return out


def search(spark, vectors, every, k=10):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 0, "x") for i, v in vectors.items()]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest.nearest_vectors(table, table.where(f"vec_id % {every} = 0"), k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    return got


@pytest.mark.parametrize("spread", [0.15, 5.0])
def test_finds_nine_of_ten_neighbours(spark, spread):
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 24))
    x = centres[random.integers(0, 40, 3000)] + spread * random.normal(size=(3000, 24))
    vectors = dict(enumerate(x))
    want, got = exhaustive(vectors, range(0, 3000, 50), 10), search(spark, vectors, 50)
    assert set(got) == set(want) and all(len(g) == 10 for g in got.values())
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    exact = {q: dict((i, a) for a, i in exhaustive(vectors, [q], 3000)[q]) for q in (0, 50)}
    assert all(abs(a - exact[q][i]) < 1e-12 for q in exact for a, i in got[q])


def test_odd_rows_equal_vectors_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_POINTS", 20)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 3)
    vectors = {i: [1.0, 2.0, 3.0] for i in range(200)} | {i: [1.0, 2.0, 3.0 + i] for i in range(200, 230)}
    want = exhaustive(vectors, range(0, 230, 10), 4)
    odd = {1000: None, 1010: [0, 0, 0], 1020: [1, None, 2], 1030: [1, float("nan"), 2], 1040: [float("inf"), 1, 1], 1050: [1, 2], 1060: []}
    got = search(spark, vectors | odd, 10, 4)
    assert {q: got[q] for q in range(0, 200, 10)} == {q: want[q] for q in range(0, 200, 10)}  # ties go to smaller ids
    assert set(got) == set(want)


def test_few_or_no_vectors(spark):
    far = {0: [1.0, 0.0], 10: [1000.0, 5.0], 11: [-500.0, 7.0]}
    assert search(spark, far, 10) == exhaustive(far, [0, 10], 10)  # all there are, however far
    assert search(spark, {10: [1.0, 0.0]}, 10) == {}
    assert search(spark, {10: None}, 10) == {}
