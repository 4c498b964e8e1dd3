"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from quotelake.llm import nearest
from quotelake.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def _brute_force(rows, k):
    """Exact neighbours of ids divisible by 50, as (query, rank, id, score)."""
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    out = []
    for q in np.flatnonzero(ids % 50 == 0):
        score = (vectors * vectors[q]).sum(1)
        order = [i for i in np.lexsort((ids, -score.round(12))) if ids[i] != ids[q]][:k]
        out += [(ids[q], rank + 1, ids[i], score[i]) for rank, i in enumerate(order)]
    return out


def _search(spark, rows, schema=SCHEMA, **options):
    table = spark.createDataFrame(rows, schema).repartition(2)
    return sorted(tuple(r) for r in nearest_neighbours(table, table.filter("vec_id % 50 = 0"), **options).collect())


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)]
    got, expected = _search(spark, rows), _brute_force(rows, 5)
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in got], [r[3] for r in expected], atol=1e-14)


def test_finds_nine_in_ten_without_any_structure(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PASS_VALUES", 2000)
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(6000, 48)).astype(np.float32))]
    expected = {r[::2][:2] for r in _brute_force(rows, 5)}
    found = {r[::2][:2] for r in _search(spark, rows)}
    assert len(found) == len(expected) and len(found & expected) >= 0.9 * len(expected)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0]), (0, [1.0, 0.0]), (50, None), (100, [0.0, 0.0]), (150, [nan, 1.0]), (200, [inf, 1.0]), (250, [None, 1.0]), (300, []),
        (None, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [0.0, 1.0]), (2, [1e300, 1e300]), (3, [1.0, 0.0, 0.0]), (350, [5.0]), (4, [-1.0, 0.0]),
    ]
    table = "vec_id long, embedding array<double>, score string, id string"
    got = _search(spark, [(*r, "x", "y") for r in rows], table)
    assert [(r[0], r[1], r[2], round(r[3], 9)) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, round(0.5**0.5, 9)), (0, 3, 4, -1.0)]
    assert _search(spark, []) == []
