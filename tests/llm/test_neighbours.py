"""Nearest neighbours against brute force."""

import math

import numpy as np

from citylake.llm.neighbours import build_index, nearest


def brute_force(rows, queries, k=10):
    ok = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    ids, points = np.array([i for i, _ in ok]), np.stack([v for _, v in ok])
    for i, v in ok:
        if i in queries:
            d = np.sqrt(((points - v) ** 2).sum(1))
            order = [j for j in np.lexsort((ids, d)) if ids[j] != i][:k]
            for rank, j in enumerate(order):
                yield i, rank + 1, int(ids[j]), float(d[j])


def made_up_vectors(n, dim=24):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, dim))
    points = (centres[rng.integers(0, 12, n)] + 0.6 * rng.normal(size=(n, dim))).astype(np.float32)
    points[100:400] = points[100]  # a third of a shard is one vector
    return [(i, p.tolist()) for i, p in enumerate(points)]


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr("citylake.llm.neighbours.SHARD_ROWS", 900)
    monkeypatch.setattr("citylake.llm.neighbours.QUERY_ROWS", 16)
    monkeypatch.setattr("citylake.llm.neighbours.TASK_QUERIES", 25)
    dim = 24
    rows = made_up_vectors(3000, dim) + [(5000, None), (5100, [0.0] * dim), (5200, [math.nan] + [1.0] * (dim - 1)),
                                         (5300, [None] + [1.0] * (dim - 1)), (None, [1.0] * dim)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest(build_index(vectors), vectors.filter("vec_id % 50 = 0")).select(
        "query_id", "rank", "vec_id", "score").collect()]
    want = list(brute_force(rows, set(range(0, 6000, 50))))
    assert len(got) == len(want)
    assert len({(q, v) for q, _, v, _ in got} & {(q, v) for q, _, v, _ in want}) >= 0.95 * len(want)
    exact = {(q, v): s for q, _, v, s in want}
    assert all(s == exact.get((q, v), s) for q, _, v, s in got)
    assert sorted(x for x in got if x[0] == 100) == [(100, r, 100 + r, 0.0) for r in range(1, 11)]


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest(build_index(vectors), vectors.filter("vec_id = 0")).collect()] == [(0, 1, 1, 2.0)]
    assert nearest(build_index(vectors.limit(0)), vectors.limit(0)).count() == 0
