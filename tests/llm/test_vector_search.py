"""Exact search against the full table of inner products."""

import numpy as np

from fleetscope.llm import vector_search


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(5, 12))
    made = np.round(centres[rnd.integers(0, 5, 400)] + rnd.normal(size=(400, 12)) * 0.2, 1)      # rounding makes ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)]
    odd = [(1000, None, "x"), (1001, [], "x"), (1002, [None] + [1.0] * 11, "x"), (1003, [float("nan")] * 12, "x"),
           (1004, [float("inf")] * 12, "x"), (1005, [1.0, 2.0], "x"), (1100, [3.0, 1.0], "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rows string")
    got = [tuple(r) for r in vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0")).collect()]
    whole = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 1024).astype(int) for i, v, _ in rows + odd[5:]}
    want = []
    for q in [i for i in whole if i % 50 == 0]:
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])]
    assert sorted(got) == sorted(want)


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_k(vectors, vectors).count() == 0


def test_repeated_queries_find_as_many_neighbours(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], "vec_id long, embedding array<float>")
    queries = spark.createDataFrame([(0, [1.0, 0.0])] * 4 + [(0, [1.00001, 0.0]), (0, [-1.0, 0.0])],
                                    "vec_id long, embedding array<float>").repartition(3)
    got = sorted((r.score < 0, r["rank"], r.vec_id) for r in vector_search.top_k(vectors, queries).collect())
    assert got == [(False, k, 30 - k) for k in range(1, 11)] + [(True, k, k) for k in range(1, 11)]
