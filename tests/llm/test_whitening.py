"""Whitening against NumPy's own eigenvectors and exact fractions."""

from fractions import Fraction

import numpy as np
import pytest

from fleetscope.llm import whitening


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1, 2, 3], [3, 3, 3, 1, 1], [7], [2, 2], [1e6, 1, 1e-6, 0, 0],
                                    list(range(40))])
def test_eigenvectors_of_chosen_eigenvalues(values):
    d = len(values)
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((d, d)))
    a = q @ np.diag(np.array(values, float)) @ q.T
    a = (a + a.T) / 2
    got, vectors = whitening.eigenvectors(a)
    scale = max(np.abs(a).max(), 1)
    assert np.allclose(got, sorted(values, reverse=True), atol=1e-12 * scale, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(d), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * got, atol=1e-12 * scale)


def test_whitened_vectors_equal_a_plain_computation(spark):
    rnd = np.random.default_rng(5)
    mixed = rnd.standard_normal((300, 6)) @ rnd.standard_normal((6, 6)) + 40
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(mixed)]
    rows += [(1000, rows[3][1], "x"), (None, rows[4][1], "x"), (3, rows[3][1], "x"), (1001, None, "x"), (1002, [], "x"),
             (1003, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (1004, [float("nan")] * 6, "x"), (1005, [float("inf")] * 6, "x"),
             (1006, [1.0, 2.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    got = whitening.whiten(df).collect()
    x = np.floor(mixed * 256).astype(np.int64)
    sums, n = x.sum(axis=0), len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(got) == 4 * 303 and {r.n for r in got} == {300}
    found = {(r.vec_id, r.component): r for r in got}
    for c in range(1, 5):
        column = np.array([found[i, c].whitened for i in range(300)])
        sign = np.sign(column @ expected[:, c - 1])
        assert np.allclose(column, sign * expected[:, c - 1], atol=1e-9)
        assert found[None, c].whitened == found[4, c].whitened and found[1000, c].whitened == found[3, c].whitened
    assert all(r.identity_error < 1e-10 for r in got)
    assert found[0, 1].explained == pytest.approx(values[0] / values.sum())
    assert all(found[i, 1].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True))
               for i in range(300))


def test_large_numbers_stay_exact():
    model = whitening.Whitening(3, (3 * 2 ** 38 + 1, 5), np.empty((0, 2)), np.empty(0))
    x = np.array([[2 ** 38, 1], [-2 ** 38, 7]])
    exact = [sum((3 * Fraction(int(a)) - s) ** 2 for a, s in zip(row, model.sums, strict=True)) for row in x]
    assert model.deviations(x) == [int(exact[0]), None] and exact[1] > 2 ** 63
    y = np.array([[2 ** 39, -3], [2 ** 39, 5]])
    assert whitening._products(y)[0, 0] == 2 ** 79 and whitening._products(y)[0, 1] == 2 ** 40


def test_equal_vectors_and_an_empty_table_have_no_components(spark):
    df = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<float>")
    assert whitening.whiten(df).count() == 0
    assert whitening.whiten(df.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id int, embedding array<double>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
