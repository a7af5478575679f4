"""Whitening against exact fractions and numpy's eigenvectors, over small made-up vectors."""

import random
from fractions import Fraction

import numpy as np
import pytest

from marquee.llm import whitening


def vectors(spark, rows):
    return spark.createDataFrame([(i, x, "clash") for i, x in enumerate(rows)], "vec_id long, x array<long>, whitened string")


def plain_polynomial(matrix):
    """det(tI - matrix) by Faddeev and LeVerrier's recurrence in fractions, constant first."""
    d = len(matrix)
    m, found = np.zeros((d, d), object), [1]
    for k in range(1, d + 1):
        m = matrix @ m + np.eye(d, dtype=int).astype(object) * found[-1]
        found.append(int(Fraction(-int(np.trace(matrix @ m)), k)))
    return found[::-1]


def random_scatter(d, rank, size, seed):
    draw = random.Random(seed)
    a = np.array([[draw.randint(-size, size) for _ in range(d)] for _ in range(rank)], object)
    return a.T @ a


@pytest.mark.parametrize(("d", "rank", "size"), [(1, 1, 5), (2, 2, 9), (6, 6, 10**6), (7, 3, 50), (12, 12, 3)])
def test_characteristic_polynomial(spark, d, rank, size):
    matrix = random_scatter(d, rank, size, d)
    assert whitening.characteristic_polynomial(spark, matrix) == plain_polynomial(matrix)


def test_roots_with_repetitions():
    polynomial = [0, 0, 1]  # t^2 (t - 2)^3 (t - 5) (t - 7)
    for root in (2, 2, 2, 5, 7):
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0], strict=True)]
    assert whitening.largest_roots(polynomial, 16) == [(r << whitening.ROOT_BITS, n) for r, n in ((7, 1), (5, 1), (2, 3))]
    assert whitening.largest_roots(polynomial, 2) == [(r << whitening.ROOT_BITS, 1) for r in (7, 5)]


def test_whitened_vectors(spark):
    draw = np.random.default_rng(3)
    x = (draw.standard_normal((300, 5)) @ draw.standard_normal((5, 5)) * 40).astype(int) + 10**6
    x = np.vstack([x, x[:50], np.repeat(x[:1], 200, axis=0)])
    fitted = whitening.fit_whitening(vectors(spark, x.tolist()))
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    rows = whitening.whiten(vectors(spark, x.tolist()), fitted, "vec_id").orderBy("vec_id").collect()
    found = np.array([r["whitened"] for r in rows])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-8) and np.allclose(found * np.sign(found[0] * want[0]), want, atol=1e-8)
    assert [int(r["deviation"]) for r in rows] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert fitted.n == n and fitted.identity_error < 1e-10 and np.allclose(fitted.explained, values[::-1] / values.sum())


def test_equal_eigenvalues_have_orthogonal_components(spark):
    rows = [[s * 10 if i == j else 0 for i in range(4)] for j in range(3) for s in (-1, 1)]
    fitted = whitening.fit_whitening(vectors(spark, rows))
    assert fitted.directions.shape == (4, 3) and fitted.identity_error < 1e-12


def test_large_numbers_stay_exact(spark):
    rows = [[10**12 + i * 10**9, -(10**12) - i * i] for i in range(20)]
    fitted = whitening.fit_whitening(vectors(spark, rows))
    found = whitening.whiten(vectors(spark, rows), fitted, "vec_id").collect()
    sums = [sum(c) for c in zip(*rows, strict=True)]
    assert {r["vec_id"]: int(r["deviation"]) for r in found} == {
        i: sum((20 * a - s) ** 2 for a, s in zip(x, sums, strict=True)) for i, x in enumerate(rows)}


@pytest.mark.parametrize("rows", [[], [[1, 2]], [[1, 2]] * 3, [[]]])
def test_nothing_to_tell_apart(spark, rows):
    assert whitening.fit_whitening(vectors(spark, rows)) is None
