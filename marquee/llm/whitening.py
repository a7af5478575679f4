"""Whitening of whole-number vectors, with components from exact arithmetic.

Spark adds up the products of the different vectors, which gives their scatter
matrix in whole numbers. Its characteristic polynomial is found modulo many
primes, one small Hessenberg reduction for each, spread over the cluster, and put
together by the Chinese remainder theorem. All roots are real, so the signs of
the shifted polynomial count the roots above any number; that isolates the
largest ones. Inverse iteration, corrected with exact residuals, gives their
components. Only matrices of dimension x dimension numbers reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import write_table

#: Roots are found as whole multiples of 2 ** -ROOT_BITS.
ROOT_BITS = 80


class Whitening(NamedTuple):
    """``directions`` has a column for each component, by falling eigenvalue, divided by its root."""

    n: int
    pivot: list[int]
    sums: list[int]
    directions: np.ndarray
    explained: list[float]
    identity_error: float


def _exact_product(a: np.ndarray) -> np.ndarray:
    """``a.T @ a`` in Python's whole numbers; doubles add up exactly below 2 ** 53."""
    largest = int(np.abs(a).max(initial=0))
    rows = 2**53 // max(1, largest * largest)
    if not rows:
        a = a.astype(object)
        return a.T @ a
    total = np.zeros((a.shape[1],) * 2, object)
    for i in range(0, len(a), rows):
        part = a[i:i + rows].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _scatter(vectors: DataFrame, width: int, pivot: list[int]) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sums, and n * sum(x x') - sum(x) sum(x)', all less ``pivot``."""
    upper = np.triu_indices(width + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1,) * 2, object)
        for batch in batches:
            x = _matrix(batch, "x", width) - np.array(pivot)
            total += _exact_product(np.column_stack([np.ones(len(x), np.int64), x]))
        values = pa.array([Decimal(v) for v in total[upper]], pa.decimal128(38, 0))
        yield pa.record_batch([pa.array(range(len(values)), pa.int32()), values], ["cell", "value"])

    cells = vectors.mapInArrow(add, "cell int, value decimal(38,0)").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    full = np.zeros((width + 1,) * 2, object)
    for cell, value in cells:
        i, j = upper[0][cell], upper[1][cell]
        full[i, j] = full[j, i] = int(value)
    n, sums = full[0, 0], full[0, 1:]
    return n, list(sums), n * full[1:, 1:] - np.outer(sums, sums)


def _is_prime(n: int) -> bool:
    """Exact below 3,215,031,751, with the bases 2, 3, 5 and 7."""
    odd = (n - 1) // ((n - 1) & -(n - 1))
    for base in (2, 3, 5, 7):
        x, power = pow(base, odd, n), odd
        while power < n - 1 and x not in (1, n - 1):
            x, power = x * x % n, power * 2
        if x != n - 1 and power != odd or x not in (1, n - 1):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(tI - matrix) modulo the prime ``p`` < 2 ** 31, constant first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        swap = [m + below[0], m]
        h[[m, swap[0]]] = h[swap]
        h[:, [m, swap[0]]] = h[:, swap]
        factors = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factors % p).sum(axis=1)) % p
    found = np.zeros((d + 1, d + 1), np.int64)
    found[0, 0] = 1
    for m in range(d):
        found[m + 1, 1:] = found[m, :-1]
        weights, product = np.zeros(m + 1, np.int64), 1
        for i in range(m, -1, -1):
            weights[i] = h[i, m] * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        found[m + 1] = (found[m + 1] - (weights[:, None] * found[:m + 1] % p).sum(axis=0)) % p
    return found[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """det(tI - matrix) of a symmetric whole-number matrix without negative eigenvalues, constant first."""
    d, trace = len(matrix), int(np.trace(matrix))
    # No coefficient is larger than the product of all 1 + eigenvalue, which is largest when they are equal.
    bits = d * math.log2(1 + math.ceil(trace / d)) + 2
    primes, p = [], 2**31 - 1
    while 30.9 * len(primes) < bits:
        if _is_prime(p):
            primes.append(p)
        p -= 2

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"p": frame["p"], "rest": [polynomial_modulo(matrix, int(p)).tolist() for p in frame["p"]]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rests = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInPandas(reduce, "p long, rest array<long>")
    modulus, found = 1, [0] * (d + 1)
    for p, rest in rests.collect():
        inverse = pow(modulus, -1, p)
        found = [c + modulus * ((r - c) * inverse % p) for c, r in zip(found, rest, strict=True)]
        modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in found]


def _roots_above(polynomial: list[int], a: int) -> int:
    """How many roots are larger than ``a``: the sign changes of the polynomial moved by it."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += a * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def _value(polynomial: list[int], t: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * t + c
    return total


def largest_roots(polynomial: list[int], k: int) -> list[tuple[int, int]]:
    """The ``k`` largest roots above 0, as (root * 2 ** ROOT_BITS, how often), for a polynomial with real roots only.

    The last root is given with all its repetitions.
    """
    d = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (d - i) for i, c in enumerate(polynomial)]
    top = 1 << (-scaled[-2]).bit_length()
    waiting, found = [(0, top, _roots_above(scaled, 0), 0)], []
    while waiting and sum(times for _, times in found) < k:
        low, high, above_low, above_high = waiting.pop()
        times = above_low - above_high
        if not times:
            continue
        if times == 1 and _value(scaled, high):
            sign = _value(scaled, high) > 0
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(scaled, middle)
                low, high = (low, middle) if not value or (value > 0) == sign else (middle, high)
        if high - low <= 1:
            found.append((high, times))
            continue
        middle = (low + high) // 2
        above = _roots_above(scaled, middle)
        waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_space(matrix: np.ndarray, root: int, times: int) -> np.ndarray:
    """``times`` orthonormal columns that ``matrix`` multiplies by ``root`` / 2 ** ROOT_BITS.

    Inverse iteration in doubles, then corrections from residuals in whole numbers.
    """
    scale = int(np.trace(matrix))
    d = len(matrix)
    shifted = (matrix / scale).astype(float) - np.eye(d) * (root / (scale << ROOT_BITS))
    found = np.linalg.qr(np.random.default_rng(d).standard_normal((d, times)))[0]
    for _ in range(4):
        found = np.linalg.qr(np.linalg.solve(shifted + np.eye(d) * 1e-15, found))[0]
    for _ in range(3):
        whole = np.vectorize(lambda x: int(x * 2.0**60), otypes=[object])(found)
        rest = ((matrix @ whole << ROOT_BITS) - root * whole) / (scale << ROOT_BITS + 60)
        system = np.block([[shifted, found], [found.T, np.zeros((times, times))]])
        change = np.linalg.solve(system, np.vstack([-rest.astype(float), np.zeros((times, times))]))[:d]
        found = np.linalg.qr(found + change)[0]
    return found * np.where(found[np.abs(found).argmax(axis=0), range(times)] < 0, -1, 1)


def fit_whitening(vectors: DataFrame, vector_col: str = "x", k: int = 16) -> Whitening | None:
    """Learn up to ``k`` components from the different vectors of ``vector_col``, arrays of longs of one length.

    Directions in which the vectors don't differ have no component. None if there is no component at all.
    """
    spark = vectors.sparkSession
    distinct = write_table(vectors.select(F.col(vector_col).alias("x")).distinct(), "distinct-vectors")
    first = distinct.first()
    if first is None or not first["x"]:
        return None
    pivot, width = first["x"], len(first["x"])
    n, sums, scatter = _scatter(distinct, width, pivot)
    trace = int(np.trace(scatter))
    if not trace:
        return None
    directions, explained = [], []
    for root, times in largest_roots(characteristic_polynomial(spark, scatter), k):
        eigenvalue = root / (n * n << ROOT_BITS)
        directions += list(null_space(scatter, root, times).T / math.sqrt(eigenvalue))
        explained += [root / (trace << ROOT_BITS)] * times
    fitted = Whitening(n, pivot, sums, np.array(directions[:k]).T, explained[:k], 0.0)
    return fitted._replace(identity_error=_identity_error(distinct, fitted))


def _centred(x: np.ndarray, fitted: Whitening) -> np.ndarray:
    """``n * x - sums`` in whole numbers, as longs where they are large enough."""
    x = x - np.array(fitted.pivot)
    largest = fitted.n * int(np.abs(x).max(initial=0)) + max(map(abs, fitted.sums))
    if largest * largest * x.shape[1] >= 2**63:
        x = x.astype(object)
    return fitted.n * x - np.array(fitted.sums, x.dtype)


def _identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    width, k = fitted.directions.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            white = (_centred(_matrix(batch, "x", width), fitted) / fitted.n).astype(float) @ fitted.directions
            white = np.column_stack([np.ones(len(white)), white])
            total += white.T @ white
        yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    cells = distinct.mapInArrow(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((k + 1) ** 2)
    for cell, value in cells:
        total[cell] = value
    total = total.reshape(k + 1, k + 1) / fitted.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str, vector_col: str = "x") -> DataFrame:
    """``id_col``, ``deviation`` and ``whitened``, one double for each component, of every vector.

    ``deviation`` is the sum of squares of n * vector - sums, exact up to 38 digits.
    """
    width = fitted.directions.shape[0]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _centred(_matrix(batch, vector_col, width), fitted)
            white = (centred / fitted.n).astype(float) @ fitted.directions
            offsets = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            yield pa.record_batch([batch.column(id_col),
                                   pa.array([Decimal(int(v)) for v in (centred * centred).sum(axis=1)], pa.decimal128(38, 0)),
                                   pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))], [id_col, "deviation", "whitened"])

    rows = vectors.select(id_col, vector_col)
    return rows.mapInArrow(project, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")
