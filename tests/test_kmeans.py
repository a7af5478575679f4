"""Hand-written k-means steps and the 100-round fit."""

from __future__ import annotations

import math

import numpy as np

from marquee.operators import kmeans
from marquee.plans import kmeans_points

POINTS = [(1, 0.0, 0.0), (2, 0.0, 2.0), (3, 10.0, 0.0), (4, 10.0, 2.0), (5, 5.0, 1.0)]
CENTRES = [[0.0, 0.0], [10.0, 0.0], [99.0, 99.0]]


def _points(spark):
    return spark.createDataFrame(POINTS, "id long, x0 double, x1 double")


def test_assign_ties_to_lowest_index(spark):
    got = {r.id: (r.cluster, r.dist2) for r in kmeans.assign(_points(spark), ["x0", "x1"], CENTRES, ["id"]).collect()}
    assert got[5] == (0, 26.0)


def test_update_mean_and_log_scaled(spark):
    assigned = kmeans.assign(_points(spark), ["x0", "x1"], CENTRES, ["id"])
    means = kmeans.cluster_means(assigned, ["x0", "x1"])
    new, counts = kmeans.updated_centres(CENTRES, means, "mean")
    assert counts == [3, 2, 0]
    assert np.allclose(new, [[5 / 3, 1.0], [10.0, 1.0], [99.0, 99.0]])
    logged, _ = kmeans.updated_centres(CENTRES, means, "log_scaled")
    assert np.allclose(logged[0], [2.310491, 1.386294], atol=1e-6)
    assert np.allclose(logged[1], [10.986123, 1.098612], atol=1e-6)


def _numpy_kmeans(x, centres, rounds):
    c = np.array(centres, dtype=float)
    counts = None
    for _ in range(rounds):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        near = d.argmin(axis=1)
        counts = np.bincount(near, minlength=len(c))
        for j in range(len(c)):
            if counts[j]:
                c[j] = x[near == j].mean(axis=0)
    return c, counts


def test_fit_matches_brute_force(spark, sf0001):
    pts = spark.read.parquet(f"{sf0001}/labeled_points.parquet").orderBy("point_id").collect()
    x = np.array([p.coords for p in pts], dtype=float)
    seeds = kmeans_points.seed_centres(spark, sf0001)
    expected, expected_counts = _numpy_kmeans(x, seeds, 100)
    got = kmeans_points.kmeans_fit(spark, sf0001).orderBy("cluster").collect()
    assert [r.n for r in got] == list(expected_counts)
    assert np.allclose([r.centroid for r in got], expected, atol=1e-9)


def test_truth_matrix_is_complete(spark, sf0001):
    table = kmeans_points.kmeans_points_job(spark, sf0001).collect()
    assert len(table) == 49
    assert sum(r.n for r in table) == spark.read.parquet(f"{sf0001}/labeled_points.parquet").count()
    for c in range(7):
        rows = [r for r in table if r.cluster == c]
        if sum(r.n for r in rows):
            best = max(rows, key=lambda r: (r.n, -r.label))
            assert all(r.mapped_label == best.label for r in rows)
        else:
            assert all(r.mapped_label is None for r in rows)


def test_cost_does_not_rise(spark, sf0001):
    pts, dims = kmeans_points._points(spark, sf0001)
    centres = kmeans_points.seed_centres(spark, sf0001)
    costs = []
    for _ in range(4):
        assigned = kmeans.assign(pts, dims, centres, ["point_id"])
        costs.append(assigned.agg({"dist2": "sum"}).first()[0])
        centres, _ = kmeans.updated_centres(centres, kmeans.cluster_means(assigned, dims))
    assert all(b <= a + 1e-9 * abs(a) for a, b in zip(costs, costs[1:]))
    assert not math.isnan(costs[-1])


def test_apply_fixed_and_majority_mappings(spark):
    assigned = spark.createDataFrame([(1, 0, 3), (2, 0, 3), (3, 1, 5), (4, 2, 5)], "id long, cluster int, label int")
    fixed = {r.id: r.mapped_label for r in kmeans.apply_mapping(assigned, {0: 6, 1: 4}).collect()}
    assert fixed == {1: 6, 2: 6, 3: 4, 4: None}
    derived = kmeans.apply_mapping(assigned, kmeans.majority_labels(assigned))
    assert {r.id: r.mapped_label for r in derived.collect()} == {1: 3, 2: 3, 3: 5, 4: 5}
