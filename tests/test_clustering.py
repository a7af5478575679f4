"""Cluster quality measures and the batched k-means fits."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np

from marquee.operators import clustering, kmeans_many
from marquee.operators.kmeans_many import Fit, fit_many, keyed_uniforms
from marquee.plans import measurements


def _brute_silhouette(x, lab):
    n = len(x)
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    clusters = sorted(set(lab))
    s = []
    for i in range(n):
        own = lab == lab[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in clusters if c != lab[i])
        s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def _frame(spark, x, lab):
    rows = [(i, int(l), *map(float, p)) for i, (p, l) in enumerate(zip(x, lab))]
    return spark.createDataFrame(rows, "id long, cluster int, f0 double, f1 double, f2 double")


def test_silhouette_and_cost_match_brute_force(spark):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(m, 1.0, (30, 3)) for m in (0, 4, 9)])
    x = np.vstack([x, x[:3]])
    lab = np.array([0] * 30 + [1] * 30 + [2] * 30 + [0, 0, 0])
    lab[5] = 1
    df = _frame(spark, x, lab)
    got = clustering.mean_silhouette(df, ["f0", "f1", "f2"]).first()[0]
    assert math.isclose(got, _brute_silhouette(x, lab), rel_tol=1e-9)
    cost = clustering.cluster_cost(df, ["f0", "f1", "f2"]).first()
    centres = {c: x[lab == c].mean(axis=0) for c in set(lab)}
    expected = sum(((p - centres[l]) ** 2).sum() for p, l in zip(x, lab))
    assert cost.n == len(x) and cost.k == 3 and math.isclose(cost.cost, expected, rel_tol=1e-9)


def test_silhouette_single_cluster_is_null(spark):
    df = _frame(spark, np.ones((4, 3)), np.zeros(4, dtype=int))
    assert clustering.mean_silhouette(df, ["f0", "f1", "f2"]).first()[0] is None


def test_agreement_rows_sum_to_one(spark):
    df = spark.createDataFrame([(0, 1), (0, 1), (0, 2), (2, 0)], "a int, b int")
    table = clustering.agreement_table(df, "a", "b", 3, 3).collect()
    assert len(table) == 9
    for a in range(3):
        shares = [r.share for r in table if r.cluster_a == a]
        assert math.isclose(sum(shares), 1.0) if a != 1 else sum(shares) == 0


def test_keyed_uniforms_are_stable():
    ids = np.arange(1000, dtype=np.int64)
    u = keyed_uniforms(ids, 5, 2)
    assert np.array_equal(u[::-1], keyed_uniforms(ids[::-1], 5, 2))
    assert 0 < u.min() and u.max() < 1 and abs(u.mean() - 0.5) < 0.05


def test_fit_many_recovers_planted_groups(spark):
    rng = np.random.default_rng(5)
    means = np.array([[0, 0], [20, 0], [0, 20], [20, 20]])
    x = np.vstack([rng.normal(m, 1.0, (50, 2)) for m in means])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "id long, a double, b double")
    data = df.persist()
    fits = [Fit("raw", 4, s) for s in range(3)] + [Fit("raw", 2, 9)]
    results = fit_many(data, {"raw": ["a", "b"]}, "id", fits)
    plus = fit_many(data, {"raw": ["a", "b"]}, "id", [Fit("raw", 4, s) for s in range(3)], init="k-means++")
    data.unpersist()
    best_plus = min(plus, key=lambda r: r["cost"])
    assert sorted(map(tuple, np.round(best_plus["centres"]).astype(int).tolist())) == sorted(map(tuple, means.tolist()))
    best = min((r for r in results if r["k"] == 4), key=lambda r: r["cost"])
    found = sorted(map(tuple, np.round(best["centres"]).astype(int).tolist()))
    assert found == sorted(map(tuple, means.tolist()))
    assert best["silhouette"] > 0.8
    assert sorted(best["sizes"].values()) == [50, 50, 50, 50]


def test_fit_predict_laws(spark, sf0001):
    rows = measurements.cluster_fit_predict(spark, sf0001).collect()
    assert {r.prediction for r in rows} == set(range(5))
    by_id = {}
    for r in rows:
        by_id.setdefault(r.measurement_id, set()).add(r.prediction)
    assert all(len(v) == 1 for v in by_id.values())


def test_scaled_columns_have_unit_deviation(spark, sf0001):
    scaled = measurements.scale_features(spark, sf0001)
    sds = scaled.selectExpr(*[f"stddev_samp(c{i})" for i in range(1, 8)]).first()
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in sds)


def test_letters(spark):
    df = spark.createDataFrame([(1, 0), (2, 4)], "id long, prediction int")
    assert [r.letter for r in clustering.cluster_letters(df, "id").orderBy("id").collect()] == ["a", "e"]


def test_mllib_fit_and_assignment(spark):
    rng = np.random.default_rng(9)
    means = np.array([[0, 0], [30, 0], [0, 30]])
    x = np.vstack([rng.normal(m, 1.0, (40, 2)) for m in means])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "id long, a double, b double")
    model = clustering.fit_kmeans(df, ["a", "b"], 3, seed=3)
    centres = model.clusterCenters()
    assert sorted(map(tuple, np.round(centres).astype(int).tolist())) == sorted(map(tuple, means.tolist()))
    rows = clustering.assign_to_centres(df, ["a", "b"], centres, ["id"]).collect()
    for r in rows:
        d = ((np.array(centres) - x[r.id]) ** 2).sum(axis=1)
        assert r.prediction == int(d.argmin()) and math.isclose(r.dist2, d.min(), rel_tol=1e-9)


def test_fits_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(21)
    x = np.vstack([rng.normal(m, 2.0, (60, 2)) for m in ([0, 0], [9, 1], [2, 11])])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "id long, a double, b double")
    runs = []
    for parts in (1, 5):
        data = df.repartition(parts).persist()
        runs.append(fit_many(data, {"raw": ["a", "b"]}, "id", [Fit("raw", 3, 4), Fit("raw", 6, 8)]))
        data.unpersist()
    for one, other in zip(*runs):
        assert np.allclose(one["centres"], other["centres"], rtol=1e-9, atol=1e-9)


def test_far_from_the_origin(spark):
    """Moving all rows by 1e8 changes no cluster and moves the centres along."""
    rng = np.random.default_rng(21)
    x = np.vstack([rng.normal(m, 0.5, (200, 2)) for m in (0, 3, 7)])
    found = []
    for shift in (0.0, 1e8):
        data = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x + shift)], "id long, a double, b double")
        fits = fit_many(data, {"raw": ["a", "b"]}, "id", [Fit("raw", 3, 5), Fit("raw", 5, 6)])
        found.append([sorted(map(tuple, np.array(f["centres"]) - shift)) for f in fits])
        near = [((x[:, None] + shift - np.array(f["centres"])[None]) ** 2).sum(axis=2).argmin(axis=1) for f in fits]
        assert [sorted(f["sizes"].values()) for f in fits] == [sorted(np.bincount(n).tolist()) for n in near]
    for here, there in zip(*found, strict=True):
        assert np.allclose(here, there, atol=1e-6)


def test_every_cluster_has_rows(spark):
    """As many clusters as different rows, however often one of them is repeated."""
    rows = [(0.0, 0.0)] * 300 + [(float(i), 1.0) for i in range(1, 7)]
    data = spark.createDataFrame([(i, *p) for i, p in enumerate(rows)], "id long, a double, b double").persist()
    fits = fit_many(data, {"raw": ["a", "b"]}, "id", [Fit("raw", k, seed) for k in (5, 7, 9) for seed in range(4)])
    assert [len(f["sizes"]) for f in fits] == [5] * 4 + [7] * 8
    assert all(f["cost"] < 1e-9 for f in fits if f["k"] > 5)


def test_raw_and_scaled_clusters_agree(spark, sf001):
    table = measurements.raw_scaled_agreement(spark, sf001).collect()
    assert {(r.raw_cluster, r.scaled_cluster) for r in table} == {(a, b) for a in range(5) for b in range(5)}
    rows = measurements.complete_measurements(spark, sf001).count()
    assert sum(r.n for r in table) == rows
    assert sum(max(r.n for r in table if r.raw_cluster == a) for a in range(5)) >= 0.8 * rows
    assert all(math.isclose(sum(r.share for r in table if r.raw_cluster == a), 1) for a in range(5))


def test_nearest_centres_of_many_fits_need_little_memory():
    """Fits of different sizes get their exact nearest centres, the first of equal ones, without a table of all distances."""
    draw = np.random.default_rng(3)
    rows, sets = draw.normal(size=(5000, 7)), [draw.normal(size=(k, 7)) for k in (2, 26) for _ in range(20)]
    sets[0][1] = sets[0][0]
    padded = kmeans_many._padded(sets, 7)
    tracemalloc.start()
    near, dist2 = kmeans_many._nearest_all(rows, *padded)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6 and not near[:, 0].any()
    for f, centres in enumerate(sets):
        exact = ((rows[:, None] - centres) ** 2).sum(axis=2)
        assert (near[:, f] == exact.argmin(axis=1)).all() and np.allclose(dist2[:, f], exact.min(axis=1))
