"""Classification and regression metrics on hand-built scores."""

from __future__ import annotations

import math

import numpy as np

from marquee.operators import metrics

# (score, label) with tied scores.
G2 = [(0.9, 1), (0.8, 1), (0.8, 0), (0.3, 1), (0.3, 0), (0.1, 0)]


def _scored(spark, rows=G2):
    return spark.createDataFrame(rows, "score double, label int")


def test_roc_curve_modes(spark):
    curve = metrics.roc_curve(_scored(spark), "score", "label", buckets=3)
    pts = {m: [(r.fpr, r.tpr) for r in sorted(curve.where(f"mode = {m}").collect(), key=lambda r: r.seq)]
           for m in (0, 1, 2)}
    third = 1 / 3
    expected = [(0, 0), (0, third), (third, 2 * third), (2 * third, 1), (1, 1)]
    assert all(math.isclose(a, b, abs_tol=1e-12) for p, q in zip(pts[1], expected) for a, b in zip(p, q))
    assert len(pts[0]) == len(pts[2]) == 9


def test_roc_area_modes(spark):
    auc = {r.mode: r.auc for r in metrics.roc_area(_scored(spark), "score", "label").collect()}
    assert math.isclose(auc[0], 6 / 9) and math.isclose(auc[1], 7 / 9) and math.isclose(auc[2], 8 / 9)


def test_roc_single_class_has_no_rows(spark):
    one = _scored(spark, [(0.5, 1), (0.2, 1)])
    assert metrics.roc_curve(one, "score", "label").count() == 0
    assert metrics.roc_area(one, "score", "label").count() == 0


def test_binned_auc_close_to_exact(spark):
    rng = np.random.default_rng(7)
    n = 5000
    y = rng.integers(0, 2, n)
    s = rng.normal(size=n) + y * 0.8
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "score double, label int")
    exact = {r.mode: r.auc for r in metrics.roc_area(df, "score", "label").collect()}[1]
    row = metrics.roc_area_binned(df, "score", "label", 1000).first()
    assert row.n == n and row.thresholds <= 1000
    assert abs(row.auc - exact) <= 0.005


def test_confusion_and_fbeta(spark):
    scored = spark.createDataFrame([(1, 1), (1, 1), (1, 1), (1, 0), (1, 0), (0, 0)], "prediction int, label int")
    conf = metrics.binary_confusion(scored, "label", "prediction")
    assert tuple(conf.first()) == (3, 2, 1, 0)
    prf = metrics.precision_recall_fbeta(conf, 0.2).first()
    assert math.isclose(prf.precision, 0.6) and prf.recall == 1.0 and math.isclose(prf.fbeta, 0.609375)
    none = metrics.precision_recall_fbeta(metrics.binary_confusion(
        spark.createDataFrame([(0, 0)], "prediction int, label int"), "label", "prediction"), 0.2).first()
    assert none.precision is None and none.recall is None and none.fbeta is None


def test_regression_metrics_match_numpy(spark):
    rng = np.random.default_rng(3)
    y = rng.normal(10, 3, 200)
    p = y + rng.normal(0, 1, 200)
    df = spark.createDataFrame([(float(a), float(b), float(b) * 0.5) for a, b in zip(y, p)], "label double, a double, b double")
    row = metrics.regression_metrics(df, "label", "a").first()
    sse = ((y - p) ** 2).sum()
    assert math.isclose(row.rmse, math.sqrt(sse / 200), rel_tol=1e-9)
    assert math.isclose(row.r2, 1 - sse / ((y - y.mean()) ** 2).sum(), rel_tol=1e-9)
    sweep = {r.weight: r.rmse for r in metrics.blend_weight_sweep(df, "a", "b", "label").collect()}
    assert len(sweep) == 15 and math.isclose(sweep[0], row.rmse, rel_tol=1e-12)
    ranked = metrics.compare_regressors(df, {"a": "a", "b": "b"}, "label").orderBy("rank").collect()
    assert [r.model for r in ranked] == ["a", "b"]


def test_prediction_profile_positions(spark):
    rows = [(i, float(i % 5), float(i), float(i) * 2) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, label double, c1 double, prediction double")
    prof = metrics.prediction_profile(df, "id", ["c1"], "prediction", "label", partitions=4).collect()
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    expected = {r[0]: i + 1 for i, r in enumerate(order)}
    assert {r.id: r.position for r in prof} == expected


def test_row_numbers_with_a_hot_value(spark):
    """A third of the rows share one label: numbering stays exact and the
    hot value is spread over several ranges by the second sort key."""
    from marquee.operators.ordered import global_row_number
    rows = [(i, 5.0 if i % 3 == 0 else float(i % 17)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, label double")
    numbered = global_row_number(df, ["label", "id"], partitions=8)
    got = {r.id: r.position for r in numbered.collect()}
    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected
    from pyspark.sql import functions as F
    spread = (df.repartitionByRange(8, "label", "id").where(F.col("label") == 5.0)
              .select(F.spark_partition_id().alias("p")).distinct().count())
    assert spread > 1
