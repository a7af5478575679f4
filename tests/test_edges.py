"""Edge cases: splits, reproducibility under repartitioning, constant
columns, empty and single-row inputs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marquee.operators import clustering, metrics, prepare, stats
from marquee.plans import readings, specimens


def test_split_is_disjoint_complete_and_layout_free(spark, sf001):
    df = spark.read.parquet(f"{sf001}/specimens.parquet")
    train, valid = prepare.train_validation_split(df, "specimen_id")
    assert train.count() + valid.count() == df.count()
    assert train.join(valid, "specimen_id").count() == 0
    again, _ = prepare.train_validation_split(df.repartition(13), "specimen_id")
    assert sorted(r.specimen_id for r in again.collect()) == sorted(r.specimen_id for r in train.collect())
    shares = specimens.train_validation_split(spark, sf001).groupBy("split").count().collect()
    frac = {r.split: r["count"] for r in shares}
    assert 0.75 < frac["train"] / sum(frac.values()) < 0.85


def test_sample_is_reproducible_under_repartition(spark, sf001):
    a = readings.sample_rows(spark, sf001).select("reading_id").collect()
    df = spark.read.parquet(f"{sf001}/readings.parquet").repartition(9)
    b = prepare.sample_rows(df, "reading_id").select("reading_id").collect()
    assert sorted(r[0] for r in a) == sorted(r[0] for r in b)


def test_constant_and_short_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, float("nan")), (1.0, 3.0, 4.0), (1.0, 5.0, None)], "a double, b double, c double")
    corr = {(r.col_a, r.col_b): r.corr for r in stats.pair_correlations(df, ["a", "b"]).collect()}
    assert corr[("a", "b")] is None
    bounds = {r.column_name: r for r in stats.sigma_bounds(df, ["a", "c"]).collect()}
    assert bounds["a"].stddev == 0.0 and bounds["a"].lower == 1.0
    assert bounds["c"].n == 1 and bounds["c"].stddev is None and bounds["c"].lower is None
    flags = stats.sigma_outlier_flags(df, ["a", "c"]).collect()
    assert all(r.is_outlier_a == 0 and r.is_outlier_c == 0 for r in flags)
    scaled = clustering.scale_by_stddev(df, ["a", "b"]).collect()
    assert all(r.a == 0.0 for r in scaled) and math.isclose(scaled[0].b, 2.0 / math.sqrt(7 / 3))


def test_flags_on_an_outlier(spark):
    rows = [(float(i % 3),) for i in range(200)] + [(1000.0,)]
    df = spark.createDataFrame(rows, "x double")
    flagged = stats.sigma_outlier_flags(df, ["x"]).where(F.col("is_outlier_x") == 1).collect()
    assert [r.x for r in flagged] == [1000.0]


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "score double, label int, prediction int")
    conf = metrics.binary_confusion(empty, "label", "prediction").first()
    assert tuple(conf) == (0, 0, 0, 0)
    reg = metrics.regression_metrics(spark.createDataFrame([], "label double, prediction double")).first()
    assert reg.n == 0 and reg.rmse is None and reg.r2 is None
    dist = prepare.class_distribution(spark.createDataFrame([], "label int"), "label")
    assert dist.count() == 0


def test_class_distribution_percentages(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (None,)], "label int")
    rows = {r.label: (r.n, r.total, r.pct) for r in prepare.class_distribution(df, "label").collect()}
    assert rows == {1: (2, 4, 50.0), 0: (1, 4, 25.0), None: (1, 4, 25.0)}


def test_grouped_bounds_and_flags(spark):
    rows = [("a", float(i % 4)) for i in range(100)] + [("a", 500.0)] + [("b", 10.0 + i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, x double")
    bounds = {(r.g, r.column_name): r for r in stats.sigma_bounds(df, ["x"], 5.0, by=["g"]).collect()}
    xs_a = [x for g, x in rows if g == "a"]
    mean_a = sum(xs_a) / len(xs_a)
    sd_a = math.sqrt(sum((x - mean_a) ** 2 for x in xs_a) / (len(xs_a) - 1))
    assert math.isclose(bounds[("a", "x")].upper, mean_a + 5 * sd_a, rel_tol=1e-12)
    flagged = stats.sigma_outlier_flags(df, ["x"], 5.0, by=["g"]).where("is_outlier_x = 1").collect()
    assert [(r.g, r.x) for r in flagged] == [("a", 500.0)]
    attached = stats.attach_bounds(df, ["x"], 5.0, by=["g"]).where("g = 'b'").first()
    assert math.isclose(attached.lower_x, bounds[("b", "x")].lower, rel_tol=1e-12)


def test_keyed_folds(spark):
    df = spark.createDataFrame([(i % 50,) for i in range(200)], "id long")
    rows = prepare.with_folds(df, "id", 5, 54321).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, set()).add(r.fold)
    assert all(len(v) == 1 for v in by_id.values())
    assert {f for v in by_id.values() for f in v} <= set(range(5))
