"""Long fields, stray characters, heavy users, empty inputs and far-off points."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import clustering, kmeans, metrics
from marquee.sources import catalog_files, rating_files


def test_long_quoted_titles_are_parsed(spark):
    # Made-up catalog lines.
    long, quotes = "a, " * 40_000, '""' * 5_000
    lines = spark.createDataFrame([("f", 1, f'1,"{long}",Drama'), ("f", 2, f'2,"{quotes}",Drama'), ("f", 3, '3,"open,Drama'), ("f", 4, "4,x,y\n")],
                                  "file_name string, line_no long, line string")
    got = {r.line_no: r for r in catalog_files.classify_catalog_lines(lines).collect()}
    assert got[1].title == long and got[2].title == '"' * 5_000
    assert got[3].kind == "rejected"


@pytest.mark.parametrize("line, reason", [
    ("1,2,4.0,100\r", None), ("1,2,4.0,100\r\r", "bad_timestamp"), ("1\r,2,4.0,100", "bad_user_id"),
    ("1,2\r,4.0,100", "bad_movie_id"), ("1,2,4.0\r,100", "bad_rating"), ("1,2,4.0,100\n", "bad_timestamp")])
def test_stray_line_ends_are_rejected(spark, line, reason):
    lines = spark.createDataFrame([("f", 2, line)], "file_name string, line_no long, line string")
    assert rating_files.classify_lines(lines).first().reason == reason


def test_curves_of_no_rows(spark):
    scored = spark.createDataFrame([], "score double, label int")
    assert metrics.roc_curve(scored).count() == 0 and metrics.roc_area(scored).count() == 0
    row = metrics.roc_area_binned(scored).first()
    assert (row.n, row.thresholds, row.auc) == (0, 0, None)


def test_silhouette_does_not_depend_on_the_origin(spark):
    near = spark.range(200).select((F.col("id") % 2).cast("int").alias("cluster"),
                                   ((F.col("id") % 2) * 5 + F.rand(1)).alias("x"), F.rand(2).alias("y"))
    far = near.select("cluster", (F.col("x") + 1e8).alias("x"), (F.col("y") + 1e8).alias("y"))
    a, b = (clustering.mean_silhouette(d, ["x", "y"]).first().silhouette for d in (near, far))
    assert abs(a - b) < 1e-6


def test_every_round_of_kmeans_is_run(spark, monkeypatch):
    rounds = []
    means = kmeans.cluster_means
    monkeypatch.setattr(kmeans, "cluster_means", lambda *a: rounds.append(1) or means(*a))
    points = spark.createDataFrame([(0.0,), (1.0,), (9.0,)], "x double")
    centres, counts = kmeans.fit(points, ["x"], [[0.0], [9.0]], 12)
    assert len(rounds) == 12 and centres == [[0.5], [9.0]] and counts == [2, 1]
