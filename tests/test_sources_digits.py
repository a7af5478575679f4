"""Delimited sources and integer statistics."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from marquee.operators import classification, digits, metrics, prepare
from marquee.sources import delimited


def _write(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="marquee-src-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_ratings_csv_with_repeated_headers(spark):
    # Made-up ratings from two concatenated files.
    path = _write(["userId,movieId,rating,timestamp", "1,10,4.5,100", "userId,movieId,rating,timestamp",
                   "2,11,,200", "3,x,3.0,300"])
    rows = sorted(map(tuple, delimited.read_ratings_csv(spark, path).collect()), key=lambda r: r[0])
    assert [(r[0], r[1], r[2]) for r in rows] == [(1, 10, 4.5), (2, 11, None), (3, None, 3.0)]


def test_items_csv_keeps_quoted_commas(spark):
    # Made-up catalog lines.
    path = _write(["movieId,title,genres", '1,"Name, The (1990)",Drama', '2,"Say ""Hi""",Comedy'])
    got = {r.movie_id: r.title for r in delimited.read_items_csv(spark, path).collect()}
    assert got == {1: "Name, The (1990)", 2: 'Say "Hi"'}


def test_schema_csv_is_permissive(spark):
    path = _write(["a,1.5,2", "b,,x"])
    rows = delimited.read_schema_csv(spark, path, "c0 string, c1 double, c2 double").orderBy("c0").collect()
    assert [tuple(r) for r in rows] == [("a", 1.5, 2.0), ("b", None, None)]


def test_labeled_points_any_width(spark):
    path = _write(["1.0\t2.0\t3", "4.5\t-1\t0.25\t6", ""])
    rows = delimited.read_labeled_points(spark, path).collect()
    assert [(list(r.features), r.label) for r in rows] == [([1.0, 2.0], 3), ([4.5, -1.0, 0.25], 6)]


def test_project_cast_rename(spark):
    df = spark.createDataFrame([("7", "x")], "a string, b string")
    out = delimited.project_cast_rename(df, {"label": ("a", "int"), "bad": ("b", "int")}).first()
    assert (out.label, out.bad) == (7, None)


def test_cubes_and_digits(spark):
    nums = digits.range_source(spark, 3000)
    assert digits.sum_of_cubes(nums, "id").first().total == 20236502250000
    last = {r.digit: r.n for r in digits.last_digit_histogram(nums, "id").collect()}
    assert last == {d: 300 for d in range(10)}
    counts = {r.digit: r.n for r in digits.digit_histogram(nums, "id").collect()}
    assert [counts[d] for d in range(10)] == [3127, 3667, 3294, 2814, 2762, 2653, 2713, 2787, 2639, 2521]


def test_align_and_preview(spark):
    a = spark.createDataFrame([(1, 1.0, 2.0), (2, 3.0, 4.0)], "id long, prediction double, label double")
    b = spark.createDataFrame([(2, 5.0), (1, 6.0)], "id long, prediction double")
    rows = {r.id: (r.pred_a, r.pred_b, r.label) for r in metrics.align_predictions(a, b, "id").collect()}
    assert rows == {1: (1.0, 6.0, 2.0), 2: (3.0, 5.0, 4.0)}
    assert [r.id for r in prepare.preview_rows(a, ["id"], 1).collect()] == [1]


def test_mllib_auc_equals_diagonal_area(spark):
    rows = [(0.9, 1), (0.8, 1), (0.8, 0), (0.3, 1), (0.3, 0), (0.1, 0)]
    df = spark.createDataFrame([(s, float(y)) for s, y in rows], "score double, label double")
    exact = {r.mode: r.auc for r in metrics.roc_area(df, "score", "label").collect()}[1]
    assert abs(classification.auc(df.withColumn("s", F.col("score")), "s") - exact) < 1e-12
