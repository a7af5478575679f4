"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from marquee.operators import kmeans
from marquee.plans import kmeans_points, ratings, readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_relational_queries(spark, sf0001):
    for fn in (ratings.recommend_titles, ratings.top_movies_report, readings.sigma_outlier_flags,
               ratings.catalog_rating_report):
        plan = _plan(fn(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(ratings.top_items(spark, sf0001))
    below_exchange = plan.split("Exchange hashpartitioning(metric")[-1]
    assert "WindowGroupLimit" in below_exchange and "Partial" in below_exchange
    plan = _plan(ratings.movie_top_partners(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_seed_pick_is_a_top_k(spark, sf0001):
    from marquee.plans import points
    assert "TakeOrderedAndProject" in _plan(points.random_k_rows(spark, sf0001))


def test_nearest_centre_needs_no_shuffle(spark, sf0001):
    pts, dims = kmeans_points._points(spark, sf0001)
    plan = _plan(kmeans.assign(pts, dims, kmeans_points.seed_centres(spark, sf0001), ["point_id"]))
    assert "Exchange" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = ratings.item_mean_rating(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan or "struct<movie_id:bigint,rating:double>" in plan
