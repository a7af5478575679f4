"""Likes, baskets, co-like pairs and best partners on hand-built ratings."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marquee.operators import ranking

# (user, item, rating): a hand-built example; user 1's rating of exactly 3 is not a like.
G1 = [(1, 10, 5.0), (1, 20, 4.0), (1, 30, 3.0), (2, 10, 4.0), (2, 20, 3.5), (2, 30, 5.0),
      (3, 10, 4.5), (3, 30, 4.0), (4, 40, 5.0)]


def _ratings(spark, rows=G1):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


def test_scores(spark):
    stats = ranking.item_rating_stats(_ratings(spark))
    got = {(r.movie_id): (r.n, r.score) for r in ranking.item_scores(_ratings(spark), "popularity").collect()}
    assert math.isclose(got[10][1], 6.238325, rel_tol=1e-6)
    assert math.isclose(got[40][1], 3.465736, rel_tol=1e-6)
    damped = {r.movie_id: r.score for r in ranking.item_scores(_ratings(spark), "damped").collect()}
    assert damped == {10: 3.375, 20: 2.5, 30: 3.0, 40: 2.5}
    top = ranking.top_items(stats, k=2).where(F.col("metric") == "mean").orderBy("rank").collect()
    assert [(r.rank, r.movie_id) for r in top] == [(1, 40), (2, 10)]


def test_top_partners_rank_one_is_best(spark, sf0001):
    from marquee.plans import ratings
    top = ratings.movie_top_partners(spark, sf0001).where("rank = 1").select("movie_id", "other_id", "n")
    best = ratings.item_best_partner(spark, sf0001)
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, best.collect()))
