"""Rules, segments, rating histories and drift on small tables made for the tests."""

from __future__ import annotations

import datetime
import math
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from marquee.operators.drift import code_drift, number_drift
from marquee.operators.history import with_earlier_ratings
from marquee.operators.rules import liked_together_rules
from marquee.plans import users


def test_rules_match_brute_force(spark):
    draw = random.Random(3)
    baskets = {u: {m for m in range(9) if draw.random() < 0.35 + 0.4 * (u % 3 == 0 and m < 4)} for u in range(140)}
    likes = [(u, m) for u, liked in baskets.items() for m in liked]
    n_users = len({u for u, _ in likes})
    fans = lambda items: sum(set(items) <= liked for liked in baskets.values())
    expected = {}
    for size in range(2, 10):
        for items in combinations(range(9), size):
            n = fans(items)
            if 100 * n >= 5 * n_users:
                for m in items:
                    rest = tuple(x for x in items if x != m)
                    confidence = n / fans(rest)
                    expected[rest, m] = (n, confidence, confidence / (fans([m]) / n_users))
    rules = liked_together_rules(spark.createDataFrame(likes, "user_id long, movie_id long"), percent=5).collect()
    assert len(rules) == len(expected) > 100 and max(len(rest) for rest, _ in expected) > 2
    for r in rules:
        n, confidence, lift = expected[tuple(r["liked_ids"]), r["recommended_id"]]
        assert r["n"] == n and math.isclose(r["confidence"], confidence) and math.isclose(r["lift"], lift)


def test_a_set_at_the_limit_is_frequent(spark):
    """7 of 700 users are exactly 1%, though 0.01 * 700 is more than 7 in floating point."""
    likes = [(u, 1) for u in range(700)] + [(u, 2) for u in range(7)] + [(u, 3) for u in range(6)]
    rules = liked_together_rules(spark.createDataFrame(likes, "user_id long, movie_id long"))
    assert {(tuple(r["liked_ids"]), r["recommended_id"], r["n"]) for r in rules.collect()} == {((1,), 2, 7), ((2,), 1, 7)}


def test_rules_without_likes(spark):
    assert liked_together_rules(spark.createDataFrame([], "user_id long, movie_id long")).count() == 0


def test_history_counts_only_what_came_before(spark):
    at = datetime.datetime(2024, 5, 1, 10)
    rows = [(1, 4.0, at), (2, 2.0, at + datetime.timedelta(hours=1)), (3, 5.0, at + datetime.timedelta(hours=1)),
            (4, 1.0, at + datetime.timedelta(days=1)), (5, 3.0, at + datetime.timedelta(days=400))]
    ratings = spark.createDataFrame([(u, 9, r, t) for u, r, t in rows], "user_id long, movie_id long, rating double, rated_at timestamp_ntz")
    found = {r["user_id"]: (r["movie_n"], r["movie_mean"]) for r in with_earlier_ratings(ratings, "movie_id", "movie").collect()}
    assert found == {1: (0, None), 2: (1, 4.0), 3: (1, 4.0), 4: (3, 11 / 3), 5: (4, 3.0)}


def test_drift_by_hand(spark):
    old = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (2, "a", 2.0), (3, "b", float("nan")), (4, None, 4.0)], "id long, code string, x double")
    new = spark.createDataFrame([(1, "a", 3.0), (2, "A", 4.0)], "id long, code string, x double")
    assert [tuple(r) for r in code_drift(old, new, "id", ["code"]).collect()] == [("code", 0.25, 0.0, 1, 0.5 * (1 / 6 + 1 / 3 + 1 / 2))]
    row = number_drift(old, new, "id", ["x"]).first()
    assert (row["labelled_missing"], row["new_missing"], row["unseen"]) == (0.25, 0.0, None) and math.isclose(row["distance"], 2 / 3)


def test_drift_of_empty_tables(spark):
    old = spark.createDataFrame([(1, "a", 1.0)], "id long, code string, x double")
    assert tuple(code_drift(old, old.limit(0), "id", ["code"]).first()) == ("code", 0.0, None, 0, None)
    assert tuple(number_drift(old.limit(0), old.limit(0), "id", ["x"]).first()) == ("x", None, None, None, None)


def test_segments_of_users(spark, sf0001, tmp_path):
    found = users.user_segments_job(spark, sf0001, str(tmp_path / "out"))
    liked = users.recommend.liked_ratings(users.read_table(spark, sf0001, "movie_ratings"))
    tastes, genres = users.genre_tastes(liked, users.read_table(spark, sf0001, "movies"))
    rows = tastes.join(found, "user_id").toPandas()
    assert len(rows) == tastes.count() == found.count() and set(rows["segment"]) == set(range(5))
    x, segment = rows[list(genres)].to_numpy(), rows["segment"].to_numpy()
    assert np.allclose(x.sum(axis=1), 1)
    means = np.stack([x[segment == s].mean(axis=0) for s in range(5)])
    apart = ((x[:, None] - means) ** 2).sum(axis=2)
    assert np.allclose(apart[np.arange(len(x)), segment], rows["dist2"], atol=1e-3)
    assert (rows["dist2"] <= apart.min(axis=1) + 1e-3).all()
    written = spark.read.parquet(str(tmp_path / "out" / "segments"))
    assert written.count() == 5 * len(genres)
    assert written.select("segment", "n_users").distinct().agg(F.sum("n_users")).first()[0] == len(rows)
