"""Per-item rating scores and top-k rankings.

Three scores are computed from one partial aggregate (count and sum of the
non-null ratings per item):

- ``mean``:       s / n
- ``damped``:     s / (n + 1), as if every item had one extra zero rating
- ``popularity``: (s / n) * ln(n + 1), rewarding both quality and volume

Top-k per metric uses a rank filter over a window partitioned by metric,
which Spark plans with a per-task group limit before the shuffle: at most k
rows per metric and task are exchanged, and no global sort happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("mean", "damped", "popularity")


def item_rating_stats(ratings: DataFrame, item: str = "movie_id", rating: str = "rating") -> DataFrame:
    """(movie_id, n, total) over non-null ratings; repeats all count."""
    return (ratings.where(F.col(rating).isNotNull())
            .groupBy(F.col(item).alias("movie_id"))
            .agg(F.count(rating).alias("n"), F.sum(rating).alias("total")))


def score_expr(metric: str, n: str | Column = "n", total: str | Column = "total") -> Column:
    n_c = F.col(n) if isinstance(n, str) else n
    s_c = F.col(total) if isinstance(total, str) else total
    if metric == "mean":
        return s_c / n_c
    if metric == "damped":
        return s_c / (n_c + F.lit(1))
    if metric == "popularity":
        return (s_c / n_c) * F.log(n_c + F.lit(1))
    raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")


def item_scores(ratings: DataFrame, metric: str = "mean", item: str = "movie_id",
                rating: str = "rating") -> DataFrame:
    """(movie_id, n, score) for every item with a non-null rating."""
    stats = item_rating_stats(ratings, item, rating)
    return stats.select("movie_id", "n", score_expr(metric).alias("score"))


def top_items(stats: DataFrame, metrics: Sequence[str] = METRICS, k: int = 10) -> DataFrame:
    """The k best items per metric: (metric, rank, movie_id, n, score).

    ``stats`` is the output of :func:`item_rating_stats`. Ties go to the
    smaller id. The aggregate is computed once; each item row fans out into
    one row per metric, and the rank filter lets Spark keep only k rows per
    metric in each task before the shuffle.
    """
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), score_expr(m).alias("score")) for m in metrics])
    scored = stats.select("movie_id", "n", F.explode(rows).alias("m")).select(
        "m.metric", "movie_id", "n", "m.score")
    w = Window.partitionBy("metric").orderBy(F.col("score").desc(), F.col("movie_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("metric", "rank", "movie_id", "n", "score"))


def ranked_titles(top: DataFrame, items: DataFrame) -> DataFrame:
    """Name ranked items from the catalog, after the limit.

    An inner join: an item without a catalog row drops out and the remaining
    rows keep their original rank (no gap filling). ``top`` holds k rows per
    metric, a size fixed by k, so it is broadcast to the catalog scan.
    """
    return (items.select("movie_id", "title")
            .join(F.broadcast(top.select("metric", "rank", "movie_id", "score")), "movie_id")
            .select("metric", "rank", "movie_id", "title", "score"))


def catalog_rating_report(items: DataFrame, stats: DataFrame) -> DataFrame:
    """Every catalog item with its count and three scores; unrated items get
    n = 0 and null scores. Ratings of items missing from the catalog are
    left out."""
    joined = items.join(stats, "movie_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select(
        "movie_id", "title", "genres", n.alias("n"),
        score_expr("mean").alias("mean_score"),
        score_expr("damped").alias("damped_score"),
        score_expr("popularity").alias("popularity_score"),
    )


def name_recommendations(recs: DataFrame, items: DataFrame) -> DataFrame:
    """Attach both titles to (movie_id, recommended_id, n); a missing catalog
    row gives a null title and keeps the recommendation."""
    t1 = items.select("movie_id", F.col("title").alias("title"))
    t2 = items.select(F.col("movie_id").alias("recommended_id"), F.col("title").alias("recommended_title"))
    return (recs.join(t1, "movie_id", "left").join(t2, "recommended_id", "left")
            .select("movie_id", "title", "recommended_id", "recommended_title", "n"))
