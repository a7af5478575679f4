"""Ratings queries: likes, baskets, co-like pairs, recommendations, scores
and rankings over ``movie_ratings`` and ``movies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ranking, recommend
from marquee.session import fresh_output_dir
from marquee.sources.tables import read_table
from marquee.sources.text_sinks import read_keyed_lines, write_keyed_lines


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings").select("user_id", "movie_id", "rating")


def _liked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.liked_ratings(_ratings(spark, tables_dir))


# -- likes and baskets -------------------------------------------------------

LIKED_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating > 3.0
"""


def liked_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user, movie) pairs rated strictly above three stars."""
    return _liked(spark, tables_dir)


USER_BASKETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM movie_ratings WHERE rating > 3.0 GROUP BY user_id
"""


def user_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's liked movies, ascending and distinct."""
    return recommend.user_baskets(_liked(spark, tables_dir))


BASKET_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating > 3.0)
SELECT a.user_id, a.movie_id, b.movie_id AS other_id
FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
"""


def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of different movies liked by one user."""
    return recommend.basket_pairs(_liked(spark, tables_dir))


ITEM_PAIR_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating > 3.0)
SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n
FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY 1, 2
"""


def item_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of common fans of every ordered pair of different movies."""
    return recommend.item_pair_counts(_liked(spark, tables_dir))


ITEM_BEST_PARTNER_SQL = """
WITH l AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating > 3.0),
c AS (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, other_id) AS rk FROM c)
SELECT movie_id, other_id AS recommended_id, n FROM r WHERE rk = 1
"""


def item_best_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's partner with the most common fans, smaller id on ties."""
    return recommend.item_best_partner(recommend.item_pair_counts(_liked(spark, tables_dir)))


MOVIE_TOP_PARTNERS_SQL = """
WITH l AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating > 3.0),
c AS (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, other_id) AS rk FROM c)
SELECT movie_id, CAST(rk AS INTEGER) AS rank, other_id, n FROM r WHERE rk <= 10
"""


def movie_top_partners(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each movie's k partners with the most common fans, ranked."""
    return recommend.item_top_partners(recommend.item_pair_counts(_liked(spark, tables_dir)), k)


RECOMMEND_ITEMS_SQL = ITEM_BEST_PARTNER_SQL


def recommend_items(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """The whole recommendation as one plan, without text outputs."""
    return recommend.recommend_items(_ratings(spark, tables_dir), threshold)


# -- the three-stage recommendation run -------------------------------------

RECOMMEND_MOVIES_JOB_SQL = ITEM_BEST_PARTNER_SQL


def recommend_movies_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         threshold: float = 3.0) -> DataFrame:
    """The recommendation run with its three text outputs.

    Stage 1 writes ``user TAB m1,m2,...`` baskets, stage 2 writes
    ``x,y TAB n`` pair counts, stage 3 reads the pair counts back and writes
    ``movie TAB recommended`` lines. Reading stage 2's files back makes them
    the durable hand-off point: the final stage does not recompute the pair
    explosion if an executor is lost. Returns (movie_id, recommended_id, n).
    """
    out = output_dir or fresh_output_dir(spark, "recommend")
    liked = recommend.liked_ratings(_ratings(spark, tables_dir), threshold)
    write_keyed_lines(recommend.user_baskets(liked), "user_id", "movie_ids", f"{out}/baskets")
    write_keyed_lines(recommend.item_pair_counts(liked), ["movie_id", "other_id"], "n", f"{out}/pair_counts")
    kv = read_keyed_lines(spark, f"{out}/pair_counts")
    ids = F.split(F.col("key"), ",")
    counts = kv.select(ids[0].cast("long").alias("movie_id"), ids[1].cast("long").alias("other_id"),
                       F.col("value").cast("long").alias("n"))
    best = recommend.item_best_partner(counts)
    write_keyed_lines(best, "movie_id", "recommended_id", f"{out}/recommendations")
    return best


# -- scores and rankings -----------------------------------------------------

def _stats_sql(metric_expr: str) -> str:
    return f"""
SELECT movie_id, count(rating) AS n, {metric_expr} AS score
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


ITEM_MEAN_RATING_SQL = _stats_sql("sum(rating) / count(rating)")
ITEM_DAMPED_RATING_SQL = _stats_sql("sum(rating) / (count(rating) + 1)")
ITEM_POPULARITY_RATING_SQL = _stats_sql("sum(rating) / count(rating) * ln(count(rating) + 1)")


def item_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and mean per rated movie."""
    return ranking.item_scores(_ratings(spark, tables_dir), "mean")


def item_damped_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of ratings over (count + 1) per rated movie."""
    return ranking.item_scores(_ratings(spark, tables_dir), "damped")


def item_popularity_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating times ln(count + 1) per rated movie."""
    return ranking.item_scores(_ratings(spark, tables_dir), "popularity")


_SCORES_CTE = """
WITH s AS (SELECT movie_id, count(rating) AS n, sum(rating) AS t
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id),
m AS (SELECT 'mean' AS metric, movie_id, n, t / n AS score FROM s
      UNION ALL SELECT 'damped', movie_id, n, t / (n + 1) FROM s
      UNION ALL SELECT 'popularity', movie_id, n, t / n * ln(n + 1) FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY score DESC, movie_id) AS rk FROM m)
"""

TOP_ITEMS_SQL = _SCORES_CTE + """
SELECT metric, CAST(rk AS INTEGER) AS rank, movie_id, n, score FROM r WHERE rk <= 10
"""


def top_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best movies under each score, with ranks."""
    return ranking.top_items(ranking.item_rating_stats(_ratings(spark, tables_dir)), k=k)


TOP_MOVIES_REPORT_SQL = _SCORES_CTE + """
SELECT metric, CAST(rk AS INTEGER) AS rank, r.movie_id, mv.title, score
FROM r JOIN movies mv ON mv.movie_id = r.movie_id WHERE rk <= 10
"""


def top_movies_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ranking report: top k per score, then named from the catalog."""
    top = ranking.top_items(ranking.item_rating_stats(_ratings(spark, tables_dir)), k=k)
    return ranking.ranked_titles(top, read_table(spark, tables_dir, "movies"))


CATALOG_RATING_REPORT_SQL = """
WITH s AS (SELECT movie_id, count(rating) AS n, sum(rating) AS t
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT m.movie_id, m.title, m.genres, coalesce(s.n, 0) AS n,
       s.t / s.n AS mean_score, s.t / (s.n + 1) AS damped_score,
       s.t / s.n * ln(s.n + 1) AS popularity_score
FROM movies m LEFT JOIN s ON s.movie_id = m.movie_id
"""


def catalog_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog movie with its rating count and three scores."""
    stats = ranking.item_rating_stats(_ratings(spark, tables_dir))
    return ranking.catalog_rating_report(read_table(spark, tables_dir, "movies"), stats)


RECOMMEND_TITLES_SQL = """
WITH b AS (""" + ITEM_BEST_PARTNER_SQL + """)
SELECT b.movie_id, m1.title, b.recommended_id, m2.title AS recommended_title, b.n
FROM b LEFT JOIN movies m1 ON m1.movie_id = b.movie_id
LEFT JOIN movies m2 ON m2.movie_id = b.recommended_id
"""


def recommend_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations with both movies named from the catalog."""
    recs = recommend.recommend_items(_ratings(spark, tables_dir))
    return ranking.name_recommendations(recs, read_table(spark, tables_dir, "movies"))


# -- text round trips --------------------------------------------------------

AVERAGE_RATING_JOB_SQL = """
SELECT movie_id, avg(rating) AS mean_rating FROM movie_ratings
WHERE rating IS NOT NULL GROUP BY movie_id
"""


def average_rating_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean rating per movie, written as ``movie TAB mean`` lines and returned
    as read back from those lines (the text round trip is exact: Spark
    prints doubles with enough digits to parse back to the same value)."""
    out = output_dir or fresh_output_dir(spark, "average_rating")
    means = ranking.item_scores(_ratings(spark, tables_dir), "mean")
    write_keyed_lines(means, "movie_id", "score", out)
    kv = read_keyed_lines(spark, out)
    return kv.select(F.col("key").cast("long").alias("movie_id"),
                     F.col("value").cast("double").alias("mean_rating"))


KEYED_TSV_ROUNDTRIP_SQL = USER_BASKETS_SQL


def keyed_tsv_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write baskets as ``user TAB m1,m2`` lines, then read them back typed."""
    out = output_dir or fresh_output_dir(spark, "baskets")
    write_keyed_lines(recommend.user_baskets(_liked(spark, tables_dir)), "user_id", "movie_ids", out)
    kv = read_keyed_lines(spark, out)
    return kv.select(F.col("key").cast("long").alias("user_id"),
                     F.split(F.col("value"), ",").cast("array<bigint>").alias("movie_ids"))


# -- integer statistics of rated movie ids -----------------------------------

def _movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings").select("movie_id")


SUM_OF_CUBES_SQL = "SELECT CAST(sum(CAST(movie_id AS HUGEINT) ^ 3) AS DECIMAL(38, 0)) AS total FROM movie_ratings"


def sum_of_cubes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of the cubes of the movie id of every rating row."""
    from marquee.operators import digits
    return digits.sum_of_cubes(_movie_ids(spark, tables_dir), "movie_id")


LAST_DIGIT_HISTOGRAM_SQL = """
SELECT CAST((CAST(movie_id AS HUGEINT) * movie_id * movie_id) % 10 AS INTEGER) AS digit, count(*) AS n
FROM movie_ratings GROUP BY 1
"""


def last_digit_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows by the last digit of the cube of their movie id."""
    from marquee.operators import digits
    return digits.last_digit_histogram(_movie_ids(spark, tables_dir), "movie_id")


DIGIT_HISTOGRAM_SQL = """
SELECT CAST(d AS INTEGER) AS digit, count(*) AS n FROM (
  SELECT unnest(string_split(CAST(CAST(movie_id AS HUGEINT) * movie_id * movie_id AS VARCHAR), '')) AS d
  FROM movie_ratings) WHERE d BETWEEN '0' AND '9' GROUP BY 1
"""


def digit_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each decimal digit across the cubes of rated movie ids."""
    from marquee.operators import digits
    return digits.digit_histogram(_movie_ids(spark, tables_dir), "movie_id")
