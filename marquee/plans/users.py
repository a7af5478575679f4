"""Reports on users: how long they stay, which tastes they share, and what the
movies they like together suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import clustering, recommend
from marquee.operators.rules import liked_together_rules
from marquee.plans.measurements import best_fit, spread
from marquee.session import fresh_output_dir
from marquee.sources.tables import read_table, write_table

USER_RETENTION_REPORT_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM movie_ratings
           WHERE rating IS NOT NULL AND CAST(rating AS VARCHAR) NOT IN ('nan', '-nan')),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY 1),
n AS (SELECT cohort, date_diff('month', cohort, month) AS months_later, count(*) AS n_active FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT cohort, CAST(months_later AS INTEGER) AS months_later, n_active, n_active / max(n_active) OVER (PARTITION BY cohort) AS share FROM n
"""


def user_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the users who began in each month, how many rate in each later month.

    Ratings collapse to one row per user and month before anything is compared.
    """
    ratings = read_table(spark, tables_dir, "movie_ratings").where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    active = ratings.select("user_id", F.trunc("rated_at", "month").alias("month")).distinct()
    began = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = began.groupBy("cohort", later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("n_active"))
    # All users of a cohort are active in its first month.
    return counts.withColumn("share", F.col("n_active") / F.max("n_active").over(Window.partitionBy("cohort")))


def movie_rules_job(spark: SparkSession, tables_dir: str, percent: int = 1) -> DataFrame:
    """Rules "who liked these movies also liked that one" from all sets that 1% of the users like together."""
    return liked_together_rules(recommend.liked_ratings(read_table(spark, tables_dir, "movie_ratings")), percent)


def genre_tastes(liked: DataFrame, movies: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Each user's likes shared out over the genres of the catalog, and the genre of each column.

    A like counts once for every genre of its movie. Users whose likes have no
    genre are left out. The genres' names, one column each, pass through the driver.
    """
    tagged = movies.select("movie_id", F.array_distinct(F.filter(F.split("genres", r"\|", -1), lambda g: g != "")).alias("_genres"))
    names = sorted(r[0] for r in tagged.select(F.explode("_genres")).distinct().collect())
    columns = {f"g{i}": name for i, name in enumerate(names)}
    if not columns:
        return liked.select("user_id").limit(0), columns
    counts = liked.join(tagged, "movie_id").groupBy("user_id").agg(
        F.sum(F.size("_genres")).alias("_all"), *[F.count_if(F.array_contains("_genres", name)).alias(c) for c, name in columns.items()])
    return counts.where("_all > 0").select("user_id", *[(F.col(c) / F.col("_all")).alias(c) for c in columns]), columns


def user_segments_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 5) -> DataFrame:
    """Group users into k segments by the genres they like.

    Writes ``users`` (returned) and ``segments``: each segment's number of users and
    their mean share of every genre.
    """
    out = output_dir or fresh_output_dir(spark, "user-segments")
    liked = recommend.liked_ratings(read_table(spark, tables_dir, "movie_ratings"))
    tastes, genres = genre_tastes(liked, read_table(spark, tables_dir, "movies"))
    if not genres:
        return tastes.select("user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("dist2"))
    tastes = write_table(tastes, "tastes")
    data = spread(tastes).persist()
    try:
        centres = best_fit(data, "tastes", list(genres), k, id_col="user_id")["centres"]
    finally:
        data.unpersist()
    placed = clustering.assign_to_centres(tastes, list(genres), centres, ["user_id", *genres]).withColumnRenamed("prediction", "segment")
    placed.select("user_id", "segment", "dist2").write.parquet(f"{out}/users")
    shares = F.array(*[F.struct(F.lit(name).alias("genre"), F.col(c).alias("mean_share")) for c, name in genres.items()])
    (placed.groupBy("segment").agg(F.count(F.lit(1)).alias("n_users"), *[F.avg(c).alias(c) for c in genres])
     .select("segment", "n_users", F.inline(shares)).write.parquet(f"{out}/segments"))
    return spark.read.parquet(f"{out}/users")
