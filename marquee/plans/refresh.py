"""The daily recommendation run: merge what was delivered and recommend anew.

The numbers of common fans are kept beside the ratings. A delivery changes them
only for users who gained or lost a like, and only for pairs with such a movie, so
a run costs what the delivery costs, not what all baskets cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ranking, recommend, upsert
from marquee.plans import ingest
from marquee.sources.tables import write_table

PAIR = ["movie_id", "other_id"]


def _liked(rating: str):
    return F.coalesce(F.col(rating) > 3.0, F.lit(False))


def create_recommendation_store(ratings: DataFrame, movies: DataFrame, store: str) -> None:
    """Start a change store with the latest ratings, the catalog and the counts of all liked pairs."""
    latest = write_table(ingest.upsert_ratings_frame(ratings, None), "latest-ratings")
    upsert.create_store(ratings.sparkSession, store, {
        "ratings": latest, "catalog": movies.select("movie_id", "title", "genres"),
        "pair_counts": recommend.half_pair_counts(latest.where(_liked("rating")).select("user_id", "movie_id"))})


def changed_ratings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The ratings of a batch that replace or join the stored ones, with ``was_liked`` and ``is_liked``."""
    keys = ingest.RATING_KEY
    touched = ingest.latest_ratings(stored.join(batch.select(keys).distinct(), keys, "left_semi"))
    new = ingest.upsert_ratings_frame(touched, batch)
    old = touched.select(*keys, F.col("rating").alias("old_rating"), F.col("rated_at").alias("old_rated_at"))
    same = F.col("rating").eqNullSafe(F.col("old_rating")) & F.col("rated_at").eqNullSafe(F.col("old_rated_at"))
    return new.join(old, keys, "left").where(~same).select(
        *keys, "rating", "rated_at", _liked("old_rating").alias("was_liked"), _liked("rating").alias("is_liked"))


def pair_count_changes(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """By how much ``n`` changes for each pair (x < y), given the stored ratings and the changed ones."""
    flips = changed.where(F.col("was_liked") != F.col("is_liked")).select(
        "user_id", "movie_id", F.col("was_liked").cast("int").alias("was"), F.col("is_liked").cast("int").alias("now"))
    theirs = ingest.latest_ratings(stored.join(flips.select("user_id").distinct(), "user_id", "left_semi")).where(_liked("rating"))
    steady = theirs.select("user_id", "movie_id", F.lit(1).alias("was"), F.lit(1).alias("now")).join(flips, ["user_id", "movie_id"], "left_anti")
    others = (steady.withColumn("steady", F.lit(True)).unionByName(flips.withColumn("steady", F.lit(False)))
              .toDF("user_id", "other_id", "other_was", "other_now", "steady"))
    # A pair of two changed likes is met from both sides and counted from one.
    pairs = flips.join(others, "user_id").where((F.col("movie_id") != F.col("other_id")) & (F.col("steady") | (F.col("movie_id") < F.col("other_id"))))
    change = F.col("now") * F.col("other_now") - F.col("was") * F.col("other_was")
    return (pairs.select(F.least(*PAIR).alias("movie_id"), F.greatest(*PAIR).alias("other_id"), change.cast("long").alias("n"))
            .where("n <> 0").groupBy(PAIR).agg(F.sum("n").alias("n")).where("n <> 0"))


def read_pair_counts(spark: SparkSession, store: str) -> DataFrame:
    """Common fans of each pair (x < y) that has any."""
    return upsert.read_changes(spark, store, "pair_counts").groupBy(PAIR).agg(F.sum("n").alias("n")).where("n > 0")


def refresh_recommendations(spark: SparkSession, store: str, rating_lines: DataFrame, movie_lines: DataFrame, output_dir: str) -> DataFrame:
    """Merge delivered ratings and catalog lines, then name each movie's best partner.

    Ratings, catalog and pair counts of ``store`` change together or not at all, and
    lines that were merged before change nothing. ``output_dir`` receives the parsed
    ratings with their ``quarantine``, ``rejected_catalog_lines`` and the
    ``recommendations``, which are returned.
    """
    batch = ingest.ingest_rating_lines(spark, rating_lines, output_dir)
    updates, rejected = ingest.catalog_updates(movie_lines)
    rejected.write.mode("errorifexists").parquet(f"{output_dir}/rejected_catalog_lines")
    stored = upsert.read_changes(spark, store, "ratings")
    changed = write_table(changed_ratings(stored, batch), "changed-ratings")
    titles = ["movie_id", "title", "genres"]
    news = write_table(updates.select(titles).subtract(ingest.read_catalog(spark, store).select(titles)), "changed-catalog")
    changes = {"ratings": changed.select("user_id", "movie_id", "rating", "rated_at"), "catalog": news,
               "pair_counts": pair_count_changes(stored, changed)}
    if not (changed.isEmpty() and news.isEmpty()):
        upsert.add_changes(spark, store, changes)
    best = recommend.item_best_partner(recommend.mirror_pairs(read_pair_counts(spark, store)))
    ranking.name_recommendations(best, ingest.read_catalog(spark, store)).write.mode("errorifexists").parquet(f"{output_dir}/recommendations")
    return spark.read.parquet(f"{output_dir}/recommendations")


def compact_store(spark: SparkSession, store: str) -> None:
    """Write ratings, catalog and pair counts anew without the changes that no longer count."""
    upsert.add_changes(spark, store, {"ratings": ingest.read_ratings(spark, store), "catalog": ingest.read_catalog(spark, store),
                                      "pair_counts": read_pair_counts(spark, store)}, replace=True)
