"""Sets of items that many users like together, and the rules they give."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.recommend import user_baskets
from marquee.sources.tables import write_table


def frequent_sets(baskets: DataFrame, users: int, percent: int = 1) -> DataFrame:
    """(items ascending, n): every set of items that at least ``percent`` % of the users like together."""
    fewest = -(-users * percent // 100)
    # Half a user less, so that rounding of the share can't raise the limit by one.
    growth = FPGrowth(itemsCol="movie_ids", minSupport=max(0.0, (fewest - 0.5) / users) if users else 1.0)
    found = growth.fit(baskets).freqItemsets
    return found.select(F.sort_array("items").alias("items"), F.col("freq").alias("n"))


def liked_together_rules(liked: DataFrame, percent: int = 1) -> DataFrame:
    """"Who liked these also liked that": one row for each item of each frequent set of two or more.

    ``confidence`` is the share of the fans of ``liked_ids`` who like the recommended
    item as well, and ``lift`` that share over the item's share of all users. Each part of
    a frequent set is frequent too, so both counts come from the table of sets.
    """
    baskets = write_table(user_baskets(liked), "baskets")
    users = baskets.count()
    sets = write_table(frequent_sets(baskets, users, percent), "frequent-sets")
    rules = (sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("recommended_id"))
             .select(F.array_remove("items", F.col("recommended_id")).alias("liked_ids"), "recommended_id", "n"))
    fans = sets.select(F.col("items").alias("liked_ids"), F.col("n").alias("_fans"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("recommended_id"), F.col("n").alias("_likes"))
    confidence = F.col("n") / F.col("_fans")
    return (rules.join(fans, "liked_ids").join(single, "recommended_id")
            .select("liked_ids", "recommended_id", "n", confidence.alias("confidence"),
                    (confidence / (F.col("_likes") / F.lit(users))).alias("lift")))
