"""What was known of a user or a movie before each rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EARLIER = ("OVER (PARTITION BY {key}, _day ORDER BY rated_at "
            "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")


def with_earlier_ratings(ratings: DataFrame, key: str, prefix: str, stored: DataFrame | None = None) -> DataFrame:
    """Add ``<prefix>_n`` and ``<prefix>_mean`` of the ratings with the same key and a strictly earlier time.

    Earlier days come as running totals of one row for each key and day, so that
    a task orders no more than one day of a key, also where one movie has most ratings.
    The totals are read from ``stored``, the same ratings in a table, which spares
    working out ``ratings`` twice when they already carry columns of another key.
    """
    dated = ratings.withColumn("_day", F.to_date("rated_at"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    totalled = dated if stored is None else stored.withColumn("_day", F.to_date("rated_at"))
    days = (totalled.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
            .select(key, "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_days_n"),
                    F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_days_sum")))
    earlier = _EARLIER.format(key=key)
    same_day = dated.withColumns({"_day_n": F.expr(f"count(1) {earlier}"), "_day_sum": F.expr(f"coalesce(sum(rating) {earlier}, 0D)")})
    n = F.col("_days_n") + F.col("_day_n")
    return same_day.join(days, [key, "_day"]).select(
        *ratings.columns, n.alias(f"{prefix}_n"), F.try_divide(F.col("_days_sum") + F.col("_day_sum"), n).alias(f"{prefix}_mean"))
