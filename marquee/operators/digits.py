"""Integer statistics: sum of cubes, last-digit and decimal-digit counts.

Sums are taken in ``decimal(38, 0)``, which holds the sum of cubes far beyond
where a 64-bit sum would overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_source(spark: SparkSession, n: int) -> DataFrame:
    """The integers 0..n-1 as column ``id``, generated in parallel."""
    return spark.range(n)


def sum_of_cubes(df: DataFrame, col: str) -> DataFrame:
    """One row: the sum of x^3 over the column, exact."""
    x = F.col(col).cast("decimal(38,0)")
    return df.agg(F.sum(x * x * x).alias("total"))


def last_digit_histogram(df: DataFrame, col: str, cube: bool = True) -> DataFrame:
    """(digit, n): counts by value mod 10 (of the cube by default)."""
    x = F.col(col).cast("decimal(38,0)")
    v = x * x * x if cube else x
    return (df.groupBy(F.pmod(v, F.lit(10)).cast("int").alias("digit"))
            .agg(F.count(F.lit(1)).alias("n")))


def digit_histogram(df: DataFrame, col: str, cube: bool = True) -> DataFrame:
    """(digit, n): how often each decimal digit occurs across all values
    (of the cubes by default); a partial aggregate after a generate."""
    x = F.col(col).cast("decimal(38,0)")
    v = (x * x * x) if cube else x
    digits = F.explode(F.split(F.regexp_replace(v.cast("string"), "[^0-9]", ""), ""))
    return (df.select(digits.alias("d")).where(F.col("d") != "")
            .groupBy(F.col("d").cast("int").alias("digit")).agg(F.count(F.lit(1)).alias("n")))
