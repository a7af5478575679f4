"""Order-dependent computations without a single-partition window.

A window with no partition key moves every row into one task. These helpers
split the order into ranges, compute per-range totals (one small row per
range), turn those into offsets with a tiny window, broadcast the offsets and
finish each range in parallel. Unless the caller names a number of ranges,
there is one for each ``RANGE_ROWS`` rows, so ranges stay small and the
broadcast side has one row for each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir


RANGE_ROWS = 500_000


def _ranges(df: DataFrame) -> int:
    return df.count() // RANGE_ROWS + 1


def _range_bucket(df: DataFrame, col: str, buckets: int, out: str) -> DataFrame:
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(col, probs, 1.0 / (4 * buckets)))) if buckets > 1 else []
    cuts = [c for c in cuts if c not in (float("-inf"), float("inf"))]
    if not cuts:  # no rows, or one value only
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    tmp = f"{out}_src"
    casted = df.withColumn(tmp, F.col(col).cast("double"))
    return (Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
            .transform(casted).drop(tmp).withColumn(out, F.col(out).cast("int")))


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str],
                   descending: bool = False, buckets: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``value_cols`` along ``order_col``.

    ``order_col`` must be unique per row (group by it first), so each range
    holds about rows / buckets rows whatever the data's skew. Adds
    ``cum_<col>`` columns, ``total_<col>`` grand totals and ``position``
    (1-based rank along the order). The per-range table that carries the
    offsets has at most ``buckets`` rows and is broadcast.
    """
    b = "_range"
    ranged = _range_bucket(df, order_col, buckets or _ranges(df), b)
    totals = ranged.groupBy(b).agg(F.count(F.lit(1)).alias("_rows"),
                                   *[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    bucket_order = F.col(b).desc() if descending else F.col(b).asc()
    before = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        b, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_off_rows"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in value_cols],
        *[F.sum(f"_tot_{c}").over(everything).alias(f"total_{c}") for c in value_cols])
    within_order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = Window.partitionBy(b).orderBy(within_order).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(F.broadcast(offsets), b)
    return joined.select(
        *df.columns,
        (F.col("_off_rows") + F.count(F.lit(1)).over(within)).alias("position"),
        *[(F.col(f"_off_{c}") + F.sum(c).over(within)).alias(f"{prefix}{c}") for c in value_cols],
        *[F.col(f"total_{c}") for c in value_cols])


def global_row_number(df: DataFrame, order_cols: Sequence[str], partitions: int | None = None,
                      out: str = "position") -> DataFrame:
    """1-based row number along ``order_cols`` (which must make rows unique).

    Rows are range-partitioned on the full sort key, so even one heavily
    repeated leading value is spread across partitions by the later keys;
    each partition is sorted locally and numbered, and a broadcast table of
    per-partition counts (one row per partition) supplies the offsets.
    """
    ordered = (df.repartitionByRange(partitions or _ranges(df), *order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    # Materialise the numbering in the shared checkpoint folder: the offsets
    # and the final pass then read the same fixed ids, even after a retry.
    checkpoint_dir(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + local + F.lit(1)).cast("long"))
            .drop("_pid", "_mid", "_off"))
