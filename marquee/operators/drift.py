"""How far the features of new rows differ from those of labelled rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordered import running_totals
from marquee.operators.prepare import present
from marquee.sources.tables import write_table


def value_counts(labelled: DataFrame, new: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """(feature, value, labelled, new): rows with each value on both sides; a null value is a missing one.

    Repeated rows of one id count once.
    """
    def side(df: DataFrame, is_new: int) -> DataFrame:
        once = df.select(id_col, *cols).dropDuplicates([id_col])
        return once.select(F.lit(1 - is_new).alias("_labelled"), F.lit(is_new).alias("_new"),
                           *[F.when(present(df, c), F.col(c)).alias(c) for c in cols])

    cells = side(labelled, 0).unionByName(side(new, 1)).unpivot(["_labelled", "_new"], list(cols), "feature", "value")
    return cells.groupBy("feature", "value").agg(F.sum("_labelled").alias("labelled"), F.sum("_new").alias("new"))


def _with_missing(counts: DataFrame, cols: Sequence[str], measured: DataFrame) -> DataFrame:
    """One row for each feature, also where both tables are empty."""
    gone = F.col("value").isNull()
    missing = counts.groupBy("feature").agg(*[
        F.try_divide(F.sum(F.when(gone, F.col(c)).otherwise(0)), F.sum(c)).alias(f"{c}_missing") for c in ("labelled", "new")])
    features = counts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("feature"))
    return features.join(missing, "feature", "left").join(measured, "feature", "left")


def code_drift(labelled: DataFrame, new: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Missing shares, new rows with an unseen code, and half the summed difference of the codes' shares."""
    counts = write_table(value_counts(labelled, new, id_col, cols), "code-counts")
    known = counts.where(F.col("value").isNotNull())
    totals = known.groupBy("feature").agg(F.sum("labelled").alias("_labelled"), F.sum("new").alias("_new"))
    apart = F.abs(F.try_divide("labelled", "_labelled") - F.try_divide("new", "_new"))
    measured = known.join(totals, "feature").groupBy("feature").agg(
        F.sum(F.when(F.col("labelled") == 0, F.col("new")).otherwise(0)).alias("unseen"), (F.sum(apart) / 2).alias("distance"))
    return _with_missing(counts, cols, measured).select(
        "feature", "labelled_missing", "new_missing", F.coalesce("unseen", F.lit(0)).alias("unseen"), "distance")


def number_drift(labelled: DataFrame, new: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Missing shares and the largest difference between the two cumulative distributions."""
    counts = write_table(value_counts(labelled, new, id_col, cols), "number-counts")
    apart = F.abs(F.try_divide("cum_labelled", "total_labelled") - F.try_divide("cum_new", "total_new"))
    measured = None
    for c in cols:
        values = counts.where((F.col("feature") == c) & F.col("value").isNotNull()).select("value", "labelled", "new")
        one = running_totals(values, "value", ["labelled", "new"]).agg(F.max(apart).alias("distance")).select(F.lit(c).alias("feature"), "distance")
        measured = one if measured is None else measured.unionByName(one)
    return _with_missing(counts, cols, measured).select(
        "feature", "labelled_missing", "new_missing", F.lit(None).cast("bigint").alias("unseen"), "distance")
