"""Row preparation: completeness filters, keyed sampling and splits,
seed picks, class counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marquee.functions.keyed import keyed_fold, keyed_uniform


def present(df: DataFrame, col: str) -> Column:
    """True when the value is non-null and, for floating types, not NaN."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with a value (not null, not NaN) in every listed column."""
    cols = list(subset) if subset is not None else df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(df, c)
    return df.where(cond)


def sample_rows(df: DataFrame, id_col: str, fraction: float = 0.8, seed: int = 12345) -> DataFrame:
    """A reproducible Bernoulli sample by id: rows whose keyed uniform is
    below the fraction. Independent of partitioning and row order."""
    return df.where(keyed_uniform(id_col, seed) < F.lit(fraction))


def split_column(id_col: str, train_fraction: float = 0.8, seed: int = 12345) -> Column:
    """'train' when the keyed uniform is below the fraction, else 'validation'."""
    return F.when(keyed_uniform(id_col, seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("validation"))


def train_validation_split(df: DataFrame, id_col: str, train_fraction: float = 0.8,
                           seed: int = 12345) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete (train, validation) by keyed uniform of the id."""
    u = keyed_uniform(id_col, seed)
    return df.where(u < F.lit(train_fraction)), df.where(u >= F.lit(train_fraction))


def with_folds(df: DataFrame, id_col: str, folds: int, seed: int, fold_col: str = "fold") -> DataFrame:
    """Attach a fold number 0..folds-1 by keyed uniform; repeats share a fold."""
    return df.withColumn(fold_col, keyed_fold(id_col, folds, seed))


def random_k_rows(df: DataFrame, id_col: str, k: int, seed: int = 12345) -> DataFrame:
    """The k rows with the smallest keyed uniform (ties by id), numbered
    ``pick`` 0..k-1. A top-k, not a sort: each task keeps k candidates."""
    u = keyed_uniform(id_col, seed)
    top = df.withColumn("_u", u).orderBy(F.col("_u").asc(), F.col(id_col).asc()).limit(k)
    w = Window.orderBy(F.col("_u").asc(), F.col(id_col).asc())
    return top.withColumn("pick", (F.row_number().over(w) - 1).cast("int")).drop("_u")


def class_distribution(df: DataFrame, label: Column | str) -> DataFrame:
    """(label, n, total, pct): rows per class, the table total and the share
    in percent rounded half away from zero to 2 decimals. A null label is a
    class of its own. One aggregate pass; the total comes from the tiny
    per-class result, not a second scan."""
    lab = F.col(label) if isinstance(label, str) else label
    counts = df.groupBy(lab.alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", total.alias("total")).select(
        "label", "n", "total",
        F.round(F.lit(100.0) * F.col("n") / F.col("total"), 2).alias("pct"))


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """The first n rows in a stated order (a top-n, not a sort)."""
    return df.orderBy(*order).limit(n)
