"""Column statistics, five-sigma outlier flags and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.prepare import present


def _value(df: DataFrame, col: str) -> Column:
    """The column with NaN turned into null, so aggregates skip it."""
    return F.when(present(df, col), F.col(col))


def sigma_bounds(df: DataFrame, cols: Sequence[str], k: float = 5.0,
                 by: Sequence[str] = ()) -> DataFrame:
    """Per column (and group): n, mean, sample stddev, mean -/+ k * stddev.

    Output is long: one row per (group, column). Null and NaN are missing.
    One aggregate pass computes every column at once.
    """
    aggs = []
    for c in cols:
        v = _value(df, c)
        aggs += [F.count(v).alias(f"n__{c}"), F.avg(v).alias(f"mean__{c}"),
                 F.stddev_samp(v).alias(f"sd__{c}")]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("n"),
                 F.col(f"mean__{c}").alias("mean"), F.col(f"sd__{c}").alias("stddev"))
        for c in cols])
    long = grouped.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")
    sd = F.when(F.isnan("stddev"), F.lit(None)).otherwise(F.col("stddev"))
    return long.select(*by, "column_name", "n", "mean", sd.alias("stddev")).select(
        *by, "column_name", "n", "mean", "stddev",
        (F.col("mean") - F.lit(k) * F.col("stddev")).alias("lower"),
        (F.col("mean") + F.lit(k) * F.col("stddev")).alias("upper"))


def fit_global_bounds(df: DataFrame, cols: Sequence[str], k: float = 5.0) -> dict[str, tuple]:
    """Global bounds collected as a small dict {column: (lower, upper)}: one
    row per column, a size fixed by the schema."""
    return {r["column_name"]: (r["lower"], r["upper"]) for r in sigma_bounds(df, cols, k).collect()}


def _flag(df: DataFrame, col: str, lower: Column, upper: Column) -> Column:
    v = F.col(col)
    out = present(df, col) & lower.isNotNull() & upper.isNotNull() & ((v < lower) | (v > upper))
    return F.when(out, F.lit(1)).otherwise(F.lit(0))


def sigma_outlier_flags(df: DataFrame, cols: Sequence[str], k: float = 5.0,
                        by: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Add ``is_outlier_<col>`` = 1 when a present value lies strictly
    outside its bounds; null/NaN values and null bounds give 0.

    Global bounds (no ``by``) are a handful of numbers and are applied as
    literals, so flagging is a single narrow pass. Grouped bounds are joined
    on the group key.
    """
    if not by:
        bounds = fit_global_bounds(df, cols, k)
        flags = {f"is_outlier_{c}": _flag(df, c, F.lit(bounds[c][0]).cast("double"),
                                          F.lit(bounds[c][1]).cast("double")) for c in cols}
        return df.select(*keep, *[v.alias(n) for n, v in flags.items()]) if keep else df.withColumns(flags)
    wide = sigma_bounds(df, cols, k, by).groupBy(*by).pivot("column_name", list(cols)).agg(
        F.first("lower").alias("lo"), F.first("upper").alias("hi"))
    joined = df.join(wide, list(by), "left")
    flags = {f"is_outlier_{c}": _flag(df, c, F.col(f"{c}_lo"), F.col(f"{c}_hi")) for c in cols}
    out = joined.withColumns(flags)
    return out.select(*(keep or df.columns), *flags.keys())


def attach_bounds(df: DataFrame, cols: Sequence[str], k: float = 5.0, by: Sequence[str] = (),
                  keep: Sequence[str] = ()) -> DataFrame:
    """Rows with ``lower_<col>`` / ``upper_<col>`` of their group beside
    them: literals for one global group, a join on the group key otherwise."""
    keep = list(keep) or df.columns
    if not by:
        bounds = fit_global_bounds(df, cols, k)
        extra = []
        for c in cols:
            extra += [F.lit(bounds[c][0]).cast("double").alias(f"lower_{c}"),
                      F.lit(bounds[c][1]).cast("double").alias(f"upper_{c}")]
        return df.select(*keep, *extra)
    wide = sigma_bounds(df, cols, k, by).groupBy(*by).pivot("column_name", list(cols)).agg(
        F.first("lower").alias("lower"), F.first("upper").alias("upper"))
    renamed = wide.select(*by, *[F.col(f"{c}_{b}").alias(f"{b}_{c}") for c in cols for b in ("lower", "upper")])
    return df.join(renamed, list(by), "left").select(
        *keep, *[f"{b}_{c}" for c in cols for b in ("lower", "upper")])


def flag_count(cols: Sequence[str]) -> Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.col(f"is_outlier_{c}")
    return total


def pair_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair (col_a before col_b in the
    given order), in one aggregate pass. Null when a column is constant or
    fewer than two rows remain."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    # corr() divides by zero on a constant column under ANSI mode; the
    # covariance over the product of deviations is the same coefficient and
    # try_divide turns the undefined case into null.
    aggs = [F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)).alias(f"{a}__{b}")
            for a, b in pairs]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                              F.col(f"{a}__{b}").alias("corr")) for a, b in pairs])
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    # Rounding can push a perfect correlation a hair past +-1.
    c = F.col("corr")
    fixed = F.when(c.isNull() | F.isnan(c), F.lit(None)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), c)))
    return long.select("col_a", "col_b", fixed.cast("double").alias("corr"))
