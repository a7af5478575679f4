"""K-means from relational steps, with caller-supplied starting centroids.

Unlike MLlib's ``KMeans`` this version starts from given centroids, runs an
exact number of rounds and is reproducible, so each step can be checked in
SQL. One round is one distributed job:

- assign: nearest centroid per point, as an unrolled arithmetic expression
  over the point's coordinate columns with the k centroids as constants (no
  join, no shuffle; whole-stage code generation applies);
- update: ``groupBy(cluster)`` with per-dimension means, a partial
  aggregate; only k rows return to the driver.

An empty cluster keeps its previous centroid, and cluster numbers are
stable across rounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import nearest_centre

Centres = list[list[float]]


def expand_coords(points: DataFrame, id_col: str, coords: str, width: int,
                  keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Split an array column into ``x0..x{width-1}`` double columns."""
    names = [f"x{i}" for i in range(width)]
    cols = [F.col(coords)[i].cast("double").alias(n) for i, n in enumerate(names)]
    return points.select(id_col, *keep, *cols), names


def assign(points: DataFrame, dims: Sequence[str], centres: Centres, keep: Sequence[str]) -> DataFrame:
    """(keep..., cluster, dist2): nearest centre, lowest index on ties."""
    near = nearest_centre(list(dims), centres)
    return points.select(*keep, *dims, near.alias("_nc")).select(
        *keep, *dims, F.col("_nc.cluster").cast("int").alias("cluster"), F.col("_nc.dist2").alias("dist2"))


def cluster_means(assigned: DataFrame, dims: Sequence[str]) -> dict[int, tuple[int, list[float]]]:
    """{cluster: (n, per-dimension mean)} for the non-empty clusters: one
    partial aggregate per cluster, k rows back to the driver."""
    rows = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(d).alias(d) for d in dims]).collect()
    return {r["cluster"]: (r["n"], [r[d] for d in dims]) for r in rows}


def updated_centres(centres: Centres, means: dict[int, tuple[int, list[float]]],
                    update: str = "mean") -> tuple[Centres, list[int]]:
    """New centres and counts. ``mean`` moves a centre to its points' mean;
    ``log_scaled`` multiplies that mean by ln(n + 1). Empty clusters keep
    their centre."""
    new, counts = [], []
    for i, old in enumerate(centres):
        if i in means:
            n, mean = means[i]
            factor = math.log(n + 1) if update == "log_scaled" else 1.0
            if update not in ("mean", "log_scaled"):
                raise ValueError(f"unknown update {update!r}")
            new.append([m * factor for m in mean])
            counts.append(n)
        else:
            new.append(list(old))
            counts.append(0)
    return new, counts


def centre_table(spark, centres: Centres, counts: Sequence[int] | None = None):
    """(cluster, n, centroid) as a small DataFrame."""
    counts = counts if counts is not None else [None] * len(centres)
    rows = [(i, counts[i], [float(v) for v in c]) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, n bigint, centroid array<double>")


def fit(points: DataFrame, dims: Sequence[str], centres: Centres, rounds: int,
        update: str = "mean") -> tuple[Centres, list[int]]:
    """Exactly ``rounds`` rounds of assign + update, no convergence test.

    The points are persisted for the loop and released afterwards; each
    round plans afresh from the persisted points, so lineage stays flat.
    Returns the final centres and the counts of the last round.
    """
    src = points.select(*dims).persist()
    try:
        counts = None
        for _ in range(rounds):
            means = cluster_means(assign(src, dims, centres, []), dims)
            centres, counts = updated_centres(centres, means, update)
        if counts is None:
            counts = [0] * len(centres)
    finally:
        src.unpersist()
    return centres, counts


def majority_labels(assigned: DataFrame, label: str = "label") -> DataFrame:
    """(cluster, mapped_label, n, n_majority): the most frequent label per
    cluster, ties to the smaller label; two partial aggregates."""
    per = assigned.groupBy("cluster", label).agg(F.count(F.lit(1)).alias("c"))
    best = F.min(F.struct((-F.col("c")).alias("neg"), F.col(label).alias("lab")))
    return per.groupBy("cluster").agg(F.sum("c").alias("n"), best.alias("b")).select(
        F.col("cluster").cast("int"), F.col("b.lab").cast("int").alias("mapped_label"),
        F.col("n").cast("long"), (-F.col("b.neg")).cast("long").alias("n_majority"))


def apply_mapping(assigned: DataFrame, mapping: dict[int, int] | DataFrame,
                  cluster: str = "cluster", out: str = "mapped_label") -> DataFrame:
    """Add the class each cluster stands for: from a fixed {cluster: class}
    mapping (for example a permutation chosen by inspection) or from a
    (cluster, mapped_label) table such as :func:`majority_labels`. The
    mapping has one row per cluster and is broadcast."""
    spark = assigned.sparkSession
    if isinstance(mapping, dict):
        table = spark.createDataFrame([(int(c), int(m)) for c, m in mapping.items()], f"{cluster} int, {out} int")
    else:
        table = mapping.select(F.col("cluster").alias(cluster), F.col("mapped_label").alias(out))
    return assigned.join(F.broadcast(table), cluster, "left")


def truth_matrix(assigned: DataFrame, k: int, classes: Sequence[int], label: str = "label") -> DataFrame:
    """All k x |classes| cells (cluster, label, n, mapped_label), zeros
    included; mapped_label is the cluster's majority label, null if empty."""
    spark = assigned.sparkSession
    counts = assigned.groupBy("cluster", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(c, l) for c in range(k) for l in classes], "cluster int, label int")
    mapped = majority_labels(assigned, label).select("cluster", "mapped_label")
    # Both small sides have at most k x classes rows.
    full = grid.join(F.broadcast(counts), ["cluster", "label"], "left").join(
        F.broadcast(mapped), "cluster", "left")
    return full.select("cluster", "label", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mapped_label")
