"""Hand-written k-means over ``labeled_points``: seeds, single steps, the
100-round fit, relabelling and the cross-tabulation against true classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import kmeans, prepare
from marquee.plans.points import RANDOM_K_ROWS_SQL
from marquee.session import fresh_output_dir
from marquee.sources.tables import read_table

WIDTH = 10
K = 7
ROUNDS = 100
SEED = 12345


def _points(spark: SparkSession, tables_dir: str):
    pts = read_table(spark, tables_dir, "labeled_points")
    return kmeans.expand_coords(pts, "point_id", "coords", WIDTH, keep=["label"])


def seed_centres(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED) -> list[list[float]]:
    """Coordinates of the k reproducibly random seed points, in pick order."""
    picks = prepare.random_k_rows(read_table(spark, tables_dir, "labeled_points"), "point_id", k, seed)
    return [list(map(float, r["coords"])) for r in picks.orderBy("pick").collect()]


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's nearest seed centroid and squared distance."""
    pts, dims = _points(spark, tables_dir)
    return kmeans.assign(pts, dims, seed_centres(spark, tables_dir), ["point_id"]).select(
        "point_id", "cluster", "dist2")


def _one_update(spark: SparkSession, tables_dir: str, update: str) -> DataFrame:
    pts, dims = _points(spark, tables_dir)
    centres = seed_centres(spark, tables_dir)
    means = kmeans.cluster_means(kmeans.assign(pts, dims, centres, []), dims)
    new, counts = kmeans.updated_centres(centres, means, update)
    return kmeans.centre_table(spark, new, counts)


def kmeans_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mean update of the seed centroids."""
    return _one_update(spark, tables_dir, "mean")


def kmeans_update_log_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One update with centroid = mean x ln(n + 1)."""
    return _one_update(spark, tables_dir, "log_scaled")


def fitted_centres(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS):
    pts, dims = _points(spark, tables_dir)
    return kmeans.fit(pts, dims, seed_centres(spark, tables_dir), rounds, "mean")


def kmeans_fit(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Centroids after exactly ``rounds`` rounds from the seed centroids."""
    centres, counts = fitted_centres(spark, tables_dir, rounds)
    return kmeans.centre_table(spark, centres, counts)


def _final_assignment(spark: SparkSession, tables_dir: str, centres) -> DataFrame:
    pts, dims = _points(spark, tables_dir)
    return kmeans.assign(pts, dims, centres, ["point_id", "label"])


def cluster_relabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fitted cluster's majority true class."""
    centres, _ = fitted_centres(spark, tables_dir)
    return kmeans.majority_labels(_final_assignment(spark, tables_dir, centres))


def kmeans_points_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit, keep the final centroids as a Parquet table, then cross-tabulate
    the final assignment against the true classes (all 7 x 7 cells)."""
    out = output_dir or fresh_output_dir(spark, "kmeans_points")
    centres, counts = fitted_centres(spark, tables_dir)
    kmeans.centre_table(spark, centres, counts).write.mode("errorifexists").parquet(f"{out}/centroids")
    return kmeans.truth_matrix(_final_assignment(spark, tables_dir, centres), K, list(range(K)))


_SEEDS_SQL = RANDOM_K_ROWS_SQL
_DIST = " + ".join(f"(p.coords[{i + 1}] - s.coords[{i + 1}]) ^ 2" for i in range(WIDTH))
_ASSIGN_CTE = f"""
WITH s AS ({_SEEDS_SQL}),
d AS (SELECT p.point_id, p.coords, s.pick, {_DIST} AS dist2 FROM labeled_points p, s),
a AS (SELECT point_id, coords, CAST(arg_min(pick, (dist2, pick)) AS INTEGER) AS cluster,
             min(dist2) AS dist2 FROM d GROUP BY point_id, coords)
"""

KMEANS_ASSIGN_SQL = _ASSIGN_CTE + "SELECT point_id, cluster, dist2 FROM a"


def _update_sql(scale: str) -> str:
    means = ", ".join(f"avg(a.coords[{i + 1}]) AS m{i}" for i in range(WIDTH))
    cen = ", ".join(f"m{i} * {scale}" for i in range(WIDTH))
    return _ASSIGN_CTE + f"""
, u AS (SELECT cluster, count(*) AS n, {means} FROM a GROUP BY cluster)
SELECT s.pick AS cluster, coalesce(u.n, 0) AS n,
       CASE WHEN u.n IS NULL THEN s.coords ELSE [{cen}] END AS centroid
FROM s LEFT JOIN u ON u.cluster = s.pick
"""


KMEANS_UPDATE_SQL = _update_sql("1.0")
KMEANS_UPDATE_LOG_SCALED_SQL = _update_sql("ln(u.n + 1)")
