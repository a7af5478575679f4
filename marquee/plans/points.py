"""Queries over ``labeled_points`` used by the hand-written k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import prepare
from marquee.plans.readings import KEYED_UNIFORM_SQL
from marquee.sources.tables import read_table

RANDOM_K_ROWS_SQL = f"""
WITH u AS (SELECT *, {KEYED_UNIFORM_SQL.format(seed=12345, id='point_id')} AS u FROM labeled_points)
SELECT CAST(row_number() OVER (ORDER BY u, point_id) - 1 AS INTEGER) AS pick, point_id, coords, label
FROM u ORDER BY u, point_id LIMIT 7
"""


def random_k_rows(spark: SparkSession, tables_dir: str, k: int = 7, seed: int = 12345) -> DataFrame:
    """k labelled points picked reproducibly at random, numbered 0..k-1."""
    pts = read_table(spark, tables_dir, "labeled_points")
    return prepare.random_k_rows(pts, "point_id", k, seed).select("pick", "point_id", "coords", "label")
