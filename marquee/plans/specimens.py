"""Preparation queries over ``specimens`` (categorical classification data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import prepare
from marquee.plans.readings import KEYED_UNIFORM_SQL
from marquee.sources.tables import read_table

KEY = "specimen_id"
CODES = [f"c{i}" for i in range(1, 23)]

TRAIN_VALIDATION_SPLIT_SQL = f"""
SELECT specimen_id, CASE WHEN {KEYED_UNIFORM_SQL.format(seed=12345, id='specimen_id')} < 0.8
       THEN 'train' ELSE 'validation' END AS split FROM specimens
"""


def train_validation_split(spark: SparkSession, tables_dir: str, seed: int = 12345) -> DataFrame:
    """Every specimen with its side of the reproducible 80/20 split."""
    df = read_table(spark, tables_dir, "specimens").select(KEY)
    return df.select(KEY, prepare.split_column(KEY, 0.8, seed).alias("split"))


CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT TRY_CAST(label AS INTEGER) AS label, count(*) AS n FROM specimens GROUP BY 1)
SELECT label, n, sum(n) OVER () AS total, round(100.0 * n / sum(n) OVER (), 2) AS pct FROM c
"""


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percentage per class of the labelled specimens."""
    df = read_table(spark, tables_dir, "specimens").select("label")
    return prepare.class_distribution(df, F.col("label").try_cast("int"))


PROJECT_CAST_RENAME_SQL = "SELECT specimen_id AS id, TRY_CAST(label AS INTEGER) AS label FROM specimens"


def project_cast_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Specimens projected to (id, integer label)."""
    from marquee.sources.delimited import project_cast_rename as pcr
    df = read_table(spark, tables_dir, "specimens")
    return pcr(df, {"id": ("specimen_id", "bigint"), "label": ("label", "int")})
