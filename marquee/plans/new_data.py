"""Checks of new rows before trained models score them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.drift import code_drift, number_drift
from marquee.plans import readings, specimens
from marquee.sources.tables import read_table


def _counts_sql(table: str, key: str, cols: list[str], value: str) -> str:
    cells = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {value.format(c=c)} AS value, side FROM {table}_rows" for c in cols)
    listed = ", ".join(cols)
    return f"""{table}_rows AS (SELECT DISTINCT {key}, {listed}, 0 AS side FROM {table}
  UNION ALL SELECT DISTINCT {key}, {listed}, 1 FROM {table}_unlabeled),
{table}_counts AS (SELECT feature, value, count(*) FILTER (side = 0) AS a, count(*) FILTER (side = 1) AS b FROM ({cells}) GROUP BY 1, 2),
{table}_missing AS (SELECT feature, sum(a) FILTER (value IS NULL) AS a, sum(b) FILTER (value IS NULL) AS b, sum(a) AS all_a, sum(b) AS all_b,
  sum(a) FILTER (value IS NOT NULL) AS has_a, sum(b) FILTER (value IS NOT NULL) AS has_b FROM {table}_counts GROUP BY 1)"""


CHECK_NEW_DATA_JOB_SQL = f"""
WITH {_counts_sql("specimens", "specimen_id", specimens.CODES, "{c}")},
{_counts_sql("readings", "reading_id", readings.FEATURES, "CASE WHEN CAST({c} AS VARCHAR) NOT IN ('nan', '-nan') THEN {c} END")},
codes AS (SELECT feature, CAST(coalesce(sum(c.b) FILTER (c.a = 0), 0) AS BIGINT) AS unseen, sum(abs(c.a / has_a - c.b / has_b)) / 2 AS distance
  FROM specimens_counts c JOIN specimens_missing USING (feature) WHERE value IS NOT NULL GROUP BY 1),
sums AS (SELECT feature, sum(a) OVER w AS a, sum(b) OVER w AS b FROM readings_counts WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY feature ORDER BY value)),
numbers AS (SELECT feature, max(abs(s.a / has_a - s.b / has_b)) AS distance FROM sums s JOIN readings_missing USING (feature) GROUP BY 1)
SELECT 'specimens' AS dataset, feature, coalesce(a, 0) / all_a AS labelled_missing, coalesce(b, 0) / all_b AS new_missing, unseen, distance
FROM specimens_missing LEFT JOIN codes USING (feature)
UNION ALL
SELECT 'readings', feature, coalesce(a, 0) / all_a, coalesce(b, 0) / all_b, NULL, distance
FROM readings_missing LEFT JOIN numbers USING (feature)
"""


def check_new_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every feature of the new specimens and readings with the labelled ones.

    One row per feature: the share of missing values on both sides, the new rows
    with codes never seen in labelled rows, and how far the values present have moved.
    """
    tables = {name: read_table(spark, tables_dir, name) for name in ("specimens", "specimens_unlabeled", "readings", "readings_unlabeled")}
    codes = code_drift(tables["specimens"], tables["specimens_unlabeled"], specimens.KEY, specimens.CODES)
    numbers = number_drift(tables["readings"], tables["readings_unlabeled"], readings.KEY, readings.FEATURES)
    return codes.select(F.lit("specimens").alias("dataset"), "*").unionByName(numbers.select(F.lit("readings").alias("dataset"), "*"))
