"""Preparation and statistics queries over ``readings`` (regression data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import prepare, stats
from marquee.session import fresh_output_dir
from marquee.sources.tables import read_table

FEATURES = [f"c{i}" for i in range(1, 8)]
NUMERIC = FEATURES + ["target"]
KEY = "reading_id"


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings").select(KEY, *NUMERIC)


def _complete_sql_predicate(cols) -> str:
    # NaN is tested through the text form: DuckDB drops "NOT isnan(x)"
    # filters pushed into Parquet scans whose statistics omit NaN.
    return " AND ".join(f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ('nan', '-nan')" for c in cols)


DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT * FROM readings WHERE {_complete_sql_predicate(NUMERIC)}
"""


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a value (not null, not NaN) in every column."""
    return prepare.drop_incomplete_rows(_readings(spark, tables_dir))


KEYED_UNIFORM_SQL = "CAST('0x' || substr(md5('{seed}:' || CAST({id} AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0"

SAMPLE_ROWS_SQL = f"""
SELECT * FROM readings WHERE {KEYED_UNIFORM_SQL.format(seed=12345, id='reading_id')} < 0.8
"""


def sample_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.8, seed: int = 12345) -> DataFrame:
    """A reproducible sample of readings by id."""
    return prepare.sample_rows(_readings(spark, tables_dir), KEY, fraction, seed)


def _bounds_sql(k: float = 5.0) -> str:
    parts = []
    for c in NUMERIC:
        v = f"CASE WHEN CAST({c} AS VARCHAR) NOT IN ('nan', '-nan') THEN {c} END"
        parts.append(f"""SELECT '{c}' AS column_name, count({v}) AS n, avg({v}) AS mean,
               stddev_samp({v}) AS stddev FROM readings""")
    return ("WITH b AS (" + " UNION ALL ".join(parts) + ")\n"
            f"SELECT column_name, n, mean, stddev, mean - {k} * stddev AS lower, mean + {k} * stddev AS upper FROM b")


GROUP_SIGMA_BOUNDS_SQL = _bounds_sql()


def group_sigma_bounds(spark: SparkSession, tables_dir: str, k: float = 5.0) -> DataFrame:
    """n, mean, sample stddev and five-sigma bounds per numeric column."""
    return stats.sigma_bounds(_readings(spark, tables_dir), NUMERIC, k)


def _flags_sql() -> str:
    cols = []
    for c in NUMERIC:
        cols.append(f"""CASE WHEN r.{c} IS NOT NULL AND CAST(r.{c} AS VARCHAR) NOT IN ('nan', '-nan')
              AND ((SELECT lower FROM b WHERE column_name = '{c}') IS NOT NULL)
              AND (r.{c} < (SELECT lower FROM b WHERE column_name = '{c}')
                   OR r.{c} > (SELECT upper FROM b WHERE column_name = '{c}'))
            THEN 1 ELSE 0 END AS is_outlier_{c}""")
    return ("WITH b AS (" + GROUP_SIGMA_BOUNDS_SQL + ")\nSELECT r.reading_id, "
            + ",\n".join(cols) + "\nFROM readings r")


SIGMA_OUTLIER_FLAGS_SQL = _flags_sql()


def sigma_outlier_flags(spark: SparkSession, tables_dir: str, k: float = 5.0) -> DataFrame:
    """Per row and numeric column, 1 when the value is beyond five sigma."""
    return stats.sigma_outlier_flags(_readings(spark, tables_dir), NUMERIC, k, keep=[KEY])


SIGMA_OUTLIER_FILTER_SQL = ("WITH f AS (" + SIGMA_OUTLIER_FLAGS_SQL + ")\nSELECT reading_id, CAST("
                            + " + ".join(f"is_outlier_{c}" for c in NUMERIC)
                            + " AS INTEGER) AS n_flags FROM f WHERE "
                            + " + ".join(f"is_outlier_{c}" for c in NUMERIC) + " > 0")


def flagged_and_clean(df: DataFrame, k: float = 5.0) -> tuple[DataFrame, DataFrame]:
    """(rows with at least one flag and their flag count, unchanged clean rows)."""
    flagged = stats.sigma_outlier_flags(df, NUMERIC, k)
    n_flags = stats.flag_count(NUMERIC)
    outliers = flagged.where(n_flags > 0).select(KEY, n_flags.cast("int").alias("n_flags"))
    clean = flagged.where(n_flags == 0).select(*df.columns)
    return outliers, clean


def sigma_outlier_filter(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         k: float = 5.0) -> DataFrame:
    """Rows with at least one five-sigma flag, with the flag count; the
    cleaned remainder is written as Parquet under ``output_dir``."""
    out = output_dir or fresh_output_dir(spark, "readings_clean")
    outliers, clean = flagged_and_clean(_readings(spark, tables_dir), k)
    clean.write.mode("errorifexists").parquet(out)
    return outliers


def _corr_sql() -> str:
    parts = []
    for i, a in enumerate(NUMERIC):
        for b in NUMERIC[i + 1:]:
            parts.append(f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
              CASE WHEN count(*) < 2 OR stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 THEN NULL
                   ELSE corr({a}, {b}) END AS corr FROM c""")
    return (f"WITH c AS (SELECT * FROM readings WHERE {_complete_sql_predicate(NUMERIC)})\n"
            + "\nUNION ALL\n".join(parts))


FEATURE_CORRELATIONS_SQL = _corr_sql()


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair among c1..c7 and target."""
    complete = prepare.drop_incomplete_rows(_readings(spark, tables_dir), NUMERIC)
    return stats.pair_correlations(complete, NUMERIC)


ATTACH_GROUP_BOUNDS_SQL = ("WITH b AS (" + GROUP_SIGMA_BOUNDS_SQL + ")\nSELECT r.reading_id, "
                           + ", ".join(f"(SELECT lower FROM b WHERE column_name = '{c}') AS lower_{c}, "
                                       f"(SELECT upper FROM b WHERE column_name = '{c}') AS upper_{c}"
                                       for c in NUMERIC)
                           + "\nFROM readings r")


def attach_group_bounds(spark: SparkSession, tables_dir: str, k: float = 5.0) -> DataFrame:
    """Every reading with its columns' five-sigma bounds beside it."""
    return stats.attach_bounds(_readings(spark, tables_dir), NUMERIC, k, keep=[KEY])


ASSEMBLE_FEATURES_SQL = f"""
SELECT reading_id, [{', '.join(FEATURES)}] AS features FROM readings WHERE {_complete_sql_predicate(FEATURES)}
"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete readings with c1..c7 packed into one feature vector, in
    order (returned as an array of doubles)."""
    from pyspark.ml.functions import vector_to_array
    from marquee.operators import features
    rows = prepare.drop_incomplete_rows(_readings(spark, tables_dir), FEATURES)
    return features.assemble(rows, FEATURES).select(KEY, vector_to_array("features").alias("features"))


PREVIEW_ROWS_SQL = "SELECT * FROM readings ORDER BY reading_id LIMIT 10"


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n readings by id."""
    return prepare.preview_rows(_readings(spark, tables_dir), [KEY], n)
