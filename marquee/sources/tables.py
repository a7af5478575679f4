"""Parquet table access by name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import fresh_output_dir


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections applied
    later are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared work folder and read them back, so
    that later steps start from files, also after the loss of an executor."""
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
