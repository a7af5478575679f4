"""Keep-the-latest merges, and tables that take deliveries as small change files.

``latest_per_key`` is the relational core: one partial aggregate per key keeps
the row with the largest ordering struct, so no window sort over whole keys is
needed.

A change store is a folder with named parts, such as ratings and what was counted
from them. Each delivery adds change files and then a new version, a list of all
valid files of all parts. Readers use the newest list, so all parts change at once,
and files of a run that broke off are never read. No delivery rewrites a table,
whatever keys it holds; ``replace`` lets a caller write a part anew when its
changes have become many. One writer at a time may add versions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Every row's version, by which later deliveries win.
VERSION = "version"
_LISTED = "part string, folder string, version int"


def latest_per_key(existing: DataFrame, batch: DataFrame | None, key: Sequence[str],
                   order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key from either input: the largest ``order`` wins, and
    on equal order the batch row wins over an existing row. Without a batch
    this is the latest row per key of ``existing``."""
    tagged = existing.select(*key, *order, *values, F.lit(0).alias("_from_batch"))
    if batch is not None:
        tagged = tagged.unionByName(batch.select(*key, *order, *values, F.lit(1).alias("_from_batch")))
    best = F.max(F.struct(*order, "_from_batch", *values))
    return tagged.groupBy(*key).agg(best.alias("_b")).select(
        *key, *[F.col(f"_b.{c}").alias(c) for c in values], *[F.col(f"_b.{c}").alias(c) for c in order])


def _write_version(spark: SparkSession, store: str, version: int, listed: list[tuple[str, str]]) -> None:
    # One small file, which appears as a whole or not at all.
    (spark.createDataFrame(listed, "part string, folder string").coalesce(1)
     .write.mode("errorifexists").parquet(f"{store}/versions/{VERSION}={version}"))


def _newest(spark: SparkSession, store: str) -> tuple[int, list[tuple[str, str]]]:
    rows = spark.read.schema(_LISTED).parquet(f"{store}/versions").collect()
    newest = max(r[VERSION] for r in rows)
    return newest, [(r["part"], r["folder"]) for r in rows if r[VERSION] == newest]


def _write_parts(store: str, version: int, parts: dict[str, DataFrame]) -> list[tuple[str, str]]:
    listed = []
    for part, rows in parts.items():
        listed.append((part, f"{part}/{version}-{uuid.uuid4().hex[:12]}"))
        rows.withColumn(VERSION, F.lit(version)).write.parquet(f"{store}/{listed[-1][1]}")
    return listed


def create_store(spark: SparkSession, store: str, parts: dict[str, DataFrame]) -> None:
    """Write the first version of a change store; its folder must be new."""
    _write_version(spark, store, 0, _write_parts(store, 0, parts))


def add_changes(spark: SparkSession, store: str, changes: dict[str, DataFrame], replace: bool = False) -> None:
    """Add rows to some parts in one step, or let them ``replace`` what those parts hold."""
    newest, listed = _newest(spark, store)
    kept = [(part, folder) for part, folder in listed if not (replace and part in changes)]
    _write_version(spark, store, newest + 1, kept + _write_parts(store, newest + 1, changes))


def read_changes(spark: SparkSession, store: str, part: str) -> DataFrame:
    """All valid rows of a part, each with the version that brought it."""
    return spark.read.parquet(*[f"{store}/{folder}" for name, folder in _newest(spark, store)[1] if name == part])
