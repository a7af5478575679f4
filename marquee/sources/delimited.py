"""Delimited text sources: ratings and item CSV files, headerless files with
a declared schema, and labelled-point TSV of any width.

All readers declare their schema (no inference pass over the data) and use
Spark's CSV parser, so quoting follows RFC 4180 and parsing runs in the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.times import utc_from_epoch_seconds

RATINGS_CSV_SCHEMA = "userId string, movieId string, rating string, timestamp string"
ITEMS_CSV_SCHEMA = "movieId string, title string, genres string"


def drop_header_rows(df: DataFrame, col: str, tokens: Sequence[str]) -> DataFrame:
    """Remove header rows wherever they occur (files concatenated with their
    headers), recognised by an exact first-field token."""
    return df.where(~F.col(col).isin(list(tokens)) | F.col(col).isNull())


def project_cast_rename(df: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Select, rename and cast in one projection: {output: (input, type)}.
    Casts are ``try_cast``, so an unparsable value becomes null instead of
    failing the job."""
    return df.select(*[F.col(src).try_cast(typ).alias(out) for out, (src, typ) in columns.items()])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings CSV (``userId,movieId,rating,timestamp``) with headers
    (also repeated headers of concatenated files) into
    (user_id, movie_id, rating, rated_at)."""
    raw = spark.read.schema(RATINGS_CSV_SCHEMA).option("header", "false").csv(path)
    body = drop_header_rows(raw, "userId", ["userId"])
    typed = project_cast_rename(body, {"user_id": ("userId", "bigint"), "movie_id": ("movieId", "bigint"),
                                       "rating": ("rating", "double"), "epoch": ("timestamp", "bigint")})
    return typed.select("user_id", "movie_id", "rating", utc_from_epoch_seconds("epoch").alias("rated_at"))


def read_items_csv(spark: SparkSession, path: str) -> DataFrame:
    """``movieId,title,genres`` CSV with a header; quoted titles may contain
    commas and doubled quotes."""
    raw = (spark.read.schema(ITEMS_CSV_SCHEMA).option("header", "true").option("quote", '"')
           .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return raw.select(F.col("movieId").try_cast("bigint").alias("movie_id"), "title", "genres")


def read_schema_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A headerless CSV read with a declared schema; empty or unparsable
    fields become null (permissive mode)."""
    return spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE").csv(path)


def read_labeled_points(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Lines of any width: every field but the last is a coordinate, the
    last is an integer class. Returns (features array<double>, label int)."""
    parts = F.split(F.rtrim(F.col("value")), sep)
    n = F.size(parts)
    coords: Column = F.transform(F.slice(parts, 1, n - 1), lambda v: v.try_cast("double"))
    return (spark.read.text(path).where(F.trim(F.col("value")) != "")
            .select(coords.alias("features"), F.element_at(parts, -1).try_cast("int").alias("label")))
