"""Catalog update files: ``movieId,title,genres`` CSV with RFC 4180 quoting.

A record is parsed with one anchored regular expression: each of the three
fields is either a quoted field (any characters, a doubled quote standing
for one quote) or an unquoted field without commas or quotes. A line that
does not match (a quote left open, too few or too many fields) is set aside.
Field text is kept exactly; an empty title or genres becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "movieId,title,genres"
#: Possessive, so that a field of any length is matched without backtracking.
FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
RECORD = rf"\A{FIELD},{FIELD},{FIELD}\z"


def _unquote_col(name: str) -> Column:
    """Strip the outer quotes of a quoted field and undouble inner quotes."""
    c = F.col(name)
    inner = F.regexp_replace(F.expr(f"substring(`{name}`, 2, length(`{name}`) - 2)"), '""', '"')
    return F.when(c.startswith('"'), inner).otherwise(c)


def classify_catalog_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, kind, movie_id, title, genres) with kind in
    'header', 'blank', 'valid', 'rejected'."""
    line = F.col("line")
    matched = line.rlike(RECORD)
    raw = lines.select("file_name", "line_no", "line", matched.alias("_m"),
                       *[F.regexp_extract(line, RECORD, i).alias(f"_f{i}") for i in (1, 2, 3)])
    fields = raw.select("file_name", "line_no", "line", "_m",
                        *[_unquote_col(f"_f{i}").alias(f"_v{i}") for i in (1, 2, 3)])
    id_ok = F.col("_v1").rlike(r"\A[0-9]+\z") & F.col("_v1").try_cast("bigint").isNotNull()
    kind = (F.when(line == F.lit(HEADER), F.lit("header"))
            .when(line == F.lit(""), F.lit("blank"))
            .when(F.col("_m") & id_ok, F.lit("valid"))
            .otherwise(F.lit("rejected")))
    valid = kind == F.lit("valid")
    return fields.select(
        "file_name", "line_no", "line", kind.alias("kind"),
        F.when(valid, F.col("_v1").cast("bigint")).alias("movie_id"),
        F.when(valid & (F.col("_v2") != F.lit("")), F.col("_v2")).alias("title"),
        F.when(valid & (F.col("_v3") != F.lit("")), F.col("_v3")).alias("genres"))


def latest_updates(classified: DataFrame) -> DataFrame:
    """Per movie id, title and genres from its valid line with the largest
    (file_name, line_no)."""
    last = F.max(F.struct("file_name", "line_no", "title", "genres"))
    return (classified.where(F.col("kind") == "valid").groupBy("movie_id").agg(last.alias("u"))
            .select("movie_id", F.col("u.title").alias("title"), F.col("u.genres").alias("genres")))
