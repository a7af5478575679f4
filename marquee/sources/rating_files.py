"""Delivered rating files (``userId,movieId,rating,timestamp`` CSV lines).

Lines arrive as rows (file name, line number, text). Each line is cleaned
of one trailing carriage return and one leading byte-order mark; header
lines and blank lines are skipped wherever they occur; every other line is
either a valid rating or quarantined with the first check it fails, in this
order: ``field_count``, ``bad_user_id``, ``bad_movie_id``, ``bad_rating``,
``rating_out_of_range``, ``bad_timestamp``. All checks are column
expressions (regular expressions and casts inside the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.times import utc_from_epoch_seconds

HEADER = "userId,movieId,rating,timestamp"
UNSIGNED = r"\A[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
REASONS = ("field_count", "bad_user_id", "bad_movie_id", "bad_rating", "rating_out_of_range", "bad_timestamp")


def cleaned_line(line: Column) -> Column:
    """Drop one trailing carriage return, then one leading U+FEFF."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.regexp_replace(no_cr, r"^\uFEFF", "")


def classify_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                   line_col: str = "line") -> DataFrame:
    """Every line with ``kind`` ('header', 'blank', 'valid', 'rejected'),
    ``reason`` for rejected lines, and parsed fields for valid ones:
    (file_name, line_no, line, kind, reason, user_id, movie_id, rating,
    rated_at)."""
    clean = cleaned_line(F.col(line_col))
    fields = F.split(clean, ",", -1)
    f = [F.trim(F.get(fields, i)) for i in range(4)]
    user_ok = f[0].rlike(UNSIGNED) & f[0].try_cast("bigint").isNotNull()
    movie_ok = f[1].rlike(UNSIGNED) & f[1].try_cast("bigint").isNotNull()
    rating = f[2].try_cast("double")
    rating_ok = f[2].rlike(DECIMAL) & rating.isNotNull()
    in_range = (rating >= 0.5) & (rating <= 5.0) & ((rating * 2) == F.floor(rating * 2))
    ts_ok = f[3].rlike(UNSIGNED) & f[3].try_cast("bigint").isNotNull()
    reason = (F.when(F.size(fields) != 4, F.lit("field_count"))
              .when(~user_ok, F.lit("bad_user_id"))
              .when(~movie_ok, F.lit("bad_movie_id"))
              .when(~rating_ok, F.lit("bad_rating"))
              .when(~in_range, F.lit("rating_out_of_range"))
              .when(~ts_ok, F.lit("bad_timestamp")))
    kind = (F.when(clean == F.lit(HEADER), F.lit("header"))
            .when(F.trim(clean) == F.lit(""), F.lit("blank"))
            .when(reason.isNull(), F.lit("valid"))
            .otherwise(F.lit("rejected")))
    valid = kind == F.lit("valid")
    return lines.select(
        F.col(file_col).alias("file_name"), F.col(line_no_col).alias("line_no"), F.col(line_col).alias("line"),
        kind.alias("kind"),
        F.when(kind == F.lit("rejected"), reason).alias("reason"),
        F.when(valid, f[0].cast("bigint")).alias("user_id"),
        F.when(valid, f[1].cast("bigint")).alias("movie_id"),
        F.when(valid, rating).alias("rating"),
        F.when(valid, utc_from_epoch_seconds(f[3].cast("bigint"))).alias("rated_at"),
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """(file_name, line_no, line, reason) of every rejected line."""
    return classified.where(F.col("kind") == "rejected").select("file_name", "line_no", "line", "reason")


def distinct_ratings(classified: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id, rated_at) among valid lines; the
    rating comes from the line with the smallest (file_name, line_no).
    Resent files and repeated lines add nothing. A partial aggregate, so a
    heavily repeated rating collapses map-side."""
    first = F.min(F.struct("file_name", "line_no", "rating"))
    return (classified.where(F.col("kind") == "valid")
            .groupBy("user_id", "movie_id", "rated_at").agg(first.alias("f"))
            .select("user_id", "movie_id", F.col("f.rating").alias("rating"), "rated_at"))


def file_counts(classified: DataFrame) -> DataFrame:
    """Per file: lines read, skipped (headers and blanks), valid, rejected."""
    k = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(k.isin("header", "blank")).alias("lines_skipped"),
        F.count_if(k == "valid").alias("lines_valid"),
        F.count_if(k == "rejected").alias("lines_rejected"))
