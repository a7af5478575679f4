"""Ingestion of delivered files: rating lines into typed ratings with a
quarantine, and catalog lines into the movie catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import upsert
from marquee.session import fresh_output_dir
from marquee.sources import catalog_files, rating_files
from marquee.sources.tables import read_table

RATING_VALUES = ["rating"]
RATING_KEY = ["user_id", "movie_id"]
CATALOG_KEY = ["movie_id"]


def ingest_rating_lines(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse delivered rating lines and write three tables under
    ``output_dir``: ``ratings`` (distinct valid ratings), ``quarantine``
    (malformed lines with their reason) and ``file_counts``. Returns the
    ratings as read back from the written table."""
    classified = rating_files.classify_lines(lines).persist()
    try:
        rating_files.distinct_ratings(classified).write.mode("errorifexists").parquet(f"{output_dir}/ratings")
        rating_files.quarantined(classified).write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
        rating_files.file_counts(classified).write.mode("errorifexists").parquet(f"{output_dir}/file_counts")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{output_dir}/ratings")


def ingest_rating_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed, deduplicated ratings from the delivered rating files."""
    out = output_dir or fresh_output_dir(spark, "ingest_ratings")
    return ingest_rating_lines(spark, read_table(spark, tables_dir, "rating_lines"), out)


def quarantine_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed rating line with the first check it fails."""
    lines = read_table(spark, tables_dir, "rating_lines")
    return rating_files.quarantined(rating_files.classify_lines(lines))


def rating_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines read, skipped, valid and rejected."""
    lines = read_table(spark, tables_dir, "rating_lines")
    return rating_files.file_counts(rating_files.classify_lines(lines))


def catalog_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog update lines that cannot be parsed, with file and line."""
    _, rejected = catalog_updates(read_table(spark, tables_dir, "movie_lines"))
    return rejected


def upsert_ratings_frame(existing: DataFrame, batch: DataFrame | None) -> DataFrame:
    """Latest rating per (user, movie) over the table (null ratings
    ignored) and the batch; the batch wins ties on rated_at."""
    current = existing.where(F.col("rating").isNotNull())
    return upsert.latest_per_key(current, batch, RATING_KEY, ["rated_at"], RATING_VALUES).select(
        "user_id", "movie_id", "rating", "rated_at")


def create_ratings_store(existing: DataFrame, store: str) -> None:
    """Start a change store with the latest non-null rating per user and movie."""
    upsert.create_store(existing.sparkSession, store, {"ratings": upsert_ratings_frame(existing, None)})


def latest_ratings(changes: DataFrame) -> DataFrame:
    """The rating that counts for each user and movie, among rows of a store's ``ratings``."""
    return upsert.latest_per_key(changes, None, RATING_KEY, ["rated_at", upsert.VERSION], RATING_VALUES).select(
        "user_id", "movie_id", "rating", "rated_at")


def read_ratings(spark: SparkSession, store: str) -> DataFrame:
    """The ratings of a change store, merged as they are read."""
    return latest_ratings(upsert.read_changes(spark, store, "ratings"))


def catalog_updates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest valid update per movie, rejected lines with file and line)."""
    classified = catalog_files.classify_catalog_lines(lines)
    rejected = classified.where(F.col("kind") == "rejected").select("file_name", "line_no", "line")
    return catalog_files.latest_updates(classified), rejected


def create_catalog_store(movies: DataFrame, store: str) -> None:
    """Start a change store with the catalog."""
    upsert.create_store(movies.sparkSession, store, {"catalog": movies.select("movie_id", "title", "genres")})


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    """The catalog of a change store: each movie as its latest update left it."""
    return upsert.latest_per_key(upsert.read_changes(spark, store, "catalog"), None, CATALOG_KEY, [upsert.VERSION],
                                 ["title", "genres"]).drop(upsert.VERSION)


_CLASSIFIED_LINES_SQL = r"""
WITH c1 AS (SELECT file_name, line_no, line,
                   CASE WHEN ends_with(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l1
            FROM rating_lines),
c2 AS (SELECT *, CASE WHEN starts_with(l1, chr(65279)) THEN l1[2:] ELSE l1 END AS l FROM c1),
f AS (SELECT *, string_split(l, ',') AS parts FROM c2
      WHERE l <> 'userId,movieId,rating,timestamp' AND trim(l, ' ') <> ''),
g AS (SELECT *, len(parts) AS nf, trim(parts[1], ' ') AS u, trim(parts[2], ' ') AS m,
             trim(parts[3], ' ') AS r, trim(parts[4], ' ') AS t FROM f),
h AS (SELECT *, CASE
        WHEN nf <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(u, '[0-9]+') OR TRY_CAST(u AS BIGINT) IS NULL THEN 'bad_user_id'
        WHEN NOT regexp_full_match(m, '[0-9]+') OR TRY_CAST(m AS BIGINT) IS NULL THEN 'bad_movie_id'
        WHEN NOT regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_rating'
        WHEN CAST(r AS DOUBLE) < 0.5 OR CAST(r AS DOUBLE) > 5.0
             OR CAST(r AS DOUBLE) * 2 <> floor(CAST(r AS DOUBLE) * 2) THEN 'rating_out_of_range'
        WHEN NOT regexp_full_match(t, '[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL THEN 'bad_timestamp'
      END AS reason FROM g)
"""

QUARANTINE_RATING_LINES_SQL = _CLASSIFIED_LINES_SQL + """
SELECT file_name, line_no, line, reason FROM h WHERE reason IS NOT NULL
"""

INGEST_RATING_FILES_SQL = _CLASSIFIED_LINES_SQL + """
SELECT CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id,
       arg_min(CAST(r AS DOUBLE), (file_name, line_no)) AS rating,
       make_timestamp(CAST(t AS BIGINT) * 1000000) AS rated_at
FROM h WHERE reason IS NULL GROUP BY 1, 2, 4
"""

RATING_FILE_COUNTS_SQL = r"""
WITH c1 AS (SELECT file_name, line_no, line,
                   CASE WHEN ends_with(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l1
            FROM rating_lines),
c2 AS (SELECT *, CASE WHEN starts_with(l1, chr(65279)) THEN l1[2:] ELSE l1 END AS l FROM c1),
k AS (SELECT file_name, l = 'userId,movieId,rating,timestamp' OR trim(l, ' ') = '' AS skipped FROM c2),
q AS (""" + QUARANTINE_RATING_LINES_SQL + """)
SELECT k.file_name, count(*) AS lines_read, count(*) FILTER (WHERE skipped) AS lines_skipped,
       count(*) - count(*) FILTER (WHERE skipped) - coalesce(max(q.n), 0) AS lines_valid,
       coalesce(max(q.n), 0) AS lines_rejected
FROM k LEFT JOIN (SELECT file_name, count(*) AS n FROM q GROUP BY 1) q USING (file_name)
GROUP BY k.file_name
"""

_FIELD_SQL = '("(?:[^"]|"")*"|[^",]*)'
_RECORD_SQL = f"{_FIELD_SQL},{_FIELD_SQL},{_FIELD_SQL}"

CATALOG_REJECTED_LINES_SQL = f"""
WITH l AS (SELECT file_name, line_no, line, regexp_extract(line, '^{_RECORD_SQL}$', 1) AS f1,
                  regexp_full_match(line, '{_RECORD_SQL}') AS ok
           FROM movie_lines WHERE line <> 'movieId,title,genres' AND line <> ''),
v AS (SELECT *, CASE WHEN starts_with(f1, '"') THEN replace(f1[2:length(f1) - 1], '""', '"') ELSE f1 END AS v1 FROM l)
SELECT file_name, line_no, line FROM v
WHERE NOT ok OR NOT regexp_full_match(v1, '[0-9]+') OR TRY_CAST(v1 AS BIGINT) IS NULL
"""


DROP_HEADER_ROWS_SQL = """
SELECT file_name, line_no, line FROM rating_lines
WHERE split_part(line, ',', 1) <> 'userId'
"""


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines without the header rows, recognised wherever they occur
    by the exact first-field token."""
    from marquee.sources.delimited import drop_header_rows as drop
    lines = read_table(spark, tables_dir, "rating_lines")
    first = lines.withColumn("_first", F.split(F.col("line"), ",", 2)[0])
    return drop(first, "_first", ["userId"]).select("file_name", "line_no", "line")
