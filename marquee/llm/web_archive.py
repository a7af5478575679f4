"""Web pages as WARC records in which repeated payloads are stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                    least_bytes: int = 1000) -> DataFrame:
    """A record for each page, ready for the ``warc`` format.

    Of pages with the same payload of at least ``least_bytes`` bytes, the one with the
    largest id is a response and the others revisit it. The payload is the html
    in UTF-8, empty for null. Rows that repeat an id and its payload are alike.
    Other columns of ``pages`` are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"),
                        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    # Counting is combined before the shuffle, so one payload may be that of most pages.
    repeated = (rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
                .agg(F.max("id").alias("latest"), F.count(F.lit(1)).alias("pages")).where(F.col("pages") > 1).drop("pages"))
    known = rows.join(repeated, ["payload_digest", "payload_bytes"], "left")
    revisit = F.col("latest").isNotNull() & ~F.col("latest").eqNullSafe(F.col("id"))
    return known.select(
        F.col("id").cast("string").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.when(revisit, F.col("latest").cast("string")).alias("refers_to"),
        "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))
