"""Exact duplicates through a lasting index of text digests.

The index is a table bucketed and sorted by digest, with one row for each
different text. A delivery of documents is reduced to its digests, those are
anti-joined with the index bucket by bucket, so that the index itself is not
shuffled, and the new ones are appended. Texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import write_table

#: Groups that hold at least one in so many rows are sent to the rows; there are no more than that.
LARGE_GROUPS = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of white space count as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def open_index(spark: SparkSession, table: str, folder: str, buckets: int = 64) -> None:
    """Name the index in ``folder`` as ``table``; a folder without files is an empty index.

    An index must always be opened with the number of buckets it was made with.
    Choose it so that a bucket fits a task: a row takes about 40 bytes.
    """
    quoted = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet
                  CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{quoted}'""")


def add_documents(docs: DataFrame, table: str, buckets: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Append the texts that the index lacks, and return ``id`` and ``digest`` of every document.

    Of equal texts in one delivery, the smallest id goes into the index; a text
    that is there already keeps its id. Adding a delivery again therefore changes
    nothing, also after a run that broke off. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = write_table(docs.select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    # Written before the join, which Spark would otherwise carry out on all rows, common texts included.
    texts = write_table(rows.groupBy("digest").agg(F.min("id").alias("keep_id")), "texts")
    new = texts.repartition(buckets, "digest").join(spark.table(table).select("digest").hint("merge"), "digest", "left_anti")
    # Written first, so that the append doesn't read the table it changes.
    write_table(new, "new-digests").repartition(buckets, "digest").write.insertInto(table)
    return rows


def duplicate_groups(rows: DataFrame, table: str) -> DataFrame:
    """``id``, ``digest``, ``keep_id`` and ``group_size`` for each row that ``add_documents`` returned.

    ``keep_id`` is the id that the index has for the text, and ``group_size`` the
    number of ``rows`` with it. One group may hold any share of the rows.
    """
    groups = write_table(rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
                         .join(rows.sparkSession.table(table), "digest"), "digest-groups")
    least = rows.count() / LARGE_GROUPS
    large = F.broadcast(groups.where(F.col("group_size") >= least))
    small = groups.where(F.col("group_size") < least)
    found = rows.join(large, "digest").unionByName(rows.join(large, "digest", "left_anti").join(small, "digest"))
    return found.select("id", "digest", "keep_id", "group_size")
