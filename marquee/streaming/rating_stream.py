"""Rating files ingested continuously as they land in a folder.

Each delivered file is read whole (``wholetext``), so a line keeps its exact
1-based position in its file; the file name is the file's path relative to
the landing folder. Parsing and validation are those of the batch ingest.

Exactly-once without a transactional table format: every micro-batch writes
its rows to a folder named by its batch id, with overwrite. After a stop,
Spark replays an unfinished batch with the same id and the same files, so
the replay replaces its own partial output instead of adding to it. The
current ratings are the log read through the batch-ingest dedup rule (per
(user, movie, rated_at) the line with the smallest (file name, line)).

The running per-movie statistics keep one state per rating key: the first line
it was seen on, and when. Each micro-batch learns from it which ratings are new
and which were corrected by an earlier line that arrived late, and adds both to
the totals of the batch before. No watermark: a late rating counts whenever it
arrives, so state grows with the number of distinct ratings (use the RocksDB
state store at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import rating_files


def _strip_scheme(path: F.Column | str):
    if isinstance(path, str):
        import re
        return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "", path).rstrip("/")
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "")


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (file_name, line_no, line) from whole files landing
    anywhere under ``landing_dir``."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing_dir).select(
        _strip_scheme(F.col("_metadata.file_path")).alias("path"), F.col("value"))
    root = _strip_scheme(landing_dir)
    rel = F.regexp_replace(F.col("path"), "^/*" + _regex_quote(root.lstrip("/")) + "/", "")
    # A final newline ends the last line; it does not start an empty one.
    pieces = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    return (files.where(F.col("value") != "").select(rel.alias("file_name"), F.posexplode(pieces).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def _regex_quote(text: str) -> str:
    import re
    return re.escape(text)


def start_rating_ingest(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = 1000):
    """Start the ingest stream. Valid lines go to ``output_dir/valid``,
    malformed ones to ``output_dir/quarantine``, one folder per batch id.
    With ``available_now`` the query processes what has landed and stops;
    a backlog is split into micro-batches of at most
    ``max_files_per_trigger`` files."""
    lines = landed_lines(spark, landing_dir, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = rating_files.classify_lines(batch).persist()
        try:
            valid = classified.where(F.col("kind") == "valid").select(
                "user_id", "movie_id", "rating", "rated_at", "file_name", "line_no")
            first = F.min(F.struct("file_name", "line_no", "rating"))
            (valid.groupBy("user_id", "movie_id", "rated_at").agg(first.alias("f"))
             .select("user_id", "movie_id", F.col("f.rating").alias("rating"), "rated_at",
                     F.col("f.file_name").alias("file_name"), F.col("f.line_no").alias("line_no"))
             .write.mode("overwrite").parquet(f"{output_dir}/valid/batch_id={batch_id}"))
            (rating_files.quarantined(classified)
             .write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch_id={batch_id}"))
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current ratings: per (user, movie, rated_at) the rating from the
    smallest (file name, line) across all batches written so far."""
    log = spark.read.parquet(f"{output_dir}/valid")
    first = F.min(F.struct("file_name", "line_no", "rating"))
    return (log.groupBy("user_id", "movie_id", "rated_at").agg(first.alias("f"))
            .select("user_id", "movie_id", F.col("f.rating").alias("rating"), "rated_at"))


def ingested_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/quarantine").drop("batch_id")


RATING_KEY = ["user_id", "movie_id", "rated_at"]
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_movie_means(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = 1000):
    """Start the running per-movie count / mean / latest rating stream.
    Each micro-batch writes the movies it changed to ``output_dir/batch_id=<id>``.

    The state holds one entry per distinct rating, so unless the session
    already names a state store, the RocksDB store is used (state on local
    disk with checkpointed changes, not on the JVM heap)."""
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    lines = landed_lines(spark, landing_dir, max_files_per_trigger)
    now = F.current_timestamp()  # the same for all rows of a micro-batch
    valid = rating_files.classify_lines(lines).where(F.col("kind") == "valid").withColumn("seen", now)
    ratings = (valid.groupBy(*RATING_KEY).agg(F.min(F.struct("file_name", "line_no", "rating", "seen")).alias("first"),
                                              F.min("seen").alias("since"), F.max("seen").alias("until"))
               .select(*RATING_KEY, "first.*", ((F.col("since") == now) & (F.col("until") == now)).alias("is_new"), now.alias("now")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        kept, totals = f"{checkpoint_dir}/first_lines", f"{checkpoint_dir}/movie_totals"
        (batch.where(F.col("seen") == F.col("now")).select(*RATING_KEY, "file_name", "line_no", "rating", "is_new")
         .write.mode("overwrite").parquet(f"{kept}/batch_id={batch_id}"))
        changed = session.read.parquet(f"{kept}/batch_id={batch_id}")
        gains = changed.where("is_new").select("movie_id", F.lit(1).alias("n"), F.col("rating").alias("total"), "rated_at")
        corrected = changed.where("NOT is_new")
        if not corrected.isEmpty():
            replaced = (session.read.parquet(kept).where(F.col("batch_id") < batch_id).join(corrected.select(*RATING_KEY), RATING_KEY)
                        .groupBy(*RATING_KEY).agg(F.min(F.struct("file_name", "line_no", "rating")).alias("old")))
            gains = gains.unionByName(corrected.join(replaced, RATING_KEY).select(
                "movie_id", F.lit(0).alias("n"), (F.col("rating") - F.col("old.rating")).alias("total"), "rated_at"))
        parts = gains.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("rated_at").alias("last_rated_at"),
                                              F.lit(True).alias("changed"))
        if batch_id:
            parts = parts.unionByName(session.read.parquet(f"{totals}/batch_id={batch_id - 1}").withColumn("changed", F.lit(False)))
        (parts.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("last_rated_at").alias("last_rated_at"),
                                       F.max("changed").alias("changed"))
         .write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}"))
        (session.read.parquet(f"{totals}/batch_id={batch_id}").where("changed")
         .select("movie_id", "n", (F.col("total") / F.col("n")).alias("mean_rating"), "last_rated_at")
         .write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}"))

    writer = (ratings.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def movie_means(spark: SparkSession, output_dir: str) -> DataFrame:
    """Each movie's row from the latest batch that changed it."""
    log = spark.read.parquet(output_dir)
    last = F.max(F.struct("batch_id", "n", "mean_rating", "last_rated_at"))
    return log.groupBy("movie_id").agg(last.alias("r")).select(
        "movie_id", F.col("r.n").alias("n"), F.col("r.mean_rating").alias("mean_rating"),
        F.col("r.last_rated_at").alias("last_rated_at"))
