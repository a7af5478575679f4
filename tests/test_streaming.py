"""Streaming ingest survives a restart and equals the batch result."""

from __future__ import annotations

import os
import tempfile

from marquee.sources import rating_files
from marquee.streaming import rating_stream

# Made-up delivered files: a repeat across files, a late earlier line, junk.
FILES = {
    "d1/a.csv": ["userId,movieId,rating,timestamp", "1,10,4.0,100", "2,10,2.0,200", "junk"],
    "d1/b.csv": ["﻿userId,movieId,rating,timestamp\r", "1,10,4.0,100\r", "3,11,5.0,300\r", ""],
    "d0/c.csv": ["userId,movieId,rating,timestamp", "2,10,3.0,200", "4,11,1.5,400"],
}


def _land(root, names):
    for name in names:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        hidden = os.path.join(os.path.dirname(path), "." + os.path.basename(path))
        with open(hidden, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(FILES[name]) + "\n")
        os.replace(hidden, path)


def _batch_expectation(spark):
    rows = [(n, i + 1, line) for n, lines in FILES.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return rating_files.distinct_ratings(rating_files.classify_lines(lines))


def test_ingest_stream_with_restart(spark):
    work = tempfile.mkdtemp(prefix="marquee-stream-")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    _land(landing, ["d1/a.csv", "d1/b.csv"])
    q = rating_stream.start_rating_ingest(spark, landing, out, ckpt)
    q.awaitTermination()
    _land(landing, ["d0/c.csv"])
    q = rating_stream.start_rating_ingest(spark, landing, out, ckpt)
    q.awaitTermination()
    got = sorted(map(tuple, rating_stream.ingested_ratings(spark, out).collect()))
    assert got == sorted(map(tuple, _batch_expectation(spark).collect()))
    assert [r.line for r in rating_stream.ingested_quarantine(spark, out).collect()] == ["junk"]


def test_running_means_with_late_correction(spark):
    work = tempfile.mkdtemp(prefix="marquee-means-")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    _land(landing, ["d1/a.csv", "d1/b.csv"])
    rating_stream.start_movie_means(spark, landing, out, ckpt).awaitTermination()
    # The later file sorts first by name: its rating for (2, 10, 200) replaces the earlier one.
    _land(landing, ["d0/c.csv"])
    rating_stream.start_movie_means(spark, landing, out, ckpt).awaitTermination()
    means = {r.movie_id: (r.n, r.mean_rating) for r in rating_stream.movie_means(spark, out).collect()}
    assert means == {10: (2, 3.5), 11: (2, 3.25)}


def test_running_means_keep_corrections_over_many_batches(spark):
    """Made-up files: each later one sorts first and corrects the same rating; one repeats it without effect."""
    work = tempfile.mkdtemp(prefix="marquee-means-")
    for name, stars in (("d", 1.0), ("c", 2.0), ("e", 5.0), ("b", 4.5)):
        os.makedirs(f"{work}/landing", exist_ok=True)
        with open(f"{work}/landing/.{name}", "w", encoding="utf-8") as fh:
            fh.write(f"1,10,{stars},100\n{ord(name)},10,3.0,50\n")
        os.replace(f"{work}/landing/.{name}", f"{work}/landing/{name}.csv")
        query = rating_stream.start_movie_means(spark, f"{work}/landing", f"{work}/out", f"{work}/ckpt")
        query.awaitTermination()
    # Ratings are counted by Spark's own aggregate, without a Python call for each.
    assert [op["operatorName"] for op in query.lastProgress["stateOperators"]] == ["stateStoreSave"]
    found = rating_stream.movie_means(spark, f"{work}/out").first()
    assert (found.movie_id, found.n, found.mean_rating) == (10, 5, (4.5 + 4 * 3.0) / 5)
