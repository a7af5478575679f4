"""Delivered-file parsing, quarantine reasons, and in-place merges."""

from __future__ import annotations

import datetime as dt
import os
import random

from marquee.operators import upsert
from marquee.plans import ingest
from marquee.sources import catalog_files, rating_files

# Made-up delivered lines covering each rule.
LINES = [
    ("f1.csv", 1, "﻿userId,movieId,rating,timestamp\r"),
    ("f1.csv", 2, "1,10,4.0,100"),
    ("f1.csv", 3, "1,10,4,100\r"),
    ("f1.csv", 4, "   "),
    ("f1.csv", 5, "2,10, 3.50 ,200"),
    ("f1.csv", 6, "2,10,4,5,200"),
    ("f1.csv", 7, "u2,10,4.0,200"),
    ("f1.csv", 8, "2,,4.0,200"),
    ("f1.csv", 9, "2,10,NaN,200"),
    ("f1.csv", 10, "2,10,5.5,200"),
    ("f1.csv", 11, "2,10,4.25,200"),
    ("f1.csv", 12, "2,10,4.0"),
    ("f1.csv", 13, "2,10,4.0,-5"),
    ("f1.csv", 14, "userId,movieId,rating,timestamp"),
    ("f1.csv", 15, ""),
    ("f0_resend.csv", 2, "1,10,2.0,100"),
]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_reasons_in_order(spark):
    q = {r.line_no: r.reason for r in rating_files.quarantined(rating_files.classify_lines(_lines(spark))).collect()}
    assert q == {6: "field_count", 7: "bad_user_id", 8: "bad_movie_id", 9: "bad_rating",
                 10: "rating_out_of_range", 11: "rating_out_of_range", 12: "field_count", 13: "bad_timestamp"}


def test_distinct_ratings_take_smallest_line(spark):
    rows = rating_files.distinct_ratings(rating_files.classify_lines(_lines(spark))).collect()
    got = {(r.user_id, r.movie_id, r.rated_at): r.rating for r in rows}
    def t(s):
        return dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)

    assert got == {(1, 10, t(100)): 2.0, (2, 10, t(200)): 3.5}


def test_file_counts(spark):
    counts = {r.file_name: r for r in rating_files.file_counts(rating_files.classify_lines(_lines(spark))).collect()}
    f1 = counts["f1.csv"]
    assert (f1.lines_read, f1.lines_skipped, f1.lines_valid, f1.lines_rejected) == (15, 4, 3, 8)


def test_catalog_lines(spark):
    # Made-up catalog update lines.
    lines = spark.createDataFrame([
        ("u.csv", 1, "movieId,title,genres"),
        ("u.csv", 2, '5,"Name, The (1990)",Drama'),
        ("u.csv", 3, '6,"Say ""Hi"" (2001)",'),
        ("u.csv", 4, '7,"Open (1999),Drama'),
        ("u.csv", 5, "8,Too Few (2000)"),
        ("u.csv", 6, ""),
        ("u.csv", 7, "5, Spaced ,Comedy"),
        ("u.csv", 8, "x9,Bad Id,Drama"),
    ], "file_name string, line_no long, line string")
    classified = catalog_files.classify_catalog_lines(lines)
    kinds = {r.line_no: r.kind for r in classified.collect()}
    assert kinds == {1: "header", 2: "valid", 3: "valid", 4: "rejected", 5: "rejected", 6: "blank",
                     7: "valid", 8: "rejected"}
    latest = {r.movie_id: (r.title, r.genres) for r in catalog_files.latest_updates(classified).collect()}
    assert latest == {5: (" Spaced ", "Comedy"), 6: ('Say "Hi" (2001)', None)}


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp_ntz")


def test_upsert_rules_and_idempotence(spark):
    t = dt.datetime
    existing = _ratings(spark, [(1, 1, 3.0, t(2020, 1, 1)), (1, 1, 3.0, t(2020, 1, 1)), (1, 2, 4.0, t(2021, 1, 1)),
                                (2, 2, None, t(2022, 1, 1)), (3, 3, 6.0, t(2022, 1, 1))])
    batch = _ratings(spark, [(1, 1, 5.0, t(2020, 1, 1)), (1, 2, 1.0, t(2020, 6, 1)), (2, 2, 2.0, t(2019, 1, 1))])
    once = ingest.upsert_ratings_frame(existing, batch)
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_at) for r in once.collect()}
    assert got == {(1, 1): (5.0, t(2020, 1, 1)), (1, 2): (4.0, t(2021, 1, 1)), (2, 2): (2.0, t(2019, 1, 1)),
                   (3, 3): (6.0, t(2022, 1, 1))}
    twice = ingest.upsert_ratings_frame(once, batch)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def _files(path):
    return {os.path.join(root, n): os.stat(os.path.join(root, n)).st_mtime_ns
            for root, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


def test_deliveries_add_files_and_rewrite_none(spark, tmp_path):
    """A batch over all keys leaves every file as it is, and a run that broke off is never read."""
    t = dt.datetime
    store = str(tmp_path / "store")
    existing = _ratings(spark, [(u, m, 3.0, t(2020, 1, 1)) for u in range(40) for m in range(3)])
    ingest.create_ratings_store(existing, store)
    before = _files(store)
    batch = _ratings(spark, [(u, m, 5.0 - m, t(2019 + u % 3, 1, 1)) for u in range(41) for m in range(3)])
    upsert.add_changes(spark, store, {"ratings": batch})
    after = _files(store)
    assert all(after.get(path) == changed for path, changed in before.items())
    expected = sorted(map(tuple, ingest.upsert_ratings_frame(existing, batch).collect()))
    assert sorted(map(tuple, ingest.read_ratings(spark, store).collect())) == expected
    upsert._write_parts(store, 2, {"ratings": batch.withColumn("rating", batch.rating * 0)})  # no version follows
    assert sorted(map(tuple, ingest.read_ratings(spark, store).collect())) == expected
    upsert.add_changes(spark, store, {"ratings": ingest.read_ratings(spark, store)}, replace=True)
    assert upsert.read_changes(spark, store, "ratings").count() == len(expected)
    assert sorted(map(tuple, ingest.read_ratings(spark, store).collect())) == expected
