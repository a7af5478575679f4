"""The digest index against plain grouping, over several deliveries. All texts are made up for the tests."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from marquee.llm import digest_index
from marquee.session import fresh_output_dir

TEXTS = [None, "", " ", "a b", "a  b", "a\tb", "a\n\x0b\x0c\r b", " a b", "a b ", "A b", "a b", "x" * 200_000, "é", "a b", None]


@pytest.fixture
def index(spark):
    table = f"digests_{uuid.uuid4().hex}"
    folder = fresh_output_dir(spark, table)
    digest_index.open_index(spark, table, folder, 4)
    yield table, folder
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "clash", i) for i, t in rows], "doc_id long, text string, digest string, id long")


def kept(rows, table):
    return {r["id"]: (r["keep_id"], r["group_size"]) for r in digest_index.duplicate_groups(rows, table).collect()}


def plain(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    return {i: (min(ids), len(ids)) for ids in groups.values() for i in ids}


def test_one_delivery(spark, index):
    rows = list(enumerate(TEXTS, 5)) + [(100 + i, "very common") for i in range(400)]
    assert kept(digest_index.add_documents(documents(spark, rows), index[0], 4), index[0]) == plain(rows)


def test_later_deliveries_find_what_is_there(spark, index):
    table, folder = index
    rows = list(enumerate(TEXTS * 3))
    added = [digest_index.add_documents(documents(spark, part), table, 4) for part in (rows[:7], rows[7:20], rows[20:])]
    assert kept(added[0].unionByName(added[1]).unionByName(added[2]), table) == plain(rows)
    size = spark.table(table).count()
    assert size == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS})
    # The same delivery again changes nothing, and so does opening the folder under another name.
    again = digest_index.add_documents(documents(spark, rows[7:20]), table, 4)
    assert {i: k for i, (k, _) in kept(again, table).items()} == {i: k for i, (k, _) in plain(rows).items() if 7 <= i < 20}
    digest_index.open_index(spark, f"{table}_again", folder, 4)
    assert spark.table(f"{table}_again").count() == spark.table(table).count() == size


def test_index_is_not_shuffled(spark, index):
    digest_index.add_documents(documents(spark, list(enumerate(TEXTS))), index[0], 4)
    texts = spark.range(1000).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest")).repartition(4, "digest")
    plan = texts.join(spark.table(index[0]).hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_no_documents(spark, index):
    assert kept(digest_index.add_documents(documents(spark, []), index[0], 4), index[0]) == {}
