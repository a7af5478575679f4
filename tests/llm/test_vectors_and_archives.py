"""Vector searches against brute force, and WARC round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import queries, sorted_lists, vector_links, warc, web_archive
from marquee.llm.components import connected_components
from marquee.llm.neighbour_graph import build, search


def vectors():
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(rng.normal(size=(400, 8)))]
    near = [(1000 + i, (np.array(rows[i % 40][1]) * 2 + rng.normal(size=8) * 0.2).tolist(), rows[i % 40][2]) for i in range(200)]
    odd = [(2000, None, 1), (2001, [0.0] * 8, 1), (2002, [1.0, None] + [0.0] * 6, 1), (2003, [float("nan")] * 8, 1),
           (2004, [float("inf")] * 8, 1), (2005, [], 1), (2006, rows[0][1], None), (2007, rows[0][1], 0), (2008, rows[0][1], 0)]
    return rows + near + odd


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, node string")


def usable(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def test_similar_vectors_match_brute_force(spark):
    rows = vectors()
    links, classes = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    good = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if usable(v) and any(v) and label is not None]
    for i, v, label in good:
        for j, w, other in good:
            if i < j and label == other and v @ w >= 0.93:
                links[i] += 1
                links[j] += 1
                low, high = sorted((classes[i], classes[j]))
                classes = {k: low if c == high else c for k, c in classes.items()}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in vector_links.similar_vectors(frame(spark, rows), shard_rows=60).collect()}
    assert got == {i: (links[i], classes[i], classes[i] == i) for i in links}
    assert vector_links.similar_vectors(frame(spark, [])).count() == 0


@pytest.mark.parametrize("shard_rows", [900, 5000])
def test_large_shards_keep_the_links_of_small_groups(spark, shard_rows):
    """One dense group has nearly all links; 600 pairs and 40 groups of five must not be lost beside it."""
    rng = np.random.default_rng(11)
    sizes = [700] + [2] * 600 + [5] * 40
    v = np.concatenate([c + rng.normal(size=(n, 24)) * 0.12 for n, c in zip(sizes, rng.normal(size=(len(sizes), 24)), strict=True)])
    v = v[rng.permutation(len(v))]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    rows = vector_links.similar_vectors(frame(spark, [(i, x.tolist(), 1) for i, x in enumerate(v)]), shard_rows=shard_rows).toPandas()
    assert len(rows) == len(v)
    found, want = rows.sort_values("vec_id")["n_links"].to_numpy(), near.sum(axis=1) - 1
    assert (found <= want).all() and (found / np.maximum(want, 1))[want > 0].mean() > 0.99
    classes = np.arange(len(v))
    for _ in range(50):
        classes = np.where(near, classes, len(v)).min(axis=1)
    assert (rows.sort_values("vec_id")["component_id"].to_numpy() == classes).mean() > 0.99


def test_graph_search_finds_nearest():
    v = np.random.default_rng(1).normal(size=(3000, 16)).astype(np.float32)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    found, _ = search(v, build(v), v[:200], 48)
    truth = np.argsort(-(v[:200] @ v.T), axis=1)[:, :5]
    assert np.mean([len(set(t) & set(f)) / 5 for t, f in zip(truth, found, strict=True)]) > 0.9


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.integers(-9, 9, size=(300, 6)))] + [(300 + i, [1] * 6) for i in range(20)] + [(400, []), (401, None)]
    df = spark.createDataFrame(rows, "id long, v array<long>")
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in sorted_lists.top_inner_products(
        df.where("id % 50 = 0"), df, "id", "v", 5, block_queries=3, block_rows=70).collect()}
    want = {}
    for q, a in rows:
        if q % 50 == 0 and a is not None:
            best = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in rows if i != q and b is not None)[:5]
            want |= {(q, k): (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert got == want
    assert sorted_lists.top_inner_products(df.limit(0), df, "id", "v", 5).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(999, i) for i in range(20)] + [(5, 5), (None, 3), (7, 999)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 0 for i in [*range(20), 999]}


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages.
    page = "<p>é</p>" * 300
    pages = [(1, "http://a/1", page), (2, None, page), (3, "http://a/%0A\n", page), (4, "u", "short"), (5, "u", "short"),
             (6, "u", None), (7, "u", ""), (8, "u", "\r\n\r\nWARC/1.1\r\n" * 200), (9, "u", "z" * 2_000_000)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, payload string")
    warc.register(spark)
    folder = str(tmp_path / "archives")
    web_archive.archive_records(df).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    got = {int(r.record_id): r for r in read.collect()}
    for number, url, html in pages:
        data, row = (html or "").encode(), got[number]
        revisit = number in (1, 2)
        assert (row.target_uri, row.payload_bytes, row.payload_digest) == (url, len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to, row.payload) == (("revisit", "3", None) if revisit else ("response", None, data))
    assert read.where("record_type = 'revisit'").count() == 2
    assert read.where(F.col("record_id").isin("4", "9")).count() == 2
    slim = spark.read.format("warc").schema("record_id string, payload_bytes long").load(folder)
    assert {r.record_id: r.payload_bytes for r in slim.collect()}["9"] == 2_000_000
    web_archive.archive_records(df.limit(0)).write.format("warc").mode("append").save(str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).count() == 0


def test_archived_pages_decode_payloads_of_responses_only(spark, tmp_path, capsys):
    # Made-up pages.
    pages = [(1, "u", "<p>é</p>" * 300), (2, "v", "<p>é</p>" * 300), (3, "w", "short"), (4, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.archived_pages(spark, str(tmp_path))
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found.collect()}
    assert got == {i: (len(data := (html or "").encode()), hashlib.sha1(data).hexdigest(), *(("revisit", 2) if i == 1 else ("response", None)))
                   for i, _, html in pages}
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    scans = [line for line in plan.splitlines() if "BatchScan warc" in line]
    assert ["payload#" in scan for scan in scans] == [True, False]
    assert "= response" not in plan and "= revisit" not in plan  # the reader itself passes over other records


def test_folders_are_those_spark_means(spark, tmp_path):
    names = {"/a/b": "hdfs://host:9000/a/b", "s3a://bucket/a": "s3://bucket/a", "dbfs:/a": "/dbfs/a", "file:/a": "file:/a"}
    assert {path: warc.full_path(path, "hdfs://host:9000") for path in names} == names
    assert warc.full_path("/a", "file:///") == "/a"
    warc.register(spark)
    with pytest.raises(Exception, match="nowhere"):
        spark.read.format("warc").load(str(tmp_path / "nowhere")).count()


def test_pages_without_an_id(spark, tmp_path):
    # Made-up pages.
    page = "<p>x</p>" * 300
    rows = [(None, "u", page), (5, "v", page), (None, "w", "short"), (None, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in found) == [
        (0, 0, "response", 0), (0, 5, "response", 0), (0, 2400, "revisit", 5), (5, 2400, "response", 0)]
