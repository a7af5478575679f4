"""Category indexes, encoding, trees and the tree as tables."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from marquee.operators import classification, features, metrics
from marquee.plans import classify


def test_index_order_and_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("C",), ("c",), (None,)], "c1 string")
    table = {r["value"]: (r["n"], r["index"]) for r in features.category_index_table(df, ["c1"]).collect()}
    assert table == {"b": (2, 0), "C": (1, 1), "a": (1, 2), "c": (1, 3)}


def test_index_agrees_with_mllib(spark, sf001):
    train, _ = classify.split(classify.labelled(spark, sf001))
    ours = features.fit_category_indexer(features.category_index_table(train, classify.CODES), classify.CODES)
    mllib = StringIndexer(inputCols=classify.CODES, outputCols=[f"{c}_i" for c in classify.CODES],
                          stringOrderType="frequencyDesc").fit(train)
    assert features.indexer_labels(ours) == [list(x) for x in mllib.labelsArray]


def test_encode_rejects_nulls_and_unseen(spark):
    train = spark.createDataFrame([("a", "x"), ("b", "x")], "c1 string, c2 string")
    indexer = features.fit_category_indexer(features.category_index_table(train, ["c1", "c2"]), ["c1", "c2"])
    new = spark.createDataFrame([(1, "a", "x"), (2, "z", "x"), (3, None, "x"), (4, "A", "x"), (5, "a", "y")],
                                "id long, c1 string, c2 string")
    encoded, rejected = features.encode_or_reject(new, indexer, ["c1", "c2"])
    assert [(r.id, r.c1_index, r.c2_index) for r in encoded.collect()] == [(1, 0.0, 0.0)]
    assert sorted(r.id for r in rejected.collect()) == [2, 3, 4, 5]


def test_tree_quality_and_probabilities(spark, sf001):
    scored = classify.tree_classify(spark, sf001).collect()
    assert scored
    accuracy = sum(r.label == r.prediction for r in scored) / len(scored)
    assert accuracy >= 0.95
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in scored)


def test_node_profile_counts_add_up(spark, sf001):
    prep = classify.Prepared(spark, sf001)
    model = classification.fit_tree(prep.train, 5, 32, classify.SEED)
    nodes = {r.node: r for r in classification.node_profile(model, prep.train, classify.CODES, prep.labels).collect()}
    assert nodes[0].n == prep.train.count()
    for node in nodes.values():
        kids = [k for k in nodes.values() if k.parent == node.node]
        assert node.n == node.n_0 + node.n_1
        if kids:
            assert len(kids) == 2 and node.n == sum(k.n for k in kids) and node.n_1 == sum(k.n_1 for k in kids)
    saved = {n["id"]: n["stats"] for n in classification.node_rows(model, spark)}
    assert all([nodes[i].n_0, nodes[i].n_1] == [round(v) for v in s] for i, s in saved.items())


def test_paths_end_in_the_predicted_leaf(spark, sf001):
    prep = classify.Prepared(spark, sf001)
    model = classification.fit_tree(prep.train, 5, 32, classify.SEED)
    rows = prep.valid.limit(50)
    paths = classification.decision_paths(model, rows, classify.KEY, classify.CODES, prep.labels).collect()
    nodes = {n["id"]: n for n in classification.node_rows(model, spark)}
    feats = {r[classify.KEY]: (r.prediction, list(r.f))
             for r in model.transform(rows).select(classify.KEY, "prediction",
                                                   vector_to_array("features").alias("f")).collect()}
    by_row = {}
    for p in paths:
        by_row.setdefault(p[classify.KEY], []).append(p)
    assert set(by_row) == set(feats)
    for rid, steps in by_row.items():
        steps.sort(key=lambda s: s.step)
        node = nodes[0]
        for s in steps[:-1]:
            assert s.node == node["id"]
            value = feats[rid][1][node["feature"]]
            go_left = value in node["categories"] if node["num_categories"] >= 0 else value <= node["categories"][0]
            node = nodes[node["left"] if go_left else node["right"]]
        assert steps[-1].node == node["id"] and node["left"] < 0
        assert node["prediction"] == feats[rid][0]


def test_depth_sweep_has_one_best(spark, sf0001):
    rows = classify.tree_depth_sweep(spark, sf0001).collect()
    assert [r.depth for r in sorted(rows, key=lambda r: r.depth)] == list(range(2, 11))
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    top = max(r.fbeta or -1 for r in rows)
    assert best[0].fbeta == top and best[0].depth == min(r.depth for r in rows if r.fbeta == top)


def test_confusion_counts_cover_rows(spark, sf001):
    scored = classify.tree_classify(spark, sf001)
    conf = metrics.binary_confusion(scored.withColumn("p", F.col("prediction").cast("int")), "label", "p").first()
    assert sum(conf) == scored.count()


def test_tuned_tree_quality(spark, sf001, monkeypatch):
    monkeypatch.setattr(classification, "tree_grid_search", lambda train, *_, **__: (classification.fit_tree(train, 4, 32, 1), None))
    row = classify.tuned_tree_quality(spark, sf001).first()
    labels = {r.label: r["count"] for r in classify.Prepared(spark, sf001).valid.groupBy("label").count().collect()}
    assert row.depth <= 4 and row.n_nodes > row.depth
    assert (row.tp + row.fn, row.fp + row.tn) == (labels[1], labels[0])
    assert row.precision == row.tp / (row.tp + row.fp) and row.recall == row.tp / (row.tp + row.fn)


def test_predictions_of_new_specimens_follow_the_tree(spark, sf001):
    """Each written prediction is the class of the leaf that the specimen's decisions end in."""
    scored = {r.specimen_id: r.prediction for r in classify.classify_unlabeled(spark, sf001).collect()}
    assert {r.specimen_id: r.prediction for r in classify.write_predictions_csv(spark, sf001).collect()} == scored
    last = {}
    for r in classify.tree_decision_paths(spark, sf001).collect():
        last[r.specimen_id] = max(last.get(r.specimen_id, (0, 0)), (r.step, r.node))
    classes = {r.node: r.prediction for r in classify.tree_node_profile(spark, sf001).select("node", "prediction").distinct().collect()}
    assert scored == {i: classes[node] for i, (_, node) in last.items()}


def test_encoded_rows_can_be_written(spark, tmp_path):
    """Columns with different numbers of codes keep their own code lists in the file."""
    rows = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "x")], "c1 string, c2 string")
    indexer = features.fit_category_indexer(features.category_index_table(rows, ["c1", "c2"]), ["c1", "c2"])
    encoded, _ = features.encode_or_reject(rows, indexer, ["c1", "c2"])
    encoded.write.parquet(f"{tmp_path}/encoded")
    found = spark.read.parquet(f"{tmp_path}/encoded")
    assert sorted(map(tuple, found.select("c1_index", "c2_index").collect())) == [(0.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
    assert [found.schema[c].metadata["ml_attr"]["vals"] for c in ("c1_index", "c2_index")] == [["b", "a"], ["x"]]
