"""Decision-tree classification: fit, score, depth sweep, grid search and
the fitted tree as tables (nodes, and each row's root-to-leaf path).

Trees are MLlib's, trained level by level with distributed histogram
aggregation. The tree structure is read from the model's own saved node
data (a table with one row per node, a size set by the model, not the
data), and rows are tied to it through MLlib's leaf index; a leaf's index is
its position among the leaves in node-id (pre-order) order.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import metrics, tuning
from marquee.session import fresh_output_dir


def tree_classifier(max_depth: int = 5, max_bins: int = 32, seed: int = 12345,
                    impurity: str = "gini") -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                  maxBins=max_bins, impurity=impurity, seed=seed)


def fit_tree(train: DataFrame, max_depth: int = 5, max_bins: int = 32, seed: int = 12345,
             impurity: str = "gini") -> DecisionTreeClassificationModel:
    return tree_classifier(max_depth, max_bins, seed, impurity).fit(train)


def score(model, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """(keep..., prediction, probability of class 1)."""
    return model.transform(rows).select(
        *keep, "prediction", vector_to_array("probability")[1].alias("probability"))


def auc(scored: DataFrame, score_col: str = "probability", label: str = "label") -> float:
    """Exact area under the ROC curve (tied scores diagonal) from MLlib's
    evaluator with binning switched off. ``score_col`` may be a probability
    vector (class 1 is used) or a numeric column."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored))


def depth_sweep(train: DataFrame, valid: DataFrame, depths: Sequence[int] = range(2, 11),
                max_bins: int = 32, seed: int = 12345, beta: float = 0.2,
                parallelism: int = 4) -> DataFrame:
    """Validation precision, recall and F-beta per depth; ``is_best`` marks
    the smallest depth with the largest F-beta. Fits run concurrently."""
    spark = train.sparkSession

    def one(depth):
        model = fit_tree(train, depth, max_bins, seed)
        scored = model.transform(valid)
        row = metrics.precision_recall_fbeta(metrics.binary_confusion(scored, "label", "prediction"), beta).first()
        return depth, row["precision"], row["recall"], row["fbeta"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(one, depths))
    best = min(rows, key=lambda r: (-(r[3] if r[3] is not None else -1.0), r[0]))[0]
    return spark.createDataFrame([(d, p, r, f, d == best) for d, p, r, f in rows],
                                 "depth int, precision double, recall double, fbeta double, is_best boolean")


def tree_grid_search(train: DataFrame, id_col: str, bins: Sequence[int] = (12, 13, 14),
                     depths: Sequence[int] = range(2, 11), folds: int = 5, fold_seed: int = 54321,
                     seed: int = 12345, parallelism: int = 4):
    """Five-fold search over maxBins x maxDepth by exact area under the ROC
    curve of the class-1 probability. Returns (refitted best model, table
    max_bins, max_depth, metric, is_best); ties go to the smaller depth,
    then fewer bins."""
    est = tree_classifier(seed=seed)
    maps = tuning.grid(est, [("maxBins", bins), ("maxDepth", depths)])
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    avg = tuning.cross_validate(est, maps, lambda m, held: evaluator.evaluate(m.transform(held)),
                                train, id_col, folds, fold_seed, parallelism)
    table = tuning.search_table(train.sparkSession, maps, avg,
                                [("max_bins", "maxBins", "int"), ("max_depth", "maxDepth", "int")])
    rows = table.collect()
    best = min(rows, key=lambda r: (-r["metric"], r["max_depth"], r["max_bins"]))
    table = table.withColumn("is_best", (F.col("max_bins") == best["max_bins"]) &
                             (F.col("max_depth") == best["max_depth"]))
    refit = fit_tree(train, best["max_depth"], best["max_bins"], seed)
    return refit, table


# -- the tree as tables --------------------------------------------------------

def node_rows(model, spark: SparkSession) -> list[dict]:
    """The model's nodes (id, prediction, counts, children, split) as dicts,
    read from the model's saved node data. One entry per node."""
    path = fresh_output_dir(spark, "tree_model")
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    out = []
    for r in data.collect():
        split = r["split"]
        out.append({
            "id": r["id"], "prediction": r["prediction"], "stats": list(r["impurityStats"]),
            "left": r["leftChild"], "right": r["rightChild"],
            "feature": split["featureIndex"] if r["leftChild"] >= 0 else None,
            "categories": list(split["leftCategoriesOrThreshold"]) if r["leftChild"] >= 0 else None,
            "num_categories": split["numCategories"] if r["leftChild"] >= 0 else None,
        })
    return sorted(out, key=lambda n: n["id"])


def _describe(node: dict, feature_names: Sequence[str], labels: Sequence[Sequence[str]] | None,
              left: bool) -> str:
    name = feature_names[node["feature"]]
    if node["num_categories"] is not None and node["num_categories"] >= 0:
        cats = [int(c) for c in node["categories"]]
        if labels is not None:
            codes = [labels[node["feature"]][c] for c in cats if c < len(labels[node["feature"]])]
        else:
            codes = [str(c) for c in cats]
        op = "in" if left else "not in"
        return f"{name} {op} {{{', '.join(sorted(codes))}}}"
    threshold = node["categories"][0]
    return f"{name} <= {threshold!r}" if left else f"{name} > {threshold!r}"


def tree_tables(model, spark: SparkSession, feature_names: Sequence[str],
                labels: Sequence[Sequence[str]] | None = None):
    """(nodes, paths) as small DataFrames.

    nodes: node, parent, depth, split_feature and split_rule (the node's own
    test, stated for the left branch; null at leaves), entry_rule (the test
    result leading into the node from its parent), prediction, is_leaf.
    paths: leaf (MLlib leaf index), step, node, feature, rule (the decision
    taken at that node; 'leaf' at the end).
    """
    nodes = node_rows(model, spark)
    by_id = {n["id"]: n for n in nodes}
    parent, depth, entry_rule = {nodes[0]["id"]: None}, {nodes[0]["id"]: 0}, {nodes[0]["id"]: None}
    order = [nodes[0]["id"]]
    for nid in order:
        n = by_id[nid]
        if n["left"] >= 0:
            for child, is_left in ((n["left"], True), (n["right"], False)):
                parent[child], depth[child] = nid, depth[nid] + 1
                entry_rule[child] = _describe(n, feature_names, labels, is_left)
                order.append(child)
    leaves = sorted(nid for nid in by_id if by_id[nid]["left"] < 0)
    node_table = []
    for nid in sorted(by_id):
        n = by_id[nid]
        inner = n["left"] >= 0
        node_table.append((nid, parent[nid], depth[nid],
                           feature_names[n["feature"]] if inner else None,
                           _describe(n, feature_names, labels, True) if inner else None,
                           entry_rule[nid], float(n["prediction"]), not inner))
    path_rows = []
    for leaf_index, leaf in enumerate(leaves):
        chain = [leaf]
        while parent[chain[-1]] is not None:
            chain.append(parent[chain[-1]])
        chain.reverse()
        for step, nid in enumerate(chain):
            n = by_id[nid]
            if step + 1 < len(chain):
                went_left = chain[step + 1] == n["left"]
                path_rows.append((float(leaf_index), step, nid, feature_names[n["feature"]],
                                  _describe(n, feature_names, labels, went_left)))
            else:
                path_rows.append((float(leaf_index), step, nid, None, f"predict {n['prediction']!r}"))
    nodes_df = spark.createDataFrame(
        node_table, "node int, parent int, depth int, split_feature string, split_rule string, "
                    "entry_rule string, prediction double, is_leaf boolean")
    paths_df = spark.createDataFrame(path_rows, "leaf double, step int, node int, feature string, rule string")
    return nodes_df, paths_df


def node_profile(model, rows: DataFrame, feature_names: Sequence[str],
                 labels: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """Every node with its parent, depth, entering rule, predicted class and
    the class counts of ``rows`` reaching it.

    Rows are counted per (leaf, label) with a partial aggregate, then spread
    to every ancestor through the broadcast path table (one row per leaf and
    step: a model-sized table).
    """
    spark = rows.sparkSession
    nodes, paths = tree_tables(model, spark, feature_names, labels)
    leafed = model.copy().setLeafCol("leaf").transform(rows)
    per_leaf = leafed.groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 0).alias("n_0"),
        F.count_if(F.col("label") == 1).alias("n_1"))
    per_node = (per_leaf.join(F.broadcast(paths.select("leaf", "node")), "leaf")
                .groupBy("node").agg(F.sum("n").alias("n"), F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1")))
    return (nodes.join(per_node, "node", "left")
            .select("node", "parent", "depth", "split_feature", "split_rule", "entry_rule", "prediction", "is_leaf",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n", "n_0", "n_1")]))


def decision_paths(model, rows: DataFrame, id_col: str, feature_names: Sequence[str],
                   labels: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """(id, step, node, feature, rule) for every row: the root-to-leaf
    decisions the tree takes, joined from the broadcast path table by the
    row's leaf index (no per-row tree walk in Python)."""
    spark = rows.sparkSession
    _, paths = tree_tables(model, spark, feature_names, labels)
    leafed = model.copy().setLeafCol("leaf").transform(rows).select(id_col, "leaf")
    return (leafed.join(F.broadcast(paths), "leaf")
            .select(id_col, "step", "node", "feature", "rule"))
