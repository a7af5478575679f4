"""Classification of ``specimens``: category indexes, encoding, decision
trees, their tuning and explanation, and the end-to-end scoring job."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.keyed import keyed_uniform
from marquee.operators import classification, features, metrics, prepare
from marquee.plans.readings import KEYED_UNIFORM_SQL
from marquee.session import fresh_output_dir
from marquee.sources.tables import read_table
from marquee.sources.text_sinks import write_id_value_csv

KEY = "specimen_id"
CODES = [f"c{i}" for i in range(1, 23)]
INDEXED = [features.index_suffix(c) for c in CODES]
SEED = 12345
FOLD_SEED = 54321


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete labelled specimens with an integer label."""
    df = read_table(spark, tables_dir, "specimens")
    complete = prepare.drop_incomplete_rows(df, CODES + ["label"])
    return complete.select(KEY, *CODES, F.col("label").try_cast("int").alias("label")).where(
        F.col("label").isNotNull())


def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    u = keyed_uniform(KEY, SEED)
    return rows.where(u < 0.8), rows.where(u >= 0.8)


class Prepared:
    """Training and validation rows encoded with indexes fitted on training
    rows only; validation rows with codes unseen in training are set aside."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        train_raw, valid_raw = split(labelled(spark, tables_dir))
        self.index_table = features.category_index_table(train_raw, CODES)
        self.indexer = features.fit_category_indexer(self.index_table, CODES)
        self.labels = features.indexer_labels(self.indexer)
        train, _ = features.encode_or_reject(train_raw, self.indexer, CODES)
        valid, self.valid_rejected = features.encode_or_reject(valid_raw, self.indexer, CODES)
        self.train = features.assemble(train, INDEXED).select(KEY, "label", "features")
        self.valid = features.assemble(valid, INDEXED).select(KEY, "label", "features")

    def encode(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        encoded, rejected = features.encode_or_reject(df, self.indexer, CODES)
        return features.assemble(encoded, INDEXED), rejected


# -- indexes and encoding ------------------------------------------------------

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in CODES + ["label"])
INDEX_CATEGORIES_SQL = f"""
WITH t AS (SELECT * FROM specimens WHERE {_COMPLETE} AND TRY_CAST(label AS INTEGER) IS NOT NULL
             AND {KEYED_UNIFORM_SQL.format(seed=SEED, id='specimen_id')} < 0.8),
cells AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value FROM t" for c in CODES)}),
n AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY 1, 2)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS index
FROM n
"""


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code column, each training code's count and frequency rank."""
    train, _ = split(labelled(spark, tables_dir))
    return features.category_index_table(train, CODES)


ENCODE_CATEGORICAL_TABLE_SQL = (
    f"WITH idx AS ({INDEX_CATEGORIES_SQL})\nSELECT u.specimen_id, "
    + ", ".join(f"CAST(i{j}.index AS DOUBLE) AS c{j}_index" for j in range(1, 23))
    + "\nFROM specimens_unlabeled u "
    + " ".join(f"JOIN idx i{j} ON i{j}.column_name = 'c{j}' AND i{j}.value = u.c{j}" for j in range(1, 23)))


def encode_categorical_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """New specimens encoded with the training indexes; rejected rows (a
    null or unseen code) are written aside with their ids."""
    out = output_dir or fresh_output_dir(spark, "encode_specimens")
    train, _ = split(labelled(spark, tables_dir))
    indexer = features.fit_category_indexer(features.category_index_table(train, CODES), CODES)
    new = read_table(spark, tables_dir, "specimens_unlabeled")
    encoded, rejected = features.encode_or_reject(new, indexer, CODES)
    rejected.select(KEY).write.mode("errorifexists").parquet(f"{out}/rejected")
    return encoded.select(KEY, *INDEXED)


# -- trees -----------------------------------------------------------------------

def tree_classify(spark: SparkSession, tables_dir: str, max_depth: int = 5) -> DataFrame:
    """Depth-5 tree fitted on training specimens, scoring validation rows."""
    prep = Prepared(spark, tables_dir)
    model = classification.fit_tree(prep.train, max_depth, 32, SEED)
    return classification.score(model, prep.valid, [KEY, "label"])


def tree_depth_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation precision, recall and F0.2 for depths 2..10."""
    prep = Prepared(spark, tables_dir)
    train = prep.train.persist()
    valid = prep.valid.persist()
    try:
        return _materialised(classification.depth_sweep(train, valid, range(2, 11), 32, SEED, 0.2))
    finally:
        train.unpersist()
        valid.unpersist()


def _materialised(df: DataFrame) -> DataFrame:
    """A small result rebuilt from its collected rows, so it no longer
    depends on inputs that are about to be unpersisted."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def tree_classifier_cv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """27-setting, 5-fold search by AUC; the refitted best tree's depth and
    node count are written as a JSON report."""
    out = output_dir or fresh_output_dir(spark, "tree_cv")
    prep = Prepared(spark, tables_dir)
    train = prep.train.persist()
    try:
        refit, table = classification.tree_grid_search(train, KEY, fold_seed=FOLD_SEED, seed=SEED)
        report = {"depth": refit.depth, "num_nodes": refit.numNodes,
                  "max_depth": refit.getMaxDepth(), "max_bins": refit.getMaxBins()}
        spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.text(f"{out}/refit")
        return _materialised(table)
    finally:
        train.unpersist()


def tuned_tree_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the tuned tree and its counts, precision, recall and F0.2 on the validation rows."""
    prep = Prepared(spark, tables_dir)
    train = prep.train.persist()
    try:
        refit, _ = classification.tree_grid_search(train, KEY, fold_seed=FOLD_SEED, seed=SEED)
        counts = _materialised(metrics.binary_confusion(refit.transform(prep.valid)))
    finally:
        train.unpersist()
    size = [F.lit(refit.depth).alias("depth"), F.lit(refit.numNodes).alias("n_nodes")]
    return counts.crossJoin(metrics.precision_recall_fbeta(counts, 0.2)).select(*size, "*")


def tree_node_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The depth-5 tree's nodes with the class counts of training rows
    reaching each node."""
    prep = Prepared(spark, tables_dir)
    model = classification.fit_tree(prep.train, 5, 32, SEED)
    return classification.node_profile(model, prep.train, CODES, prep.labels)


def tree_decision_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root-to-leaf decisions of the depth-5 tree for every new specimen
    that can be encoded."""
    prep = Prepared(spark, tables_dir)
    model = classification.fit_tree(prep.train, 5, 32, SEED)
    new, _ = prep.encode(read_table(spark, tables_dir, "specimens_unlabeled"))
    return classification.decision_paths(model, new.select(KEY, "features"), KEY, CODES, prep.labels)


def classify_unlabeled(spark: SparkSession, tables_dir: str, max_depth: int = 5) -> DataFrame:
    """New specimens encoded with the training indexes and scored by the
    depth-5 tree; rows with a null or unseen code are left out."""
    prep = Prepared(spark, tables_dir)
    model = classification.fit_tree(prep.train, max_depth, 32, SEED)
    new, _ = prep.encode(read_table(spark, tables_dir, "specimens_unlabeled"))
    return model.transform(new).select(KEY, "prediction")


def write_predictions_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write ``id,prediction`` lines for the new specimens (no header) and
    read them back typed."""
    out = output_dir or fresh_output_dir(spark, "specimen_predictions")
    return write_id_value_csv(classify_unlabeled(spark, tables_dir), KEY, "prediction", out)


def classify_specimens_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tune, refit and score new specimens.

    Writes: the depth sweep, the grid search with the chosen tree's depth
    and node count, its confusion counts, precision, recall and F0.2 on the
    validation rows, the rejected new rows, and headerless ``id,prediction``
    CSV. Returns (specimen_id, prediction).
    """
    out = output_dir or fresh_output_dir(spark, "classify_specimens")
    prep = Prepared(spark, tables_dir)
    train = prep.train.persist()
    valid = prep.valid.persist()
    try:
        sweep = classification.depth_sweep(train, valid, range(2, 11), 32, SEED, 0.2)
        sweep.write.mode("errorifexists").parquet(f"{out}/depth_sweep")
        refit, table = classification.tree_grid_search(train, KEY, fold_seed=FOLD_SEED, seed=SEED)
        table.write.mode("errorifexists").parquet(f"{out}/grid_search")
        report = {"depth": refit.depth, "num_nodes": refit.numNodes,
                  "max_depth": refit.getMaxDepth(), "max_bins": refit.getMaxBins()}
        spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.text(f"{out}/chosen_tree")
        counts = metrics.binary_confusion(refit.transform(valid))
        counts.write.mode("errorifexists").parquet(f"{out}/validation_counts")
        quality = metrics.precision_recall_fbeta(spark.read.parquet(f"{out}/validation_counts"), 0.2)
        quality.write.mode("errorifexists").parquet(f"{out}/validation_quality")
    finally:
        train.unpersist()
        valid.unpersist()
    new, rejected = prep.encode(read_table(spark, tables_dir, "specimens_unlabeled"))
    rejected.select(KEY).write.mode("errorifexists").parquet(f"{out}/rejected")
    predictions = refit.transform(new).select(KEY, "prediction")
    return write_id_value_csv(predictions, KEY, "prediction", f"{out}/predictions")
