"""Clustering of ``measurements``: scaling, k-means fits, the k sweep and
the export job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import clustering, prepare
from marquee.operators.kmeans_many import Fit, fit_many
from marquee.session import fresh_output_dir
from marquee.sources.tables import read_table
from marquee.sources.text_sinks import write_id_value_csv

KEY = "measurement_id"
FEATURES = [f"c{i}" for i in range(1, 8)]
SCALED = [f"s{i}" for i in range(1, 8)]
SEED = 12345
RESTARTS = 10


def complete_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "measurements").select(KEY, *FEATURES)
    return prepare.drop_incomplete_rows(df, FEATURES)


SCALE_FEATURES_SQL = """
WITH m AS (SELECT * FROM measurements WHERE """ + " AND ".join(
    f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ('nan', '-nan')" for c in FEATURES) + """),
s AS (SELECT """ + ", ".join(f"stddev_samp({c}) AS sd{c}" for c in FEATURES) + """ FROM m)
SELECT measurement_id, """ + ", ".join(
    f"CASE WHEN sd{c} IS NULL OR sd{c} = 0 THEN 0.0 ELSE {c} / sd{c} END AS {c}" for c in FEATURES) + """
FROM m, s
"""


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature divided by its sample standard deviation, not centred."""
    rows = complete_measurements(spark, tables_dir)
    return clustering.scale_by_stddev(rows, FEATURES, keep=[KEY])


def _both_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with raw c1..c7 and their scaled copies s1..s7."""
    rows = complete_measurements(spark, tables_dir)
    return clustering.scale_by_stddev(rows, FEATURES, keep=[KEY, *FEATURES], rename=dict(zip(FEATURES, SCALED)))


def spread(df: DataFrame) -> DataFrame:
    """Give every core a share of a small input; larger inputs keep their
    partitioning (the fits scan the rows once per round)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def best_fit(data: DataFrame, space: str = "raw", columns: list[str] = FEATURES, k: int = 5, restarts: int = RESTARTS,
             seed: int = SEED, polish_rounds: int = 2000, id_col: str = KEY) -> dict:
    """The lowest-cost of ``restarts`` seeded k-means fits on ``columns``
    (each at most 20 rounds). If that fit stopped at the round limit before
    converging, it continues from its centres until no centre moves more
    than the tolerance, so every centre is the mean of its rows."""
    fits = [Fit(space, k, restart_seed(k, r, seed)) for r in range(restarts)]
    best = min(fit_many(data, {space: columns}, id_col, fits, silhouette=False), key=lambda r: (r["cost"], r["seed"]))
    if not best["converged"]:
        more = Fit(space, k, best["seed"], centres=best["centres"])
        best = fit_many(data, {space: columns}, id_col, [more], max_iter=polish_rounds, silhouette=False)[0]
        if not best["converged"]:
            raise RuntimeError(f"k-means has not converged after {polish_rounds} more rounds")
    return best


def restart_seed(k: int, restart: int, seed: int = SEED) -> int:
    """The seed of one restart for one k; the sweep and the single fit use
    the same seeds, so the sweep's k = 5 raw fits are the single fit's."""
    return seed + 1000 * k + restart


def cluster_fit_predict(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each complete measurement's cluster 0..k-1 and squared distance to
    its centre, from the best of ten seeded k-means fits."""
    data = spread(complete_measurements(spark, tables_dir)).persist()
    try:
        best = best_fit(data, k=k)
    finally:
        data.unpersist()
    return clustering.assign_to_centres(complete_measurements(spark, tables_dir), FEATURES,
                                        best["centres"], [KEY])


def cluster_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete measurement's k = 5 cluster named 'a'..'e'."""
    return clustering.cluster_letters(cluster_fit_predict(spark, tables_dir, 5), KEY)


def raw_scaled_agreement(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """How far k clusters of the raw features agree with k clusters of the scaled ones.

    One row for each pair of clusters: the rows in both, and their share of the raw cluster's.
    """
    data = spread(_both_spaces(spark, tables_dir)).persist()
    try:
        raw, scaled = best_fit(data, k=k), best_fit(data, "scaled", SCALED, k)
    finally:
        data.unpersist()
    # Both clusters are assigned to the row itself, as measurements may be repeated.
    rows = _both_spaces(spark, tables_dir)
    assigned = clustering.assign_to_centres(rows, FEATURES, raw["centres"], SCALED).withColumnRenamed("prediction", "raw_cluster")
    assigned = clustering.assign_to_centres(assigned, SCALED, scaled["centres"], ["raw_cluster"])
    return clustering.agreement_table(assigned, "raw_cluster", "prediction", k, k).withColumnsRenamed(
        {"cluster_a": "raw_cluster", "cluster_b": "scaled_cluster"})


def _sweep_runs(spark: SparkSession, data: DataFrame, ks=range(2, 27), restarts: int = RESTARTS) -> list[dict]:
    fits = [Fit(space, k, restart_seed(k, r)) for space in ("raw", "scaled") for k in ks for r in range(restarts)]
    return fit_many(data, {"raw": FEATURES, "scaled": SCALED}, KEY, fits)


def _sweep_table(spark: SparkSession, results: list[dict]) -> DataFrame:
    runs = spark.createDataFrame([(r["space"], r["k"], r["seed"], float(r["cost"]), r["silhouette"]) for r in results],
                                 "space string, k int, seed bigint, cost double, silhouette double")
    table = clustering.sweep_summary(runs)
    return spark.createDataFrame(table.collect(), table.schema)


def cluster_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cost and silhouette per (space, k) over ten restarts, k = 2..26."""
    data = spread(_both_spaces(spark, tables_dir)).persist()
    try:
        return _sweep_table(spark, _sweep_runs(spark, data))
    finally:
        data.unpersist()


def cluster_measurements_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the k sweep, then fit k = 5 on raw features and export each row's cluster as a letter in headerless ``id,letter``
    CSV."""
    out = output_dir or fresh_output_dir(spark, "cluster_measurements")
    data = spread(_both_spaces(spark, tables_dir)).persist()
    try:
        results = _sweep_runs(spark, data)
        _sweep_table(spark, results).write.mode("errorifexists").parquet(f"{out}/k_sweep")
        best = best_fit(data.select(KEY, *FEATURES))
    finally:
        data.unpersist()
    assigned = clustering.assign_to_centres(complete_measurements(spark, tables_dir), FEATURES,
                                            best["centres"], [KEY])
    letters = clustering.cluster_letters(assigned, KEY)
    return write_id_value_csv(letters, KEY, "letter", f"{out}/letters")
