"""Clustering with MLlib k-means, and quality measures of any assignment.

Quality measures work from per-cluster sufficient statistics (count, sum
vector, sum of squared norms): one small row per cluster, collected or
broadcast, so the silhouette under squared Euclidean distance is exact in
one linear pass instead of an all-pairs join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.vectors import nearest_centre


def _xx(cols: Sequence[str]) -> Column:
    total = F.lit(0.0)
    for c in cols:
        total = total + F.col(c) * F.col(c)
    return total


def cluster_sums(assigned: DataFrame, features: Sequence[str], cluster: str = "cluster") -> list:
    """Per-cluster (cluster, n, sums[d], sum of squared norms): k small rows."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(_xx(features)).alias("q")]
    aggs += [F.sum(c).alias(f"s__{c}") for c in features]
    return assigned.groupBy(F.col(cluster).alias("cluster")).agg(*aggs).collect()


def scale_by_stddev(df: DataFrame, features: Sequence[str], keep: Sequence[str] = (),
                    stats_from: DataFrame | None = None, rename: dict[str, str] | None = None) -> DataFrame:
    """Divide each feature by its sample standard deviation without centring.

    The deviations come from ``stats_from`` (default: ``df`` itself) in one
    aggregate; a zero or undefined deviation gives 0.0 for every row.
    """
    src = stats_from if stats_from is not None else df
    sds = src.agg(*[F.stddev_samp(c).alias(c) for c in features]).first()
    out = []
    names = rename or {}
    for c in features:
        sd = sds[c]
        name = names.get(c, c)
        if sd is None or sd != sd or sd == 0.0:
            out.append(F.lit(0.0).alias(name))
        else:
            out.append((F.col(c) / F.lit(float(sd))).alias(name))
    return df.select(*keep, *out)


def cluster_cost(assigned: DataFrame, features: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """(n, k, cost): rows, non-empty clusters and the within-cluster sum of
    squared distances to each cluster's mean, via per-dimension population
    variances (numerically stable)."""
    per = assigned.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.var_pop(c).alias(f"v__{c}") for c in features])
    within = F.lit(0.0)
    for c in features:
        within = within + F.col(f"v__{c}")
    return per.agg(F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).cast("int").alias("k"),
                   F.sum(within * F.col("n")).alias("cost")).select(
        F.coalesce("n", F.lit(0)).alias("n"), "k", F.coalesce("cost", F.lit(0.0)).alias("cost"))


def silhouette_expr(features: Sequence[str], stats: list, cluster: str = "cluster") -> Column:
    """Per-row silhouette under squared Euclidean distance from cluster sums.

    Mean distance from x to cluster C is (n_C |x|^2 - 2 x.S_C + Q_C) / n_C;
    for x's own cluster the sum is divided by n_C - 1 (x itself is at 0).
    """
    xx = _xx(features)
    total_to, own_n = {}, {}
    for r in stats:
        dot = F.lit(0.0)
        for c in features:
            dot = dot + F.col(c) * F.lit(float(r[f"s__{c}"]))
        total_to[r["cluster"]] = F.lit(float(r["n"])) * xx - F.lit(2.0) * dot + F.lit(float(r["q"]))
        own_n[r["cluster"]] = r["n"]
    own_cluster = F.col(cluster)
    a = F.coalesce(*[F.when(own_cluster == F.lit(cid), total_to[cid] / F.lit(float(max(n - 1, 1))))
                     for cid, n in own_n.items()])
    n_own = F.coalesce(*[F.when(own_cluster == F.lit(cid), F.lit(n)) for cid, n in own_n.items()])
    others = [F.when(own_cluster != F.lit(cid), total_to[cid] / F.lit(float(own_n[cid])))
              for cid in own_n]
    b = F.least(*others) if len(others) > 1 else others[0]
    a = F.greatest(a, F.lit(0.0))
    b = F.greatest(b, F.lit(0.0))
    s = F.when(n_own <= 1, F.lit(0.0)).when((a == 0) & (b == 0), F.lit(0.0)).otherwise(
        (b - a) / F.greatest(a, b))
    return s


def mean_silhouette(assigned: DataFrame, features: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """One row: the mean silhouette, null with fewer than two clusters."""
    spark = assigned.sparkSession
    means = assigned.agg(*[F.avg(c).alias(c) for c in features]).first()
    # Distances from sums of squares lose digits far from the origin.
    assigned = assigned.withColumns({c: F.col(c) - F.lit(means[c] or 0.0) for c in features})
    stats = cluster_sums(assigned, features, cluster)
    if len(stats) < 2:
        return spark.createDataFrame([(None,)], "silhouette double")
    return assigned.agg(F.avg(silhouette_expr(features, stats, cluster)).alias("silhouette"))


def agreement_table(assigned: DataFrame, col_a: str, col_b: str, k_a: int, k_b: int) -> DataFrame:
    """All k_a x k_b cells (cluster_a, cluster_b, n, share): counts of rows
    with both values and n divided by the row total of cluster_a (0 when
    cluster_a is empty). Both assignments are columns of the same rows, so
    repeated rows are never multiplied by a join."""
    counts = assigned.groupBy(F.col(col_a).alias("cluster_a"), F.col(col_b).alias("cluster_b")).agg(
        F.count(F.lit(1)).alias("n"))
    spark = assigned.sparkSession
    cells = [(i, j) for i in range(k_a) for j in range(k_b)]
    grid = spark.createDataFrame(cells, "cluster_a int, cluster_b int")
    full = grid.join(F.broadcast(counts.where(
        F.col("cluster_a").between(0, k_a - 1) & F.col("cluster_b").between(0, k_b - 1))),
        ["cluster_a", "cluster_b"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    row_total = F.sum(n).over(Window.partitionBy("cluster_a"))
    return full.select("cluster_a", "cluster_b", n.alias("n"),
                       F.when(row_total > 0, n / row_total).otherwise(F.lit(0.0)).alias("share"))


# -- MLlib k-means -------------------------------------------------------------

def _assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int,
               max_iter: int = 20, tol: float = 1e-4):
    """Fit MLlib k-means (k-means|| start) and return the model."""
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                predictionCol="prediction", initMode="k-means||")
    return km.fit(_assemble(df, features))


def assign_to_centres(df: DataFrame, features: Sequence[str], centres, keep: Sequence[str]) -> DataFrame:
    """Nearest centre per row (lowest index on ties) and its squared distance."""
    near = nearest_centre(list(features), [list(map(float, c)) for c in centres])
    return df.select(*keep, near.alias("_nc")).select(
        *keep, F.col("_nc.cluster").cast("int").alias("prediction"), F.col("_nc.dist2").alias("dist2"))


def sweep_summary(runs: DataFrame) -> DataFrame:
    """Per (space, k): mean cost and mean silhouette over the runs, and
    ``is_best`` on the k with the largest mean silhouette (ties to the
    smaller k) in each space."""
    per = runs.groupBy("space", "k").agg(F.avg("cost").alias("mean_cost"),
                                         F.avg("silhouette").alias("mean_silhouette"))
    w = Window.partitionBy("space").orderBy(F.col("mean_silhouette").desc_nulls_last(), F.col("k").asc())
    return per.withColumn("is_best", F.row_number().over(w) == 1).select(
        "space", "k", "mean_cost", "mean_silhouette", "is_best")


def cluster_letters(assigned: DataFrame, id_col: str, prediction: str = "prediction") -> DataFrame:
    """Name clusters 'a', 'b', ... for export; more than 26 clusters is an error."""
    p = F.col(prediction)
    letter = F.when((p >= 0) & (p < 26), F.chr(F.lit(97) + p)).otherwise(
        F.raise_error(F.lit("cluster number outside 0..25 cannot be named by a letter")))
    return assigned.select(id_col, letter.alias("letter"))
