"""Evaluation of scored rows: confusion counts, precision/recall/F-beta,
ROC curves and areas, regression errors, model comparison and blending.

Every metric is one aggregate over the scored rows (partial aggregation, no
driver-side loop). ROC curves need running sums over the distinct scores;
those use range-partitioned running totals instead of a single-partition
window, so many distinct scores do not funnel into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordered import running_totals


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


# -- classification ----------------------------------------------------------

def binary_confusion(scored: DataFrame, label: str | Column = "label",
                     prediction: str | Column = "prediction") -> DataFrame:
    """One row (tp, fp, tn, fn) with class 1 positive, in one aggregate."""
    y, p = _c(label), _c(prediction)
    return scored.agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    )


def precision_recall_fbeta(confusion: DataFrame, beta: float = 0.2) -> DataFrame:
    """Precision, recall and F-beta from confusion counts; each is null when
    its denominator is zero or an input is null."""
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    b2 = F.lit(beta * beta)
    fbeta = F.try_divide((F.lit(1.0) + b2) * F.col("precision") * F.col("recall"),
                         b2 * F.col("precision") + F.col("recall"))
    return (confusion.select(precision.alias("precision"), recall.alias("recall"))
            .select("precision", "recall", fbeta.alias("fbeta")))


def score_groups(scored: DataFrame, score: str | Column = "score",
                 label: str | Column = "label", buckets: int | None = None) -> DataFrame:
    """Distinct scores in descending order with positives, negatives and
    their running totals: (score, p, n, position, cum_p, cum_n)."""
    y = _c(label)
    groups = scored.groupBy(_c(score).alias("score")).agg(
        F.count_if(y == 1).alias("p"), F.count_if(y == 0).alias("n"))
    return running_totals(groups, "score", ["p", "n"], descending=True, buckets=buckets)


def roc_curve(scored: DataFrame, score: str | Column = "score", label: str | Column = "label",
              buckets: int | None = None) -> DataFrame:
    """ROC points (mode, seq, fpr, tpr) under three tie treatments.

    Mode 0 (pessimistic) steps right then up within a tie group, mode 1
    (diagonal) goes straight to the group's end point, mode 2 (optimistic)
    steps up then right. Every mode starts at (0, 0) with seq 0. No rows
    when either class is absent.
    """
    g = (score_groups(scored, score, label, buckets)
         .where((F.col("total_p") > 0) & (F.col("total_n") > 0)))
    P, N = F.col("total_p").cast("double"), F.col("total_n").cast("double")
    i = F.col("position")
    tp, fp = F.col("cum_p"), F.col("cum_n")
    tp0, fp0 = tp - F.col("p"), fp - F.col("n")
    pts = F.array(
        F.struct(F.lit(1).alias("mode"), i.alias("seq"), (fp / N).alias("fpr"), (tp / P).alias("tpr")),
        F.struct(F.lit(0).alias("mode"), (2 * i - 1).alias("seq"), (fp / N).alias("fpr"), (tp0 / P).alias("tpr")),
        F.struct(F.lit(0).alias("mode"), (2 * i).alias("seq"), (fp / N).alias("fpr"), (tp / P).alias("tpr")),
        F.struct(F.lit(2).alias("mode"), (2 * i - 1).alias("seq"), (fp0 / N).alias("fpr"), (tp / P).alias("tpr")),
        F.struct(F.lit(2).alias("mode"), (2 * i).alias("seq"), (fp / N).alias("fpr"), (tp / P).alias("tpr")),
    )
    body = g.select(F.explode(pts).alias("r")).select("r.*")
    origin = g.where(F.col("position") == 1).select(
        F.explode(F.array([F.lit(m) for m in (0, 1, 2)])).alias("mode")).select(
        "mode", F.lit(0).cast("long").alias("seq"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return (origin.unionByName(body.select("mode", F.col("seq").cast("long"), "fpr", "tpr"))
            .select(F.col("mode").cast("int"), F.col("seq").cast("int"), "fpr", "tpr"))


def roc_area(scored: DataFrame, score: str | Column = "score", label: str | Column = "label",
             buckets: int | None = None) -> DataFrame:
    """Exact trapezoid area for modes 0, 1 and 2:
    sum over score groups of n_i * (TP_{i-1} + w * p_i) / (P * N), w = 0, 1/2, 1."""
    g = score_groups(scored, score, label, buckets)
    before = F.col("cum_p") - F.col("p")
    sums = g.agg(
        # About positives times negatives, which 64-bit integers don't hold at scale.
        F.sum(F.col("n").cast("double") * before).alias("s0"),
        F.sum(F.col("n").cast("double") * F.col("p")).alias("np"),
        F.sum("p").alias("pos"), F.sum("n").alias("neg"))
    pn = F.col("pos").cast("double") * F.col("neg").cast("double")
    rows = F.array(*[
        F.struct(F.lit(m).alias("mode"),
                 ((F.col("s0") + F.lit(w) * F.col("np")) / pn).alias("auc"))
        for m, w in ((0, 0.0), (1, 0.5), (2, 1.0))])
    return (sums.where((F.col("pos") > 0) & (F.col("neg") > 0))
            .select(F.explode(rows).alias("r")).select(F.col("r.mode").cast("int").alias("mode"), "r.auc"))


def roc_area_binned(scored: DataFrame, score: str | Column = "score", label: str | Column = "label",
                    max_thresholds: int = 1000) -> DataFrame:
    """Approximate diagonal-mode AUC from at most ``max_thresholds`` score
    thresholds: scores are cut at approximate quantiles, each bin is treated
    as one tie group, and the exact tied-group formula runs on the bins.
    With equal-count bins the error is at most about 1 / (2 * bins).
    Returns (n, thresholds, auc)."""
    src = scored.select(_c(score).cast("double").alias("score"), _c(label).alias("label"))
    probs = [i / max_thresholds for i in range(1, max_thresholds)]
    cuts = sorted(set(src.approxQuantile("score", probs, 1.0 / (4 * max_thresholds))))
    from pyspark.ml.feature import Bucketizer
    cuts = [c for c in cuts if c not in (float("-inf"), float("inf"))]
    splits = [float("-inf"), *cuts, float("inf")]
    binned = (Bucketizer(splits=splits, inputCol="score", outputCol="bin", handleInvalid="keep").transform(src)
              if cuts else src.withColumn("bin", F.lit(0.0)))
    bins = binned.groupBy("bin").agg(F.count_if(F.col("label") == 1).alias("p"),
                                     F.count_if(F.col("label") == 0).alias("n"),
                                     F.count(F.lit(1)).alias("rows"))
    # At most max_thresholds rows: an ordered window over them is tiny.
    w = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    acc = bins.withColumn("above", F.coalesce(F.sum("p").over(w), F.lit(0)))
    sums = acc.agg(F.sum(F.col("n").cast("double") * (F.col("above") + F.lit(0.5) * F.col("p"))).alias("s"),
                   F.sum("p").alias("pos"), F.sum("n").alias("neg"), F.count(F.lit(1)).alias("bins"),
                   F.sum("rows").alias("rows"))
    auc = F.try_divide(F.col("s"), F.col("pos").cast("double") * F.col("neg").cast("double"))
    return sums.select(F.coalesce(F.col("rows"), F.lit(0)).alias("n"),
                       F.col("bins").cast("int").alias("thresholds"), auc.alias("auc"))


# -- regression --------------------------------------------------------------

def regression_metrics(scored: DataFrame, label: str | Column = "label",
                       prediction: str | Column = "prediction") -> DataFrame:
    """(n, rmse, r2) in one aggregate; r2 = 1 - SSE / SST with SST from the
    numerically stable population variance. r2 is null when SST is 0."""
    y, p = _c(label), _c(prediction)
    err = (y - p) * (y - p)
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(err).alias("sse"),
                     F.var_pop(y).alias("vp"))
    sst = F.col("vp") * F.col("n")
    rmse = F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n")))
    r2 = F.when((F.col("n") > 0) & (sst != 0), F.lit(1.0) - F.col("sse") / sst)
    return agg.select("n", rmse.alias("rmse"), r2.alias("r2"))


def compare_regressors(scored: DataFrame, predictions: Mapping[str, str | Column],
                       label: str | Column = "label") -> DataFrame:
    """RMSE of several prediction columns over the same rows, ranked best
    first (ties to the smaller model name). One aggregate for all models."""
    y = _c(label)
    aggs = [F.sqrt(F.avg((y - _c(p)) * (y - _c(p)))).alias(f"m__{name}") for name, p in predictions.items()]
    wide = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("model"), F.col(f"m__{name}").alias("rmse"))
                     for name in predictions])
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("model").asc())
    return long.select("model", "rmse", F.row_number().over(w).cast("int").alias("rank"))


def blend_weight_sweep(scored: DataFrame, first: str | Column, second: str | Column,
                       label: str | Column = "label", weights: Sequence[int] = range(15)) -> DataFrame:
    """RMSE of (first + w * second) / (1 + w) for each weight, all weights in
    one aggregate pass (no row explosion)."""
    y, a, b = _c(label), _c(first), _c(second)
    aggs = []
    for w in weights:
        blend = (a + F.lit(float(w)) * b) / F.lit(1.0 + w)
        aggs.append(F.sqrt(F.avg((y - blend) * (y - blend))).alias(f"w__{w}"))
    wide = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(int(w)).alias("weight"), F.col(f"w__{w}").alias("rmse")) for w in weights])
    return wide.select(F.explode(rows).alias("r")).select(F.col("r.weight").cast("int").alias("weight"), "r.rmse")


def align_predictions(a: DataFrame, b: DataFrame, id_col: str, label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """(id, pred_a, pred_b, label): two models' predictions of the same rows
    side by side, joined on the row id (never matched by position)."""
    left = a.select(id_col, F.col(prediction).alias("pred_a"), F.col(label).alias("label"))
    right = b.select(id_col, F.col(prediction).alias("pred_b"))
    return left.join(right, id_col, "inner").select(id_col, "pred_a", "pred_b", "label")


def prediction_profile(scored: DataFrame, id_col: str, features: Sequence[str],
                       prediction: str = "prediction", label: str = "label",
                       partitions: int | None = None) -> DataFrame:
    """Long table (id, feature, position, value, prediction, label): each
    feature beside the prediction and target, rows numbered by target
    ascending then id. Numbering uses a range-partitioned row number, not a
    single-partition window."""
    from marquee.operators.ordered import global_row_number
    base = scored.select(id_col, *features, F.col(prediction).alias("prediction"), F.col(label).alias("label"))
    numbered = global_row_number(base, ["label", id_col], partitions)
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return (numbered.select(id_col, "position", "prediction", "label", F.explode(cells).alias("c"))
            .select(id_col, "c.feature", "position", "c.value", "prediction", "label"))
