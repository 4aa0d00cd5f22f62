"""Exact ROC and precision-recall areas, threshold tables and classification rates.

Input: key columns, a ``score`` and a ``label`` of 0.0 or 1.0. Rows are first
counted per distinct score, so a curve has one point per distinct score and
ties form one point.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.operators.grouped import per_series
from pricelab.settings import ROC_MAX_POINTS


def score_counts(scored: DataFrame, keys: Sequence[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return (scored.groupBy(*keys, F.col(score).alias("threshold"))
            .agg(F.count_if(F.col(label) == 1.0).alias("_pos"),
                 F.count_if(F.col(label) == 0.0).alias("_neg")))


def curve_points(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Running true and false positives at each threshold, highest first, with class totals."""
    run = Window.partitionBy(*keys).orderBy(F.col("threshold").desc()) \
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    return counts.withColumns({
        "tp": F.sum("_pos").over(run), "fp": F.sum("_neg").over(run),
        "P": F.sum("_pos").over(whole), "N": F.sum("_neg").over(whole)})


def _areas(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    o = Window.partitionBy(*keys).orderBy(F.col("threshold").desc())
    tpr = F.try_divide(F.col("tp"), F.col("P"))
    fpr = F.try_divide(F.col("fp"), F.col("N"))
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    p = points.withColumns({"_tpr": tpr, "_fpr": fpr, "_prec": prec})
    p = p.withColumns({
        "_tpr0": F.coalesce(F.lag("_tpr").over(o), F.lit(0.0)),
        "_fpr0": F.coalesce(F.lag("_fpr").over(o), F.lit(0.0)),
        "_prec0": F.coalesce(F.lag("_prec").over(o), F.col("_prec"))})
    roc = (F.col("_fpr") - F.col("_fpr0")) * (F.col("_tpr") + F.col("_tpr0")) / 2
    pr = (F.col("_tpr") - F.col("_tpr0")) * (F.col("_prec") + F.col("_prec0")) / 2
    return p.groupBy(*keys).agg(
        F.sum(roc).alias("_roc"), F.sum(pr).alias("_pr"),
        F.first("P").alias("P"), F.first("N").alias("N"))


def curve_areas(scored: DataFrame, keys: Sequence[str], score: str = "score",
                label: str = "label") -> DataFrame:
    """Per group: ``roc_auc`` (null without both classes), ``pr_auc`` (null without positives),
    and the class totals ``P`` and ``N``.

    The ROC curve runs from (0, 0) through one point per distinct score to
    (1, 1); the PR curve starts at recall 0 with the first threshold's precision.
    Both areas are trapezoid sums.
    """
    a = _areas(curve_points(score_counts(scored, keys, score, label), keys), keys)
    return a.select(*keys,
                    F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_roc")).alias("roc_auc"),
                    F.when(F.col("P") > 0, F.col("_pr")).alias("pr_auc"),
                    "P", "N")


def roc_areas(scored: DataFrame, keys: Sequence[str], score: str = "score",
              label: str = "label") -> DataFrame:
    """Per group: exact ``roc_auc`` (null without both classes) with the class totals ``P`` and ``N``.

    The trapezoid area with ties as one point equals the rank form
    ``1 - (sum(pos_t * fp_t) - sum(pos_t * neg_t) / 2) / (P * N)``, where ``fp_t``
    counts negatives scoring at least ``t``. That needs one ordered running
    sum per group instead of a curve with lagged points.
    """
    counts = score_counts(scored, keys, score, label)
    run = Window.partitionBy(*keys).orderBy(F.col("threshold").desc()) \
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = counts.withColumn("fp", F.sum("_neg").over(run))
    a = c.groupBy(*keys).agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"),
                             F.sum(F.col("_pos") * F.col("fp")).alias("_a"),
                             F.sum(F.col("_pos") * F.col("_neg")).alias("_t"))
    pn = F.col("P").cast("double") * F.col("N").cast("double")
    auc = 1.0 - (F.col("_a") - F.col("_t") / 2.0) / pn
    return a.select(*keys, F.when((F.col("P") > 0) & (F.col("N") > 0), auc).alias("roc_auc"), "P", "N")


ROC_COLUMNS = "roc_auc double, P long, N long"


def series_roc_areas(label: np.ndarray, values: np.ndarray) -> dict:
    """:func:`roc_areas` of one series for each line of scores in ``values``, as arrays of :data:`ROC_COLUMNS`."""
    up, down = label == 1.0, label == 0.0
    p, n, areas = int(up.sum()), int(down.sum()), []
    for scores in values:
        at = np.unique(scores, return_inverse=True)[1]
        pos, neg = (np.bincount(at[rows], minlength=at.max() + 1) for rows in (up, down))
        fp = neg[::-1].cumsum()[::-1]
        areas.append(1.0 - (int(pos @ fp) - int(pos @ neg) / 2.0) / (float(p) * float(n)) if p and n else None)
    return {"roc_auc": pa.array(areas, pa.float64()), "P": np.full(len(values), p), "N": np.full(len(values), n)}


def feature_roc_areas(rows: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """:func:`roc_areas` of every feature of each series as a score, from rows with a column per feature.

    Gives (keys, feature, roc_auc, P, N). The features hold no nulls.
    """
    def run(series: pa.Table, values: np.ndarray) -> dict:
        return series_roc_areas(series["label"].to_numpy(), values)

    return per_series(rows, keys, features, run, ROC_COLUMNS, ("label",))


def thinned_roc_auc(scored: DataFrame, keys: Sequence[str], max_points: int = ROC_MAX_POINTS,
                    score: str = "score", label: str = "label") -> DataFrame:
    """ROC area from a curve of at most ``max_points`` thresholds.

    Adjacent scores are merged into runs that hold at most ``2 / max_points`` of
    the positives and of the negatives beside their last score, so the area is off by no more
    than that however the rows are tied; a quick summary for large populations.
    """
    counts = score_counts(scored, keys, score, label)
    whole = Window.partitionBy(*keys)
    before = whole.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, -1)
    share = lambda c: F.coalesce(F.try_divide(F.sum(c).over(before), F.sum(c).over(whole)), F.lit(0.0))
    runs = counts.withColumn("_run", F.floor((share("_pos") + share("_neg")) / 2 * F.lit(max_points)))
    merged = (runs.groupBy(*keys, "_run")
              .agg(F.min("threshold").alias("threshold"), F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg")))
    a = _areas(curve_points(merged.drop("_run"), keys), keys)
    return a.select(*keys, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_roc")).alias("roc_auc"))


def threshold_table(scored: DataFrame, keys: Sequence[str], score: str = "score",
                    label: str = "label") -> DataFrame:
    """Precision, recall and F1 of predicting 1 when ``score >= threshold``, per distinct score."""
    pts = curve_points(score_counts(scored, keys, score, label), keys)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.when(F.col("P") > 0, F.col("tp") / F.col("P"))
    out = pts.withColumns({"precision": precision, "recall": recall})
    f1 = F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0)) \
          .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1).select(*keys, "threshold", "precision", "recall", "f1")


def classification_rates(scored: DataFrame, keys: Sequence[str], prediction: str = "prediction",
                         label: str = "label") -> DataFrame:
    """Accuracy and class-weighted true and false positive rates, with label and prediction counts.

    For class c with share w_c, TPR_c is the share of class-c rows predicted c
    and FPR_c the share of other-class rows predicted c (0 when there are none).
    """
    pr, lb = F.col(prediction), F.col(label)
    c = scored.groupBy(*keys).agg(
        F.count_if((pr == 1.0) & (lb == 1.0)).alias("_tp"), F.count_if((pr == 1.0) & (lb == 0.0)).alias("_fp"),
        F.count_if((pr == 0.0) & (lb == 0.0)).alias("_tn"), F.count_if((pr == 0.0) & (lb == 1.0)).alias("_fn"),
        F.count(F.lit(1)).alias("_t"))
    tp, fp, tn, fn, t = (F.col(x) for x in ("_tp", "_fp", "_tn", "_fn", "_t"))
    P, N = tp + fn, tn + fp

    def share(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    return c.select(
        *keys,
        F.try_divide(tp + tn, t).alias("accuracy"),
        F.try_divide(P * share(tp, P) + N * share(tn, N), t).alias("weighted_tpr"),
        F.try_divide(P * share(fp, N) + N * share(fn, P), t).alias("weighted_fpr"),
        N.alias("label_0"), P.alias("label_1"), (tn + fn).alias("pred_0"), (tp + fp).alias("pred_1"))


EVALUATION_METRICS = ["roc_auc", "pr_auc", "accuracy", "weighted_tpr", "weighted_fpr",
                      "label_0", "label_1", "pred_0", "pred_1"]


def evaluation_metrics(scored: DataFrame, keys: Sequence[str], score: str = "score",
                       prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Both areas, the classification rates and the counts, one row per group and metric."""
    areas = curve_areas(scored, keys, score, label).select(*keys, "roc_auc", "pr_auc")
    rates = classification_rates(scored, keys, prediction, label)
    wide = areas.join(rates, list(keys))
    wide = wide.select(*keys, *[F.col(m).cast("double").alias(m) for m in EVALUATION_METRICS])
    return wide.unpivot(list(keys), EVALUATION_METRICS, "metric", "value")
