"""Direction forecasts over all targets: yearly retraining and one pooled, stored model."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.functions.guarded import all_numbers
from pricelab.operators.fitting import logistic_newton, pooled_newton
from pricelab.operators.series import attach_security_price, label_columns, security_features, series_window
from pricelab.session import ship_package, stored_rows
from pricelab.settings import HORIZON, SECURITY, WINDOWS, feature_names

BACKTEST_SCHEMA = ("symbol string, year int, train_rows long, test_rows long, test_ups long, "
                   "train_loss double, roc_auc double, accuracy double")
POOLED_MODEL_SCHEMA = "terms array<string>, coefficients array<double>, intercept double"


def _label():
    """1.0 for a strictly higher price ahead, else 0.0; null where no such row exists."""
    return F.when(F.col("_has_ahead"), F.when(F.col("_ahead") > F.col("open"), 1.0).otherwise(0.0))


def _featured(rows: DataFrame, security: str, windows: list[int], horizon: int, keys, label: str, vector: str) -> DataFrame:
    """Add the label and, where no feature is null or NaN, the feature array, both from rows of the same ``keys``."""
    names = feature_names(security, windows)
    out = security_features(rows.withColumns(label_columns("open", horizon, keys)), names[0], windows, keys)
    return (out.withColumn(label, _label()).withColumn(vector, F.when(all_numbers(names), F.array(*names)))
            .drop("_ahead", "_has_ahead", *names[1:]))


def _roc_area(score: np.ndarray, up: np.ndarray) -> float | None:
    """Exact area under the ROC curve from mean ranks; none when only one label occurs."""
    ups, downs = int(up.sum()), int((~up).sum())
    if not ups or not downs:
        return None
    return float((pd.Series(score).rank().to_numpy()[up].sum() - ups * (ups + 1) / 2) / (ups * downs))


def _judge_years(rows: pd.DataFrame) -> pd.DataFrame:
    """One model per year of a target, fitted on what was known before the year and judged inside it."""
    rows, results = rows.sort_values("date"), []
    known = rows[rows["past"].notna() & rows["label"].notna()]
    past, past_up = np.array(known["past"].to_list(), float), known["label"].to_numpy() == 1.0
    known_from = known["known_year"].to_numpy()
    for year, own in rows[rows["own"].notna() & rows["own_label"].notna()].groupby("year"):
        train = known_from < year
        if len(set(past_up[train])) < 2:
            continue
        intercept, weights, losses = logistic_newton(past[train], past_up[train].astype(float))
        margins, up = intercept + np.array(own["own"].to_list(), float) @ weights, own["own_label"].to_numpy() == 1.0
        results.append((rows["symbol"].iloc[0], year, int(train.sum()), len(own), int(up.sum()), losses[-1],
                        _roc_area(1 / (1 + np.exp(-np.clip(margins, -700, 700))), up), float(((margins > 0) == up).mean())))
    return pd.DataFrame(results, columns=[c.split()[0] for c in BACKTEST_SCHEMA.split(", ")])


def walk_forward(bars: DataFrame, security: str = SECURITY, horizon: int = HORIZON,
                 windows: Iterable[int] = WINDOWS) -> DataFrame:
    """Retrain each target's direction model for every year on all earlier bars and judge it on that year.

    ``bars`` holds one row per (symbol, date). Features look back only, so the
    growing training ranges share one pass; a training label counts from the year
    after the bar it looks at. A year's own rows are labelled and featured from
    bars of that year alone. Years without test rows, or with fewer than two
    labels before them, are left out. One task holds one target, which has at
    most one row a day.
    """
    ship_package(bars.sparkSession)
    windows = list(windows)
    targets = bars.where(F.col("symbol") != F.lit(security)).select("symbol", "date", "open")
    rows = attach_security_price(targets, bars, security).withColumn("year", F.year("date")).repartition("symbol")
    ahead = F.lead("date", horizon).over(series_window())
    rows = _featured(rows.withColumn("known_year", F.year(ahead)), security, windows, horizon, ("symbol",), "label", "past")
    rows = _featured(rows, security, windows, horizon, ("symbol", "year"), "own_label", "own")
    return (rows.select("symbol", "date", "year", "known_year", "label", "past", "own_label", "own")
            .groupBy("symbol").applyInPandas(_judge_years, BACKTEST_SCHEMA))


def labelled_features(bars: DataFrame, security: str = SECURITY, horizon: int = HORIZON,
                      windows: Iterable[int] = WINDOWS) -> DataFrame:
    """Every target bar without null or NaN features; the newest ``horizon`` bars have a null label."""
    targets = bars.where(F.col("symbol") != F.lit(security)).select("symbol", "date", "open")
    rows = attach_security_price(targets, bars, security).withColumns(label_columns("open", horizon))
    names = feature_names(security, windows)
    rows = security_features(rows, f"{security}_open", windows).where(all_numbers(names))
    return rows.select("symbol", "date", _label().alias("label"), *names)


def train_pooled(rows: DataFrame, features: list[str], path: str, max_iter: int = 100) -> None:
    """Fit one logistic model on all labelled rows together and store it, replacing the one stored there before.

    ``rows`` is read once a pass of the fit.
    """
    intercept, coefficients = pooled_newton(rows.where(F.col("label").isNotNull()), features, max_iter=max_iter)
    model = rows.sparkSession.createDataFrame([(features, coefficients.tolist(), intercept)], POOLED_MODEL_SCHEMA)
    model.coalesce(1).write.mode("overwrite").parquet(path)


def score_pooled(rows: DataFrame, path: str) -> DataFrame:
    """Score rows with the pooled model stored at ``path``: its probability of label 1, and 1.0 above one half.

    A missing model is an error.
    """
    model = rows.sparkSession.read.parquet(path).first()
    margin = F.lit(model.intercept)
    for term, coefficient in zip(model.terms, model.coefficients):
        margin = margin + F.col(term) * F.lit(coefficient)
    scored = rows.select("symbol", "date", "label", (1.0 / (1.0 + F.exp(-margin))).alias("probability"))
    return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


def pooled_forecast(spark: SparkSession, bars: DataFrame, path: str, security: str = SECURITY) -> DataFrame:
    """Train the pooled model on all labelled bars, store it at ``path`` and score every bar with it."""
    rows = stored_rows(labelled_features(bars, security))
    train_pooled(rows, feature_names(security, WINDOWS), path)
    return score_pooled(rows, path)
