"""Yearly retraining, the pooled model, the security screen and user-defined features."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelab.functions.guarded import all_numbers
from pricelab.operators import curves, fitting
from pricelab.operators.series import security_features
from pricelab.plans import custom, forecast, matrix, screen, splits
from pricelab.plans.features import Feature
from pricelab.schemas import PRICE_SCHEMA
from pricelab.settings import SECURITY, WINDOWS, feature_names
from pricelab.sources import tables
from pricelab.sources.prices import dedup_bars
from tests.frames import data_dir

FIRST, SECOND = "AUDUSD", "EURUSD"


@pytest.fixture(scope="module")
def stored_bars(spark):
    return tables.load(spark, data_dir("sf0.001"), "price_history").where(F.col("symbol").isin(FIRST, SECOND, SECURITY))


@pytest.fixture(scope="module")
def bars(stored_bars):
    return dedup_bars(stored_bars).cache()


def backtest(bars):
    return {(r.symbol, r.year): r for r in forecast.walk_forward(bars).collect()}


@pytest.fixture(scope="module")
def backtested(bars):
    return backtest(bars)


def test_later_prices_change_no_earlier_training(bars, backtested):
    year = sorted(y for s, y in backtested if s == FIRST)[1]
    moved = backtest(bars.withColumn("open", F.when(F.year("date") >= year, F.col("open") * (2 + F.sin(F.dayofyear("date")))).otherwise(F.col("open"))))
    for key, row in backtested.items():
        if key[1] <= year:
            assert (moved[key].train_rows, moved[key].train_loss) == (row.train_rows, row.train_loss)


def test_the_pooled_model_scores_the_newest_bars(spark, bars, tmp_path):
    path = str(tmp_path / "model")
    with pytest.raises(Exception, match="(?i)exist"):
        forecast.score_pooled(forecast.labelled_features(bars), path)
    forecast.pooled_forecast(spark, bars, path)
    rows = forecast.pooled_forecast(spark, bars, path).toPandas()
    assert rows["probability"].between(0, 1).all()
    assert ((rows["probability"] > 0.5) == (rows["prediction"] == 1.0)).all()
    for _, own in rows.groupby("symbol"):
        assert own.sort_values("date")["label"].isna().tolist() == [False] * (len(own) - 14) + [True] * 14


def test_a_pooled_fit_needs_few_passes_over_rows_in_many_tasks(spark, monkeypatch):
    # Made-up inputs on very different levels; the third is the sum of the others.
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(300, 5, 900), rng.normal(0, 0.01, 900)])
    x, y = np.column_stack([x, x.sum(axis=1)]), (rng.random(900) < 1 / (1 + np.exp(300 - x[:, 0]))).astype(float)
    rows = spark.createDataFrame(np.column_stack([y, x]).tolist(), "label double, a double, b double, c double").repartition(7).cache()
    passes, summed = [], fitting._summed
    monkeypatch.setattr(fitting, "_summed", lambda *given: passes.append(1) or summed(*given))
    intercept, weights = fitting.pooled_newton(rows, ["a", "b", "c"])
    m = intercept + x @ weights
    assert np.mean(np.logaddexp(0, m) - y * m) == pytest.approx(fitting.logistic_newton(x, y)[2][-1], abs=1e-8)
    assert len(passes) <= 10


def test_a_screened_pair_equals_its_own_design_matrix(bars):
    names = feature_names(SECOND, WINDOWS)
    rows = matrix.design_matrix(bars, SECOND).where(F.col("symbol") == FIRST).where(all_numbers(names))
    long = matrix.unpivot_features(rows, names).withColumn("score", F.round("value", 9))
    want = {r.feature.removeprefix(f"{SECOND}_"): (r.roc_auc, r.P) for r in curves.roc_areas(long, ["feature"]).collect()}
    for given in (bars, bars.where(F.col("symbol") != SECURITY)):
        got = screen.screen_securities(given, [FIRST]).where(F.col("security") == SECOND).collect()
        assert {r.feature: (pytest.approx(r.roc_auc, abs=1e-9), r.positives) for r in got} == want


def test_a_pair_has_the_features_of_the_column_functions(spark):
    # Made-up prices: days without one, zeros, a NaN and a series shorter than most windows.
    prices = {i: [0.1 * (i % 7), float("nan")][i == 40] for i in range(60) if i % 11 and i not in (5, 6)}
    for size in (60, 4):
        known = {i: v for i, v in prices.items() if i < size}
        rows = spark.createDataFrame([("X", i, known.get(i)) for i in range(size)], "symbol string, date int, sec_open double")
        names = feature_names("sec", WINDOWS)
        want = security_features(rows, "sec_open").orderBy("date").select(*names).toPandas().to_numpy(float)[list(known)]
        got = screen.slot_features(np.array(list(known)), np.array(list(known.values())), WINDOWS)
        np.testing.assert_array_equal(got.T, want)


def test_scores_are_rounded_as_spark_rounds(spark):
    values = [0.1234567885, 0.1234567895, -0.1234567885, 1.0000000005, 2.5e-10, 5e-10, 4194304.123456789, 1e22, 1e300, -0.0, 1 / 3, float("inf")]
    want = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(F.round("v", 9)).collect()]
    assert screen.round_half_up(np.array(values), 9).tolist() == want


def test_values_unseen_in_training_are_all_zeros(spark):
    rows = spark.createDataFrame([(1, "train", "b"), (1, "train", "b"), (1, "train", "c"), (1, "train", "a"), (1, "train", None),
                                  (1, "test", "d"), (1, "test", "a"), (2, "test", "a")], "spec_id long, split string, day string")
    got = {(r.spec_id, r.split, r.day): r.day_vec for r in custom.with_categories(rows, ["day"]).collect()}
    assert got == {(1, "train", "b"): [1, 0, 0], (1, "train", "a"): [0, 1, 0], (1, "train", "c"): [0, 0, 1], (1, "train", None): [0, 0, 0],
                   (1, "test", "d"): [0, 0, 0], (1, "test", "a"): [0, 1, 0], (2, "test", "a"): []}


def test_features_must_keep_the_rows(spark):
    bars = spark.createDataFrame([(2020, dt.date(2020, 1, d), "X", 1.0, 2.0, 1.0, 1.5, 10) for d in (6, 7)], PRICE_SCHEMA)
    rows = spark.createDataFrame([(1, "train", "X", dt.date(2020, 1, d)) for d in (6, 7)], "spec_id long, split string, target string, date date")
    kept = custom.join_features(rows, bars, [custom.DAY_RANGE, custom.WEEKDAY]).orderBy("date").collect()
    assert [(r.day_range, r.weekday) for r in kept] == [(1.0, "1"), (1.0, "2")]
    lossy = Feature("late", ("late",), lambda df: df.where("date > '2020-01-06'").withColumn("late", F.lit(1.0)))
    with pytest.raises(ValueError, match="number of rows"):
        custom.join_features(rows, bars, [lossy])


def test_a_matrix_holds_user_features(bars):
    rows = matrix.design_matrix(bars, extra=[custom.DAY_RANGE])
    assert rows.columns[-1] == "day_range" and rows.where("abs(day_range * open - (high - low)) > 1e-9").isEmpty()
