"""Small hand-built cases with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pricelab.operators import binning, categories, curves, regression, series
from pricelab.plans import calendar

D0 = dt.date(2020, 1, 1)


def _day(i):
    return D0 + dt.timedelta(days=i)


def test_series_label_average_and_returns(spark):
    # x has no bar on row 3; row 2 is a label tie; row 6 has a zero base.
    opens = [0.70, 0.72, 0.71, 0.72, 0.69, 0.75, 0.74, 0.73]
    xs = [100, 110, None, 130, 0, 50, 60, 70]
    target = spark.createDataFrame([("T", _day(i), o) for i, o in enumerate(opens)], "symbol string, date date, open double")
    bars = target.unionByName(spark.createDataFrame(
        [("X", _day(i), float(x)) for i, x in enumerate(xs) if x is not None], "symbol string, date date, open double"))
    joined = series.attach_security_price(target, bars, "X")
    feats = series.returns(series.moving_average(joined, "X_open", [3]), "X_open", [1])
    labelled = series.direction_label(feats, horizon=2)
    rows = {r.date: r for r in labelled.collect()}
    assert len(rows) == 6
    assert [rows[_day(i)].label for i in range(6)] == [1.0, 0.0, 0.0, 1.0, 1.0, 0.0]
    sma = [r.X_open_sma_3 for r in feats.orderBy("date").collect()]
    assert sma == pytest.approx([100, 105, 105, 120, 65, 60, 36.666667, 60], rel=1e-6)
    rets = [r.X_open_rets_1 for r in feats.orderBy("date").collect()]
    want = [None, 0.1, None, None, -1.0, None, 0.2, 0.166667]
    for got, exp in zip(rets, want):
        assert (got is None and exp is None) or got == pytest.approx(exp, rel=1e-5)


def _woe_input(spark, flip=False):
    labels = "0000000100110111"
    rows = [("s", "f", _day(i), float(i + 1), float(int(c) ^ int(flip))) for i, c in enumerate(labels)]
    long = spark.createDataFrame(rows, "symbol string, feature string, date date, value double, label double")
    return binning.equal_frequency_bins(long, ("symbol", "feature"), k=4)


def test_weight_of_evidence(spark):
    keys = ("symbol", "feature")
    woe = {r.bin: r for r in binning.woe_table(_woe_input(spark), keys).collect()}
    assert sorted(woe) == [2, 3, 4]
    assert [woe[b].woe for b in (2, 3, 4)] == pytest.approx([0.587787, -0.510826, -1.609438], abs=1e-6)
    assert all(woe[b].woe_compat is None for b in (2, 3, 4))
    assert (woe[2].min, woe[2].max, woe[2].bi, woe[2].gi, woe[2].b, woe[2].g) == (5, 8, 3, 1, 10, 6)
    flipped = {r.bin: r.woe_compat for r in binning.woe_table(_woe_input(spark, True), keys).collect()}
    assert [flipped[b] for b in (2, 3, 4)] == pytest.approx([-1.098612, 0.0, 1.098612], abs=1e-6)
    fit = binning.woe_linear_fit(binning.woe_table(_woe_input(spark), keys), keys).first()
    assert fit.slope == pytest.approx(-1.098612, abs=1e-6)
    assert fit.intercept == pytest.approx(2.785011, abs=1e-6)
    assert fit.r2 == pytest.approx(1.0) and fit.mse == pytest.approx(0.0, abs=1e-12) and fit.n == 3


def test_one_class_group_has_no_woe_rows(spark):
    long = spark.createDataFrame([("s", "f", _day(i), float(i), 1.0) for i in range(10)],
                                 "symbol string, feature string, date date, value double, label double")
    binned = binning.equal_frequency_bins(long, ("symbol", "feature"), k=4)
    assert binning.woe_table(binned, ("symbol", "feature")).count() == 0
    assert binning.feature_linearity(binned, ("symbol", "feature")).first().rsquared is None


@pytest.mark.parametrize("n,k", [(43, 20), (7, 20), (20, 20), (41, 4)])
def test_bin_sizes(spark, n, k):
    # Repeated values straddle bins; ties are broken by date.
    rows = [("s", "f", _day(i), float(i % 5), 0.0) for i in range(n)]
    long = spark.createDataFrame(rows, "symbol string, feature string, date date, value double, label double")
    sizes = {r.bin: r.size for r in binning.bin_stats(binning.equal_frequency_bins(long, ("symbol", "feature"), k),
                                                      ("symbol", "feature")).collect()}
    q, r = divmod(n, k)
    want = {b: 1 for b in range(1, n + 1)} if q == 0 else {b: q + 1 if b <= r else q for b in range(1, k + 1)}
    assert sizes == want


def _scored(spark, pairs):
    return spark.createDataFrame([("g", s, float(l)) for s, l in pairs], "g string, score double, label double")


def test_curve_areas(spark):
    six = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.2, 0)]
    a = curves.curve_areas(_scored(spark, six), ["g"]).first()
    assert a.roc_auc == pytest.approx(0.833333, abs=1e-6)
    assert a.pr_auc == pytest.approx(0.847222, abs=1e-6)
    three = curves.curve_areas(_scored(spark, [(0.9, 1), (0.9, 0), (0.1, 1)]), ["g"]).first()
    assert three.pr_auc == pytest.approx(0.541667, abs=1e-6)
    one_class = curves.curve_areas(_scored(spark, [(0.3, 1), (0.2, 1)]), ["g"]).first()
    assert one_class.roc_auc is None and one_class.pr_auc == pytest.approx(1.0)
    assert curves.roc_areas(_scored(spark, six), ["g"]).first().roc_auc == pytest.approx(0.833333, abs=1e-6)
    assert curves.roc_areas(_scored(spark, [(0.3, 1), (0.2, 1)]), ["g"]).first().roc_auc is None
    thin = curves.thinned_roc_auc(_scored(spark, six), ["g"]).first()
    assert thin.roc_auc == pytest.approx(0.833333, abs=1e-6)


def test_threshold_table_and_rates(spark):
    six = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.2, 0)]
    t = curves.threshold_table(_scored(spark, six), ["g"]).orderBy(F.col("threshold").desc()).collect()
    assert [r.threshold for r in t] == [0.9, 0.8, 0.6, 0.4, 0.2]
    assert t[1].precision == pytest.approx(2 / 3) and t[1].recall == pytest.approx(2 / 3)
    assert t[-1].recall == 1.0 and t[-1].precision == 0.5
    df = _scored(spark, six).withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
    r = curves.classification_rates(df, ["g"]).first()
    assert r.accuracy == pytest.approx(5 / 6) and r.weighted_tpr == pytest.approx(r.accuracy)
    assert r.weighted_fpr == pytest.approx(0.5 * (1 / 3) + 0.5 * 0.0)
    assert (r.label_0, r.label_1, r.pred_0, r.pred_1) == (3, 3, 2, 4)


def test_simple_regression_report(spark):
    df = spark.createDataFrame([("s", float(x), float(y)) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])]
                               + [("flat", 1.0, 2.0), ("flat", 1.0, 3.0), ("flat", 1.0, 4.0), ("short", 1.0, 1.0)],
                               "symbol string, x double, y double")
    out = regression.simple_regression(df, ["symbol"], "y", "x").collect()
    assert [r.symbol for r in out] == ["s"]
    r = out[0]
    assert (r.slope, r.intercept, r.r2, r.mse) == pytest.approx((0.6, 2.2, 0.6, 0.48))
    assert r.rmse == pytest.approx(0.692820, abs=1e-6)
    assert (r.t_slope, r.t_intercept) == pytest.approx((2.121320, 2.345208), abs=1e-6)
    assert (r.p_slope, r.p_intercept) == pytest.approx((0.124027, 0.100743), abs=1e-6)
    assert r.n == 5


def test_category_index_and_one_hot(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("c",), (None,)], "currency string")
    table = {r.value: (r.idx, r.vector) for r in categories.category_table(df, "currency").collect()}
    assert table == {"b": (0, [1.0, 0.0, 0.0]), "a": (1, [0.0, 1.0, 0.0]),
                     "c": (2, [0.0, 0.0, 1.0]), None: (3, [0.0, 0.0, 0.0])}
    model = categories.fit_category_encoder(df, "currency")
    unseen = model.transform(spark.createDataFrame([("z",)], "currency string")).first()
    assert unseen.currency_idx == 3.0 and unseen.currency_vec.toArray().tolist() == [0.0, 0.0, 0.0]


def test_date_coverage(spark):
    bars = spark.createDataFrame([("S", dt.date(2020, 1, d)) for d in (2, 6, 10)], "symbol string, date date")
    def covered(s, e):
        return calendar.date_coverage(bars, s, e).first().covered
    assert covered("2020-01-02", "2020-01-11")
    assert not covered("2020-01-01", "2020-01-11")
    assert not covered("2020-01-02", "2020-01-12")


def test_missing_weekdays(spark):
    # A Friday and the next Wednesday: Monday and Tuesday are missing, the weekend is not.
    bars = spark.createDataFrame([("S", dt.date(2021, 1, 8)), ("S", dt.date(2021, 1, 13)), ("S", dt.date(2021, 1, 13)),
                                  ("T", dt.date(2021, 1, 8))], "symbol string, date date")
    got = sorted((r.symbol, r.date) for r in calendar.missing_weekdays(bars).collect())
    assert got == [("S", dt.date(2021, 1, 11)), ("S", dt.date(2021, 1, 12))]


def test_t_distribution_tail():
    from pricelab.functions.distributions import t_two_sided_p
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert t_two_sided_p(2.0, 1) == pytest.approx(1 - 2 * math.atan(2.0) / math.pi, abs=1e-12)
    assert t_two_sided_p(1.959964, 1e7) == pytest.approx(0.05, abs=1e-6)


def test_single_bin_fit_is_null_not_an_error(spark):
    rows = [("s", "f", _day(i), float(i), float(i % 2)) for i in range(6)]
    long = spark.createDataFrame(rows, "symbol string, feature string, date date, value double, label double")
    keys = ("symbol", "feature")
    fit = binning.woe_linear_fit(binning.woe_table(binning.equal_frequency_bins(long, keys, k=1), keys), keys).first()
    assert (fit.slope, fit.intercept, fit.r2, fit.mse, fit.n) == (None, None, None, None, 1)


def test_thinned_curve_stays_close_when_scores_are_tied(spark):
    # Made-up scores: two hold nearly all rows, thousands of others one row each.
    rows = spark.range(4000).select((F.col("id") / 4000).alias("score"), (F.col("id") % 2).cast("double").alias("label"))
    tied = spark.range(60000).select(F.when(F.col("id") % 2 == 0, 0.2).otherwise(0.8).alias("score"),
                                     F.when(F.col("id") % 20 < 2, 1 - F.col("id") % 2).otherwise(F.col("id") % 2).cast("double").alias("label"))
    scored = rows.unionByName(tied).withColumn("g", F.lit("g"))
    exact = curves.roc_areas(scored, ["g"]).first().roc_auc
    assert curves.thinned_roc_auc(scored, ["g"]).first().roc_auc == pytest.approx(exact, abs=0.004)


def test_regression_with_constant_response(spark):
    df = spark.createDataFrame([("s", float(x), 5.0) for x in range(1, 6)], "symbol string, x double, y double")
    r = regression.simple_regression(df, ["symbol"], "y", "x").first()
    assert r.slope == 0.0 and r.intercept == 5.0 and r.mse == 0.0
    assert r.r2 is None and r.t_slope is None and r.p_slope is None


def test_rates_with_one_class(spark):
    df = spark.createDataFrame([("g", 1.0, 1.0), ("g", 0.0, 1.0), ("g", 1.0, 1.0)],
                               "g string, prediction double, label double")
    r = curves.classification_rates(df, ["g"]).first()
    assert r.accuracy == pytest.approx(2 / 3) and r.weighted_tpr == pytest.approx(2 / 3)
    assert r.weighted_fpr == 0.0 and (r.label_0, r.label_1) == (0, 3)


def test_separable_logistic_and_tiny_least_squares():
    import numpy as np
    from pricelab.operators.fitting import least_squares, logistic_newton
    x = np.array([[0.0], [1.0], [2.0], [3.0]])
    y = np.array([0.0, 0.0, 1.0, 1.0])
    b0, coef, hist = logistic_newton(x, y)
    assert len(hist) <= 101 and all(a >= b for a, b in zip(hist, hist[1:])) and hist[-1] < 1e-3
    b0, coef, tv, pv, r2, mse = least_squares(np.array([[1.0], [2.0]]), np.array([1.0, 3.0]))
    assert (b0, coef[0]) == pytest.approx((-1.0, 2.0)) and mse == pytest.approx(0.0, abs=1e-20)
    assert all(math.isnan(t) for t in tv) and all(math.isnan(p) for p in pv)


def test_features_apply_in_order_and_skip_present_columns(spark):
    from pricelab.plans.features import Feature, apply_features, fit_assembler, moving_averages
    df = spark.createDataFrame([("T", _day(i), float(i), "a" if i % 3 else "b") for i in range(6)],
                               "symbol string, date date, x double, kind string")
    calls = []

    def tagged(d):
        calls.append(1)
        return d.withColumn("x_sma_2", F.lit(-1.0))
    feats = [moving_averages("x", [2]), Feature("dup", ("x_sma_2",), tagged),
             Feature("kind", ("kind",), lambda d: d, categorical=True)]
    out = apply_features(df, feats).orderBy("date")
    assert calls == [] and [r.x_sma_2 for r in out.collect()][:2] == [0.0, 0.5]
    model = fit_assembler(out, feats)
    vecs = [r.features.toArray().tolist() for r in model.transform(out).orderBy("date").collect()]
    # Continuous columns first, then the one-hot block of 'kind' ('a' is the most frequent).
    assert vecs[0] == [0.0, 0.0, 1.0] and vecs[1] == [0.5, 1.0, 0.0]
