"""Queries without a SQL statement, checked against brute-force computations on the same rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelab import jobs
from pricelab.functions.distributions import t_two_sided_p
from tests.frames import data_dir

SF = "sf0.1"


@pytest.fixture(scope="module")
def vectors(spark):
    rows = jobs.feature_vectors(spark, data_dir(SF)).toPandas()
    specs = jobs._specs(spark, data_dir(SF)).select("spec_id", "model_type").toPandas()
    return rows.merge(specs, on="spec_id")


def _xy(df):
    return np.vstack(df["features"].to_numpy()), df["label"].to_numpy(dtype=float)


def _irls(x, y, iters=50):
    """Plain Newton steps with a pseudo-inverse, written independently of the library."""
    a = np.hstack([np.ones((len(x), 1)), (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)])
    w = np.zeros(a.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(a @ w)))
        step = np.linalg.pinv((a * (p * (1 - p))[:, None]).T @ a) @ (a.T @ (y - p))
        w = w + step
        if np.abs(step).max() < 1e-12:
            break
    m = a @ w
    return np.mean(np.logaddexp(0, m) - y * m)


def _coefs(df, spec_id):
    g = df[df.spec_id == spec_id]
    b0 = g.loc[g.term == "intercept", "coefficient"].iloc[0]
    return b0, g[g.term != "intercept"]


def test_linear_fits_reach_the_least_squares_minimum(spark, vectors):
    coefs = jobs.model_coefficients(spark, data_dir(SF)).toPandas()
    assert len(coefs) > 0
    for spec_id, g in vectors[(vectors.model_type == "linear") & (vectors.split == "train")].groupby("spec_id"):
        x, y = _xy(g)
        best = np.sum((y - np.hstack([np.ones((len(x), 1)), x]) @ np.linalg.lstsq(
            np.hstack([np.ones((len(x), 1)), x]), y, rcond=None)[0]) ** 2) / len(y)
        b0, c = _coefs(coefs, spec_id)
        beta = c.sort_values("position")["coefficient"].to_numpy()
        mse = np.mean((y - b0 - x @ beta) ** 2)
        assert mse <= best * (1 + 1e-9) + 1e-15


def test_linear_holdout_and_report_follow_from_the_coefficients(spark, vectors):
    d = data_dir(SF)
    coefs = jobs.model_coefficients(spark, d).toPandas()
    hold = jobs.linear_holdout(spark, d).toPandas().set_index("spec_id")
    report = jobs.regression_report(spark, d).toPandas()
    for spec_id, g in vectors[vectors.model_type == "linear"].groupby("spec_id"):
        b0, c = _coefs(coefs, spec_id)
        beta = c.sort_values("position")["coefficient"].to_numpy()
        test = g[g.split == "test"]
        x, y = _xy(test)
        resid = y - b0 - x @ beta
        h = hold.loc[spec_id]
        assert h.n == len(y)
        assert h.mse == pytest.approx(np.mean(resid ** 2), rel=1e-9)
        tss = np.sum((y - y.mean()) ** 2)
        assert h.r2 == pytest.approx(1 - np.sum(resid ** 2) / tss, rel=1e-9)
        r = report[report.spec_id == spec_id]
        train = g[g.split == "train"]
        xt, yt = _xy(train)
        assert r["n"].iloc[0] == len(yt) and list(r["term"])[-1] == "intercept"
        assert r["mse"].iloc[0] == pytest.approx(np.mean((yt - b0 - xt @ beta) ** 2), rel=1e-9)


def test_logistic_fits_meet_the_loss_rule(spark, vectors):
    fit = jobs.logistic_fit(spark, data_dir(SF)).toPandas()
    train = vectors[(vectors.model_type == "logistic") & (vectors.split == "train")]
    checked = 0
    for spec_id, g in train.groupby("spec_id"):
        x, y = _xy(g)
        b0, c = _coefs(fit, spec_id)
        names = jobs.feature_select(spark, data_dir(SF)).where(F.col("spec_id") == spec_id) \
                    .orderBy("ordinal").toPandas()["feature"].tolist()
        beta = c.set_index("term").loc[names, "coefficient"].to_numpy()
        m = b0 + x @ beta
        loss = np.mean(np.logaddexp(0, m) - y * m)
        assert loss <= _irls(x, y) + 1e-3
        assert c["n"].iloc[0] == len(y)
        checked += 1
    assert checked > 0


def test_holdout_probabilities_and_evaluation_counts(spark, vectors):
    d = data_dir(SF)
    hold = jobs.logistic_holdout(spark, d).toPandas()
    assert hold["probability"].between(0, 1).all()
    assert ((hold["probability"] > 0.5) == (hold["prediction"] == 1.0)).all()
    ev = jobs.evaluate_model(spark, d).toPandas()
    counts = jobs.class_counts(spark, d).toPandas()
    for _, r in counts.iterrows():
        metric = f"label_{int(r.label)}"
        got = ev[(ev.spec_id == r.spec_id) & (ev.split == r.split) & (ev.metric == metric)]
        if len(got):
            assert got["value"].iloc[0] == r.n
    lin = ev[ev.metric == "n"]
    assert (lin["value"] > 0).all()


def test_final_training_uses_the_final_split(spark):
    d = data_dir(SF)
    out = jobs.final_training(spark, d).toPandas()
    assert len(out) > 0 and set(out.groupby("spec_id")["term"].apply(lambda t: "intercept" in set(t))) == {True}
    trained = jobs.train_and_save(spark, d).toPandas()
    assert set(out.spec_id) <= set(trained.spec_id)


def test_training_report_lists_every_term(spark):
    rep = jobs.training_report(spark, data_dir(SF)).toPandas()
    for _, g in rep.groupby("spec_id"):
        metrics = set(g.metric)
        assert {"roc_auc", "pr_auc", "intercept", "label_0", "label_1"} <= metrics
        assert any(m.startswith("coef_") for m in metrics)


def test_approximate_bins_meet_their_tolerance(spark):
    d = data_dir("sf0.01")
    bins = jobs.approx_equal_bins(spark, d).toPandas()
    values = jobs._long_complete(spark, d).toPandas()
    for (sym, feat), g in values.groupby(["symbol", "feature"]):
        v = np.sort(g["value"].to_numpy())
        b = bins[(bins.symbol == sym) & (bins.feature == feat)].sort_values("bin")
        assert list(b["bin"]) == list(range(1, 21))
        u = b["upper"].to_numpy()
        assert (np.diff(u) >= 0).all() and u[-1] == v[-1] and np.isin(u, v).all()
        frac = np.searchsorted(v, u, side="right") / len(v)
        assert (np.abs(frac - np.arange(1, 21) / 20) <= 0.01 + 1 / len(v)).all()


def test_thinned_roc_is_close_to_exact(spark):
    d = data_dir(SF)
    exact = jobs.roc_auc(spark, d).toPandas().set_index("symbol")["roc_auc"]
    thin = jobs.roc_auc_binned(spark, d).toPandas().set_index("symbol")["roc_auc"]
    assert set(exact.index) == set(thin.index)
    for s in exact.index:
        if pd.isna(exact[s]):
            assert pd.isna(thin[s])
        else:
            assert abs(exact[s] - thin[s]) <= 0.005


def test_table_regression_matches_numpy(spark):
    d = data_dir("sf0.01")
    out = jobs.table_regression(spark, d).toPandas().set_index("symbol")
    bars = jobs._clean_bars(spark, d).select("symbol", "open", "close").toPandas()
    for sym, g in bars.groupby("symbol"):
        x, y = g["open"].to_numpy(), g["close"].to_numpy()
        if len(x) < 3 or np.ptp(x) == 0:
            assert sym not in out.index
            continue
        slope, icpt = np.polyfit(x, y, 1)
        r = out.loc[sym]
        assert r.slope == pytest.approx(slope, rel=1e-7) and r.intercept == pytest.approx(icpt, rel=1e-6, abs=1e-9)
        resid = y - icpt - slope * x
        s2 = resid @ resid / (len(x) - 2)
        t = slope / np.sqrt(s2 / np.sum((x - x.mean()) ** 2))
        assert r.t_slope == pytest.approx(t, rel=1e-6)
        assert r.p_slope == pytest.approx(t_two_sided_p(t, len(x) - 2), rel=1e-6, abs=1e-300)


def _rank_auc(score, label):
    order = np.argsort(score, kind="mergesort")
    s, y = score[order], label[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_feature_sweep_matches_single_feature_fits(spark):
    from pricelab.operators.fitting import logistic_newton
    d = data_dir("sf0.01")
    sweep = jobs.feature_sweep(spark, d).toPandas()
    long = jobs.time_splits(spark, d).toPandas()
    assert len(sweep) > 0
    for _, r in sweep.head(12).iterrows():
        g = long[(long.spec_id == r.spec_id) & (long.feature == r.feature)]
        tr, te = g[g.split == "train"], g[g.split == "test"]
        x, y = tr["value"].to_numpy()[:, None], tr["label"].to_numpy()
        b0, coef, _ = logistic_newton(x, y)
        assert np.sign(coef[0]) == np.sign(r.covariance)
        for part, want in ((tr, r.train_roc_auc), (te, r.test_roc_auc)):
            x, y = part["value"].to_numpy(), part["label"].to_numpy()
            assert _rank_auc(np.sign(coef[0]) * x, y) == pytest.approx(want, abs=1e-12)
            # The fitted scores rank rows the same way, up to rounding that can tie nearly equal values.
            assert _rank_auc(b0 + coef[0] * x, y) == pytest.approx(want, abs=1e-4)
