"""Model fits: closed-form cases, loss laws, storage round trips and the spec runner."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelab import jobs, session
from pricelab.operators.fitting import least_squares, logistic_newton
from pricelab.plans.runs import run_specs
from pricelab.plans.specs import valid_specs
from pricelab.sources import tables
from tests.frames import data_dir


def test_logistic_binary_feature_matches_group_log_odds():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2, 500).astype(float)
    y = (rng.random(500) < np.where(x == 1, 0.7, 0.4)).astype(float)
    b0, coef, hist = logistic_newton(x[:, None], y)
    p0, p1 = y[x == 0].mean(), y[x == 1].mean()
    assert b0 == pytest.approx(np.log(p0 / (1 - p0)), abs=1e-8)
    assert coef[0] == pytest.approx(np.log(p1 / (1 - p1)) - np.log(p0 / (1 - p0)), abs=1e-8)
    assert all(a >= b for a, b in zip(hist, hist[1:]))


def test_logistic_collinear_reaches_the_best_loss():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(400, 1))
    x = np.hstack([base, 2 * base, base + 300.0, rng.normal(size=(400, 1))])
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.8 * base[:, 0])))).astype(float)
    b0, coef, hist = logistic_newton(x, y)
    m = b0 + x @ coef
    loss = np.mean(np.logaddexp(0, m) - y * m)
    assert loss == pytest.approx(hist[-1], abs=1e-6)
    # Best attainable: fit on the independent columns only.
    b1, c1, h1 = logistic_newton(x[:, [0, 3]], y)
    assert loss <= h1[-1] + 1e-6
    assert len(hist) <= 101 and all(a >= b for a, b in zip(hist, hist[1:]))


def test_least_squares_report_and_rank_deficiency():
    x = np.arange(1, 6, dtype=float)[:, None]
    y = np.array([2, 4, 5, 4, 5], dtype=float)
    b0, coef, tv, pv, r2, mse = least_squares(x, y)
    assert (b0, coef[0], r2, mse) == pytest.approx((2.2, 0.6, 0.6, 0.48))
    assert tv == pytest.approx([2.121320, 2.345208], abs=1e-6)
    assert pv == pytest.approx([0.124027, 0.100743], abs=1e-6)
    rng = np.random.default_rng(5)
    z = rng.normal(size=(50, 2))
    xx = np.hstack([z, z[:, :1] * 3.0])
    yy = z @ [1.0, -2.0] + rng.normal(scale=0.1, size=50)
    b0, coef, *_ , mse = least_squares(xx, yy)
    best = np.linalg.lstsq(np.hstack([np.ones((50, 1)), z]), yy, rcond=None)[1][0] / 50
    assert mse == pytest.approx(best, rel=1e-9)
    assert np.mean((yy - b0 - xx @ coef) ** 2) == pytest.approx(best, rel=1e-9)


def test_spec_fits_obey_loss_laws(spark):
    d = data_dir("sf0.01")
    hist = jobs.objective_history(spark, d).toPandas()
    assert len(hist) > 0
    for _, g in hist.groupby("spec_id"):
        losses = g.sort_values("iteration")["loss"].to_numpy()
        assert (np.diff(losses) <= 1e-15).all() and len(losses) <= 101
    fit = jobs.logistic_fit(spark, d).toPandas()
    assert set(fit.groupby("spec_id")["term"].apply(lambda t: "intercept" in set(t))) == {True}


def test_pooled_fit_is_within_the_loss_rule(spark):
    from pricelab.plans.matrix import complete_rows
    from pricelab.settings import feature_names
    d = data_dir("sf0.001")
    names = feature_names()
    rows = complete_rows(jobs.design_matrix(spark, d)).select("label", *names).toPandas()
    coefs = jobs.pooled_logistic_fit(spark, d).toPandas().set_index("term")["coefficient"]
    x, y = rows[names].to_numpy(), rows["label"].to_numpy()
    m = coefs["intercept"] + x @ coefs[names].to_numpy()
    loss = np.mean(np.logaddexp(0, m) - y * m)
    _, _, hist = logistic_newton(x, y)
    assert loss <= hist[-1] + 1e-3


def test_model_round_trip_scores_identically(spark):
    d = data_dir("sf0.1")
    out = jobs.model_roundtrip(spark, d).toPandas()
    assert len(out) > 0 and (out["before"] == out["after"]).all()


def test_an_invalid_spec_runs_once_it_is_mended(spark):
    d = data_dir("sf0.1")
    bars, specs = tables.load(spark, d, "price_history"), tables.load(spark, d, "model_specs")
    one = valid_specs(specs, bars, ("EVALUATE",)).select(*specs.columns).limit(1)
    one = session.cut_lineage(one)
    root = session.fresh_dir(spark, "runs")
    broken = one.withColumn("features", F.array(F.lit(None).cast("string")))
    first = run_specs(spark, broken, bars, root).first()
    assert (first.outcome, first.reason) == ("invalid", "unknown_feature")
    assert run_specs(spark, one, bars, root).first().outcome == "done"


def test_design_matrix_load_missing_table_is_empty(spark):
    path = session.fresh_dir(spark, "absent")
    assert jobs.design_matrix_load(spark, path).count() == 0
