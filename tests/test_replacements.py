"""Replaced tables, corrections and refreshed matrices on small made-up bars, with stops at every step."""

import datetime as dt

import numpy as np
import pytest

from pricelab import jobs, session
from pricelab.operators.regression import least_squares
from pricelab.plans.corrections import correct_prices
from pricelab.plans.matrix import design_matrix
from pricelab.schemas import PRICE_SCHEMA
from pricelab.sources import tables
from tests.frames import data_dir


def _bar(symbol, day, price, year=None):
    return (year or day.year, day, symbol, price, price + 1, price - 1, price + 0.5, 10)


DAY = dt.date(2020, 12, 30)


def _stored(spark, rows):
    path = session.fresh_dir(spark, "test-table")
    tables.write_table(spark.createDataFrame(rows, PRICE_SCHEMA), path, partition_by=["year"])
    return path


def _stop_after(monkeypatch, moves):
    """Let the first ``moves`` moves happen, then fail like a job that is stopped."""
    real, made = tables._move, []

    def move(*args):
        if len(made) == moves:
            raise KeyboardInterrupt
        made.append(args)
        real(*args)

    monkeypatch.setattr(tables, "_move", move)


@pytest.mark.parametrize("moves", range(8))
def test_a_stopped_correction_loses_no_bar(spark, monkeypatch, moves):
    path = _stored(spark, [_bar("A", DAY, 5.0), _bar("A", DAY, 6.0), _bar("B", DAY, 7.0, 2019), _bar("C", dt.date(2018, 1, 2), 8.0)])
    audit = session.fresh_dir(spark, "test-audit")
    delivered = spark.createDataFrame([_bar("A", DAY, 9.0), _bar("B", DAY, 7.0), _bar("D", DAY, 1.0)], PRICE_SCHEMA)
    with monkeypatch.context() as stopped:
        _stop_after(stopped, moves)
        try:
            correct_prices(spark, delivered, path, audit)
        except KeyboardInterrupt:
            pass
    seen = {(r.symbol, r.open) for r in tables.read_table(spark, path, PRICE_SCHEMA).collect()}
    assert seen in ({("A", 5.0), ("A", 6.0), ("B", 7.0), ("C", 8.0)}, {("A", 9.0), ("B", 7.0), ("C", 8.0)})
    correct_prices(spark, delivered, path, audit).collect()
    again = correct_prices(spark, delivered, path, audit).collect()
    assert {(r.symbol, r.year, r.open, r.corrected) for r in again} == {("A", 2020, 9.0, False), ("B", 2020, 7.0, False), ("C", 2018, 8.0, False)}
    assert [(r.symbol, r.old_open, r.new_open) for r in spark.read.parquet(audit).collect()] == [("A", 5.0, 9.0)]


@pytest.mark.parametrize("moves", range(4))
def test_a_stopped_overwrite_leaves_a_whole_table(spark, monkeypatch, moves):
    path = session.fresh_dir(spark, "test-matrix")
    tables.replace_table(spark.range(3), path)
    with monkeypatch.context() as stopped:
        _stop_after(stopped, moves)
        try:
            tables.replace_table(spark.range(5), path)
        except KeyboardInterrupt:
            pass
    assert tables.read_table(spark, path, spark.range(1).schema).count() == (5 if moves else 3)


def test_least_squares_equals_a_direct_solution(spark):
    bars = jobs.table_scan(spark, data_dir("sf0.001")).dropDuplicates(["symbol", "date"]).toPandas()
    got = least_squares(spark.createDataFrame(bars), ["symbol"], "close", ["open", "high", "low"], (True, False)).toPandas()
    assert set(got.symbol) == set(bars.symbol)
    for (symbol, intercept), fit in got.groupby(["symbol", "fit_intercept"]):
        rows = bars[bars.symbol == symbol]
        x = rows[["open", "high", "low"]].assign(one=1.0).to_numpy()[:, :4 if intercept else 3]
        y = rows["close"].to_numpy()
        coefficients = np.linalg.lstsq(x, y, rcond=None)[0]
        residual = ((y - x @ coefficients) ** 2).sum()
        errors = np.sqrt(residual / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
        assert np.allclose(fit.coefficient, coefficients, rtol=1e-6, atol=1e-8) and np.allclose(fit.t_value, coefficients / errors, rtol=1e-5, atol=1e-6)
        assert np.allclose(fit.mse, residual / len(y), rtol=1e-7)


def test_no_fit_for_dependent_columns_or_few_rows(spark):
    rows = [("dependent", float(i), 2.0 * i, 3.0 * i + i % 2) for i in range(9)] + [("few", 1.0, 5.0, 2.0), ("few", 2.0, 1.0, 2.0)]
    rows += [("line", float(i), float(i * i), 1.0 + i + (i % 3)) for i in range(9)] + [("line", None, 1.0, 1.0), ("line", float("nan"), 1.0, 1.0)]
    got = least_squares(spark.createDataFrame(rows, "symbol string, a double, b double, y double"), ["symbol"], "y", ["a", "b"], (True, False)).collect()
    assert {(r.symbol, r.fit_intercept, r.n) for r in got} == {("line", True, 9), ("line", False, 9)} and len(got) == 5
