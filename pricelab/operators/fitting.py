"""Per-group model fits: binary logistic regression and least squares.

Each group (one model spec's training rows) is fitted inside one task with
NumPy; groups run in parallel across the cluster. A group's rows are bounded
by its spec's date range, so no group grows with the data volume. A pooled fit
over all rows sums its Newton systems over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.functions.distributions import t_two_sided_p
from pricelab.session import ship_package

FIT_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("loss_history", T.ArrayType(T.DoubleType())),
    T.StructField("t_values", T.ArrayType(T.DoubleType())),
    T.StructField("p_values", T.ArrayType(T.DoubleType())),
    T.StructField("r2", T.DoubleType()),
    T.StructField("mse", T.DoubleType()),
])


def _standardise(x: np.ndarray):
    mu = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    sd = x.std(axis=0) if len(x) else np.ones(x.shape[1])
    sd = np.where(sd > 0, sd, 1.0)
    return (x - mu) / sd, mu, sd


def _to_original(w: np.ndarray, mu: np.ndarray, sd: np.ndarray):
    """Map weights on [1, standardised x] back to intercept and raw coefficients."""
    coef = w[1:] / sd
    return float(w[0] - np.dot(coef, mu)), coef


def _log_loss(a: np.ndarray, y: np.ndarray, w: np.ndarray) -> float:
    m = a @ w
    return float(np.mean(np.logaddexp(0.0, m) - y * m))


def logistic_newton(x: np.ndarray, y: np.ndarray, max_iter: int = 100, tol: float = 1e-12):
    """Unpenalised logistic regression with intercept by damped Newton steps.

    Returns intercept, coefficients and the mean log-loss before the first step
    and after each step; the loss never rises. Collinear inputs are handled by
    least-squares Newton directions, so any minimiser may be returned.
    """
    z, mu, sd = _standardise(x)
    a = np.hstack([np.ones((len(z), 1)), z])
    w = np.zeros(a.shape[1])
    rate = min(max(y.mean() if len(y) else 0.5, 1e-6), 1 - 1e-6)
    w[0] = np.log(rate / (1 - rate))
    history = [_log_loss(a, y, w)]
    for _ in range(max_iter):
        m = a @ w
        p = 0.5 * (1.0 + np.tanh(0.5 * m))
        g = a.T @ (p - y) / len(y)
        h = (a * (p * (1 - p))[:, None]).T @ a / len(y)
        step = np.linalg.lstsq(h, g, rcond=None)[0]
        t, best = 1.0, None
        while t > 1e-12:
            cand = w - t * step
            loss = _log_loss(a, y, cand)
            if loss <= history[-1]:
                best = (cand, loss)
                break
            t *= 0.5
        if best is None:
            break
        gain = history[-1] - best[1]
        w = best[0]
        history.append(best[1])
        if gain <= tol * max(1.0, history[-2]):
            break
    b0, coef = _to_original(w, mu, sd)
    return b0, coef, history


def _summed(rows: DataFrame, columns: Sequence[str], sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The total of ``sums(block)`` over blocks of rows: added up inside each task, then by Spark."""
    def partial(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                own = sums(np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in columns]))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "part": total})

    parts = rows.select(*columns).mapInArrow(partial, "at int, part double")
    return np.array([r[1] for r in sorted(parts.groupBy("at").agg(F.sum("part")).collect())])


def pooled_newton(rows: DataFrame, features: Sequence[str], label: str = "label", max_iter: int = 100, tol: float = 1e-9):
    """Unpenalised logistic regression with intercept over all rows together, by damped Newton steps.

    Each pass over ``rows`` sums the loss, gradient and curvature at one set of
    weights, so only a few thousand numbers a task are sent on. It stops when a
    step cannot lower the mean log-loss by more than ``tol``. Returns intercept
    and coefficients; ``rows`` is read once a pass and holds no nulls.
    """
    ship_package(rows.sparkSession)
    columns, k = [label, *features], len(features) + 1
    totals = _summed(rows, columns, lambda block: np.concatenate([[len(block)], block.sum(axis=0)]))
    if not len(totals):
        raise ValueError("no rows to fit a model on")
    n, ups, centre = totals[0], totals[1], totals[2:] / totals[0]

    def system(w: np.ndarray):
        def sums(block: np.ndarray) -> np.ndarray:
            y, a = block[:, 0], np.hstack([np.ones((len(block), 1)), block[:, 1:] - centre])
            m = a @ w
            p = 0.5 * (1.0 + np.tanh(0.5 * m))
            return np.concatenate([[(np.logaddexp(0.0, m) - y * m).sum()], a.T @ (p - y), ((a * (p * (1 - p))[:, None]).T @ a).ravel()])
        total = _summed(rows, columns, sums) / n
        return total[0], total[1:k + 1], total[k + 1:].reshape(k, k)

    rate = min(max(ups / n, 1e-6), 1 - 1e-6)
    w = np.zeros(k)
    w[0] = np.log(rate / (1 - rate))
    loss, g, h = system(w)
    for _ in range(max_iter):
        scale = np.sqrt(np.where(np.diag(h) > 0, np.diag(h), 1.0))
        step = np.linalg.lstsq(h / np.outer(scale, scale), g / scale, rcond=None)[0] / scale
        if g @ step <= 2 * tol:
            break
        t = 1.0
        while t > 1e-6 and not (found := system(w - t * step))[0] <= loss:
            t *= 0.5
        if t <= 1e-6:
            break
        w, (loss, g, h) = w - t * step, found
    return float(w[0] - w[1:] @ centre), w[1:]


def least_squares(x: np.ndarray, y: np.ndarray):
    """Least squares with intercept, with t statistics and two-sided p-values.

    Rank-deficient designs get the minimum-norm solution in standardised units.
    Returns intercept, coefficients, t values and p values (inputs first,
    intercept last), r2 and mse (RSS / n).
    """
    n, k = x.shape
    z, mu, sd = _standardise(x)
    a = np.hstack([np.ones((n, 1)), z])
    w = np.linalg.lstsq(a, y, rcond=None)[0]
    resid = y - a @ w
    rss = float(resid @ resid)
    tss = float(((y - y.mean()) ** 2).sum()) if n else 0.0
    b0, coef = _to_original(w, mu, sd)
    dof = n - k - 1
    tv = [np.nan] * (k + 1)
    pv = [np.nan] * (k + 1)
    if dof > 0:
        cov_std = (rss / dof) * np.linalg.pinv(a.T @ a)
        tmap = np.zeros((k + 1, k + 1))
        tmap[0, 0] = 1.0
        tmap[0, 1:] = -mu / sd
        tmap[1:, 1:] = np.diag(1.0 / sd)
        cov = tmap @ cov_std @ tmap.T
        est = np.concatenate([[b0], coef])
        se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
        with np.errstate(divide="ignore", invalid="ignore"):
            t_all = np.where(se > 0, est / se, np.nan)
        order = list(range(1, k + 1)) + [0]
        tv = [float(t_all[i]) for i in order]
        pv = [t_two_sided_p(t, dof) if np.isfinite(t) else np.nan for t in tv]
    r2 = 1.0 - rss / tss if tss > 0 else np.nan
    return b0, coef, tv, pv, r2, rss / n if n else np.nan


def _fit_group(pdf: pd.DataFrame, max_iter: int) -> pd.DataFrame:
    spec_id = int(pdf["spec_id"].iloc[0])
    model_type = str(pdf["model_type"].iloc[0])
    x = np.vstack([np.asarray(v, dtype=float) for v in pdf["features"]])
    y = pdf["label"].to_numpy(dtype=float)
    none = [None]
    if model_type == "logistic":
        b0, coef, hist = logistic_newton(x, y, max_iter=max_iter)
        row = dict(intercept=b0, coefficients=[coef.tolist()], loss_history=[hist],
                   t_values=none, p_values=none, r2=None, mse=None)
    else:
        b0, coef, tv, pv, r2, mse = least_squares(x, y)
        clean = [[None if not np.isfinite(v) else float(v) for v in tv]]
        cleanp = [[None if not np.isfinite(v) else float(v) for v in pv]]
        row = dict(intercept=b0, coefficients=[coef.tolist()], loss_history=none,
                   t_values=clean, p_values=cleanp, r2=None if not np.isfinite(r2) else r2, mse=mse)
    return pd.DataFrame({"spec_id": [spec_id], "model_type": [model_type], "n": [len(y)], **row})[FIT_SCHEMA.fieldNames()]


def fit_per_group(rows: DataFrame, max_iter: int = 100) -> DataFrame:
    """Fit one model per ``spec_id`` from rows with ``model_type``, ``label`` and a ``features`` array."""
    ship_package(rows.sparkSession)
    return (rows.select("spec_id", "model_type", "label", "features")
            .groupBy("spec_id").applyInPandas(lambda pdf: _fit_group(pdf, max_iter), FIT_SCHEMA))


def margin(coefficients: Column, intercept: Column, features: Column) -> Column:
    """``intercept + sum(coefficients * features)``, summed in input order."""
    dot = F.aggregate(F.zip_with(coefficients, features, lambda c, v: c * v), F.lit(0.0), lambda acc, v: acc + v)
    return intercept + dot


def score(model_type: Column, m: Column) -> Column:
    """Probability of label 1 for logistic models, the fitted value for linear ones."""
    return F.when(model_type == "logistic", 1.0 / (1.0 + F.exp(-m))).otherwise(m)


def predicted_class(model_type: Column, s: Column) -> Column:
    return F.when(model_type == "logistic", F.when(s > 0.5, 1.0).otherwise(0.0)).otherwise(s)
