"""Least squares per group from one pass of stable co-moment aggregates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.functions.distributions import t_p_value, two_sided_p
from pricelab.functions.guarded import all_numbers
from pricelab.session import ship_package

#: Share of a column's squares that must be left once the other columns explain it; below it the columns are dependent.
LEAST_OWN_SHARE = 1e-12


def simple_regression(df: DataFrame, keys: Sequence[str], y: str, x: str, min_rows: int = 3) -> DataFrame:
    """Per group: least squares of ``y`` on ``x`` with intercept and its full report.

    slope, intercept, r2, mse (RSS / n), rmse, t statistics over standard errors
    with residual variance RSS / (n - 2), two-sided p-values from Student t with
    n - 2 degrees of freedom, and n. Groups with constant ``x`` or fewer than
    ``min_rows`` rows are left out.
    """
    Y, X = F.col(y), F.col(x)
    s = df.groupBy(*keys).agg(
        F.regr_count(Y, X).alias("n"), F.regr_sxx(Y, X).alias("_sxx"), F.regr_syy(Y, X).alias("_syy"),
        F.regr_sxy(Y, X).alias("_sxy"), F.regr_avgx(Y, X).alias("_mx"), F.regr_avgy(Y, X).alias("_my"))
    s = s.where((F.col("n") >= min_rows) & (F.col("_sxx") > 0))
    slope = F.try_divide(F.col("_sxy"), F.col("_sxx"))
    s = s.withColumns({"slope": slope, "intercept": F.col("_my") - slope * F.col("_mx")})
    rss = F.greatest(F.col("_syy") - F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx")), F.lit(0.0))
    s = s.withColumn("_rss", rss)
    s2 = F.col("_rss") / (F.col("n") - 2)
    se_slope = F.sqrt(F.try_divide(s2, F.col("_sxx")))
    se_int = F.sqrt(s2 * (1.0 / F.col("n") + F.try_divide(F.col("_mx") * F.col("_mx"), F.col("_sxx"))))
    s = s.withColumns({
        "r2": 1.0 - F.try_divide(F.col("_rss"), F.col("_syy")),
        "mse": F.col("_rss") / F.col("n"),
        "t_slope": F.try_divide(F.col("slope"), se_slope),
        "t_intercept": F.try_divide(F.col("intercept"), se_int)})
    s = s.withColumns({"rmse": F.sqrt("mse"),
                       "p_slope": t_p_value(F.col("t_slope"), F.col("n") - 2),
                       "p_intercept": t_p_value(F.col("t_intercept"), F.col("n") - 2)})
    return s.select(*keys, "slope", "intercept", "r2", "mse", "rmse", "t_slope", "t_intercept",
                    "p_slope", "p_intercept", "n")


def solve_moments(products: np.ndarray, n: int, centred: np.ndarray | None = None) -> tuple | None:
    """Least squares of the last column on the others, from the matrix of their summed products.

    With ``centred``, the columns' means, the products are about the means and an
    intercept is fitted, as the last coefficient. Returns coefficients, t values,
    residual squares and total squares, or None for too few rows or dependent
    columns.
    """
    inputs, xy, yy = products[:-1, :-1], products[:-1, -1], products[-1, -1]
    size, terms = np.sqrt(np.diag(inputs)), len(inputs) + (centred is not None)
    if n <= terms or not size.all():
        return None
    scaled = inputs / np.outer(size, size)
    if np.linalg.eigvalsh(scaled)[0] < LEAST_OWN_SHARE:
        return None
    inverse = np.linalg.inv(scaled) / np.outer(size, size)
    coefficients = np.linalg.solve(scaled, xy / size) / size
    residual = max(yy - coefficients @ xy, 0.0)
    spread = np.diag(inverse)
    if centred is not None:
        means = centred[:-1]
        coefficients = np.append(coefficients, centred[-1] - coefficients @ means)
        spread = np.append(spread, 1 / n + means @ inverse @ means)
    with np.errstate(divide="ignore", invalid="ignore"):
        return coefficients, coefficients / np.sqrt(residual / (n - terms) * spread), residual, yy


def least_squares(df: DataFrame, keys: Sequence[str], y: str, xs: Sequence[str], intercepts: Sequence[bool] = (True,)) -> DataFrame:
    """Per group, least squares of ``y`` on the columns ``xs``, once for each choice in ``intercepts``.

    One row per group, choice and term: coefficient, t_value, p_value (two-sided,
    Student t), and the fit's r2, mse, rmse and n. Without an intercept r2 compares
    with squares about zero. Rows with a null or NaN in these columns are left out.
    Groups with no more rows than terms, or with dependent columns, have no fit.
    All choices share one aggregate of means and covariances, which Spark merges
    across tasks; only one row per group is solved in Python.
    """
    ship_package(df.sparkSession)
    columns, keys = [*xs, y], list(keys)
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    moments = df.where(all_numbers(columns)).groupBy(*keys).agg(
        F.count("*").alias("_n"), F.array(*[F.avg(c) for c in columns]).alias("_means"),
        F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).alias("_covariances"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                n, means, about_means = row["_n"], np.asarray(row["_means"], float), np.zeros((len(columns), len(columns)))
                for (i, j), value in zip(pairs, row["_covariances"]):
                    about_means[i, j] = about_means[j, i] = value * n
                for intercept in intercepts:
                    fit = solve_moments(about_means, n, means) if intercept else solve_moments(about_means + n * np.outer(means, means), n)
                    if fit is None:
                        continue
                    coefficients, t_values, residual, total = fit
                    freedom = np.full(len(t_values), float(n - len(t_values)))
                    yield pd.DataFrame({
                        **{k: [row[k]] * len(t_values) for k in keys}, "fit_intercept": intercept, "term": [*xs, "intercept"][:len(t_values)],
                        "coefficient": coefficients, "t_value": t_values, "p_value": two_sided_p(t_values, freedom).round(9),
                        "r2": 1 - residual / total if total else np.nan, "mse": residual / n, "rmse": np.sqrt(residual / n), "n": n})

    kinds = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    return moments.mapInPandas(run, f"{kinds}, fit_intercept boolean, term string, coefficient double, t_value double, p_value double, "
                                    "r2 double, mse double, rmse double, n long")
