"""Student t tail probabilities, for regression p-values.

The density is integrated from ``|t|`` to infinity by the trapezoidal rule after
the double-exponential substitution ``u = |t| + exp(pi/2 sinh(s))``. All terms
are positive, so small probabilities keep their relative accuracy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


STEP = 1 / 64
NODES = np.arange(-5, 5 + STEP, STEP)
OFFSETS = np.exp(np.pi / 2 * np.sinh(NODES))
WEIGHTS = STEP * np.pi / 2 * np.cosh(NODES) * OFFSETS


def two_sided_p(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Probability that ``|T| >= |t|`` for each pair; NaN where either is NaN or ``df <= 0``."""
    out = np.full(len(t), np.nan)
    out[np.isinf(t) & (df > 0)] = 0.0
    for n in np.unique(df[np.isfinite(t) & (df > 0)]):
        at = np.flatnonzero(np.isfinite(t) & (df == n))
        scale = math.lgamma((n + 1) / 2) - math.lgamma(n / 2) - math.log(n * math.pi) / 2
        reach = np.abs(t[at])[:, None] + OFFSETS
        density = np.exp(scale - (n + 1) / 2 * np.log1p((reach / math.sqrt(n)) ** 2))
        out[at] = np.minimum(2 * (density * WEIGHTS).sum(axis=1), 1.0)
    return out


def t_two_sided_p(t: float, df: float) -> float:
    """Probability that ``|T| >= |t|`` for Student's t with ``df`` degrees of freedom."""
    return float(two_sided_p(np.array([t], float), np.array([df], float))[0])


def _p_values(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(two_sided_p(t.to_numpy(float), df.to_numpy(float)), dtype="float64")


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided p-value column; null where ``t`` or ``df`` is null or ``df <= 0``.

    Evaluated in Arrow batches; it only runs on per-group summaries.
    """
    from pricelab.session import ship_package
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    p = F.pandas_udf(_p_values, "double")(t.cast("double"), df.cast("double"))
    return F.when(t.isNotNull() & (df > 0), F.nanvl(p, F.lit(None).cast("double")))
