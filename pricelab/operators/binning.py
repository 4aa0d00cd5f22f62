"""Equal-frequency bins and weight of evidence of a feature against a binary label.

Input is long form: key columns, ``date``, ``value`` and ``label`` (0.0 or 1.0).
A group is one combination of the key columns, e.g. (symbol, feature). Bins are
also found from one row per date with a column for each feature.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelab.operators.grouped import per_series
from pricelab.settings import WOE_BINS


def _int_div(a: Column, b: Column) -> Column:
    return F.floor(a / b).cast("int")


def equal_frequency_bins(long: DataFrame, keys: Sequence[str], k: int = WOE_BINS,
                         order: Sequence[str] = ("value", "date")) -> DataFrame:
    """Add ``bin`` in 1..k by ascending rank within each group, ties broken by ``order``.

    With ``n`` rows, zero-based rank ``i`` and ``q, r = divmod(n, k)``, the first
    ``r`` bins hold ``q + 1`` rows and the rest ``q``; equal values may straddle
    bins. With fewer than ``k`` rows the bins run 1..n. A group is one feature of
    one series, so its rows are bounded by the series' calendar.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    i = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    out = long.withColumns({"_i": i, "_n": n})
    q = _int_div(F.col("_n"), F.lit(k))
    r = F.col("_n") - q * k
    big = r * (q + 1)
    bin_ = F.when(F.col("_i") < big, _int_div(F.col("_i"), q + 1) + 1) \
            .otherwise(r + _int_div(F.col("_i") - big, F.greatest(q, F.lit(1))) + 1)
    return out.withColumn("bin", bin_.cast("int")).drop("_i", "_n")


def feature_bins(rows: DataFrame, keys: Sequence[str], features: Sequence[str], k: int = WOE_BINS) -> DataFrame:
    """:func:`equal_frequency_bins` of every feature of each series, from rows with a column per feature.

    Gives (keys, feature, date, label, value, bin). The features hold no nulls.
    """
    def run(series: pa.Table, values: np.ndarray) -> dict:
        n = series.num_rows
        by_date = np.argsort(series["date"].cast(pa.int32()).to_numpy(), kind="stable")
        values, i, (q, r) = values[:, by_date], np.arange(n), divmod(n, k)
        big = r * (q + 1)
        of_rank = np.where(i < big, i // (q + 1) + 1, r + (i - big) // max(q, 1) + 1).astype(np.int32)
        bins = np.empty(values.shape, np.int32)
        np.put_along_axis(bins, np.argsort(values, axis=1, kind="stable"), of_rank[None, :], axis=1)
        every = pa.array(np.tile(by_date, len(values)))
        return {"date": series["date"].combine_chunks().take(every), "label": series["label"].combine_chunks().take(every),
                "value": values.ravel(), "bin": bins.ravel()}

    return per_series(rows, keys, features, run, "date date, label double, value double, bin int", ("date", "label"))


def feature_bin_summary(rows: DataFrame, keys: Sequence[str], features: Sequence[str], k: int = WOE_BINS) -> DataFrame:
    """:func:`bin_summary` of :func:`feature_bins`, counted where the bins are found, so only bins leave the task."""
    def run(series: pa.Table, values: np.ndarray) -> dict:
        by_date = np.argsort(series["date"].cast(pa.int32()).to_numpy(), kind="stable")
        values, (q, r) = values[:, by_date], divmod(series.num_rows, k)
        size = np.array([q + 1] * r + [q] * (k - r if q else 0))
        last = size.cumsum() - 1
        first = last - size + 1
        ranked = np.argsort(values, axis=1, kind="stable")
        values, label = np.take_along_axis(values, ranked, axis=1), series["label"].to_numpy()[by_date][ranked]
        bi, gi = (np.add.reduceat(label == of, first, axis=1, dtype=np.int64).ravel() for of in (0.0, 1.0))
        return {"bin": np.tile(np.arange(1, len(size) + 1, dtype=np.int32), len(values)), "min": values[:, first].ravel(),
                "max": values[:, last].ravel(), "size": np.tile(size, len(values)), "bi": bi, "gi": gi}

    return per_series(rows, keys, features, run, "bin int, min double, max double, size long, bi long, gi long", ("date", "label"))


def bin_summary(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per bin: min, max, size and the counts of label 0.0 (``bi``) and 1.0 (``gi``).

    Bins that are summarised already (see :func:`feature_bin_summary`) are returned as they are.
    """
    if "size" in binned.columns:
        return binned
    return (binned.groupBy(*keys, "bin")
            .agg(F.min("value").alias("min"), F.max("value").alias("max"),
                 F.count(F.lit(1)).alias("size"),
                 F.count_if(F.col("label") == 0.0).alias("bi"),
                 F.count_if(F.col("label") == 1.0).alias("gi")))


def bin_stats(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    return bin_summary(binned, keys).select(*keys, "bin", "min", "max", "size")


def bin_class_counts(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label counts per bin, keeping only bins that hold both classes."""
    s = bin_summary(binned, keys)
    return s.where((F.col("bi") > 0) & (F.col("gi") > 0)).select(*keys, "bin", "bi", "gi")


def _weighed(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`bin_summary` with group totals and the weight of evidence, null for bins that lack a class."""
    g = Window.partitionBy(*keys)
    s = bin_summary(binned, keys).withColumns({"b": F.sum("bi").over(g), "g": F.sum("gi").over(g)})
    odds = F.when((F.col("bi") > 0) & (F.col("gi") > 0), F.try_divide("bi", "gi"))
    compat_den = F.floor(F.try_divide("g", "b"))
    return s.withColumns({"woe": F.ln(F.try_divide(odds, F.try_divide("b", "g"))),
                          "woe_compat": F.when(compat_den > 0, F.ln(F.try_divide(odds, compat_den)))})


def woe_table(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weight of evidence of each bin: ``ln((bi/gi) / (N0/N1))``.

    ``N0`` and ``N1`` count label 0.0 and 1.0 over all bins of the group, so they
    include bins dropped for lacking a class; the remaining bins keep their
    numbers. ``woe_compat`` divides by the integer quotient ``N1 div N0`` instead,
    null when that is zero; it differs from ``woe`` by a constant per group.
    """
    return (_weighed(binned, keys).where((F.col("bi") > 0) & (F.col("gi") > 0))
            .select(*keys, "bin", "min", "max", "size", "bi", "gi", "b", "g", "woe", "woe_compat"))


def woe_linear_fit(woe: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unweighted least squares of ``woe`` on ``bin`` per group.

    slope, intercept and mse are null with fewer than two distinct bins; r2 is
    also null when woe is constant. mse is the mean squared residual.
    """
    y, x = F.col("woe"), F.col("bin").cast("double")
    fit = woe.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"), F.regr_sxy(y, x).alias("_sxy"))
    sxx, syy, sxy = F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    rss = F.greatest(syy - F.try_divide(sxy * sxy, sxx), F.lit(0.0))
    return (fit.withColumn("r2", F.when((sxx > 0) & (syy > 0), F.try_divide(sxy * sxy, sxx * syy)))
            .withColumn("mse", F.when(sxx > 0, rss / F.col("n")))
            .select(*keys, "slope", "intercept", "r2", "mse", "n"))


def feature_linearity(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """R-squared of the woe line for every group, null when the group has no woe rows."""
    return woe_linear_fit(_weighed(binned, keys), keys).select(*keys, F.col("r2").alias("rsquared"))


def approx_bin_uppers(long: DataFrame, keys: Sequence[str], k: int = WOE_BINS,
                      accuracy: int = 10_000) -> DataFrame:
    """Approximate upper value of each of ``k`` equal-frequency bins per group.

    Uses a mergeable quantile sketch, so groups of any size are summarised
    without sorting them; bin ``k`` is the group maximum.
    """
    probs = F.array(*[F.lit(b / k) for b in range(1, k + 1)])
    q = long.groupBy(*keys).agg(F.percentile_approx("value", probs, accuracy).alias("_u"),
                                F.max("value").alias("_max"))
    out = q.select(*keys, F.posexplode("_u").alias("_p", "upper"), "_max")
    return out.select(*keys, (F.col("_p") + 1).cast("int").alias("bin"),
                      F.when(F.col("_p") == k - 1, F.col("_max")).otherwise(F.col("upper")).alias("upper"))


def feature_bin_uppers(rows: DataFrame, keys: Sequence[str], features: Sequence[str], k: int = WOE_BINS) -> DataFrame:
    """:func:`approx_bin_uppers` of every feature of each series, from rows with a column per feature.

    A series is bounded by its calendar, so its values are sorted and the bounds are exact.
    """
    def run(series: pa.Table, values: np.ndarray) -> dict:
        bins = np.arange(1, k + 1)
        last = np.minimum(np.ceil(bins / k * values.shape[1]).astype(int), values.shape[1]) - 1
        return {"bin": np.tile(bins, len(values)).astype(np.int32), "upper": np.sort(values, axis=1)[:, last].ravel()}

    return per_series(rows, keys, features, run, "bin int, upper double")
