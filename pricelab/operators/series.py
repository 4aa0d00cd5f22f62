"""Labels, moving averages, returns and joined security prices of a time series.

A series is the rows of one key (a symbol, or a model split) in date order;
offsets count rows, not calendar days. Every window is partitioned by the key,
so series are processed in parallel and never gathered on one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelab.functions.guarded import simple_return
from pricelab.session import broadcast_within
from pricelab.settings import WINDOWS


def series_window(keys: Sequence[str] = ("symbol",), order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def label_columns(price: str, horizon: int | Column | Iterable[int],
                  keys: Sequence[str] = ("symbol",), order: str = "date",
                  horizons: Iterable[int] | None = None) -> dict[str, Column]:
    """Window columns ``_ahead`` (price ``h`` rows later) and ``_has_ahead``.

    ``horizon`` is a fixed number, or a column holding each row's horizon; then
    ``horizons`` lists the values it can take, since window offsets are literals.
    """
    w = series_window(keys, order)
    if isinstance(horizon, int):
        return {"_ahead": F.lead(price, horizon).over(w),
                "_has_ahead": F.lead(F.lit(True), horizon).over(w).isNotNull()}
    ahead = F.lit(None).cast("double")
    has = F.lit(False)
    for h in sorted(set(horizons or [])):
        ahead = F.when(horizon == h, F.lead(price, h).over(w)).otherwise(ahead)
        has = F.when(horizon == h, F.lead(F.lit(True), h).over(w).isNotNull()).otherwise(has)
    return {"_ahead": ahead, "_has_ahead": has}


def finish_label(df: DataFrame, price: str = "open", label: str = "label") -> DataFrame:
    """Keep rows that have a row ``h`` ahead and label them 1.0 when its price is strictly higher."""
    return (df.where(F.col("_has_ahead"))
            .withColumn(label, F.when(F.col("_ahead") > F.col(price), 1.0).otherwise(0.0))
            .drop("_ahead", "_has_ahead"))


def direction_label(df: DataFrame, horizon: int = 14, price: str = "open",
                    keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Label each row 1.0 when the price ``horizon`` rows later is strictly higher, else 0.0.

    A tie is 0.0. The last ``horizon`` rows of each series have no such row and are dropped.
    """
    return finish_label(df.withColumns(label_columns(price, horizon, keys, order)), price)


def moving_average(df: DataFrame, col: str, windows: Iterable[int] = WINDOWS,
                   keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Add ``{col}_sma_{h}``: the mean over this row and the ``h-1`` before it.

    Early rows use the rows that exist; a null takes a slot but is left out of
    the mean, and an all-null frame gives null.
    """
    w = series_window(keys, order)
    return df.withColumns({f"{col}_sma_{h}": F.avg(col).over(w.rowsBetween(1 - h, 0)) for h in windows})


def returns(df: DataFrame, col: str, windows: Iterable[int] = WINDOWS,
            keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Add ``{col}_rets_{h}``: ``(x - x[h rows back]) / x[h rows back]``.

    Null for the first ``h`` rows of a series, for a null operand and for a zero base.
    """
    w = series_window(keys, order)
    return df.withColumns({f"{col}_rets_{h}": simple_return(F.col(col), F.lag(col, h).over(w))
                           for h in windows})


def security_features(df: DataFrame, base: str, windows: Iterable[int] = WINDOWS,
                      keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Add the averages of ``base`` and the returns of each average.

    Both run on the calendar of ``df``'s own series, after the security's price
    has been joined in.
    """
    windows = list(windows)
    df = moving_average(df, base, windows, keys, order)
    w = series_window(keys, order)
    cols = {}
    for h in windows:
        avg = f"{base}_sma_{h}"
        for k in windows:
            cols[f"{avg}_rets_{k}"] = simple_return(F.col(avg), F.lag(avg, k).over(w))
    return df.withColumns(cols)


def attach_security_price(df: DataFrame, bars: DataFrame, security: str,
                          price: str = "open", alias: str | None = None,
                          max_days: int | None = None) -> DataFrame:
    """Left-join another symbol's price for the same date; a date it did not trade gives null.

    ``bars`` must hold at most one row per (symbol, date), so the join never
    adds rows. The security's series then has at most one row per calendar day:
    ``max_days`` (the length of the date range) bounds it, and it is broadcast
    within that bound; with no bound its size is checked first.
    """
    alias = alias or f"{security}_{price}"
    sec = bars.where(F.col("symbol") == F.lit(security)).select("date", F.col(price).alias(alias))
    return df.join(broadcast_within(sec, max_days), "date", "left")
