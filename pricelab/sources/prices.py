"""The stored bar table: one long table of all symbols, partitioned by year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def dedup_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, date): among repeats keep the row that sorts first by
    open, high, low, close, volume.

    Rows equal in all five values can still disagree on ``year``; the copy whose
    year matches its date wins, since the year is the storage partition of the date.

    A hash aggregate on (symbol, date) combines repeats map-side and spreads a
    symbol's rows over many tasks, so a symbol holding most of the table does
    not land on one task; afterwards a symbol has at most one row per day.
    """
    misfiled = F.col("year") != F.year("date")
    first = F.min(F.struct("open", "high", "low", "close", "volume", misfiled.alias("_bad"), "year")).alias("_b")
    return (bars.groupBy("symbol", "date").agg(first)
            .select(F.col("_b.year").alias("year"), "date", "symbol",
                    *[F.col(f"_b.{c}").alias(c) for c in ("open", "high", "low", "close", "volume")]))


def in_range(df: DataFrame, start: DateLike | None, end: DateLike | None, date_col: str = "date") -> DataFrame:
    """Rows with ``start <= date < end``; either bound may be open.

    Only the date counts: a bar can be filed under another year than its own.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col(date_col) < F.lit(as_date(end)))
    return df.where(cond)


def stored_range(bars: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    """:func:`in_range` on a year-partitioned table, reading only the years that hold such rows.

    The years are looked up by date first, from two columns, so bars filed
    under another year are found and all other partitions are skipped.
    """
    rows = in_range(bars, start, end)
    years = [r["year"] for r in rows.select("year").distinct().collect()]
    held = F.col("year").isin([y for y in years if y is not None])
    return rows.where(held | F.col("year").isNull() if None in years else held)


def clean_range(bars: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    """Deduplicated bars in ``[start, end)``; the range is applied before deduplication."""
    return dedup_bars(in_range(bars, start, end))


def symbol_series(bars: DataFrame, symbol: str, start: DateLike | None = None,
                  end: DateLike | None = None, price: str = "open",
                  alias: str | None = None) -> DataFrame:
    """One symbol's rows in a range reduced to the date and a renamed price."""
    rows = in_range(bars.where(F.col("symbol") == F.lit(symbol)), start, end)
    return rows.select("date", F.col(price).alias(alias or f"{symbol}_{price}"))
