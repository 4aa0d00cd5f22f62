"""Per-symbol date coverage, trading-day gaps, backfill plans, longer intervals and calendar parts of stored dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.functions.dates import calendar_columns
from pricelab.functions.symbols import vendor_key
from pricelab.session import broadcast_if_small
from pricelab.sources.prices import DateLike, as_date


def date_coverage(bars: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per symbol: first and last dates, and whether they cover ``[start, end)``.

    Only the first and last dates count; gaps inside do not.
    """
    s, e = as_date(start), as_date(end)
    spans = bars.groupBy("symbol").agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))
    covered = (F.col("min_date") <= F.lit(s)) & (F.date_add("max_date", 1) >= F.lit(e))
    return spans.withColumn("covered", covered)


def missing_weekdays(bars: DataFrame) -> DataFrame:
    """Monday-to-Friday dates strictly inside each symbol's stored span with no row.

    The candidate days of a symbol are bounded by its span, so the expansion
    grows with the calendar, not with the number of stored rows.
    """
    keys = bars.select("symbol", "date").distinct()
    spans = keys.groupBy("symbol").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = (spans.where(F.datediff("_hi", "_lo") >= 2)
            .select("symbol", F.explode(F.sequence(F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias("date"))
            .where(F.weekday("date") < 5))
    return days.join(keys, ["symbol", "date"], "left_anti")


def stored_calendar(bars: DataFrame) -> DataFrame:
    """Calendar parts of every distinct stored date."""
    dates = bars.select("date").distinct()
    return calendar_columns(dates).select("date", "year", "month", "day", "weekday",
                                          "next_day", "previous_day", "date_key")


def backfill_plan(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """(symbol, year, vendor_symbol, expected, stored, missing) for each year in which an instrument lacks bars.

    Bars are expected from the listing to the last stored date of any symbol or the
    day before the delisting: for pairs on weekdays, for others on dates that hold
    a bar of any instrument that is not a pair. So holidays are learnt from the
    table itself. An instrument's expected days are bounded by the calendar.
    """
    held = bars.select("symbol", "date").where("date is not null").distinct()
    pair = F.coalesce(F.col("kind") == "fx", F.lit(False))
    listed = instruments.select("symbol", pair.alias("pair"), "listed_on", "delisted_on").distinct()
    open_days = held.join(broadcast_if_small(listed.where(~F.col("pair")).select("symbol").distinct()), "symbol", "left_semi").select("date").distinct()
    last = held.agg(F.max("date")).first()[0]
    until = F.least(F.lit(last).cast("date"), F.date_sub("delisted_on", 1))
    # A small table yields thousands of days per row, so its rows are dealt out before and stay apart.
    tasks = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = (listed.repartition(tasks, "symbol").withColumn("until", until).where("listed_on <= until")
            .select("symbol", "pair", F.explode(F.sequence("listed_on", "until")).alias("date")))
    due = (days.join(broadcast_if_small(open_days.withColumn("open", F.lit(True))), "date", "left")
           .where(F.when(F.col("pair"), F.weekday("date") < 5).otherwise(F.col("open"))).select("symbol", "pair", "date").distinct())
    found = due.join(held.withColumn("held", F.lit(1)), ["symbol", "date"], "left")
    counts = found.groupBy("symbol", "pair", F.year("date").alias("year")).agg(F.count("*").alias("expected"), F.count("held").alias("stored"))
    return counts.where("stored < expected").select("symbol", "year", vendor_key(F.col("symbol"), F.col("pair")).alias("vendor_symbol"),
                                                    "expected", "stored", (F.col("expected") - F.col("stored")).alias("missing"))


def interval_bars(bars: DataFrame) -> DataFrame:
    """Weekly and monthly bars of each symbol from daily ones, one per (symbol, date).

    First and last prices are picked by date inside one aggregate, which Spark
    combines before the shuffle. NaN highs and lows are left out.
    """
    number = {c: F.nanvl(c, F.lit(None).cast("double")) for c in ("high", "low")}
    periods = F.array(*[F.struct(F.lit(name).alias("interval"), F.trunc("date", unit).alias("period_start"))
                        for name, unit in (("weekly", "week"), ("monthly", "month"))])
    return (bars.where("date is not null").select("*", F.inline(periods)).groupBy("symbol", "interval", "period_start")
            .agg(F.min_by("open", "date").alias("open"), F.max(number["high"]).alias("high"), F.min(number["low"]).alias("low"),
                 F.max_by("close", "date").alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("bars")))
