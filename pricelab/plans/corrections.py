"""Corrections: stored bars take the vendor's latest values, and every change is kept in an audit table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.plans.ingest import PRICES, read_price_table
from pricelab.schemas import BAR_COLUMNS
from pricelab.session import cut_lineage
from pricelab.sources.prices import dedup_bars
from pricelab.sources.tables import replace_partitions, write_table

VALUES = [*PRICES, "volume"]
KEYS = ["symbol", "date"]


def differing_bars(bars: DataFrame, delivered: DataFrame) -> DataFrame:
    """(symbol, date, old_*, new_*) of bars that differ from their delivery in any price or the volume.

    Both sides hold one row per (symbol, date).
    """
    old = bars.select(*KEYS, *[F.col(c).alias(f"old_{c}") for c in VALUES])
    new = delivered.select(*KEYS, *[F.col(c).alias(f"new_{c}") for c in VALUES])
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return old.join(new, KEYS).where(~same)


def _years_to_rewrite(stored: DataFrame, changes: DataFrame) -> list[int | None]:
    """Partitions that hold corrected, repeated or misfiled bars, or that such a bar belongs to."""
    own = F.coalesce(F.year("date"), F.lit(-1))
    held = stored.groupBy(*KEYS).agg(F.count("*").alias("n"), F.collect_set(F.coalesce("year", F.lit(-1))).alias("years"))
    due = held.join(changes.select(*KEYS, F.lit(True).alias("changed")), KEYS, "left").where(
        F.col("changed") | (F.col("n") > 1) | (F.col("years") != F.array(own)))
    years = due.select(F.explode(F.array_union("years", F.array(own))).alias("year")).distinct().collect()
    return [None if r["year"] == -1 else r["year"] for r in years]


def correct_prices(spark: SparkSession, delivered: DataFrame, table_path: str, audit_path: str) -> DataFrame:
    """Give stored bars the values last delivered; return the table with ``corrected`` marking the changed ones.

    ``delivered`` holds one bar per (symbol, date). Bars it lacks stay as they are and
    bars the table lacks are not added. Repeated bars become one, filed under their
    date's year. Only years with such bars are rewritten. The old and new values
    go to ``audit_path``, one folder a run, in the same step that puts the new
    partitions in place: after a stop both are there or neither is.
    """
    stored = read_price_table(spark, table_path)
    changes = cut_lineage(differing_bars(dedup_bars(stored), delivered))
    years = _years_to_rewrite(stored, changes)
    if years:
        mark = uuid.uuid4().hex
        audit = f"{audit_path.rstrip('/')}.new-{mark}"
        write_table(changes, audit)
        held = F.coalesce("year", F.lit(-1)).isin([-1 if y is None else y for y in years])
        rows = dedup_bars(stored.where(held)).join(changes.withColumn("changed", F.lit(True)), KEYS, "left")
        fixed = rows.select(F.year("date").alias("year"), *KEYS, *[F.when(F.col("changed"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in VALUES])
        replace_partitions(fixed.select(*BAR_COLUMNS), table_path, "year", years, also=[(audit, f"{audit_path.rstrip('/')}/run={mark}")])
    marked = changes.select(*KEYS, F.lit(True).alias("corrected"))
    return (read_price_table(spark, table_path).join(marked, KEYS, "left")
            .select(*BAR_COLUMNS, F.coalesce("corrected", F.lit(False)).alias("corrected")))
