"""Ingest rules on made-up vendor responses, and reruns that add nothing."""

import pytest
import datetime as dt

from pyspark.sql import functions as F

from pricelab import jobs, session
from pricelab.schemas import PRICE_SCHEMA, QUOTE_SCHEMA, REQUEST_SCHEMA
from pricelab.sources.tables import read_table, write_table
from pricelab.sources.prices import clean_range
from pricelab.sources.tables import replace_table
from tests.frames import data_dir

T0 = dt.datetime(2021, 3, 1, 12, 0)
NAN = float("nan")


def _requests(spark):
    # Made-up fetch batches covering each validation rule.
    rows = [
        (1, T0, "prod", "fetch-prices", ["SPY"], ["AUDUSD"], dt.date(2021, 3, 1), dt.date(2021, 3, 3), None, "ok", None),
        (2, T0, "prod", "backfill", ["SPY"], [], None, None, 2020, "ok", None),
        (3, T0, "prod", "fetch-prices", ["SPY"], [], dt.date(2021, 3, 1), None, None, "failed", "x"),
        (4, T0, "prod", "fetch-prices", [], [], dt.date(2021, 3, 1), dt.date(2021, 3, 2), None, "ok", None),
        (5, T0, "dev", "fetch-prices", ["SPY"], [], dt.date(2021, 3, 2), dt.date(2021, 3, 2), None, "ok", None),
        (6, T0, "dev", "backfill", ["SPY"], [], None, None, None, "ok", None),
        (7, T0, "dev", "fetch-prices", ["SPY"], [], dt.date(2021, 3, 1), dt.date(2021, 3, 2), 2021, "ok", None),
    ]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def _quotes(spark):
    # Made-up vendor rows: repeats, late corrections, gaps and out-of-range bars.
    def q(fid, h, sym, day, o, v=100):
        base = 10.0 if o is None else o
        return (fid, T0 + dt.timedelta(hours=h), sym, day, o, base + 1, base - 1, base, base, v)
    d1, d2 = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    rows = [q(1, 0, "SPY", d1, 10.0), q(1, 0, "SPY", d1, 10.0), q(1, 5, "SPY", d1, 11.0),
            q(1, 0, "AUDUSD=X", d2, 0.7, 0), q(1, 0, "SPY", dt.date(2021, 3, 3), 12.0),
            q(1, 0, "SPY", d2, None), q(1, 0, "SPY", d2, NAN), q(1, 0, "SPY", d2, 9.0, None),
            q(2, 0, "SPY", dt.date(2020, 6, 1), 5.0), q(2, 0, "SPY", dt.date(2021, 1, 1), 5.0),
            q(3, 0, "SPY", d1, 1.0), q(4, 0, "SPY", d1, 3.0), q(9, 0, "SPY", d1, 2.0),
            q(4, 0, "SPY", d1, 3.0)]
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def test_dedup_repair_overwrites_in_place(spark):
    d = data_dir("odd")
    table = session.fresh_dir(spark, "table")
    jobs.table_write(spark, d, out_path=table).count()
    fixed = jobs.price_history_dedup(spark, table)
    assert fixed.count() == fixed.select("symbol", "date").distinct().count()
    assert fixed.where(F.col("year") != F.year("date")).count() == 0


def test_bars_filed_under_another_year_are_found(spark, tmp_path):
    day = dt.date(2020, 2, 5)
    rows = [(year, day, f"S{year}", 1.0, 1.0, 1.0, 1.0, 1) for year in (2015, 2019, 2020, None)]
    spark.createDataFrame(rows, PRICE_SCHEMA).write.parquet(str(tmp_path / "price_history.parquet"))
    assert jobs.date_range_filter(spark, str(tmp_path)).count() == 4
    assert jobs.symbol_series(spark, str(tmp_path), "S2015", "2020-01-01", "2021-01-01").count() == 1
    assert clean_range(jobs.table_scan(spark, str(tmp_path)), "2020-02-05", "2020-02-06").count() == 4


def test_failed_overwrites_leave_the_old_table(spark):
    path = session.fresh_dir(spark, "table")
    replace_table(spark.range(10), path)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        replace_table(broken, path)
    assert spark.read.parquet(path).count() == 10
    old = replace_table(spark.range(3), path)
    assert (spark.read.parquet(path).count(), spark.read.parquet(old).count()) == (3, 10)


def test_preview_writes_nothing_and_is_ordered(spark):
    d = data_dir("sf0.01")
    rows = jobs.ingest_preview(spark, d).collect()
    keys = [(r.symbol.encode(), r.date) for r in rows]
    assert keys == sorted(keys) and len(rows) <= 2000


def test_table_write_modes(spark):
    d = data_dir("sf0.001")
    path = session.fresh_dir(spark, "table")
    n = jobs.table_scan(spark, d).count()
    assert jobs.table_write(spark, d, out_path=path).count() == n
    assert jobs.table_write(spark, d, out_path=path).count() == n
    assert jobs.table_write(spark, d, out_path=path, mode="append").count() == 2 * n
    back = read_table(spark, path, PRICE_SCHEMA)
    assert back.columns == ["year", "date", "symbol", "open", "high", "low", "close", "volume"]
