"""Results do not depend on row order or partitioning, and features never look ahead."""

import datetime as dt

from pyspark.sql import functions as F

from pricelab.plans import matrix
from pricelab.sources.tables import load
from tests.frames import data_dir, same_rows


def _bars(spark):
    return load(spark, data_dir("sf0.001"), "price_history")


def test_matrix_ignores_partitioning(spark):
    b = _bars(spark)
    a = matrix.design_matrix(b).toPandas()
    shuffled = b.repartition(13, F.rand(seed=7))
    c = matrix.design_matrix(shuffled).toPandas()
    assert same_rows(a, c, rel=0, abs_=0) is None


def test_future_prices_change_no_earlier_feature(spark):
    b = _bars(spark)
    cut = dt.date(2015, 6, 1)
    changed = b.withColumn("open", F.when(F.col("date") >= F.lit(cut), F.col("open") * 3).otherwise(F.col("open")))
    names = ["symbol", "date"] + [c for c in matrix.design_matrix(b).columns if c.startswith("SPY_")]
    a = matrix.design_matrix(b).where(F.col("date") < F.lit(cut)).select(*names).toPandas()
    c = matrix.design_matrix(changed).where(F.col("date") < F.lit(cut)).select(*names).toPandas()
    assert same_rows(a, c, rel=0, abs_=0) is None


def test_adding_a_target_changes_no_other_rows(spark):
    b = _bars(spark)
    extra = b.where(F.col("symbol") == "AUDUSD").withColumn("symbol", F.lit("NEWUSD"))
    a = matrix.design_matrix(b).toPandas()
    c = matrix.design_matrix(b.unionByName(extra)).where(F.col("symbol") != "NEWUSD").toPandas()
    assert same_rows(a, c, rel=0, abs_=0) is None


def test_dedup_is_idempotent(spark):
    from pricelab.sources.prices import dedup_bars
    b = load(spark, data_dir("odd"), "price_history")
    once = dedup_bars(b).toPandas()
    twice = dedup_bars(dedup_bars(b)).toPandas()
    assert same_rows(once, twice, rel=0, abs_=0) is None


def test_matrix_rejects_a_join_that_adds_rows(spark):
    import pytest
    b = _bars(spark)
    spy_twice = b.where(F.col("symbol") == "SPY").limit(5)
    with pytest.raises(Exception, match="changed when joining SPY"):
        matrix.design_matrix(b.unionByName(spy_twice), deduplicate=False).count()
    assert matrix.design_matrix(b.unionByName(spy_twice)).count() == matrix.design_matrix(b).count()
