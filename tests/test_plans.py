"""Physical plans: no single-task windows, no row-at-a-time Python, pruned scans."""

import datetime as dt

from pricelab import jobs, session
from pricelab.operators import binning, curves
from pricelab.plans import matrix
from pricelab.schemas import PRICE_SCHEMA
from pricelab.sources.prices import stored_range
from pricelab.sources.tables import read_table
from tests.frames import data_dir, same_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_matrix_plan_is_partitioned_and_jvm_side(spark):
    plan = _plan(jobs.design_matrix(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "hashpartitioning(symbol" in plan


def test_ranged_scan_prunes_year_partitions(spark):
    path = session.fresh_dir(spark, "years")
    jobs.table_write(spark, data_dir("sf0.001"), out_path=path).count()
    df = stored_range(read_table(spark, path, PRICE_SCHEMA), "2020-01-01", "2021-01-01")
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "year#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.symbol_series(spark, data_dir("sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split(",")[0] if "ReadSchema: " in plan else plan
    assert "high" not in plan.split("ReadSchema: ")[1].split("\n")[0]


def test_correlation_has_no_pair_explosion(spark):
    plan = _plan(jobs.feature_correlation(spark, data_dir("sf0.001")))
    assert "Generate" not in plan and "MapInPandas" in plan


def test_feature_screens_work_on_one_row_per_bar(spark):
    d = data_dir("sf0.001")
    for job in (jobs.feature_roc_screen, jobs.bin_stats, jobs.woe_table, jobs.feature_linearity, jobs.approx_equal_bins,
                jobs.equal_frequency_bins):
        assert "Generate" not in _plan(job(spark, d)), job.__name__
    # Only the pairs of target and security are listed.
    assert _plan(jobs.security_screen(spark, d)).count("Generate explode") == 1
    assert "Window" not in _plan(jobs.feature_sweep(spark, d))


def test_the_features_of_a_screened_pair_stay_in_its_task(spark):
    plan = _plan(jobs.security_screen(spark, data_dir("sf0.001")))
    assert "open_sma" not in plan and "REPARTITION_BY_NUM" in plan


def test_bins_are_counted_where_they_are_found(spark):
    d = data_dir("sf0.001")
    for job in (jobs.bin_stats, jobs.bin_class_counts, jobs.woe_table, jobs.woe_linear_fit, jobs.feature_linearity, jobs.woe_screen_panel):
        above = _plan(job(spark, d)).split("FlatMapGroupsInArrow")[0]
        assert "value#" not in above, job.__name__


def test_expected_days_are_dealt_out_before_they_are_listed(spark):
    assert "REPARTITION_BY_NUM" in _plan(jobs.backfill_plan(spark, data_dir("sf0.001")))


def test_features_of_a_series_are_screened_as_in_long_form(spark):
    # Made-up values with ties, zeros of both signs and a series of one class.
    rows = spark.createDataFrame([(s, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(s == "one" or i % 3 == 0), float(i % 5), -0.0 if i % 2 else 0.0)
                                  for s in ("two", "one") for i in range(43)], "symbol string, date date, label double, a double, b double")
    long, keys = matrix.unpivot_features(rows, ["a", "b"]), ("symbol", "feature")
    columns = ["symbol", "feature", "date", "bin"]
    pairs = [(binning.feature_bins(rows, ["symbol"], ["a", "b"]).select(columns), binning.equal_frequency_bins(long, keys).select(columns)),
             *[(binning.feature_bin_summary(rows, ["symbol"], ["a", "b"], k),
                binning.bin_summary(binning.equal_frequency_bins(long, keys, k), keys)) for k in (20, 50)],
             (curves.feature_roc_areas(rows, ["symbol"], ["a", "b"]), curves.roc_areas(long.withColumnRenamed("value", "score"), keys)),
             (binning.feature_bin_uppers(rows, ["symbol"], ["a", "b"]), binning.approx_bin_uppers(long, keys))]
    for got, want in pairs:
        assert same_rows(got.toPandas(), want.toPandas()) is None
