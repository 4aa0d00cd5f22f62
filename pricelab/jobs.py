"""Job functions: each reads the stored tables from a folder and returns one result.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
tables as ``name.parquet``. Parameters that a job needs beyond the tables have
defaults and can be passed by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab import session
from pricelab.functions.dates import whole_days_between, year_start
from pricelab.functions.symbols import plain_symbol, vendor_key
from pricelab.operators import binning, categories, correlation, curves, regression, series
from pricelab.plans import calendar, corrections, custom, forecast, matrix, runs, screen, splits, storage
from pricelab.plans import ingest as ingest_plan
from pricelab.plans import models as models_plan
from pricelab.plans import specs as specs_plan
from pricelab.schemas import BAR_COLUMNS, PRICE_SCHEMA
from pricelab.settings import FX_SUFFIX, HORIZON, SECURITY, WINDOWS, feature_names
from pricelab.sources import prices, tables
from pricelab.streaming import quotes as stream_jobs


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "price_history")


def _clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.dedup_bars(_bars(spark, tables_dir))


# --- stored bars -------------------------------------------------------------

def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored bars, read with the declared schema."""
    return _bars(spark, tables_dir)


def date_range_filter(spark: SparkSession, tables_dir: str, start="2020-01-01",
                      end="2021-01-01") -> DataFrame:
    """Stored bars with ``start <= date < end``, repeats kept."""
    return prices.stored_range(_bars(spark, tables_dir), start, end)


def symbol_series(spark: SparkSession, tables_dir: str, symbol: str = SECURITY,
                  start="2015-01-01", end="2020-01-01") -> DataFrame:
    """One symbol's stored opens in a range, as ``date`` and ``{symbol}_open``."""
    return prices.symbol_series(_bars(spark, tables_dir), symbol, start, end)


def date_coverage(spark: SparkSession, tables_dir: str, start="2019-01-01",
                  end="2022-01-01") -> DataFrame:
    """Whether each symbol's first and last stored dates cover ``[start, end)``."""
    return calendar.date_coverage(_bars(spark, tables_dir), start, end)


def missing_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays inside each symbol's stored span with no stored bar."""
    return calendar.missing_weekdays(_bars(spark, tables_dir))


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols and years that a backfill must request to complete the stored bars."""
    return calendar.backfill_plan(tables.load(spark, tables_dir, "instruments"), _bars(spark, tables_dir))


def interval_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly bars of every symbol, built from the daily ones."""
    return calendar.interval_bars(_clean_bars(spark, tables_dir))


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts, neighbouring days and a yyyyMMdd key of every stored date."""
    return calendar.stored_calendar(_bars(spark, tables_dir))


# --- series operators -----------------------------------------------------------

def direction_label(spark: SparkSession, tables_dir: str, start="2008-01-01",
                    end="2023-01-01", horizon: int = HORIZON) -> DataFrame:
    """Every symbol's bars in range labelled by the direction of the open ``horizon`` rows on."""
    b = prices.clean_range(_bars(spark, tables_dir), start, end)
    return series.direction_label(b, horizon).select(*BAR_COLUMNS, "label")


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing moving averages of each symbol's open."""
    b = _clean_bars(spark, tables_dir).select("symbol", "date", "open")
    out = series.moving_average(b, "open", WINDOWS)
    return out.select("symbol", "date", *[f"open_sma_{h}" for h in WINDOWS])


def returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple returns of each symbol's open over several row lags."""
    b = _clean_bars(spark, tables_dir).select("symbol", "date", "open")
    out = series.returns(b, "open", WINDOWS)
    return out.select("symbol", "date", *[f"open_rets_{h}" for h in WINDOWS])


def security_price_join(spark: SparkSession, tables_dir: str, security: str = SECURITY) -> DataFrame:
    """Every other symbol's bars with the security's open on the same date."""
    b = _clean_bars(spark, tables_dir)
    targets = b.where(F.col("symbol") != F.lit(security)).select("symbol", "date", "open")
    out = series.attach_security_price(targets, b, security)
    return out.select("symbol", "date", "open", f"{security}_open")


# --- design matrices -------------------------------------------------------------

def default_features(spark: SparkSession, tables_dir: str, security: str = SECURITY) -> DataFrame:
    """The 31 default features on each target's calendar."""
    return matrix.default_features(_clean_bars(spark, tables_dir), security)


def design_matrix(spark: SparkSession, tables_dir: str, security: str = SECURITY,
                  horizon: int = HORIZON, start="2008-01-01", end="2023-01-01") -> DataFrame:
    """Labelled bars with the 31 default features for every target symbol.

    The rows are those of :func:`direction_label` over the same range.
    """
    return matrix.design_matrix(_bars(spark, tables_dir), security, horizon, start, end)


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Design matrix rows with no null or NaN anywhere."""
    return matrix.complete_rows(design_matrix(spark, tables_dir))


def feature_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31 feature columns of the design matrix alone."""
    return matrix.feature_projection(design_matrix(spark, tables_dir))


def matrix_integrity(spark: SparkSession, tables_dir: str, security: str = SECURITY) -> DataFrame:
    """Per target, stored rows before and after joining the security's stored rows."""
    b = _bars(spark, tables_dir)
    return matrix.integrity_report(b, b, security)


def direction_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and year, the share of rising 14-bar horizons, split by SPY's short trend."""
    return matrix.direction_by_year(design_matrix(spark, tables_dir))


# --- symbols and dates ------------------------------------------------------------

def vendor_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed keys of all instruments."""
    inst = tables.load(spark, tables_dir, "instruments")
    return inst.select("symbol", "kind",
                       vendor_key(F.col("symbol"), F.col("kind") == F.lit("fx")).alias("vendor_symbol"))


def normalize_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered vendor symbol with its plain symbol."""
    q = tables.load(spark, tables_dir, "quote_fetches").select(F.col("symbol").alias("vendor_symbol")).distinct()
    return q.withColumn("symbol", plain_symbol(F.col("vendor_symbol")))


def elapsed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from each fetch batch's range start to when it ran."""
    req = tables.load(spark, tables_dir, "fetch_requests")
    start = F.coalesce(F.col("start_date"), year_start(F.col("backfill_year")))
    return (req.withColumn("range_start", start).where(F.col("range_start").isNotNull())
            .select("fetch_id", "range_start",
                    whole_days_between(F.col("range_start"), F.col("requested_at")).alias("lag_days")))


# --- feature screens on the default design matrix ------------------------------------

TREND = "SPY_open_sma_5_rets_5"


def _complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix.complete_rows(design_matrix(spark, tables_dir))


def _long_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix.unpivot_features(_complete(spark, tables_dir), feature_names(SECURITY, WINDOWS))


def _binned(spark, tables_dir):
    return binning.feature_bin_summary(_complete(spark, tables_dir), ["symbol"], feature_names(SECURITY, WINDOWS))


def equal_frequency_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature value of each target in one of 20 equal-count bins by rank."""
    rows = binning.feature_bins(_complete(spark, tables_dir), ["symbol"], feature_names(SECURITY, WINDOWS))
    return rows.select("symbol", "feature", "date", "value", "bin")


def bin_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and size of each equal-frequency bin."""
    return binning.bin_stats(_binned(spark, tables_dir), ("symbol", "feature"))


def bin_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts of each bin holding both classes."""
    return binning.bin_class_counts(_binned(spark, tables_dir), ("symbol", "feature"))


def woe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of evidence of each bin against the overall class ratio."""
    return binning.woe_table(_binned(spark, tables_dir), ("symbol", "feature"))


def woe_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of weight of evidence on bin number per feature and target."""
    keys = ("symbol", "feature")
    return binning.woe_linear_fit(binning.woe_table(_binned(spark, tables_dir), keys), keys)


def feature_linearity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R-squared of the weight-of-evidence line for every feature of every target."""
    return binning.feature_linearity(_binned(spark, tables_dir), ("symbol", "feature"))


def approx_equal_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate upper bounds of 20 equal-frequency bins per feature and target."""
    return binning.feature_bin_uppers(_complete(spark, tables_dir), ["symbol"], feature_names(SECURITY, WINDOWS))


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the 31 features per target, nulls dropped per pair."""
    m = design_matrix(spark, tables_dir)
    return correlation.pairwise_correlation(m, ["symbol"], feature_names(SECURITY, WINDOWS))


def feature_roc_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of each default feature used alone as a score, per target."""
    a = curves.feature_roc_areas(_complete(spark, tables_dir), ["symbol"], feature_names(SECURITY, WINDOWS))
    return a.select("symbol", "feature", "roc_auc", (F.col("P") + F.col("N")).alias("n"),
                    F.col("P").alias("positives"))


# --- trend-rule evaluation per symbol ----------------------------------------------

def _trend_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = matrix.complete_rows(design_matrix(spark, tables_dir))
    return rows.select("symbol", F.col(TREND).alias("score"), "label",
                       F.when(F.col(TREND) > 0, 1.0).otherwise(0.0).alias("prediction"))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of SPY's short trend as a score for the direction label, per symbol."""
    return curves.roc_areas(_trend_scored(spark, tables_dir), ["symbol"]).select("symbol", "roc_auc")


def pr_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact precision-recall area of the trend score, per symbol."""
    return curves.curve_areas(_trend_scored(spark, tables_dir), ["symbol"]).select("symbol", "pr_auc")


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area per symbol from a curve thinned to at most 1,000 points."""
    return curves.thinned_roc_auc(_trend_scored(spark, tables_dir), ["symbol"])


def threshold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the trend score at every distinct threshold, highest first."""
    t = curves.threshold_table(_trend_scored(spark, tables_dir), ["symbol"])
    return t.orderBy("symbol", F.col("threshold").desc())


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and class-weighted rates of the rule 'trend above zero means up', per symbol."""
    r = curves.classification_rates(_trend_scored(spark, tables_dir), ["symbol"])
    return r.select("symbol", "accuracy", "weighted_tpr", "weighted_fpr")


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All evaluation figures of the trend score per symbol, as metric and value rows."""
    return curves.evaluation_metrics(_trend_scored(spark, tables_dir), ["symbol"])


def table_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, least squares of close on open with intercept and its full report."""
    return regression.simple_regression(_clean_bars(spark, tables_dir), ["symbol"], "close", "open")


def price_regression(spark: SparkSession, tables_dir: str, y: str = "close", xs=("open", "high", "low"),
                     intercepts=(True, False)) -> DataFrame:
    """Per symbol, least squares of one price on several, with and without intercept."""
    return regression.least_squares(_clean_bars(spark, tables_dir), ["symbol"], y, xs, intercepts)


# --- categories ------------------------------------------------------------------------

def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading currencies indexed by descending frequency; null and unseen share the last index."""
    inst = tables.load(spark, tables_dir, "instruments")
    return categories.category_table(inst, "currency").select("value", "idx")


def category_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot vectors of trading currencies, all zeros for null or unseen values."""
    inst = tables.load(spark, tables_dir, "instruments")
    return categories.category_table(inst, "currency").select("value", "vector")


# --- model specs and splits -------------------------------------------------------------

def _specs(spark, tables_dir):
    return tables.load(spark, tables_dir, "model_specs")


def model_spec_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model specs that cannot run, with the first rule each breaks."""
    return specs_plan.invalid_specs(_specs(spark, tables_dir), _bars(spark, tables_dir))


def feature_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid spec's selected feature names with their order."""
    valid = specs_plan.valid_specs(_specs(spark, tables_dir), _bars(spark, tables_dir))
    return specs_plan.feature_selection(valid)


def _evaluate_rows(spark, tables_dir, complete=True, model_types=("logistic", "linear"), train_only=False):
    valid = specs_plan.valid_specs(_specs(spark, tables_dir), _bars(spark, tables_dir), ("EVALUATE",), model_types)
    ranges = splits.train_ranges(valid) if train_only else splits.train_test_ranges(valid)
    return splits.split_rows(_bars(spark, tables_dir), ranges, complete=complete)


def time_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test design rows of each valid evaluation spec, in long form."""
    return splits.long_features(_evaluate_rows(spark, tables_dir)) \
                 .select("spec_id", "split", "date", "label", "feature", "value")


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label in each split of each valid evaluation spec."""
    rows = _evaluate_rows(spark, tables_dir)
    return rows.groupBy("spec_id", "split", "label").agg(F.count(F.lit(1)).alias("n"))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each split row's selected features as one array in declaration order."""
    rows = splits.with_vectors(_evaluate_rows(spark, tables_dir))
    return rows.select("spec_id", "split", "date", "label", "features")


def prediction_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows for the days before each prediction date, from earlier history without labels."""
    valid = specs_plan.valid_specs(_specs(spark, tables_dir), _bars(spark, tables_dir), ("PREDICT",))
    rows = _prediction_rows(spark, tables_dir, valid)
    return splits.long_features(rows, with_label=False).select("spec_id", "date", "feature", "value")


def _prediction_rows(spark, tables_dir, valid):
    return models_plan.prediction_rows(_bars(spark, tables_dir), valid)


def selected_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise correlation of each valid evaluation spec's selected features on its train split."""
    rows = session.cut_lineage(_evaluate_rows(spark, tables_dir, complete=False, train_only=True))
    gen = splits.generic_features()
    pairs = correlation.pairwise_correlation(rows, ["spec_id"], gen)
    sel = rows.select("spec_id", "security", "selected").distinct()
    out = pairs.join(sel, "spec_id")
    f1 = F.concat(F.col("security"), F.expr(f"substring(f1, {len(splits.GENERIC) + 1})"))
    f2 = F.concat(F.col("security"), F.expr(f"substring(f2, {len(splits.GENERIC) + 1})"))
    out = out.withColumns({"f1": f1, "f2": f2})
    out = out.where(F.array_contains("selected", F.col("f1")) & F.array_contains("selected", F.col("f2")))
    return out.select("spec_id", "f1", "f2", "correlation", "n")


def woe_screen_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight-of-evidence linearity of all 31 features on each valid spec's training rows."""
    rows = _evaluate_rows(spark, tables_dir, train_only=True)
    binned = binning.feature_bin_summary(rows, ("spec_id", "security"), splits.generic_features())
    return binning.feature_linearity(splits.with_real_names(binned), ("spec_id", "feature"))


def feature_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid logistic evaluation spec and selected feature: the single-feature model's
    training covariance sign decides the score direction; ROC areas on train and test."""
    rows = session.cut_lineage(_evaluate_rows(spark, tables_dir, model_types=("logistic",)))
    names = splits.generic_features()
    covariances = F.array(*[F.struct(F.lit(n).alias("feature"), F.covar_pop(n, "label").alias("covariance")) for n in names])
    cov = (rows.where(F.col("split") == "train").groupBy("spec_id", "security", "selected").agg(covariances.alias("_c"))
           .select("spec_id", "security", "selected", F.inline("_c")))
    cov = (splits.with_real_names(cov).where(F.array_contains("selected", F.col("feature")))
           .select("spec_id", "feature", "covariance"))
    areas = splits.with_real_names(curves.feature_roc_areas(rows, ("spec_id", "security", "split"), names))
    # A score of the opposite sign ranks the rows backwards.
    areas = areas.join(cov, ["spec_id", "feature"]).withColumn(
        "roc_auc", F.when(F.col("covariance") == 0, F.lit(0.5)).when(F.col("covariance") > 0, F.col("roc_auc"))
                   .otherwise(1.0 - F.col("roc_auc")))
    wide = areas.groupBy("spec_id", "feature", "covariance").agg(
        F.max(F.when(F.col("split") == "train", F.col("roc_auc"))).alias("train_roc_auc"),
        F.max(F.when(F.col("split") == "test", F.col("roc_auc"))).alias("test_roc_auc"))
    return cov.join(wide.drop("covariance"), ["spec_id", "feature"], "left") \
              .select("spec_id", "feature", "covariance", "train_roc_auc", "test_roc_auc")


# --- model runs -------------------------------------------------------------------------

def _fitted(spark, tables_dir, processes=("EVALUATE",), model_types=("logistic", "linear"), train_only=False):
    return models_plan.fitted_train_models(_specs(spark, tables_dir), _bars(spark, tables_dir),
                                           processes, model_types, train_only)


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of a logistic direction model fitted on each valid logistic spec's train split."""
    _, m = _fitted(spark, tables_dir, ("EVALUATE", "TRAIN"), ("logistic",), train_only=True)
    return models_plan.coefficient_rows(m).select("spec_id", "term", "coefficient", "n")


def logistic_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows of each valid logistic evaluation spec scored by its train-split model."""
    rows, m = _fitted(spark, tables_dir, model_types=("logistic",))
    s = models_plan.scored(rows.where(F.col("split") == "test"), m)
    return s.select("spec_id", "date", "label", F.col("score").alias("probability"), "prediction")


def objective_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean training log-loss before and after each optimizer step of each logistic fit."""
    _, m = _fitted(spark, tables_dir, model_types=("logistic",), train_only=True)
    return m.select("spec_id", F.posexplode("loss_history").alias("iteration", "loss")) \
            .select("spec_id", F.col("iteration").cast("int"), "loss")


def training_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas, coefficients and label counts of each logistic evaluation spec's training fit."""
    rows, m = _fitted(spark, tables_dir, model_types=("logistic",))
    train = models_plan.scored(rows.where(F.col("split") == "train"), m)
    areas = curves.curve_areas(train, ["spec_id"])
    area_rows = areas.select("spec_id", F.col("roc_auc").cast("double"), F.col("pr_auc").cast("double"),
                             F.col("N").cast("double").alias("label_0"), F.col("P").cast("double").alias("label_1")) \
                     .unpivot(["spec_id"], ["roc_auc", "pr_auc", "label_0", "label_1"], "metric", "value")
    coefs = models_plan.coefficient_rows(m).select(
        "spec_id", F.when(F.col("term") == "intercept", F.lit("intercept"))
                    .otherwise(F.concat(F.lit("coef_"), F.col("term"))).alias("metric"),
        F.col("coefficient").alias("value"))
    return area_rows.unionByName(coefs)


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linear evaluation spec's coefficients paired with their feature names."""
    _, m = _fitted(spark, tables_dir, model_types=("linear",), train_only=True)
    return models_plan.coefficient_rows(m).select("spec_id", "term", "position", "coefficient")


def linear_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split fit quality of least squares fitted on each linear evaluation spec's train split."""
    rows, m = _fitted(spark, tables_dir, model_types=("linear",))
    s = models_plan.scored(rows.where(F.col("split") == "test"), m)
    return models_plan.regression_metrics(s, ["spec_id"]).select("spec_id", "r2", "mse", "rmse", "n")


def regression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training report of each linear evaluation spec: coefficients, t and p values, fit quality."""
    _, m = _fitted(spark, tables_dir, model_types=("linear",), train_only=True)
    terms = F.concat(F.col("terms"), F.array(F.lit("intercept")))
    coefs = F.concat(F.col("coefficients"), F.array(F.col("intercept")))
    z = m.select("spec_id", "r2", "mse", "n",
                 F.posexplode(F.arrays_zip(terms.alias("term"), coefs.alias("coefficient"),
                                           F.col("t_values").alias("t_value"),
                                           F.col("p_values").alias("p_value"))).alias("_p", "_z"))
    return z.select("spec_id", "_z.term", "_z.coefficient", "_z.t_value", "_z.p_value", "r2", "mse",
                    F.sqrt("mse").alias("rmse"), "n")


def evaluate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valid evaluation spec, fit on train and report metrics on train and test."""
    return models_plan.evaluate_specs(_specs(spark, tables_dir), _bars(spark, tables_dir))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each linear evaluation spec's model, load it back and score its test rows with both."""
    rows, m = _fitted(spark, tables_dir, model_types=("linear",))
    root = session.fresh_dir(spark, "roundtrip")
    m = m.withColumn("model_path", F.concat(F.lit("spec-"), F.col("spec_id").cast("string")))
    models_plan.save_models(m, root)
    paths = [r.model_path for r in m.select("model_path").collect()]
    loaded = models_plan.load_models(spark, root, paths)
    test = rows.where(F.col("split") == "test")
    before = models_plan.scored(test, m).select("spec_id", "date", F.col("score").alias("before"))
    after = models_plan.scored(test, loaded).select("spec_id", "date", F.col("score").alias("after"))
    return before.join(after, ["spec_id", "date"])


def train_and_save(spark: SparkSession, tables_dir: str, models_root: str | None = None) -> DataFrame:
    """Fit each valid training spec on its train split and store the model at its path."""
    root = models_root or session.fresh_dir(spark, "models")
    m = models_plan.train_specs(_specs(spark, tables_dir), _bars(spark, tables_dir), root)
    return models_plan.coefficient_rows(m).join(m.select("spec_id", "model_path"), "spec_id") \
        .select("spec_id", "model_path", "term", "coefficient")


def final_training(spark: SparkSession, tables_dir: str, models_root: str | None = None) -> DataFrame:
    """Fit each valid training spec on its whole final range, train start to test end, and store it."""
    root = models_root or session.fresh_dir(spark, "models")
    m = models_plan.train_specs(_specs(spark, tables_dir), _bars(spark, tables_dir), root, final=True)
    return models_plan.coefficient_rows(m).select("spec_id", "term", "coefficient", "n")


def batch_predict(spark: SparkSession, tables_dir: str, models_root: str) -> DataFrame:
    """Score each valid prediction spec's recent feature rows with the model stored at its path."""
    return models_plan.predict_specs(_specs(spark, tables_dir), _bars(spark, tables_dir), models_root)


def pooled_logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One logistic model of direction on the 31 features over all target symbols pooled."""
    names = feature_names(SECURITY, WINDOWS)
    rows = matrix.complete_rows(design_matrix(spark, tables_dir)).select("label", *names)
    intercept, coefficients = models_plan.pooled_logistic(rows, names)
    return spark.createDataFrame([*zip(names, coefficients), ("intercept", intercept)], "term string, coefficient double")


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target's direction model, retrained for every year on all earlier bars and judged on that year."""
    return forecast.walk_forward(_clean_bars(spark, tables_dir))


def pooled_forecast(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """One direction model over all targets, stored, loaded again and used to score every bar."""
    return forecast.pooled_forecast(spark, _clean_bars(spark, tables_dir), model_path or session.fresh_dir(spark, "pooled"))


def security_screen(spark: SparkSession, tables_dir: str, targets=("AUDUSD", "EURUSD"),
                    start="2008-01-01", end="2023-01-01") -> DataFrame:
    """ROC area of every other security's 31 features for each target's direction."""
    return screen.screen_securities(prices.clean_range(_bars(spark, tables_dir), start, end), targets)


def custom_feature_evaluate(spark: SparkSession, tables_dir: str, features=(custom.DAY_RANGE, custom.WEEKDAY)) -> DataFrame:
    """What user-defined features add to each valid logistic evaluation spec's model."""
    bars = _bars(spark, tables_dir)
    return custom.evaluate_features(specs_plan.valid_specs(_specs(spark, tables_dir), bars, ("EVALUATE",), ("logistic",)), bars, features)


# --- ingest -------------------------------------------------------------------------------

def _quotes(spark, tables_dir):
    return tables.load(spark, tables_dir, "quote_fetches")


def _requests(spark, tables_dir):
    return tables.load(spark, tables_dir, "fetch_requests")


def fetch_request_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch batches whose options are invalid, with the first rule each breaks."""
    return ingest_plan.invalid_requests(_requests(spark, tables_dir))


def quote_quarantine(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every vendor row the ingest rejects, with the reason; written to a quarantine table."""
    path = quarantine_path or session.fresh_dir(spark, "quarantine")
    q = ingest_plan.quarantine(_quotes(spark, tables_dir), _requests(spark, tables_dir))
    tables.write_table(q, path, mode="overwrite")
    return spark.read.parquet(path)


def quotes_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor rows in the bar schema, dropping those missing a date, price or volume."""
    kept, _ = ingest_plan.clean_quotes(_quotes(spark, tables_dir))
    return kept


def quote_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars the vendor delivered with differing values across deliveries."""
    acc = ingest_plan.accepted_quotes(_quotes(spark, tables_dir), _requests(spark, tables_dir))
    return ingest_plan.revisions(acc)


def fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch batch, requested and missing symbols and returned, out-of-range and rejected rows."""
    return ingest_plan.fetch_audit(_requests(spark, tables_dir), _quotes(spark, tables_dir))


def quotes_load_range(spark: SparkSession, tables_dir: str, stocks=("SPY",), fx_pairs=("AUDUSD", "EURUSD"),
                      start="2020-01-01", end="2021-01-01") -> DataFrame:
    """Daily bars for a symbol list over ``[start, end)`` from landed vendor responses."""
    keys = [(s,) for s in stocks] + [(p + FX_SUFFIX,) for p in fx_pairs]
    vk = spark.createDataFrame(keys, "vendor_symbol string")
    return ingest_plan.load_from_quotes(_quotes(spark, tables_dir), vk, start, end)


def quotes_load_day(spark: SparkSession, tables_dir: str, day="2021-03-15") -> DataFrame:
    """Daily bars of all instruments for one day from landed vendor responses."""
    d = prices.as_date(day)
    vk = vendor_symbols(spark, tables_dir).select("vendor_symbol")
    return ingest_plan.load_from_quotes(_quotes(spark, tables_dir), vk, d, d + dt.timedelta(days=1))


def _candidates(spark, tables_dir, backfill_only=False):
    quotes, requests = _quotes(spark, tables_dir), _requests(spark, tables_dir)
    if backfill_only:
        requests = requests.where(F.col("job") == "backfill")
        quotes = quotes.join(requests.select("fetch_id"), "fetch_id", "left_semi")
    return ingest_plan.latest_bars(ingest_plan.accepted_quotes(quotes, requests))


def ingest_preview(spark: SparkSession, tables_dir: str, limit: int = 2000) -> DataFrame:
    """The first bars, by symbol then date, that an ingest would add; nothing is written."""
    new = ingest_plan.new_bars(_candidates(spark, tables_dir), _bars(spark, tables_dir))
    return new.orderBy("symbol", "date").limit(limit)


def prices_ingest(spark: SparkSession, tables_dir: str, table_path: str,
                  quarantine_path: str | None = None) -> DataFrame:
    """Merge accepted vendor bars into the price table at ``table_path``, adding only keys it lacks.

    Rejected vendor rows are written to ``quarantine_path`` (a new folder when not given).
    """
    quotes, requests = _quotes(spark, tables_dir), _requests(spark, tables_dir)
    quarantine = quarantine_path or session.fresh_dir(spark, "quarantine")
    return ingest_plan.ingest(spark, quotes, requests, table_path, quarantine)


def prices_backfill(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Load whole requested years into the price table at ``table_path`` from backfill batches only."""
    ingest_plan.append_new_bars(spark, _candidates(spark, tables_dir, backfill_only=True), table_path)
    return tables.read_table(spark, table_path, PRICE_SCHEMA)


def price_history_dedup(spark: SparkSession, table_path: str) -> DataFrame:
    """Repair the price table at ``table_path`` to one row per symbol and date."""
    return ingest_plan.repair_price_table(spark, table_path)


def prices_correct(spark: SparkSession, tables_dir: str, table_path: str, audit_path: str | None = None) -> DataFrame:
    """Give the bars stored at ``table_path`` the vendor's latest values; old and new ones go to ``audit_path``."""
    return corrections.correct_prices(spark, _candidates(spark, tables_dir), table_path, audit_path or session.fresh_dir(spark, "corrections"))


def table_write(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write the stored bars partitioned by year to a folder and read them back by name."""
    path = out_path or session.fresh_dir(spark, "prices")
    tables.write_table(_bars(spark, tables_dir), path, mode=mode, partition_by=["year"])
    return tables.read_table(spark, path, PRICE_SCHEMA)


def design_matrix_save(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the design matrix (row counts checked first) and store it unpartitioned, replacing any copy."""
    path = out_path or session.fresh_dir(spark, "design-matrix")
    return storage.save_design_matrix(design_matrix(spark, tables_dir), path)


def design_matrix_load(spark: SparkSession, saved_path: str, start="2019-01-01", end="2021-01-01") -> DataFrame:
    """Saved design rows in ``[start, end)`` for symbols whose saved copy covers the range; a missing
    copy gives no rows."""
    return storage.load_design_matrix(spark, saved_path, start, end)


def design_matrix_refresh(spark: SparkSession, tables_dir: str, table_path: str, matrix_path: str) -> DataFrame:
    """Add newly delivered bars to the price table and bring the matrix saved at ``matrix_path`` up to date."""
    return storage.refresh_design_matrix(spark, _candidates(spark, tables_dir), table_path, matrix_path)


# --- streams --------------------------------------------------------------------------------

def quote_stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Maintain the bar table from vendor response files read as a stream, upserting by symbol and date.

    Progress is checkpointed under ``work_dir``; running again with the same
    folder resumes where it stopped.
    """
    work = work_dir or session.fresh_dir(spark, "quote-stream")
    stream = stream_jobs.quote_stream(spark, tables_dir, "quote_fetches*.parquet", files_per_batch)
    q = stream_jobs.start_bar_upsert(stream, _requests(spark, tables_dir), f"{work}/checkpoint", f"{work}/changes")
    q.awaitTermination()
    return stream_jobs.upserted_bars(spark, f"{work}/changes")


def late_quote_monitor(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Streaming count of vendor rows per symbol and arrival day with the worst lateness."""
    work = work_dir or session.fresh_dir(spark, "late-monitor")
    stream = stream_jobs.quote_stream(spark, tables_dir, "quote_fetches*.parquet", files_per_batch)
    q = stream_jobs.start_late_monitor(stream, f"{work}/checkpoint", f"{work}/changes")
    q.awaitTermination()
    return stream_jobs.monitor_table(spark, f"{work}/changes")


def run_model_specs(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Run every model spec by its process and record its outcome; outputs go under ``out_root``.

    Running again with the same ``out_root`` skips specs already done.
    """
    root = out_root or session.fresh_dir(spark, "spec-runs")
    return runs.run_specs(spark, _specs(spark, tables_dir), _bars(spark, tables_dir), root)


# --- data-quality and labelling reports -----------------------------------------------------

BAR_FIELDS = ["open", "high", "low", "close", "volume"]


def stored_vs_vendor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars whose values differ from the latest accepted vendor delivery of the same key.

    One row per (symbol, date, field) that differs, with both values, so the
    bars needing a correction load can be listed. Both sides are already keyed
    by (symbol, date), so the join reuses their partitioning.
    """
    stored = _clean_bars(spark, tables_dir)
    vendor = _candidates(spark, tables_dir)
    s = stored.select("symbol", "date", *[F.col(c).cast("double").alias(f"s_{c}") for c in BAR_FIELDS])
    v = vendor.select("symbol", "date", *[F.col(c).cast("double").alias(f"v_{c}") for c in BAR_FIELDS])
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"s_{c}").alias("stored"), F.col(f"v_{c}").alias("vendor"))
                      for c in BAR_FIELDS])
    both = s.join(v, ["symbol", "date"]).select("symbol", "date", F.explode(pairs).alias("_p"))
    return both.select("symbol", "date", "_p.field", "_p.stored", "_p.vendor") \
               .where(~F.col("stored").eqNullSafe(F.col("vendor")))


def label_balance_by_horizon(spark: SparkSession, tables_dir: str, horizons=(5, 10, 14, 20, 30)) -> DataFrame:
    """Per symbol and horizon, how many bars have a bar that many rows ahead and how often it opened higher.

    All horizons come from one sorted pass per symbol.
    """
    b = _clean_bars(spark, tables_dir).select("symbol", "date", "open")
    w = series.series_window()
    cols = {f"_up{h}": F.when(F.lead(F.lit(True), h).over(w).isNotNull(),
                              F.when(F.lead("open", h).over(w) > F.col("open"), 1).otherwise(0)) for h in horizons}
    wide = b.withColumns(cols)
    long = wide.select("symbol", F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_up{h}").alias("up"))
                                                     for h in horizons])).alias("_h"))
    long = long.select("symbol", "_h.horizon", "_h.up").where(F.col("up").isNotNull())
    return (long.groupBy("symbol", "horizon")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("up").cast("bigint").alias("ups"))
            .withColumn("up_rate", F.col("ups") / F.col("n")))


def feature_drift_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target symbol, default feature and year: mean and population standard deviation of the
    feature's numbers, and the share of rows where it is null or NaN.

    Shows regime changes in the inputs that the screens and models read. One
    unpivot and one grouped aggregate with map-side combining.
    """
    m = default_features(spark, tables_dir).withColumn("year", F.year("date"))
    long = m.unpivot(["symbol", "year"], feature_names(SECURITY, WINDOWS), "feature", "value")
    v = F.nanvl(F.col("value"), F.lit(None).cast("double"))
    return (long.groupBy("symbol", "feature", "year")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"),
                 (F.count_if(v.isNull()) / F.count(F.lit(1))).alias("null_share")))
