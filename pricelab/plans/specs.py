"""Model specs: validation rules and feature selection.

A spec asks for one model run: evaluate on a train/test split, train and store
a model, or predict with a stored one. Specs are a small configuration table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.session import broadcast_within, cut_lineage
from pricelab.settings import HORIZON, WINDOWS, feature_names

PROCESSES = ("EVALUATE", "TRAIN", "PREDICT")
MODEL_TYPES = ("logistic", "linear")


def _suffixes() -> list[str]:
    """Default feature names without the security prefix, in declaration order."""
    return [n[len("S"):] for n in feature_names("S", WINDOWS)]


def declared_names(security: Column) -> Column:
    """The 31 default feature names for a security column, in declaration order."""
    return F.array(*[F.concat(security, F.lit(s)) for s in _suffixes()])


def horizon_of(spec_horizon: Column) -> Column:
    return F.coalesce(spec_horizon, F.lit(HORIZON))


def spec_problems(specs: DataFrame, bars: DataFrame) -> DataFrame:
    """Each spec with ``reason``: the first rule it breaks, or null when it can run.

    Rules in order: bad_process, bad_model_type, missing_dates, bad_range,
    bad_horizon, unknown_feature, unknown_symbol, missing_model.
    """
    specs = cut_lineage(specs)
    n_specs = specs.count()
    named = (specs.select(F.col("target").alias("_name"))
             .unionByName(specs.select(F.col("security").alias("_name"))).distinct())
    # Only symbols the specs name are looked up, so the result has at most two per spec.
    present = (bars.select(F.col("symbol").alias("_sym"))
               .join(broadcast_within(named, 2 * n_specs), F.col("_sym") == F.col("_name"), "left_semi")
               .distinct())
    sym = broadcast_within(cut_lineage(present), 2 * n_specs)
    s = (specs.join(sym.withColumnRenamed("_sym", "_t"), F.col("target") == F.col("_t"), "left")
         .join(sym.withColumnRenamed("_sym", "_s"), F.col("security") == F.col("_s"), "left"))
    p = F.col("process")
    dates_missing = (
        ((p == "EVALUATE") & (F.col("train_from").isNull() | F.col("train_to").isNull()
                              | F.col("test_from").isNull() | F.col("test_to").isNull()))
        | ((p == "TRAIN") & (F.col("train_from").isNull() | F.col("train_to").isNull()))
        | ((p == "PREDICT") & F.col("prediction_date").isNull()))
    bad_range = (F.coalesce(F.col("train_from") >= F.col("train_to"), F.lit(False))
                 | F.coalesce(F.col("test_from") >= F.col("test_to"), F.lit(False)))
    names = declared_names(F.col("security"))
    unknown = F.exists(F.col("features"), lambda f: ~F.coalesce(F.array_contains(names, f), F.lit(False)))
    unknown_symbol = F.col("_t").isNull() | F.col("_s").isNull() | (F.col("target") == F.col("security"))
    reason = (F.when(~p.isin(*PROCESSES), "bad_process")
              .when(~F.col("model_type").isin(*MODEL_TYPES), "bad_model_type")
              .when(dates_missing, "missing_dates")
              .when(bad_range, "bad_range")
              .when(F.coalesce(F.col("horizon") <= 0, F.lit(False)), "bad_horizon")
              .when(unknown, "unknown_feature")
              .when(unknown_symbol, "unknown_symbol"))
    s = s.withColumn("reason", reason).drop("_t", "_s")
    trained = (s.where((F.col("process") == "TRAIN") & F.col("reason").isNull() & F.col("model_path").isNotNull())
               .select(F.col("model_path").alias("_mp")).distinct())
    s = s.join(broadcast_within(trained, n_specs), F.col("model_path") == F.col("_mp"), "left")
    missing_model = (F.col("process") == "PREDICT") & F.col("_mp").isNull()
    s = s.withColumn("reason", F.when(F.col("reason").isNull() & missing_model, F.lit("missing_model"))
                     .otherwise(F.col("reason")))
    return s.drop("_mp")


def invalid_specs(specs: DataFrame, bars: DataFrame) -> DataFrame:
    return spec_problems(specs, bars).where(F.col("reason").isNotNull()).select("spec_id", "reason")


def valid_specs(specs: DataFrame, bars: DataFrame, processes=PROCESSES, model_types=MODEL_TYPES) -> DataFrame:
    """Specs that can run, restricted to some processes and model types."""
    s = spec_problems(specs, bars).where(F.col("reason").isNull()).drop("reason")
    return s.where(F.col("process").isin(*processes) & F.col("model_type").isin(*model_types))


def with_selection(specs: DataFrame) -> DataFrame:
    """Add ``selected``: the spec's chosen feature names in declaration order, and
    ``selected_idx``: their zero-based positions among the 31.

    An empty list selects all 31; listed names count once.
    """
    names = declared_names(F.col("security"))
    chosen = F.filter(names, lambda n: (F.size(F.col("features")) == 0) | F.array_contains(F.col("features"), n))
    idx = F.filter(F.sequence(F.lit(0), F.lit(len(_suffixes()) - 1)),
                   lambda i: (F.size(F.col("features")) == 0)
                   | F.array_contains(F.col("features"), F.element_at(names, i + 1)))
    return specs.withColumns({"selected": chosen, "selected_idx": idx})


def feature_selection(specs: DataFrame) -> DataFrame:
    """One row per spec and selected feature with its 1-based ``ordinal``."""
    s = with_selection(specs)
    return s.select("spec_id", F.posexplode("selected").alias("_pos", "feature")) \
            .select("spec_id", "feature", (F.col("_pos") + 1).cast("int").alias("ordinal"))
