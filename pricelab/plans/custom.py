"""What a user's own features add to each model, beside the features its spec selects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.functions.guarded import all_numbers, ratio
from pricelab.operators import curves
from pricelab.operators.fitting import fit_per_group, margin
from pricelab.plans import splits
from pricelab.plans.features import Feature, apply_features, output_columns
from pricelab.session import broadcast_if_small, cut_lineage
from pricelab.sources.prices import dedup_bars

SPLIT = ("spec_id", "split")

#: The day's range as a share of the open; null where the open is 0.
DAY_RANGE = Feature("day_range", ("day_range",),
                    lambda bars: bars.withColumn("day_range", ratio(F.col("high") - F.col("low"), F.col("open"))))
#: ISO weekday as text, '1' for Monday.
WEEKDAY = Feature("weekday", ("weekday",),
                  lambda bars: bars.withColumn("weekday", (F.weekday("date") + 1).cast("string")), categorical=True)


def join_features(rows: DataFrame, bars: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Split rows with the features of their target's bar; features that lose or repeat rows are an error."""
    made = apply_features(dedup_bars(bars), features).select(F.col("symbol").alias("target"), "date", *output_columns(features))
    joined = cut_lineage(rows.join(made, ["target", "date"]))
    before = rows.count()
    after, distinct = joined.agg(F.count("*"), F.count_distinct(*SPLIT, "date")).first()
    if not before == after == distinct:
        raise ValueError(f"features changed the number of rows from {before} to {after}, {distinct} of them distinct")
    return joined


def with_categories(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``{name}_vec`` per categorical feature: one slot per value of the spec's train rows.

    Slots go by descending frequency, ties by value. Null and values unseen in
    training are all zeros.
    """
    for name in names:
        counts = rows.where("split = 'train'").where(F.col(name).isNotNull()).groupBy("spec_id", name).agg(F.count("*").alias("_n"))
        levels = counts.groupBy("spec_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("_n")).alias("n"), F.col(name).alias("v")))).alias("_levels"))
        slots = F.transform(F.coalesce("_levels", F.array().cast("array<struct<n:bigint,v:string>>")),
                            lambda level: F.when(level["v"] == F.col(name), 1.0).otherwise(0.0))
        rows = rows.join(broadcast_if_small(levels), "spec_id", "left").withColumn(f"{name}_vec", slots).drop("_levels")
    return rows


def judge_logistic(rows: DataFrame, features: str) -> DataFrame:
    """Per spec and split: rows, mean log-loss and ROC area of a model fitted on the train rows' ``features``."""
    rows = rows.select(*SPLIT, "model_type", "label", F.col(features).alias("features"))
    fits = fit_per_group(rows.where("split = 'train'")).select("spec_id", "coefficients", "intercept")
    m = F.col("_m")
    # Written by the margin, the loss stays finite where the probability rounds to 0 or 1.
    scored = (rows.join(fits, "spec_id").withColumn("_m", margin(F.col("coefficients"), F.col("intercept"), F.col("features")))
              .select(*SPLIT, "label", (1 / (1 + F.exp(-m))).alias("score"),
                      (F.greatest(m, F.lit(0.0)) - F.col("label") * m + F.log1p(F.exp(-F.abs(m)))).alias("loss")))
    scored = cut_lineage(scored)
    losses = scored.groupBy(*SPLIT).agg(F.count("*").alias("n"), F.avg("loss").alias("log_loss"))
    return losses.join(curves.roc_areas(scored, SPLIT).select(*SPLIT, "roc_auc"), list(SPLIT))


def evaluate_features(specs: DataFrame, bars: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Judge each logistic spec with and without ``features``, on the same train and test rows.

    ``specs`` holds valid specs only. Rows with a null or NaN continuous feature
    are dropped from both models; specs whose train rows then hold fewer than two
    labels are left out.
    """
    numbers, names = output_columns(features, False), output_columns(features, True)
    ranges = splits.prepare(splits.train_test_ranges(specs))
    rows = join_features(cut_lineage(splits.with_vectors(splits.split_rows(bars, ranges))), bars, features).where(all_numbers(numbers))
    usable = rows.where("split = 'train'").groupBy("spec_id").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo < hi")
    rows = with_categories(rows.join(broadcast_if_small(usable.select("spec_id")), "spec_id", "left_semi"), names)
    own = F.array(*numbers).cast("array<double>")
    rows = cut_lineage(rows.withColumn("more", F.concat("features", own, *[F.col(f"{c}_vec") for c in names])))
    base = judge_logistic(rows, "features").select(*SPLIT, F.col("log_loss").alias("base_log_loss"), F.col("roc_auc").alias("base_roc_auc"))
    return (judge_logistic(rows, "more").join(base, list(SPLIT))
            .select(*SPLIT, "n", "log_loss", "roc_auc", "base_log_loss", "base_roc_auc"))
