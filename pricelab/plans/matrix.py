"""Design matrices: labelled bars of every target symbol with the security's features."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.functions.guarded import all_numbers
from pricelab.plans.features import Feature, apply_features, default_feature_set, output_columns
from pricelab.operators.series import (attach_security_price, finish_label, label_columns,
                                       security_features)
from pricelab.schemas import BAR_COLUMNS
from pricelab.session import broadcast_if_small
from pricelab.settings import HORIZON, SECURITY, WINDOWS, feature_names
from pricelab.sources.prices import DateLike, as_date, clean_range, in_range


def default_features(bars: DataFrame, security: str = SECURITY,
                     windows: Iterable[int] = WINDOWS) -> DataFrame:
    """The security's open, its averages and the averages' returns on each target's calendar.

    ``bars`` holds one row per (symbol, date). One row per bar of every symbol
    other than the security; rows counted by the windows are the target's rows.
    """
    base = f"{security}_open"
    targets = bars.where(F.col("symbol") != F.lit(security)).select("symbol", "date")
    joined = attach_security_price(targets, bars, security)
    feats = security_features(joined, base, windows)
    return feats.select("symbol", "date", *feature_names(security, windows))


def integrity_report(base: DataFrame, bars: DataFrame, security: str = SECURITY) -> DataFrame:
    """Per target symbol, rows before and after a left join to the security's rows on date.

    Counts are computed from per-date row counts, so a repeated security date
    doubles the matching rows without the join ever materialising them.
    """
    sec_counts = (bars.where(F.col("symbol") == F.lit(security))
                  .groupBy("date").agg(F.count(F.lit(1)).alias("_m")))
    per_day = (base.where(F.col("symbol") != F.lit(security))
               .groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("_c")))
    joined = per_day.join(broadcast_if_small(sec_counts), "date", "left")
    return (joined.groupBy("symbol")
            .agg(F.sum("_c").alias("base_rows"),
                 F.sum(F.col("_c") * F.coalesce(F.col("_m"), F.lit(1))).alias("joined_rows"))
            .withColumn("ok", (F.col("base_rows") == F.col("joined_rows")) & (F.col("base_rows") > 0))
            .select("symbol", "base_rows", "joined_rows", "ok"))


def design_matrix(bars: DataFrame, security: str = SECURITY, horizon: int = HORIZON,
                  start: DateLike | None = None, end: DateLike | None = None,
                  windows: Iterable[int] = WINDOWS, deduplicate: bool = True,
                  strict: bool = True, extra: Sequence[Feature] = ()) -> DataFrame:
    """Labelled bars of every symbol other than ``security`` with its 31 features and any ``extra`` ones.

    Order of work: restrict to ``[start, end)``, join the security's open,
    compute label look-ahead, averages and returns over the target's rows, then
    drop each series' last ``horizon`` rows. Windows only look back, so dropping
    the tail changes no remaining value. Rows with null features are kept.

    ``strict`` asserts inside the plan that the join left every target's row
    count unchanged (and non-zero): the counts before and after are window
    counts over the partitioning the features use anyway, so the check costs no
    extra job, and a violation fails the job before anything is written.
    """
    windows = list(windows)
    b = clean_range(bars, start, end) if deduplicate else in_range(bars, start, end)
    base = f"{security}_open"
    whole = Window.partitionBy("symbol")
    targets = b.where(F.col("symbol") != F.lit(security))
    if strict:
        targets = targets.withColumn("_base_n", F.count(F.lit(1)).over(whole))
    price, averages, rets = default_feature_set(b, security, windows, max_days=_span_days(start, end))
    joined = apply_features(targets, [price])
    labelled = joined.withColumns(label_columns("open", horizon))
    feats = apply_features(labelled, [averages, rets, *extra])
    if strict:
        feats = feats.withColumn("_joined_n", F.count(F.lit(1)).over(whole))
        msg = F.concat(F.lit("row count of "), F.col("symbol"), F.lit(f" changed when joining {security}"))
        # A filter predicate, unlike an unused column, is never pruned away.
        ok = F.when(F.col("_joined_n") != F.col("_base_n"), F.raise_error(msg)).otherwise(F.lit(True))
        feats = feats.where(ok.cast("boolean"))
    out = finish_label(feats)
    return out.select(*BAR_COLUMNS, "label", *feature_names(security, windows), *output_columns(extra))


def _span_days(start: DateLike | None, end: DateLike | None) -> int | None:
    if start is None or end is None:
        return None
    return max((as_date(end) - as_date(start)).days, 0)


def complete_rows(matrix: DataFrame) -> DataFrame:
    """Rows with no null or NaN in any column, selected or not."""
    numeric = [f.name for f in matrix.schema.fields if f.dataType.typeName() in ("double", "float")]
    others = [c for c in matrix.columns if c not in numeric]
    cond = all_numbers(numeric)
    for c in others:
        cond = cond & F.col(c).isNotNull()
    return matrix.where(cond)


def feature_projection(matrix: DataFrame, security: str = SECURITY,
                       windows: Iterable[int] = WINDOWS) -> DataFrame:
    """The feature columns alone, in declaration order."""
    return matrix.select(*feature_names(security, windows))


def unpivot_features(matrix: DataFrame, features: list[str],
                     ids: tuple[str, ...] = ("symbol", "date", "label")) -> DataFrame:
    """Long form: one ``(ids..., feature, value)`` row per row and feature.

    Built with ``explode`` rather than ``unpivot``: a generator keeps the input's
    partitioning, so a matrix already partitioned by symbol feeds per-(symbol,
    feature) windows without shuffling the 31-fold longer form again.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                      for f in features])
    return matrix.select(*ids, F.explode(pairs).alias("_fv")).select(*ids, "_fv.feature", "_fv.value")


def direction_by_year(matrix: DataFrame, trend: str = "SPY_open_sma_5_rets_5") -> DataFrame:
    """Per symbol and year, how often the label was 1.0, split by the sign of a trend feature.

    Rows where the trend is null are left out; zero counts as not up.
    """
    rows = matrix.where(F.col(trend).isNotNull()).withColumn("trend_up", F.col(trend) > 0)
    return (rows.groupBy("symbol", "year", "trend_up")
            .agg(F.count(F.lit(1)).alias("bars"), F.count_if(F.col("label") == 1.0).alias("ups"))
            .withColumn("up_rate", F.col("ups") / F.col("bars")))
