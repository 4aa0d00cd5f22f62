"""Per-spec date splits, each labelled and featured on its own rows only.

A split is one spec's target series inside a half-open date range. Features
use the spec's security in place of SPY and windows never reach outside the
split, so training labels and features never read test prices. Windows are
partitioned by (spec_id, split); a split's rows are bounded by its date range.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.functions.guarded import all_numbers
from pricelab.operators.series import finish_label, label_columns, security_features
from pricelab.plans.specs import horizon_of, with_selection
from pricelab.session import broadcast_within, cut_lineage
from pricelab.settings import WINDOWS, feature_names
from pricelab.sources.prices import dedup_bars, in_range

GENERIC = "sec"
KEYS = ("spec_id", "split")
RANGE_COLUMNS = ["spec_id", "split", "target", "security", "model_type", "model_path",
                 "start", "end", "h", "selected", "selected_idx"]


def generic_features(windows: Iterable[int] = WINDOWS) -> list[str]:
    """Feature columns named for any security; the real name is the security plus the suffix."""
    return feature_names(GENERIC, windows)


def real_name(security, generic_col: str):
    return F.concat(security, F.lit(generic_col[len(GENERIC):]))


def with_real_names(long: DataFrame) -> DataFrame:
    """``feature`` named for the row's ``security`` in place of any security."""
    return long.withColumn("feature", F.concat("security", F.substring("feature", len(GENERIC) + 1, 1000)))


def _ranges(specs: DataFrame, split: str, start, end) -> DataFrame:
    s = with_selection(specs)
    return s.select("spec_id", F.lit(split).alias("split"), "target", "security", "model_type", "model_path",
                    start.alias("start"), end.alias("end"), horizon_of(F.col("horizon")).alias("h"),
                    "selected", "selected_idx")


def train_test_ranges(specs: DataFrame) -> DataFrame:
    """'train' is [train_from, train_to) and 'test' is [test_from, test_to)."""
    return _ranges(specs, "train", F.col("train_from"), F.col("train_to")).unionByName(
        _ranges(specs, "test", F.col("test_from"), F.col("test_to")))


def train_ranges(specs: DataFrame) -> DataFrame:
    return _ranges(specs, "train", F.col("train_from"), F.col("train_to"))


def final_ranges(specs: DataFrame) -> DataFrame:
    """'final' is [train_from, test_to), built on its own, not as train plus test."""
    return _ranges(specs, "final", F.col("train_from"), F.col("test_to"))


def history_ranges(specs: DataFrame) -> DataFrame:
    """'history' is every bar before the prediction date."""
    return _ranges(specs, "history", F.lit(None).cast("date"), F.col("prediction_date"))


class Prepared:
    """Split ranges materialised once, with a one-row summary of them."""

    def __init__(self, ranges: DataFrame):
        self.df = cut_lineage(ranges.select(*RANGE_COLUMNS))
        self.info = self.df.agg(F.collect_set("h").alias("hs"), F.count(F.lit(1)).alias("n"),
                                F.count_distinct("security").alias("secs"),
                                F.min("start").alias("lo"), F.max("end").alias("hi"),
                                F.count_if(F.col("start").isNull()).alias("open_starts")).first()

    def __getattr__(self, name):
        return getattr(self.df, name)


def prepare(ranges) -> Prepared:
    """Materialise split ranges in the checkpoint folder so spec validation runs once."""
    return ranges if isinstance(ranges, Prepared) else Prepared(ranges)


def split_rows(bars: DataFrame, ranges, label: bool = True, complete: bool = True,
               windows: Iterable[int] = WINDOWS) -> DataFrame:
    """Rows of each split with generic feature columns and, optionally, the direction label.

    ``bars`` is the stored table. Only the symbols the splits name and the
    years they span are read and deduplicated. ``complete`` drops rows with a
    null or NaN feature after labelling.
    """
    windows = list(windows)
    prepared = prepare(ranges)
    ranges, info = prepared.df, prepared.info
    r = broadcast_within(ranges, info.n)
    names = (ranges.select(F.col("target").alias("_sym"))
             .unionByName(ranges.select(F.col("security").alias("_sym"))).distinct())
    needed = bars.join(broadcast_within(names, 2 * info.n), bars["symbol"] == F.col("_sym"), "left_semi")
    bars = dedup_bars(in_range(needed, None if info.open_starts else info.lo, info.hi))
    b = bars.select("symbol", "date", "open")
    in_split = ((b["symbol"] == r["target"]) & (r["start"].isNull() | (b["date"] >= r["start"]))
                & (b["date"] < r["end"]))
    rows = b.join(r, in_split).drop("symbol")
    secs = ranges.select(F.col("security").alias("_sec")).distinct()
    sec_bars = (bars.join(broadcast_within(secs, info.n), bars["symbol"] == F.col("_sec"), "left_semi")
                .select(F.col("symbol").alias("_sec"), F.col("date").alias("_sec_date"),
                        F.col("open").alias(f"{GENERIC}_open")))
    # One row per security and day: the ranges' calendar span bounds the side.
    bound = None
    if info.n and not info.open_starts and info.lo is not None and info.hi is not None:
        bound = info.secs * max((info.hi - info.lo).days, 0)
    sec_bars = broadcast_within(sec_bars, bound)
    rows = rows.join(sec_bars, (rows["security"] == sec_bars["_sec"]) & (rows["date"] == sec_bars["_sec_date"]),
                     "left").drop("_sec", "_sec_date")
    # Partition by spec only: the (spec, split) windows below work on it, and so do
    # later per-(spec, feature) groupings of the long form, without another shuffle.
    # A spec's rows are bounded by its date ranges.
    rows = rows.repartition("spec_id")
    if label:
        rows = rows.withColumns(label_columns("open", F.col("h"), KEYS, horizons=list(info.hs)))
    rows = security_features(rows, f"{GENERIC}_open", windows, KEYS)
    if label:
        rows = finish_label(rows)
    if complete:
        rows = rows.where(all_numbers(generic_features(windows)))
    return rows


def long_features(rows: DataFrame, with_label: bool = True, windows: Iterable[int] = WINDOWS) -> DataFrame:
    """One row per (spec, split, date, feature) with the feature's real name.

    Built with ``explode``, which keeps the rows' partitioning by spec.
    """
    gen = generic_features(windows)
    ids = ["spec_id", "split", "date"] + (["label"] if with_label else [])
    pairs = F.array(*[F.struct(real_name(F.col("security"), g).alias("feature"), F.col(g).alias("value"))
                      for g in gen])
    return rows.select(*ids, F.explode(pairs).alias("_fv")).select(*ids, "_fv.feature", "_fv.value")


def with_vectors(rows: DataFrame, windows: Iterable[int] = WINDOWS) -> DataFrame:
    """Add ``features``: the spec's selected features in declaration order, as an array."""
    rows = rows.withColumn("_all", F.array(*[F.col(c) for c in generic_features(windows)]))
    return rows.withColumn("features", F.transform("selected_idx", lambda i: F.element_at(F.col("_all"), i + 1))) \
               .drop("_all")
