"""Named features: transforms that add declared columns, applied in order.

A feature adds one or more columns to a design frame. Features run in the
order given, so a later one can read an earlier one's columns, and a feature
whose columns the frame already has is skipped. Categorical features are
one-hot encoded when vectors are assembled; continuous ones go in as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

from pricelab.operators import series
from pricelab.settings import SECURITY, WINDOWS


@dataclass(frozen=True)
class Feature:
    """A named transform with the columns it adds."""

    name: str
    outputs: tuple[str, ...]
    transform: Callable[[DataFrame], DataFrame]
    categorical: bool = False


def security_price(bars: DataFrame, security: str = SECURITY, max_days: int | None = None) -> Feature:
    """The security's open on the same date (null when it did not trade)."""
    col = f"{security}_open"
    return Feature(col, (col,), lambda df: series.attach_security_price(df, bars, security, max_days=max_days))


def moving_averages(base: str, windows: Iterable[int] = WINDOWS) -> Feature:
    windows = tuple(windows)
    return Feature(f"{base}_sma", tuple(f"{base}_sma_{h}" for h in windows),
                   lambda df: series.moving_average(df, base, windows))


def average_returns(base: str, windows: Iterable[int] = WINDOWS) -> Feature:
    """Returns of each moving average of ``base`` over the same lags."""
    windows = tuple(windows)
    outputs = tuple(f"{base}_sma_{h}_rets_{k}" for h in windows for k in windows)

    def add(df: DataFrame) -> DataFrame:
        w = series.series_window()
        from pricelab.functions.guarded import simple_return
        from pyspark.sql import functions as F
        return df.withColumns({f"{base}_sma_{h}_rets_{k}": simple_return(F.col(f"{base}_sma_{h}"),
                                                                           F.lag(f"{base}_sma_{h}", k).over(w))
                               for h in windows for k in windows})
    return Feature(f"{base}_sma_rets", outputs, add)


def default_feature_set(bars: DataFrame, security: str = SECURITY, windows: Iterable[int] = WINDOWS,
                        max_days: int | None = None) -> list[Feature]:
    """The security's open, its moving averages and the averages' returns: 31 columns."""
    base = f"{security}_open"
    return [security_price(bars, security, max_days), moving_averages(base, windows), average_returns(base, windows)]


def apply_features(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Apply features in order, skipping any whose columns ``df`` already has."""
    for f in features:
        if not all(c in df.columns for c in f.outputs):
            df = f.transform(df)
    return df


def output_columns(features: Sequence[Feature], categorical: bool | None = None) -> list[str]:
    """Declared columns in order, each once."""
    cols = [c for f in features if categorical is None or f.categorical == categorical for c in f.outputs]
    return list(dict.fromkeys(cols))


def fit_assembler(df: DataFrame, features: Sequence[Feature], selected: Sequence[str] | None = None,
                  output: str = "features") -> PipelineModel:
    """Assemble selected continuous columns in declaration order, then one-hot blocks of categorical ones.

    Categories are indexed by descending frequency; null and unseen values
    share an extra index that encodes as all zeros.
    """
    chosen = set(selected) if selected else None
    keep = [c for c in output_columns(features) if chosen is None or c in chosen]
    cont = [c for c in output_columns(features, False) if c in keep]
    cats = [c for c in output_columns(features, True) if c in keep]
    stages = []
    if cats:
        stages.append(StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                                    dropLast=True))
    stages.append(VectorAssembler(inputCols=cont + [f"{c}_vec" for c in cats], outputCol=output,
                                  handleInvalid="keep"))
    return Pipeline(stages=stages).fit(df)
