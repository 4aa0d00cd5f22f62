"""Which other security foretells a target best: every pair screened feature by feature."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.operators import curves
from pricelab.operators.grouped import per_series
from pricelab.operators.series import direction_label, series_window
from pricelab.session import broadcast_within
from pricelab.settings import HORIZON, WINDOWS, feature_names


def _before(x: np.ndarray, k: int) -> np.ndarray:
    """The value ``k`` slots earlier, NaN where there is none."""
    return np.concatenate([np.full(min(k, len(x)), np.nan), x[:max(len(x) - k, 0)]])


def slot_features(slots: np.ndarray, prices: np.ndarray, windows: Sequence[int]) -> np.ndarray:
    """The price, its moving averages and their returns at each of ``slots``, one line per feature.

    The numbers of :func:`pricelab.operators.series.security_features`, to the last
    bit, with NaN for null. A slot without a price counts as a row but not in a mean.
    """
    size = int(slots.max()) + 1
    price, known = np.full(size, np.nan), np.zeros(size)
    price[slots], known[slots] = prices, 1.0
    added = np.where(known > 0, price, 0.0)
    averages, returns = [], []
    with np.errstate(all="ignore"):
        for h in windows:
            total, count = np.zeros(size), np.zeros(size)
            for back in range(min(h, size) - 1, -1, -1):
                total[back:] += added[:size - back]
                count[back:] += known[:size - back]
            averages.append(total / count)
            for k in windows:
                base = _before(averages[-1], k)
                returns.append(np.where(base == 0, np.nan, (averages[-1] - base) / base))
    return np.stack([price, *averages, *returns])[:, slots]


def round_half_up(x: np.ndarray, digits: int) -> np.ndarray:
    """Numbers to ``digits`` decimals as Spark's ``round`` gives them.

    Only numbers about half way between two results, or too large to tell, need exact decimals.
    """
    with np.errstate(all="ignore"):
        out, scaled = np.round(x, digits), np.abs(x) * 10.0 ** digits
        exact = np.isfinite(x) & ~(np.abs(scaled - np.floor(scaled) - 0.5) > scaled * 2.0 ** -50)
    if exact.any():
        with localcontext(prec=700):
            step = Decimal(1).scaleb(-digits)
            out[exact] = [float(Decimal(repr(v)).quantize(step, ROUND_HALF_UP)) for v in x[exact].tolist()]
    return out


def screen_securities(bars: DataFrame, targets: Sequence[str], horizon: int = HORIZON,
                      windows: Iterable[int] = WINDOWS, digits: int = 9) -> DataFrame:
    """ROC area of each feature of every other symbol as a score for each target's direction.

    ``bars`` holds one row per (symbol, date). A pair's features run on the
    target's calendar, so a day on which the security did not trade takes a slot
    without a price. Rows with a null or NaN feature are left out; scores equal to
    ``digits`` decimals are tied. Each pair is screened on its own, so a further
    security changes no other result.

    Only dates and prices are shuffled, once, by security. They meet the targets'
    numbered days there, and a pair's features never leave its task.
    """
    windows = list(windows)
    labelled = direction_label(bars.where(F.col("symbol").isin(*targets)).select("symbol", "date", "open"), horizon)
    slot = (F.row_number().over(series_window()) - 1).alias("slot")
    days = (labelled.select("date", F.struct(F.col("symbol").alias("target"), slot, "label").alias("_day"))
            .groupBy("date").agg(F.collect_list("_day").alias("_days")))
    # A fixed number of tasks: sized by their narrow input, few tasks would hold and sort the rows of too many pairs.
    tasks = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prices = (bars.where(F.col("open").isNotNull()).select(F.col("symbol").alias("security"), "date", F.col("open").alias("price"))
              .repartition(tasks, "security"))
    rows = (prices.join(broadcast_within(days, labelled.count()), "date")
            .select("security", "price", F.explode("_days").alias("_day")).select("security", "price", "_day.*")
            .where("target <> security"))

    def run(series: pa.Table, values: np.ndarray) -> dict:
        features = slot_features(series["slot"].to_numpy(), values[0], windows)
        whole = ~np.isnan(features).any(axis=0)
        scores = round_half_up(features[:, whole], digits)
        return curves.series_roc_areas(series["label"].to_numpy()[whole], scores if whole.any() else scores[:0])

    names = [n.removeprefix("sec_") for n in feature_names("sec", windows)]
    areas = per_series(rows, ("security", "target"), names, run, curves.ROC_COLUMNS, ("slot", "label"), inputs=["price"])
    return areas.select("target", "security", "feature", "roc_auc", (F.col("P") + F.col("N")).alias("n"), F.col("P").alias("positives"))
