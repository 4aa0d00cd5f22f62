"""Defaults shared by the feature, labelling and modelling code."""

from __future__ import annotations

# Symbol whose opens, averages and returns are the default features.
SECURITY = "SPY"
# Rows ahead that the direction label looks at.
HORIZON = 14
# Moving-average lengths and return lags, in rows.
WINDOWS = (3, 5, 10, 15, 20)
# Bins of the weight-of-evidence screen.
WOE_BINS = 20
# Largest number of points a thinned ROC curve keeps.
ROC_MAX_POINTS = 1000
# Suffix a vendor feed adds to currency-pair symbols.
FX_SUFFIX = "=X"
# Rows a small side may hold before it is shuffled instead of broadcast. The
# broadcast sides are narrow (a date and a price, or one spec's settings), so a
# million rows stays within tens of megabytes.
BROADCAST_MAX_ROWS = 1_000_000


def feature_names(prefix: str = SECURITY, windows=WINDOWS) -> list[str]:
    """The 31 default feature names in declaration order.

    The security's open, its moving averages, then the returns of each average,
    averages in the outer loop and return lags in the inner one.
    """
    base = f"{prefix}_open"
    names = [base]
    names += [f"{base}_sma_{h}" for h in windows]
    names += [f"{base}_sma_{h}_rets_{k}" for h in windows for k in windows]
    return names
