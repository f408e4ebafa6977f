"""Calm and turbulent periods: each symbol's returns cut where their variance changes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.indicators import daily_returns
from barsmith.sources.tables import SYM

LEAST_RETURNS = 20
PRICE_OF_A_REGIME = 3  # times the logarithm of the number of returns
LEAST_VARIANCE = 1e-8
EQUAL = 1e-9  # sums closer than this count as equal

REGIME_SCHEMA = (
    "provider string, provider_symbol string, regime_no int, start_date date, end_date date, n_returns long, volatility double"
)


def regime_starts(returns: np.ndarray, least: int = LEAST_RETURNS) -> list[int]:
    """First positions of the regimes that make the sum of ``n * ln(variance)`` and their prices least.

    Dynamic programming from the end: for each start the best next cut. Of equal sums the fewest
    regimes win, then the earliest cuts. A cut that is worse than splitting the regime once more
    stays worse for all earlier starts, so it is dropped; that holds unless variances are so
    small that they are raised to the minimum.
    """
    n = len(returns)
    wide = (returns - returns.mean()).astype(np.longdouble)  # sums of squares keep small variances next to large jumps
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (wide, wide * wide))

    def variances(start, ends):
        size = ends - start
        mean = (sums[ends] - sums[start]) / size
        return ((squares[ends] - squares[start]) / size - mean * mean).astype(float)

    starts = np.arange(n - least + 1)
    may_drop = variances(starts, starts + least).min() > 2 * LEAST_VARIANCE
    price = PRICE_OF_A_REGIME * math.log(n)
    best, regimes, cut = np.full(n + 1, math.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    best[n], dropped = 0.0, np.full(n + 1, -1)  # a cut is out for starts up to ``dropped``
    cuts = np.array([n])
    for start in range(n - least, -1, -1):
        if math.isfinite(best[start + least]) and start + least < n:
            cuts = np.concatenate([[start + least], cuts])
        cuts = cuts[dropped[cuts] < start]
        costs = (cuts - start) * np.log(np.maximum(variances(start, cuts), LEAST_VARIANCE)) + best[cuts]
        least_cost = costs.min()
        margin = EQUAL * max(1.0, abs(least_cost))
        equal = cuts[costs <= least_cost + margin]
        chosen = equal[np.lexsort((equal, regimes[equal]))[0]]
        best[start], regimes[start], cut[start] = least_cost + price, regimes[chosen] + 1, chosen
        if may_drop:
            worse = cuts[costs > best[start] + margin]
            dropped[worse] = np.maximum(dropped[worse], start - least)
    found, at = [], 0
    while at < n:
        found.append(at)
        at = cut[at]
    return found


def symbol_regimes(series: pd.DataFrame) -> pd.DataFrame:
    """Regimes of one symbol's dated returns."""
    series = series.sort_values("trading_date")
    returns, dates = series["daily_return"].to_numpy(), series["trading_date"].to_numpy()
    if len(returns) < LEAST_RETURNS:
        return pd.DataFrame(columns=[field.split()[0] for field in REGIME_SCHEMA.split(", ")])
    starts = regime_starts(returns)
    ends = [*starts[1:], len(returns)]
    return pd.DataFrame(
        {
            "provider": series["provider"].iloc[0],
            "provider_symbol": series["provider_symbol"].iloc[0],
            "regime_no": range(1, len(starts) + 1),
            "start_date": dates[starts],
            "end_date": dates[np.array(ends) - 1],
            "n_returns": np.subtract(ends, starts),
            "volatility": [returns[a:b].std() for a, b in zip(starts, ends)],
        }
    )


def volatility_regimes(curated: DataFrame) -> DataFrame:
    """One row per symbol and regime, with its dates, number of returns and their deviation.

    Bars without a positive, finite close are left out first, and symbols with fewer than
    ``LEAST_RETURNS`` returns are absent. A task holds one symbol's returns at a time; the
    trading calendar bounds them.
    """
    bars = curated.where((F.col("close") > 0) & (F.col("close") < float("inf")))  # NaN sorts above infinity
    returns = daily_returns(bars).where("daily_return is not null").select(*SYM, "trading_date", "daily_return")
    return returns.groupBy(*SYM).applyInPandas(symbol_regimes, REGIME_SCHEMA)
