"""Variance regimes against an exhaustive search over all cuts, on made-up returns."""

import math

import numpy as np
import pytest

from barsmith.operators import regimes
from barsmith.plans import analytics
from barsmith.sources.tables import SYM, read_table


def all_cuts(n: int, least: int, start: int = 0):
    """Every way to cut the positions from ``start`` on into regimes of at least ``least``."""
    yield [start]
    for cut in range(start + least, n - least + 1):
        for rest in all_cuts(n, least, cut):
            yield [start, *rest]


def total(returns: np.ndarray, starts: list[int]) -> float:
    parts = [returns[a:b] for a, b in zip(starts, [*starts[1:], len(returns)])]
    return sum(len(p) * math.log(max(p.var(), 1e-8)) + 3 * math.log(len(returns)) for p in parts)


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_an_exhaustive_search(seed):
    draw = np.random.default_rng(seed)
    scale = np.repeat(draw.choice([0.0, 1e-5, 0.003, 0.02, 0.3], 6), draw.integers(12, 18, 6))
    returns = draw.normal(size=len(scale)) * scale
    if seed % 3 == 0:
        returns[draw.integers(len(returns))] = 5000.0  # a price written in another unit
    if seed == 1:
        returns[:] = 0.0
    best = min(all_cuts(len(returns), 20), key=lambda c: (round(total(returns, c), 7), len(c), c))
    assert regimes.regime_starts(returns) == best


def test_long_series_with_and_without_dropped_cuts(monkeypatch):
    draw = np.random.default_rng(3)
    returns = np.concatenate([draw.normal(size=n) * s for n, s in ((300, 0.01), (90, 0.05), (400, 0.008), (25, 0.2), (200, 0.02))])
    found = regimes.regime_starts(returns)
    monkeypatch.setattr(regimes, "LEAST_VARIANCE", 1e-8)
    quiet = returns.copy()
    assert len(found) == 5 and all(abs(a - b) < 10 for a, b in zip(found, (0, 300, 390, 790, 815)))
    quiet[-20:] = 0.0  # a constant stretch keeps every cut in the running
    assert regimes.regime_starts(quiet)[:5] == found


def test_regimes_cover_every_return(spark, data_dir):
    base = str(data_dir / "sf0.01")
    rows = analytics.volatility_regimes(spark, base).toPandas()
    returns = analytics.daily_returns(spark, base).where("close > 0 and daily_return is not null").groupBy(*SYM).count().toPandas()
    covered = rows.groupby(SYM)["n_returns"].sum()
    expected = returns.set_index(SYM)["count"]
    assert covered.to_dict() == expected[expected >= 20].to_dict()
    for _, symbol in rows.sort_values("regime_no").groupby(SYM):
        assert list(symbol["regime_no"]) == list(range(1, len(symbol) + 1))
        assert (symbol["n_returns"] >= 20).all() and (symbol["start_date"].iloc[1:].to_numpy() > symbol["end_date"].iloc[:-1].to_numpy()).all()
    assert analytics.volatility_regimes(spark, base).columns == list(rows.columns)
    assert regimes.volatility_regimes(read_table(spark, base, "curated_bars").limit(5)).count() == 0
