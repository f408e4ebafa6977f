"""Return quantiles from sketches, held against the exact returns."""

import datetime as dt
import random

import numpy as np
import pytest

from barsmith.operators.return_sketches import RANKS, return_quantiles, year_sketches
from barsmith.plans.return_risk import refresh_sketches, stored_sketches
from barsmith.sources.store import Store
from barsmith.sources.tables import SCHEMAS

FIRST = dt.date(2014, 3, 1)


def made_up_closes(n: int = 4000) -> dict[dt.date, float]:
    draw, price, closes = random.Random(5), 100.0, {}
    for i in range(n):
        price *= 1 + draw.gauss(0, 0.02)
        closes[FIRST + dt.timedelta(days=i)] = price
    return closes


def bars(spark, closes: dict[str, dict[dt.date, float]]):
    rows = [("p", s, day, c, c, c, c, 1.0, "h", None, None, "r", 0, False) for s, days in closes.items() for day, c in days.items()]
    return spark.createDataFrame(rows, SCHEMAS["curated_bars"])


def assert_close_ranks(row, closes: dict[dt.date, float], first_year: int = 0) -> None:
    days = sorted(closes)
    exact = np.sort([closes[b] / closes[a] - 1 for a, b in zip(days, days[1:]) if b.year >= first_year])
    assert row["n"] == len(exact)
    for name, rank in RANKS.items():
        assert np.searchsorted(exact, row[name]) / len(exact) == pytest.approx(rank, abs=0.006)


def test_quantiles_lie_within_the_stated_error(spark):
    closes = made_up_closes()
    odd = {"ONE": {FIRST: 5.0}, "ZERO": {FIRST: 0.0, FIRST + dt.timedelta(days=1): 2.0}}
    sketches = year_sketches(bars(spark, {"A": closes, **odd})).cache()
    rows = {r["provider_symbol"]: r for r in return_quantiles(sketches).collect()}
    assert_close_ranks(rows["A"], closes)
    assert [(rows[s]["n"], rows[s]["q_50"]) for s in odd] == [(0, None), (0, None)]
    late = return_quantiles(sketches.where("provider_symbol = 'A'"), first_year=2020).collect()[0]
    assert_close_ranks(late, closes, 2020)
    assert return_quantiles(sketches.where("false")).collect() == []


def test_a_correction_reads_and_writes_its_own_year_only(spark, tmp_path):
    closes = made_up_closes(1200)
    store = Store(spark, str(tmp_path))

    def publish(years):
        written = store.write_years("curated_bars", bars(spark, {"A": {d: c for d, c in closes.items() if d.year in years}}), years)
        store.publish_years("curated_bars", written, years)
        refresh_sketches(store, years)

    publish([2014, 2015, 2016, 2017])
    before = set(stored_sketches(store).inputFiles())
    closes[dt.date(2015, 12, 31)] *= 3  # also changes the first return of 2016
    publish([2015])
    after = set(stored_sketches(store).inputFiles())
    assert len(before - after) == 1 and "part=2015" in (before - after).pop()
    assert_close_ranks(return_quantiles(stored_sketches(store)).collect()[0], closes)
