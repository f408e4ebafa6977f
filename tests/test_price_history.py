"""Validity periods, watch periods and comparison by digests against direct versions, on made-up bars."""

import datetime as dt
import random

from pyspark.sql import functions as F

from barsmith.operators import digest_tree, validity, watch_periods
from barsmith.plans.price_history import record_runs
from barsmith.sources.store import Store
from barsmith.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 1, 20)
DAYS = [dt.date(2025, 12, 30), dt.date(2026, 1, 2), dt.date(2026, 1, 5)]


def raw_row(symbol: str, day: dt.date, value: int, hour: int, run: str) -> tuple:
    price = float(value)
    return ("p", symbol, day, price, price, price, price, 1.0, "x", START + dt.timedelta(hours=hour), run, f"hash{value}")


def made_up_runs(draw: random.Random, n: int) -> dict[str, list[tuple]]:
    """Runs an hour apart, each seeing most bars; values go back and forth."""
    return {
        f"run{hour}": [
            raw_row(symbol, day, draw.randint(1, 2), hour, f"run{hour}") for symbol in "AB" for day in DAYS if draw.random() < 0.8
        ]
        for hour in range(n)
    }


def known(rows: list[tuple], moment: dt.datetime) -> set:
    """The newest value of each bar seen by ``moment``."""
    newest = {}
    for row in sorted((r for r in rows if r[9] <= moment), key=lambda r: r[9]):
        newest[row[1], row[2]] = row[11]
    return {(*bar, value) for bar, value in newest.items()}


def test_any_past_state_can_be_read_after_late_runs(spark, scratch_dir):
    draw = random.Random(4)
    runs = made_up_runs(draw, 8)
    store = Store(spark, str(scratch_dir / "store"))
    arrivals = [["run1", "run4"], ["run7"], ["run0"], ["run3", "run2"], ["run6"], ["run5"], ["run3"]]  # the last one again
    seen = set()
    for arrived in arrivals:
        fresh = [r for run in arrived if run not in seen for r in runs[run]]
        seen.update(arrived)
        if fresh:
            store.append_run("raw_bars", spark.createDataFrame(fresh, SCHEMAS["raw_bars"]))
        record_runs(store, arrived)
        rows = [r for run in seen for r in runs[run]]
        periods = store.read("price_periods").cache()
        for hour in range(-1, 9, 1 if len(seen) == 8 else 5):
            moment = START + dt.timedelta(hours=hour, minutes=30)
            got = validity.prices_as_of(periods, moment).select("provider_symbol", "trading_date", "row_hash").collect()
            assert len(got) == len(set(got)) and set(map(tuple, got)) == known(rows, moment)
    assert periods.where("valid_to is not null and valid_to <= valid_from").count() == 0


def test_late_value_without_kept_sightings(spark):
    seen = spark.createDataFrame([raw_row("A", DAYS[0], 1, h, "r") for h in (0, 2, 6)], SCHEMAS["raw_bars"])
    late = spark.createDataFrame([raw_row("A", DAYS[0], 2, 1, "late")], SCHEMAS["raw_bars"])
    periods = validity.periods_of(validity.sightings(seen))
    merged = validity.add_sightings(periods, validity.sightings(late)).orderBy("valid_from").collect()
    # the old value is known to hold again from its last sighting on
    assert [(r.row_hash, r.valid_from.hour - 20 + 24 * (r.valid_from.day - 1)) for r in merged] == [("hash1", 0), ("hash2", 1), ("hash1", 6)]
    assert validity.add_sightings(periods, validity.sightings(late).limit(0)).count() == 1


def test_digest_tree_reads_only_years_that_differ(spark):
    draw = random.Random(9)
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=9 * n) for n in range(280)]
    bars = {(s, d): f"h{draw.random()}" for s in "ABC" for d in days}
    other = dict(bars)
    changed = [k for k in bars if k[1].year in (2020, 2023)]
    for key in draw.sample(changed, 12):
        other[key] = "other"
    for key in draw.sample(changed, 5):
        other.pop(key)
    other["D", dt.date(2020, 5, 5)] = "new"

    def frame(rows):
        return spark.createDataFrame([("p", s, d, h) for (s, d), h in rows.items()], "provider string, provider_symbol string, trading_date date, row_hash string")

    curated, asked = frame(other), []

    def read_years(years):
        asked.extend(years)
        return curated.where(F.year("trading_date").isin(years))

    found = digest_tree.differences(frame(bars), digest_tree.month_digests(curated), read_years).collect()
    expected = {(*k, bars.get(k), other.get(k)) for k in bars.keys() | other.keys() if bars.get(k) != other.get(k)}
    assert {(r.provider_symbol, r.trading_date, r.file_hash, r.curated_hash) for r in found} == expected
    assert set(asked) == {k[1].year for k in bars.keys() | other.keys() if bars.get(k) != other.get(k)}
    same = digest_tree.differences(curated, digest_tree.month_digests(curated), read_years)
    assert same.count() == 0


def test_rows_within_several_watch_periods(spark):
    draw = random.Random(2)

    def day():
        return dt.date(2018, 1, 1) + dt.timedelta(days=draw.randint(0, 2500))

    spans = [("p", draw.choice("AB"), *sorted((day(), day())), n) for n in range(300)]
    spans = [(p, s, max(a, b - dt.timedelta(days=draw.randint(0, 40))), b, n) for p, s, a, b, n in spans]
    periods = [("p", draw.choice("AB"), day(), draw.choice([None, day()])) for _ in range(12)]
    got = watch_periods.within_periods(
        spark.createDataFrame(spans, "provider string, provider_symbol string, span_from date, span_to date, n int"),
        spark.createDataFrame(periods, "provider string, provider_symbol string, watched_from date, watched_to date"),
    )
    expected = sorted((n, f) for _, s, a, b, n in spans for _, t, f, u in periods if s == t and a >= f and (u is None or b <= u))
    assert sorted((r.n, r.watched_from) for r in got.collect()) == expected
