"""Watchlist commands against a brute-force replay that applies requests one at a time."""

import datetime as dt

import pandas as pd
import pytest

from barsmith.operators import dashboard
from barsmith.plans import watchlist_jobs

NOW = pd.Timestamp(dt.datetime(2026, 12, 31, 21, 30))


def frames(data_dir, folder):
    base = data_dir / folder
    wl = pd.read_parquet(base / "watchlist.parquet").drop_duplicates()
    req = pd.read_parquet(base / "watchlist_requests.parquet").drop_duplicates("request_id")
    for df, cols in ((wl, ["added_at", "removed_at"]), (req, ["requested_at"])):
        for c in cols:
            df[c] = pd.to_datetime(df[c], utc=True).dt.tz_localize(None)
    return wl, req


def to_state(wl):
    return {(r.provider, r.provider_symbol): dict(is_active=bool(r.is_active), added_at=r.added_at, removed_at=r.removed_at,
                                                   notes=r.notes) for r in wl.itertuples()}


def normal(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def result_state(df):
    return {(r["provider"], r["provider_symbol"]): dict(is_active=r["is_active"], added_at=r["added_at"], removed_at=r["removed_at"],
                                                         notes=r["notes"]) for r in df.collect()}


def same(a, b):
    assert set(a) == set(b)
    for k in a:
        for f in ("is_active", "added_at", "removed_at", "notes"):
            assert normal(a[k][f]) == normal(b[k][f]), (k, f, a[k][f], b[k][f])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_requests_matches_sequential_replay(spark, data_dir, folder):
    wl, req = frames(data_dir, folder)
    state = to_state(wl)
    for r in req.sort_values(["requested_at", "request_id"]).itertuples():
        key = (r.provider, r.provider_symbol)
        if r.action == "add":
            if key in state:
                s = state[key]
                s.update(is_active=True, removed_at=None, notes=r.notes if r.notes is not None else s["notes"])
            else:
                state[key] = dict(is_active=True, added_at=r.requested_at, removed_at=None, notes=r.notes)
        elif key in state:
            state[key].update(is_active=False, removed_at=r.requested_at)
    same(result_state(watchlist_jobs.apply_watchlist_requests(spark, str(data_dir / folder))), state)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_add_and_remove_batches(spark, data_dir, folder):
    wl, req = frames(data_dir, folder)
    state = to_state(wl)
    adds = req[req.action == "add"].sort_values(["requested_at", "request_id"])
    for r in adds.itertuples():
        key = (r.provider, r.provider_symbol)
        if key in state:
            s = state[key]
            s.update(is_active=True, removed_at=None, notes=r.notes if r.notes is not None else s["notes"])
        else:
            state[key] = dict(is_active=True, added_at=NOW, removed_at=None, notes=r.notes)
    same(result_state(watchlist_jobs.add_symbols(spark, str(data_dir / folder))), state)

    state = to_state(wl)
    for r in req[req.action == "remove"].itertuples():
        key = (r.provider, r.provider_symbol)
        if key in state:
            state[key].update(is_active=False, removed_at=NOW)
    same(result_state(watchlist_jobs.remove_symbols(spark, str(data_dir / folder))), state)


def test_each_active_symbol_has_its_own_page(spark, data_dir, scratch_dir):
    from barsmith.plans.watchlist_jobs import watchlist_dashboard

    pages = scratch_dir / "pages"
    rows = watchlist_dashboard(spark, str(data_dir / "sf0.01"), str(pages)).collect()
    texts = [path.read_text() for path in pages.glob("provider=*/page=*/part-*")]
    assert len(texts) == len(rows) > 0
    for row in rows:
        mine = [t for t in texts if f"<h1>{row.provider} {' '.join(row.provider_symbol.split())}" in " ".join(t.split())]
        assert mine and any(str(row.latest_date or "-") in t and t.count("<polyline") == 3 for t in mine)


def test_chart_bounds_are_sought_once_for_each_page(spark):
    closes = [1.0, 2.0, 1.5]
    row = ("daybar", "AAA.US", None, 1.5, None, None, None, None, [NOW.date()] * 3, closes, closes, closes)
    schema = (
        "provider string, provider_symbol string, latest_date date, latest_close double, ret_pct double, vol_pct double, load_status string, "
        "last_success_date date, chart_dates array<date>, chart_closes array<double>, chart_sma_20 array<double>, chart_sma_50 array<double>"
    )
    page = dashboard.with_bounds(spark.createDataFrame([row], schema)).select(dashboard.chart_page())
    assert page._jdf.queryExecution().optimizedPlan().toString().count("array_min(") == 1
    assert 'points="0.0,320.0 480.0,0.0 960.0,160.0"' in page.first()[0]
