"""Queries without reference SQL, checked against brute-force Python over the same tables."""

import math
from collections import defaultdict

import pandas as pd
import pytest

from barsmith.plans import analytics, file_jobs, watchlist_jobs


def curated(data_dir, folder="sf0.01"):
    return pd.read_parquet(data_dir / folder / "curated_bars.parquet").sort_values(["provider", "provider_symbol", "trading_date"])


def test_ema_matches_recurrence(spark, data_dir):
    want = {}
    for (p, s), g in curated(data_dir).groupby(["provider", "provider_symbol"]):
        e12 = e26 = None
        for d, c in zip(g["trading_date"], g["close"]):
            e12 = c if e12 is None else 2 / 13 * c + (1 - 2 / 13) * e12
            e26 = c if e26 is None else 2 / 27 * c + (1 - 2 / 27) * e26
            want[(p, s, str(d)[:10])] = (e12, e26, e12 - e26)
    got = analytics.ema_indicators(spark, str(data_dir / "sf0.01")).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r["provider"], r["provider_symbol"], str(r["trading_date"]))]
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip((r["ema_12"], r["ema_26"], r["macd"]), w))


def test_return_quantiles_within_rank_tolerance(spark, data_dir):
    cur = curated(data_dir)
    cur["prev"] = cur.groupby(["provider", "provider_symbol"])["close"].shift()
    cur["ret"] = [None if (p is None or pd.isna(p) or p == 0) else c / p - 1 for c, p in zip(cur["close"], cur["prev"])]
    rets = {k: sorted(g["ret"].dropna()) for k, g in cur.groupby(["provider", "provider_symbol"])}
    for r in file_jobs.approx_return_quantiles(spark, str(data_dir / "sf0.01")).collect():
        xs = rets[(r["provider"], r["provider_symbol"])]
        n = len(xs)
        assert r["n"] == n
        for p, col in ((0.01, "q_01"), (0.05, "q_05"), (0.5, "q_50"), (0.95, "q_95"), (0.99, "q_99")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_files_per_day_within_three_percent(spark, data_dir):
    land = pd.read_parquet(data_dir / "sf0.1" / "quote_landings.parquet")
    land["d"] = pd.to_datetime(land["landed_at"], utc=True).dt.date
    exact = land.groupby("d").apply(lambda g: (g[["provider", "file_name"]].drop_duplicates().shape[0], len(g)))
    got = {r["landed_date"]: r for r in file_jobs.approx_distinct_files_per_day(spark, str(data_dir / "sf0.1")).collect()}
    assert set(got) == set(exact.index)
    for d, (files, n) in exact.items():
        assert abs(got[d]["approx_files"] - files) <= 0.03 * files and got[d]["landings"] == n


def test_heavy_files_thresholds(spark, data_dir):
    lines = pd.read_parquet(data_dir / "sf0.01" / "quote_lines.parquet", columns=["file_name"])
    share = lines["file_name"].value_counts() / len(lines)
    got = {r["file_name"]: r["approx_share"] for r in file_jobs.approx_heavy_files(spark, str(data_dir / "sf0.01")).collect()}
    assert set(share[share >= 0.05].index) <= set(got)
    assert all(share[f] >= 0.04 and abs(v - share[f]) <= 0.005 for f, v in got.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, data_dir, folder):
    wl = pd.read_parquet(data_dir / folder / "watchlist.parquet")[["provider", "provider_symbol"]].drop_duplicates()
    nodes = [f"{p}/{s}" for p, s in zip(wl["provider"], wl["provider_symbol"])]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    hubs = defaultdict(list)
    for n, p, s in zip(nodes, wl["provider"], wl["provider_symbol"]):
        hubs[("f", p, s.strip().lower().replace(".", "_") + "_d.csv")].append(n)
        hubs[("s", s.strip().upper())].append(n)
    for members in hubs.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    want = {}
    for members in comp.values():
        gid = min(members)
        for m in members:
            want[m] = (gid, len(members))
    got = {f"{r['provider']}/{r['provider_symbol']}": (r["group_id"], r["group_size"])
           for r in watchlist_jobs.symbol_identity_groups(spark, str(data_dir / folder)).collect()}
    assert got == want
