"""Small hand-built cases: hashes, parsing, indicators, report text and watchlist transitions.

Symbols, prices and notes are made up for the tests.
"""

import datetime as dt
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.functions.text import file_name_for, parse_date_text, parse_measure_text, row_hash, two_decimals
from barsmith.operators import indicators as ind
from barsmith.operators import loading as L
from barsmith.operators import watchlist as WL
from barsmith.operators.report import watchlist_report
from barsmith.sources.landings import parse_lines, validate_landings
from barsmith.sources.tables import SCHEMAS

TS = dt.datetime


def test_row_hash_covers_source_text(spark):
    df = spark.createDataFrame(
        [("demo", "AAA.US", "2024-01-02", "10", "11", "9", "10.5", "1000"),
         ("demo", "AAA.US", "2024-01-02", "10", "11", "9", "10.50", "1000")],
        "p string, s string, d string, o string, h string, l string, c string, v string",
    )
    got = [r[0] for r in df.select(row_hash("p", "s", "d", "o", "h", "l", "c", "v")).collect()]
    assert got == [
        "f6dffe479841af0728a37b4ef26bbaab38f3c8c83acf961ab721691218fcb530",
        "35a3691b2e6fba8dafc3d3db88199dff9147f79d52ce93ebb84d139bfc250e35",
    ]


def test_strict_dates_and_numbers(spark):
    dates = spark.createDataFrame([(x,) for x in ["2026-1-5", "2019-02-30", "2024-01", "2024-01-05x", "2024-02-29"]], "t string")
    assert [str(r[0]) if r[0] else None for r in dates.select(parse_date_text("t")).collect()] == [
        "2026-01-05", None, None, None, "2024-02-29"]
    nums = spark.createDataFrame([(x,) for x in [" 10.5 ", "1d", "abc", "", "-nan", "INF", "1e3", "0x1p3", "1_000"]], "t string")
    vals = [r[0] for r in nums.select(parse_measure_text("t")).collect()]
    assert vals[0] == 10.5 and vals[1] is None and vals[2] is None and vals[3] is None
    assert math.isnan(vals[4]) and vals[5] == math.inf and vals[6] == 1000.0 and vals[7] is None and vals[8] is None


def test_file_names_collide_for_typed_variants(spark):
    df = spark.createDataFrame([("ABC.US",), (" abc.us\t",), ("X.Y.Z",)], "s string")
    assert [r[0] for r in df.select(file_name_for("s")).collect()] == ["abc_us_d.csv", "abc_us_d.csv", "x_y_z_d.csv"]


def test_parse_and_validate_dirty_file(spark):
    lines = [
        (1, "a_d.csv", 1, "﻿Date,Open,High,Low,Close,Volume"),
        (1, "a_d.csv", 2, "2024-01-02,10,11,9,10.5,1000\r"),
        (1, "a_d.csv", 3, ""),
        (1, "a_d.csv", 4, "2024-01-03,10,5,11,9,10,100"),
        (1, "a_d.csv", 5, "2024-1-4,n/a,1,1,1,1"),
        (2, "b_d.csv", 1, "<html><body>oops</body></html>"),
    ]
    ldf = spark.createDataFrame(lines, SCHEMAS["quote_lines"])
    parsed = {r["line_no"]: r for r in parse_lines(ldf).where(F.col("landing_id") == 1).collect()}
    assert sorted(parsed) == [2, 4, 5]
    assert parsed[2]["volume_text"] == "1000" and parsed[2]["close"] == 10.5
    assert parsed[4]["volume"] == 10.0  # a decimal comma splits a field; extra fields are ignored
    assert parsed[5]["open"] is None and str(parsed[5]["trading_date"]) == "2024-01-04"
    landings = spark.createDataFrame([(1, "demo", "a_d.csv", TS(2024, 1, 5), 120), (2, "demo", "b_d.csv", TS(2024, 1, 5), 30), (3, "demo", "c_d.csv.tmp", TS(2024, 1, 5), 0)], SCHEMAS["quote_landings"])
    v = {r["landing_id"]: r for r in validate_landings(landings, ldf).collect()}
    assert v[1]["header_ok"] is False and v[1]["payload_ok"] is True and v[1]["bad_measure_lines"] == 1
    assert v[2]["payload_ok"] is False and v[3]["is_tmp"] is True and v[3]["payload_ok"] is False


def ramp(spark, n=60):
    rows = []
    day = dt.date(2024, 1, 1)
    for i in range(n):
        day += dt.timedelta(days=1 + (i % 3))  # gaps between dates must not matter
        rows.append(("demo", "AAA.US", day, 100.0 + i, 100.0 + i, 100.0 + i, 100.0 + i, 1000.0))
    return spark.createDataFrame(rows, "provider string, provider_symbol string, trading_date date, open double, high double, low double, close double, volume double")


def test_indicator_ramp(spark):
    got = {i + 1: r for i, r in enumerate(ind.tech_indicators(ramp(spark)).orderBy("trading_date").collect())}
    expect = {
        1: (100, None, 100, 100, None),
        2: (101, 0.01, 100.5, 100.5, None),
        20: (119, 0.008474576271186, 109.5, 109.5, None),
        21: (120, 0.008403361344538, 110.5, 110, 2.34116671374e-07),
        50: (149, 0.006756756756757, 139.5, 124.5, 9.10539932102e-08),
        60: (159, 0.006329113924051, 149.5, 134.5, 6.88273549758e-08),
    }
    for bar, vals in expect.items():
        r = got[bar]
        for name, want in zip(("close", "daily_return", "sma_20", "sma_50", "var_20d"), vals):
            if want is None:
                assert r[name] is None, (bar, name)
            else:
                assert math.isclose(r[name], want, rel_tol=1e-9), (bar, name, r[name], want)


def test_report_line_and_flat_series(spark):
    bars = ramp(spark)
    flat = spark.createDataFrame(
        [("demo", "FLAT.US", dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0, 10.0, 10.0, 10.0, 1.0) for i in range(21)],
        bars.schema,
    )
    wl = spark.createDataFrame(
        [("demo", "AAA.US", True, TS(2024, 1, 1), None, None), ("demo", "FLAT.US", True, TS(2024, 1, 1), None, None),
         ("demo", "GONE.US", False, TS(2024, 1, 1), TS(2024, 1, 2), None), ("demo", "EMPTY.US", True, TS(2024, 1, 1), None, None)],
        SCHEMAS["watchlist"],
    )
    rep = {r["provider_symbol"]: r for r in watchlist_report(bars.unionByName(flat), wl).collect()}
    assert sorted(rep) == ["AAA.US", "FLAT.US"]
    last = rep["AAA.US"]["latest_date"].isoformat()
    assert rep["AAA.US"]["line"] == f"AAA.US | {last} | 159.00 | 0.63 | 149.50 | 134.50 | 0.03"
    assert rep["FLAT.US"]["var_20d"] == 0.0 and rep["FLAT.US"]["vol_pct"] is None
    assert rep["FLAT.US"]["line"].endswith("| 10.00 | 10.00 | ")


def test_two_decimals_rounds_exact_binary(spark):
    df = spark.createDataFrame([(0.625,), (2.675,), (0.005,), (-0.001,), (None,), (1e7,)], "x double")
    assert [r[0] for r in df.select(two_decimals("x")).collect()] == ["0.62", "2.67", "0.01", "-0.00", "", "10000000.00"]


def wl_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["watchlist"])


def test_watchlist_transitions(spark):
    now = TS(2024, 2, 1)
    wl = wl_rows(spark, [
        ("demo", "OLD.US", False, TS(2024, 1, 1), TS(2024, 1, 5), "keep me"),
        ("demo", "LIVE.US", True, TS(2024, 1, 1), None, None),
    ])
    adds = spark.createDataFrame(
        [(1, "demo", "OLD.US", "add", None, TS(2024, 1, 10)), (2, "demo", "NEW.US", "add", "n1", TS(2024, 1, 11)),
         (3, "demo", "NEW.US", "add", "n2", TS(2024, 1, 12))], SCHEMAS["watchlist_requests"])
    out = {r["provider_symbol"]: r for r in WL.add_symbols(wl, adds, now).collect()}
    assert out["OLD.US"]["is_active"] and out["OLD.US"]["removed_at"] is None
    assert out["OLD.US"]["added_at"] == TS(2024, 1, 1) and out["OLD.US"]["notes"] == "keep me"
    assert out["NEW.US"]["added_at"] == now and out["NEW.US"]["notes"] == "n2"
    removes = spark.createDataFrame([(4, "demo", "UNKNOWN.US", "remove", None, TS(2024, 1, 13)), (5, "demo", "OLD.US", "remove", None, TS(2024, 1, 13))], SCHEMAS["watchlist_requests"])
    out = {r["provider_symbol"]: r for r in WL.remove_symbols(wl, removes, now).collect()}
    assert sorted(out) == ["LIVE.US", "OLD.US"] and out["OLD.US"]["removed_at"] == now


def test_request_replay_in_order(spark):
    wl = wl_rows(spark, [("demo", "A.US", True, TS(2024, 1, 1), None, "a")])
    reqs = spark.createDataFrame([
        (1, "demo", "B.US", "remove", None, TS(2024, 1, 2)),   # unknown yet: ignored
        (2, "demo", "B.US", "add", "b", TS(2024, 1, 3)),
        (3, "demo", "B.US", "remove", None, TS(2024, 1, 4)),
        (3, "demo", "B.US", "remove", None, TS(2024, 1, 4)),   # retried delivery
        (4, "demo", "A.US", "remove", None, TS(2024, 1, 5)),
        (5, "demo", "A.US", "add", None, TS(2024, 1, 6)),
        (6, "demo", "C.US", "remove", None, TS(2024, 1, 6)),
        (7, "demo", "b.us", "add", None, TS(2024, 1, 7)),      # a different key: case counts
    ], SCHEMAS["watchlist_requests"])
    out = {r["provider_symbol"]: r for r in WL.apply_requests(wl, reqs).collect()}
    assert sorted(out) == ["A.US", "B.US", "b.us"]
    assert out["B.US"]["is_active"] is False and out["B.US"]["removed_at"] == TS(2024, 1, 4)
    assert out["B.US"]["added_at"] == TS(2024, 1, 3) and out["B.US"]["notes"] == "b"
    assert out["A.US"]["is_active"] and out["A.US"]["removed_at"] is None and out["A.US"]["notes"] == "a"


def test_seed_only_empty_providers(spark):
    wl = wl_rows(spark, [("daybar", "X.US", False, TS(2024, 1, 1), TS(2024, 1, 2), None)])
    out = WL.seed_rows(spark, wl, ["daybar", "demo"], TS(2024, 2, 1)).orderBy("provider_symbol").collect()
    assert [r["provider"] for r in out] == ["demo"] * 6
    notes = {r["provider_symbol"]: r["notes"] for r in out}
    assert notes["AAPL.US"] == "seed symbol" and notes["SPY.US"] == "seeded default symbol"


def test_identity_groups_are_transitive(spark):
    wl = wl_rows(spark, [
        ("p", "ABC.US", True, TS(2024, 1, 1), None, None),
        ("p", " abc.us", True, TS(2024, 1, 1), None, None),   # same file as ABC.US
        ("q", "ABC.US ", True, TS(2024, 1, 1), None, None),   # same spelling after strip/upper
        ("q", "XYZ.US", True, TS(2024, 1, 1), None, None),
    ])
    out = {(r["provider"], r["provider_symbol"]): (r["group_id"], r["group_size"]) for r in WL.identity_groups(spark, wl).collect()}
    assert out[("p", "ABC.US")] == ("p/ abc.us", 3) and out[("q", "ABC.US ")] == ("p/ abc.us", 3)
    assert out[("q", "XYZ.US")] == ("q/XYZ.US", 1)


def test_load_window_overlap(spark):
    active = spark.createDataFrame([("d", "A"), ("d", "B"), ("d", "C")], "provider string, provider_symbol string")
    marks = spark.createDataFrame(
        [("d", "A", dt.date(2024, 1, 15), "r", TS(2024, 1, 15), "success"), ("d", "B", dt.date(1900, 1, 1), "r", TS(2024, 1, 15), "failed")],
        SCHEMAS["load_marks"])
    w = {r["provider_symbol"]: str(r["date_from"]) for r in L.load_windows(active, marks, dt.date(2024, 1, 17)).collect()}
    assert w == {"A": "2024-01-05", "B": "1899-12-22", "C": "1900-01-01"}
