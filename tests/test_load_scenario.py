"""A multi-run load over hand-written price files: backfill, revision, replay, stale file, failures.

The files, symbols and prices below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.operators.indicators import tech_indicators
from barsmith.plans.load import NoActiveSymbols, RunParams, RunStopped, run_load
from barsmith.plans.repair import repair, stored_indicators
from barsmith.plans.watchlist_jobs import apply_queue
from barsmith.sources.store import Store
from barsmith.sources.tables import SCHEMAS

HEADER = "Date,Open,High,Low,Close,Volume"
FILE_A = [
    HEADER,
    "2024-01-02,10,11,9,10.5,1000",
    "2024-01-04,10,11,9,10,1000",
    "2024-01-05,10,12,9,11,1100",
    "2024-01-12,11,12,10,11.5,1200",
    "2024-01-15,11,13,11,12,1300",
]
FILE_B = [
    HEADER,
    "2024-01-02,10,11,9,10.5,1000",
    "2024-01-04,10,11,9,10.2,1000",
    "2024-01-05,10,12,9,11,1100",
    "2024-01-12,11,12,10,11.50,1200",
    "2024-01-15,11,13,11,12.5,1300",
    "2024-01-16,12,13,12,13,1400",
    "2024-01-18,13,14,12,13.5,1500",
]
# a second symbol with the same dates and other prices catches joins that omit the symbol
FILE_C = [HEADER] + [ln.replace(",10,", ",20,") for ln in FILE_A[1:]]
TS = dt.datetime


def write_landing_folder(spark, folder, landings):
    """landings: list of (landing_id, file_name, landed_at, lines)."""
    lrows, qrows = [], []
    for lid, name, at, lines in landings:
        body = "\n".join(lines)
        lrows.append((lid, "demo", name, at, len(body.encode())))
        qrows += [(lid, name, i + 1, text) for i, text in enumerate(lines)]
    spark.createDataFrame(lrows, SCHEMAS["quote_landings"]).write.parquet(f"{folder}/quote_landings.parquet")
    spark.createDataFrame(qrows or [], SCHEMAS["quote_lines"]).write.parquet(f"{folder}/quote_lines.parquet")
    return str(folder)


def new_store(spark, root, symbols):
    store = Store(spark, str(root))
    rows = [("demo", s, True, TS(2024, 1, 1), None, None) for s in symbols]
    store.replace("watchlist", spark.createDataFrame(rows, SCHEMAS["watchlist"]))
    return store


def counts(result):
    return {
        r["provider_symbol"]: (str(r["date_from"]), r["raw_count"], r["stg_count"], r["ins"], r["upd"], r["same"], r["status"], r["error_stage"])
        for r in result.symbols.collect()
    }


def test_backfill_revision_replay_and_stale_file(spark, scratch_dir):
    l1 = write_landing_folder(spark, scratch_dir / "l1", [(1, "aaa_us_d.csv", TS(2024, 1, 15, 20), FILE_A), (10, "bbb_us_d.csv", TS(2024, 1, 15, 20), FILE_C)])
    l2 = write_landing_folder(spark, scratch_dir / "l2", [(1, "aaa_us_d.csv", TS(2024, 1, 15, 20), FILE_A), (2, "aaa_us_d.csv", TS(2024, 1, 17, 20), FILE_B), (10, "bbb_us_d.csv", TS(2024, 1, 15, 20), FILE_C)])
    l4 = write_landing_folder(spark, scratch_dir / "l4", [(1, "aaa_us_d.csv", TS(2024, 1, 15, 20), FILE_A), (2, "aaa_us_d.csv", TS(2024, 1, 17, 20), FILE_B), (3, "aaa_us_d.csv", TS(2024, 1, 17, 21), FILE_A), (10, "bbb_us_d.csv", TS(2024, 1, 15, 20), FILE_C)])
    store = new_store(spark, scratch_dir / "store", ["AAA.US", "BBB.US"])

    r1 = run_load(spark, store, l1, RunParams("r1", dt.date(2024, 1, 15), TS(2024, 1, 15, 21)))
    assert counts(r1)["AAA.US"] == ("1900-01-01", 5, 5, 5, 0, 0, "success", None)
    r2 = run_load(spark, store, l2, RunParams("r2", dt.date(2024, 1, 17), TS(2024, 1, 17, 21)))
    assert counts(r2)["AAA.US"] == ("2024-01-05", 4, 4, 1, 2, 1, "success", None)
    again = run_load(spark, store, l2, RunParams("r2", dt.date(2024, 1, 17), TS(2024, 1, 17, 22)))
    assert counts(again)["AAA.US"] == ("2024-01-06", 4, 4, 0, 0, 0, "success", None)
    r3 = run_load(spark, store, l2, RunParams("r3", dt.date(2024, 1, 17), TS(2024, 1, 17, 23)))
    assert counts(r3)["AAA.US"] == ("2024-01-06", 3, 3, 0, 0, 3, "success", None)
    r4 = run_load(spark, store, l4, RunParams("r4", dt.date(2024, 1, 17), TS(2024, 1, 18, 1)))
    assert counts(r4)["AAA.US"] == ("2024-01-06", 2, 2, 0, 2, 0, "success", None)

    cur = {str(r["trading_date"]): r for r in store.read("curated_bars").where(F.col("provider_symbol") == "AAA.US").collect()}
    assert cur["2024-01-12"]["revision_count"] == 2 and cur["2024-01-15"]["revision_count"] == 2
    assert "2024-01-16" in cur and cur["2024-01-04"]["close"] == 10.0  # the early correction is missed
    assert cur["2024-01-02"]["first_ingested_at"] == TS(2024, 1, 15, 21)
    other = {str(r["trading_date"]): r["open"] for r in store.read("curated_bars").where(F.col("provider_symbol") == "BBB.US").collect()}
    assert other["2024-01-02"] == 20.0
    marks = {r["provider_symbol"]: r for r in store.read("load_marks").collect()}
    assert str(marks["AAA.US"]["last_success_date"]) == "2024-01-16" and marks["AAA.US"]["status"] == "success"
    log = store.read("run_log").where(F.col("run_id") == "r4").collect()[0]
    assert log["status"] == "success" and log["ended_at"] is not None and log["symbols_success"] == 2
    raw_r2 = store.read("raw_bars").where((F.col("run_id") == "r2") & (F.col("provider_symbol") == "AAA.US")).count()
    assert raw_r2 == 4  # the replay of r2 added no raw rows


def test_failures_are_isolated(spark, scratch_dir):
    good = [HEADER, "2024-01-02,10,11,9,10.5,1000", "2024-01-03,10,11,9,10.6,1000"]
    files = {
        "html_us_d.csv": ["<!DOCTYPE html>", "<html><body>error</body></html>"],
        "head_us_d.csv": ["date,open,high,low,close,volume"] + good[1:],
        "date_us_d.csv": good + ["2019-02-30,1,2,1,1,1"],
        "meas_us_d.csv": good + ["2024-01-04,abc,2,1,1,1"],
        "zero_us_d.csv": good + ["2024-01-04,1,2,1,0,1"],
        "drop_us_d.csv": good + ["2024-01-04,1,1,2,1,1", "2024-01-05,1,2,1,1,-5", "2024-01-06,nan,2,1,1,1", "2024-01-03,9,9,9,9,9"],
        "good_us_d.csv": good,
    }
    landings = [(i + 1, name, TS(2024, 1, 10, 20), text) for i, (name, text) in enumerate(files.items())]
    folder = write_landing_folder(spark, scratch_dir / "land", landings)
    symbols = ["HTML.US", "HEAD.US", "DATE.US", "MEAS.US", "ZERO.US", "DROP.US", "GOOD.US", "NONE.US"]
    store = new_store(spark, scratch_dir / "store", symbols)
    res = counts(run_load(spark, store, folder, RunParams("f1", dt.date(2024, 1, 10), TS(2024, 1, 10, 21))))
    stage = {s: v[7] for s, v in res.items()}
    assert stage == {
        "HTML.US": "bad_payload", "HEAD.US": "bad_header", "DATE.US": "bad_date", "MEAS.US": "bad_measure",
        "ZERO.US": "bad_price", "DROP.US": None, "GOOD.US": None, "NONE.US": "no_file",
    }
    assert res["ZERO.US"][1] == 3 and res["ZERO.US"][3] == 0  # raw rows land, nothing merges
    assert res["DROP.US"][1] == 2  # invalid lines dropped, the first line for a repeated date kept
    refused = store.read("refused_lines").where("run_id = 'f1'").select("provider_symbol", "line_no", "reason", "fails_symbol")
    want = {
        ("DATE.US", 4, "bad_date", True), ("MEAS.US", 4, "bad_measure", True), ("ZERO.US", 4, "bad_price", True),
        ("DROP.US", 4, "high_below_low", False), ("DROP.US", 5, "negative_volume", False),
        ("DROP.US", 6, "nan_measure", False), ("DROP.US", 7, "repeated_date", False),
    }
    assert sorted(map(tuple, refused.collect())) == sorted(want)
    run_load(spark, store, folder, RunParams("f1", dt.date(2024, 1, 10), TS(2024, 1, 10, 22)))
    assert store.read("refused_lines").count() == len(want)  # the same run again adds no second copy
    kept = store.read("curated_bars").where(F.col("provider_symbol") == "DROP.US").where(F.col("trading_date") == "2024-01-03").collect()
    assert kept[0]["close"] == 10.6
    marks = {r["provider_symbol"]: r for r in store.read("load_marks").collect()}
    assert str(marks["NONE.US"]["last_success_date"]) == "1900-01-01" and marks["NONE.US"]["status"] == "failed"
    log = store.read("run_log").collect()[0]
    assert log["status"] == "partial" and log["symbols_failed"] == 6


@pytest.mark.parametrize("step", ["open_logs", "raw", "staging", "write_curated", "curated", "marks"])
def test_restart_after_stop_matches_uninterrupted_run(spark, scratch_dir, step):
    folder = write_landing_folder(spark, scratch_dir / "land", [(1, "aaa_us_d.csv", TS(2024, 1, 17, 20), FILE_B)])
    straight = new_store(spark, scratch_dir / "s1", ["AAA.US"])
    run_load(spark, straight, folder, RunParams("r1", dt.date(2024, 1, 17), TS(2024, 1, 17, 21)))
    stopped = new_store(spark, scratch_dir / "s2", ["AAA.US"])
    with pytest.raises(RunStopped):
        run_load(spark, stopped, folder, RunParams("r1", dt.date(2024, 1, 17), TS(2024, 1, 17, 21)), halt_after=step)
    res = run_load(spark, stopped, folder, RunParams("r1", dt.date(2024, 1, 17), TS(2024, 1, 17, 21)))
    assert counts(res)["AAA.US"][6] == "success"

    def snap(store):
        return sorted((str(r["trading_date"]), r["row_hash"], r["revision_count"]) for r in store.read("curated_bars").collect())

    assert snap(stopped) == snap(straight)
    assert store_marks(stopped) == store_marks(straight)
    assert stopped.read("run_log").where(F.col("ended_at").isNotNull()).count() == 1


def store_marks(store):
    return sorted((r["provider_symbol"], str(r["last_success_date"]), r["status"]) for r in store.read("load_marks").collect())


def test_no_active_symbol_writes_nothing(spark, scratch_dir):
    folder = write_landing_folder(spark, scratch_dir / "land", [(1, "aaa_us_d.csv", TS(2024, 1, 17, 20), FILE_A)])
    store = Store(spark, str(scratch_dir / "store"))
    store.replace("watchlist", spark.createDataFrame([("demo", "AAA.US", False, TS(2024, 1, 1), TS(2024, 1, 2), None)], SCHEMAS["watchlist"]))
    with pytest.raises(NoActiveSymbols):
        run_load(spark, store, folder, RunParams("r1", dt.date(2024, 1, 17), TS(2024, 1, 17, 21)))
    assert not store.has("run_log")


def test_repair_refreshes_only_what_changed_and_only_once(spark, scratch_dir):
    early = write_landing_folder(spark, scratch_dir / "early", [(1, "abc_us_d.csv", TS(2024, 1, 19), FILE_A)])
    late = write_landing_folder(spark, scratch_dir / "late", [(2, "abc_us_d.csv", TS(2024, 3, 1), FILE_B)])
    store = new_store(spark, scratch_dir / "store", ["ABC.US"])
    run_load(spark, store, early, RunParams("20240119T000000Z_demo", dt.date(2024, 1, 19), TS(2024, 1, 19)))
    params = RunParams("20240301T000000Z_demo", dt.date(2024, 3, 1), TS(2024, 3, 1))
    rows = {str(r["trading_date"]): r["action"] for r in repair(spark, store, late, params).collect()}
    # the close of 4 January changed; later bars average over it, the bar before does not
    assert rows == {
        "2024-01-04": "revise", "2024-01-05": "touch", "2024-01-12": "revise", "2024-01-15": "revise",
        "2024-01-16": "insert", "2024-01-18": "insert",
    }
    stored = {tuple(r) for r in stored_indicators(store).collect()}
    assert stored == {tuple(r) for r in tech_indicators(store.read("curated_bars")).collect()}
    again = RunParams("20240302T000000Z_demo", dt.date(2024, 3, 2), TS(2024, 3, 2))
    assert repair(spark, store, late, again).count() == 0


def test_queued_requests_are_applied_once(spark, scratch_dir):
    store = new_store(spark, scratch_dir / "queue", ["ABC.US"])
    remove = spark.createDataFrame([(1, "demo", "ABC.US", "remove", None, TS(2024, 2, 1))], SCHEMAS["watchlist_requests"])
    assert not apply_queue(store, remove).first()["is_active"]
    add = spark.createDataFrame([(2, "demo", "ABC.US", "add", None, TS(2024, 1, 1))], SCHEMAS["watchlist_requests"])
    # the request of January arrives late; the removal that comes again with it is not applied anew
    assert apply_queue(store, remove.union(add)).first()["is_active"]
    assert apply_queue(store, remove.union(add)).first()["is_active"]
