"""Streaming jobs: final results equal batch statements, across several batches and a restart.

The landings and prices below are made up for the test.
"""

import datetime as dt

import pandas as pd
import pytest
from barsmith.sources.tables import SCHEMAS
from barsmith.streaming import silent_files

TS = dt.datetime
HEADER = "Date,Open,High,Low,Close,Volume"


def in_folders(spark, folder):
    """Made-up tables, each a folder of several files as Spark writes it."""
    landings = [
        (1, "daybar", "aaa_us_d.csv", TS(2024, 1, 3, 20), 500),
        (2, "daybar", "bbb_us_d.csv", TS(2024, 1, 3, 20), 0),
        (3, "daybar", "other", TS(2024, 1, 20), 500),
    ]
    tables = {
        "quote_landings": landings,
        "quote_lines": [(1, "aaa_us_d.csv", n + 1, text) for n, text in enumerate([HEADER, "2024-01-02,1,2,1,1.5,10"])],
        "watchlist": [("daybar", "AAA.US", True, TS(2023, 1, 1), None, None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_alarms_are_raised_once_and_closed(spark, scratch_dir, monkeypatch):
    folder = scratch_dir / "land"
    folder.mkdir()
    listed = [("daybar", symbol, True, TS(2026, 1, 1), None, None) for symbol in ("AAA.US", "BBB.US")]
    spark.createDataFrame(listed, SCHEMAS["watchlist"]).write.parquet(str(folder / "watchlist.parquet"))

    def land(name, *rows):
        frame = pd.DataFrame([(n, "daybar", f, at, 500) for n, f, at in rows], columns=SCHEMAS["quote_landings"].fieldNames())
        frame["landed_at"] = frame["landed_at"].dt.tz_localize("UTC")
        frame.to_parquet(folder / f"quote_landings-{name}.parquet", index=False, coerce_timestamps="us")

    def run():
        return silent_files.watch_files(spark, str(folder), str(scratch_dir / "out"))

    land("a", (1, "aaa_us_d.csv", TS(2026, 1, 1)), (2, "bbb_us_d.csv", TS(2026, 1, 2)), (3, "other", TS(2026, 1, 8)))
    assert run().alarms().count() == 0  # seven days are not yet over
    land("b", (4, "other", TS(2026, 1, 20)))
    write = silent_files.SilentFileWatch.write

    def stop(self, name, rows, batch_id):
        write(self, name, rows, batch_id)
        if name == "events":
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(silent_files.SilentFileWatch, "write", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    land("c", (5, "aaa_us_d.csv", TS(2026, 1, 19)))
    run()
    land("d", (6, "bbb_us_d.csv", TS(2026, 1, 8)), (7, "bbb_us_d.csv", TS(2026, 1, 14)))  # two late ones
    watch = run()
    events = sorted((r.batch_id, r.file_name[:3], r.event) for r in watch.events().collect())
    assert events == [(1, "aaa", "raised"), (1, "bbb", "raised"), (2, "aaa", "resumed"), (3, "bbb", "withdrawn")]
    assert [(r.file_name[:3], r.resumed_at) for r in watch.alarms().collect()] == [("aaa", TS(2026, 1, 19))]
