"""Load jobs run against a data folder: the daily run, first backfill, replay, restart.

Each job opens a fresh pipeline store under the session's shared checkpoint
folder, imports the folder's stored tables into it (the landing area is read in
place), runs the load and returns the per-symbol outcome rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.plans.load import RunParams, RunStopped, run_load
from barsmith.session import new_work_dir
from barsmith.sources.store import Store

# The daily run these jobs perform: run id, as-of day and clock.
DAILY_RUN = RunParams(
    run_id="20261231T213000Z_eod_bars_prod",
    as_of=dt.date(2026, 12, 31),
    now=dt.datetime(2026, 12, 31, 21, 30, 0),
)
REPLAY_NOW = dt.datetime(2026, 12, 31, 22, 0, 0)

STATE_TABLES = ("watchlist", "load_marks", "curated_bars", "raw_bars", "run_log", "run_symbol_log")


def open_state(spark: SparkSession, base: str, label: str, tables=STATE_TABLES) -> Store:
    store = Store(spark, new_work_dir(spark, label))
    store.import_folder(base, tables)
    return store


def incremental_run(spark: SparkSession, base: str) -> DataFrame:
    """The daily load over every active symbol; one outcome row per symbol."""
    store = open_state(spark, base, "incremental-run")
    return run_load(spark, store, base, DAILY_RUN).symbols


def initial_backfill(spark: SparkSession, base: str) -> DataFrame:
    """First load of every active symbol into empty raw, staging and curated tables."""
    store = open_state(spark, base, "initial-backfill", tables=("watchlist",))
    return run_load(spark, store, base, DAILY_RUN).symbols


def curated_with_actions(store: Store, merged: DataFrame | None) -> DataFrame:
    """The whole curated table after a load, with the action of its merge; years it did not touch say ``keep``."""
    cur = store.read("curated_bars")
    if merged is None:
        return cur.withColumn("action", F.lit("keep"))
    years = merged.select(F.year("trading_date").alias("y")).distinct()
    untouched = cur.join(years, F.year(cur.trading_date) == years.y, "left_anti").withColumn("action", F.lit("keep"))
    return merged.unionByName(untouched)


def merge_curated(spark: SparkSession, base: str) -> DataFrame:
    """The curated table after the daily run's merge, every row with its merge action."""
    store = open_state(spark, base, "merge-curated")
    return curated_with_actions(store, run_load(spark, store, base, DAILY_RUN).merged)


def load_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Run the daily load and return the lines it refused, each with its reason."""
    store = open_state(spark, base, "load-quarantine")
    run_load(spark, store, base, DAILY_RUN)
    return store.read("refused_lines").where(F.col("run_id") == DAILY_RUN.run_id).drop("run_id", "trading_date")


def rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """In-window lines that the daily load drops although their symbol loads, with the reason for each.

    Runs the load up to its raw step, which writes the refused lines beside the run's raw rows.
    Symbols that fail over a line's date or measure are left out.
    """
    store = open_state(spark, base, "rejected-rows")
    try:
        run_load(spark, store, base, DAILY_RUN, halt_after="raw")
    except RunStopped:
        pass
    refused = store.read("refused_lines").where(F.col("run_id") == DAILY_RUN.run_id)
    failing = refused.where(F.col("reason").isin("bad_date", "bad_measure")).select("provider", "provider_symbol").distinct()
    dropped = refused.where(~F.col("fails_symbol")).join(failing, ["provider", "provider_symbol"], "left_anti")
    return dropped.select("provider", "provider_symbol", "landing_id", "line_no", "trading_date", "reason")


REPLAY_COLUMNS = ["provider", "provider_symbol", "status", "error_stage", "raw_count", "stg_count", "ins", "upd", "same"]


def replay_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the daily load twice with one run id; the second pass's outcome rows."""
    store = open_state(spark, base, "replay-run")
    run_load(spark, store, base, DAILY_RUN)
    again = RunParams(DAILY_RUN.run_id, DAILY_RUN.as_of, REPLAY_NOW)
    return run_load(spark, store, base, again).symbols.select(*REPLAY_COLUMNS)


def resume_stopped_run(spark: SparkSession, base: str, stop_after: str = "curated") -> DataFrame:
    """Stop the daily run right after one of its writes, restart it, return the symbol log rows."""
    store = open_state(spark, base, "resume-run")
    try:
        run_load(spark, store, base, DAILY_RUN, halt_after=stop_after)
    except RunStopped:
        pass
    return run_load(spark, store, base, DAILY_RUN).symbols.select(*REPLAY_COLUMNS)


def active_at(watchlist: DataFrame, at) -> DataFrame:
    """Watchlist rows that were active at instant ``at``: added before it and not removed by then."""
    return (
        watchlist.where((F.col("added_at") <= F.lit(at)) & (F.col("removed_at").isNull() | (F.col("removed_at") > F.lit(at))))
        .select("provider", "provider_symbol")
        .distinct()
    )


def replay_history(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild curated prices, watermarks and logs by re-running every logged run in order.

    Each logged run is loaded again with its own run id, its start time as the
    clock and its start date as the as-of day, seeing only the downloads that
    had landed by its start and the watchlist rows active at that time. The
    runs depend on each other through the watermarks, so they run one after
    another; each run is itself a distributed job over all of its symbols.
    Returns the rebuilt per-symbol log of every replayed run.
    """
    from barsmith.plans.load import NoActiveSymbols
    from barsmith.sources.tables import read_table

    store = Store(spark, new_work_dir(spark, "replay-history"))
    watchlist = read_table(spark, base, "watchlist").dropDuplicates()
    landings = read_table(spark, base, "quote_landings")
    runs = read_table(spark, base, "run_log").select("run_id", "started_at").distinct().orderBy("run_id").collect()
    for run in runs:
        at = run["started_at"]
        params = RunParams(run["run_id"], at.date(), at)
        try:
            run_load(
                spark, store, base, params,
                landings=landings.where(F.col("landed_at") <= F.lit(at)),
                active=active_at(watchlist, at),
            )
        except NoActiveSymbols:
            continue
    return store.read("run_symbol_log")
