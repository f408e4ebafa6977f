"""The daily load as one dataflow over all active symbols.

Writes happen in a fixed order -- opening log rows, raw, staging, curated,
watermarks, closing log rows -- and every step is idempotent for a given run
id, so a stopped run is finished by starting it again:

* raw rows and refused lines already written for the run are not appended twice;
* staging is rebuilt from all of the run's raw rows;
* the merge touches only keys whose hash differs or whose last run differs;
* watermarks are recomputed from curated;
* a restart takes each symbol's window from its open log row, and skips
  symbols whose log row was already finished.

Intermediate results are written once to the session's shared checkpoint
folder, so a lost executor recomputes at most one step.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.text import FLOOR_DATE
from barsmith.operators import loading as L
from barsmith.session import materialize
from barsmith.sources.store import Store
from barsmith.sources.tables import KEY, SCHEMAS, SYM, read_table

STEPS = ("open_logs", "raw", "staging", "curated", "marks", "close_logs")

log = logging.getLogger(__name__)


class NoActiveSymbols(ValueError):
    """Raised before anything is written when the watchlist has no active symbol."""


class RunStopped(RuntimeError):
    """Raised by a drill that stops a run right after one of its writes."""


@dataclass(frozen=True)
class RunParams:
    run_id: str
    as_of: dt.date
    now: dt.datetime
    overlap_days: int = L.OVERLAP_DAYS
    since: dt.date | None = None  # start of every window, whatever the watermark


@dataclass
class LoadResult:
    symbols: DataFrame
    merged: DataFrame | None
    store: Store


RESULT_COLUMNS = [
    "run_id", "provider", "provider_symbol", "status", "date_from", "date_to",
    "raw_count", "stg_count", "ins", "upd", "same", "error_stage",
]


def _ts(now: dt.datetime):
    return F.lit(now.replace(tzinfo=None) if now.tzinfo is None else now.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")


def _halt(step: str, halt_after: str | None, started: list[float] | None = None) -> None:
    if started is not None:
        now = time.time()
        log.info("step %s done in %.2fs", step, now - started[0])
        started[0] = now
    if halt_after == step:
        raise RunStopped(f"stopped after {step}")


def run_load(
    spark: SparkSession,
    store: Store,
    landing_base: str,
    params: RunParams,
    halt_after: str | None = None,
    landings: DataFrame | None = None,
    active: DataFrame | None = None,
) -> LoadResult:
    """Run (or finish) the daily load ``params.run_id`` against ``store``.

    ``landing_base`` is the folder holding ``quote_landings`` and
    ``quote_lines``. ``halt_after`` names a step after whose write the run
    stops, for recovery drills. ``landings`` may restrict the downloads the
    run can see and ``active`` the symbols it loads (both default to all
    landings and the stored watchlist's active rows), for replays of past runs.
    """
    R, now = params.run_id, _ts(params.now)
    clock = [time.time()]
    if active is None:
        active = L.active_symbols(store.read("watchlist"))
    if active.limit(1).count() == 0:
        raise NoActiveSymbols("no active symbols in the watchlist")

    run_log = store.read("run_log")
    prior = run_log.where(F.col("run_id") == R).select("ended_at").collect()
    resuming = bool(prior) and prior[0]["ended_at"] is None
    log_r = store.read_run("run_symbol_log", R)

    windows = L.load_windows(active, store.read("load_marks"), params.as_of, params.overlap_days)
    if params.since:
        windows = windows.withColumn("date_from", F.lit(params.since))
    todo = windows
    if resuming:
        opened = log_r.where(F.col("ended_at").isNull()).select(
            *SYM, F.col("date_from").alias("o_from"), F.col("date_to").alias("o_to")
        )
        done = log_r.where(F.col("ended_at").isNotNull()).select(*SYM)
        todo = (
            windows.join(done, SYM, "left_anti")
            .join(opened, SYM, "left")
            .select(*SYM, F.coalesce("o_from", "date_from").alias("date_from"), F.coalesce("o_to", "date_to").alias("date_to"))
        )
    todo = materialize(todo, f"load-{R}-windows")
    _halt("windows", None, clock)

    # 1. opening log rows
    if not prior:
        n_active = todo.count()
        first = (F.lit(R), now, F.lit(None), F.lit("partial"), F.lit(n_active), F.lit(0), F.lit(0))
        start = spark.range(0, 1, 1, 1).select(*[v.cast(f.dataType).alias(f.name) for v, f in zip(first, SCHEMAS["run_log"])])
        store.replace("run_log", run_log.unionByName(start))
    new_rows = todo.join(log_r.select(*SYM), SYM, "left_anti").select(
        F.lit(R).alias("run_id"), *SYM, F.lit("partial").alias("status"), "date_from", "date_to",
        *[F.lit(0).cast("long").alias(c) for c in ("raw_count", "stg_count", "ins", "upd", "same")],
        F.lit(None).cast("string").alias("error_message"), now.alias("started_at"),
        F.lit(None).cast("timestamp").alias("ended_at"),
    )
    log_r = store.replace_run("run_symbol_log", R, log_r.unionByName(new_rows))
    _halt("open_logs", halt_after, clock)

    # 2. validate files and pick rows
    if landings is None:
        landings = read_table(spark, landing_base, "quote_landings")
    lines = read_table(spark, landing_base, "quote_lines")
    files, per_symbol = L.symbol_lines(todo, landings, lines)
    files = materialize(files, f"load-{R}-files")
    kept = materialize(L.kept_rows(per_symbol), f"load-{R}-kept")
    outcomes = materialize(L.symbol_outcomes(files, per_symbol, kept), f"load-{R}-outcomes")
    _halt("validate", None, clock)

    lands_raw = outcomes.where(F.col("error_stage").isNull() | (F.col("error_stage") == "bad_price")).select(*SYM)
    fresh = L.raw_rows(kept.join(lands_raw, SYM, "left_semi"), R, params.now.replace(tzinfo=None))
    have = store.read("raw_bars").where(F.col("run_id") == R).select(*KEY)
    store.append_run("raw_bars", fresh.join(have, KEY, "left_anti"))
    line_key = [*SYM, "landing_id", "line_no"]
    refused = L.refused_lines(files, per_symbol, kept).withColumn("run_id", F.lit(R))
    known = store.read("refused_lines").where(F.col("run_id") == R).select(*line_key)
    store.append_run("refused_lines", refused.join(known, line_key, "left_anti"))
    _halt("raw", halt_after, clock)

    # 3. staging: rebuilt for every symbol that reached it
    raw_r = store.read("raw_bars").where(F.col("run_id") == R)
    ok = outcomes.where(F.col("error_stage").isNull()).select(*SYM)
    raw_counts = raw_r.join(todo.select(*SYM), SYM, "left_semi").groupBy(*SYM).agg(F.count(F.lit(1)).alias("raw_n"))
    staged = materialize(L.staging_rows(raw_r.join(ok, SYM, "left_semi"), params.now.replace(tzinfo=None)), f"load-{R}-staged")
    rebuilt = outcomes.where(F.col("error_stage").isNull() | F.col("error_stage").isin("bad_price", "no_rows")).select(*SYM)
    earlier = store.read_run("staging_bars", R).join(rebuilt, SYM, "left_anti")  # of a stopped run's first part
    store.replace_run("staging_bars", R, earlier.unionByName(staged.select(*SCHEMAS["staging_bars"].fieldNames())))
    _halt("staging", halt_after, clock)

    # 4. curated: merge only the trading years present in staging
    years = [r[0] for r in staged.select(F.year("trading_date")).distinct().collect()]
    merged = None
    counts = spark.createDataFrame([], "provider string, provider_symbol string, ins long, upd long, same long")
    if years:
        cur_years = store.read_curated_years(years)
        merged_df = L.merge_curated(cur_years, staged, R)
        work = store.work_path(f"merge-{R}")
        merged_df.write.mode("errorifexists").parquet(work)
        merged = spark.read.schema(merged_df.schema).parquet(work)
        written = store.write_years("curated_bars", merged.drop("action"), years)
        _halt("write_curated", halt_after, clock)
        store.publish_years("curated_bars", written, years)
        counts = L.merge_counts(merged)
    _halt("curated", halt_after, clock)

    # 5. watermarks
    # a successful symbol staged rows, and curated never loses rows, so its newest
    # curated date lies in a year at or after the earliest staged year: only those
    # year partitions are read
    recent = store.read_curated_since(min(years)) if years else store.read("curated_bars").limit(0)
    cur_max = recent.join(ok, SYM, "left_semi").groupBy(*SYM).agg(F.max("trading_date").alias("cur_max"))
    marks = store.read("load_marks")
    upd = outcomes.select(*SYM, "error_stage").join(cur_max, SYM, "left")
    j = marks.withColumn("_m", F.lit(True)).join(upd.withColumn("_u", F.lit(True)), SYM, "full_outer")
    touched = F.coalesce(F.col("_u"), F.lit(False))
    success = touched & F.col("error_stage").isNull()
    new_marks = j.select(
        *SYM,
        F.when(success, F.col("cur_max"))
        .when(touched, F.coalesce(F.col("last_success_date"), F.lit(FLOOR_DATE).cast("date")))
        .otherwise(F.col("last_success_date"))
        .alias("last_success_date"),
        F.when(touched, F.lit(R)).otherwise(F.col("last_run_id")).alias("last_run_id"),
        F.when(touched, now).otherwise(F.col("last_updated_at")).alias("last_updated_at"),
        F.when(success, "success").when(touched, "failed").otherwise(F.col("status")).alias("status"),
    )
    store.replace("load_marks", new_marks)
    _halt("marks", halt_after, clock)

    # 6. closing log rows
    fin = (
        outcomes.select(*SYM, "date_from", "date_to", "error_stage")
        .join(raw_counts, SYM, "left")
        .join(counts, SYM, "left")
    )
    failed = F.col("error_stage").isNotNull()
    raw_n = F.when(~failed | (F.col("error_stage") == "bad_price"), F.coalesce("raw_n", F.lit(0))).otherwise(0)
    fin = fin.select(
        *SYM,
        F.when(failed, "failed").otherwise("success").alias("f_status"),
        F.col("date_from").alias("f_from"),
        F.col("date_to").alias("f_to"),
        raw_n.cast("long").alias("f_raw"),
        F.when(failed, 0).otherwise(F.coalesce("raw_n", F.lit(0))).cast("long").alias("f_stg"),
        *[F.when(failed, 0).otherwise(F.coalesce(c, F.lit(0))).cast("long").alias(f"f_{c}") for c in ("ins", "upd", "same")],
        F.when(failed, F.concat_ws(": ", "error_stage", _message("error_stage"))).alias("f_err"),
    )
    hit = F.col("f_status").isNotNull()
    closed = log_r.join(fin, SYM, "left").select(
        "run_id", *SYM,
        F.when(hit, F.col("f_status")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("f_from")).otherwise(F.col("date_from")).alias("date_from"),
        F.when(hit, F.col("f_to")).otherwise(F.col("date_to")).alias("date_to"),
        F.when(hit, F.col("f_raw")).otherwise(F.col("raw_count")).alias("raw_count"),
        F.when(hit, F.col("f_stg")).otherwise(F.col("stg_count")).alias("stg_count"),
        *[F.when(hit, F.col(f"f_{c}")).otherwise(F.col(c)).alias(c) for c in ("ins", "upd", "same")],
        F.when(hit, F.col("f_err")).otherwise(F.col("error_message")).alias("error_message"),
        "started_at",
        F.when(hit, now).otherwise(F.col("ended_at")).alias("ended_at"),
    )
    log_final = store.replace_run("run_symbol_log", R, closed)
    totals = log_final.agg(
        F.count_if(F.col("status") == "success").alias("ok_n"), F.count_if(F.col("status") == "failed").alias("bad_n")
    ).collect()[0]
    ok_n, bad_n = F.lit(totals["ok_n"]).cast("long"), F.lit(totals["bad_n"]).cast("long")
    rl = store.read("run_log")
    mine_run = F.col("run_id") == R
    rl = rl.select(
        "run_id", "started_at",
        F.when(mine_run, now).otherwise(F.col("ended_at")).alias("ended_at"),
        F.when(mine_run, L.run_status(ok_n, bad_n)).otherwise(F.col("status")).alias("status"),
        "symbols_total",
        F.when(mine_run, ok_n).otherwise(F.col("symbols_success")).alias("symbols_success"),
        F.when(mine_run, bad_n).otherwise(F.col("symbols_failed")).alias("symbols_failed"),
    )
    store.replace("run_log", rl)
    _halt("close_logs", halt_after, clock)

    result = symbol_results(log_final, active, R)
    return LoadResult(symbols=result, merged=merged, store=store)


def _message(stage_col: str):
    expr = F.lit(None).cast("string")
    for stage, text in L.STAGE_MESSAGES.items():
        expr = F.when(F.col(stage_col) == stage, F.lit(text)).otherwise(expr)
    return expr


def error_stage_of(message) -> "F.Column":
    """The check name a logged error message starts with."""
    return F.when(message.isNotNull(), F.split(message, ":").getItem(0))


def symbol_results(sym_log: DataFrame, active: DataFrame, run_id: str) -> DataFrame:
    """One row per active symbol from the run's symbol log."""
    return sym_log.where(F.col("run_id") == run_id).join(active, SYM, "left_semi").select(
        "run_id", *SYM, "status", "date_from", "date_to", "raw_count", "stg_count", "ins", "upd", "same",
        error_stage_of(F.col("error_message")).alias("error_stage"),
    )
