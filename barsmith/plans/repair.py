"""Repair of the price history from whole current files.

The daily load reads a short window, so corrections and bars that arrive later stay out of the
curated table. The repair loads every file from its first line, then refreshes the stored
indicators of the bars whose frames hold a changed close, and no others.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.indicators import LATEST_DEPTH, TECH_INDICATORS_SQL, tech_indicators, trailing
from barsmith.operators.loading import MERGE_CURATED_SQL
from barsmith.plans.load import RunParams, run_load
from barsmith.plans.load_jobs import DAILY_RUN, curated_with_actions, open_state
from barsmith.sources.store import Store
from barsmith.sources.tables import KEY

FIRST_DATE = dt.date(1900, 1, 1)
VALUES = ["close", "daily_return", "sma_20", "sma_50", "var_20d"]


def stored_indicators(store: Store) -> DataFrame:
    """The newest stored indicators of each bar."""
    newest = F.max_by(F.struct(*VALUES), "run_id").alias("r")
    return store.read_versions("indicators").groupBy(*KEY).agg(newest).select(*KEY, "r.*")


def repair(spark: SparkSession, store: Store, landing_base: str, params: RunParams) -> DataFrame:
    """Load whole files and replace the indicators that change; returns those rows with the merge's action.

    A close counts as changed if it differs from the one its stored indicators were computed
    from. So a repair that stopped after its merge still refreshes them when it is started
    again (``action`` is then ``keep``), and repairing twice with the same files returns nothing.
    """
    if not store.has("indicators"):
        store.write_extra("indicators", tech_indicators(store.read("curated_bars")).withColumn("run_id", F.lit("")))
    result = run_load(spark, store, landing_base, replace(params, since=FIRST_DATE))
    known = stored_indicators(store).select(*KEY, F.col("close").alias("known"))
    bars = curated_with_actions(store, result.merged).join(known, KEY, "left")
    changed = ~F.col("close").eqNullSafe(F.col("known"))
    bars = bars.withColumn("stale", F.max(changed).over(trailing(LATEST_DEPTH)))
    rows = tech_indicators(bars, "action", "stale").where("stale").withColumn("run_id", F.lit(params.run_id))
    return store.write_extra("indicators", rows.select(*KEY, "action", *VALUES, "run_id")).drop("run_id")


def repair_history(spark: SparkSession, base: str) -> DataFrame:
    """Repair the curated table of a data folder; one row per bar whose indicators change."""
    return repair(spark, open_state(spark, base, "repair-history"), base, DAILY_RUN)


REPAIR_HISTORY_SQL = (
    "WITH repaired AS ("
    + MERGE_CURATED_SQL.replace("coalesce(CAST(m.last_success_date - INTERVAL 10 DAY AS DATE), DATE '1900-01-01')", "DATE '1900-01-01'")
    + "), flagged AS (SELECT r.*, bool_or(c.close IS DISTINCT FROM r.close) OVER ("
    "PARTITION BY r.provider, r.provider_symbol ORDER BY r.trading_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS stale "
    "FROM repaired r LEFT JOIN curated_bars c USING (provider, provider_symbol, trading_date)), "
    "refreshed AS (" + TECH_INDICATORS_SQL.replace("curated_bars", "repaired") + ") "
    "SELECT provider, provider_symbol, trading_date, f.action, t.close, t.daily_return, t.sma_20, t.sma_50, t.var_20d "
    "FROM refreshed t JOIN flagged f USING (provider, provider_symbol, trading_date) WHERE f.stale"
)
