"""Watchlist commands over a data folder: list, add, remove, replay requests, seed, group.

Commands that change the watchlist write the new version to a fresh pipeline
store under the session's checkpoint folder and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.operators import dashboard
from barsmith.operators import watchlist as WL
from barsmith.session import materialize, new_work_dir
from barsmith.sources.store import Store
from barsmith.sources.tables import read_table, requests_once

NOW = dt.datetime(2026, 12, 31, 21, 30, 0)
LEDGER = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("applied_at", T.TimestampType())])
SEED_PROVIDERS = ["daybar", "eodhub", "freshfeed"]


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _store(spark: SparkSession, base: str, label: str) -> Store:
    store = Store(spark, new_work_dir(spark, label))
    store.import_folder(base, ("watchlist",))
    return store


def active_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Each provider's active symbols, exactly as stored, in character-code order."""
    return WL.active_watchlist(_t(spark, base, "watchlist"))


def add_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Apply the queued add requests as one batch of add-symbol commands."""
    store = _store(spark, base, "add-symbols")
    adds = requests_once(_t(spark, base, "watchlist_requests")).where(F.col("action") == "add")
    return store.replace("watchlist", WL.add_symbols(store.read("watchlist"), adds, NOW))


def remove_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Apply the queued remove requests as one batch of remove-symbol commands."""
    store = _store(spark, base, "remove-symbols")
    removes = _t(spark, base, "watchlist_requests").where(F.col("action") == "remove")
    return store.replace("watchlist", WL.remove_symbols(store.read("watchlist"), removes, NOW))


def apply_queue(store: Store, requests: DataFrame) -> DataFrame:
    """Apply the requests that the store's ledger does not list yet, and list them.

    The watchlist is written before the ledger. Applying a batch again gives the same rows, so a
    stop between the two loses nothing.
    """
    ledger = store.read_extra("applied_requests", LEDGER)
    fresh = requests_once(requests).join(ledger, "request_id", "left_anti")
    new = store.replace("watchlist", WL.apply_requests(store.read("watchlist"), fresh))
    applied = fresh.select("request_id", F.col("requested_at").alias("applied_at"))
    store.write_extra("applied_requests", ledger.unionByName(applied))
    return new


def apply_watchlist_requests(spark: SparkSession, base: str) -> DataFrame:
    """Replay queued requests in order; write the watchlist and the applied-request ledger."""
    return apply_queue(_store(spark, base, "apply-requests"), _t(spark, base, "watchlist_requests"))


def seed_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Seed the default symbols for providers without any watchlist row; the inserted rows."""
    store = _store(spark, base, "seed-watchlist")
    current = store.read("watchlist")
    seeded = materialize(WL.seed_rows(spark, current, SEED_PROVIDERS, NOW), "seeded-rows")
    store.replace("watchlist", current.unionByName(seeded))
    return seeded


def download_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Write the addresses an outside downloader must fetch, and return them."""
    return materialize(WL.download_manifest(_t(spark, base, "watchlist")), "download-manifest")


def symbol_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    """Watchlist rows grouped into instruments linked by shared files and spellings."""
    return WL.identity_groups(spark, _t(spark, base, "watchlist"))


def watchlist_dashboard(spark: SparkSession, base: str, pages: str | None = None) -> DataFrame:
    """Figures and history of every active symbol; writes one chart page for each below ``pages``."""
    names = ("watchlist", "curated_bars", "load_marks")
    rows = materialize(dashboard.watchlist_dashboard(*[read_table(spark, base, name) for name in names]), "dashboard")
    dashboard.write_pages(rows, pages or new_work_dir(spark, "dashboard-pages"))
    return rows
