"""Watchlist maintenance: listing, adds, removes, request replay, seeding, file plans.

Keys match exactly ``(provider, provider_symbol)`` as stored: case and white
space count. Every change is a keyed join or aggregate, so batches of any size
apply in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.text import CACHE_MIN_BYTES, file_name_for, strip_space
from barsmith.session import materialize
from barsmith.sources.tables import SCHEMAS, SYM, requests_once

# Symbols seeded for a provider that has no watchlist rows at all, in order.
DEFAULT_SYMBOLS = ("AAPL.US", "GLD.US", "MSFT.US", "QQQ.US", "SLV.US", "SPY.US")
FIRST_SEED_NOTE = "seed symbol"
SEED_NOTE = "seeded default symbol"

WATCHLIST_COLS = SCHEMAS["watchlist"].fieldNames()


def active_rows(watchlist: DataFrame) -> DataFrame:
    return watchlist.where(F.col("is_active"))


def active_watchlist(watchlist: DataFrame) -> DataFrame:
    """Active symbols per provider, exactly as stored, in character-code order."""
    return active_rows(watchlist).select(*SYM).orderBy(*SYM)


def _order_key() -> Column:
    return F.struct("requested_at", "request_id")


def add_symbols(watchlist: DataFrame, adds: DataFrame, now: dt.datetime) -> DataFrame:
    """Insert new keys or reactivate existing ones; notes change only when given.

    ``adds`` holds one row per request (provider, provider_symbol, notes,
    requested_at, request_id). Among several notes for one key the latest
    request wins.
    """
    per_key = adds.groupBy(*SYM).agg(
        F.max_by("notes", F.when(F.col("notes").isNotNull(), _order_key())).alias("new_notes")
    )
    return _apply_adds(watchlist, per_key, now)


def _apply_adds(watchlist: DataFrame, per_key: DataFrame, now: dt.datetime) -> DataFrame:
    new = per_key.withColumn("_hit", F.lit(True))
    joined = watchlist.join(new, SYM, "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        *SYM,
        F.when(hit, F.lit(True)).otherwise(F.col("is_active")).alias("is_active"),
        F.coalesce(F.col("added_at"), F.lit(now).cast("timestamp")).alias("added_at"),
        F.when(hit, F.lit(None).cast("timestamp")).otherwise(F.col("removed_at")).alias("removed_at"),
        F.coalesce(F.col("new_notes"), F.col("notes")).alias("notes"),
    )


def remove_symbols(watchlist: DataFrame, removes: DataFrame, now: dt.datetime) -> DataFrame:
    """Soft delete: listed keys become inactive with ``removed_at = now``; unknown keys are ignored."""
    hits = removes.select(*SYM).distinct().withColumn("_hit", F.lit(True))
    joined = watchlist.join(hits, SYM, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        *SYM,
        F.when(hit, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        "added_at",
        F.when(hit, F.lit(now).cast("timestamp")).otherwise(F.col("removed_at")).alias("removed_at"),
        "notes",
    )


def request_effects(requests: DataFrame) -> DataFrame:
    """Per key, the summary of its requests that decides the final watchlist row.

    Applying requests one by one in (requested_at, request_id) order reduces to:
    the last request decides is_active and removed_at; the first add decides
    added_at of a key that did not exist; the last add with notes decides notes.
    All three are partial aggregates (map-side combined), so a key with many
    requests does not gather them in one task.
    """
    reqs = requests_once(requests)
    is_add = F.col("action") == "add"
    return reqs.groupBy(*SYM).agg(
        F.max_by(F.struct("action", "requested_at"), _order_key()).alias("last"),
        F.min_by("requested_at", F.when(is_add, _order_key())).alias("first_add_at"),
        F.max_by("notes", F.when(is_add & F.col("notes").isNotNull(), _order_key())).alias("add_notes"),
        F.max(is_add.cast("int")).alias("has_add"),
    )


def apply_requests(watchlist: DataFrame, requests: DataFrame) -> DataFrame:
    """The watchlist after replaying queued add/remove requests in order."""
    eff = request_effects(requests).withColumn("_req", F.lit(True))
    joined = watchlist.withColumn("_old", F.lit(True)).join(eff, SYM, "full_outer")
    old = F.coalesce(F.col("_old"), F.lit(False))
    req = F.coalesce(F.col("_req"), F.lit(False))
    exists = old | (F.col("has_add") == 1)
    last_add = F.col("last.action") == "add"
    out = joined.where(exists).select(
        *SYM,
        F.when(req, last_add).otherwise(F.col("is_active")).alias("is_active"),
        F.when(old, F.col("added_at")).otherwise(F.col("first_add_at")).alias("added_at"),
        F.when(req & last_add, F.lit(None).cast("timestamp"))
        .when(req, F.col("last.requested_at"))
        .otherwise(F.col("removed_at"))
        .alias("removed_at"),
        F.coalesce(F.col("add_notes"), F.col("notes")).alias("notes"),
    )
    return out


def seed_rows(spark: SparkSession, watchlist: DataFrame, providers: list[str], now: dt.datetime,
              symbols: tuple[str, ...] = DEFAULT_SYMBOLS) -> DataFrame:
    """Default symbols for each listed provider that has no watchlist row, active or not."""
    defaults = spark.createDataFrame(
        [(p, s, FIRST_SEED_NOTE if i == 0 else SEED_NOTE) for p in providers for i, s in enumerate(symbols)],
        "provider string, provider_symbol string, notes string",
    )
    empty = defaults.join(watchlist.select("provider").distinct(), "provider", "left_anti")
    return empty.select(
        *SYM,
        F.lit(True).alias("is_active"),
        F.lit(now).cast("timestamp").alias("added_at"),
        F.lit(None).cast("timestamp").alias("removed_at"),
        "notes",
    )


def symbol_files(watchlist: DataFrame) -> DataFrame:
    """Each watchlist row with the landing file name its symbol maps to."""
    return watchlist.withColumn("file_name", file_name_for("provider_symbol"))


def current_landings(landings: DataFrame) -> DataFrame:
    """The newest landing (greatest landed_at, then landing_id) per provider and file name."""
    return landings.groupBy("provider", "file_name").agg(
        F.max_by(F.struct("landing_id", "landed_at", "byte_length"), F.struct("landed_at", "landing_id")).alias("cur")
    ).select("provider", "file_name", "cur.*")


def fetch_plan(watchlist: DataFrame, landings: DataFrame, force: bool = False) -> DataFrame:
    """Per active row: reuse the landed file ('cache') or download it again."""
    rows = symbol_files(active_rows(watchlist)).select(*SYM, "file_name")
    cur = current_landings(landings).select("provider", "file_name", "byte_length")
    joined = rows.join(cur, ["provider", "file_name"], "left")
    cached = F.lit(not force) & F.coalesce(F.col("byte_length") > CACHE_MIN_BYTES, F.lit(False))
    return joined.select(*SYM, "file_name", F.when(cached, "cache").otherwise("download").alias("action"))


def download_manifest(watchlist: DataFrame) -> DataFrame:
    """Each address to fetch for the active symbols, once, with the file name to save it under.

    ``symbols`` lists the stored spellings that the address serves.
    """
    symbol = F.lower(strip_space("provider_symbol"))
    url = F.concat(F.lit("https://"), "provider", F.lit(".example/q/d/l/?s="), symbol, F.lit("&i=d"))
    rows = symbol_files(active_rows(watchlist)).withColumn("url", url)
    return rows.groupBy("provider", "url", "file_name").agg(F.array_sort(F.collect_set("provider_symbol")).alias("symbols"))


def file_collisions(watchlist: DataFrame) -> DataFrame:
    """Files that two or more active rows of one provider resolve to."""
    rows = symbol_files(active_rows(watchlist))
    return (
        rows.groupBy("provider", "file_name")
        .agg(F.count(F.lit(1)).alias("n_symbols"), F.array_sort(F.collect_list("provider_symbol")).alias("symbols"))
        .where(F.col("n_symbols") >= 2)
    )


def identity_groups(spark: SparkSession, watchlist: DataFrame) -> DataFrame:
    """Connected components of watchlist rows linked by a shared file or symbol spelling.

    Links are expressed through two kinds of hub keys: ``(provider, file_name)``
    and the stripped, upper-cased symbol. Labels (the least
    ``provider/provider_symbol`` text) are propagated row -> hub -> row with
    grouped minimums until no label changes; each round is two aggregations and
    two equi-joins, never a pairwise expansion, and each round's labels are
    written to the shared folder, which cuts the lineage.
    """
    nodes = watchlist.select(*SYM).distinct().withColumn(
        "node", F.concat_ws("/", "provider", "provider_symbol")
    )
    edges = nodes.select(
        "node",
        F.concat(F.lit("f:"), F.col("provider"), F.lit("/"), file_name_for("provider_symbol")).alias("hub"),
    ).unionByName(
        nodes.select("node", F.concat(F.lit("s:"), F.upper(F.regexp_replace("provider_symbol", r"^\s+|\s+$", ""))).alias("hub"))
    )
    labels = nodes.select("node", F.col("node").alias("label"))
    while True:
        hub_min = edges.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hl"))
        node_min = edges.join(hub_min, "hub").groupBy("node").agg(F.min("hl").alias("nl"))
        new = labels.join(node_min, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label"), (F.col("nl") < F.col("label")).alias("_chg")
        )
        new = materialize(new, "identity-labels")
        changed = new.where(F.col("_chg")).limit(1).count()
        labels = new.select("node", "label")
        if changed == 0:
            break
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        nodes.join(labels, "node")
        .join(size, "label")
        .select(*SYM, F.col("label").alias("group_id"), "group_size")
    )


ACTIVE_WATCHLIST_SQL = """
SELECT provider, provider_symbol FROM watchlist WHERE is_active
ORDER BY provider COLLATE "C", provider_symbol COLLATE "C"
"""

FILE_COLLISIONS_SQL = """
WITH r AS (
  SELECT provider, provider_symbol,
         replace(lower(regexp_replace(provider_symbol, '^\\s+|\\s+$', '', 'g')), '.', '_') || '_d.csv' AS file_name
  FROM watchlist WHERE is_active
)
SELECT provider, file_name, COUNT(*) AS n_symbols, list_sort(list(provider_symbol)) AS symbols
FROM r GROUP BY provider, file_name HAVING COUNT(*) >= 2
"""

DOWNLOAD_MANIFEST_SQL = """
WITH r AS (
  SELECT provider, provider_symbol, lower(regexp_replace(provider_symbol, '^\\s+|\\s+$', '', 'g')) AS s
  FROM watchlist WHERE is_active
)
SELECT provider, 'https://' || provider || '.example/q/d/l/?s=' || s || '&i=d' AS url,
       replace(s, '.', '_') || '_d.csv' AS file_name, list_sort(list(DISTINCT provider_symbol)) AS symbols
FROM r GROUP BY provider, s
"""

FETCH_PLAN_SQL = """
WITH r AS (
  SELECT provider, provider_symbol,
         replace(lower(regexp_replace(provider_symbol, '^\\s+|\\s+$', '', 'g')), '.', '_') || '_d.csv' AS file_name
  FROM watchlist WHERE is_active
), cur AS (
  SELECT provider, file_name, arg_max(byte_length, (landed_at, landing_id)) AS byte_length
  FROM quote_landings GROUP BY provider, file_name
)
SELECT r.provider, r.provider_symbol, r.file_name,
       CASE WHEN cur.byte_length > 100 THEN 'cache' ELSE 'download' END AS action
FROM r LEFT JOIN cur ON cur.provider = r.provider AND cur.file_name = r.file_name
"""

SEED_WATCHLIST_SQL = """
WITH p(provider) AS (VALUES ('daybar'), ('eodhub'), ('freshfeed')),
d(provider_symbol, notes) AS (VALUES ('AAPL.US', 'seed symbol'), ('GLD.US', 'seeded default symbol'),
  ('MSFT.US', 'seeded default symbol'), ('QQQ.US', 'seeded default symbol'), ('SLV.US', 'seeded default symbol'),
  ('SPY.US', 'seeded default symbol'))
SELECT p.provider, d.provider_symbol, true AS is_active, TIMESTAMPTZ '2026-12-31 21:30:00+00' AS added_at,
       CAST(NULL AS TIMESTAMPTZ) AS removed_at, d.notes
FROM p, d WHERE NOT EXISTS (SELECT 1 FROM watchlist w WHERE w.provider = p.provider)
"""
