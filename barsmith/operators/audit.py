"""Audits and reports over the stored layers and run logs.

All are grouped aggregates, keyed joins or per-key windows; none gathers a
table on one task. Logs are keyed by run and symbol, layers by symbol and date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.text import FLOOR_DATE
from barsmith.sources.tables import KEY, SCHEMAS, SYM

MEASURES = ["open", "high", "low", "close", "volume"]


def first_line(c: Column | str) -> Column:
    """Text before the first newline."""
    return F.split(F.col(c) if isinstance(c, str) else c, "\n").getItem(0)


def run_history(run_log: DataFrame, sym_log: DataFrame) -> DataFrame:
    per_run = sym_log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("logged_symbols"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "partial").alias("unfinished"),
        F.sum("raw_count").alias("raw_rows"),
        F.sum("ins").alias("inserted"),
        F.sum("upd").alias("revised"),
        F.sum("same").alias("unchanged"),
    )
    j = run_log.join(per_run, "run_id", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return j.select(
        "run_id",
        "started_at",
        "status",
        (F.unix_timestamp("ended_at") - F.unix_timestamp("started_at")).cast("long").alias("duration_s"),
        *[zero(c) for c in ("logged_symbols", "succeeded", "failed", "unfinished", "raw_rows", "inserted", "revised", "unchanged")],
    )


def failure_streaks(sym_log: DataFrame) -> DataFrame:
    """Symbols whose latest finished runs all failed: streak length, start run and latest error."""
    done = sym_log.where(F.col("status").isin("success", "failed"))
    per = done.groupBy(*SYM).agg(
        F.max_by(F.struct("status", "error_message"), "run_id").alias("last"),
        F.max(F.when(F.col("status") == "success", F.col("run_id"))).alias("last_ok"),
    )
    streak = done.join(per.select(*SYM, "last_ok"), SYM).where(
        F.col("last_ok").isNull() | (F.col("run_id") > F.col("last_ok"))
    ).groupBy(*SYM).agg(F.count(F.lit(1)).alias("failed_streak"), F.min("run_id").alias("first_failed_run"))
    return streak.join(per, SYM).where(F.col("last.status") == "failed").select(
        *SYM, "failed_streak", "first_failed_run", first_line("last.error_message").alias("last_error")
    )


def unfinished_runs(run_log: DataFrame, sym_log: DataFrame) -> DataFrame:
    per = sym_log.groupBy("run_id").agg(
        F.count_if(F.col("ended_at").isNull()).alias("open_symbols"),
        F.count_if(F.col("ended_at").isNotNull()).alias("closed_symbols"),
    )
    return run_log.where(F.col("ended_at").isNull()).join(per, "run_id", "left").select(
        "run_id",
        "started_at",
        F.coalesce("open_symbols", F.lit(0)).alias("open_symbols"),
        F.coalesce("closed_symbols", F.lit(0)).alias("closed_symbols"),
    )


def load_error_summary(sym_log: DataFrame) -> DataFrame:
    failed = sym_log.where(F.col("status") == "failed").withColumn(
        "error_text", F.regexp_replace(first_line("error_message"), r"^\s+|\s+$", "")
    )
    return failed.groupBy("error_text").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct(*SYM).alias("symbols"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
    )


def watermark_consistency(marks: DataFrame, curated: DataFrame) -> DataFrame:
    cur = curated.groupBy(*SYM).agg(F.max("trading_date").alias("curated_max"))
    j = marks.join(cur, SYM, "left")
    return j.where(F.col("last_success_date") != F.coalesce("curated_max", F.lit(FLOOR_DATE).cast("date"))).select(
        *SYM, "last_success_date", "curated_max", "status"
    )


def run_log_rebuild(sym_log: DataFrame) -> DataFrame:
    per = sym_log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("symbols_total"),
        F.count_if(F.col("status") == "success").alias("symbols_success"),
        F.count_if(F.col("status") == "failed").alias("symbols_failed"),
        F.bool_and(F.col("ended_at").isNotNull()).alias("finished"),
    )
    status = (
        F.when(F.col("symbols_failed") == 0, "success")
        .when(F.col("symbols_success") == 0, "failed")
        .otherwise("partial")
    )
    return per.select("run_id", "symbols_total", "symbols_success", "symbols_failed", status.alias("status"), "finished")


# Columns allowed to be null per table; all others must be filled.
NULLABLE = {
    "watchlist": {"removed_at", "notes"},
    "run_log": {"ended_at"},
    "run_symbol_log": {"error_message", "ended_at"},
}
UNIQUE_KEYS = {
    "curated_bars": KEY,
    "raw_bars": KEY + ["run_id"],
    "load_marks": SYM,
    "watchlist": SYM,
    "run_log": ["run_id"],
    "run_symbol_log": ["run_id"] + SYM,
}
STATUS_DOMAINS = {
    "load_marks": ("success", "failed"),
    "run_log": ("success", "failed", "partial"),
    "run_symbol_log": ("success", "failed", "partial"),
}


def _not_gt(c: str, bound: float | str) -> Column:
    """Breaks ``c > bound``, NaN breaking too."""
    other = F.col(bound) if isinstance(bound, str) else F.lit(bound)
    return ~(F.col(c) > other) | F.isnan(c)


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per table and rule, zero counts included.

    Each table is scanned once for its row-level rules (one aggregate of
    ``count_if``s) and once for key uniqueness (``count`` minus distinct keys).
    """
    parts = []
    for name, df in tables.items():
        nullable = NULLABLE.get(name, set())
        filled = [c for c in SCHEMAS[name].fieldNames() if c not in nullable]
        null_any = F.lit(False)
        for c in filled:
            null_any = null_any | F.col(c).isNull()
        rules: list[tuple[str, Column]] = [("not_null", null_any)]
        if name == "curated_bars":
            price = F.lit(False)
            for c in ("open", "high", "low", "close"):
                price = price | _not_gt(c, 0.0)
            rules.append(("price_positive", price))
        if name in ("curated_bars", "raw_bars"):
            rules.append(("high_ge_low", ~(F.col("high") >= F.col("low")) | F.isnan("high") | F.isnan("low")))
            rules.append(("volume_ge_0", ~(F.col("volume") >= 0) | F.isnan("volume")))
        if name == "curated_bars":
            rules.append(("revision_ge_0", ~(F.col("revision_count") >= 0)))
        if name in STATUS_DOMAINS:
            rules.append(("status_domain", ~F.col("status").isin(*STATUS_DOMAINS[name])))
        key = UNIQUE_KEYS[name]
        aggs = [F.count_if(F.coalesce(cond, F.lit(True))).alias(r) for r, cond in rules]
        aggs += [F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.struct(*key)).alias("_keys")]
        row = df.agg(*aggs)
        stack_args = [F.lit(r) for r, _ in rules] + ["unique_key"]
        cols = [F.col(r) for r, _ in rules] + [(F.col("_rows") - F.col("_keys")).alias("unique_key")]
        pairs = []
        for rname, c in zip(stack_args, cols):
            pairs.append(F.struct((rname if isinstance(rname, Column) else F.lit(rname)).alias("rule"), c.cast("long").alias("violations")))
        parts.append(row.select(F.explode(F.array(*pairs)).alias("p")).select(F.lit(name).alias("table_name"), "p.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_counts(raw: DataFrame, curated: DataFrame) -> DataFrame:
    per = raw.groupBy("run_id", *SYM).agg(F.count(F.lit(1)).alias("raw_count"))
    cur = curated.groupBy(*SYM).agg(F.count(F.lit(1)).alias("curated_count"))
    return per.join(cur, SYM, "left").select(
        "run_id", *SYM, "raw_count", F.coalesce("curated_count", F.lit(0)).alias("curated_count")
    )


def layer_samples(raw: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` earliest rows per symbol of the latest run in the raw layer."""
    latest = raw.agg(F.max("run_id").alias("x"))
    rows = raw.join(latest, raw.run_id == latest.x).drop("x")
    w = Window.partitionBy(*SYM).orderBy("trading_date")
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).select(
        *SYM, "trading_date", "open", "close", "volume", "ingested_at", "run_id", "row_hash"
    )


def raw_curated_lineage(curated: DataFrame, raw: DataFrame) -> DataFrame:
    runs = raw.select("run_id").distinct()
    checked = curated.join(runs, curated.last_run_id == runs.run_id, "left_semi").select(
        *KEY, "last_run_id", F.col("row_hash").alias("c_hash")
    )
    r = raw.select(*KEY, F.col("run_id").alias("last_run_id"), F.col("row_hash").alias("r_hash")).groupBy(
        *KEY, "last_run_id"
    ).agg(F.collect_set("r_hash").alias("r_hashes"))
    j = checked.join(r, KEY + ["last_run_id"], "left")
    return j.groupBy(*SYM).agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.coalesce(F.array_contains("r_hashes", F.col("c_hash")), F.lit(False))).alias("matched"),
        F.count_if(F.col("r_hashes").isNull()).alias("missing_raw"),
    )


def snapshot_as_of_run(raw: DataFrame, run_rank: int = 3) -> DataFrame:
    """Bar values as of the ``run_rank``-th earliest run kept in the raw layer."""
    # the n-th smallest run id: a distributed top-n of the distinct ids, then its maximum
    first_n = raw.select("run_id").distinct().orderBy("run_id").limit(run_rank)
    x = first_n.agg(F.max("run_id").alias("x"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") == run_rank)
    upto = raw.join(x, raw.run_id <= x.x)
    return upto.groupBy(*KEY).agg(F.max_by(F.struct(*MEASURES, "row_hash", "run_id"), "run_id").alias("r")).select(
        *KEY, *[F.col(f"r.{m}").alias(m) for m in MEASURES], F.col("r.row_hash").alias("row_hash"), F.col("r.run_id").alias("as_of_run")
    )


def run_to_run_changes(raw: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy("run_id")
    r = raw.select(*KEY, "run_id", "row_hash", *MEASURES).select(
        "*",
        F.lag("run_id").over(w).alias("from_run"),
        F.lag("row_hash").over(w).alias("prev_hash"),
        *[F.lag(m).over(w).alias(f"prev_{m}") for m in MEASURES],
    )
    same_vals = F.lit(True)
    for m in MEASURES:
        same_vals = same_vals & (F.col(m) == F.col(f"prev_{m}"))
    return r.where(F.col("from_run").isNotNull() & (F.col("row_hash") != F.col("prev_hash"))).select(
        *KEY,
        "from_run",
        F.col("run_id").alias("to_run"),
        F.col("prev_close").alias("old_close"),
        F.col("close").alias("new_close"),
        (~same_vals).alias("value_changed"),
    )


def revision_summary(curated: DataFrame) -> DataFrame:
    return curated.groupBy(*SYM).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if("is_revised").alias("revised_bars"),
        F.sum("revision_count").alias("revisions"),
        F.max("revision_count").alias("max_revisions"),
        F.max(F.when(F.col("is_revised"), F.col("trading_date"))).alias("last_revised_date"),
    )


def ohlc_range_audit(curated: DataFrame) -> DataFrame:
    issues = F.filter(
        F.array(
            F.when((F.col("open") > F.col("high")) | (F.col("open") < F.col("low")), F.lit("open_outside")),
            F.when((F.col("close") > F.col("high")) | (F.col("close") < F.col("low")), F.lit("close_outside")),
            F.when(F.col("volume") == 0, F.lit("zero_volume")),
        ),
        lambda x: x.isNotNull(),
    )
    return curated.select(*KEY, *MEASURES, issues.alias("issues")).where(F.size("issues") > 0)


def cross_provider_divergence(curated: DataFrame, a: str = "daybar", b: str = "eodhub") -> DataFrame:
    da = curated.where(F.col("provider") == a).select("provider_symbol", "trading_date", F.col("close").alias(f"{a}_close"))
    db = curated.where(F.col("provider") == b).select("provider_symbol", "trading_date", F.col("close").alias(f"{b}_close"))
    j = da.join(db, ["provider_symbol", "trading_date"])
    rel = F.abs(F.col(f"{a}_close") - F.col(f"{b}_close")) / F.least(f"{a}_close", f"{b}_close")
    return j.withColumn("rel_diff", rel).where(F.col("rel_diff") > 0.01)


def stale_symbols(active: DataFrame, marks: DataFrame, as_of: dt.date, limit_days: int = 7) -> DataFrame:
    j = active.select(*SYM).join(marks.select(*SYM, "last_success_date", "status"), SYM, "left")
    cutoff = F.date_sub(F.lit(as_of).cast("date"), limit_days)
    return j.where(F.col("last_success_date").isNull() | (F.col("last_success_date") < cutoff)).select(
        *SYM,
        "last_success_date",
        F.datediff(F.lit(as_of).cast("date"), "last_success_date").alias("days_behind"),
        "status",
    )


RUN_HISTORY_SQL = """
SELECT l.run_id, l.started_at, l.status,
       CAST(date_diff('second', l.started_at, l.ended_at) AS BIGINT) AS duration_s,
       COUNT(s.run_id) AS logged_symbols,
       COUNT(*) FILTER (WHERE s.status = 'success') AS succeeded,
       COUNT(*) FILTER (WHERE s.status = 'failed') AS failed,
       COUNT(*) FILTER (WHERE s.status = 'partial') AS unfinished,
       CAST(coalesce(SUM(s.raw_count), 0) AS BIGINT) AS raw_rows, CAST(coalesce(SUM(s.ins), 0) AS BIGINT) AS inserted,
       CAST(coalesce(SUM(s.upd), 0) AS BIGINT) AS revised, CAST(coalesce(SUM(s.same), 0) AS BIGINT) AS unchanged
FROM run_log l LEFT JOIN run_symbol_log s ON s.run_id = l.run_id
GROUP BY l.run_id, l.started_at, l.status, l.ended_at
"""

FAILURE_STREAKS_SQL = """
WITH d AS (SELECT * FROM run_symbol_log WHERE status IN ('success', 'failed')),
o AS (SELECT provider, provider_symbol, MAX(run_id) FILTER (WHERE status = 'success') AS last_ok,
             arg_max(status, run_id) AS last_status, arg_max(error_message, run_id) AS last_msg
      FROM d GROUP BY 1, 2)
SELECT o.provider, o.provider_symbol, COUNT(*) AS failed_streak, MIN(d.run_id) AS first_failed_run,
       split_part(o.last_msg, chr(10), 1) AS last_error
FROM o JOIN d USING (provider, provider_symbol)
WHERE o.last_status = 'failed' AND (o.last_ok IS NULL OR d.run_id > o.last_ok)
GROUP BY o.provider, o.provider_symbol, o.last_msg
"""

UNFINISHED_RUNS_SQL = """
SELECT l.run_id, l.started_at,
       COUNT(s.run_id) FILTER (WHERE s.ended_at IS NULL) AS open_symbols,
       COUNT(s.run_id) FILTER (WHERE s.ended_at IS NOT NULL) AS closed_symbols
FROM run_log l LEFT JOIN run_symbol_log s ON s.run_id = l.run_id
WHERE l.ended_at IS NULL GROUP BY l.run_id, l.started_at
"""

LOAD_ERROR_SUMMARY_SQL = """
SELECT trim(split_part(error_message, chr(10), 1), ' ' || chr(9) || chr(13) || chr(11) || chr(12)) AS error_text,
       COUNT(*) AS failures, COUNT(DISTINCT (provider, provider_symbol)) AS symbols,
       MIN(run_id) AS first_run, MAX(run_id) AS last_run
FROM run_symbol_log WHERE status = 'failed' GROUP BY 1
"""

WATERMARK_CONSISTENCY_SQL = """
WITH c AS (SELECT provider, provider_symbol, MAX(trading_date) AS curated_max FROM curated_bars GROUP BY 1, 2)
SELECT m.provider, m.provider_symbol, m.last_success_date, c.curated_max, m.status
FROM load_marks m LEFT JOIN c USING (provider, provider_symbol)
WHERE m.last_success_date <> coalesce(c.curated_max, DATE '1900-01-01')
"""

RUN_LOG_REBUILD_SQL = """
SELECT run_id, COUNT(*) AS symbols_total,
       COUNT(*) FILTER (WHERE status = 'success') AS symbols_success,
       COUNT(*) FILTER (WHERE status = 'failed') AS symbols_failed,
       CASE WHEN COUNT(*) FILTER (WHERE status = 'failed') = 0 THEN 'success'
            WHEN COUNT(*) FILTER (WHERE status = 'success') = 0 THEN 'failed' ELSE 'partial' END AS status,
       bool_and(ended_at IS NOT NULL) AS finished
FROM run_symbol_log GROUP BY run_id
"""

LAYER_COUNTS_SQL = """
WITH c AS (SELECT provider, provider_symbol, COUNT(*) AS n FROM curated_bars GROUP BY 1, 2)
SELECT r.run_id, r.provider, r.provider_symbol, COUNT(*) AS raw_count, coalesce(MAX(c.n), 0) AS curated_count
FROM raw_bars r LEFT JOIN c USING (provider, provider_symbol)
GROUP BY r.run_id, r.provider, r.provider_symbol
"""

LAYER_SAMPLES_SQL = """
WITH x AS (SELECT MAX(run_id) AS x FROM raw_bars),
r AS (SELECT r.*, ROW_NUMBER() OVER (PARTITION BY provider, provider_symbol ORDER BY trading_date) AS rn
      FROM raw_bars r, x WHERE r.run_id = x.x)
SELECT provider, provider_symbol, trading_date, open, close, volume, ingested_at, run_id, row_hash
FROM r WHERE rn <= 2
"""

RAW_CURATED_LINEAGE_SQL = """
WITH c AS (SELECT * FROM curated_bars WHERE last_run_id IN (SELECT run_id FROM raw_bars))
SELECT c.provider, c.provider_symbol, COUNT(*) AS checked,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM raw_bars r WHERE r.provider = c.provider
            AND r.provider_symbol = c.provider_symbol AND r.trading_date = c.trading_date
            AND r.run_id = c.last_run_id AND r.row_hash = c.row_hash)) AS matched,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_bars r WHERE r.provider = c.provider
            AND r.provider_symbol = c.provider_symbol AND r.trading_date = c.trading_date
            AND r.run_id = c.last_run_id)) AS missing_raw
FROM c GROUP BY c.provider, c.provider_symbol
"""

SNAPSHOT_AS_OF_RUN_SQL = """
WITH x AS (SELECT run_id AS x FROM (SELECT DISTINCT run_id FROM raw_bars) ORDER BY run_id LIMIT 1 OFFSET 2)
SELECT provider, provider_symbol, trading_date,
       arg_max(open, run_id) AS open, arg_max(high, run_id) AS high, arg_max(low, run_id) AS low,
       arg_max(close, run_id) AS close, arg_max(volume, run_id) AS volume,
       arg_max(row_hash, run_id) AS row_hash, MAX(run_id) AS as_of_run
FROM raw_bars, x WHERE run_id <= x.x GROUP BY 1, 2, 3
"""

RUN_TO_RUN_CHANGES_SQL = """
WITH r AS (
  SELECT *, LAG(run_id) OVER w AS from_run, LAG(row_hash) OVER w AS ph, LAG(open) OVER w AS po,
         LAG(high) OVER w AS phi, LAG(low) OVER w AS pl, LAG(close) OVER w AS pc, LAG(volume) OVER w AS pv
  FROM raw_bars WINDOW w AS (PARTITION BY provider, provider_symbol, trading_date ORDER BY run_id)
)
SELECT provider, provider_symbol, trading_date, from_run, run_id AS to_run, pc AS old_close, close AS new_close,
       NOT (open = po AND high = phi AND low = pl AND close = pc AND volume = pv) AS value_changed
FROM r WHERE from_run IS NOT NULL AND row_hash <> ph
"""

REVISION_SUMMARY_SQL = """
SELECT provider, provider_symbol, COUNT(*) AS bars, COUNT(*) FILTER (WHERE is_revised) AS revised_bars,
       CAST(SUM(revision_count) AS BIGINT) AS revisions, MAX(revision_count) AS max_revisions,
       MAX(trading_date) FILTER (WHERE is_revised) AS last_revised_date
FROM curated_bars GROUP BY 1, 2
"""

OHLC_RANGE_AUDIT_SQL = """
WITH a AS (
  SELECT provider, provider_symbol, trading_date, open, high, low, close, volume,
         list_filter([CASE WHEN open > high OR open < low THEN 'open_outside' END,
                      CASE WHEN close > high OR close < low THEN 'close_outside' END,
                      CASE WHEN volume = 0 THEN 'zero_volume' END], lambda x: x IS NOT NULL) AS issues
  FROM curated_bars
)
SELECT * FROM a WHERE len(issues) > 0
"""

CROSS_PROVIDER_DIVERGENCE_SQL = """
SELECT a.provider_symbol, a.trading_date, a.close AS daybar_close, b.close AS eodhub_close,
       abs(a.close - b.close) / least(a.close, b.close) AS rel_diff
FROM curated_bars a JOIN curated_bars b
  ON a.provider = 'daybar' AND b.provider = 'eodhub'
 AND a.provider_symbol = b.provider_symbol AND a.trading_date = b.trading_date
WHERE abs(a.close - b.close) / least(a.close, b.close) > 0.01
"""

STALE_SYMBOLS_SQL = """
SELECT w.provider, w.provider_symbol, m.last_success_date,
       CAST(DATE '2026-12-31' - m.last_success_date AS INTEGER) AS days_behind, m.status
FROM watchlist w LEFT JOIN load_marks m USING (provider, provider_symbol)
WHERE w.is_active AND (m.last_success_date IS NULL OR m.last_success_date < DATE '2026-12-31' - INTERVAL 7 DAY)
"""

INCREMENTAL_WINDOW_SQL = """
SELECT w.provider, w.provider_symbol,
       coalesce(CAST(m.last_success_date - INTERVAL 10 DAY AS DATE), DATE '1900-01-01') AS date_from,
       DATE '2026-12-31' AS date_to
FROM watchlist w LEFT JOIN load_marks m USING (provider, provider_symbol)
WHERE w.is_active
"""

STAGE_LATEST_SQL = """
SELECT run_id, provider, provider_symbol, trading_date,
       arg_max(open, ingested_at) AS open, arg_max(high, ingested_at) AS high, arg_max(low, ingested_at) AS low,
       arg_max(close, ingested_at) AS close, arg_max(volume, ingested_at) AS volume,
       arg_max(row_hash, ingested_at) AS row_hash, MAX(ingested_at) AS raw_max_ingested_at, COUNT(*) AS raw_row_count
FROM raw_bars GROUP BY run_id, provider, provider_symbol, trading_date
"""


def _constraint_audit_sql() -> str:
    parts = []
    for name, key in UNIQUE_KEYS.items():
        nullable = NULLABLE.get(name, set())
        filled = [c for c in SCHEMAS[name].fieldNames() if c not in nullable]
        rules = [("not_null", " OR ".join(f"{c} IS NULL" for c in filled))]
        if name == "curated_bars":
            rules.append(("price_positive", " OR ".join(f"coalesce(NOT ({c} > 0) OR isnan({c}), true)" for c in ("open", "high", "low", "close"))))
        if name in ("curated_bars", "raw_bars"):
            rules.append(("high_ge_low", "coalesce(NOT (high >= low) OR isnan(high) OR isnan(low), true)"))
            rules.append(("volume_ge_0", "coalesce(NOT (volume >= 0) OR isnan(volume), true)"))
        if name == "curated_bars":
            rules.append(("revision_ge_0", "coalesce(NOT (revision_count >= 0), true)"))
        if name in STATUS_DOMAINS:
            domain = ", ".join(f"'{v}'" for v in STATUS_DOMAINS[name])
            rules.append(("status_domain", f"coalesce(status NOT IN ({domain}), true)"))
        for rule, cond in rules:
            parts.append(f"SELECT '{name}' AS table_name, '{rule}' AS rule, COUNT(*) FILTER (WHERE {cond}) AS violations FROM {name}")
        keys = ", ".join(key)
        parts.append(
            f"SELECT '{name}' AS table_name, 'unique_key' AS rule, "
            f"(SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {keys} FROM {name})) AS violations"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) for the rule audit, one statement per table and rule.
CONSTRAINT_AUDIT_SQL = _constraint_audit_sql()
