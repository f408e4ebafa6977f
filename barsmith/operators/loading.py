"""Operators of the daily load, applied to all symbols at once.

A symbol is one active watchlist row ``(provider, provider_symbol)`` exactly as
stored. Its input is the newest landing of the file its symbol maps to. The
checks run in a fixed order and a symbol fails at the first one that fails:

``no_file``, ``bad_payload``, ``bad_header``, ``bad_date`` (any data line),
``bad_measure`` (a line inside the window), ``bad_price`` (a kept row with a
price <= 0), ``no_rows`` (nothing kept).

Failures are rows, not exceptions, so one bad symbol never stops the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.text import FLOOR_DATE, SOURCE_LABEL, row_hash
from barsmith.session import materialize
from barsmith.operators.watchlist import active_rows, current_landings, symbol_files
from barsmith.sources.landings import MEASURES, TEXT_FIELDS, any_null, parse_lines, validate_landings
from barsmith.sources.tables import KEY, SYM

STAGES = ("no_file", "bad_payload", "bad_header", "bad_date", "bad_measure", "bad_price", "no_rows")

# Stable error text per failing check, recorded in the symbol log.
STAGE_MESSAGES = {
    "no_file": "no landed file for the symbol",
    "bad_payload": "landed file is empty or an HTML page",
    "bad_header": "header is not exactly Date,Open,High,Low,Close,Volume",
    "bad_date": "a data line has an invalid date",
    "bad_measure": "a data line inside the window has an invalid measure",
    "bad_price": "a staged row has a price <= 0",
    "no_rows": "no rows inside the load window",
}

OVERLAP_DAYS = 10


def load_windows(active: DataFrame, marks: DataFrame, as_of: dt.date, overlap_days: int = OVERLAP_DAYS) -> DataFrame:
    """Each active symbol's window: watermark minus the overlap (any mark status) up to ``as_of``.

    Without a mark the window starts on 1900-01-01; a failed first run stored
    1900-01-01, so its next window starts ten days earlier.
    """
    m = marks.select(*SYM, "last_success_date")
    return (
        active.select(*SYM)
        .join(m, SYM, "left")
        .select(
            *SYM,
            F.coalesce(F.date_sub("last_success_date", overlap_days), F.lit(FLOOR_DATE).cast("date")).alias("date_from"),
            F.lit(as_of).cast("date").alias("date_to"),
        )
    )


def current_files(symbols: DataFrame, landings: DataFrame) -> DataFrame:
    """Attach to each symbol row its current landing (null when no file landed)."""
    rows = symbol_files(symbols)
    cur = current_landings(landings)
    return rows.join(cur, ["provider", "file_name"], "left")


def symbol_lines(symbols: DataFrame, landings: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(symbols with their current landing and its verdict, parsed lines of those landings per symbol).

    Only current landings' lines are parsed: the landing ids are semi-joined
    into ``quote_lines`` before parsing, so old downloads are never touched.
    """
    files = current_files(symbols, landings)
    cur_ids = files.where(F.col("landing_id").isNotNull()).select("landing_id").distinct()
    cur_lines = lines.join(cur_ids, "landing_id", "left_semi")
    cur_landings = landings.join(cur_ids, "landing_id", "left_semi")
    # parsed once and written to the shared folder: verdicts and per-symbol rows both read it
    parsed = materialize(parse_lines(cur_lines), "current-lines")
    verdict = validate_landings(cur_landings, cur_lines, parsed).drop("file_name")
    files = files.join(verdict, "landing_id", "left")
    per_symbol = files.where(F.col("landing_id").isNotNull()).select(*SYM, "landing_id", "date_from", "date_to").join(
        parsed, "landing_id"
    )
    return files, per_symbol


def valid_line() -> Column:
    """All measures parse, none is NaN, high >= low and volume >= 0."""
    ok = ~any_null(*MEASURES)
    for m in MEASURES:
        ok = ok & ~F.isnan(m)
    return ok & (F.col("high") >= F.col("low")) & (F.col("volume") >= 0)


def in_window() -> Column:
    return (F.col("trading_date") >= F.col("date_from")) & (F.col("trading_date") <= F.col("date_to"))


def drop_reason() -> Column:
    """Why an in-window line with parseable measures is dropped silently (null if it is not)."""
    nan = F.lit(False)
    for m in MEASURES:
        nan = nan | F.isnan(m)
    return (
        F.when(nan, "nan_measure")
        .when(F.col("high") < F.col("low"), "high_below_low")
        .when(F.col("volume") < 0, "negative_volume")
    )


def kept_rows(per_symbol: DataFrame) -> DataFrame:
    """In-window valid lines, the first one (least line_no) per symbol and date, with row hash."""
    valid = per_symbol.where(F.col("trading_date").isNotNull() & in_window() & valid_line())
    first = valid.groupBy(*KEY).agg(
        F.min_by(F.struct("line_no", "landing_id", *TEXT_FIELDS, *MEASURES), "line_no").alias("r")
    )
    out = first.select(*KEY, "r.*")
    return out.withColumn(
        "row_hash", row_hash("provider", "provider_symbol", *TEXT_FIELDS)
    )


def refused_lines(files: DataFrame, per_symbol: DataFrame, kept: DataFrame) -> DataFrame:
    """Every data line the load refuses, with the first reason that applies and the landed text.

    Covers symbols whose current file has a good payload and header. Lines without a date count
    wherever they stand, all others only inside the window. ``fails_symbol`` marks the reasons
    that fail the whole symbol; its other lines are listed all the same.
    """
    readable = files.where("payload_ok and header_ok").select(*SYM)
    lines = per_symbol.join(readable, SYM, "left_semi")
    undated = lines.where(F.col("trading_date").isNull()).withColumn("reason", F.lit("bad_date"))
    first = kept.select(*KEY, F.col("line_no").alias("kept_line"))
    reason = (
        F.when(any_null(*MEASURES), "bad_measure")
        .when(drop_reason().isNotNull(), drop_reason())
        .when(F.col("line_no") > F.col("kept_line"), "repeated_date")
        .when(F.least("open", "high", "low", "close") <= 0, "bad_price")
    )
    dated = lines.where(F.col("trading_date").isNotNull() & in_window()).join(first, KEY, "left").withColumn("reason", reason)
    return undated.unionByName(dated.drop("kept_line")).where(F.col("reason").isNotNull()).select(
        *SYM, "landing_id", "line_no", "trading_date", "reason",
        F.col("reason").isin("bad_date", "bad_measure", "bad_price").alias("fails_symbol"),
        F.concat("text", "ending").alias("line"),
    )


def symbol_outcomes(files: DataFrame, per_symbol: DataFrame, kept: DataFrame) -> DataFrame:
    """Per symbol: its window, the first failing check (null on success) and the kept-row count."""
    line_stats = per_symbol.groupBy(*SYM).agg(
        F.count_if(F.col("trading_date").isNotNull() & in_window() & any_null(*MEASURES)).alias("window_bad_measures")
    )
    kept_stats = kept.groupBy(*SYM).agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if((F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0) | (F.col("close") <= 0)).alias(
            "bad_prices"
        ),
    )
    j = files.join(line_stats, SYM, "left").join(kept_stats, SYM, "left")
    kept_n = F.coalesce(F.col("kept"), F.lit(0))
    stage = (
        F.when(F.col("landing_id").isNull(), "no_file")
        .when(~F.coalesce(F.col("payload_ok"), F.lit(False)), "bad_payload")
        .when(~F.coalesce(F.col("header_ok"), F.lit(False)), "bad_header")
        .when(F.col("bad_date_lines") > 0, "bad_date")
        .when(F.coalesce(F.col("window_bad_measures"), F.lit(0)) > 0, "bad_measure")
        .when(F.coalesce(F.col("bad_prices"), F.lit(0)) > 0, "bad_price")
        .when(kept_n == 0, "no_rows")
    )
    return j.select(*SYM, "file_name", "landing_id", "date_from", "date_to", stage.alias("error_stage"), kept_n.alias("kept"))


def raw_rows(kept: DataFrame, run_id: str, now: dt.datetime) -> DataFrame:
    """Kept rows as raw-layer rows with lineage."""
    return kept.select(
        *KEY,
        *MEASURES,
        F.lit(SOURCE_LABEL).alias("source_url"),
        F.lit(now).cast("timestamp").alias("ingested_at"),
        F.lit(run_id).alias("run_id"),
        "row_hash",
    )


def stage_latest(raw: DataFrame) -> DataFrame:
    """Per run and key, the latest-ingested raw row plus its raw copy count."""
    return raw.groupBy("run_id", *KEY).agg(
        F.max_by(F.struct(*MEASURES, "row_hash"), "ingested_at").alias("r"),
        F.max("ingested_at").alias("raw_max_ingested_at"),
        F.count(F.lit(1)).alias("raw_row_count"),
    ).select("run_id", *KEY, "r.*", "raw_max_ingested_at", "raw_row_count")


def staging_rows(raw_of_run: DataFrame, now: dt.datetime) -> DataFrame:
    """Staging rows of one run, stamped with this pass's ingest time."""
    return stage_latest(raw_of_run).withColumn("ingested_at", F.lit(now).cast("timestamp"))


def current_staging(staged: DataFrame, symbol_log: DataFrame) -> DataFrame:
    """Each symbol's staging rows as its last rebuild left them, from the rows staged by all runs.

    A run that fails over a symbol's prices, or finds no rows for it, leaves that symbol without staging rows.
    """
    emptied = F.split("error_message", ":").getItem(0).isin("bad_price", "no_rows")
    cleared = symbol_log.where(emptied).groupBy(*SYM).agg(F.max("ended_at").alias("cleared_at"))
    last = staged.groupBy(*SYM).agg(F.max(F.struct("ingested_at", "run_id")).alias("last"))
    current = last.join(cleared, SYM, "left").where(F.col("cleared_at").isNull() | (F.col("last.ingested_at") > F.col("cleared_at")))
    return staged.join(current.select(*SYM, F.col("last.run_id").alias("run_id")), [*SYM, "run_id"], "left_semi")


def merge_curated(curated: DataFrame, staging: DataFrame, run_id: str) -> DataFrame:
    """Upsert staged bars into curated bars with hash-based revision tracking.

    One full outer join on the whole key decides each row's ``action``:
    ``insert`` (new key), ``revise`` (hash differs), ``touch`` (hash equal and
    last written by another run), ``keep`` (anything else). Nothing is deleted.
    """
    c = curated.withColumn("_c", F.lit(True)).alias("c")
    s = staging.select(
        *KEY, *MEASURES, F.col("row_hash").alias("s_hash"), F.col("ingested_at").alias("s_ing"), F.lit(True).alias("_s")
    ).alias("s")
    j = c.join(s, KEY, "full_outer")
    has_c = F.coalesce(F.col("c._c"), F.lit(False))
    has_s = F.coalesce(F.col("s._s"), F.lit(False))
    action = (
        F.when(~has_c, "insert")
        .when(~has_s, "keep")
        .when(F.col("s_hash") != F.col("c.row_hash"), "revise")
        .when(F.col("c.last_run_id") != F.lit(run_id), "touch")
        .otherwise("keep")
    )
    j = j.withColumn("action", action)
    take_s = F.col("action").isin("insert", "revise")
    meas = [F.when(take_s, F.col(f"s.{m}")).otherwise(F.col(f"c.{m}")).alias(m) for m in MEASURES]
    written = F.col("action").isin("insert", "revise", "touch")
    return j.select(
        *KEY,
        *meas,
        F.when(take_s, F.col("s_hash")).otherwise(F.col("c.row_hash")).alias("row_hash"),
        F.when(F.col("action") == "insert", F.col("s_ing")).otherwise(F.col("c.first_ingested_at")).alias("first_ingested_at"),
        F.when(written, F.col("s_ing")).otherwise(F.col("c.last_ingested_at")).alias("last_ingested_at"),
        F.when(written, F.lit(run_id)).otherwise(F.col("c.last_run_id")).alias("last_run_id"),
        F.when(F.col("action") == "insert", F.lit(0).cast("long"))
        .when(F.col("action") == "revise", F.col("c.revision_count") + 1)
        .otherwise(F.col("c.revision_count"))
        .alias("revision_count"),
        F.when(F.col("action") == "insert", F.lit(False))
        .when(F.col("action") == "revise", F.lit(True))
        .otherwise(F.col("c.is_revised"))
        .alias("is_revised"),
        "action",
    )


def merge_counts(merged: DataFrame) -> DataFrame:
    """Inserted, revised and touched keys per symbol."""
    return merged.groupBy(*SYM).agg(
        F.count_if(F.col("action") == "insert").alias("ins"),
        F.count_if(F.col("action") == "revise").alias("upd"),
        F.count_if(F.col("action") == "touch").alias("same"),
    )


def run_status(success: Column, failed: Column) -> Column:
    """'success' when nothing failed, 'failed' when nothing succeeded, else 'partial'."""
    return F.when(failed == 0, "success").when(success == 0, "failed").otherwise("partial")


def active_symbols(watchlist: DataFrame) -> DataFrame:
    return active_rows(watchlist).select(*SYM).distinct()


def _incremental_run_sql() -> str:
    from barsmith.sources.landings import PARSED_LINES_CTE

    return PARSED_LINES_CTE + """
, act AS (
  SELECT DISTINCT provider, provider_symbol,
         replace(lower(regexp_replace(provider_symbol, '^\\s+|\\s+$', '', 'g')), '.', '_') || '_d.csv' AS file_name
  FROM watchlist WHERE is_active
), win AS (
  SELECT a.*, coalesce(CAST(m.last_success_date - INTERVAL 10 DAY AS DATE), DATE '1900-01-01') AS date_from,
         DATE '2026-12-31' AS date_to
  FROM act a LEFT JOIN load_marks m USING (provider, provider_symbol)
), cur AS (
  SELECT provider, file_name, arg_max(landing_id, (landed_at, landing_id)) AS landing_id,
         arg_max(byte_length, (landed_at, landing_id)) AS byte_length
  FROM quote_landings GROUP BY provider, file_name
), head AS (
  SELECT landing_id,
         lower(left(string_agg(left(line, 300), chr(10) ORDER BY line_no), 300)) AS head,
         bool_or(line_no = 1 AND regexp_replace(line, '\\r$', '') = 'Date,Open,High,Low,Close,Volume') AS header_ok
  FROM quote_lines WHERE line_no <= 300 GROUP BY landing_id
), sym AS (
  SELECT w.*, c.landing_id,
         c.byte_length > 0 AND NOT coalesce(contains(h.head, '<html') OR contains(h.head, '<!doctype html'), false) AS payload_ok,
         coalesce(h.header_ok, false) AS header_ok
  FROM win w LEFT JOIN cur c USING (provider, file_name) LEFT JOIN head h ON h.landing_id = c.landing_id
), lines AS (
  SELECT s.provider, s.provider_symbol, p.*,
         p.trading_date BETWEEN s.date_from AND s.date_to AS in_win
  FROM sym s JOIN parsed p ON p.landing_id = s.landing_id
), stats AS (
  SELECT provider, provider_symbol,
         COUNT(*) FILTER (WHERE trading_date IS NULL) AS bad_dates,
         COUNT(*) FILTER (WHERE in_win AND (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL))
           AS bad_measures
  FROM lines GROUP BY 1, 2
), valid AS (
  SELECT * FROM lines
  WHERE in_win AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(volume)) AND high >= low AND volume >= 0
), kept AS (
  SELECT provider, provider_symbol, trading_date,
         arg_min(sha256(concat_ws('|', provider, provider_symbol, date_text, open_text, high_text, low_text, close_text,
                                  volume_text)), line_no) AS row_hash,
         arg_min(least(open, high, low, close), line_no) AS min_price,
         arg_min(open, line_no) AS open, arg_min(high, line_no) AS high, arg_min(low, line_no) AS low,
         arg_min(close, line_no) AS close, arg_min(volume, line_no) AS volume
  FROM valid GROUP BY 1, 2, 3
), kstats AS (
  SELECT provider, provider_symbol, COUNT(*) AS kept, COUNT(*) FILTER (WHERE min_price <= 0) AS bad_prices
  FROM kept GROUP BY 1, 2
), stage AS (
  SELECT s.provider, s.provider_symbol, s.date_from, s.date_to, coalesce(k.kept, 0) AS kept,
         CASE WHEN s.landing_id IS NULL THEN 'no_file'
              WHEN NOT s.payload_ok THEN 'bad_payload'
              WHEN NOT s.header_ok THEN 'bad_header'
              WHEN coalesce(t.bad_dates, 0) > 0 THEN 'bad_date'
              WHEN coalesce(t.bad_measures, 0) > 0 THEN 'bad_measure'
              WHEN coalesce(k.bad_prices, 0) > 0 THEN 'bad_price'
              WHEN coalesce(k.kept, 0) = 0 THEN 'no_rows' END AS error_stage
  FROM sym s LEFT JOIN stats t USING (provider, provider_symbol) LEFT JOIN kstats k USING (provider, provider_symbol)
), merged AS (
  SELECT k.provider, k.provider_symbol,
         COUNT(*) FILTER (WHERE c.row_hash IS NULL) AS ins,
         COUNT(*) FILTER (WHERE c.row_hash IS NOT NULL AND c.row_hash <> k.row_hash) AS upd,
         COUNT(*) FILTER (WHERE c.row_hash = k.row_hash AND c.last_run_id <> '20261231T213000Z_eod_bars_prod') AS same
  FROM kept k LEFT JOIN curated_bars c USING (provider, provider_symbol, trading_date)
  GROUP BY 1, 2
)
SELECT '20261231T213000Z_eod_bars_prod' AS run_id, s.provider, s.provider_symbol,
       CASE WHEN s.error_stage IS NULL THEN 'success' ELSE 'failed' END AS status, s.date_from, s.date_to,
       CAST(CASE WHEN s.error_stage IS NULL OR s.error_stage = 'bad_price' THEN s.kept ELSE 0 END AS BIGINT) AS raw_count,
       CAST(CASE WHEN s.error_stage IS NULL THEN s.kept ELSE 0 END AS BIGINT) AS stg_count,
       CAST(CASE WHEN s.error_stage IS NULL THEN coalesce(m.ins, 0) ELSE 0 END AS BIGINT) AS ins,
       CAST(CASE WHEN s.error_stage IS NULL THEN coalesce(m.upd, 0) ELSE 0 END AS BIGINT) AS upd,
       CAST(CASE WHEN s.error_stage IS NULL THEN coalesce(m.same, 0) ELSE 0 END AS BIGINT) AS same,
       s.error_stage
FROM stage s LEFT JOIN merged m USING (provider, provider_symbol)
"""


# Reference SQL (DuckDB) for the daily run's per-symbol outcome.
INCREMENTAL_RUN_SQL = _incremental_run_sql()

# The shared part of the daily run's reference SQL: windows, current files, verdicts,
# parsed lines per symbol (``lines``), kept rows and each symbol's failing check (``stage``).
LOAD_CTES_SQL = INCREMENTAL_RUN_SQL[: INCREMENTAL_RUN_SQL.index(", merged AS (")]

_FILE_ROWS_SQL = """
, passing AS (
  SELECT s.provider, s.provider_symbol, s.date_from FROM sym s LEFT JOIN stats t USING (provider, provider_symbol)
  WHERE s.landing_id IS NOT NULL AND s.payload_ok AND s.header_ok AND coalesce(t.bad_dates, 0) = 0
), frows AS (
  SELECT l.provider, l.provider_symbol, l.trading_date,
         arg_min(sha256(concat_ws('|', l.provider, l.provider_symbol, l.date_text, l.open_text, l.high_text, l.low_text,
                                  l.close_text, l.volume_text)), l.line_no) AS file_hash,
         arg_min(l.close, l.line_no) AS file_close
  FROM lines l JOIN passing p USING (provider, provider_symbol)
  WHERE l.open IS NOT NULL AND l.high IS NOT NULL AND l.low IS NOT NULL AND l.close IS NOT NULL AND l.volume IS NOT NULL
    AND NOT (isnan(l.open) OR isnan(l.high) OR isnan(l.low) OR isnan(l.close) OR isnan(l.volume))
    AND l.high >= l.low AND l.volume >= 0
  GROUP BY 1, 2, 3
)
"""

MISSED_CORRECTIONS_SQL = LOAD_CTES_SQL + _FILE_ROWS_SQL + """
SELECT f.provider, f.provider_symbol, f.trading_date, c.close AS curated_close, f.file_close,
       c.row_hash AS curated_hash, f.file_hash
FROM frows f JOIN passing p USING (provider, provider_symbol)
JOIN curated_bars c USING (provider, provider_symbol, trading_date)
WHERE f.trading_date < p.date_from AND c.row_hash <> f.file_hash
"""

SOURCE_RECONCILIATION_SQL = LOAD_CTES_SQL + _FILE_ROWS_SQL + """
, curp AS (SELECT c.* FROM curated_bars c JOIN passing p USING (provider, provider_symbol))
, j AS (
  SELECT coalesce(f.provider, c.provider) AS provider, coalesce(f.provider_symbol, c.provider_symbol) AS provider_symbol,
         f.file_hash, c.row_hash, f.trading_date IS NOT NULL AS in_file, c.trading_date IS NOT NULL AS in_cur
  FROM frows f FULL OUTER JOIN curp c USING (provider, provider_symbol, trading_date)
)
SELECT p.provider, p.provider_symbol,
       COUNT(*) FILTER (WHERE j.in_file AND NOT j.in_cur) AS file_only,
       COUNT(*) FILTER (WHERE j.in_cur AND NOT j.in_file) AS curated_only,
       COUNT(*) FILTER (WHERE j.in_file AND j.in_cur AND j.file_hash = j.row_hash) AS same_hash,
       COUNT(*) FILTER (WHERE j.in_file AND j.in_cur AND j.file_hash <> j.row_hash) AS diff_hash
FROM passing p LEFT JOIN j USING (provider, provider_symbol)
GROUP BY p.provider, p.provider_symbol
"""

SOURCE_DIFFERENCES_SQL = LOAD_CTES_SQL + _FILE_ROWS_SQL + """
, curp AS (SELECT c.* FROM curated_bars c JOIN passing p USING (provider, provider_symbol))
SELECT coalesce(f.provider, c.provider) AS provider, coalesce(f.provider_symbol, c.provider_symbol) AS provider_symbol,
       coalesce(f.trading_date, c.trading_date) AS trading_date,
       CASE WHEN c.row_hash IS NULL THEN 'file_only' WHEN f.file_hash IS NULL THEN 'curated_only' ELSE 'changed' END AS difference,
       f.file_hash, c.row_hash AS curated_hash
FROM frows f FULL OUTER JOIN curp c USING (provider, provider_symbol, trading_date)
WHERE f.file_hash IS DISTINCT FROM c.row_hash
"""

REJECTED_ROWS_SQL = LOAD_CTES_SQL + """
, reach AS (SELECT provider, provider_symbol FROM stage WHERE error_stage IS NULL OR error_stage IN ('bad_price', 'no_rows'))
, cand AS (
  SELECT l.*,
         CASE WHEN isnan(l.open) OR isnan(l.high) OR isnan(l.low) OR isnan(l.close) OR isnan(l.volume) THEN 'nan_measure'
              WHEN l.high < l.low THEN 'high_below_low'
              WHEN l.volume < 0 THEN 'negative_volume' END AS bad
  FROM lines l JOIN reach USING (provider, provider_symbol)
  WHERE l.in_win AND l.open IS NOT NULL AND l.high IS NOT NULL AND l.low IS NOT NULL AND l.close IS NOT NULL
    AND l.volume IS NOT NULL
), firsts AS (
  SELECT provider, provider_symbol, trading_date, MIN(line_no) AS first_line FROM cand WHERE bad IS NULL GROUP BY 1, 2, 3
)
SELECT provider, provider_symbol, landing_id, line_no, trading_date, bad AS reason FROM cand WHERE bad IS NOT NULL
UNION ALL
SELECT c.provider, c.provider_symbol, c.landing_id, c.line_no, c.trading_date, 'repeated_date' AS reason
FROM cand c JOIN firsts f USING (provider, provider_symbol, trading_date)
WHERE c.bad IS NULL AND c.line_no > f.first_line
"""

LOAD_QUARANTINE_SQL = LOAD_CTES_SQL + """
, judged AS (
  SELECT l.*,
         CASE WHEN l.trading_date IS NULL THEN 'bad_date'
              WHEN l.open IS NULL OR l.high IS NULL OR l.low IS NULL OR l.close IS NULL OR l.volume IS NULL THEN 'bad_measure'
              WHEN isnan(l.open) OR isnan(l.high) OR isnan(l.low) OR isnan(l.close) OR isnan(l.volume) THEN 'nan_measure'
              WHEN l.high < l.low THEN 'high_below_low'
              WHEN l.volume < 0 THEN 'negative_volume' END AS bad
  FROM lines l JOIN sym s USING (provider, provider_symbol)
  WHERE s.payload_ok AND s.header_ok AND (l.trading_date IS NULL OR l.in_win)
), ranked AS (
  SELECT *, COUNT(*) FILTER (WHERE bad IS NULL) OVER (
           PARTITION BY provider, provider_symbol, trading_date ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM judged
), reasons AS (
  SELECT *, CASE WHEN bad IS NOT NULL THEN bad WHEN earlier > 0 THEN 'repeated_date'
                 WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price' END AS reason
  FROM ranked
)
SELECT r.provider, r.provider_symbol, r.landing_id, r.line_no, r.reason,
       r.reason IN ('bad_date', 'bad_measure', 'bad_price') AS fails_symbol, q.line
FROM reasons r JOIN quote_lines q USING (landing_id, line_no) WHERE r.reason IS NOT NULL
"""

MERGE_CURATED_SQL = LOAD_CTES_SQL + """
, stg AS (
  SELECT k.* FROM kept k JOIN stage s USING (provider, provider_symbol) WHERE s.error_stage IS NULL
), curd AS (SELECT DISTINCT * FROM curated_bars),
j AS (
  SELECT coalesce(c.provider, g.provider) AS provider, coalesce(c.provider_symbol, g.provider_symbol) AS provider_symbol,
         coalesce(c.trading_date, g.trading_date) AS trading_date, c.open AS c_open, c.high AS c_high, c.low AS c_low,
         c.close AS c_close, c.volume AS c_volume, c.row_hash AS c_hash, c.first_ingested_at, c.last_ingested_at,
         c.last_run_id, c.revision_count, c.is_revised, g.open AS s_open, g.high AS s_high, g.low AS s_low,
         g.close AS s_close, g.volume AS s_volume, g.row_hash AS s_hash,
         CASE WHEN c.row_hash IS NULL THEN 'insert' WHEN g.row_hash IS NULL THEN 'keep'
              WHEN g.row_hash <> c.row_hash THEN 'revise'
              WHEN c.last_run_id <> '20261231T213000Z_eod_bars_prod' THEN 'touch' ELSE 'keep' END AS action
  FROM curd c FULL OUTER JOIN stg g USING (provider, provider_symbol, trading_date)
)
SELECT provider, provider_symbol, trading_date,
       CASE WHEN action IN ('insert', 'revise') THEN s_open ELSE c_open END AS open,
       CASE WHEN action IN ('insert', 'revise') THEN s_high ELSE c_high END AS high,
       CASE WHEN action IN ('insert', 'revise') THEN s_low ELSE c_low END AS low,
       CASE WHEN action IN ('insert', 'revise') THEN s_close ELSE c_close END AS close,
       CASE WHEN action IN ('insert', 'revise') THEN s_volume ELSE c_volume END AS volume,
       CASE WHEN action IN ('insert', 'revise') THEN s_hash ELSE c_hash END AS row_hash,
       CASE WHEN action = 'insert' THEN TIMESTAMPTZ '2026-12-31 21:30:00+00' ELSE first_ingested_at END AS first_ingested_at,
       CASE WHEN action = 'keep' THEN last_ingested_at ELSE TIMESTAMPTZ '2026-12-31 21:30:00+00' END AS last_ingested_at,
       CASE WHEN action = 'keep' THEN last_run_id ELSE '20261231T213000Z_eod_bars_prod' END AS last_run_id,
       CAST(CASE WHEN action = 'insert' THEN 0 WHEN action = 'revise' THEN revision_count + 1 ELSE revision_count END
            AS BIGINT) AS revision_count,
       CASE WHEN action = 'insert' THEN false WHEN action = 'revise' THEN true ELSE is_revised END AS is_revised,
       action
FROM j
"""

# First load into empty state: no watermarks and no curated rows yet.
INITIAL_BACKFILL_SQL = INCREMENTAL_RUN_SQL.replace(
    "LEFT JOIN load_marks m", "LEFT JOIN (SELECT * FROM load_marks WHERE false) m"
).replace("LEFT JOIN curated_bars c", "LEFT JOIN (SELECT * FROM curated_bars WHERE false) c")

# A second pass of the same run: same outcome and counts of rows held, nothing merged.
REPLAY_RUN_SQL = (
    "SELECT provider, provider_symbol, status, error_stage, raw_count, stg_count, "
    "CAST(0 AS BIGINT) AS ins, CAST(0 AS BIGINT) AS upd, CAST(0 AS BIGINT) AS same FROM ("
    + INCREMENTAL_RUN_SQL
    + ")"
)
