"""Landed price files: parsing their lines into typed bars and judging each file.

A landed file is stored as one row per text line (``quote_lines``) next to one
row per download (``quote_landings``). Parsing is per line with built-in
expressions; judging a file is a grouped aggregate per landing, so no file is
ever read whole into one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.text import (
    CSV_HEADER,
    HTML_MARKERS,
    PAYLOAD_HEAD_BYTES,
    parse_date_text,
    parse_measure_text,
    without_cr,
)

TEXT_FIELDS = ["date_text", "open_text", "high_text", "low_text", "close_text", "volume_text"]
MEASURES = ["open", "high", "low", "close", "volume"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line (line_no >= 2, not blank after one trailing CR) as text fields and values.

    Fields are split on commas; the first six are kept (null when missing),
    more are ignored. Dates must be real calendar dates written
    ``yyyy-M-d``; measures are decimal numbers or nan/inf, else null.
    ``text`` followed by ``ending`` is the line as it landed.
    """
    text = without_cr("line")
    data = lines.where((F.col("line_no") >= 2)).select(
        "landing_id", "file_name", "line_no", text.alias("text"), F.when(F.col("line").endswith("\r"), "\r").otherwise("").alias("ending")
    ).where(F.col("text") != "")
    fields = F.split("text", ",", -1)
    cols = [F.try_element_at(fields, F.lit(i + 1)).alias(name) for i, name in enumerate(TEXT_FIELDS)]
    parsed = data.select("landing_id", "file_name", "line_no", "text", "ending", *cols)
    return parsed.select(
        "*",
        parse_date_text("date_text").alias("trading_date"),
        *[parse_measure_text(f"{m}_text").alias(m) for m in MEASURES],
    )


PARSED_COLUMNS = ["landing_id", "file_name", "line_no", *TEXT_FIELDS, "trading_date", *MEASURES]


def any_null(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def payload_heads(lines: DataFrame) -> DataFrame:
    """Per landing, whether its first bytes carry an HTML marker and its first line is the exact header.

    Only the first ``PAYLOAD_HEAD_BYTES`` lines can reach into the head (each
    line adds at least its newline), and only the first that many characters
    of each, so the per-landing gather is bounded no matter how big a file is.
    """
    head = lines.where(F.col("line_no") <= PAYLOAD_HEAD_BYTES).select(
        "landing_id",
        F.struct("line_no", F.substring("line", 1, PAYLOAD_HEAD_BYTES).alias("t")).alias("l"),
        ((F.col("line_no") == 1) & (without_cr("line") == CSV_HEADER)).alias("is_header"),
    )
    per = head.groupBy("landing_id").agg(F.array_sort(F.collect_list("l")).alias("ls"), F.bool_or("is_header").alias("header_ok"))
    joined = F.array_join(F.transform("ls", lambda x: x["t"]), "\n")
    first_bytes = F.substring(F.encode(joined, "UTF-8"), 1, PAYLOAD_HEAD_BYTES)
    low = F.lower(F.decode(first_bytes, "ISO-8859-1"))
    has_marker = F.lit(False)
    for marker in HTML_MARKERS:
        has_marker = has_marker | low.contains(marker)
    return per.select("landing_id", has_marker.alias("has_html"), "header_ok")


def validate_landings(landings: DataFrame, lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One verdict row per landing: tmp name, payload, exact header and bad-line counts.

    ``parsed`` may pass ``parse_lines(lines)`` already computed by the caller.
    """
    parsed = parse_lines(lines) if parsed is None else parsed
    counts = parsed.groupBy("landing_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("trading_date").isNull()).alias("bad_date_lines"),
        F.count_if(F.col("trading_date").isNotNull() & any_null(*MEASURES)).alias("bad_measure_lines"),
    )
    heads = payload_heads(lines)
    out = (
        landings.select("landing_id", "file_name", "byte_length")
        .join(heads, "landing_id", "left")
        .join(counts, "landing_id", "left")
    )
    return out.select(
        "landing_id",
        "file_name",
        F.col("file_name").endswith(".tmp").alias("is_tmp"),
        ((F.col("byte_length") > 0) & ~F.coalesce(F.col("has_html"), F.lit(False))).alias("payload_ok"),
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        F.coalesce(F.col("data_lines"), F.lit(0)).alias("data_lines"),
        F.coalesce(F.col("bad_date_lines"), F.lit(0)).alias("bad_date_lines"),
        F.coalesce(F.col("bad_measure_lines"), F.lit(0)).alias("bad_measure_lines"),
    )


def usable_landings(landings: DataFrame, lines: DataFrame) -> DataFrame:
    """Landings that are not '.tmp' leftovers and pass the payload and header checks."""
    v = validate_landings(landings, lines).where(~F.col("is_tmp") & F.col("payload_ok") & F.col("header_ok"))
    return landings.join(v.select("landing_id"), "landing_id", "left_semi")


def first_line_per_date(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """The first data line (least line_no) per ``keys`` + trading_date."""
    return parsed.groupBy(*keys, "trading_date").agg(
        F.min_by(F.struct(*[c for c in parsed.columns if c not in keys and c != "trading_date"]), "line_no").alias("r")
    ).select(*keys, "trading_date", "r.*")


VALIDATE_LANDINGS_SQL = r"""
WITH d AS (
  SELECT landing_id, regexp_replace(line, '\r$', '') AS text
  FROM quote_lines WHERE line_no >= 2
), d2 AS (
  SELECT landing_id, string_split(text, ',') AS f FROM d WHERE text <> ''
), p AS (
  SELECT landing_id,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_strptime(f[1], '%Y-%m-%d') END AS dte,
         [f[2], f[3], f[4], f[5], f[6]] AS ms
  FROM d2
), q AS (
  SELECT landing_id, dte,
         len(list_filter(ms, lambda x: x IS NULL OR NOT (
             regexp_full_match(x, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             OR regexp_full_match(lower(x), '\s*[+-]?(nan|inf|infinity)\s*')))) AS nbad
  FROM p
), c AS (
  SELECT landing_id, COUNT(*) AS data_lines,
         COUNT(*) FILTER (WHERE dte IS NULL) AS bad_date_lines,
         COUNT(*) FILTER (WHERE dte IS NOT NULL AND nbad > 0) AS bad_measure_lines
  FROM q GROUP BY landing_id
), h AS (
  SELECT landing_id, regexp_replace(line, '\r$', '') = 'Date,Open,High,Low,Close,Volume' AS header_ok
  FROM quote_lines WHERE line_no = 1
), hd AS (
  SELECT landing_id,
         lower(left(string_agg(left(line, 300), chr(10) ORDER BY line_no), 300)) AS head
  FROM quote_lines WHERE line_no <= 300 GROUP BY landing_id
)
SELECT l.landing_id, l.file_name, ends_with(l.file_name, '.tmp') AS is_tmp,
       l.byte_length > 0 AND NOT coalesce(contains(hd.head, '<html') OR contains(hd.head, '<!doctype html'), false)
         AS payload_ok,
       coalesce(h.header_ok, false) AS header_ok,
       coalesce(c.data_lines, 0) AS data_lines,
       coalesce(c.bad_date_lines, 0) AS bad_date_lines,
       coalesce(c.bad_measure_lines, 0) AS bad_measure_lines
FROM quote_landings l
LEFT JOIN hd USING (landing_id) LEFT JOIN h USING (landing_id) LEFT JOIN c USING (landing_id)
"""


_MEASURE_SQL = (
    "CASE WHEN regexp_full_match(lower({x}), '\\s*[+-]?nan\\s*') THEN CAST('nan' AS DOUBLE) "
    "WHEN regexp_full_match(lower({x}), '\\s*[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\\s*') "
    "THEN TRY_CAST({x} AS DOUBLE) END"
)

# Data lines of every landing, parsed (DuckDB); shared by the landed-file reference queries.
PARSED_LINES_CTE = """
WITH _d AS (
  SELECT landing_id, file_name, line_no, regexp_replace(line, '\\r$', '') AS text
  FROM quote_lines WHERE line_no >= 2
), _f AS (
  SELECT landing_id, file_name, line_no, text, string_split(text, ',') AS f FROM _d WHERE text <> ''
), parsed AS (
  SELECT landing_id, file_name, line_no, text,
         f[1] AS date_text, f[2] AS open_text, f[3] AS high_text, f[4] AS low_text, f[5] AS close_text, f[6] AS volume_text,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(f[1], '0000')
              THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS trading_date,
         """ + ",\n         ".join(_MEASURE_SQL.format(x=f"f[{i + 2}]") + f" AS {m}" for i, m in enumerate(MEASURES)) + """
  FROM _f
)
"""

PARSE_LANDED_FILES_SQL = PARSED_LINES_CTE + """
SELECT landing_id, file_name, line_no, date_text, open_text, high_text, low_text, close_text, volume_text,
       trading_date, open, high, low, close, volume
FROM parsed
"""

# Landings that pass the payload and header checks and are not '.tmp' leftovers (DuckDB).
USABLE_CTE = """
, _head AS (
  SELECT landing_id,
         lower(string_agg(left(line, 300), chr(10) ORDER BY line_no)) AS head,
         bool_or(line_no = 1 AND regexp_replace(line, '\\r$', '') = 'Date,Open,High,Low,Close,Volume') AS header_ok
  FROM quote_lines WHERE line_no <= 300 GROUP BY landing_id
), usable AS (
  SELECT l.* FROM quote_landings l JOIN _head h USING (landing_id)
  WHERE NOT ends_with(l.file_name, '.tmp') AND l.byte_length > 0 AND h.header_ok
    AND NOT contains(left(h.head, 300), '<html') AND NOT contains(left(h.head, 300), '<!doctype html')
), dated AS (
  SELECT u.landing_id, u.provider, u.file_name, u.landed_at, p.trading_date, arg_min(p.text, p.line_no) AS line
  FROM usable u JOIN parsed p USING (landing_id)
  WHERE p.trading_date IS NOT NULL
  GROUP BY u.landing_id, u.provider, u.file_name, u.landed_at, p.trading_date
)
"""

VERSION_HISTORY_SQL = PARSED_LINES_CTE + USABLE_CTE + """
, ch AS (
  SELECT *, LAG(line) OVER (PARTITION BY provider, file_name, trading_date ORDER BY landed_at, landing_id) AS prev
  FROM dated
)
SELECT provider, file_name, trading_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY provider, file_name, trading_date ORDER BY landed_at, landing_id) AS INTEGER) AS version_no,
       landing_id, landed_at, line
FROM ch WHERE prev IS NULL OR prev <> line
"""

LANDING_LATENCY_SQL = PARSED_LINES_CTE + USABLE_CTE + """
, st AS (SELECT provider, file_name, CAST(MIN(landed_at) AS DATE) AS start FROM dated GROUP BY 1, 2),
fs AS (
  SELECT provider, file_name, trading_date, MIN(landed_at) AS first_seen_at,
         arg_min(landing_id, (landed_at, landing_id)) AS first_landing_id
  FROM dated GROUP BY 1, 2, 3
)
SELECT fs.provider, fs.file_name, fs.trading_date, fs.first_seen_at, fs.first_landing_id,
       CAST(CAST(fs.first_seen_at AS DATE) - fs.trading_date AS INTEGER) AS latency_days
FROM fs JOIN st USING (provider, file_name) WHERE fs.trading_date > st.start
"""

_CURRENT_CTE = """
, act AS (
  SELECT DISTINCT provider, provider_symbol,
         replace(lower(regexp_replace(provider_symbol, '^\\s+|\\s+$', '', 'g')), '.', '_') || '_d.csv' AS file_name
  FROM watchlist WHERE is_active
), cur AS (
  SELECT provider, file_name, arg_max(landing_id, (landed_at, landing_id)) AS landing_id
  FROM quote_landings GROUP BY provider, file_name
), sym AS (SELECT a.provider, a.provider_symbol, c.landing_id FROM act a JOIN cur c USING (provider, file_name))
"""

ROW_HASHES_SQL = PARSED_LINES_CTE + _CURRENT_CTE + """
SELECT s.provider, s.provider_symbol, s.landing_id, p.line_no, p.trading_date,
       sha256(concat_ws('|', s.provider, s.provider_symbol, p.date_text, p.open_text, p.high_text, p.low_text,
                        p.close_text, p.volume_text)) AS row_hash
FROM sym s JOIN parsed p USING (landing_id)
WHERE p.trading_date IS NOT NULL AND p.volume_text IS NOT NULL AND p.close_text IS NOT NULL
  AND p.low_text IS NOT NULL AND p.high_text IS NOT NULL AND p.open_text IS NOT NULL
"""

FUTURE_DATED_ROWS_SQL = PARSED_LINES_CTE + _CURRENT_CTE + """
SELECT s.provider, s.provider_symbol, s.landing_id, p.line_no, p.trading_date
FROM sym s JOIN parsed p USING (landing_id) WHERE p.trading_date > DATE '2026-12-31'
"""

DUPLICATE_LANDINGS_SQL = """
WITH c AS (
  SELECT l.landing_id, l.provider, l.file_name, l.byte_length, l.landed_at,
         coalesce((SELECT string_agg(line_no || ':' || md5(line), '|' ORDER BY line_no) FROM quote_lines q
                   WHERE q.landing_id = l.landing_id), '') AS content
  FROM quote_landings l
), r AS (
  SELECT *, arg_min(landing_id, (landed_at, landing_id)) OVER (PARTITION BY provider, file_name, byte_length, content) AS original_id
  FROM c
)
SELECT landing_id, provider, file_name, original_id FROM r WHERE landing_id <> original_id
"""
