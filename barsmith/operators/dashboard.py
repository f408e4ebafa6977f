"""The watchlist dashboard: figures, load state and price history of each active symbol, and its chart page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.text import two_decimals
from barsmith.operators.indicators import tech_indicators
from barsmith.operators.report import report_metrics
from barsmith.operators.watchlist import active_rows
from barsmith.sources.tables import SYM

WIDTH, HEIGHT = 960, 320
LINES = {"chart_closes": "#1f5fa8", "chart_sma_20": "#d9822b", "chart_sma_50": "#5a9e6f"}


def watchlist_dashboard(watchlist: DataFrame, curated: DataFrame, marks: DataFrame) -> DataFrame:
    """One row per active symbol, also without bars; its history as four lists of equal length.

    A row holds one symbol's history, which the trading calendar bounds.
    """
    active = active_rows(watchlist).select(*SYM).distinct()
    bars = report_metrics(tech_indicators(curated.join(active, SYM, "left_semi")))
    bar = F.struct("trading_date", "close", "sma_20", "sma_50", "ret_pct", "vol_pct")
    history = bars.groupBy(*SYM).agg(F.sort_array(F.collect_list(bar)).alias("bars"))
    latest = F.try_element_at("bars", F.lit(-1))
    joined = active.join(history, SYM, "left").join(marks.dropDuplicates(SYM), SYM, "left")

    def chart(field: str, kind: str) -> Column:
        return F.coalesce(F.col(f"bars.{field}"), F.array().cast(f"array<{kind}>"))

    return joined.select(
        *SYM,
        latest["trading_date"].alias("latest_date"),
        latest["close"].alias("latest_close"),
        latest["ret_pct"].alias("ret_pct"),
        latest["vol_pct"].alias("vol_pct"),
        F.col("status").alias("load_status"),
        "last_success_date",
        chart("trading_date", "date").alias("chart_dates"),
        chart("close", "double").alias("chart_closes"),
        chart("sma_20", "double").alias("chart_sma_20"),
        chart("sma_50", "double").alias("chart_sma_50"),
    )


def escaped(text: Column) -> Column:
    for sign, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(sign), F.lit(name))
    return text


def polyline(values: Column, low: Column, high: Column, colour: str) -> Column:
    """A chart line through ``values``; those that are no finite numbers are passed over."""
    step = F.lit(float(WIDTH)) / F.greatest(F.size(values) - 1, F.lit(1))
    span = F.when(high > low, high - low).otherwise(F.lit(1.0))
    points = F.transform(
        values, lambda v, n: F.when(F.abs(v) < float("inf"), F.format_string("%.1f,%.1f", n * step, HEIGHT - (v - low) / span * HEIGHT))
    )
    return F.concat(F.lit('<polyline fill="none" stroke="'), F.lit(colour), F.lit('" points="'), F.array_join(points, " "), F.lit('"/>'))


def with_bounds(dashboard: DataFrame) -> DataFrame:
    """Add ``low`` and ``high``, the chart's bounds: columns, so that they are not sought again for each point."""
    finite = F.filter("chart_closes", lambda v: F.abs(v) < float("inf"))
    return dashboard.withColumns(
        {"low": F.coalesce(F.array_min(finite), F.lit(0.0)), "high": F.coalesce(F.array_max(finite), F.lit(1.0))}
    )


def chart_page() -> Column:
    """The HTML page of a dashboard row with bounds: its figures as a table and its history as a chart."""
    cells = {
        "Date": F.col("latest_date").cast("string"),
        "Close": two_decimals("latest_close"),
        "Return %": two_decimals("ret_pct"),
        "Volatility %": two_decimals("vol_pct"),
        "20-bar average": two_decimals(F.try_element_at("chart_sma_20", F.lit(-1))),
        "50-bar average": two_decimals(F.try_element_at("chart_sma_50", F.lit(-1))),
        "Load": F.col("load_status"),
        "Last success": F.col("last_success_date").cast("string"),
    }
    table = [F.concat(F.lit(f"<tr><th>{name}</th><td>"), escaped(F.coalesce(value, F.lit("-"))), F.lit("</td></tr>")) for name, value in cells.items()]
    title = escaped(F.concat_ws(" ", "provider", "provider_symbol"))
    dates = F.concat_ws(" to ", F.try_element_at("chart_dates", F.lit(1)), F.try_element_at("chart_dates", F.lit(-1)))
    return F.concat(
        F.lit('<!doctype html><html><head><meta charset="utf-8"><title>'),
        title,
        F.lit("</title></head><body><h1>"),
        title,
        F.lit("</h1><table>"),
        *table,
        F.lit(f'</table><p>Close, 20-bar and 50-bar average</p><svg width="{WIDTH}" height="{HEIGHT}">'),
        *[polyline(F.col(name), F.col("low"), F.col("high"), colour) for name, colour in LINES.items()],
        F.lit("</svg><p>"),
        dates,
        F.lit("</p></body></html>"),
    )


def write_pages(dashboard: DataFrame, folder: str) -> None:
    """Write each row's page to a folder of its own, ``provider=<name>/page=<symbol>-<digest>/``.

    The digest keeps spellings apart that a file system might take for one.
    """
    spelled = F.concat(F.url_encode("provider_symbol"), F.lit("-"), F.substring(F.sha2("provider_symbol", 256), 1, 8))
    pages = with_bounds(dashboard).select("provider", spelled.alias("page"), F.regexp_replace(chart_page(), r"\s+", " ").alias("html"))
    pages.write.partitionBy("provider", "page").text(folder)


WATCHLIST_DASHBOARD_SQL = """
WITH r AS (
  SELECT provider, provider_symbol, trading_date, close, avg(close) OVER f20 AS sma_20,
         avg(close) OVER (PARTITION BY provider, provider_symbol ORDER BY trading_date ROWS 49 PRECEDING) AS sma_50,
         close / nullif(lag(close) OVER w, 0) - 1 AS r
  FROM curated_bars
  WINDOW w AS (PARTITION BY provider, provider_symbol ORDER BY trading_date),
         f20 AS (PARTITION BY provider, provider_symbol ORDER BY trading_date ROWS 19 PRECEDING)
), t AS (
  SELECT *, CASE WHEN count(r) OVER f20 = 20 THEN var_pop(r) OVER f20 END AS v FROM r
  WINDOW f20 AS (PARTITION BY provider, provider_symbol ORDER BY trading_date ROWS 19 PRECEDING)
), h AS (
  SELECT provider, provider_symbol, max(trading_date) AS latest_date, arg_max(close, trading_date) AS latest_close,
         arg_max(struct_pack(r, v), trading_date) AS last, list(trading_date ORDER BY trading_date) AS chart_dates,
         list(close ORDER BY trading_date) AS chart_closes, list(sma_20 ORDER BY trading_date) AS chart_sma_20,
         list(sma_50 ORDER BY trading_date) AS chart_sma_50
  FROM t GROUP BY ALL
)
SELECT w.provider, w.provider_symbol, latest_date, latest_close, last.r * 100 AS ret_pct,
       CASE WHEN last.v > 0 THEN sqrt(last.v) * 100 END AS vol_pct, m.status AS load_status, m.last_success_date,
       coalesce(chart_dates, []) AS chart_dates, coalesce(chart_closes, []) AS chart_closes,
       coalesce(chart_sma_20, []) AS chart_sma_20, coalesce(chart_sma_50, []) AS chart_sma_50
FROM (SELECT DISTINCT provider, provider_symbol FROM watchlist WHERE is_active) w
LEFT JOIN h USING (provider, provider_symbol) LEFT JOIN load_marks m USING (provider, provider_symbol)
"""
