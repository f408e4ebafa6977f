"""The watchlist report and the latest-close view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.text import two_decimals
from barsmith.operators.indicators import latest_indicators
from barsmith.operators.watchlist import active_rows
from barsmith.sources.tables import SYM


def latest_close(curated: DataFrame) -> DataFrame:
    """Newest bar per symbol with its close, volume and lineage (no watchlist filter)."""
    newest = curated.groupBy(*SYM).agg(
        F.max_by(
            F.struct(
                F.col("trading_date").alias("latest_date"),
                F.col("close").alias("latest_close"),
                F.col("volume").alias("latest_volume"),
                "last_ingested_at",
                "last_run_id",
            ),
            "trading_date",
        ).alias("n")
    )
    return newest.select(*SYM, "n.*")


def report_metrics(report: DataFrame) -> DataFrame:
    """Return and volatility in percent; volatility only for a positive variance."""
    return report.withColumn("ret_pct", F.col("daily_return") * 100).withColumn(
        "vol_pct", F.when(F.col("var_20d") > 0, F.sqrt("var_20d") * 100)
    )


def report_line(report: DataFrame) -> DataFrame:
    """One text line per symbol: symbol, date and numbers with two decimals, ' | ' between."""
    return report.withColumn(
        "line",
        F.concat_ws(
            " | ",
            F.col("provider_symbol"),
            F.date_format("latest_date", "yyyy-MM-dd"),
            two_decimals("latest_close"),
            two_decimals("ret_pct"),
            two_decimals("sma_20"),
            two_decimals("sma_50"),
            two_decimals("vol_pct"),
        ),
    )


def watchlist_report(curated: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Newest indicators of each curated symbol with an active watchlist row (exact key)."""
    watched = curated.join(active_rows(watchlist).select(*SYM).distinct(), SYM, "left_semi")
    latest = latest_indicators(watched).select(
        *SYM,
        F.col("trading_date").alias("latest_date"),
        F.col("close").alias("latest_close"),
        "daily_return",
        "sma_20",
        "sma_50",
        "var_20d",
    )
    return report_line(report_metrics(latest))


LATEST_CLOSE_SQL = """
SELECT provider, provider_symbol, trading_date AS latest_date, close AS latest_close,
       volume AS latest_volume, last_ingested_at, last_run_id
FROM curated_bars c
WHERE trading_date = (SELECT MAX(trading_date) FROM curated_bars m
                      WHERE m.provider = c.provider AND m.provider_symbol = c.provider_symbol)
"""

WATCHLIST_REPORT_SQL = """
WITH r AS (
  SELECT provider, provider_symbol, trading_date, close,
         CASE WHEN LAG(close) OVER w IS NULL OR LAG(close) OVER w = 0 THEN NULL
              ELSE close / LAG(close) OVER w - 1 END AS daily_return
  FROM curated_bars WINDOW w AS (PARTITION BY provider, provider_symbol ORDER BY trading_date)
), t AS (
  SELECT *, AVG(close) OVER f20 AS sma_20,
         AVG(close) OVER (PARTITION BY provider, provider_symbol ORDER BY trading_date
                          ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_50,
         CASE WHEN COUNT(daily_return) OVER f20 >= 20 THEN VAR_POP(daily_return) OVER f20 END AS var_20d,
         ROW_NUMBER() OVER (PARTITION BY provider, provider_symbol ORDER BY trading_date DESC) AS rn
  FROM r WINDOW f20 AS (PARTITION BY provider, provider_symbol ORDER BY trading_date
                        ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), x AS (
  SELECT provider, provider_symbol, trading_date AS latest_date, close AS latest_close, daily_return, sma_20, sma_50,
         var_20d, daily_return * 100 AS ret_pct, CASE WHEN var_20d > 0 THEN sqrt(var_20d) * 100 END AS vol_pct
  FROM t WHERE rn = 1 AND EXISTS (SELECT 1 FROM watchlist w WHERE w.is_active AND w.provider = t.provider
                                  AND w.provider_symbol = t.provider_symbol)
)
SELECT *, concat_ws(' | ', provider_symbol, strftime(latest_date, '%Y-%m-%d'),
         coalesce(printf('%.2f', latest_close), ''), coalesce(printf('%.2f', ret_pct), ''),
         coalesce(printf('%.2f', sma_20), ''), coalesce(printf('%.2f', sma_50), ''),
         coalesce(printf('%.2f', vol_pct), '')) AS line
FROM x
"""
