"""How the watchlist performed, counting each symbol only while it was watched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.backtest import START_LEVEL
from barsmith.operators.indicators import by_symbol, with_daily_returns
from barsmith.sources.tables import SYM


def watch_periods(watchlist: DataFrame) -> DataFrame:
    """``watched_from, watched_to`` of each watchlist row, as UTC dates; null: still watched.

    Inactive rows without a date of removal are left out.
    """
    rows = watchlist.where(F.col("is_active") | F.col("removed_at").isNotNull()).select(
        *SYM,
        F.to_date("added_at").alias("watched_from"),
        F.when(~F.col("is_active"), F.to_date("removed_at")).alias("watched_to"),
    )
    return rows.distinct()


def within_periods(spans: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows with ``span_from`` and ``span_to`` that lie wholly inside a period of their symbol, once for each.

    An interval join as an equality join: both sides meet on the symbol and the year in which
    the row ends, so a long history is spread over many tasks and none compares a row with
    periods of other years.
    """
    newest = spans.agg(F.max(F.year("span_to"))).first()[0] or 0
    until = F.least(F.coalesce(F.year("watched_to"), F.lit(newest)), F.lit(newest))
    years = F.when(F.year("watched_from") <= until, F.sequence(F.year("watched_from"), until))
    by_year = periods.select("*", F.explode(years).alias("year"))
    inside = (F.col("span_from") >= F.col("watched_from")) & (
        F.col("watched_to").isNull() | (F.col("span_to") <= F.col("watched_to"))
    )
    return spans.withColumn("year", F.year("span_to")).join(by_year, [*SYM, "year"]).where(inside).drop("year")


def watchlist_performance(curated: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Mean daily return of the watched symbols and its running level, one row per date with any.

    A return counts if both of its bars lie in the time the symbol was watched (the day of removal
    included). Bars without a positive, finite close are left out first. Only the running
    level needs all dates in one place; by then there is one row per date.
    """
    bars = curated.where((F.col("close") > 0) & (F.col("close") < float("inf")))  # NaN sorts above infinity
    spans = with_daily_returns(bars.select(*SYM, "trading_date", "close")).select(
        *SYM, "daily_return", F.lag("trading_date").over(by_symbol()).alias("span_from"), F.col("trading_date").alias("span_to")
    )
    counted = within_periods(spans.where("span_from is not null"), watch_periods(watchlist))
    days = counted.groupBy(F.col("span_to").alias("trading_date")).agg(
        F.count("*").alias("n_symbols"), F.avg("daily_return").alias("watch_return")
    )
    level = START_LEVEL * F.product(1 + F.col("watch_return")).over(Window.orderBy("trading_date"))
    return days.withColumn("watch_level", level)


WATCHLIST_PERFORMANCE_SQL = """
WITH b AS (
  SELECT provider, provider_symbol, trading_date, close / lag(close) OVER w - 1 AS r, lag(trading_date) OVER w AS prev
  FROM curated_bars WHERE close > 0 AND close < 'inf'::DOUBLE
  WINDOW w AS (PARTITION BY provider, provider_symbol ORDER BY trading_date)
), d AS (
  SELECT trading_date, count(*) AS n_symbols, avg(r) AS watch_return
  FROM b JOIN (SELECT DISTINCT provider, provider_symbol, is_active, added_at, removed_at FROM watchlist) w
    USING (provider, provider_symbol)
  WHERE prev >= added_at::DATE AND (is_active OR trading_date <= removed_at::DATE)
  GROUP BY trading_date
)
SELECT *, 100 * product(1 + watch_return) OVER (ORDER BY trading_date) AS watch_level FROM d
"""
