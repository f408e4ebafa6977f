"""Trading rules replayed over curated bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.indicators import by_symbol, tech_indicators
from barsmith.sources.tables import SYM

SLOW_BARS = 50
MARGIN = 1.000000001  # averages closer than this count as equal
START_LEVEL = 100.0


def crossover_backtest(curated: DataFrame) -> DataFrame:
    """Holding symbols only while their 20-bar average is above their 50-bar average.

    One row per trading date, against holding every symbol. A bar is held on the strength of the
    bar before it, so no return decides about itself. Bars without a positive, finite close are
    left out. Only the last step, the running levels, needs all dates in one place; by then
    there is one row per date.
    """
    usable = curated.where((F.col("close") > 0) & (F.col("close") < float("inf")))  # NaN sorts above infinity
    above = (F.row_number().over(by_symbol()) >= SLOW_BARS) & (F.col("sma_20") > F.col("sma_50") * MARGIN)
    signals = tech_indicators(usable).select(*SYM, "trading_date", "daily_return", above.alias("above"))
    held = F.coalesce(F.lag("above").over(by_symbol()), F.lit(False))
    days = (
        signals.withColumn("held", held)
        .where(F.col("daily_return").isNotNull())
        .groupBy("trading_date")
        .agg(
            F.count("*").alias("n_symbols"),
            F.count_if("held").alias("n_held"),
            F.avg("daily_return").alias("market_return"),
            F.coalesce(F.avg(F.when(F.col("held"), F.col("daily_return"))), F.lit(0.0)).alias("strategy_return"),
        )
    )
    so_far = Window.orderBy("trading_date")
    levels = [
        (START_LEVEL * F.product(1 + F.col(f"{name}_return")).over(so_far)).alias(f"{name}_level") for name in ("market", "strategy")
    ]
    return days.select("*", *levels)


CROSSOVER_BACKTEST_SQL = """
WITH b AS (
  SELECT provider, provider_symbol, trading_date, close,
         row_number() OVER w AS nth, lag(close) OVER w AS prev,
         avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS fast,
         avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS slow
  FROM curated_bars WHERE close > 0 AND isfinite(close)
  WINDOW w AS (PARTITION BY provider, provider_symbol ORDER BY trading_date)
), s AS (
  SELECT trading_date, close / prev - 1 AS r,
         coalesce(lag(nth >= 50 AND fast > slow * 1.000000001) OVER (
           PARTITION BY provider, provider_symbol ORDER BY trading_date), false) AS held
  FROM b
), d AS (
  SELECT trading_date, COUNT(*) AS n_symbols, COUNT(*) FILTER (WHERE held) AS n_held, avg(r) AS market_return,
         coalesce(avg(r) FILTER (WHERE held), 0) AS strategy_return
  FROM s WHERE r IS NOT NULL GROUP BY trading_date
)
SELECT *, 100 * product(1 + market_return) OVER (ORDER BY trading_date) AS market_level,
       100 * product(1 + strategy_return) OVER (ORDER BY trading_date) AS strategy_level
FROM d
"""
