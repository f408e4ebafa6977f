"""Analytics jobs over a data folder's curated prices.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import backtest
from barsmith.operators import indicators as ind
from barsmith.operators.report import watchlist_report as _watchlist_report
from barsmith.operators.watch_periods import watchlist_performance as _watchlist_performance
from barsmith.operators.watchlist import active_rows
from barsmith.sources.tables import read_table


def _curated(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "curated_bars")


def daily_returns(spark: SparkSession, base: str) -> DataFrame:
    """Previous close and simple daily return for every curated bar."""
    return ind.daily_returns(_curated(spark, base))


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 20- and 50-bar mean close for every curated bar."""
    return ind.moving_averages(_curated(spark, base))


def rolling_variance(spark: SparkSession, base: str) -> DataFrame:
    """Population variance of the last 20 daily returns for every curated bar."""
    return ind.rolling_variance(_curated(spark, base))


def tech_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Return, moving averages and return variance for every curated bar."""
    return ind.tech_indicators(_curated(spark, base))


def ema_indicators(spark: SparkSession, base: str) -> DataFrame:
    """12- and 26-bar exponential moving averages of close and their difference."""
    return ind.ema_indicators(_curated(spark, base))


def max_drawdown(spark: SparkSession, base: str) -> DataFrame:
    """Largest peak-to-trough fall of close over each symbol's history."""
    return ind.max_drawdown(_curated(spark, base))


def annual_returns(spark: SparkSession, base: str) -> DataFrame:
    """Calendar-year close-to-close returns per symbol."""
    return ind.annual_returns(_curated(spark, base))


def period_bars(spark: SparkSession, base: str) -> DataFrame:
    """Weekly and monthly bars resampled from the daily bars."""
    return ind.period_bars(_curated(spark, base))


def volume_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Bars trading more than three times their previous 20-bar average volume."""
    return ind.volume_spikes(_curated(spark, base))


def return_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Daily returns more than four deviations from the previous 20 returns' mean."""
    return ind.return_outliers(_curated(spark, base))


def calendar_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Common trading days missing inside each symbol's history."""
    return ind.calendar_gaps(_curated(spark, base))


def calendar_fill(spark: SparkSession, base: str) -> DataFrame:
    """Aligned close panel over common trading days, gaps carried forward."""
    return ind.calendar_fill(_curated(spark, base))


def top_movers(spark: SparkSession, base: str) -> DataFrame:
    """Ten biggest gainers and losers among active symbols on the newest date."""
    active = active_rows(read_table(spark, base, "watchlist"))
    return ind.top_movers(_curated(spark, base), active)


def latest_close(spark: SparkSession, base: str) -> DataFrame:
    """Newest curated bar of every symbol, watched or not."""
    from barsmith.operators.report import latest_close as op

    return op(_curated(spark, base))


def watchlist_report(spark: SparkSession, base: str) -> DataFrame:
    """The report command: newest indicators of every active symbol, with a text line."""
    return _watchlist_report(_curated(spark, base), read_table(spark, base, "watchlist")).orderBy(
        "provider_symbol", "provider"
    )

def crossover_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Daily returns and levels of holding rising symbols only, against holding all."""
    return backtest.crossover_backtest(_curated(spark, base))


def rolling_beta(spark: SparkSession, base: str) -> DataFrame:
    """Rolling 60-return beta of every symbol against the market proxy."""
    from barsmith.operators.cross_section import rolling_beta as op

    return op(_curated(spark, base))


def return_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise daily-return correlation of active symbols over common dates."""
    from barsmith.operators.cross_section import return_correlations as op

    return op(_curated(spark, base), active_rows(read_table(spark, base, "watchlist")))


def watchlist_performance(spark: SparkSession, base: str) -> DataFrame:
    """Daily return and level of the watchlist, each symbol counted only while it was watched."""
    return _watchlist_performance(_curated(spark, base), read_table(spark, base, "watchlist"))


def volatility_regimes(spark: SparkSession, base: str) -> DataFrame:
    """Calm and turbulent periods of every symbol's history."""
    from barsmith.operators.regimes import volatility_regimes as op

    return op(_curated(spark, base))
