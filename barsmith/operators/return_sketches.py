"""Quantiles of daily returns from one small sketch per symbol and trading year.

Sketches merge, so the quantiles of a whole history or of any span of years come from a few
rows per symbol. A correction changes only the sketch of its own year: the return across a
year's end is not in any sketch, but is taken from the first and last close kept beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.indicators import simple_return
from barsmith.sources.tables import SYM

SKETCH_SIZE = 1000  # a returned quantile is off by at most about 0.3 % of the ranks, in 99 of 100 cases
RANKS = {"q_01": 0.01, "q_05": 0.05, "q_50": 0.5, "q_95": 0.95, "q_99": 0.99}


def year_sketches(bars: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per symbol and trading year of ``bars``: ``trading_year, first_close, last_close, sketch``.

    ``bars`` must hold whole years. A year with a single bar has an empty sketch.
    """
    year = F.year("trading_date").alias("trading_year")
    # returns within each year: the first bar of a year has none
    previous = Window.partitionBy(*SYM, "trading_year").orderBy("trading_date")
    closes = bars.select(*SYM, year, "trading_date", "close")
    returns = closes.withColumn("r", simple_return(F.col("close"), F.lag("close").over(previous)))
    return returns.groupBy(*SYM, "trading_year").agg(
        F.min_by("close", "trading_date").alias("first_close"),
        F.max_by("close", "trading_date").alias("last_close"),
        F.kll_sketch_agg_double("r", size).alias("sketch"),
    )


def return_quantiles(sketches: DataFrame, first_year: int | None = None, size: int = SKETCH_SIZE) -> DataFrame:
    """Per symbol ``n`` returns and their quantiles, over all years or those from ``first_year`` on.

    A symbol without a return has ``n`` 0 and null quantiles. A previous close of zero gives no return.
    """
    by_year = Window.partitionBy(*SYM).orderBy("trading_year")
    across = simple_return(F.col("first_close"), F.lag("last_close").over(by_year)).alias("r")
    years = sketches.select(*SYM, "trading_year", across, "sketch")
    if first_year is not None:
        years = years.where(F.col("trading_year") >= first_year)
    merged = years.groupBy(*SYM).agg(
        F.kll_merge_agg_double("sketch", size).alias("within"), F.kll_sketch_agg_double("r", size).alias("across")
    )
    whole = merged.select(*SYM, F.kll_sketch_merge_double("within", "across").alias("s"))
    n = F.kll_sketch_get_n_double("s")
    return whole.select(
        *SYM, n.alias("n"), *[F.when(n > 0, F.kll_sketch_get_quantile_double("s", F.lit(p))).alias(q) for q, p in RANKS.items()]
    )
