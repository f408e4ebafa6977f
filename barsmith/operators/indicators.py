"""Per-symbol time-series indicators over curated bars.

Every operator here partitions by symbol ``(provider, provider_symbol)`` and orders
by ``trading_date``. One symbol's series is bounded by the trading calendar (one
row per symbol and date), so a window partition never grows with the number of
symbols; Spark sorts each partition once and evaluates all frames that share the
ordering in the same pass. Frames count bars, not calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.sources.tables import SYM


def by_symbol() -> Window:
    return Window.partitionBy(*SYM).orderBy("trading_date")


def trailing(n: int) -> Window:
    """This bar and up to ``n - 1`` bars before it."""
    return by_symbol().rowsBetween(-(n - 1), 0)


def preceding(n: int) -> Window:
    """The ``n`` bars before this one, excluding it."""
    return by_symbol().rowsBetween(-n, -1)


def simple_return(close: Column, prev_close: Column) -> Column:
    """close / prev_close - 1; null when the previous close is missing or zero."""
    return F.when(prev_close.isNull() | (prev_close == 0), F.lit(None).cast("double")).otherwise(
        close / prev_close - 1
    )


def with_daily_returns(bars: DataFrame) -> DataFrame:
    """Add ``prev_close`` and ``daily_return`` to each bar."""
    prev = F.lag("close").over(by_symbol())
    return bars.withColumn("prev_close", prev).withColumn(
        "daily_return", simple_return(F.col("close"), F.col("prev_close"))
    )


def daily_returns(curated: DataFrame) -> DataFrame:
    return with_daily_returns(curated.select(*SYM, "trading_date", "close")).select(
        *SYM, "trading_date", "close", "prev_close", "daily_return"
    )


def moving_averages(curated: DataFrame, sizes: tuple[int, ...] = (20, 50)) -> DataFrame:
    cols = [F.avg("close").over(trailing(n)).alias(f"sma_{n}") for n in sizes]
    return curated.select(*SYM, "trading_date", *cols)


def rolling_variance_cols(ret: str = "daily_return", n: int = 20) -> tuple[Column, Column]:
    """(number of non-null returns, population variance) over the trailing ``n`` bars.

    The variance is null unless all ``n`` returns in the frame are present.
    """
    frame = trailing(n)
    count = F.count(ret).over(frame)
    var = F.when(count >= n, F.var_pop(ret).over(frame))
    return count, var


def rolling_variance(curated: DataFrame, n: int = 20) -> DataFrame:
    rets = with_daily_returns(curated.select(*SYM, "trading_date", "close"))
    count, var = rolling_variance_cols("daily_return", n)
    return rets.select(*SYM, "trading_date", count.alias("n_returns"), var.alias(f"var_{n}d"))


def tech_indicators(curated: DataFrame, *extra: str) -> DataFrame:
    """Return, 20/50-bar averages and 20-bar return variance for every bar.

    Plans as one shuffle on the symbol and one sort; the lag and the frame
    aggregates share that ordering. ``extra`` names columns to carry along.
    """
    rets = with_daily_returns(curated.select(*SYM, "trading_date", "close", *extra))
    _, var = rolling_variance_cols("daily_return", 20)
    return rets.select(
        *SYM,
        "trading_date",
        "close",
        "daily_return",
        F.avg("close").over(trailing(20)).alias("sma_20"),
        F.avg("close").over(trailing(50)).alias("sma_50"),
        var.alias("var_20d"),
        *extra,
    )


# Rows of history the newest indicator row depends on: the 50-bar average and
# the 20-return variance (21 closes).
LATEST_DEPTH = 50


def latest_indicators(curated: DataFrame) -> DataFrame:
    """Indicators at each symbol's newest bar, reading only its last 50 bars.

    The per-symbol top-50 limit is applied before and after the shuffle
    (``WindowGroupLimit``), so the report does not sort full histories.
    """
    newest_first = Window.partitionBy(*SYM).orderBy(F.col("trading_date").desc())
    tail = (
        curated.select(*SYM, "trading_date", "close")
        .withColumn("_rn", F.row_number().over(newest_first))
        .where(F.col("_rn") <= LATEST_DEPTH)
        .drop("_rn")
    )
    ind = tech_indicators(tail)
    return (
        ind.withColumn("_rn", F.row_number().over(Window.partitionBy(*SYM).orderBy(F.col("trading_date").desc())))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def ema_indicators(curated: DataFrame, spans: tuple[int, int] = (12, 26)) -> DataFrame:
    """Exponential moving averages of close and their difference (MACD).

    An EMA is a first-order recurrence, which no frame aggregate expresses
    exactly. It is evaluated per symbol with ``applyInPandas`` over the
    symbol's date-ordered bars (bounded by its trading calendar), Arrow-batched.
    """
    fast, slow = spans
    schema = (
        "provider string, provider_symbol string, trading_date date, "
        f"ema_{fast} double, ema_{slow} double, macd double"
    )

    def per_symbol(pdf):
        pdf = pdf.sort_values("trading_date", kind="mergesort")
        close = pdf["close"].astype("float64")
        e_fast = close.ewm(alpha=2.0 / (fast + 1), adjust=False).mean()
        e_slow = close.ewm(alpha=2.0 / (slow + 1), adjust=False).mean()
        out = pdf[["provider", "provider_symbol", "trading_date"]].copy()
        out[f"ema_{fast}"] = e_fast.to_numpy()
        out[f"ema_{slow}"] = e_slow.to_numpy()
        out["macd"] = (e_fast - e_slow).to_numpy()
        return out

    return (
        curated.select(*SYM, "trading_date", "close")
        .groupBy(*SYM)
        .applyInPandas(per_symbol, schema)
    )


def max_drawdown(curated: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of close per symbol, with peak and trough dates."""
    running = by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    bars = curated.select(*SYM, "trading_date", "close").withColumn("peak", F.max("close").over(running))
    bars = bars.withColumn("drawdown", 1 - F.col("close") / F.col("peak"))
    trough = bars.groupBy(*SYM).agg(
        F.max("drawdown").alias("max_drawdown"),
        F.min_by(F.struct("trading_date", "peak"), F.struct(-F.col("drawdown"), F.col("trading_date"))).alias("t"),
    )
    # the earliest bar on or before the trough whose close equals the running peak there
    peak = (
        bars.join(trough.select(*SYM, "t", "max_drawdown"), SYM)
        .where(
            (F.col("max_drawdown") > 0)
            & (F.col("trading_date") <= F.col("t.trading_date"))
            & (F.col("close") == F.col("t.peak"))
        )
        .groupBy(*SYM)
        .agg(F.min("trading_date").alias("peak_date"))
    )
    return (
        trough.join(peak, SYM, "left")
        .select(
            *SYM,
            "max_drawdown",
            F.when(F.col("max_drawdown") > 0, F.col("peak_date")).alias("peak_date"),
            F.when(F.col("max_drawdown") > 0, F.col("t.trading_date")).alias("trough_date"),
        )
    )


def annual_returns(curated: DataFrame) -> DataFrame:
    """Calendar-year close-to-close returns per symbol."""
    yearly = curated.groupBy(*SYM, F.year("trading_date").alias("year")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.max_by("close", "trading_date").alias("year_close"),
    )
    w = Window.partitionBy(*SYM).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_close = F.lag("year_close").over(w)
    return yearly.select(
        *SYM,
        "year",
        "bars",
        "year_close",
        F.when(prev_year == F.col("year") - 1, F.col("year_close") / prev_close - 1).alias("annual_return"),
    )


def period_bars(curated: DataFrame) -> DataFrame:
    """Weekly (Monday start) and monthly bars resampled from daily bars."""
    bars = curated.select(*SYM, "trading_date", "open", "high", "low", "close", "volume")
    week = bars.withColumn("period", F.lit("week")).withColumn(
        "period_start", F.date_trunc("week", "trading_date").cast("date")
    )
    month = bars.withColumn("period", F.lit("month")).withColumn(
        "period_start", F.trunc("trading_date", "month")
    )
    return (
        week.unionByName(month)
        .groupBy(*SYM, "period", "period_start")
        .agg(
            F.min_by("open", "trading_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "trading_date").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("bars"),
            F.max("trading_date").alias("last_date"),
        )
    )


def volume_spikes(curated: DataFrame, n: int = 20, factor: float = 3.0) -> DataFrame:
    """Bars whose volume exceeds ``factor`` times the mean of the previous ``n`` bars."""
    frame = preceding(n)
    bars = curated.select(*SYM, "trading_date", "volume").select(
        "*",
        F.count(F.lit(1)).over(frame).alias("_n"),
        F.avg("volume").over(frame).alias("_avg"),
    )
    avg = F.when(F.col("_n") == n, F.col("_avg"))
    return (
        bars.withColumn("avg_volume_20", avg)
        .where((F.col("avg_volume_20") > 0) & (F.col("volume") > factor * F.col("avg_volume_20")))
        .select(*SYM, "trading_date", "volume", "avg_volume_20", (F.col("volume") / F.col("avg_volume_20")).alias("ratio"))
    )


def return_outliers(curated: DataFrame, n: int = 20, k: float = 4.0) -> DataFrame:
    """Returns more than ``k`` population deviations from the mean of the previous ``n``."""
    rets = with_daily_returns(curated.select(*SYM, "trading_date", "close"))
    frame = preceding(n)
    rets = rets.select(
        *SYM,
        "trading_date",
        "daily_return",
        F.count("daily_return").over(frame).alias("_n"),
        F.avg("daily_return").over(frame).alias("_mean"),
        F.stddev_pop("daily_return").over(frame).alias("_sd"),
    )
    full = F.col("_n") == n
    rets = rets.withColumn("mean_20", F.when(full, F.col("_mean"))).withColumn("sd_20", F.when(full, F.col("_sd")))
    return rets.where(
        F.col("daily_return").isNotNull()
        & (F.col("sd_20") > 0)
        & (F.abs(F.col("daily_return") - F.col("mean_20")) > k * F.col("sd_20"))
    ).select(
        *SYM,
        "trading_date",
        "daily_return",
        "mean_20",
        "sd_20",
        ((F.col("daily_return") - F.col("mean_20")) / F.col("sd_20")).alias("z"),
    )


def trading_calendar(curated: DataFrame) -> DataFrame:
    """Distinct dates on which any symbol traded."""
    return curated.select("trading_date").distinct()


def _calendar_span(curated: DataFrame) -> DataFrame:
    """Every (symbol, common trading date) between the symbol's first and last bar inclusive.

    Each symbol's span is expanded to calendar days with ``sequence`` and
    equi-joined to the distinct trading dates, so no range or nested-loop join
    is needed and the work is proportional to the output.
    """
    span = curated.groupBy(*SYM).agg(F.min("trading_date").alias("first"), F.max("trading_date").alias("last"))
    days = span.select(*SYM, "first", "last", F.explode(F.sequence("first", "last")).alias("cal_date"))
    cal = trading_calendar(curated).withColumnRenamed("trading_date", "cal_date")
    return days.join(cal, "cal_date")


def calendar_gaps(curated: DataFrame) -> DataFrame:
    """Calendar dates strictly inside a symbol's history that it has no bar for."""
    grid = _calendar_span(curated).where(
        (F.col("cal_date") > F.col("first")) & (F.col("cal_date") < F.col("last"))
    )
    have = curated.select(*SYM, F.col("trading_date").alias("cal_date"))
    return grid.join(have, SYM + ["cal_date"], "left_anti").select(*SYM, F.col("cal_date").alias("missing_date"))


def calendar_fill(curated: DataFrame) -> DataFrame:
    """Close panel on every common trading day of each symbol's life, gaps carried forward."""
    grid = _calendar_span(curated).select(*SYM, F.col("cal_date").alias("trading_date"))
    have = curated.select(*SYM, "trading_date", "close")
    panel = grid.join(have, SYM + ["trading_date"], "left")
    carry = by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    return panel.select(
        *SYM,
        "trading_date",
        F.last("close", ignorenulls=True).over(carry).alias("close"),
        F.col("close").isNull().alias("is_filled"),
    )


def top_movers(curated: DataFrame, active: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` biggest gainers and losers among active symbols on the newest date."""
    cand = curated.select(*SYM, "trading_date", "close").join(active.select(*SYM).distinct(), SYM, "left_semi")
    newest = cand.agg(F.max("trading_date").alias("d"))
    # only each symbol's last two bars are shuffled: tasks drop the older ones first
    place = F.row_number().over(Window.partitionBy(*SYM).orderBy(F.col("trading_date").desc()))
    rets = with_daily_returns(cand.withColumn("place", place).where("place <= 2"))
    day = rets.join(newest, rets.trading_date == newest.d).where(F.col("daily_return").isNotNull())
    cols = [*SYM, "trading_date", "daily_return"]
    # a distributed top-k (TakeOrderedAndProject): each task keeps k rows, then they merge
    up_order = [F.col("daily_return").desc(), "provider_symbol", "provider"]
    down_order = [F.col("daily_return").asc(), "provider_symbol", "provider"]
    ups = day.select(*cols).orderBy(*up_order).limit(k)
    downs = day.select(*cols).orderBy(*down_order).limit(k)
    ranked = []
    for name, part, order in (("up", ups, up_order), ("down", downs, down_order)):
        ranked.append(
            part.select(
                F.lit(name).alias("direction"),
                F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*order)).alias("rank"),
                *cols,
            )
        )
    return ranked[0].unionByName(ranked[1])


# Reference SQL (DuckDB, tables registered as views under their names).

DAILY_RETURNS_SQL = """
SELECT provider, provider_symbol, trading_date, close,
       LAG(close) OVER w AS prev_close,
       CASE WHEN LAG(close) OVER w IS NULL OR LAG(close) OVER w = 0 THEN NULL
            ELSE close / LAG(close) OVER w - 1 END AS daily_return
FROM curated_bars
WINDOW w AS (PARTITION BY provider, provider_symbol ORDER BY trading_date)
"""

MOVING_AVERAGES_SQL = """
SELECT provider, provider_symbol, trading_date,
       AVG(close) OVER (PARTITION BY provider, provider_symbol ORDER BY trading_date
                        ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
       AVG(close) OVER (PARTITION BY provider, provider_symbol ORDER BY trading_date
                        ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_50
FROM curated_bars
"""

_RETURNS_CTE = """
WITH r AS (
  SELECT provider, provider_symbol, trading_date, close,
         CASE WHEN LAG(close) OVER w IS NULL OR LAG(close) OVER w = 0 THEN NULL
              ELSE close / LAG(close) OVER w - 1 END AS daily_return
  FROM curated_bars
  WINDOW w AS (PARTITION BY provider, provider_symbol ORDER BY trading_date)
)
"""

ROLLING_VARIANCE_SQL = _RETURNS_CTE + """
SELECT provider, provider_symbol, trading_date,
       COUNT(daily_return) OVER f AS n_returns,
       CASE WHEN COUNT(daily_return) OVER f >= 20 THEN VAR_POP(daily_return) OVER f END AS var_20d
FROM r
WINDOW f AS (PARTITION BY provider, provider_symbol ORDER BY trading_date
             ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

TECH_INDICATORS_SQL = _RETURNS_CTE + """
SELECT provider, provider_symbol, trading_date, close, daily_return,
       AVG(close) OVER f20 AS sma_20,
       AVG(close) OVER (PARTITION BY provider, provider_symbol ORDER BY trading_date
                        ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_50,
       CASE WHEN COUNT(daily_return) OVER f20 >= 20 THEN VAR_POP(daily_return) OVER f20 END AS var_20d
FROM r
WINDOW f20 AS (PARTITION BY provider, provider_symbol ORDER BY trading_date
               ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

ANNUAL_RETURNS_SQL = """
WITH y AS (
  SELECT provider, provider_symbol, CAST(year(trading_date) AS INTEGER) AS year,
         COUNT(*) AS bars, arg_max(close, trading_date) AS year_close
  FROM curated_bars GROUP BY 1, 2, 3
)
SELECT a.provider, a.provider_symbol, a.year, a.bars, a.year_close,
       a.year_close / p.year_close - 1 AS annual_return
FROM y a LEFT JOIN y p
  ON p.provider = a.provider AND p.provider_symbol = a.provider_symbol AND p.year = a.year - 1
"""

PERIOD_BARS_SQL = """
WITH b AS (
  SELECT *, 'week' AS period, CAST(date_trunc('week', trading_date) AS DATE) AS period_start FROM curated_bars
  UNION ALL
  SELECT *, 'month' AS period, CAST(date_trunc('month', trading_date) AS DATE) AS period_start FROM curated_bars
)
SELECT provider, provider_symbol, period, period_start,
       arg_min(open, trading_date) AS open, MAX(high) AS high, MIN(low) AS low,
       arg_max(close, trading_date) AS close, SUM(volume) AS volume,
       COUNT(*) AS bars, MAX(trading_date) AS last_date
FROM b GROUP BY provider, provider_symbol, period, period_start
"""

MAX_DRAWDOWN_SQL = """
WITH b AS (
  SELECT provider, provider_symbol, trading_date, close,
         MAX(close) OVER (PARTITION BY provider, provider_symbol ORDER BY trading_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM curated_bars
), d AS (SELECT *, 1 - close / peak AS dd FROM b),
m AS (
  SELECT provider, provider_symbol, MAX(dd) AS max_drawdown FROM d GROUP BY 1, 2
), t AS (
  SELECT d.provider, d.provider_symbol, MIN(d.trading_date) AS trough_date
  FROM d JOIN m USING (provider, provider_symbol) WHERE d.dd = m.max_drawdown GROUP BY 1, 2
), tp AS (
  SELECT t.*, d.peak FROM t JOIN d ON d.provider = t.provider AND d.provider_symbol = t.provider_symbol
   AND d.trading_date = t.trough_date
), p AS (
  SELECT tp.provider, tp.provider_symbol, MIN(d.trading_date) AS peak_date
  FROM tp JOIN d ON d.provider = tp.provider AND d.provider_symbol = tp.provider_symbol
   AND d.trading_date <= tp.trough_date AND d.close = tp.peak
  GROUP BY 1, 2
)
SELECT m.provider, m.provider_symbol, m.max_drawdown,
       CASE WHEN m.max_drawdown > 0 THEN p.peak_date END AS peak_date,
       CASE WHEN m.max_drawdown > 0 THEN t.trough_date END AS trough_date
FROM m JOIN t USING (provider, provider_symbol) JOIN p USING (provider, provider_symbol)
"""

VOLUME_SPIKES_SQL = """
WITH b AS (
  SELECT provider, provider_symbol, trading_date, volume,
         COUNT(*) OVER f AS n, AVG(volume) OVER f AS a
  FROM curated_bars
  WINDOW f AS (PARTITION BY provider, provider_symbol ORDER BY trading_date
               ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT provider, provider_symbol, trading_date, volume, a AS avg_volume_20, volume / a AS ratio
FROM b WHERE n = 20 AND a > 0 AND volume > 3 * a
"""

RETURN_OUTLIERS_SQL = _RETURNS_CTE + """
, s AS (
  SELECT provider, provider_symbol, trading_date, daily_return,
         COUNT(daily_return) OVER f AS n, AVG(daily_return) OVER f AS m, STDDEV_POP(daily_return) OVER f AS sd
  FROM r
  WINDOW f AS (PARTITION BY provider, provider_symbol ORDER BY trading_date
               ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT provider, provider_symbol, trading_date, daily_return, m AS mean_20, sd AS sd_20,
       (daily_return - m) / sd AS z
FROM s WHERE n = 20 AND daily_return IS NOT NULL AND sd > 0 AND abs(daily_return - m) > 4 * sd
"""

CALENDAR_GAPS_SQL = """
WITH cal AS (SELECT DISTINCT trading_date AS d FROM curated_bars),
span AS (SELECT provider, provider_symbol, MIN(trading_date) AS f, MAX(trading_date) AS l
         FROM curated_bars GROUP BY 1, 2)
SELECT s.provider, s.provider_symbol, c.d AS missing_date
FROM span s JOIN cal c ON c.d > s.f AND c.d < s.l
WHERE NOT EXISTS (SELECT 1 FROM curated_bars b WHERE b.provider = s.provider
                  AND b.provider_symbol = s.provider_symbol AND b.trading_date = c.d)
"""

CALENDAR_FILL_SQL = """
WITH cal AS (SELECT DISTINCT trading_date AS d FROM curated_bars),
span AS (SELECT provider, provider_symbol, MIN(trading_date) AS f, MAX(trading_date) AS l
         FROM curated_bars GROUP BY 1, 2),
g AS (SELECT s.provider, s.provider_symbol, c.d AS trading_date, b.close AS own
      FROM span s JOIN cal c ON c.d >= s.f AND c.d <= s.l
      LEFT JOIN curated_bars b ON b.provider = s.provider AND b.provider_symbol = s.provider_symbol
                              AND b.trading_date = c.d)
SELECT provider, provider_symbol, trading_date,
       LAST_VALUE(own IGNORE NULLS) OVER (PARTITION BY provider, provider_symbol ORDER BY trading_date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
       own IS NULL AS is_filled
FROM g
"""

TOP_MOVERS_SQL = _RETURNS_CTE.replace(
    "FROM curated_bars",
    "FROM curated_bars c WHERE EXISTS (SELECT 1 FROM watchlist w WHERE w.is_active "
    "AND w.provider = c.provider AND w.provider_symbol = c.provider_symbol)",
) + """
, d AS (SELECT MAX(trading_date) AS d FROM r),
x AS (SELECT r.* FROM r, d WHERE r.trading_date = d.d AND r.daily_return IS NOT NULL),
u AS (SELECT 'up' AS direction, CAST(ROW_NUMBER() OVER (ORDER BY daily_return DESC,
             provider_symbol COLLATE "C", provider COLLATE "C") AS INTEGER) AS rank, * FROM x),
dn AS (SELECT 'down' AS direction, CAST(ROW_NUMBER() OVER (ORDER BY daily_return ASC,
              provider_symbol COLLATE "C", provider COLLATE "C") AS INTEGER) AS rank, * FROM x)
SELECT direction, rank, provider, provider_symbol, trading_date, daily_return FROM u WHERE rank <= 10
UNION ALL
SELECT direction, rank, provider, provider_symbol, trading_date, daily_return FROM dn WHERE rank <= 10
"""
