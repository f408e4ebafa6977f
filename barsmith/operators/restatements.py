"""Report figures of past downloads beside what the newest download gives for the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.indicators import LATEST_DEPTH, latest_indicators, tech_indicators
from barsmith.streaming.landing_stream import FILE_KEY, STREAM_SQL

FIGURES = ["close", "daily_return", "sma_20", "sma_50", "var_20d"]


def report_restatements(rows: DataFrame) -> DataFrame:
    """One row per download: its newest bar's figures then, and now by the file's newest download.

    ``rows`` has ``landing_id, provider, file_name, landed_at, trading_date, close``, one row per download
    and date. ``changed_bars`` counts the dates among those behind the figures (the download's
    50 newest) on which only one of the two has a bar or their closes differ. A row holds at most
    those bars and the newest download's dates and closes, which the trading calendar bounds.
    """
    rows = rows.where((F.col("close") > 0) & (F.col("close") < float("inf")))
    newest_first = Window.partitionBy("landing_id").orderBy(F.col("trading_date").desc())
    tail = rows.withColumn("nth", F.row_number().over(newest_first)).where(F.col("nth") <= LATEST_DEPTH)
    # each download is a series of its own, and so is the newest download of each file
    then = latest_indicators(tail.withColumn("provider_symbol", F.col("landing_id").cast("string")))
    then = then.select(F.col("provider_symbol").cast("long").alias("landing_id"), F.col("trading_date").alias("latest_date"), *FIGURES)
    bar = F.struct("trading_date", "close")
    newest_id = rows.groupBy(*FILE_KEY).agg(F.max_by("landing_id", F.struct("landed_at", "landing_id")).alias("landing_id"))
    newest = rows.join(newest_id.select("landing_id"), "landing_id", "left_semi")
    now = tech_indicators(newest.withColumn("provider_symbol", F.col("file_name"))).select(
        "provider", F.col("provider_symbol").alias("file_name"), F.col("trading_date").alias("latest_date"), *[F.col(c).alias(f"now_{c}") for c in FIGURES]
    )
    current = newest.groupBy(*FILE_KEY).agg(F.collect_list(bar).alias("current"))
    last = tail.groupBy("landing_id", *FILE_KEY).agg(F.sort_array(F.collect_list(bar), asc=False).alias("bars"))
    # a download with fewer bars is compared from the beginning
    first = F.when(F.size("bars") == LATEST_DEPTH, F.element_at("bars", -1)["trading_date"])
    compared = F.filter(
        "current", lambda b: (b["trading_date"] <= F.col("latest_date")) & (F.col("first").isNull() | (b["trading_date"] >= F.col("first")))
    )
    joined = last.withColumn("first", first).join(then, "landing_id").join(current, FILE_KEY).withColumn("compared", compared)
    dates = F.array_union("bars.trading_date", "compared.trading_date")
    changed = F.size(dates) - F.size(F.array_intersect("bars", "compared"))
    return (
        joined.withColumn("changed_bars", changed.cast("long"))
        .join(now, [*FILE_KEY, "latest_date"], "left")
        .select("landing_id", *FILE_KEY, "latest_date", *FIGURES, *[f"now_{c}" for c in FIGURES], "changed_bars")
    )


REPORT_RESTATEMENTS_SQL = f"""
WITH r AS (
  SELECT i.*, l.landed_at FROM ({STREAM_SQL["stream_raw_ingest"]}) i JOIN quote_landings l USING (landing_id)
  WHERE close > 0 AND close < 'inf'::DOUBLE
), d AS (
  SELECT *, close / lag(close) OVER w - 1 AS daily_return, row_number() OVER (w ROWS UNBOUNDED PRECEDING) AS nth,
         count(*) OVER (PARTITION BY landing_id) AS n
  FROM r WINDOW w AS (PARTITION BY landing_id ORDER BY trading_date)
), t AS (
  SELECT *, avg(close) OVER (w ROWS 19 PRECEDING) AS sma_20, avg(close) OVER (w ROWS 49 PRECEDING) AS sma_50,
         CASE WHEN count(daily_return) OVER (w ROWS 19 PRECEDING) = 20
              THEN var_pop(daily_return) OVER (w ROWS 19 PRECEDING) END AS var_20d
  FROM d WINDOW w AS (PARTITION BY landing_id ORDER BY trading_date)
), newest AS (
  SELECT provider, file_name, arg_max(landing_id, struct_pack(landed_at, landing_id)) AS newest_id FROM r GROUP BY ALL
), o AS (
  SELECT t.*, newest_id, (SELECT trading_date FROM t f WHERE f.landing_id = t.landing_id AND f.nth = t.n - 49) AS first
  FROM t JOIN newest USING (provider, file_name) WHERE nth = n
), c AS (
  SELECT o.landing_id, count(*) AS changed_bars
  FROM o, LATERAL (
    SELECT a.close AS a, b.close AS b
    FROM (SELECT * FROM r WHERE r.landing_id = o.landing_id) a
    FULL JOIN (SELECT * FROM r WHERE r.landing_id = o.newest_id) b ON a.trading_date = b.trading_date
    WHERE coalesce(a.trading_date, b.trading_date) <= o.trading_date
      AND (o.first IS NULL OR coalesce(a.trading_date, b.trading_date) >= o.first)
  ) x WHERE x.a IS DISTINCT FROM x.b GROUP BY o.landing_id
)
SELECT o.landing_id, o.provider, o.file_name, o.trading_date AS latest_date, o.close, o.daily_return, o.sma_20, o.sma_50, o.var_20d,
       w.close AS now_close, w.daily_return AS now_daily_return, w.sma_20 AS now_sma_20, w.sma_50 AS now_sma_50,
       w.var_20d AS now_var_20d, coalesce(changed_bars, 0) AS changed_bars
FROM o LEFT JOIN c USING (landing_id) LEFT JOIN t w ON w.landing_id = o.newest_id AND w.trading_date = o.trading_date
"""
