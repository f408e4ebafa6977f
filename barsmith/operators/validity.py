"""Validity periods of prices: which value of a bar was known at any past moment.

A sighting is a bar's value as one load saw it. Equal sightings in a row form a period, which
lasts until another value is seen. Periods keep their first and last sighting, so new ones can
be merged in at any time, also between old ones: a late load may split a period in two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.sources.landings import MEASURES
from barsmith.sources.tables import KEY, SCHEMAS

VALUE = [*MEASURES, "row_hash"]
PERIOD_COLUMNS = SCHEMAS["price_periods"].fieldNames()


def sightings(raw: DataFrame) -> DataFrame:
    """Raw rows as sightings: key, value and ``seen_at``."""
    return raw.select(*KEY, *VALUE, F.col("ingested_at").alias("seen_at"))


def periods_of(seen: DataFrame) -> DataFrame:
    """Validity periods of all sightings; of values seen at one instant the greatest hash counts.

    ``valid_to`` is null while a value is valid. Every step shares one shuffle on the bar's key.
    """
    bar = Window.partitionBy(*KEY)
    in_time = bar.orderBy("seen_at")
    last = F.lead("seen_at").over(bar.orderBy("seen_at", "row_hash"))
    once = seen.withColumn("_next", last).where(F.col("_next").isNull() | (F.col("_next") > F.col("seen_at")))
    starts = ~F.col("row_hash").eqNullSafe(F.lag("row_hash").over(in_time)) | (F.row_number().over(in_time) == 1)
    numbered = once.withColumn("_starts", starts.cast("int")).withColumn("_period", F.sum("_starts").over(in_time))
    # the last sighting of a period comes just before the next period starts
    closes = F.coalesce(F.lead("_starts").over(in_time), F.lit(1)) == 1
    ends = numbered.withColumn("_closes", closes).withColumn("_to", F.lead("seen_at").over(in_time))
    ends = ends.withColumn("_from", F.min("seen_at").over(Window.partitionBy(*KEY, "_period")))
    return ends.where("_closes").select(
        *KEY, *VALUE, F.col("_from").alias("valid_from"), F.col("_to").alias("valid_to"), F.col("seen_at").alias("last_seen")
    ).select(*PERIOD_COLUMNS)


def add_sightings(periods: DataFrame, new: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """``periods`` with ``new`` sightings merged in, whenever they were made.

    Bars without new sightings pass through. Where a late value falls inside a period, the old
    value holds again from when it was next seen: ``kept`` gives the sightings that are still
    stored; without them, it is the period's last sighting.
    """
    touched = new.select(*KEY).distinct()
    mine = periods.join(touched, KEY, "left_semi")
    ends = mine.select(*KEY, *VALUE, F.explode(F.array("valid_from", "last_seen")).alias("seen_at"))
    seen = ends.unionByName(new.select(*ends.columns))
    if kept is not None:
        seen = seen.unionByName(kept.join(touched, KEY, "left_semi").select(*ends.columns))
    return periods.join(touched, KEY, "left_anti").unionByName(periods_of(seen))


def prices_as_of(periods: DataFrame, moment: dt.datetime) -> DataFrame:
    """The bars as they were known at ``moment`` (UTC), one row per symbol and date."""
    at = F.lit(moment).cast("timestamp")
    known = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return periods.where(known).select(*KEY, *VALUE)


PRICE_PERIODS_SQL = """
WITH s AS (
  SELECT provider, provider_symbol, trading_date, ingested_at AS seen_at, max(row_hash) AS row_hash
  FROM raw_bars GROUP BY ALL
), c AS (
  SELECT *, row_hash IS DISTINCT FROM lag(row_hash) OVER w AS starts FROM s
  WINDOW w AS (PARTITION BY provider, provider_symbol, trading_date ORDER BY seen_at)
), n AS (
  SELECT *, count_if(starts) OVER (PARTITION BY provider, provider_symbol, trading_date ORDER BY seen_at) AS nth FROM c
), p AS (
  SELECT provider, provider_symbol, trading_date, nth, any_value(row_hash) AS row_hash,
         min(seen_at) AS valid_from, max(seen_at) AS last_seen
  FROM n GROUP BY ALL
)
SELECT p.provider, p.provider_symbol, p.trading_date, r.open, r.high, r.low, r.close, r.volume, p.row_hash, valid_from,
       lead(valid_from) OVER (PARTITION BY p.provider, p.provider_symbol, p.trading_date ORDER BY valid_from) AS valid_to,
       last_seen
FROM p JOIN (SELECT DISTINCT provider, provider_symbol, trading_date, row_hash, open, high, low, close, volume FROM raw_bars) r
  USING (provider, provider_symbol, trading_date, row_hash)
"""
