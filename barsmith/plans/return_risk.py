"""Return quantiles of every symbol, kept current by the daily load without reading old bars again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.return_sketches import return_quantiles, year_sketches
from barsmith.plans.load import run_load
from barsmith.plans.load_jobs import DAILY_RUN, open_state
from barsmith.sources.store import Store

SKETCHES = "return_sketches"
SCHEMA = "provider string, provider_symbol string, trading_year int, first_close double, last_close double, sketch binary"


def refresh_sketches(store: Store, years: list[int]) -> None:
    """Sketch the given trading years again, from their curated bars alone; all of them become current at once."""
    if years:
        store.replace_parts(SKETCHES, year_sketches(store.read_curated_years(years)), F.col("trading_year"), years)


def stored_sketches(store: Store) -> DataFrame:
    return store.read_parts(SKETCHES, SCHEMA)


def quantiles_after_load(spark: SparkSession, base: str) -> DataFrame:
    """Sketch the curated history once, run the daily load, sketch the years it changed, and answer from the sketches."""
    store = open_state(spark, base, "return-quantiles")
    known = store.read("curated_bars").select(F.year("trading_date").alias("y")).distinct()
    refresh_sketches(store, sorted(r["y"] for r in known.collect()))  # one number a year
    merged = run_load(spark, store, base, DAILY_RUN).merged
    if merged is not None:
        refresh_sketches(store, sorted(r["y"] for r in merged.select(F.year("trading_date").alias("y")).distinct().collect()))
    return return_quantiles(stored_sketches(store))
