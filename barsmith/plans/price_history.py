"""Jobs that keep and compare the history of prices: validity periods, and differences by digest tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import digest_tree, restatements, validity
from barsmith.operators.files import file_rows
from barsmith.operators.loading import active_symbols
from barsmith.session import materialize, new_work_dir
from barsmith.sources.store import Store
from barsmith.sources.tables import SYM, read_table
from barsmith.streaming.landing_stream import accepted_rows


def trading_years(rows: DataFrame) -> list[int]:
    """The years in which ``rows`` have bars; there are no more than the calendar has."""
    return sorted(r[0] for r in rows.select(F.year("trading_date")).distinct().collect())


def record_runs(store: Store, run_ids: list[str]) -> None:
    """Merge the raw rows of some runs into the stored validity periods, in any order and as often as wanted.

    Only trading years in which these runs loaded bars are read and replaced, all by one commit.
    """
    raw = store.read("raw_bars")
    new = materialize(validity.sightings(raw.where(F.col("run_id").isin(run_ids))), "sightings")
    years = trading_years(new)
    if not years:
        return
    kept = validity.sightings(raw.where(F.year("trading_date").isin(years)))
    merged = validity.add_sightings(store.read_years("price_periods", years), new, kept)
    store.publish_years("price_periods", store.write_years("price_periods", merged, years), years)


def price_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When each value of a bar was valid, over all kept runs: the earlier ones first, then the newest."""
    store = Store(spark, new_work_dir(spark, "price-periods"))
    store.import_folder(folder, ("raw_bars",))
    runs = sorted(r[0] for r in store.read("raw_bars").select("run_id").distinct().collect())  # a handful
    for part in (runs[:-1], runs[-1:]):
        record_runs(store, part)
    return store.read("price_periods")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar on which an active symbol's current file and the curated table disagree."""
    active = active_symbols(read_table(spark, folder, "watchlist"))
    rows, symbols = file_rows(active, read_table(spark, folder, "quote_landings"), read_table(spark, folder, "quote_lines"))
    rows = materialize(rows.select(*SYM, "trading_date", "row_hash"), "file-rows")
    curated = read_table(spark, folder, "curated_bars")
    digests = digest_tree.month_digests(curated.join(symbols, SYM, "left_semi"))
    return digest_tree.differences(rows, digests, lambda years: curated.where(F.year("trading_date").isin(years)))


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """What each past download showed for its newest bar, and what the newest download says of that day."""
    _, rows = accepted_rows(read_table(spark, folder, "quote_landings"), read_table(spark, folder, "quote_lines"))
    rows = rows.select("landing_id", "provider", "file_name", "landed_at", "trading_date", "close")
    return restatements.report_restatements(materialize(rows, "accepted-bars"))
