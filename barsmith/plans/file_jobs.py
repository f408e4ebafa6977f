"""Jobs over the landing area: parsing, judging, hashing and tracing landed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import files as FL
from barsmith.operators import indicators as ind
from barsmith.operators import loading as L
from barsmith.operators import watchlist as WL
from barsmith.operators.archive import archive, archived_landings, restore
from barsmith.sources.landings import PARSED_COLUMNS, parse_lines, validate_landings as _validate
from barsmith.sources.tables import SYM, read_table

AS_OF = dt.date(2026, 12, 31)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _active(spark: SparkSession, base: str) -> DataFrame:
    return L.active_symbols(_t(spark, base, "watchlist"))


def _windows(spark: SparkSession, base: str) -> DataFrame:
    return L.load_windows(_active(spark, base), _t(spark, base, "load_marks"), AS_OF)


def parse_landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Every data line of every landing as text fields plus parsed date and measures."""
    return parse_lines(_t(spark, base, "quote_lines")).select(*PARSED_COLUMNS)


def validate_landings(spark: SparkSession, base: str) -> DataFrame:
    """Per landing: tmp name, payload, exact header and bad-line counts."""
    return _validate(_t(spark, base, "quote_landings"), _t(spark, base, "quote_lines"))


def row_hashes(spark: SparkSession, base: str) -> DataFrame:
    """Source-text fingerprints of every bar in each active symbol's current file."""
    return FL.row_hashes(_active(spark, base), _t(spark, base, "quote_landings"), _t(spark, base, "quote_lines"))


def fetch_plan(spark: SparkSession, base: str) -> DataFrame:
    """Per active symbol: reuse the landed file or download it again."""
    return WL.fetch_plan(_t(spark, base, "watchlist"), _t(spark, base, "quote_landings"))


def file_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Landed file names shared by two or more active symbols."""
    return WL.file_collisions(_t(spark, base, "watchlist"))


def future_dated_rows(spark: SparkSession, base: str) -> DataFrame:
    """Current-file lines dated after the as-of day, which the load window skips."""
    return FL.future_dated_rows(_active(spark, base), _t(spark, base, "quote_landings"), _t(spark, base, "quote_lines"), AS_OF)


def archive_landings(spark: SparkSession, base: str) -> DataFrame:
    """Archive all downloads without their repeats, restore them and describe each restored one."""
    landings = _t(spark, base, "quote_landings")
    return archived_landings(landings, restore(*archive(landings, _t(spark, base, "quote_lines"))))


def missed_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Provider corrections before the load window that the incremental load cannot see."""
    return FL.missed_corrections(
        _windows(spark, base), _t(spark, base, "quote_landings"), _t(spark, base, "quote_lines"), _t(spark, base, "curated_bars")
    )


def source_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each active symbol's current file against its curated history."""
    return FL.source_reconciliation(
        _active(spark, base), _t(spark, base, "quote_landings"), _t(spark, base, "quote_lines"), _t(spark, base, "curated_bars")
    )


def duplicate_landings(spark: SparkSession, base: str) -> DataFrame:
    """Landings repeating an earlier landing of the same file byte for byte."""
    return FL.duplicate_landings(_t(spark, base, "quote_landings"), _t(spark, base, "quote_lines"))


def version_history(spark: SparkSession, base: str) -> DataFrame:
    """How each bar's published text changed across the kept downloads of its file."""
    return FL.version_history(_t(spark, base, "quote_landings"), _t(spark, base, "quote_lines"))


def landing_latency(spark: SparkSession, base: str) -> DataFrame:
    """How late each bar first appeared in the landed files."""
    return FL.landing_latency(_t(spark, base, "quote_landings"), _t(spark, base, "quote_lines"))


def approx_heavy_files(spark: SparkSession, base: str) -> DataFrame:
    """Files holding at least 5% of all landed lines."""
    return FL.approx_heavy_files(_t(spark, base, "quote_lines"))


def approx_distinct_files_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct files landed per UTC day, with exact landing counts."""
    return FL.approx_distinct_files_per_day(_t(spark, base, "quote_landings"))


def approx_return_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 1/5/50/95/99th percentiles of each symbol's daily returns."""
    rets = ind.daily_returns(_t(spark, base, "curated_bars")).where(F.col("daily_return").isNotNull())
    ps = [0.01, 0.05, 0.5, 0.95, 0.99]
    q = rets.groupBy(*SYM).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("daily_return", ps, 10000).alias("q"),
    )
    names = ["q_01", "q_05", "q_50", "q_95", "q_99"]
    return q.select(*SYM, "n", *[F.col("q").getItem(i).alias(n) for i, n in enumerate(names)])
