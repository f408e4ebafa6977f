"""Audit, log and control-table jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import audit as A
from barsmith.operators import loading as L
from barsmith.sources.tables import read_table

AS_OF = dt.date(2026, 12, 31)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def run_history(spark: SparkSession, base: str) -> DataFrame:
    """One line per logged run: duration and what its symbols loaded."""
    return A.run_history(_t(spark, base, "run_log"), _t(spark, base, "run_symbol_log"))


def failure_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Symbols failing in every one of their latest finished runs."""
    return A.failure_streaks(_t(spark, base, "run_symbol_log"))


def unfinished_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs without an end time and how many of their symbols were left open."""
    return A.unfinished_runs(_t(spark, base, "run_log"), _t(spark, base, "run_symbol_log"))


def load_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Logged symbol failures grouped by the first line of their error text."""
    return A.load_error_summary(_t(spark, base, "run_symbol_log"))


def watermark_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Watermarks that differ from their symbol's newest curated date."""
    return A.watermark_consistency(_t(spark, base, "load_marks"), _t(spark, base, "curated_bars"))


def run_log_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Run totals and status recomputed from the per-symbol log."""
    return A.run_log_rebuild(_t(spark, base, "run_symbol_log"))


def constraint_audit(spark: SparkSession, base: str) -> DataFrame:
    """Violations of each stored table's key, not-null, check and domain rules."""
    names = ("curated_bars", "raw_bars", "load_marks", "watchlist", "run_log", "run_symbol_log")
    return A.constraint_audit({n: _t(spark, base, n) for n in names})


def layer_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows per run and symbol next to the symbol's curated total."""
    return A.layer_counts(_t(spark, base, "raw_bars"), _t(spark, base, "curated_bars"))


def layer_samples(spark: SparkSession, base: str) -> DataFrame:
    """The two earliest raw rows per symbol of the latest kept run."""
    return A.layer_samples(_t(spark, base, "raw_bars"))


def raw_curated_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Curated rows last written by a kept run, checked against that run's raw rows."""
    return A.raw_curated_lineage(_t(spark, base, "curated_bars"), _t(spark, base, "raw_bars"))


def snapshot_as_of_run(spark: SparkSession, base: str) -> DataFrame:
    """Bar values the raw layer showed as of its third kept run."""
    return A.snapshot_as_of_run(_t(spark, base, "raw_bars"))


def run_to_run_changes(spark: SparkSession, base: str) -> DataFrame:
    """Bars whose raw text changed between consecutive kept runs holding them."""
    return A.run_to_run_changes(_t(spark, base, "raw_bars"))


def stage_latest(spark: SparkSession, base: str) -> DataFrame:
    """Staging rows rebuilt from raw: latest-ingested row per run and key."""
    return L.stage_latest(_t(spark, base, "raw_bars"))


def revision_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, how much of its curated history was revised."""
    return A.revision_summary(_t(spark, base, "curated_bars"))


def ohlc_range_audit(spark: SparkSession, base: str) -> DataFrame:
    """Curated bars with open or close outside the low-high range, or zero volume."""
    return A.ohlc_range_audit(_t(spark, base, "curated_bars"))


def cross_provider_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Days where the two providers' closes of one symbol differ by more than 1%."""
    return A.cross_provider_divergence(_t(spark, base, "curated_bars"))


def stale_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Active symbols whose last successful load is older than a week or missing."""
    active = L.active_symbols(_t(spark, base, "watchlist"))
    return A.stale_symbols(active, _t(spark, base, "load_marks"), AS_OF)


def incremental_window(spark: SparkSession, base: str) -> DataFrame:
    """Each active symbol's next load window from its watermark with a ten-day overlap."""
    active = L.active_symbols(_t(spark, base, "watchlist"))
    return L.load_windows(active, _t(spark, base, "load_marks"), AS_OF)
