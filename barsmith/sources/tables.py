"""Schemas of the stored tables and a reader that always applies them.

Reading with an explicit schema keeps partition values and timestamps typed the
same way in every job, and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barsmith.session import prepare

SYM = ["provider", "provider_symbol"]
KEY = SYM + ["trading_date"]

_S, _D, _TS, _L, _I, _B, _DT = (
    T.StringType(),
    T.DoubleType(),
    T.TimestampType(),
    T.LongType(),
    T.IntegerType(),
    T.BooleanType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BAR_FIELDS = [
    ("provider", _S),
    ("provider_symbol", _S),
    ("trading_date", _DT),
    ("open", _D),
    ("high", _D),
    ("low", _D),
    ("close", _D),
    ("volume", _D),
]

SCHEMAS: dict[str, T.StructType] = {
    "quote_landings": _schema(
        ("landing_id", _L), ("provider", _S), ("file_name", _S), ("landed_at", _TS), ("byte_length", _L)
    ),
    "quote_lines": _schema(("landing_id", _L), ("file_name", _S), ("line_no", _I), ("line", _S)),
    "watchlist": _schema(
        ("provider", _S),
        ("provider_symbol", _S),
        ("is_active", _B),
        ("added_at", _TS),
        ("removed_at", _TS),
        ("notes", _S),
    ),
    "watchlist_requests": _schema(
        ("request_id", _L),
        ("provider", _S),
        ("provider_symbol", _S),
        ("action", _S),
        ("notes", _S),
        ("requested_at", _TS),
    ),
    "load_marks": _schema(
        ("provider", _S),
        ("provider_symbol", _S),
        ("last_success_date", _DT),
        ("last_run_id", _S),
        ("last_updated_at", _TS),
        ("status", _S),
    ),
    "curated_bars": _schema(
        *BAR_FIELDS,
        ("row_hash", _S),
        ("first_ingested_at", _TS),
        ("last_ingested_at", _TS),
        ("last_run_id", _S),
        ("revision_count", _L),
        ("is_revised", _B),
    ),
    "raw_bars": _schema(
        *BAR_FIELDS,
        ("source_url", _S),
        ("ingested_at", _TS),
        ("run_id", _S),
        ("row_hash", _S),
    ),
    "staging_bars": _schema(
        *BAR_FIELDS,
        ("row_hash", _S),
        ("run_id", _S),
        ("ingested_at", _TS),
        ("raw_max_ingested_at", _TS),
        ("raw_row_count", _L),
    ),
    "price_periods": _schema(
        *BAR_FIELDS,
        ("row_hash", _S),
        ("valid_from", _TS),
        ("valid_to", _TS),
        ("last_seen", _TS),
    ),
    "run_log": _schema(
        ("run_id", _S),
        ("started_at", _TS),
        ("ended_at", _TS),
        ("status", _S),
        ("symbols_total", _L),
        ("symbols_success", _L),
        ("symbols_failed", _L),
    ),
    "run_symbol_log": _schema(
        ("run_id", _S),
        ("provider", _S),
        ("provider_symbol", _S),
        ("status", _S),
        ("date_from", _DT),
        ("date_to", _DT),
        ("raw_count", _L),
        ("stg_count", _L),
        ("ins", _L),
        ("upd", _L),
        ("same", _L),
        ("error_message", _S),
        ("started_at", _TS),
        ("ended_at", _TS),
    ),
    "refused_lines": _schema(
        ("provider", _S),
        ("provider_symbol", _S),
        ("landing_id", _L),
        ("line_no", _I),
        ("trading_date", _DT),
        ("reason", _S),
        ("fails_symbol", _B),
        ("line", _S),
        ("run_id", _S),
    ),
}

# Tables with one partition per run, only ever appended to.
RUN_TABLES = ("raw_bars", "refused_lines")

# Tables of which a run replaces its own rows.
RUN_PART_TABLES = ("staging_bars", "run_symbol_log")

# Tables with one partition per trading year, of which a merge replaces the years it changes.
YEAR_TABLES = ("curated_bars", "price_periods")

# Tables a data folder holds, each stored as ``<folder>/<name>.parquet``.
INPUT_TABLES = (
    "quote_landings",
    "quote_lines",
    "watchlist",
    "watchlist_requests",
    "load_marks",
    "curated_bars",
    "raw_bars",
    "run_log",
    "run_symbol_log",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema.

    Also pins the session settings every job relies on (UTC clock, adaptive
    execution, dynamic partition overwrite), since all jobs start here.
    """
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, base).curated_bars``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def requests_once(requests: DataFrame) -> DataFrame:
    """Queued watchlist requests with retried deliveries collapsed to one row per id."""
    return requests.dropDuplicates(["request_id"])
