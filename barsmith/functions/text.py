"""Column expressions for symbol names, source text parsing, hashing and formatting.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact header line a price file must start with.
CSV_HEADER = "Date,Open,High,Low,Close,Volume"

# Earliest date of a first load, and the date a never-successful symbol keeps.
FLOOR_DATE = "1900-01-01"

# Markers of an HTML error page, looked for case-insensitively in a payload's first bytes.
HTML_MARKERS = ("<html", "<!doctype html")
PAYLOAD_HEAD_BYTES = 300

# Files at most this many bytes are downloaded again rather than reused.
CACHE_MIN_BYTES = 100

# Label stored as the raw layer's source_url.
SOURCE_LABEL = "eod_download"

_EDGE_SPACE = r"^\s+|\s+$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# A decimal number with optional sign, fraction and exponent, or nan/inf/infinity in any
# case, with surrounding white space allowed.
_MEASURE_TEXT = r"^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks), like ``str.strip``."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def file_name_for(symbol: Column | str) -> Column:
    """Landing file name of a symbol: stripped, lower-cased, '.' to '_', plus '_d.csv'."""
    return F.concat(F.translate(F.lower(strip_space(symbol)), ".", "_"), F.lit("_d.csv"))


def without_cr(line: Column | str) -> Column:
    """A line less one trailing carriage return."""
    c = col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def parse_date_text(text: Column | str) -> Column:
    """Four-digit year, one- or two-digit month and day, a real calendar date; else null."""
    t = col(text)
    return F.when(t.rlike(_DATE_TEXT) & ~t.startswith("0000"), F.try_to_date(t, "yyyy-M-d"))


def parse_measure_text(text: Column | str) -> Column:
    """A decimal number (sign, fraction, exponent, edge spaces allowed) or nan/inf; else null."""
    t = col(text)
    # the cast trims white space and reads nan/inf itself; a signed nan is the one
    # accepted spelling it rejects
    return F.when(t.rlike(_MEASURE_TEXT), F.coalesce(t.try_cast("double"), F.lit(float("nan"))))


def row_hash(provider: Column | str, symbol: Column | str, *fields: Column | str) -> Column:
    """SHA-256 hex of provider|symbol|date|open|high|low|close|volume as source text."""
    parts = [col(provider), col(symbol)] + [col(f) for f in fields]
    return F.sha2(F.concat_ws("|", *parts), 256)


def two_decimals(x: Column | str) -> Column:
    """Exactly two decimals, rounded half-even from the exact binary value; null as ''."""
    return F.coalesce(F.call_function("format_number", col(x), F.lit("0.00")), F.lit(""))


def is_nan_any(*cols: Column | str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.isnan(col(c))
    return cond
