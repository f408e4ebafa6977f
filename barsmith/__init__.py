"""barsmith: an incremental end-of-day price pipeline and analytics library on Spark.

Daily open/high/low/close/volume files for a watchlist of symbols are validated,
landed in a raw layer, staged, and merged into a curated table with hash-based
revision tracking and per-symbol watermarks. Analytics (returns, moving averages,
volatility, reports, audits) run over all symbols at once as DataFrame plans.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
