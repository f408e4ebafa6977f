"""Comparison of two bar tables by a tree of digests, which reads only the ranges that differ.

A symbol's history is cut into years and months, and each has a digest of the bars in it. Two
histories are compared from the top: below a node whose digests agree, nothing is looked at.
The digests of a large table can be stored, so that checking it costs what has changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import materialize
from barsmith.sources.tables import KEY, SYM

LEVELS = [SYM, [*SYM, "year"], [*SYM, "year", "month"]]
DIGEST = ["n", "sum_a", "sum_b"]


def month_digests(bars: DataFrame) -> DataFrame:
    """The leaves of the tree: per symbol, year and month the number of bars and two sums of their hashes.

    The sums don't depend on the order of the bars, and those of a year are the sums of its months.
    """
    hashes = [F.xxhash64(*names).cast("decimal(38,0)") for names in (("trading_date", "row_hash"), ("row_hash", "trading_date"))]
    return bars.groupBy(*SYM, F.year("trading_date").alias("year"), F.month("trading_date").alias("month")).agg(
        F.count("*").alias("n"), F.sum(hashes[0]).alias("sum_a"), F.sum(hashes[1]).alias("sum_b")
    )


def differing_months(left: DataFrame, right: DataFrame) -> DataFrame:
    """Symbols, years and months whose digests differ or exist on one side only."""
    differ, above = None, []
    for level in LEVELS:
        sides = []
        for name, side in (("a", left), ("b", right)):
            side = side if differ is None else side.join(differ, above, "left_semi")
            total = side.groupBy(*level).agg(*[F.sum(column).alias(column) for column in DIGEST])
            sides.append(total.select(*level, F.struct(*DIGEST).alias(name)))
        differ = sides[0].join(sides[1], level, "full_outer").where(~F.col("a").eqNullSafe(F.col("b"))).select(*level)
        differ, above = materialize(differ, "differing-ranges"), level
    return differ


def differences(bars: DataFrame, digests: DataFrame, read_years: Callable[[list[int]], DataFrame]) -> DataFrame:
    """Bars on which ``bars`` and another table disagree: key, ``difference``, ``file_hash``, ``curated_hash``.

    Of the other table only its ``digests`` are needed, and ``read_years``, which reads its rows
    of given trading years. ``difference`` is ``file_only``, ``curated_only`` or ``changed``.
    """
    months = differing_months(month_digests(bars), digests)
    years = sorted(r[0] for r in months.select("year").distinct().collect())

    def within(rows: DataFrame, name: str) -> DataFrame:
        dated = rows.select(*KEY, F.col("row_hash").alias(name), F.year("trading_date").alias("year"), F.month("trading_date").alias("month"))
        return dated.join(months, LEVELS[-1], "left_semi").drop("year", "month")

    both = within(bars, "file_hash").join(within(read_years(years), "curated_hash"), KEY, "full_outer")
    difference = F.when(F.col("curated_hash").isNull(), "file_only").when(F.col("file_hash").isNull(), "curated_only").otherwise("changed")
    return both.where(~F.col("file_hash").eqNullSafe(F.col("curated_hash"))).select(
        *KEY, difference.alias("difference"), "file_hash", "curated_hash"
    )
