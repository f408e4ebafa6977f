"""Export of the curated prices as one folder per trading year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.session import new_work_dir
from barsmith.sources.tables import SCHEMAS, SYM, read_table

YEAR = "trading_year"
_FINGERPRINT_COLS = SCHEMAS["curated_bars"].fieldNames()


def _exported_schema() -> T.StructType:
    return T.StructType(list(SCHEMAS["curated_bars"].fields) + [T.StructField(YEAR, T.IntegerType())])


def year_fingerprints(df: DataFrame) -> DataFrame:
    """Per year: row count and an order-independent sum of per-row hashes of every column."""
    h = F.xxhash64(*_FINGERPRINT_COLS).cast("decimal(38,0)")
    return df.groupBy(F.year("trading_date").alias(YEAR)).agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("s"))


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """All year folders read back with an explicit schema (partition values typed, not inferred)."""
    return spark.read.schema(_exported_schema()).option("basePath", target).parquet(target).select(*_FINGERPRINT_COLS)


def export_by_year(spark: SparkSession, curated: DataFrame, target: str, previous: DataFrame | None = None) -> list[int]:
    """Write ``curated`` under ``target/trading_year=<y>/``, replacing only years whose rows changed.

    ``previous`` is the current content of the export (None for a new one).
    Changed years are found by comparing per-year fingerprints, then written
    with a dynamic partition overwrite, which leaves every other year's folder
    untouched. Returns the years written.
    """
    new_fp = year_fingerprints(curated)
    if previous is not None:
        old_fp = year_fingerprints(previous).withColumnRenamed("n", "on").withColumnRenamed("s", "os")
        changed = new_fp.join(old_fp, YEAR, "left").where(
            F.col("on").isNull() | (F.col("n") != F.col("on")) | (F.col("s") != F.col("os"))
        )
    else:
        changed = new_fp
    years = [r[0] for r in changed.select(YEAR).collect()]
    if years:
        out = curated.withColumn(YEAR, F.year("trading_date")).where(F.col(YEAR).isin(years))
        (
            out.sortWithinPartitions(YEAR, *SYM, "trading_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(YEAR)
            .parquet(target)
        )
    return years


def year_report(exported: DataFrame) -> DataFrame:
    return exported.groupBy(F.year("trading_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct(*SYM).alias("symbols"),
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"),
    )


def export_curated_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Export curated prices by trading year and report what each year folder holds."""
    target = f"{new_work_dir(spark, 'export')}/curated_by_year"
    export_by_year(spark, read_table(spark, base, "curated_bars"), target)
    return year_report(read_export(spark, target))


EXPORT_CURATED_BY_YEAR_SQL = """
SELECT CAST(year(trading_date) AS INTEGER) AS year, COUNT(*) AS bars,
       COUNT(DISTINCT (provider, provider_symbol)) AS symbols,
       MIN(trading_date) AS first_date, MAX(trading_date) AS last_date
FROM curated_bars GROUP BY 1
"""
