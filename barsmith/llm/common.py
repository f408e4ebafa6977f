"""Helpers shared by the corpus operators: table readers, text normalisation, samples, linked groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Text of one byte per character takes the faster built-in."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def sample_of(docs: DataFrame, size: int) -> DataFrame:
    """About ``size`` of the rows (all, if there are fewer), picked by a hash of ``doc_id`` and text.

    Copies of one text are picked apart from each other, so frequent texts do not swell the sample.
    """
    share = min(1.0, size / max(1, docs.count()))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)  # spread over 0 to 2^63 - 1
    return docs.where(place <= min((1 << 63) - 1, int(share * (1 << 63))))


def linked_groups(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges (a, b)``: one row ``(node, root)``, root the smallest node.

    Alternates the large-star and small-star steps, which turn each group into a star
    around its smallest node in a logarithmic number of rounds. Hubs are reduced by
    partial aggregation and joins, never gathered into lists. Every round is written to
    the shared checkpoint folder, so a lost executor costs one round.
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.where("a <> b").distinct(), "large-star")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(small.union(lowest.select("a", "low")).where("a <> b").distinct(), "small-star")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
