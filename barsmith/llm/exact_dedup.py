"""Exact duplicate documents: frequent digests are settled without a shuffle, the rest by one.

A corpus often holds a few texts copied very many times. A Misra-Gries pass
(``freqItems``) names every digest that may hold more than ``support`` of all rows; at
most a fixed number of names comes out, whatever the input. They are counted exactly,
and the resulting winners are broadcast so that their copies never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import ascii_lower, read_table
from barsmith.session import materialize

EXACT_DUPLICATES_SQL = """
with t as (
  select doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) as h
  from documents)
select doc_id, max(doc_id) over w as keep_id, count(*) over w as group_size,
       doc_id = max(doc_id) over w as kept, h as text_sha256
from t window w as (partition by h)
"""


def exact_duplicates(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty.
    The largest ``doc_id`` of equal texts stays; rows repeating that id all stay.
    ``support`` (a share of the rows) bounds the broadcast table to about ``1 / support`` rows.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    digests = materialize(docs.select("doc_id", F.sha2(text, 256).alias("text_sha256")), "digests")
    names = digests.freqItems(["text_sha256"], support).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    sizes = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    winners = materialize(
        digests.join(F.broadcast(names), "text_sha256", "left_semi").groupBy("text_sha256").agg(*sizes), "winners"
    )
    frequent = digests.join(F.broadcast(winners), "text_sha256")
    rest = digests.join(F.broadcast(winners), "text_sha256", "left_anti")
    groups = rest.groupBy("text_sha256").agg(*sizes)
    return (
        frequent.unionByName(rest.join(groups, "text_sha256"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
