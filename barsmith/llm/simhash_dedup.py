"""Near-duplicate documents by 64-bit SimHash, linked at a few differing bits.

Fingerprints within ``3`` bits of each other agree on one 32-bit half up to at most one
bit. Each half is therefore indexed whole and with every single bit wildcarded; an
equality join on these variants finds every pair, and a bit count verifies it. A pair
meets only under the bit in which its halves differ, so it is not found 32 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import linked_groups, read_table
from barsmith.session import materialize

BLOCK = 1 << 15  # shingles hashed at once, so that memory does not grow with a text


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number; zero if the text has no word.

    A bit is set if it is set in over half of the XXH64 values of all word shingles.
    """
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, last, BLOCK):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42)
            for i in range(start, min(last, start + BLOCK))
        ]
        block = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fp`` for every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": [fingerprint(t, shingle) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fp long")


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints ``fp`` at most ``max_bits`` apart (3 at most)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find pairs of up to 3 differing bits")
    halves = prints.select("fp", F.explode(F.array(F.lit(0), F.lit(1))).alias("half")).select(
        "fp",
        "half",
        F.when(F.col("half") == 0, F.col("fp")).otherwise(F.shiftright("fp", 32)).bitwiseAND(0xFFFFFFFF).alias("bits"),
    )
    variants = halves.select("fp", "half", "bits", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("wild"))
    flag = F.when(F.col("wild") < 32, F.expr("shiftleft(1L, wild)")).otherwise(F.lit(0).cast("long"))
    where = (F.col("half") * 64 + F.col("wild")).cast("long") * (1 << 32)
    index = variants.select(
        "fp",
        (where + F.col("bits").bitwiseAND(F.bitwise_not(flag))).alias("key"),
        (F.col("wild") == 32).alias("whole"),
        (F.col("bits").bitwiseAND(flag) != 0).alias("set"),
    )
    left = index.where("whole or not set").select("key", "whole", F.col("fp").alias("a"))
    right = index.where("whole or set").select("key", F.col("fp").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # both sides hold dozens of rows per fingerprint, which size estimates overlook: never broadcast them
    return left.hint("merge").join(right, "key").where(near & (~F.col("whole") | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and empty texts
    have fingerprint zero and are linked like any other; equal fingerprints are compared once.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    groups = linked_groups(close_pairs(prints.select("fp").distinct(), max_bits))
    rooted = prints.join(groups, prints["fp"] == groups["node"], "left").select(
        "doc_id", "fp", F.coalesce("root", "fp").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(first, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without near copies: of each linked group the smallest ``doc_id`` stays."""
    first = near_duplicates(docs, shingle, max_bits).select(F.col("component_id").alias("doc_id"))
    return docs.join(first, "doc_id", "left_semi")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
