"""A training corpus from raw documents: five stages, each written and read again.

Documents without a recognisable language go first. Passages repeated across documents
lose their later copies, near copies of a document and documents that quote a benchmark
are dropped, and what is left is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import decontamination, language_id, line_dedup, packing, simhash_dedup
from barsmith.llm.common import read_table
from barsmith.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return language_id.with_known_language(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Later copies of passages go; so does a document of which nothing is left."""
    left = line_dedup.without_repeated_lines(docs)
    return left.where((F.col("n_removed") == 0) | (F.btrim("text") != "")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash_dedup.keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.packed(docs, packing.word_vocabulary())


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
