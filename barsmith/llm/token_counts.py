"""Token counts of texts, with a cache that keeps any text from being counted twice.

The cache is a Parquet folder of digests: one of the normalised text, one of the tokenizer's
file and library. Texts are joined with it by digest. One text of each digest that is missing
is tokenized, and its count is appended, so a later call for the same or a grown corpus reads
and tokenizes only what is new.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm.common import ascii_lower, read_table
from barsmith.llm.packing import word_tokens, word_vocabulary
from barsmith.session import materialize, new_work_dir

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
FREQUENT = 1000  # a text that fills more than one row in so many is joined by broadcast


class Vocabulary:
    """A tokenizer's file, and what its counts depend on."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.sentencepiece = path.endswith(".model")
        library = "sentencepiece" if self.sentencepiece else "tokenizers"
        self.version = hashlib.sha256(self.content + f"{library} {version(library)}".encode()).hexdigest()
        # a vocabulary with word ends tokenizes word by word: case and the kind of white space don't count
        self.by_words = not self.sentencepiece and bool(
            getattr(Tokenizer.from_str(self.content.decode()).model, "end_of_word_suffix", None)
        )

    def normalised(self, text: Column) -> Column:
        """``text`` without differences that never change its count; null is empty."""
        text = F.coalesce(text, F.lit(""))
        if not self.by_words:
            return text
        # special tokens are spelled in lower case, so texts that may hold one keep their case
        return F.regexp_replace(F.when(text.contains("<|"), text).otherwise(ascii_lower(text)), "[ \t\n\r]+", " ")

    def counter(self) -> Callable[[str], int]:
        """Counts the tokens of a text, in a task."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if self.sentencepiece:
            from sentencepiece import SentencePieceProcessor

            encode = SentencePieceProcessor(model_proto=self.content).encode
            return lambda text: len(encode(text))
        words = word_tokens(self.content.decode())
        if self.by_words:
            return lambda text: sum(map(len, words.sentences(text))) // 4
        return lambda text: len(words.encode(text)) // 4


def stored_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``digest, n_tokens`` kept for a tokenizer; runs at the same time may have stored a digest twice."""
    kept = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer)
    return kept.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``digest, n_tokens`` for rows of ``digest, text``."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = shared.value.counter()
        for batch in batches:
            counts = [count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, "digest binary, n_tokens long")


def token_counts(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """One row per document: ``doc_id, n_bytes`` (UTF-8), ``n_tokens``.

    ``tokenizer_file`` is a ``.json`` file of tokenizers or a ``.model`` of sentencepiece; texts
    get no begin, end or padding tokens and are never cut. ``cache`` is a shared folder, made if
    it doesn't exist. Null texts count as empty; repeated rows each keep their row.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer_file)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache)

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.unhex(F.sha2(vocabulary.normalised(F.col("text")), 256)))
    rows = materialize(docs.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")
    texts = materialize(rows.groupBy("digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")), "texts")

    missing = texts.join(stored_counts(spark, cache, vocabulary.version), "digest", "left_anti").alias("m")
    unread = docs.alias("d").join(
        missing, (F.col("d.digest") == F.col("m.digest")) & F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")), "left_semi"
    )
    new = count_texts(unread, vocabulary).withColumn("tokenizer", F.lit(vocabulary.version))
    new.write.mode("append").partitionBy("tokenizer").parquet(cache)

    counts = stored_counts(spark, cache, vocabulary.version)
    # fewer than FREQUENT texts can be that frequent, so their counts are small enough to broadcast
    frequent = texts.where(F.col("copies") * FREQUENT > rows.count()).join(counts, "digest").select("digest", "n_tokens")
    frequent = F.broadcast(materialize(frequent, "frequent-texts"))
    return (
        rows.join(frequent, "digest")
        .union(rows.join(frequent, "digest", "left_anti").join(counts, "digest"))
        .select("doc_id", "n_bytes", "n_tokens")
    )


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Token counts of the whole ``documents`` table, and which texts exceed ``limit``; starts with an empty cache."""
    docs = read_table(spark, folder, "documents")
    counts = token_counts(docs, word_vocabulary(), new_work_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
