"""Repeated runs of lines: later copies of a passage are deleted, its first copy stays.

Lines become identifiers, documents sequences of them. Prefix doubling names every run of
1, 2, 4, ... lines by the names of its two halves, as the construction of a suffix array
does; two overlapping names identify a run of any length. Suffixes that share a run form an
interval of the suffix order, and its smallest member is the copy that stays.

A line is deleted if it lies in a run of at least ``min_words`` words that occurs earlier.
For each line it is enough to look at the shortest such run that starts there and the
shortest that ends there: together they cover every maximal repeated run to its last line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import read_table
from barsmith.session import materialize


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def name_of(*parts: Column) -> Column:
    return F.xxhash64(*parts)


def line_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of at least ``min_words`` words from and up to each line.

    ``doc_id, first, last, run``: line numbers of the run's ends and its identity. At any size
    different runs have different ones: besides names of 64 bits it holds the sum of a second hash
    of the lines. Lines without a word carry no text and are passed over.
    """
    lines = docs.select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("line", "content")).select(
        "doc_id",
        "line",
        name_of(F.btrim("content")).alias("name0"),
        F.shiftrightunsigned(F.xxhash64(F.lit(1), F.btrim("content")), 28).alias("mark"),  # sums of 100 million fit
        F.size(F.array_remove(F.split("content", r"\s+"), "")).cast("long").alias("words"),
    )
    lines = lines.where("words > 0")
    order = Window.partitionBy("doc_id").orderBy("line")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumns({"upto": F.sum("words").over(so_far), "marks": F.sum("mark").over(so_far)})
    lines = lines.withColumn("nth", F.row_number().over(order)).withColumn("from", F.col("upto") - F.col("words"))
    levels = max(1, min_words.bit_length())
    for k in range(1, levels):  # a run of min_words words has at most min_words lines with a word
        half = F.lead(f"name{k - 1}", 1 << (k - 1)).over(order)
        lines = lines.withColumn(f"name{k}", name_of(F.col(f"name{k - 1}"), half))
    ends = [F.lag(f"name{k}", (1 << k) - 1).over(order).alias(f"end{k}") for k in range(levels)]
    lines = lines.select("*", *ends)

    heads, tails = (F.array(*[F.col(f"{side}{k}") for k in range(levels)]) for side in ("name", "end"))
    below = (F.col("marks") - F.col("mark")).alias("below")
    here = F.struct("line", "nth", "from", "upto", below, "marks", heads.alias("heads"), tails.alias("tails"))
    lines = lines.select("doc_id", "from", "upto", here.alias("here"))
    reach = min_words - 1
    ahead = Window.partitionBy("doc_id").orderBy("from").rangeBetween(0, reach)
    behind = Window.partitionBy("doc_id").orderBy("upto").rangeBetween(-reach, 0)
    ends = lines.select("doc_id", "here", F.last("here").over(ahead).alias("b"), F.first("here").over(behind).alias("a"))
    pairs = F.array(F.struct(F.col("here").alias("a"), "b"), F.struct("a", F.col("here").alias("b")))
    runs = ends.select("doc_id", F.explode(pairs).alias("r")).select("doc_id", "r.a", "r.b")
    length = F.col("b.nth") - F.col("a.nth") + 1
    level = F.floor(F.log2(length)).cast("int")
    return runs.where(F.col("b.upto") - F.col("a.from") >= min_words).select(
        "doc_id",
        F.col("a.line").alias("first"),
        F.col("b.line").alias("last"),
        F.struct(
            length.alias("length"),
            F.get("a.heads", level).alias("head"),
            F.get("b.tails", level).alias("tail"),
            (F.col("b.marks") - F.col("a.below")).alias("sum"),
        ).alias("run"),
    )


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, lines``: the numbers of the lines that repeat an earlier passage.

    Documents count in the order of ``doc_id``, lines from the top; a passage that repeats
    within one document is a copy as well, even where it overlaps itself.
    """
    runs = materialize(line_runs(docs, min_words).distinct(), "line-runs")
    origin = runs.groupBy("run").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first")).alias("origin"))
    copies = runs.join(origin.where("copies > 1"), "run").where(F.struct("doc_id", "first") > F.col("origin"))
    return copies.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("lines"))


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Every document with what is left of it: its own columns, ``n_lines`` and ``n_removed``.

    ``text`` loses the lines of later copies; all other lines keep their order. Null and
    empty texts stay as they are.
    """
    copies = later_copies(docs, min_words).withColumnRenamed("lines", "_copies")
    lines = lines_of(F.col("text"))
    numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.transform(F.array_except(numbers, "_copies"), lambda i: F.get("_lines", i))
    joined = docs.join(copies, "doc_id", "left").withColumn("_lines", F.when(F.col("_copies").isNotNull(), lines))
    text = F.when(F.col("_copies").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    result = joined.withColumns(
        {"text": text, "n_lines": F.size(lines), "n_removed": F.coalesce(F.size("_copies"), F.lit(0))}
    )
    return result.drop("_copies", "_lines")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the ``documents`` table without later copies of passages."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
