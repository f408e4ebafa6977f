"""Benchmark passages in training text, found through a positional inverted index.

A document is searched for every run of ``window`` consecutive words of a benchmark item.
The index holds the corpus positions of the rarest terms of each run only. Their posting
lists, each shifted by the term's place in the item, are intersected: positions that agree
name a place where the item may lie, and the words there are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import ascii_lower, read_table
from barsmith.session import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, a-z and characters beyond ASCII. Null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_words(items: DataFrame) -> DataFrame:
    """Distinct item texts: ``item`` (a key), ``terms``, ``ids`` (the item_ids that share the words)."""
    return (
        items.select(F.col("item_id").cast("string").alias("id"), words_of(F.col("text")).alias("terms"))
        .where(F.size("terms") > 0)
        .groupBy("terms")
        .agg(F.collect_set("id").alias("ids"))
        .select(F.sha1(F.concat_ws(" ", "terms")).alias("item"), "terms", "ids")
    )


def rare_terms(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """``item, at, term``: the two rarest places of every run of words that the corpus can hold."""
    places = materialize(items.select("item", F.size("terms").alias("n"), F.posexplode("terms").alias("at", "term")), "places")
    known = places.select("term").distinct()
    corpus = docs.select(F.explode(words_of(F.col("text"))).alias("term"))
    counts = materialize(corpus.join(known, "term").groupBy("term").count(), "term-counts")
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - window + 1), F.least("at", F.greatest(F.lit(0), F.col("n") - window)))
    runs = places.join(counts, "term", "left").select("*", F.explode(starts).alias("start"))
    run = Window.partitionBy("item", "start")
    ranked = runs.select(
        "item",
        "at",
        "term",
        F.min(F.coalesce("count", F.lit(0))).over(run).alias("fewest"),
        F.row_number().over(run.orderBy("count", "at")).alias("rank"),
    )
    return ranked.where("fewest > 0 and rank <= 2").select("item", "at", "term").distinct()


def postings(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Corpus positions of the rare terms, shifted by their place in the item: ``doc_id, item, at, shift``."""
    tokens = docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("pos", "term"))
    shift = (F.col("pos") - F.col("at")).alias("shift")
    return materialize(tokens.join(anchors, "term").select("doc_id", "item", "at", shift), "postings")


def proximity_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 2) -> DataFrame:
    """``doc_id, item, shift, spread``: two rare terms of an item lie in a document as they do in
    the item, give or take ``slop`` words. Finds passages with words added or left out."""
    items = materialize(item_words(benchmark), "items")
    order = Window.partitionBy("doc_id", "item").orderBy("shift", "at")
    return (
        postings(docs, materialize(rare_terms(items, docs, window), "anchors"))
        .withColumn("before", F.lag("at").over(order))
        .withColumn("spread", F.col("shift") - F.lag("shift").over(order))
        .where((F.col("spread") <= slop) & (F.col("before") != F.col("at")))
        .select("doc_id", "item", "shift", "spread")
    )


def facing_words(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The document words at each place where an item may lie.

    Returns ``doc_id, n_words, nth, item, shift, skip, found``, where ``found`` faces the item
    from its word ``skip`` on. A document without such a place has one row without an item;
    ``nth`` is null there, and otherwise counts a document's places from 0.
    """
    lists = postings(docs, materialize(rare_terms(items, docs, window), "anchors"))
    sized = items.select("item", F.size("terms").alias("n"))
    places = (
        lists.groupBy("doc_id", "item", "shift")
        .agg(F.count_distinct("at").alias("agree"))
        .join(sized, "item")
        .where(F.col("agree") >= F.least(F.lit(2), "n"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item", "shift", "n")).alias("places"))
    )
    words = docs.select("doc_id", "text").join(places, "doc_id", "left")
    words = words.select("doc_id", words_of(F.col("text")).alias("words"), "places")

    # one row per place, so that a text full of candidates is never held many times over
    places = words.select("doc_id", "words", F.posexplode_outer("places").alias("nth", "p")).select("doc_id", "words", "nth", "p.*")
    from_word = F.greatest(F.lit(0), F.col("shift")) + 1
    return places.select(
        "doc_id",
        F.size("words").alias("n_words"),
        "nth",
        "item",
        "shift",
        F.greatest(F.lit(0), -F.col("shift")).alias("skip"),
        F.slice("words", from_word, F.col("n") + F.least(F.lit(0), F.col("shift"))).alias("found"),
    )


def phrase_matches(places: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``doc_id, item, start, length``: each run of ``window`` item words (or a whole shorter
    item) that occurs word for word in the document, from document word ``start`` on."""
    length = F.least(F.lit(window), F.size("terms"))
    last = F.size("found") - length
    equal = F.filter(
        F.sequence(F.lit(0), last),
        lambda s: F.slice("found", s + 1, length) == F.slice("terms", s + F.col("skip") + 1, length),
    )
    start = F.col("shift") + F.col("skip") + F.col("offset")
    return (
        places.join(items.select("item", "terms"), "item")
        .where(last >= 0)
        .select("doc_id", "item", "shift", "skip", length.alias("length"), F.explode(equal).alias("offset"))
        .select("doc_id", "item", start.alias("start"), "length")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts document words inside any matched run, each once; a document is
    contaminated if they are at least ``share`` of its words. ``items_sha256`` digests the
    matched item_ids, sorted as strings and comma-joined. Null and empty texts, and items
    without a word, match nothing; items that repeat are searched once.
    """
    items = materialize(item_words(benchmark), "items")
    places = materialize(facing_words(docs, items, window), "places")
    phrases = materialize(phrase_matches(places, items, window), "phrases")
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    hits = phrases.select("doc_id", fresh.alias("fresh")).groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"))
    found = (
        phrases.select("doc_id", "item")
        .distinct()
        .join(items.select("item", F.explode("ids").alias("id")), "item")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("id")).alias("ids"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return (
        places.where("coalesce(nth, 0) = 0")
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"))
        .join(hits, "doc_id", "left")
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (n_hit >= F.col("n_words") * share)).alias("contaminated"),
        )
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """``docs`` without the contaminated documents; all others stay as they are."""
    dirty = contamination(docs, benchmark, window, share).where("contaminated").select("doc_id")
    return docs.join(dirty, "doc_id", "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of the whole ``documents`` table."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
