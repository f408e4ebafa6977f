"""Spelling variants: rare words that differ from a much more frequent one by a single edit.

Words are compared by asymmetric chunks. One word of a pair gives its two halves; the other,
of equal length or one letter longer, gives its grams of that length at the places where a
half can lie after one edit. An edit leaves one half intact and moves it by one place at most, so
words that differ by one edit always share a key, and the pairs that do are verified.
Where very many words share a half, the key also holds the rest of the word without one of
its letters: again no pair is lost, and what is joined stays in proportion to the words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import ascii_lower
from barsmith.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
CROWDED = 200  # words with the same half, beyond which the rest of the word enters the key


def words_of(text: Column) -> Column:
    """Maximal runs of Latin letters with A-Z in lower case; none for null."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(LETTERS), F.lit(0))


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: words long and frequent enough over all texts."""
    words = docs.select(F.explode(words_of(F.col("text"))).alias("word")).where(F.char_length("word") >= min_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def key(length: Column, side: int, place: Column, word: Column) -> Column:
    """The half of a word of ``length`` letters on one ``side``, read in ``word`` from ``place`` on."""
    half = F.floor(length / 2).cast("int")
    rest = F.substring(word, half + 1, F.char_length(word)) if side == 0 else F.substring(word, F.lit(1), place)
    return F.struct(
        length.alias("length"), F.lit(side).alias("side"), F.substring(word, place + 1, half).alias("half"), rest.alias("rest")
    )


def halves(words: DataFrame) -> DataFrame:
    """``word, length, side, half, rest``: both halves of each word."""
    word, length = F.col("word"), F.char_length("word")
    second = length - F.floor(length / 2).cast("int")
    both = F.array(key(length, 0, F.lit(0), word), key(length, 1, second, word))
    return words.select("word", F.inline(both))


def grams(words: DataFrame) -> DataFrame:
    """``word, length, side, half, rest``: the grams that a half of an equally long or shorter word can equal."""
    word, long = F.col("word"), F.char_length("word")
    found = []
    for shift in (0, 1):  # letters that the other word lacks
        length = long - shift
        second = length - F.floor(length / 2).cast("int")
        found += [key(length, 0, F.lit(0), word), key(length, 1, second + shift, word)]
    return words.select("word", F.inline(F.array(*found)))


def less_one(rest: Column) -> Column:
    """``rest`` without each of its letters in turn, as ``place, left``."""
    return F.transform(
        F.sequence(F.lit(1), F.char_length(rest)),
        lambda p: F.struct(
            p.alias("place"),
            F.concat(F.substring(rest, F.lit(1), p - 1), F.substring(rest, p + 1, F.char_length(rest))).alias("left"),
        ),
    )


def near_words(words: DataFrame) -> DataFrame:
    """``a, b``: pairs of distinct words that differ by one inserted, deleted or replaced letter, once each."""
    keys = ["length", "side", "half"]
    short = halves(words).withColumnRenamed("word", "a")
    long = grams(words).withColumnRenamed("word", "b")
    sizes = long.groupBy(keys).agg(F.count("*").alias("n"))
    crowded = materialize(sizes.where(F.col("n") > CROWDED).select(keys), "crowded-halves")

    plain = short.join(crowded, keys, "left_anti").join(long.select("b", *keys), keys).select("a", "b")
    # in a crowded group: a replaced letter leaves the same rest at the same place, an inserted one leaves
    # the shorter word's whole rest
    a, b = short.join(crowded, keys), long.join(crowded, keys)
    b_less_one = b.select("b", *keys, F.inline(less_one(F.col("rest"))))
    as_long = F.char_length("b") == F.col("length")
    replaced = a.select("a", *keys, F.inline(less_one(F.col("rest")))).join(b_less_one.where(as_long), [*keys, "place", "left"])
    inserted = a.withColumnRenamed("rest", "left").join(b_less_one.where(~as_long), [*keys, "left"])
    pairs = plain.union(replaced.select("a", "b")).union(inserted.select("a", "b"))
    # equally long words meet in both orders
    pairs = pairs.where((F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b")))
    return pairs.where(F.levenshtein("a", "b", 1) == 1).distinct()


def follow_forms(forms: DataFrame, longest: int) -> DataFrame:
    """``word, root``: the end of each chain of ``word, form`` of at most ``longest`` steps.

    Each round doubles the steps that a row has taken and is written to the shared folder.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    for _ in range(math.ceil(math.log2(max(1, longest)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """One row per word of all texts: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters of at least ``min_length`` letters that occur ``min_count``
    times; A-Z is lower-cased. ``n_near`` words differ by one edit. ``form`` is the most frequent
    of them (of equals, the first in code-point order), if it is at least ``factor`` times as
    frequent as the word, else null. ``root`` is where the forms lead to in the end, the word
    itself if it has none. Null and empty texts have no words; repeated rows count each time.
    """
    words = materialize(word_counts(docs, min_length, min_count), "words")
    pairs = materialize(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    near = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    known = words.join(best, "word", "left")
    has_form = F.col("form_n") >= factor * F.col("n")
    known = materialize(
        known.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("form")).alias("form"),
            F.when(has_form, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    # a form is ``factor`` times as frequent, which bounds the length of a chain
    most = known.agg(F.max("n")).first()[0] or 1
    roots = follow_forms(known.where("form is not null"), math.ceil(math.log(max(most / min_count, 1), factor)) + 1)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
