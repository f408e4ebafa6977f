"""Language identification: known words first, character n-grams for the others.

The model holds per-language frequencies of words and of the character n-grams inside
them. A word of the model scores by its own log frequency. Any other word falls back to
its longest n-grams of which the model knows at least one, down to single characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import read_table
from barsmith.session import materialize

WORD = re.compile(r"[^\W\d_]+")
WORD_SQL = r"[^\p{L}]+"
GRAMS = (4, 3, 2, 1)
CACHED_TOKENS = 400_000


class LanguageModel:
    """``entries`` maps a word, or an n-gram tagged with its length, to a row of ``logs``,
    which holds its log frequency in each of the ``languages``.

    A text is cut at white space; the score of each such token is worked out once and kept
    in ``tokens``, as a row of ``scores``. Row 0 stands for tokens without a letter.
    """

    def __init__(self, languages: list[str], entries: dict[str, int], logs: np.ndarray):
        self.languages, self.entries, self.logs = languages, entries, logs
        self.forget()

    def forget(self) -> None:
        self.tokens: dict[str, int] = {}
        self.scores = np.zeros((CACHED_TOKENS + 1, len(self.languages)), dtype=np.float32)

    def score_word(self, word: str) -> np.ndarray:
        """Log frequencies of a known word, else the mean over its longest known n-grams."""
        if word in self.entries:
            return self.logs[self.entries[word]]
        edged = f"<{word}>"
        for n in GRAMS:
            rows = [self.entries.get(f"{n}:{edged[i:i + n]}") for i in range(len(edged) - n + 1)]
            rows = [r for r in rows if r is not None]
            if rows:
                return self.logs[rows].sum(axis=0) / len(rows)
        return np.zeros(len(self.languages), dtype=np.float32)

    def token_row(self, token: str) -> int:
        """Row of a token that was not met before."""
        words = [w for w in WORD.findall(token) if any(map(str.isalpha, w))]
        row = len(self.tokens) + 1 if words else 0
        for word in words:
            self.scores[row] += self.score_word(word)
        self.tokens[token] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability of a text; ``und`` and 0 without a letter or a learned language."""
        tokens = (text or "").lower().split()
        total, lettered = np.zeros(len(self.languages)), 0
        for start in range(0, len(tokens), CACHED_TOKENS // 2):
            block = tokens[start : start + CACHED_TOKENS // 2]
            if len(self.tokens) + len(block) > CACHED_TOKENS:
                self.forget()
            rows = list(map(self.tokens.get, block))
            if None in rows:
                rows = [self.tokens[t] if t in self.tokens else self.token_row(t) for t in block]
            rows = np.array(rows)
            lettered += np.count_nonzero(rows)
            total += self.scores[rows].sum(axis=0, dtype=np.float64)
        if not self.languages or not lettered:
            return "und", 0.0
        odds = np.exp((total - total.max()) / np.sqrt(lettered))
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit a model on ``doc_id, text, lang`` rows; rows without a language are left out.

    About ``per_language`` whole documents of each language are counted, all of a rare one, so
    neither the work nor the model grows with the corpus. Words and n-grams met once are left out.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) / float(1 << 63)  # from 0 to 1, also among copies
    picked = labelled.join(F.broadcast(sizes), "lang").where(place * F.col("n") <= per_language)  # one row per language
    words = materialize(
        picked.select("lang", F.explode(F.split(F.lower("text"), WORD_SQL)).alias("entry"))
        .where("entry <> ''")
        .groupBy("lang", "entry")
        .agg(F.count("*").alias("n")),
        "language-words",
    )

    def grams(n: int) -> Column:
        edged = F.concat(F.lit("<"), F.col("entry"), F.lit(">"))
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("entry") + 3 - n))
        return F.transform(starts, lambda i: F.concat(F.lit(f"{n}:"), F.substring(edged, i, F.lit(n))))

    parts = words.select("lang", "n", F.explode(F.concat(*[grams(n) for n in GRAMS])).alias("entry"))
    parts = parts.groupBy("lang", "entry").agg(F.sum("n").alias("n"))

    def repeated(counts: DataFrame) -> DataFrame:
        often = counts.groupBy("entry").agg(F.sum("n").alias("all")).where("all > 1")
        return counts.join(often, "entry").select("lang", "entry", "n")

    table = repeated(words).toPandas(), repeated(parts).toPandas()
    languages = sorted(set(table[0]["lang"]) | set(table[1]["lang"]))
    entries: list[str] = []
    logs: list[np.ndarray] = [np.zeros((0, len(languages)), dtype=np.float32)]
    for counts in table:
        kind = counts["entry"].str.extract(r"^(\d):", expand=False).fillna("word")
        for _, group in counts.groupby(kind):
            wide = group.pivot(index="entry", columns="lang", values="n").reindex(columns=languages).fillna(0.0)
            smooth = np.log(wide.to_numpy() + 0.1) - np.log(wide.sum().to_numpy() + 0.1 * len(wide))
            entries.extend(wide.index)
            logs.append(smooth.astype(np.float32))
    return LanguageModel(languages, {e: i for i, e in enumerate(entries)}, np.concatenate(logs))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole text.

    A text without a letter is ``und``. If the model learned no language, because no document
    had one, the language of any other text is null.
    """
    if not model.languages:
        lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        return docs.select("doc_id", F.when(~lettered, "und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
            )
        shared.value.forget()  # the worker may wait for later stages, which need the memory

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def held_out(fold: int, folds: int) -> Column:
    """Documents kept from training: a fixed fold of the checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those that show no language: null texts and texts without a letter.

    Where no document is labelled, languages stay unknown and every text with a letter is kept.
    """
    model = train(docs)
    found = identify(docs, model).where("not lang_pred <=> 'und'").select("doc_id")
    return docs.join(found, "doc_id", "left_semi")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each of the ``documents``; a quarter of them never trains the model."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out(2, 4)))
    flags = docs.select("doc_id", held_out(2, 4).alias("held_out"))
    return flags.join(identify(docs, model), "doc_id")
