"""Chat training examples: one per assistant turn, with all turns before it as context.

A turn is written ``<|role|>text</s>``. Control strings inside a text get a backslash after
their first character, one more than they already have, so reading back removes exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|\|)"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\]|\|)"
END = "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def header(role: Column) -> Column:
    """Opening mark of a turn; a bar inside a role is written as a broken bar with a backslash."""
    plain = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\!"))
    return F.concat(F.lit("<|"), plain, F.lit("|>"))


def role_of(mark: Column) -> Column:
    bars = F.regexp_replace(mark, r"(?<!\\)((?:\\\\)*)\\!", r"$1|")
    return F.replace(bars, F.lit("\\\\"), F.lit("\\"))


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per example: ``conv_id, n_turns, formatted, loss_start, loss_length``.

    Every assistant turn ends one example; only its text is trained on: ``loss_length``
    characters from ``loss_start`` (0-based) of ``formatted``. Turns after the last assistant
    turn form one more example without a loss span, so every conversation can be read back.
    Turns are ordered by ``turn``, equal ones by role and text; null roles and texts are empty.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    written = turns.select(
        "conv_id", F.struct("turn", role.alias("role"), text.alias("text"), header(role).alias("mark"), escape(text).alias("body")).alias("t")
    )
    whole = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    targets = whole.select("conv_id", "turns", F.posexplode("turns").alias("at", "target"))
    trained = F.col("target.role") == "assistant"
    targets = targets.where(trained | (F.col("at") == F.size("turns") - 1))
    join = lambda part: F.array_join(F.transform(part, lambda t: F.concat(t["mark"], t["body"], F.lit(END))), "")
    before = join(F.slice("turns", 1, F.col("at")))
    last = F.concat("target.mark", "target.body", F.lit(END))
    return targets.select(
        "conv_id",
        (F.col("at") + 1).alias("n_turns"),
        F.concat(before, last).alias("formatted"),
        F.when(trained, F.length(before) + F.length("target.mark")).alias("loss_start"),
        F.when(trained, F.length("target.body")).alias("loss_length"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold: all turns, and all text under the loss.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``,
    the digests taken over role and text lines of all turns and over the joined loss text.
    """
    loss = unescape(F.expr("substring(formatted, loss_start + 1, loss_length)"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "n_turns").alias("formatted"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("n_turns", loss.alias("text")))))["text"], "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    turns = F.split("formatted", END)
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def line(turn: Column) -> Column:
        cut = F.instr(turn, F.lit("|>"))
        role = role_of(F.substring(turn, F.lit(3), cut - 3))
        return F.concat(role, F.lit("\n"), unescape(F.substring(turn, cut + 2, F.length(turn))), F.lit("\n"))

    return whole.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, line), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
