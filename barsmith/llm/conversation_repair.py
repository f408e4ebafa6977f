"""Cheapest repair of damaged conversations, so that turns alternate between user and assistant.

A repaired conversation is empty, or an optional system turn followed by pairs of user and
assistant turns. Blank and repeated turns are deleted; other turns may be kept, given the other
role or deleted, and empty turns may be inserted, each at a price. Where several repairs are
cheapest, the one whose edits come first in alphabetical order counts.

What is still to pay after a turn depends only on the place reached in that pattern: four
costs, of which only the differences matter, and these take few values. Tables hold, for every
block of ``BLOCK`` turns and every such vector, the vector before the block. A conversation is
read backward by one lookup for each block, then forward, where each block is expanded turn by
turn to choose the edits. Conversations longer than ``PART`` turns are cut into parts that
different tasks repair; what passes between the parts is one vector and one place.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsmith.session import materialize

PART = 4096  # turn numbers held together
BLOCK = 4
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # prices
SPACE = " \t\n\r\x0b\x0c"

# Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # after an inserted or renamed turn
TO_FINISH = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 20

# A turn's symbol is twice its role (system, user, assistant, any other), plus one if it is truncated.
ROLES = "sua"
DELETED = 8
SYMBOLS = 9


def kept(place: int, symbol: int) -> int | None:
    """The place after a turn that keeps its role; null where it can't stand."""
    role = symbol // 2
    if role == 0:
        return SYSTEM if place == START else None
    return NEXT[place] if role < 3 and role == (2 if place == USER else 1) else None


def choices(place: int, symbol: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in alphabetical order: letter, cost up to the end, next place."""
    yield "D", DELETE + after[place], place
    if symbol == DELETED:
        return
    extra = TRUNCATED * (symbol % 2)
    stays = kept(place, symbol)
    if stays is not None:
        yield "K", extra + after[stays], stays
    yield "R", RENAME + extra + after[NEXT[place]], NEXT[place]


def before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs up to the end from each place before a turn, given those after it."""
    costs = [min(cost for _, cost, _ in choices(place, symbol, after)) for place in range(4)]
    return tuple(min(costs[place], INSERT + costs[NEXT[place]]) for place in range(4))


@functools.lru_cache(maxsize=1)
def tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All cost vectors less their minimum, and the vector before each turn and each block of turns."""
    vectors, number, rows = [TO_FINISH], {TO_FINISH: 0}, []
    for after in vectors:  # grows until no turn leads to a new vector
        rows.append([])
        for symbol in range(SYMBOLS):
            costs = before(symbol, after)
            costs = tuple(cost - min(costs) for cost in costs)
            if costs not in number:
                number[costs] = len(vectors)
                vectors.append(costs)
            rows[-1].append(number[costs])
    turn = np.array(rows, dtype=np.int16)
    block, size = turn, 1
    while size < BLOCK:  # a block twice as long: first its later half, then the earlier one
        n = block.shape[1]
        block = block[block[:, None, :], np.arange(n)[None, :, None]].reshape(len(vectors), n * n)
        size *= 2
    return vectors, turn, block


def blocks_of(symbols: bytes) -> tuple[bytes, np.ndarray]:
    """The first turns that fill no block, and the numbers of the blocks that follow."""
    head = len(symbols) % BLOCK
    rest = np.frombuffer(symbols[head:], dtype=np.uint8).reshape(-1, BLOCK).astype(np.int64)
    return symbols[:head], rest @ (SYMBOLS ** np.arange(BLOCK - 1, -1, -1))


def vectors_before(symbols: bytes) -> list[int]:
    """For each possible vector after these turns, the one before them."""
    _, turn, block = tables()
    head, codes = blocks_of(symbols)
    at = np.arange(len(turn))
    for code in codes[::-1]:
        at = block[at, code]
    for symbol in reversed(head):
        at = turn[at, symbol]
    return at.tolist()


@functools.lru_cache(maxsize=50_000)
def expand(symbols: bytes, after: int, place: int) -> tuple[str, int]:
    """Edits of a block's turns and the place behind it, given the number of the vector after it."""
    vectors, turn, _ = tables()
    behind = [after]
    for symbol in reversed(symbols[1:]):
        behind.append(int(turn[behind[-1], symbol]))
    edits = []
    for symbol in symbols:
        costs = vectors[behind.pop()]
        least = before(symbol, costs)
        while True:
            options = [(letter, to) for letter, cost, to in choices(place, symbol, costs) if cost == least[place]]
            inserted = INSERT + least[NEXT[place]] == least[place]
            if inserted and not (options and options[0][0] < "I"):
                options = [("I", NEXT[place])]
            letter, place = options[0]
            edits.append(letter)
            if letter != "I":
                break
    return "".join(edits), place


def edits_of(symbols: bytes, after: int, place: int) -> tuple[str, int]:
    """Edits of a part's turns and the place behind it: K keep, R rename, D delete, I insert."""
    _, _, block = tables()
    head, codes = blocks_of(symbols)
    behind = [after]
    for code in codes[:0:-1]:
        behind.append(int(block[behind[-1], code]))
    edits = []
    if head:
        first = int(block[behind[-1], codes[0]]) if len(codes) else after
        found, place = expand(head, first, place)
        edits.append(found)
    for start in range(len(head), len(symbols), BLOCK):
        found, place = expand(symbols[start : start + BLOCK], behind.pop(), place)
        edits.append(found)
    return "".join(edits), place


def repair_part(turns: list[dict], after: int, place: int, previous: str | None, last: bool) -> dict:
    """Faults, edits and repaired turns of one part of a conversation.

    ``after`` numbers the cost vector behind the part, ``place`` is where the earlier parts
    lead to, ``previous`` the initial of the role before it.
    """
    faults = list(faults_of(turns))
    symbols, illegal = symbols_of(turns, faults), 0
    for turn in turns:
        initial = turn["role"][:1]
        illegal += previous is not None and previous + initial not in ("su", "ua", "au")
        previous = initial
    edits, end = edits_of(symbols, after, place)
    if last:
        edits += "I" * (TO_FINISH[end] // INSERT)
    repaired, cost, rows = [], 0, iter(zip(turns, symbols))
    for letter in edits:
        turn, symbol = ({"role": "", "text": ""}, 0) if letter == "I" else next(rows)
        cost += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[letter]
        if letter == "D":
            continue
        cost += TRUNCATED * (symbol % 2)
        to = kept(place, symbol) if letter == "K" else NEXT[place]
        role = turn["role"] if letter == "K" else "assistant" if to == ASSISTANT else "user"
        repaired.append({"role": role, "text": turn["text"]})
        place = to
    counts = {fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")}
    return {**counts, "illegal": illegal, "cost": cost, "edits": edits, "repaired": repaired}


def faults_of(turns: list[dict]) -> Iterator[str | None]:
    """The first fault of each turn: blank, duplicate (of an earlier turn) or truncated."""
    seen = set()
    for turn in turns:
        said, text = (turn["role"], turn["text"]), turn["text"].rstrip(SPACE)
        if not text:
            yield "blank"
        elif turn["earlier"] or said in seen:
            yield "duplicate"
        else:
            yield None if text[-1] in ".!?" else "truncated"
        seen.add(said)


def symbols_of(turns: list[dict], faults: Iterable[str | None] | None = None) -> bytes:
    symbols = bytearray()
    for turn, fault in zip(turns, faults or faults_of(turns)):
        role = ROLES.find(turn["role"][:1]) if turn["role"] else 3
        symbols.append(DELETED if fault in ("blank", "duplicate") else 2 * (role % 4) + (fault == "truncated"))
    return bytes(symbols)


def per_part(parts: DataFrame, function: Callable[[dict], dict], schema: str) -> DataFrame:
    """``function`` of each row, one row at a time."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(0, batch.num_rows, 100):
                rows = [function(row) for row in batch.slice(n, 100).to_pylist()]
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return parts.mapInArrow(run, schema)


def passed_on(parts: DataFrame, first: int, backward: bool) -> DataFrame:
    """Carry a number through the parts of each conversation: ``conv_id, part, given``.

    Column ``leads`` of a part says for each number given to it which one it hands on.
    """

    def carry(group: pd.DataFrame) -> pd.DataFrame:
        given, rows = first, []
        for part in group.sort_values("part", ascending=not backward).itertuples():
            rows.append((part.conv_id, part.part, given))
            given = int(part.leads[given])
        return pd.DataFrame(rows, columns=["conv_id", "part", "given"])

    return parts.groupBy("conv_id").applyInPandas(carry, "conv_id long, part long, given int")


PART_RESULT = (
    "conv_id long, part long, first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, "
    "illegal long, cost long, edits string, repaired array<struct<role:string,text:string>>"
)


def result_of(row: dict) -> dict:
    """A part's repair and the range and number of its turn numbers."""
    numbers = {turn["turn"] for turn in row["turns"]} - {None}
    found = repair_part(row["turns"], row["after"], row["place"], row["previous"], row["last"])
    place = {"conv_id": row["conv_id"], "part": row["part"], "turns": len(numbers)}
    return place | {"first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None)} | found


def parts_of(rows: DataFrame) -> DataFrame:
    """``conv_id, part, turns``: turns in order, those without a number first."""
    turn = F.struct("turn", "role", "text", "earlier")
    return rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def long_parts(rows: DataFrame) -> DataFrame:
    """Parts of conversations that have several, with what each needs to know of the others."""
    said = ["conv_id", "role", "text"]
    first = rows.groupBy(said).agg(F.min("part").alias("first"))  # where a turn is said first
    rows = rows.join(first, said).withColumn("earlier", F.col("first") < F.col("part"))
    parts = materialize(parts_of(rows), "long-conversations")

    backward = per_part(
        parts,
        lambda row: {"conv_id": row["conv_id"], "part": row["part"], "leads": vectors_before(symbols_of(row["turns"]))},
        "conv_id long, part long, leads array<int>",
    )
    parts = parts.join(passed_on(backward, 0, True).withColumnRenamed("given", "after"), ["conv_id", "part"])
    forward = per_part(
        parts,
        lambda row: {
            "conv_id": row["conv_id"],
            "part": row["part"],
            "leads": [edits_of(symbols_of(row["turns"]), row["after"], place)[1] for place in range(4)],
        },
        "conv_id long, part long, leads array<int>",
    )
    parts = parts.join(passed_on(forward, START, False).withColumnRenamed("given", "place"), ["conv_id", "part"])
    ends = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", F.substring(F.element_at("turns", -1)["role"], 1, 1).alias("initial")))).alias("ends")
    )
    ends = ends.select("conv_id", F.posexplode("ends").alias("n", "end"), F.col("ends").alias("ends"))
    ends = ends.select(
        "conv_id",
        F.col("end.part").alias("part"),
        F.get("ends", F.col("n") - 1)["initial"].alias("previous"),
        (F.col("n") + 1 == F.size("ends")).alias("last"),
    )
    return parts.join(ends, ["conv_id", "part"])


def repaired_conversations(rows: DataFrame, part_turns: int = PART) -> DataFrame:
    """Repair conversations given as rows ``conv_id, turn, role, text``, one result for each part.

    A part covers ``part_turns`` turn numbers, so nearly every conversation is one row:
    ``conv_id, part, first_turn, last_turn, turns`` (numbers in use), the faults ``blank,
    duplicate, truncated`` and ``illegal`` (neighbours that may not follow each other), ``cost``,
    ``edits`` and the ``repaired`` turns. Null roles and texts count as one space. Turns without
    a number come first; turns with the same number are ordered by role and text and are held
    together. Rows without a
    ``conv_id`` are left out.
    """
    rows = rows.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-(1 << 62))).alias("part"),
        F.lit(False).alias("earlier"),
    ).where("conv_id is not null")
    long = rows.groupBy("conv_id").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b").select("conv_id")
    long = materialize(long, "long-conversation-ids")
    some = not long.isEmpty()
    short = parts_of(rows.join(long, "conv_id", "left_anti") if some else rows)
    alone = {"after": F.lit(0), "place": F.lit(START), "previous": F.lit(None).cast("string"), "last": F.lit(True)}
    parts = short.withColumns(alone)
    if some:
        parts = parts.unionByName(long_parts(rows.join(long, "conv_id", "left_semi")))
    return per_part(parts, result_of, PART_RESULT)


def conversation_summary(repaired: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``.

    ``gaps`` counts missing turn numbers, ``audit`` is the string of edits, and the digest is that
    of the repaired turns as lines of ``role:text``.
    """
    lines = F.array_join(F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    parts = F.sort_array(F.collect_list(F.struct("part", "edits", F.when(F.size("repaired") > 0, lines).alias("lines"))))
    totals = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    gaps = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns")
    merged = repaired.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *totals, parts.alias("parts"))
    return merged.select(
        "conv_id",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        F.array_join("parts.edits", "").alias("audit"),
        F.sha2(F.array_join("parts.lines", "\n"), 256).alias("repaired_sha256"),
    )
