"""Repeated byte strings across and within documents, found exactly.

Every string of ``size`` bytes has an anchor: the place in it whose short gram has the
smallest hash. Equal strings have equal anchors, so only anchored suffixes are compared, about
one per ``size / 2`` bytes. Neighbouring strings that share an anchor form a span. Spans with
equal bytes are repeats as they stand. The others meet if they agree on half a string to the
left or right of the anchor; there the suffixes from the anchor on are sorted, and a stack
scan over their common prefixes walks the interval tree from the leaves up. Where intervals
merge, the members are compared with those whose text to the left is most alike: this gives
each member its longest repeat at every depth, without comparing all pairs. Where very many
suffixes meet, the strings around their anchors are counted by digest instead, so that no list
grows with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import read_table
from barsmith.session import materialize

GRAM = 24
BLOCK = 1 << 22  # bytes of one text looked at together
PLACE = np.uint64((1 << 23) - 1)  # low bits of a gram's hash, replaced by its place in the block
GATHERED = 1000  # spans that share half a string and are compared in memory; more are counted
ROWS = 50_000  # digests handed on together


def gram_order(data: np.ndarray) -> np.ndarray:
    """A number per gram of ``data``: its hash above, its place below, so ties go to the first."""
    one = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    two = one[:-1] * np.uint64(0xBF58476D1CE4E5B9) + one[1:]
    four = two[:-2] * np.uint64(0x94D049BB133111EB) + two[2:]
    eight = four[:-4] * np.uint64(0xD6E8FEB86659FD93) + four[4:]
    sixteen = eight[:-8] * np.uint64(0xA0761D6478BD642F) + eight[8:]
    grams = sixteen[:-8] * np.uint64(0xE7037ED1A0B428DB) + eight[16:]
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0x8EBC6AF09C88C6E3)
    return (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)


def anchored_spans(text: bytes, size: int) -> Iterator[tuple[int, int, int]]:
    """``first, anchor, end``: the strings that start from ``first`` on, end by ``end`` and share an anchor."""
    for begin in range(0, len(text) - size + 1, BLOCK):
        least = gram_order(np.frombuffer(text[begin : begin + BLOCK + size - 1], dtype=np.uint8))
        width, step = size - GRAM + 1, 1
        while 2 * step <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if step < width:
            least = np.minimum(least[: len(least) - (width - step)], least[width - step :])
        firsts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        anchors = (least[firsts] & PLACE).astype(np.int64)
        ends = np.r_[firsts[1:], len(least)] - 1 + size
        yield from zip((firsts + begin).tolist(), (anchors + begin).tolist(), (ends + begin).tolist())


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def shared_extents(members: list[tuple[bytes, bytes]], size: int) -> Iterator[tuple[int, int, int]]:
    """Repeats among texts around one anchor, given as the bytes before and from the anchor on.

    Yields ``member, left, right``: so many bytes on either side also occur in another member,
    ``size`` together at least. Of repeats that lie within another one, some are left out.
    """
    order = sorted(range(len(members)), key=lambda m: members[m][1])
    lefts = [left[::-1] for left, _ in members]
    by_left = sorted(range(len(members)), key=lefts.__getitem__)
    rank = {m: r for r, m in enumerate(by_left)}

    def merge(into: list[int], other: list[int], depth: int) -> tuple[list[int], list[tuple[int, int, int]]]:
        if len(into) < len(other):
            into, other = other, into
        found = []
        for r in other:
            at = bisect_left(into, r)
            for near in into[max(0, at - 1) : at + 1]:
                left = common_prefix(lefts[by_left[r]], lefts[by_left[near]])
                if left + depth >= size:
                    found += [(by_left[r], left, depth), (by_left[near], left, depth)]
            into.insert(at, r)
        return into, found

    stack: list[tuple[list[int], int]] = []  # an interval's members by left text; depth shared with the one below
    for n, member in enumerate([*order, None]):
        depth = common_prefix(members[order[n - 1]][1], members[member][1]) if n and member is not None else 0
        while len(stack) > 1 and (stack[-1][1] >= depth or member is None):
            top, shared = stack.pop()
            below, link = stack.pop()
            merged, found = merge(below, top, shared)
            yield from found
            stack.append((merged, link))
        if member is not None:
            stack.append(([rank[member]], depth))


def spans_of(docs: DataFrame, size: int) -> DataFrame:
    """Anchored spans with digests of the span and of half a string on either side of its anchor."""
    half = size // 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = (text or "").encode()
                for first, anchor, end in anchored_spans(text, size):
                    span = xxhash.xxh3_128_digest(text[first:end] + (anchor - first).to_bytes(4))
                    left = digest(text[anchor - half : anchor], 1) if anchor - first >= half else 0
                    right = digest(text[anchor : anchor + half], 2) if end - anchor >= half else 0
                    rows.append((doc_id, first, anchor, end, span, left >> 1, right >> 1))
            yield pd.DataFrame(rows, columns=["doc_id", "first", "anchor", "end", "span", "left", "right"])

    schema = "doc_id long, first int, anchor int, end int, span binary, left long, right long"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def compressed(docs: DataFrame) -> DataFrame:
    """``doc_id, packed``: whole texts as the joins carry them, a third smaller than a shuffle makes them by itself."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "packed": [pack((text or "").encode()) for text in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, packed binary")


def unpacked(texts: pd.Series) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, texts)


def counted_repeats(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id, start, stop`` of repeats at the ``places`` whose half string has ``many`` spans.

    Each string that holds the half string becomes a digest, and equal digests are counted.
    """
    half = size // 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rows = ["doc_id", "side", "anchor", "start", "string"], []
        for batch in batches:
            for doc_id, text, places in zip(batch["doc_id"], unpacked(batch["packed"]), batch["places"]):
                for p in places:
                    if not p["many"]:
                        continue
                    side, anchor, first, last = p["side"], p["anchor"], p["first"], p["end"] - size
                    if side:
                        first = max(first, anchor + half - size)
                    else:
                        last = min(last, anchor - half)
                    for start in range(first, last + 1):
                        rows.append((doc_id, side, anchor, start, xxhash.xxh3_128_digest(text[start : start + size], side)))
                    if len(rows) >= ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        yield pd.DataFrame(rows, columns=columns)

    texts = texts.where(F.exists("places", lambda p: p["many"]))
    strings = texts.mapInPandas(run, "doc_id long, side int, anchor int, start int, string binary")
    repeated = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    # neighbouring starts become one range
    place = F.row_number().over(Window.partitionBy("doc_id", "side", "anchor").orderBy("start"))
    ranges = strings.join(repeated, "string", "left_semi").withColumn("run", F.col("start") - place)
    ranges = ranges.groupBy("doc_id", "side", "anchor", "run").agg(F.min("start").alias("start"), F.max("start").alias("last"))
    return ranges.select("doc_id", "start", (F.col("last") + size).alias("stop"))


def partly_repeated(docs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """``doc_id, start, stop`` of repeats within spans that occur once as a whole.

    ``classes`` has one span of each content. Those that agree with another one on half a
    string are read again and compared.
    """
    keys = classes.select("*", F.posexplode(F.array("left", "right")).alias("side", "key")).where("key <> 0")
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("copies").alias("fewest")).where("n > 1 and fewest = 1")
    shared = materialize(shared.select("key", (F.col("n") > GATHERED).alias("many")), "shared-halves")
    wanted = keys.join(shared, "key").groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "side", "many", "first", "anchor", "end")).alias("places")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, places in zip(batch["doc_id"], unpacked(batch["packed"]), batch["places"]):
                rows = [
                    (p["key"], doc_id, p["anchor"], text[p["first"] : p["anchor"]], text[p["anchor"] : p["end"]])
                    for p in places
                    if not p["many"]
                ]
                yield pd.DataFrame(rows, columns=["key", "doc_id", "anchor", "before", "after"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, group = None, []

        def close() -> list[tuple[int, int, int]]:
            found = shared_extents([row[2:] for row in group], size)
            return [(group[m][0], group[m][1] - left, group[m][1] + right) for m, left, right in found]

        for batch in batches:
            rows = []
            for next_key, *row in batch.itertuples(index=False, name=None):
                if next_key != key:
                    rows += close()
                    key, group = next_key, []
                group.append(row)
            yield pd.DataFrame(rows, columns=["doc_id", "start", "stop"])
        yield pd.DataFrame(close(), columns=["doc_id", "start", "stop"])

    texts = compressed(docs).join(wanted, "doc_id")
    around = texts.mapInPandas(cut, "key long, doc_id long, anchor int, before binary, after binary")
    compared = around.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "doc_id long, start int, stop int")
    return compared if shared.where("many").isEmpty() else compared.union(counted_repeats(texts, size))


def repeats(docs: DataFrame, size: int = 400) -> DataFrame:
    """``doc_id, start, stop``: byte ranges whose every string of ``size`` bytes starts elsewhere too.

    The ranges may overlap; together they cover all such bytes.
    """
    spans = materialize(spans_of(docs, size), "spans")
    one = F.min_by(F.struct("doc_id", "first", "anchor", "end", "left", "right"), F.struct("doc_id", "first")).alias("one")
    classes = materialize(spans.groupBy("span").agg(F.count("*").alias("copies"), one).select("span", "copies", "one.*"), "span-classes")
    whole = spans.join(classes.where("copies > 1").select("span"), "span")
    return whole.select("doc_id", F.col("first").alias("start"), F.col("end").alias("stop")).union(
        partly_repeated(docs, classes, size)
    )


def without_repeats(docs: DataFrame, size: int = 400) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (the bytes that are left).

    Every byte inside a string of ``size`` bytes that also starts anywhere else is removed, all
    copies alike. Null texts are empty; texts shorter than ``size`` stay whole.
    """
    found = materialize(repeats(docs, size), "repeats").groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("found"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in zip(batch["doc_id"], unpacked(batch["packed"]), batch["found"]):
                kept, at, spans = [], 0, 0
                for start, stop in sorted((r["start"], r["stop"]) for r in (ranges if ranges is not None else ())):
                    if start > at or not spans:
                        kept.append(text[at:start])
                        spans += 1
                    at = max(at, stop)
                kept.append(text[at:])
                kept = b"".join(kept)
                rows.append((doc_id, len(text), len(text) - len(kept), spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = compressed(docs).join(found, "doc_id", "left")
    return joined.mapInPandas(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the whole ``documents`` table keeps without repeated strings of 400 bytes."""
    left = without_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
