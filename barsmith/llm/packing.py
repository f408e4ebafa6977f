"""Packing token streams into fixed windows without reordering the documents.

Documents follow each other in one stream per partition. Windows may end after a document,
after a sentence or, at a higher price, inside one. Dynamic programming picks the ends that
minimise padding plus the price of cuts; the best window start for each end comes from a
monotone queue, so the work is linear in the number of possible ends.
"""

from __future__ import annotations

import functools
import os
import struct
import unicodedata
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from barsmith.llm.common import read_table

# Pieces that the vocabulary's merges apply to: contractions, letters, single digits, other signs.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
CACHED_WORDS, CACHED_PIECES = 400_000, 1_200_000  # about 250 MB for each Python worker
BLOCK_TOKENS = 1 << 20  # a stream is packed in blocks of about this size
SENTENCE_CUT, INNER_CUT = 4, 12  # prices in padding tokens; the end of a document is free
INNER_STEP = 32  # inside a long sentence, every so many tokens may end a window

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    hidden = [b for b in range(256) if b < 33 or 126 < b < 161 or b == 173]
    return {b: 256 + n for n, b in enumerate(hidden)}


BYTE_LETTERS = byte_letters()


def little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens(dict):
    """Ids of words, as little-endian 32-bit numbers; each word is tokenized once.

    White space separates pieces in this vocabulary, so a text's ids are those of its words.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.merges = tokenizer.model
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return little_endian(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(self.pieces) >= CACHED_PIECES:
            self.pieces.clear()
        if max(word, default="") < "ƀ":  # letters whose lower case does not depend on their neighbours
            lower = unicodedata.normalize("NFC", word).lower()
            if lower.isalpha():
                ids = self.piece(lower)
            elif lower[:-1].isalpha() and lower[-1] in ".,;:!?":
                ids = self.piece(lower[:-1]) + self.piece(lower[-1])
            else:
                ids = b"".join(map(self.piece, PIECE.findall(lower)))
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            letters = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = self.pieces[piece] = little_endian([t.id for t in self.merges.tokenize(letters)])
        return ids

    def sentences(self, text: str) -> list[bytes]:
        """Ids of each sentence; a text that spells out special tokens is one piece."""
        if "<|" in text:
            return [self.encode(text)]
        for end in (". ", "! ", "? "):
            text = text.replace(end, end[0] + "\n")
        return [b"".join(map(self.__getitem__, s.split(" "))) for s in text.split("\n")]


@functools.lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """One word cache for all tasks of a Python worker."""
    return WordTokens(Tokenizer.from_str(vocabulary))


def window_ends(ends: list[int], prices: list[int], window: int) -> list[int]:
    """Chosen window ends among the ascending positions ``ends`` of a stream that begins at 0.

    Gaps between ends are at most ``window``. What follows the last chosen end is shorter
    than a window and stays for the next block.
    """
    cost, back = [0] * (len(ends) + 1), [0] * (len(ends) + 1)
    places = [0, *ends]
    queue = deque([(0, 0)])  # (cost + position, index), ascending: the best start comes first
    for j in range(1, len(places)):
        here = places[j]
        while here - places[queue[0][1]] > window:
            queue.popleft()
        least, back[j] = queue[0]
        cost[j] = least - here + window + prices[j - 1]
        total = cost[j] + here
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, j))
    while places[-1] - places[queue[0][1]] >= window:
        queue.popleft()
    chosen, j = [], queue[0][1]
    while j:
        chosen.append(places[j])
        j = back[j]
    return chosen[::-1]


def powers_of_two(length: int) -> list[int]:
    """``length`` as a sum of powers of two, largest first."""
    return [1 << k for k in reversed(range(length.bit_length())) if length >> k & 1]


class Packer:
    """Packs one stream; ``rows`` are the finished pieces in the order of ``SCHEMA``."""

    def __init__(self, window: int, first_sequence: int, with_ids: bool):
        self.window, self.sequence, self.with_ids = window, first_sequence, with_ids
        self.docs: deque[list] = deque()  # doc_id, ids, ids already packed
        self.ends: list[int] = []
        self.prices: list[int] = []
        self.size = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, sentences: list[bytes], close: bytes) -> None:
        for sentence in sentences:
            length = len(sentence) // 4
            if length == 0:
                continue
            inner = range(self.size + INNER_STEP, self.size + length, INNER_STEP)
            self.ends.extend(inner)
            self.prices.extend([INNER_CUT] * len(inner))
            self.size += length
            self.ends.append(self.size)
            self.prices.append(SENTENCE_CUT)
        self.size += len(close) // 4
        self.ends.append(self.size)
        self.prices.append(0)
        self.docs.append([doc_id, b"".join(sentences) + close, 0])
        if self.size >= BLOCK_TOKENS:
            self.pack(window_ends(self.ends, self.prices, self.window))

    def finish(self) -> None:
        """Pack the rest; the tail becomes windows of a power of two, which need no padding."""
        ends = window_ends(self.ends, self.prices, self.window)
        rest = ends[-1] if ends else 0
        for length in powers_of_two(self.size - rest):
            rest += length
            ends.append(rest)
        self.pack(ends)

    def pack(self, ends: list[int]) -> None:
        at = 0
        for end in ends:
            begin = at
            while at < end:
                doc = self.docs[0]
                doc_id, ids, done = doc
                length = min(end - at, len(ids) // 4 - done)
                piece = ids[4 * done : 4 * (done + length)]
                row = (doc_id, done, length, zlib.crc32(piece), len(ids) // 4, self.sequence, at - begin)
                self.rows.append((*row, piece if self.with_ids else None))
                doc[2] += length
                at += length
                if 4 * doc[2] == len(ids):
                    self.docs.popleft()
            self.sequence += 1
        left = [(e - at, p) for e, p in zip(self.ends, self.prices) if e > at]
        self.ends, self.prices = [e for e, _ in left], [p for _, p in left]
        self.size -= at


def packed(
    docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2, with_ids: bool = True
) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids``.

    Every id of every document, and the ``end_id`` after it, lies in one piece; pieces of a
    sequence follow each other without gaps and hold ``window`` ids at most. Null and empty
    texts consist of ``end_id`` alone. ``ids`` (little-endian 32-bit) is null unless wanted.
    Sequences never mix partitions, so nothing is shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    close = np.array([end_id], dtype="<u4").tobytes()
    names = [field.split(" ")[0] for field in SCHEMA.split(", ")]
    types = [pa.int64()] * 7 + [pa.binary()]

    def flush(packer: Packer) -> pa.RecordBatch:
        columns = list(zip(*packer.rows)) or [()] * len(names)
        packer.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = word_tokens(vocabulary.value)
        packer = Packer(window, TaskContext.get().partitionId() << 33, with_ids)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packer.add(doc_id, words.sentences(text.as_py() or ""), close)
                if len(packer.rows) >= 10_000:
                    yield flush(packer)
        packer.finish()
        yield flush(packer)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the word-level vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 4096 tokens."""
    docs = read_table(spark, folder, "documents")
    return packed(docs, word_vocabulary(), with_ids=False).drop("ids")
