"""Spelling variants, conversation repair and token counts against direct versions, on made-up rows."""

import hashlib
import heapq
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from barsmith.llm import conversation_repair, packing, spelling, token_counts
from tokenizers import Tokenizer

SPACE = " \t\n\r\x0b\x0c"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLE = {"u": "user", "a": "assistant"}


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def direct_variants(counts: Counter) -> dict:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("crowded", [0, 200])
def test_spelling_variants(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    draw = random.Random(5)
    counts = Counter()
    for stem, n in {"harbour": 700, "lantern": 150, "éclairage": 130, "aaaaaa": 125, "windmill": 30}.items():
        counts[stem] += n
        for size in (n // 5, n // 26, 5):  # made-up misspellings, each rarer than the last
            at = draw.randrange(len(stem))
            stem = draw.choice([stem[:at] + stem[at + 1 :], stem[:at] + "é" + stem[at:], stem[:at] + "z" + stem[at + 1 :]])
            counts[stem] += max(5, size)
    counts.update({"lanternz": 3, "tiny": 90, "zaaaaa": 5, "aaaaaz": 5, "aaaaaaa": 5, "aaaaaaaa": 5})
    words = [w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(words)
    texts = [(n, " 1, ".join(words[n::7]).replace("harbour", "Harbour", 3), n) for n in range(7)] + [(8, None, 0), (9, "", 0), (None, "!", 0)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, word long")
    got = {r[0]: tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert got == direct_variants(counts)
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list]:
    """Uniform-cost search over edits; of equal costs the first audit in ASCII order."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, out
        to = FOLLOWS[last]
        heapq.heappush(heap, (cost + 3, audit + "I", i, to, (*out, (ROLE[to], ""))))
        if i == len(rows):
            continue
        role, text, fault = rows[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
        if fault in ("blank", "duplicate"):
            continue
        extra = 3 * (fault == "truncated")
        if role[:1] == to or (role[:1] == "s" and not last):
            heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[:1], (*out, (role, text))))
        heapq.heappush(heap, (cost + extra + 3, audit + "R", i + 1, to, (*out, (ROLE[to], text))))


def direct_repair(turns: list[tuple]) -> tuple:
    turns = [(t, " " if role is None else role, " " if text is None else text) for t, role, text in turns]
    turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    rows, seen = [], set()
    for _, role, text in turns:
        said = text.rstrip(SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    faults = Counter(fault for _, _, fault in rows)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, out = cheapest(rows)
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_conversation_repair(spark, part_turns):
    draw = random.Random(11)
    rows = []
    for conv in range(120):  # made-up turns with missing roles, numbers and texts
        for turn in range(draw.randint(1, 14)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(["Yes.", "No", "Why?\n", "", " \t", None, f"It is {draw.random()}."])
            rows.append((conv, draw.choice([turn, turn, turn, None, turn + 2]), role, text, "extra"))
    expected = {}
    for conv, turn, role, text, _ in rows:
        expected.setdefault(conv, []).append((turn, role, text))
    expected = {(conv, *direct_repair(turns)) for conv, turns in expected.items()}
    frame = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "")], "conv_id long, turn int, role string, text string, part string")
    repaired = conversation_repair.repaired_conversations(frame, part_turns)
    assert {tuple(r) for r in conversation_repair.conversation_summary(repaired).collect()} == expected
    assert conversation_repair.repaired_conversations(frame.limit(0)).count() == 0


TEXTS = ["One, two. THREE", "one,  two.\nthree", None, "", "<|endoftext|> <|ENDOFTEXT|>", "a\x01b Ünï 12½ don't", "ΣΑΣ 中文 ", "x " * 9000]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts(spark, scratch_dir, name, monkeypatch):
    path = os.path.join(os.path.dirname(packing.word_vocabulary()), name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_file=path).encode
    else:
        tokenizer = Tokenizer.from_file(path)

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False).ids

    texts = [(n, text, n) for n, text in enumerate(TEXTS * 3)]
    expected = sorted((n, len((text or "").encode()), len(encode(text or ""))) for n, text, _ in texts)
    cache = str(scratch_dir / "counts")
    docs = spark.createDataFrame(texts, "doc_id long, text string, digest long")
    assert sorted(map(tuple, token_counts.token_counts(docs.limit(0), path, cache).collect())) == []
    assert sorted(map(tuple, token_counts.token_counts(docs, path, cache).collect())) == expected
    stored = spark.read.parquet(cache).count()
    assert stored <= len(TEXTS)
    # nothing is tokenized again
    assert sorted(map(tuple, token_counts.token_counts(docs, path, cache).collect())) == expected
    assert spark.read.parquet(cache).count() == stored
