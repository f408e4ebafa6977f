"""Corpus operators against direct versions, on small made-up texts with odd rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest
from barsmith.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    html_text,
    language_id,
    line_dedup,
    packing,
    quality,
    repeated_text,
    simhash_dedup,
)
from pyspark.sql import functions as F

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string"


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def made_up_texts() -> list[tuple[int, str | None]]:
    """Texts stitched from shared lines, with null, empty, blank, repeated and long ones."""
    draw = random.Random(3)
    words = ["ash", "Birch", "élan", "oak", "fir", "yew", "Ulme", "elm.", "42", "the", "of", "and"]
    lines = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 30))) for _ in range(40)]
    docs = [(n, "\n".join(draw.choice(lines) for _ in range(draw.randint(1, 12)))) for n in range(150)]
    docs += [(200, None), (201, ""), (202, " \n "), (203, docs[0][1]), (204, docs[0][1].swapcase()), (205, None)]
    return docs + [(206, "\n".join(lines * 30)), (207, "the " * 500), (208, "one"), (209, "ÉLAN"), (210, "élan")]


@pytest.fixture(scope="module")
def docs(spark):
    # extra columns carry names that the operators use themselves
    rows = [(i, t, "x", i, "y") for i, t in made_up_texts()]
    return spark.createDataFrame(rows, SCHEMA + ", item string, component_id long, lines string").repartition(3)


def rows_of(frame) -> dict:
    return {r[0]: tuple(r) for r in frame.collect()}


def test_exact_duplicates(docs):
    con = duckdb.connect()
    table = docs.select("doc_id", "text").toPandas()
    con.register("documents", table)
    assert rows_of(exact_dedup.exact_duplicates(docs)) == {r[0]: r for r in con.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()}


def test_near_duplicates_are_the_linked_groups(docs):
    prints = {i: simhash_dedup.fingerprint(t) for i, t in made_up_texts()}
    group = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = simhash_dedup.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in found} == {i: p & (1 << 64) - 1 for i, p in prints.items()}


@pytest.mark.parametrize("bits", [(0, 1, 2), (5, 40, 41), (33, 34, 63)])
def test_three_differing_bits_are_found_wherever_they_lie(spark, bits):
    base = 0x0123456789ABCDEF
    other = base ^ sum(1 << b for b in bits)
    other -= (other >> 63) << 64
    frame = spark.createDataFrame([(base,), (other,)], "fp long")
    assert [set(r) for r in simhash_dedup.close_pairs(frame).collect()][:1] == [{base, other}]


def test_pair_search_is_not_broadcast(spark):
    """Its sides look as small as the fingerprints, but hold dozens of rows for each."""
    pairs = simhash_dedup.close_pairs(spark.range(1000).select(F.xxhash64("id").alias("fp")))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_contamination_counts_every_matched_word(spark, docs):
    texts = [t for t in made_up_texts() if t[0] != 206]  # a dozen words fit nearly anywhere in so long a text
    docs = docs.where("doc_id <> 206")
    items = [(1, texts[9][1][:300]), (2, "the the"), (3, None), (4, "?!"), (None, "elm"), (2, "the the")]
    items += [(10 + n, texts[n][1]) for n in range(5)]
    runs = defaultdict(set)
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        size = min(13, len(words))
        for s in range(len(words) - size + 1 if words else 0):
            runs[tuple(words[s : s + size])] |= {str(item)} - {"None"}
    want = {}
    for doc_id, text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        hit, ids = set(), set()
        for size in {len(r) for r in runs}:
            for s in range(len(words) - size + 1):
                if tuple(words[s : s + size]) in runs:
                    hit |= set(range(s, s + size))
                    ids |= runs[tuple(words[s : s + size])]
        dirty = bool(hit) and 20 * len(hit) >= len(words)
        want[doc_id] = (doc_id, len(words), len(hit), len(ids), sha(",".join(sorted(ids))), dirty)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert rows_of(decontamination.contamination(docs, benchmark)) == want
    left = decontamination.without_benchmark(docs, benchmark)
    assert left.columns == docs.columns and {r[0] for r in left.collect()} == {i for i, r in want.items() if not r[5]}


def test_proximity_matches_allow_a_missing_word(spark):
    words = [f"w{n}" for n in range(40)]
    frame = spark.createDataFrame([(1, " ".join(words[:20] + words[21:])), (2, "w3 other words w4")], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.proximity_matches(frame, benchmark, slop=1).collect()} == {1}


def test_later_copies_of_passages_lose_their_lines(docs):
    least, first = 50, {}
    sequences = []
    for doc_id, text in sorted(made_up_texts(), key=lambda d: d[0]):
        lines = (text or "").split("\n")
        sequences.append((doc_id, text, lines, [n for n, line in enumerate(lines) if line.split()]))

    def long_runs(lines, places):
        for a in range(len(places)):
            words = 0
            for b in range(a, min(len(places), a + 110)):
                words += len(lines[places[b]].split())
                if words >= least:
                    yield a, b, tuple(lines[p].strip() for p in places[a : b + 1])

    sequences = [s for s in sequences if s[0] != 206]  # too long for this direct version
    for doc_id, _, lines, places in sequences:
        for a, _, run in long_runs(lines, places):
            first.setdefault(run, (doc_id, a))
    found = rows_of(line_dedup.without_repeated_lines(docs.where("doc_id <> 206"), least).select("doc_id", "n_removed", "text"))
    for doc_id, text, lines, places in sequences:
        gone = set()
        for a, b, run in long_runs(lines, places):
            if first[run] < (doc_id, a):
                gone |= set(range(places[a], places[b] + 1))
        kept = "\n".join(line for n, line in enumerate(lines) if n not in gone) if gone else text
        assert found[doc_id] == (doc_id, len(gone), kept)


@pytest.mark.parametrize("gathered", [1000, 2, 1])
@pytest.mark.parametrize("size", [40, 61])
def test_repeated_bytes_are_removed_exactly(docs, monkeypatch, size, gathered):
    """No more than ``gathered`` texts around one anchor are ever compared in memory."""
    compare = repeated_text.shared_extents

    def bounded(members, size):
        assert len(members) <= gathered
        return compare(members, size)

    monkeypatch.setattr(repeated_text, "shared_extents", bounded)
    monkeypatch.setattr(repeated_text, "GATHERED", gathered, raising=False)
    texts = {i: (t or "").encode() for i, t in made_up_texts()}
    seen = Counter(t[s : s + size] for t in texts.values() for s in range(len(t) - size + 1))
    found = repeated_text.without_repeats(docs, size).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        gone = bytearray(len(text))
        for s in range(len(text) - size + 1):
            if seen[text[s : s + size]] > 1:
                gone[s : s + size] = b"\1" * size
        assert bytes(row["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
        assert (row["n_removed"], row["n_spans"]) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_packing_holds_every_token_once(docs):
    tokenizer = packing.Tokenizer.from_file(packing.word_vocabulary())
    pieces = packing.packed(docs, packing.word_vocabulary(), window=1024).collect()
    ids, fill = defaultdict(bytes), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert len(ids[p["doc_id"]]) == 4 * p["start"]
        ids[p["doc_id"]] += bytes(p["ids"])
    for doc_id, text in made_up_texts():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert packing.np.frombuffer(ids[doc_id], dtype="<u4").tolist() == want
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == fill[p["sequence_id"]]
        fill[p["sequence_id"]] += p["length"]
    assert max(fill.values()) <= 1024
    assert sum(1024 - n for n in fill.values() if n & (n - 1)) < 0.03 * sum(fill.values())


def test_word_cache_equals_the_tokenizer():
    tokenizer = packing.Tokenizer.from_file(packing.word_vocabulary())
    words = packing.WordTokens(tokenizer)
    for text in ["It's ΑΣ ΑΣ.", "a\tb c 12½ ²x", "<|endoftext|> x", "été İx ǅ", "  two  blanks ", "日本語 text!?\nNo.", "_a_b"]:
        assert b"".join(words.sentences(text)) == words.encode(text), text


def test_chat_examples_read_back(spark):
    control = ["</s>[INST] ok [/INST]", "<|user|>", "<\\/s>", "[[INST]", "a<", None, "", "</s></s>\\"]  # made up to test escaping
    turns = [(1, n, "assistant" if n % 2 else "user", t) for n, t in enumerate(control)]
    turns += [(2, 0, "us|er\\!", "only a question"), (3, 0, None, None), (3, 0, "assistant", "b"), (3, 0, "assistant", "a")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat_format.training_examples(frame)
    assert examples.where("conv_id = 1 and loss_start is not null").count() == 4
    found = {r["conv_id"]: r for r in chat_format.read_back(examples).collect()}
    for conv in (1, 2, 3):
        own = sorted((n, r or "", t or "") for c, n, r, t in turns if c == conv)
        loss = "".join(t for _, r, t in own if r == "assistant")
        row = found[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(loss))
        assert (row["turns_sha256"], row["loss_sha256"]) == (sha("".join(f"{r}\n{t}\n" for _, r, t in own)), sha(loss))


def test_html_main_text():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Home</li></ul></nav><header>Site</header>"
        "<div class='cookie notice'>We use cookies, really.</div><article><header><h1>Title</h1></header><p>First &amp; <b>bold</b>\n text, here.<p>Second."
        "<aside>Related things.</aside><script>var a='</p>';</script><!-- x > y --></article><div id='comments'>Nice, very nice.</div>"
        "<footer>&copy; Someone</footer></body></html>"
    )
    assert html_text.main_text(page) == "Title\nFirst & bold text, here.\nSecond."
    assert html_text.main_text("<div><ul><li>A</li><li>B</li></ul><div><p>Long text, with signs, and so on.</p><p>More, as well.</p></div></div>") == (
        "Long text, with signs, and so on.\nMore, as well."
    )
    assert [html_text.main_text(t) for t in (None, "", "<nav>a</nav>", "<p", "plain &lt;b&gt;")] == ["", "", "", "", "plain <b>"]


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><nav>Home</nav><div>{}</div></body>",
        "<article class='post comments-open'>{}</article><div id='comments'>Nice, very nice.</div>",
        "<form id='page'><nav>Home</nav><div>{}</div><div class='ad'>Buy, now.</div></form><footer>Someone</footer>",
        "<div class='wrap no-banner'><article>{}</article><div class='sidebar'>Hey, you.</div></div>",
        "<article>{}</article><div id='comments'><p>" + "Nice, really, very nice. " * 20 + "</p></div>",
    ],
)
def test_names_around_the_article_do_not_remove_it(page):
    text = "<p>Long text, with signs, and so on.</p><p>More, as well, and more.</p>"
    assert html_text.main_text(page.format(text)) == "Long text, with signs, and so on.\nMore, as well, and more."


def test_html_teasers_beside_the_article_are_left_out():
    article = "<article><h1>Title</h1>" + "<p>Long text, with signs, and so on; it goes on, and on.</p>" * 2 + "</article>"
    found = html_text.main_text(f"<main>{article}<article><h2>Other</h2><p>Short one</p></article></main>")
    assert found.split("\n") == ["Title"] + ["Long text, with signs, and so on; it goes on, and on."] * 2


@pytest.mark.parametrize("name", ["user-replies", "zq17"])
def test_html_replies_below_the_article_go_whatever_their_name(name):
    """The replies are made up for the test."""
    text = "<p>Long text, with signs, and so on; it goes on, and on.</p>" * 3
    replies = f"<div class='{name}'><h3>Two replies</h3><div class='r'><p>Nice, very nice.</p></div><div class='r'><p>Agreed.</p></div></div>"
    end = "<div class='end'><p>To conclude, this part is as long, and has as many signs.</p></div><ul><li>One</li></ul>"
    want = ["Long text, with signs, and so on; it goes on, and on."] * 3
    assert html_text.main_text(f"<article>{text}{replies}</article>").split("\n") == want
    assert html_text.main_text(f"<article><div class='body'>{text}</div>{replies}</article>").split("\n") == want
    assert html_text.main_text(f"<article>{text}{end}</article>").split("\n")[3:] == [
        "To conclude, this part is as long, and has as many signs.", "One"
    ]


def test_html_unclosed_elements_stay_cheap():
    """Each of the elements lies in all before it, so storing whole paths would take 20,000 times 20,000 names."""
    blocks, _, _ = html_text.text_blocks("".join(f"<div class='ad x'>text {n}, more" for n in range(20_000)))
    assert len(blocks) == 20_000 and {type(block.path) for block in blocks} == {int}
    assert len(html_text.main_text("".join(f"<div>text {n}, more" for n in range(20_000))).split("\n")) == 20_000


def test_lines_with_colliding_hashes_stay(spark, monkeypatch):
    """The names of all runs are made the same."""
    monkeypatch.setattr(line_dedup, "name_of", lambda *parts: F.lit(0).cast("long"))
    texts = [(n, f"line {n} of some words\nand another one {n}") for n in range(20)] + [(20, "line 3 of some words\nand another one 3")]
    left = rows_of(line_dedup.without_repeated_lines(spark.createDataFrame(texts, SCHEMA), 5).select("doc_id", "n_removed"))
    assert {doc: n for doc, (_, n) in left.items()} == {n: 2 * (n == 20) for n in range(21)}


def test_language_backs_off_to_character_grams(spark):
    rows = [(n, t, lang) for n in range(30) for t, lang in ((f"the thing is nothing {n}", "en"), (f"der schöne schein {n}", "de"))]
    frame = spark.createDataFrame(rows + [(99, None, "en"), (99, "no label", None)], SCHEMA + ", lang string")
    model = language_id.train(frame)
    assert [model.predict(t)[0] for t in ("something", "schönheit", "the", None, "12 ½ !", "")] == ["en", "de", "en", "und", "und", "und"]
    assert language_id.train(frame.where("false")).predict("text") == ("und", 0.0)


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the thing", None), (2, "日本語", None), (3, None, None), (4, "12 ½ !", None), (5, "", None)]
    frame = spark.createDataFrame(rows, SCHEMA + ", lang string")
    assert {r["doc_id"] for r in language_id.with_known_language(frame).collect()} == {1, 2}
    found = rows_of(language_id.identify(frame, language_id.train(frame)))
    assert {i: r[1] for i, r in found.items()} == {1: None, 2: None, 3: "und", 4: "und", 5: "und"}


def test_rare_language_is_learned(spark):
    draw = random.Random(8)
    sounds = {"a": ["ka", "ro", "mi"], "b": ["pel", "dus", "ent"], "rare": ["qua", "zyx", "oo"]}  # made-up languages

    def text(lang):
        return " ".join("".join(draw.choices(sounds[lang], k=draw.randint(1, 3))) for _ in range(12))

    rows = [(n, text(lang), lang) for n, lang in enumerate(["a"] * 3000 + ["b"] * 3000 + ["rare"] * 20)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=30)
    assert [model.predict(text(lang))[0] for lang in sounds for _ in range(20)] == [lang for lang in sounds for _ in range(20)]


def test_language_on_documents_kept_from_training(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = language_id.document_languages(spark, folder).where("held_out").join(language_id.read_table(spark, folder, "documents"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()


def test_quality_on_documents_kept_from_training(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = quality.read_table(spark, folder, "labels").select("doc_id", "quality")
    found = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.95
    good, bad = found["score"][found["quality"] == 1], found["score"][found["quality"] == 0]
    assert (good.to_numpy()[:, None] > bad.to_numpy()).mean() > 0.95


def test_quality_scores_odd_texts(docs):
    scores = rows_of(quality.score(docs, quality.ByteNetwork()))
    assert len(scores) == len(made_up_texts()) and all(0 <= s[1] <= 1 for s in scores.values())
    assert scores[200][1] == scores[201][1]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        exact_dedup.exact_duplicates(empty), simhash_dedup.near_duplicates(empty), line_dedup.without_repeated_lines(empty),
        decontamination.contamination(empty, benchmark), repeated_text.without_repeats(empty), packing.packed(empty, packing.word_vocabulary()),
    ]
    assert [r.count() for r in results] == [0] * len(results)
