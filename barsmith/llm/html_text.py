"""Main text of web pages by tag-path ratios.

Every block of text hangs below a path of tags. Navigation repeats a path with little text
and no punctuation; an article has long, punctuated blocks. Text length and punctuation per
block are summed by path, smoothed along the page, multiplied and compared with a threshold;
the paths above it name the part of the page that holds the article. Article elements are told
apart in the paths, so each is judged by its own text. What follows an article's text inside
its element is scored against it, so that readers' comments go whatever they are called.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from barsmith.llm.common import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code em font i img ins del kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never belong to an article, and words of class, id or role that speak against one.
ASIDE_TAGS = frozenset("head nav footer aside button dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))
PAGE_TAGS = ARTICLE_TAGS | {"html", "body"}  # their names say nothing against the text below them
PART_TAGS = frozenset("div section ul ol".split())  # with a class, they may hold the comments of readers
CLASS = re.compile(r"\bclass\s*=", re.I)
PUNCTUATION = re.compile(r"[^\w\s]")
THRESHOLD = 0.1  # share of the best smoothed score
REPLY_SHARE = 0.3  # of the score of an article's own text


class Block(NamedTuple):
    """A block of text. Elements are named by their place on the page; 0 is none."""

    path: int  # number of its path of tags
    parent: int  # number of the path one element shorter
    text: str
    article: int  # innermost article element around it
    doubt: int  # innermost element around it that is furniture by its name, or a form
    part: int  # innermost element with a class between it and the article element
    end: int  # where it ends on the page


class Element(NamedTuple):
    """An open element, with what it and the elements around it say of the text below."""

    tag: str
    path: int
    parent: int
    aside: bool
    article: int
    doubt: int
    part: int


Outer = dict[int, int]  # from an element to the next one of its kind around it


def text_blocks(page: str) -> tuple[list[Block], Outer, dict[int, Outer]]:
    """Blocks of visible text in page order, and how doubtful elements and the parts of each article are nested.

    Navigation, footers and the like are left out. The time taken does not depend on how deep elements lie.
    """
    blocks: list[Block] = []
    doubts: Outer = {}
    parts: dict[int, Outer] = defaultdict(dict)
    paths: dict[tuple[int, str], int] = {}  # path above and name of the last element, to its number
    stack = [Element("", 0, 0, False, 0, 0, 0)]
    opened: Counter[str] = Counter()
    text_parts: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(text_parts)).split())
        text_parts.clear()
        top = stack[-1]
        if text and not top.aside:
            blocks.append(Block(top.path, top.parent, text, top.article, top.doubt, top.part, at))

    at = 0
    for token in TOKEN.finditer(page):
        text_parts.append(page[at : token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag in INLINE and not (tag == "span" and NAMES.search(token[4])):
            continue
        close_block()
        if token[2]:
            while opened[tag]:
                last = stack.pop().tag
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID:
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack[-1].tag == tag:
                opened[stack.pop().tag] -= 1
            top = stack[-1]
            words = {w for m in NAMES.finditer(token[4]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
            article, doubt, part = top.article, top.doubt, top.part
            if tag in ARTICLE_TAGS:
                article, part = at, 0
            elif article and tag in PART_TAGS and CLASS.search(token[4]):
                parts[article][at], part = part, at
            if tag == "form" or tag not in PAGE_TAGS and words & ASIDE_WORDS:
                doubts[at], doubt = doubt, at
            path = paths.setdefault((top.path, f"{tag} {at}" if tag in ARTICLE_TAGS else tag), len(paths) + 1)
            aside = top.aside or tag in ASIDE_TAGS or tag == "header" and not top.article
            stack.append(Element(tag, path, top.path, aside, article, doubt, part))
            opened[tag] += 1
    text_parts.append(page[at:])
    at = len(page) + 1
    close_block()
    return blocks, doubts, parts


def measures(text: str) -> np.ndarray:
    """Length, punctuation and number of a block, to be summed."""
    return np.array((len(text), len(PUNCTUATION.findall(text)), 1.0))


def path_scores(blocks: list[Block]) -> np.ndarray:
    """Smoothed text length times smoothed punctuation; article elements are smoothed apart."""
    sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for block in blocks:
        sums[block.path] += measures(block.text)
    ratios = np.array([sums[block.path][:2] / sums[block.path][2] for block in blocks]) + (0, 0.1)
    linked = np.array([a.article == b.article for a, b in zip(blocks, blocks[1:])], dtype=bool)[:, None]
    before, after = ratios.copy(), ratios.copy()
    before[1:] = np.where(linked, ratios[:-1], ratios[1:])
    after[:-1] = np.where(linked, ratios[1:], ratios[:-1])
    return ((before + 2 * ratios + after) / 4).prod(axis=1)


def without_furniture(blocks: list[Block], doubts: Outer) -> list[Block]:
    """Blocks outside doubtful elements, and those inside one that turns out to hold the article.

    Such an element holds most of the page's text, the best path score among it, and no article
    element lies elsewhere.
    """
    clear = [block for block in blocks if not block.doubt]
    if len(clear) == len(blocks):
        return blocks
    below = Counter()
    for block in blocks:
        below[block.doubt] += len(block.text)
    for inner in sorted(doubts, reverse=True):  # inner elements start later
        if doubts[inner]:
            below[doubts[inner]] += below[inner]
    most = sum(len(block.text) for block in blocks) / 2
    wide = [block for block in blocks if not block.doubt or below[block.doubt] > most]
    if len(wide) == len(clear):
        return clear
    best = wide[int(path_scores(wide).argmax())]
    elsewhere = not best.article and any(block.article for block in clear)
    return wide if best.doubt and not elsewhere else clear


def without_replies(blocks: list[Block], parts: Outer) -> list[Block]:
    """The blocks of one article element without what readers wrote below it.

    The part with the highest score is the article's own text. A part that starts after its last
    block is left out if its blocks are much shorter and plainer, whatever its class says.
    """
    own: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(3))
    end = {}
    for block in blocks:
        own[block.part] += measures(block.text)
        end[block.part] = block.end

    def score(sums: np.ndarray) -> float:
        return sums[0] / sums[2] * (sums[1] / sums[2] + 0.1)

    main = max(own, key=lambda part: own[part][0] * (own[part][1] + 0.1))
    behind = {0: 0}  # from a part to the outermost part around it that starts after the article's own text
    below: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for part, outer in parts.items():  # outer parts come first
        behind[part] = behind[outer] or (part if part >= end[main] else 0)
        if part in own:
            below[behind[part]] += own[part]
    replies = {part for part, sums in below.items() if part and score(sums) < REPLY_SHARE * score(own[main])}
    return [block for block in blocks if behind[block.part] not in replies]


def main_text(page: str | None) -> str:
    """Article text of a page: its blocks, one per line; empty if there is none."""
    blocks, doubts, parts = text_blocks(page or "")
    blocks = without_furniture(blocks, doubts)
    if not blocks:
        return ""
    score = path_scores(blocks)
    chosen = [blocks[i] for i in np.nonzero(score >= THRESHOLD * score.max())[0]]
    if blocks[int(score.argmax())].article:
        # an article element that passes holds all of its text, headings and short lines included
        articles: dict[int, list[Block]] = {block.article: [] for block in chosen if block.article}
        for block in blocks:
            if block.article in articles:
                articles[block.article].append(block)
        kept = [block for article, own in articles.items() for block in without_replies(own, parts[article])]
        return "\n".join(block.text for block in sorted(kept, key=lambda block: block.end))
    paths, parents = {block.path for block in chosen}, {block.parent for block in chosen}
    return "\n".join(block.text for block in blocks if block.path in paths or block.parent in parents)


def extract(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``; null and empty pages have an empty text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract(read_table(spark, folder, "pages"))
