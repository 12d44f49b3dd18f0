"""Main text of web pages by line-block distribution.

Markup is stripped to one line per block.  Where the text of a few neighbouring
lines adds up (a surge) there is main text, which reaches back and on to where a
whole window is empty (a dive).  Elements that announce themselves as menus,
sidebars or comments leave empty lines, and so do the bounds of an article.
Adverts, notices and forms leave nothing, since the text goes on after them.  The
more of a page's text is in marked articles, the less text there makes a surge.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.tables import read_table

WINDOW_LINES = 3
# A surge holds at least this share of the page's fullest window.
MIN_SHARE = 0.2

PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg(?![^>]*/>)|iframe|object|title|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE = frozenset("head nav header footer aside form button select dialog menu".split())
ARTICLE = frozenset(("article", "main"))
# Of those, the ones that divide a page; the others may stand in the middle of a text.
DIVIDING = frozenset("head nav header footer menu".split())
DIVIDING_NAMES = "sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|comments?|replies|respond|disqus"
EMBEDDED_NAMES = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|popup|modal|related|share|sharing|social|widget")


def _named(names: str) -> re.Pattern:
    """Finds one of the names as a word of a class, id or role."""
    return re.compile(rf"""\b(?:class|id|role)\s*=\s*(?:"[^"]*?|'[^']*?|)(?<![a-z])(?:{names})(?![a-z])""", re.I)


NAMED, DIVIDES = _named(f"{EMBEDDED_NAMES}|{DIVIDING_NAMES}"), _named(DIVIDING_NAMES)
COMMENTS = _named("comments?|replies|respond|disqus")
# An element is no boilerplate, whatever its name, if it holds so many times the text beside it.
WRAPPER_TIMES = 5


def lines_of(page: str, wrappers: frozenset[int] = frozenset()) -> list[tuple[str, int, bool]]:
    """Lines as (text, characters outside links, inside an article).

    ``wrappers`` are places of elements whose names do not count: where an element
    left out for its name alone turns out to hold nearly all text of the page, the
    lines are taken again with it.

    Character references are decoded after the markup is gone, so an escaped tag
    stays text.  A boilerplate element ends at its own end tag or where an article
    begins.  A dividing one and the bounds of an article leave a window of empty lines.
    """
    lines: list[tuple[str, int, bool]] = []
    text: list[str] = []
    linked: list[str] = []
    article = link = depth = 0
    skipping, at = "", 0
    hidden: dict[int, int] = {}  # characters of each element left out for its name
    inside = -1

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            lines.append((joined, len(joined) - len(" ".join(html.unescape("".join(linked)).split())), article > 0))
        text.clear()
        linked.clear()

    def add(piece: str) -> None:
        if piece and skipping:
            if inside >= 0 and not link:
                hidden[inside] = hidden.get(inside, 0) + len(piece.strip())
        elif piece:
            text.append(piece)
            if link:
                linked.append(piece)

    for m in PIECES.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        closing = bool(m[2])
        by_name = m.start() not in wrappers and bool(m[4]) and bool(NAMED.search(m[4]))
        own = name not in EMPTY and not closing and (name in BOILERPLATE or by_name)
        begins = name in ARTICLE and not closing and not own
        if skipping and not begins:
            if name == "a":
                link = int(not closing)
            if name == skipping:
                depth += -1 if closing else 1
                skipping = skipping if depth else ""
            continue
        if own and name not in ("body", "html"):
            flush()
            if name in DIVIDING or m[4] and DIVIDES.search(m[4]):
                lines.extend([("", 0, False)] * WINDOW_LINES)
            skipping, depth, link = name, 1, 0
            inside = -1 if name in BOILERPLATE or COMMENTS.search(m[4]) else m.start()
            continue
        if begins:
            skipping = ""
        if name == "a":
            link = int(not closing)
        if name not in INLINE:
            flush()
            link = 0
        if name in ARTICLE:
            lines.extend([("", 0, False)] * WINDOW_LINES)
            article = max(0, article + (-1 if closing else 1))
    add(page[at:])
    flush()
    fullest = max(hidden, key=hidden.get, default=-1)
    if fullest >= 0 and hidden[fullest] > WRAPPER_TIMES * max(1, sum(size for _, size, _ in lines)):
        return lines_of(page, wrappers | {fullest})
    return lines


def main_text(page: str | None) -> str:
    """The main text in page order, white space reduced to single blanks; empty if there is none."""
    lines = lines_of(page or "")
    sizes = [len(text) if inside else size for text, size, inside in lines]
    windows = [sum(sizes[k:k + WINDOW_LINES]) for k in range(len(sizes))]
    limit = MIN_SHARE * max(windows, default=0)
    outside = sum(size for size, line in zip(sizes, lines) if not line[2]) / max(1, sum(sizes))
    kept, k = [], 0
    while k < len(lines):
        if not sizes[k] or windows[k] < limit * (outside if lines[k][2] else 1):
            k += 1
            continue
        # Lines before the surge belong to it unless they are mostly links.
        while k and 2 * sizes[k - 1] > len(lines[k - 1][0]):
            k -= 1
        while k < len(lines) and windows[k]:
            if sizes[k]:
                kept.append(lines[k][0])
            k += 1
    return " ".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page row; NULL and textless pages give ''."""
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    texts = pages.select("page_id", "url", extracted("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract(read_table(spark, folder, "pages"))
