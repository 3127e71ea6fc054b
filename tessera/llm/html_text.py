"""The main text of web pages, by rules on blocks in two passes.

A page is cut into blocks of text at its block elements. The first pass decides
clear cases: blocks in menus, footers, adverts, forms or comments and blocks made of
links are boilerplate; long blocks, and those with many stop words, are text.
Short blocks that could be either take the label of the nearest decided block of the
same article in the second pass, and are text if there is none.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_columns
from tessera.sources.tables import read_table

#: Frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be by for from in is it of on or that the this to was with "
    "au dans de des du en est et la le les ou par pas pour que qui sur un une "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "con del el es las lo los no para por que se su una y".split()
)

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|title|textarea|select|button|svg|iframe|object|math"
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
#: Elements that can lose their end tag; a new block ends them.
UNCLOSED = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 hr tr td th thead tbody tfoot".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog fieldset".split())
#: Parts of class, id and role values that mark boilerplate.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disclaimer disqus footer gdpr menu modal nav navbar navigation newsletter "
    "notice notification pager pagination popup promo promotion related reply replies search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)

#: Of these, the ones for things besides the article that often are articles themselves, such as comments and teasers.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising comment comments disqus promo promotion related replies reply "
    "sponsor sponsored".split()
)
ARTICLES = frozenset(("article", "main"))

MOST_LINKS = 0.5
LONG = 70
LEAST_STOP_WORDS = 0.2

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][a-z0-9]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


@dataclass
class Block:
    text: str
    links: float
    boilerplate: bool
    article: int


@dataclass(slots=True)
class Element:
    """An open block element: whether its name or class marks boilerplate, and the number of its article."""

    name: str
    outer: Element | None = None
    named: bool = False
    marks: frozenset[str] | set[str] = frozenset()
    article: int = 0
    holds_article: bool = False
    boilerplate: bool = False


def _mark_boilerplate(elements: list[Element], beside: frozenset[str]) -> bool:
    """Decide which elements are boilerplate; whether an article is left.

    Class words play no part for articles and what holds them, except those in ``beside``.
    """
    for e in elements:
        marks = e.marks & beside if e.holds_article else e.marks
        e.boilerplate = e.named or bool(marks) or (e.outer is not None and e.outer.boilerplate)
    return any(e.name in ARTICLES and not e.boilerplate for e in elements)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, with their share of link text and where they stand."""
    found: list[tuple[str, float, Element]] = []
    inside = [Element("")]
    elements = inside[:]
    parts: list[str] = []
    linked = articles = 0
    in_link = False

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += in_link * len(text)

    def close() -> None:
        nonlocal linked
        raw = "".join(parts)
        if text := " ".join(unescape(raw).split()):
            found.append((text, linked / len(raw), inside[-1]))
        parts.clear()
        linked = 0

    html, at = html or "", 0
    for tag in _TAG.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        close()
        if name in UNCLOSED:
            continue
        if tag[2]:
            if any(name == e.name for e in inside):
                while inside.pop().name != name:
                    pass
            continue
        outer = inside[-1]
        article = outer.article
        if name in ARTICLES:
            if not article and not any(e.named for e in inside):
                articles += 1
                article = articles
            e = outer
            while e and not e.holds_article:
                e.holds_article = True
                e = e.outer
        marks = {part for value in _NAMES.findall(tag[4]) for part in re.split("[^a-z]+", value.lower())} & MARKS
        named = name in BOILERPLATE or name == "header" and not article
        element = Element(name, outer, named, marks if name not in ("html", "body") else frozenset(), article, name in ARTICLES)
        inside.append(element)
        elements.append(element)
    add(html[at:] if not html[at:].startswith("<") else "")
    close()
    # if all articles stand in comments or the like by their class words, these words mean something else
    if not _mark_boilerplate(elements, BESIDE):
        _mark_boilerplate(elements, frozenset())
    return [Block(text, links, e.boilerplate, e.article) for text, links, e in found]


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that are text, in order."""
    has_article = any(b.article and not b.boilerplate for b in blocks)
    labels: list[bool | None] = []
    for b in blocks:
        words = b.text.lower().split()
        usual = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
        if b.boilerplate or (has_article and not b.article) or (b.links > MOST_LINKS and not (b.article and len(b.text) >= LONG)):
            labels.append(False)
        elif len(b.text) >= LONG and (b.article or usual >= LEAST_STOP_WORDS):
            labels.append(True)
        else:
            labels.append(None)

    near = [(label, len(blocks)) for label in labels]
    for order in (range(len(blocks)), reversed(range(len(blocks)))):
        # the last decided block of each article; menus and the like say nothing about what stands beside them
        last: dict[int, int] = {}
        for i in order:
            article = blocks[i].article
            if labels[i] is None and article in last:
                j = last[article]
                near[i] = min(near[i], (labels[j], abs(i - j)), key=lambda x: (x[1], not x[0]))
            elif labels[i] is not None and not blocks[i].boilerplate:
                last[article] = i
    return [b for b, (label, _) in zip(blocks, near, strict=True) if label is not False]


def extract_text(df: DataFrame, html: str = "html") -> DataFrame:
    """``df`` with the column ``main_text`` in place of ``html``: the main text's blocks, one to a line.

    Character references are decoded and white space in a block becomes one space. Null and empty pages have an empty text.
    """
    kept = [c for c in df.columns if c != html]

    def start():
        return lambda pages, *rest: (["\n".join(b.text for b in main_blocks(page_blocks(p))) for p in pages], *rest)

    schema = ", ".join(["main_text string", *(f"`{n}` {k}" for n, k in df.select(*kept).dtypes)])
    return map_columns(df.select(html, *kept), schema, start)


def page_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )
