"""The main text of web pages by composite text density.

Every element of a page gets a density: its characters for each tag inside it,
lowered by the share of text in links. Paragraph-like children make an element
dense in sum, and the element whose children's densities sum highest holds the
core of the article. The choice climbs from there as long as the parents are no
thinner than the body itself. The lowest density on the rest of the way up to the
body is what every other part of the page must reach to belong to the article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.sources.tables import read_table

#: Comments, elements without text of the page, and tags. As in browsers, a quote opens a value only after ``=``.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*>|\Z)"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>""", re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u var wbr".split())
#: Elements that rarely belong to an article, and whole names in class, id or role that mark such parts.
OUTSIDE = frozenset("head nav footer aside form button select iframe svg dialog".split())
OUTSIDE_NAMES = re.compile(r"""ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|menu|nav|navbar"""
                           r"""|navigation|newsletter|notice|promo|related|share|sidebar|sponsor\w*|(?:site|page|main)-(?:footer|menu|nav|navigation)"""
                           r"""|ad-(?:banner|slot|unit)|comments?-(?:area|list|section)|(?:cookie|consent)-(?:banner|notice)|related-(?:articles|posts)""", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""")
#: Elements that never hold an article.
CONTROLS = frozenset("button select iframe svg".split())
#: Elements that a new one of the same kind closes.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text, however short.
PROSE = HEADINGS | frozenset("p blockquote pre ul ol dl table figure".split())
SPACE = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "parent", "children", "marked", "outside", "own_chars", "own_tags", "plain",
                 "chars", "tags", "link_chars", "link_tags", "first", "last")

    def __init__(self, tag: str, parent: Element | None, marked: bool, first: int):
        self.tag, self.parent, self.marked, self.first, self.last = tag, parent, marked, first, first
        self.children: list[Element] = []
        self.outside = self.own_chars = self.own_tags = self.plain = self.chars = self.tags = self.link_chars = self.link_tags = 0
        if parent:
            parent.children.append(self)


def is_marked(tag: str, attributes: str | None) -> bool:
    """Whether an element's kind or one of its names says that it is no part of an article."""
    return tag in OUTSIDE or bool(attributes) and any(
        OUTSIDE_NAMES.fullmatch(name) for key, value in ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id", "role")
        for name in value.strip("\"'").split())


def parse(html: str) -> tuple[list[Element], list[str]]:
    """All elements in page order, the root first, and the texts they span.

    Block elements leave a space in the texts, inline ones do not. Unclosed
    elements end with their parent.
    """
    here = root = Element("body", None, False, 0)
    elements, texts, at = [root], [], 0

    def say(text: str) -> None:
        if text:
            texts.append(text := unescape(text))
            here.own_chars += len(text) - text.count(" ")

    def close(element: Element) -> Element:
        nonlocal here
        while here is not element.parent:
            here.last = len(texts)
            here = here.parent
        return here

    for m in TOKEN.finditer(html):
        say(html[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in INLINE:
            texts.append(" ")
        if tag in ("html", "body"):
            continue
        if m[2]:
            open_one = here
            while open_one is not root and open_one.tag != tag:
                open_one = open_one.parent
            if open_one is not root:
                close(open_one)
            continue
        if tag in VOID:
            here.own_tags += 1
            continue
        if tag in CLOSED_BY_NEXT:
            open_one = here
            while open_one.tag in INLINE:
                open_one = open_one.parent
            if open_one.tag == tag:
                close(open_one)
        inside = here
        marked = is_marked(tag, m[4])
        if tag == "header" and not marked:  # an article's own header holds its title
            while inside is not root and inside.tag not in ("article", "main"):
                inside = inside.parent
            marked = inside is root
        here = Element(tag, here, marked, len(texts))
        elements.append(here)
    say(html[at:])
    while here:
        here.last = len(texts)
        here = here.parent
    return elements, texts


def add_up(elements: list[Element]) -> None:
    """Totals of every element over what it holds, without marked parts; ``outside`` counts the marks on and above it."""
    for e in elements:  # parents come before their children
        e.outside = e.marked + (e.parent.outside if e.parent else 0)
        e.chars, e.tags, e.link_chars, e.link_tags = e.own_chars, e.own_tags, 0, 0
    for e in reversed(elements[1:]):
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if not e.marked:
            up = e.parent
            up.chars += e.chars
            up.tags += e.tags + 1
            up.link_chars += e.link_chars
            up.link_tags += e.link_tags


def unmark_article(elements: list[Element]) -> None:
    """Take the marks off elements that hold the article or most of the page's plain text, and add up anew.

    Next to an article of its own, a page's longer comments stay marked.
    """
    for e in reversed(elements):
        e.plain = 0 if e.tag == "a" or e.tag in CONTROLS else e.plain + e.own_chars
        if e.parent:
            e.parent.plain += e.plain
    add_up(elements)
    body = elements[0]
    articles = [e for e in elements if e.tag in ("article", "main") and e.plain]
    first = min(articles, key=lambda e: (e.outside, -e.plain), default=None)
    if first and first.outside and first.plain >= body.chars - body.link_chars:
        holder = first
        while holder:
            holder.marked = False
            holder = holder.parent
        add_up(elements)
    own_article = first and not first.outside
    holders = [e for e in elements if e.marked and e.plain > body.plain / 2 and (e.tag == "form" or not own_article)]
    if holders:
        for e in holders:
            e.marked = False
        add_up(elements)


def density(e: Element, link_share: float) -> float:
    """Characters for each tag, scaled down the more of the text and tags are links."""
    if not e.chars:
        return 0.0
    tags, link_tags = max(e.tags, 1), max(e.link_tags, 1)
    plain = max(e.chars - e.link_chars, 1)
    base = math.log(e.chars / plain * e.link_chars + link_share * e.chars + math.e)
    value = e.chars / max(e.link_chars, 1) * tags / link_tags
    return e.chars / tags * max(math.log(max(value, 1.0)) / max(math.log(base + 1), 1.0), 0.01)


def parts(e: Element, texts: list[str], way: set[int]) -> list[Element]:
    """The blocks directly inside an element; text and inline elements between two of them form one more.

    Elements on the ``way`` (their ids) to the core of the article count as blocks.
    """
    found, at, inline = [], e.first, []

    def run(end: int) -> None:
        if n := sum(len(t) - t.count(" ") for t in texts[at:end]):
            block = Element("", None, False, at)
            block.last, block.chars, block.tags = end, n, sum(c.tags + 1 for c in inline)
            block.link_chars, block.link_tags = sum(c.link_chars for c in inline), sum(c.link_tags for c in inline)
            found.append(block)
        inline.clear()

    for c in e.children:
        if c.outside:
            continue
        if c.tag in INLINE and id(c) not in way:
            inline.append(c)
        else:
            run(c.first)
            found.append(c)
            at = c.last
    run(e.last)
    return found


def article_parts(best: Element, body: Element, texts: list[str], link_share: float) -> list[Element]:
    """``best`` and all other parts of the page that are as dense as the way from it to the body, in page order.

    The density of a text without links grows with its length, so a short part
    without links may also reach the characters for each tag of that way. Short
    running text and headings stay where they stand between such parts, and the
    title and what leads from it to the first of them stay too.
    """
    way = [best]
    while way[-1] is not body:
        way.append(way[-1].parent)
    least = min(density(e, link_share) for e in way)
    least_plain = min(e.chars / max(e.tags, 1) for e in way)
    on_it, above = {id(e) for e in way}, {id(e) for e in way[1:]}
    seen: list[tuple[Element, bool]] = []  # parts that are dense enough, and short ones that may stay
    open_parts = [(body, True)]
    while open_parts:
        e, on_way = open_parts.pop()
        if id(e) in above:
            open_parts += [(c, True) for c in reversed(parts(e, texts, on_it))]
        elif e is best or (density(e, link_share) >= least or (
                on_way and not e.link_chars and e.chars / max(e.tags, 1) >= least_plain)):
            seen.append((e, True))
        elif e.tag == "h1" or on_way and e.tag in PROSE and (e.tag in HEADINGS or not e.link_chars):
            seen.append((e, False))
        elif e.children:
            open_parts += [(c, False) for c in reversed(parts(e, texts, on_it))]
    dense = [i for i, (_, enough) in enumerate(seen) if enough]
    title = max((i for i in range(dense[0]) if seen[i][0].tag == "h1"), default=0)
    return [e for e, _ in seen[title:dense[-1] + 1]]


def main_text(html: str) -> str:
    """The article of a page as plain text, blocks joined by single spaces.

    Markup may be broken or missing: text without any tags is all article.
    Empty pages give an empty text.
    """
    elements, texts = parse(html)
    unmark_article(elements)
    for e in elements:
        if e.marked and e.outside == 1:
            texts[e.first:e.last] = [""] * (e.last - e.first)
    body = elements[0]
    link_share = body.link_chars / max(body.chars, 1)
    dense = {id(e): density(e, link_share) for e in elements if not e.outside}
    best = max((e for e in elements if not e.outside), key=lambda e: sum(dense.get(id(c), 0.0) for c in e.children))
    while best.parent and (best.parent is not body) and dense[id(best.parent)] >= dense[id(body)]:
        best = best.parent
    kept = article_parts(best, body, texts, link_share)
    return SPACE.sub(" ", " ".join("".join(texts[e.first:e.last]) for e in kept)).strip()


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with html) with the column ``text``; a column of that name is replaced."""
    pages = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [n for n in batch.schema.names if n != "html"]
            text = pa.array([main_text(h or "") for h in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in others), text], names=[*others, "text"])
    return pages.mapInArrow(run, pages.drop("html").withColumn("text", F.lit("")).schema)


def extracted_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
