"""The main text of web pages, by composite text density.

Every element gets a density: its characters for each tag in it, lowered as more of
them are links. Content is where densities add up: the element whose children have
the greatest sum is taken, and its path to ``body`` gives the threshold, the least
density on it, above which other elements count as content too (Sun, Song and Liao,
"DOM Based Content Extraction via Text Density"). An ``article`` or ``main`` that holds
the greatest sum is taken whole, and so are the blocks around an element in neither.

Scripts and controls are never text. Menus, forms, adverts and the like, known by their
tag, role or name, count in the densities but are left out of the result. Layouts use
such names for wrappers too, so one that holds an ``article`` or ``main`` can still be
chosen by density, and so can one with most of the page's unlinked text, unless an
``article`` or ``main`` stands apart from it: short articles have longer footers. Pages are read with the standard library's tokenizer;
null, empty and unfinished pages are fine.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorlake.llm.common import read

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
NO_TEXT = frozenset(
    "annotation audio button canvas datalist head iframe input label noscript object select script style svg template textarea title "
    "video".split()
)
# Other elements without text end where an element around them does, and the first of these at the latest where a paragraph starts.
KEPT_CLOSED = frozenset("iframe object select template".split())
CONTROLS = frozenset("button label".split())
PARAGRAPHS = frozenset("article blockquote h1 h2 h3 h4 h5 h6 main ol p pre section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
LEFT_OUT = frozenset("aside dialog footer form menu nav".split())
# Left out unless they belong to an article, where a header holds the title.
LEFT_OUT_OUTSIDE = frozenset(["header"])
LEFT_OUT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Whole class names and ids: "has-sidebar" and "comments-open" say something about the page around them.
LEFT_OUT_NAMES = re.compile(
    r"(?:(?:site|page|main|top|primary|secondary|left|right)[_-]?)?"
    r"(?:ads?|advert\w*|banners?|breadcrumbs?|(?:(?:article|blog|entry|post|reader|user)[_-])?comments?|cookies?|consent|disqus|footer|"
    r"menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
    r"(?:[_-](?:\d+|area|banner|bar|box|buttons?|form|icons?|inner|items?|links?|list|menu|notice|popup|posts|section|signup|slot|thread|unit|widget))?"
)
# An element of the first kind ends at the start of one of the second, unless a third is in between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}


@dataclass(slots=True)
class Element:
    """An element, its place in the page's pieces of text, and what lies in it."""

    tag: str
    parent: int
    start: int
    end: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    aside: bool = False  # a menu, advert or the like, by its tag, role or name
    marked: bool = False  # is or holds an article or main


class PageReader(HTMLParser):
    """Builds the list of elements, parents first, and of text pieces; None between blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1, 0)]
        self.pieces: list[str | None] = []
        self.open = [0]
        self.skipped: list[str] = []  # open tags from an element without text

    def parse_html_declaration(self, i: int) -> int:
        """Odd declarations such as ``<![if]>`` are comments, as in browsers."""
        return self.parse_bogus_comment(i) if self.rawdata[i : i + 3] == "<![" else super().parse_html_declaration(i)

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.elements[self.open.pop()]
            if element.tag in BLOCKS:
                self.pieces.append(None)
            element.end = len(self.pieces)

    def _close_last(self, tags: set[str], unless: set[str] | frozenset[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[depth]].tag
            if tag in tags:
                return self._close(depth)
            if tag in unless:
                return None

    def _aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT:
            return True
        if tag in LEFT_OUT_OUTSIDE and not any(self.elements[i].tag == "article" for i in self.open):
            return True
        if not attrs or tag in ("html", "body", "article", "main"):
            return False
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".lower().split()
        return "hidden" in given or (given.get("role") or "").lower() in LEFT_OUT_ROLES or any(map(LEFT_OUT_NAMES.fullmatch, names))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            # The body starts even if the head was never closed, and so does a paragraph after a label.
            if not (tag == "body" and self.skipped[0] == "head") and not (tag in PARAGRAPHS and self.skipped[0] in CONTROLS):
                if tag not in VOID:
                    self.skipped.append(tag)
                return
            self.skipped.clear()
        if tag in BLOCKS and tag not in ("html", "body"):
            self._close_last({"p"}, {"table", "td", "th", "button", "object"})
        if tag in ENDED_BY:
            self._close_last(*ENDED_BY[tag])
        if tag in VOID:
            self.pieces.append(None if tag == "hr" else " " if tag == "br" else "")
        elif tag in NO_TEXT:
            self.skipped.append(tag)
        elif tag != "html":
            if tag in BLOCKS:
                self.pieces.append(None)
            self.elements.append(Element(tag, self.open[-1], len(self.pieces), aside=self._aside(tag, attrs)))
            self.open.append(len(self.elements) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only drawings and formulas can be closed by their own tag; elsewhere the slash means nothing.
        if tag not in ("svg", "math"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
                return
            around = tag in BLOCKS and any(self.elements[i].tag == tag for i in self.open)
            if not around or not KEPT_CLOSED.isdisjoint(self.skipped):
                return
            self.skipped.clear()
        if tag not in ("html", "body"):
            # A stray end tag of an inline element doesn't end the block around it.
            self._close_last({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.pieces.append(data)
            self.elements[self.open[-1]].chars += len(data.strip())


def measure(elements: list[Element]) -> None:
    """Fill in what lies in each element, and its density; children come after their parents in the list."""
    for element in reversed(elements):
        element.marked |= element.tag in ("article", "main")
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.link_tags + 1
        if element.parent >= 0:
            parent = elements[element.parent]
            parent.chars += element.chars
            parent.tags += element.tags + 1
            parent.link_chars += element.link_chars
            parent.link_tags += element.link_tags
            parent.marked |= element.marked
    body = elements[0]
    linked = body.link_chars / max(body.chars, 1)
    for element in elements:
        if element.chars:
            plain = max(element.chars - element.link_chars, 1)
            base = math.log(element.chars / plain * element.link_chars + linked * element.chars + math.e)
            tags = max(element.tags, 1)
            ratio = element.chars / max(element.link_chars, 1) * tags / max(element.link_tags, 1)
            element.density = element.chars / tags * math.log(max(ratio, 1.0)) / math.log(base + 1)


def content(elements: list[Element]) -> tuple[list[Element], list[Element]]:
    """The elements that hold the main text, and those to leave out of them, both in page order."""
    measure(elements)
    unlinked = elements[0].chars - elements[0].link_chars
    in_aside: list[bool] = []
    for e in elements:
        in_aside.append(e.aside or (e.parent >= 0 and in_aside[e.parent]))
    own = [e for i, e in enumerate(elements) if e.tag in ("article", "main") and e.chars > e.link_chars and not in_aside[i]]
    most = [
        e.aside and 2 * (e.chars - e.link_chars) > unlinked and all(o.start <= e.start and e.end <= o.end for o in own if not e.marked)
        for e in elements
    ]
    closed: list[bool] = []  # in a menu, advert or the like that can't hold the main text
    for i, element in enumerate(elements):
        closed.append((element.parent >= 0 and closed[element.parent]) or (element.aside and not element.marked and not most[i]))
        if element.parent >= 0 and not closed[i]:
            elements[element.parent].density_sum += element.density
    best = max((i for i in range(len(elements)) if not closed[i]), key=lambda i: (elements[i].density_sum or elements[i].density, -i))
    path = [best]
    while path[-1] > 0:
        path.append(elements[path[-1]].parent)
    on_path = set(path)
    left_out = [e for i, e in enumerate(elements) if e.aside and not most[i] and i not in on_path]
    whole = {tag: i for i in path for tag in [elements[i].tag]}  # the outermost of each tag
    chosen = whole.get("article", best)
    # Comments can be articles with more text than the page's own, which then lies around them.
    if elements[chosen].tag == "article" and not any(elements[i].aside for i in path[path.index(chosen) :]):
        return [elements[chosen]], left_out
    chosen = whole.get("main", chosen)
    if elements[chosen].tag in ("main", "html", "body"):
        return [elements[chosen]], left_out
    threshold = min(elements[i].density for i in path)
    above = set(path[path.index(chosen) + 1 :])
    around = elements[chosen].parent

    def belongs(e: Element) -> bool:
        near = e.parent == around or e.tag in HEADINGS
        return e.density >= threshold or (near and 2 * e.link_chars < e.chars)

    beside = [e for i, e in enumerate(elements) if e.parent in above and i not in on_path and not closed[i] and belongs(e)]
    return sorted([elements[chosen], *beside], key=lambda e: e.start), left_out


def main_text(html: str) -> str:
    """The blocks of the main text, one a line, white space within a block as one space."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader._close(0)
    found, left_out = content(reader.elements)
    pieces, done = reader.pieces, 0
    for element in left_out:
        if element.end > done:
            pieces[element.start : element.end] = [""] * (element.end - element.start)
            done = element.end
    blocks: list[list[str]] = [[]]
    for element in found:
        for piece in [None, *pieces[element.start : element.end]]:
            if piece is None:
                blocks.append([])
            else:
                blocks[-1].append(piece)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


@F.pandas_udf(T.StringType())
def extract(pages: pd.Series) -> pd.Series:
    """The main text of whole HTML pages; a null page counts as empty."""
    return pages.fillna("").map(main_text)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read(spark, tables_dir, "pages", "page_id", "url", "html")
    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
