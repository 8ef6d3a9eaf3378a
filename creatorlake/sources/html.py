"""Executor-side HTML extraction for captured pages.

Spark has no HTML reader (``xpath`` needs well-formed XML), so each page body
is parsed once, on the executors, by a vectorised pandas UDF that walks the
standard library's ``html.parser`` events into a small element tree. The
UDFs return raw strings only; every later step (filters, parsing of counts,
handle extraction, joins) is a native Spark expression.

Tree building follows what a browser does for the cases captured pages show:
script and style content and comments produce no elements, the text of titles, text areas and
frames neither; entities are decoded, void elements have no children, an open ``p`` closes before
a block element, links do not nest, a list item, table row or cell, or definition closes
the one before it in the same list or table, stray end tags are ignored, and unclosed tags close at the end.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CLOSES_P = frozenset(
    (
        "address article aside blockquote details dialog div dl fieldset figcaption "
        "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p "
        "pre section table ul dd dt"
    ).split()
)
# Elements that hold text only, whatever looks like a tag in it.
TEXT_ONLY = frozenset(("title", "textarea", "iframe"))
# An end tag doesn't reach across these; that of an inline element across no block.
SCOPES = frozenset("table td th caption template object".split())
BLOCKS = CLOSES_P | SCOPES | frozenset("body tbody tfoot thead tr html".split())
# An element of the first kind ends where one of the second starts, unless a third is in between.
ENDED_BY = (
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"td", "th"}, {"td", "th", "tr", "tbody", "thead", "tfoot"}, {"table"}),
    ({"tr"}, {"tr", "tbody", "thead", "tfoot"}, {"table"}),
    ({"tbody", "thead", "tfoot"}, {"tbody", "thead", "tfoot"}, {"table"}),
)
RAW_TEXT = frozenset(("script", "style"))

# Ship this module's code with the UDFs, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def find(self, predicate):
        for node in self.iter():
            if predicate(node):
                return node
        return None

    def strings(self):
        """Text pieces in document order, script and style content excluded."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif node.tag not in RAW_TEXT:
                stack.extend(reversed(node.children))

    def text(self) -> str:
        return "".join(self.strings())

    def stripped_text(self) -> str:
        return "".join(s.strip() for s in self.strings() if s.strip())

    def single_string(self) -> str | None:
        """The text when the content is one text, directly or via single children."""
        node = self
        while True:
            if len(node.children) != 1:
                return None
            child = node.children[0]
            if isinstance(child, str):
                return child
            if child.tag in RAW_TEXT:
                return None
            node = child


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _open(self, tag: str) -> bool:
        return any(e.tag == tag for e in self.stack[1:])

    def _close(self, tags: set[str], barriers: set[str] | frozenset[str] = frozenset()) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                del self.stack[i:]
                return
            if self.stack[i].tag in barriers:
                return

    def parse_html_declaration(self, i):
        """Odd declarations such as ``<![if]>`` are comments, as in browsers."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P and self._open("p"):
            self._close({"p"})
        if tag == "a":
            self._close({tag})
        for ended, starts, around in ENDED_BY:
            if tag in starts:
                self._close(ended, around)
        parent = self.stack[-1]
        amap: dict = {}
        for k, v in attrs:
            amap.setdefault(k, "" if v is None else v)
        el = Element(tag, amap, parent)
        parent.children.append(el)
        if tag not in VOID:
            self.stack.append(el)
        if tag in TEXT_ONLY:
            self.set_cdata_mode(tag)

    def handle_startendtag(self, tag, attrs):
        # Browsers ignore the self-closing flag on non-void elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close({tag}, SCOPES - {tag} if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse_html(body: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(body)
    builder.close()
    return builder.root


def _has_class(el: Element, name: str) -> bool:
    return name in el.classes()


def _first_link(el: Element) -> str | None:
    a = el.find(lambda n: n.tag == "a" and "href" in n.attrs)
    return None if a is None else a.attrs["href"]


# --- page extractors: body -> python value (lists of dicts / dicts) ---------


def search_blocks(body: str) -> list[dict]:
    """Each div with class MjjYud: first a[href] and the byrV5b follower line."""
    out = []
    for block in parse_html(body).iter():
        if block.tag != "div" or not _has_class(block, "MjjYud"):
            continue
        line = block.find(lambda n: n.tag == "div" and _has_class(n, "byrV5b"))
        out.append(
            {
                "url": _first_link(block),
                "follower_text": "0" if line is None else line.stripped_text(),
            }
        )
    return out


def links_with_prefix(body: str, prefix: str) -> list[str]:
    """hrefs of a elements starting with ``prefix``, in document order."""
    return [
        n.attrs["href"]
        for n in parse_html(body).iter()
        if n.tag == "a" and "href" in n.attrs and n.attrs["href"].startswith(prefix)
    ]


def fallback_link(body: str) -> str | None:
    """First a.channel-link with href '/@…', else the first a with href '/@…'."""
    anchors = [
        n
        for n in parse_html(body).iter()
        if n.tag == "a" and "href" in n.attrs and n.attrs["href"].startswith("/@")
    ]
    for a in anchors:
        if _has_class(a, "channel-link"):
            return a.attrs["href"]
    return anchors[0].attrs["href"] if anchors else None


def first_at_span(body: str) -> str | None:
    """Text of the first span whose whole content is one text starting with '@'."""
    for n in parse_html(body).iter():
        if n.tag == "span":
            s = n.single_string()
            if s is not None and s.startswith("@"):
                return s
    return None


def tiktok_profile(body: str) -> dict:
    root = parse_html(body)

    def e2e(tag: str, value: str):
        return lambda n: n.tag == tag and n.attrs.get("data-e2e") == value

    followers = root.find(e2e("strong", "followers-count"))
    likes = root.find(e2e("strong", "likes-count"))
    bio = root.find(e2e("h2", "user-bio"))
    videos = []
    for block in root.iter():
        if block.tag == "div" and block.attrs.get("data-e2e") == "user-post-item":
            views = block.find(e2e("strong", "video-views"))
            videos.append(
                {
                    "video_url": _first_link(block),
                    "views_text": None if views is None else views.text(),
                }
            )
    return {
        "followers_text": None if followers is None else followers.text(),
        "likes_text": None if likes is None else likes.text(),
        "bio": "" if bio is None else bio.text().strip(),
        "videos": videos,
    }


# --- Spark wrappers -------------------------------------------------------------

SEARCH_BLOCKS = T.ArrayType(
    T.StructType(
        [
            T.StructField("url", T.StringType()),
            T.StructField("follower_text", T.StringType()),
        ]
    )
)
TIKTOK_PROFILE = T.StructType(
    [
        T.StructField("followers_text", T.StringType()),
        T.StructField("likes_text", T.StringType()),
        T.StructField("bio", T.StringType()),
        T.StructField(
            "videos",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("video_url", T.StringType()),
                        T.StructField("views_text", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def _map(fn, empty):
    def run(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda b: empty() if b is None else fn(b))

    return run


def _search_blocks_batch(bodies: pd.Series) -> pd.Series:
    return _map(search_blocks, list)(bodies)


def _youtube_links_batch(bodies: pd.Series) -> pd.Series:
    return _map(lambda b: links_with_prefix(b, "https://www.youtube.com/@"), list)(bodies)


def _tiktok_links_batch(bodies: pd.Series) -> pd.Series:
    return _map(lambda b: links_with_prefix(b, "https://www.tiktok.com/@"), list)(bodies)


def _fallback_link_batch(bodies: pd.Series) -> pd.Series:
    return _map(fallback_link, lambda: None)(bodies)


def _first_at_span_batch(bodies: pd.Series) -> pd.Series:
    return _map(first_at_span, lambda: None)(bodies)


def _tiktok_profile_batch(bodies: pd.Series) -> pd.DataFrame:
    rows = [
        tiktok_profile(b)
        if b is not None
        else {"followers_text": None, "likes_text": None, "bio": "", "videos": []}
        for b in bodies
    ]
    return pd.DataFrame(rows, columns=["followers_text", "likes_text", "bio", "videos"])


def _page_udf(fn, return_type):
    # Marked non-deterministic only so the optimizer never copies the call into
    # both a filter and a projection: each page is then parsed exactly once.
    return F.pandas_udf(fn, return_type).asNondeterministic()


_search_blocks_udf = _page_udf(_search_blocks_batch, SEARCH_BLOCKS)
_youtube_links_udf = _page_udf(_youtube_links_batch, T.ArrayType(T.StringType()))
_tiktok_links_udf = _page_udf(_tiktok_links_batch, T.ArrayType(T.StringType()))
_fallback_link_udf = _page_udf(_fallback_link_batch, T.StringType())
_first_at_span_udf = _page_udf(_first_at_span_batch, T.StringType())
_tiktok_profile_udf = _page_udf(_tiktok_profile_batch, TIKTOK_PROFILE)


def search_blocks_col(body: Column) -> Column:
    """array<struct<url, follower_text>> of result blocks, in document order."""
    return _search_blocks_udf(body)


def youtube_links_col(body: Column) -> Column:
    return _youtube_links_udf(body)


def tiktok_links_col(body: Column) -> Column:
    return _tiktok_links_udf(body)


def fallback_link_col(body: Column) -> Column:
    return _fallback_link_udf(body)


def first_at_span_col(body: Column) -> Column:
    return _first_at_span_udf(body)


def tiktok_profile_col(body: Column) -> Column:
    """struct<followers_text, likes_text, bio, videos array<struct<video_url, views_text>>>."""
    return _tiktok_profile_udf(body)
