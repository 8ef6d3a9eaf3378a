"""HTML extraction: browser-like tree building and the page extractors."""

from pyspark.sql import functions as F

from creatorlake.operators import lookups, search
from creatorlake.sources import html
from tests.conftest import make_captures

NOISE = (
    '<!doctype html><html><head><script>var t="<div class=\\"MjjYud\\"><a href=\\"https://www.instagram.com/ghost/\\">"'
    "</script><style>.a>b{}</style></head><body>"
    '<!-- <div class="MjjYud"><a href="https://www.instagram.com/hidden/">h</a></div> -->'
)


def test_search_blocks_ignore_scripts_and_comments():
    body = (
        NOISE
        + '<div class="x MjjYud"><div><a data-x="1">no href</a><a href="https://www.instagram.com/ada/">Ada</a></div>'
        + '<div class="byrV5b"><cite> 2.5M+ </cite><span> followers </span></div></div>'
        + '<div class="MjjYud"><a href="https://www.instagram.com/p/1/">post</a></div>'
        + '<div class="MjjYud"><p>unclosed<div class="byrV5b">1&amp;2K</div></div>'
    )
    assert html.search_blocks(body) == [
        {"url": "https://www.instagram.com/ada/", "follower_text": "2.5M+followers"},
        {"url": "https://www.instagram.com/p/1/", "follower_text": "0"},
        {"url": None, "follower_text": "1&2K"},
    ]


def test_nested_blocks_each_count():
    body = '<div class="MjjYud"><a href="/a">a</a><div class="MjjYud"><a href="/b">b</a></div></div>'
    assert [b["url"] for b in html.search_blocks(body)] == ["/a", "/b"]


def test_links_in_document_order_and_case_sensitive():
    body = (
        NOISE
        + '<a href="https://www.youtube.com/@One/videos">1</a><a href="https://www.YouTube.com/@Two">2</a>'
        + '<div><a href="https://www.youtube.com/@Three">3</div><a href="https://www.youtube.com/@Four">'
    )
    assert html.links_with_prefix(body, "https://www.youtube.com/@") == [
        "https://www.youtube.com/@One/videos",
        "https://www.youtube.com/@Three",
        "https://www.youtube.com/@Four",
    ]


def test_fallback_prefers_channel_link():
    body = '<a href="/@other">Other</a><a class="x channel-link" href="/@AdaTV">Ada</a>'
    assert html.fallback_link(body) == "/@AdaTV"
    assert html.fallback_link('<a href="/watch">w</a><a href="/@first">f</a><a href="/@second">') == "/@first"
    assert html.fallback_link('<a class="channel-link" href="/c/x">x</a>') is None


def test_first_at_span():
    assert html.first_at_span("<span>Ada</span><span>@Ada</span><span>@Bob</span>") == "@Ada"
    assert html.first_at_span("<span><b><i>@@deep </i></b></span>") == "@@deep "
    assert html.first_at_span("<span>@a<b>x</b></span><span> @b</span>") is None
    assert html.first_at_span("<span>&#64;ent</span>") == "@ent"


def test_tiktok_profile_page():
    body = (
        NOISE
        + '<strong title="F" data-e2e="followers-count">1.2M</strong><strong data-e2e="likes-count">30K</strong>'
        + '<h2 data-e2e="user-bio">  Jokes daily  </h2>'
        + '<div data-e2e="user-post-item"><a href="https://www.tiktok.com/@ada/video/701">'
        + '<strong data-e2e="video-views">5K</strong></a></div>'
        + '<div data-e2e="user-post-item"><strong data-e2e="video-views"> 7 </strong></div>'
    )
    assert html.tiktok_profile(body) == {
        "followers_text": "1.2M",
        "likes_text": "30K",
        "bio": "Jokes daily",
        "videos": [
            {"video_url": "https://www.tiktok.com/@ada/video/701", "views_text": "5K"},
            {"video_url": None, "views_text": " 7 "},
        ],
    }
    assert html.tiktok_profile("<p>nothing") == {
        "followers_text": None, "likes_text": None, "bio": "", "videos": []}


def test_malformed_markup_does_not_fail():
    for body in ["<div class='MjjYud'><a href='x'>", "<<<>>>", "", "<a href=>", "</div></div>"]:
        html.search_blocks(body)


def test_search_results_use_latest_usable_capture(spark):
    page = '<div class="MjjYud"><a href="https://www.instagram.com/{h}/">x</a><div class="byrV5b">{n}</div></div>'
    caps = make_captures(spark, [
        (1, "search_page", "comedian:0", 5, 200, page.format(h="old", n="60K")),
        # A late arrival with an older fetch time does not replace the newer page.
        (3, "search_page", "comedian:0", 1, 200, page.format(h="late", n="60K")),
        (2, "search_page", "comedian:0", 6, 200, page.format(h="new", n="70K")),
        (2, "search_page", "comedian:0", 6, 200, page.format(h="new", n="70K")),
        (4, "search_page", "comedian:0", 9, 500, page.format(h="failed", n="90K")),
        (5, "search_page", "comedian:10", 1, 200, page.format(h="New", n="49.9K")),
        (6, "search_page", "actor:0", 1, 200, page.format(h="new", n="1M")),
    ])
    rows = search.search_results(caps).orderBy("key").collect()
    assert [(r["key"], r["capture_id"], r["url"]) for r in rows] == [
        ("actor:0", 6, "https://www.instagram.com/new/"),
        ("comedian:0", 2, "https://www.instagram.com/new/"),
        ("comedian:10", 5, "https://www.instagram.com/New/"),
    ]
    q = search.qualified_creators(search.search_results(caps)).collect()
    assert [(r["handle"], r["sightings"], r["max_followers"], r["keywords"]) for r in q] == [
        ("new", 2, 1000000, 2)]
    d = search.distinct_discovered(search.search_results(caps)).orderBy("keyword").collect()
    assert [(r["keyword"], r["handle"], r["first_offset"]) for r in d] == [
        ("actor", "new", 0), ("comedian", "new", 0)]


def test_candidates_through_spark(spark):
    caps = make_captures(spark, [
        (1, "youtube_lookup", "ada", 1, 200,
         '<a href="https://www.youtube.com/@AdaComedy/videos">a</a><a href="https://www.youtube.com/@ada">b</a>'),
        (2, "tiktok_lookup", "ada", 1, 200,
         '<a href="https://www.tiktok.com/@ada2?lang=en">a</a><a href="https://www.tiktok.com/@Ada?lang=en">b</a>'),
        (3, "x_lookup", "ada", 1, 200, "<span>@other</span><span>@ada</span>"),
        (4, "youtube_fallback", "bob", 1, 200, '<a href="/@other">o</a><a class="channel-link" href="/@Zed">z</a>'),
        (5, "youtube_lookup", "bob", 1, 200, '<a href="https://www.youtube.com/@robert">x</a>'),
    ])
    yt = lookups.youtube_candidates(caps)
    assert [r["candidate"] for r in yt.filter(F.col("key") == "ada").orderBy("pos").collect()] == [
        "AdaComedy", "ada"]
    m = {r["key"]: (r["youtube_username"], r["match_kind"]) for r in lookups.match_youtube(yt).collect()}
    assert m == {"ada": ("AdaComedy", "partial")}
    assert lookups.match_tiktok(lookups.tiktok_candidates(caps)).collect()[0]["tiktok_username"] == "Ada"
    assert lookups.match_x(lookups.x_candidates(caps)).count() == 0
    fb = lookups.youtube_fallback_candidates(caps).collect()
    assert [(r["key"], r["candidate"]) for r in fb] == [("bob", "Zed")]
    handles = spark.createDataFrame([("ada",), ("bob",), ("cy",)], "handle string")
    resolved = lookups.match_youtube_fallback(handles, lookups.match_youtube(yt), lookups.youtube_fallback_candidates(caps))
    assert sorted(map(tuple, resolved.collect())) == [
        ("ada", "AdaComedy", "partial"), ("bob", "Zed", "fallback"), ("cy", None, None)]


def test_cells_and_definitions_end_where_the_next_starts():
    """Unclosed cells, rows and definitions; a frame holds text only."""
    block = "<div class=MjjYud><a href=/{}>x</a>"
    line = "<div class=byrV5b>60K</div>"
    for start, end in (("<table><tr><td>", "<td>"), ("<table><tr><th>", "<tr><td>"), ("<dl><dd>", "<dt>"), ("<table><tbody><td>", "<tbody><tr><td>")):
        found = html.search_blocks(start + block.format(1) + end + block.format(2) + line)
        assert [row["follower_text"] for row in found] == ["0", "60K"], start
    nested = html.search_blocks(f"<table><td>{block.format(1)}<table><td>a<td>{line}</table></table>")
    assert nested[0]["follower_text"] == "60K"
    assert html.search_blocks(f"<iframe>{block.format(1)}</iframe>") == []
