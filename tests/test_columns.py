"""Golden cases of the column functions: counts, links, handles, times, cleaning."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creatorlake.functions import handles as H
from creatorlake.functions.counts import parse_compact_count, parse_follower_text
from creatorlake.functions.text import normalize_text, strip_emoji, strip_mentions, strip_urls
from creatorlake.functions.times import parse_iso_offset, parse_strict_utc, parse_utc_fraction
from creatorlake.operators import instagram, youtube


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def many(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


COUNTS = [
    ("2.5M+ followers", 2500000, 2500000),
    ("1,234", 1234, 1234),
    ("50K", 50000, 50000),
    ("49.9K", 49900, 49900),
    ("1.5B", 1500000000, 1500000000),
    ("4.1M", 4099999, 4099999),
    ("32.3K", 32299, 32299),
    ("1.2 M", 1200000, 1),
    ("12 books", 12000000000, 12),
    ("no digits", 0, 0),
    ("", 0, 0),
    ("1.2.3K", None, None),
    ("instagram.com 2M", None, None),
    (".", None, None),
    (None, 0, 0),
]


def test_follower_and_compact_counts(spark):
    values = [c[0] for c in COUNTS]
    assert many(spark, values, parse_follower_text) == [c[1] for c in COUNTS]
    assert many(spark, values, parse_compact_count) == [c[2] for c in COUNTS]


LINKS = [
    ("https://www.instagram.com/ada/", "ada"),
    ("https://www.instagram.com/ada/reel/1/", "ada"),
    ("https://www.instagram.com/ada?hl=en", "ada?hl=en"),
    ("https://www.instagram.com/stories/ada/", "stories"),
    ("https://www.instagram.com/p/abc/", None),
    ("https://www.instagram.com/explore/x", None),
    ("https://www.instagram.com/Reel/x", "Reel"),
    ("https://www.instagram.com/", None),
    ("instagram.com/ada", None),
    ("https://example.com/ada", None),
    (None, None),
]


def profile_handle(c):
    return F.when(H.is_instagram_profile(c), H.instagram_segment(c))


def test_profile_links(spark):
    assert many(spark, [u for u, _ in LINKS], profile_handle) == [h for _, h in LINKS]


def test_handle_dialects(spark):
    assert many(spark, ["https://www.youtube.com/@AdaComedy/videos", "https://www.youtube.com/@ a /x"],
                H.youtube_handle) == ["AdaComedy", "a"]
    assert many(spark, ["/@AdaTV", "/@x/y ", "/@"], H.youtube_fallback_handle) == ["AdaTV", "x/y", None]
    assert many(spark, ["https://www.tiktok.com/@Ada?lang=en", "https://www.tiktok.com/@é.b-c_d/x",
                        "https://www.tiktok.com/@?x"], H.tiktok_handle) == ["Ada", "é.b-c_d", None]
    assert many(spark, ["https://www.tiktok.com/@a/video/701?x=1", "https://www.tiktok.com/@a/video/",
                        "https://www.tiktok.com/@a/photo/9", None], H.tiktok_video_id) == ["701", None, None, None]


def test_normalize_handle(spark):
    assert many(spark, ["  Ada　", "ADA", "\t@@Ada ", ""], lambda c: H.normalize_handle(c, "x")) == [
        "ada", "ada", "ada", ""]
    assert one(spark, " @Ada ", lambda c: H.normalize_handle(c, "instagram")) == "@ada"


def test_timestamps(spark):
    values = ["2024-08-24T05:06:16+0000", "2024-07-03T22:22:20-0500", "2024-07-03T22:22:20+05:30",
              "2024-07-03T22:22:20.5Z", "2024-02-30T00:00:00Z", "2024-07-03 22:22:20Z", None]
    assert many(spark, values, parse_iso_offset) == [
        dt.datetime(2024, 8, 24, 5, 6, 16), dt.datetime(2024, 7, 4, 3, 22, 20),
        dt.datetime(2024, 7, 3, 16, 52, 20), dt.datetime(2024, 7, 3, 22, 22, 20, 500000), None, None, None]
    assert many(spark, ["2024-11-20T03:01:05Z", "2024-11-20T03:01:05.411Z", "2024-1-2T03:01:05Z"],
                parse_strict_utc) == [dt.datetime(2024, 11, 20, 3, 1, 5), None, None]
    assert many(spark, ["2009-05-31T23:47:42.762Z", "2009-05-31T23:47:42Z", "2009-05-31"],
                parse_utc_fraction) == [dt.datetime(2009, 5, 31, 23, 47, 42, 762000),
                                        dt.datetime(2009, 5, 31, 23, 47, 42), None]


def test_emoji_units(spark):
    # Keycaps, flags, ZWJ families, skin tones and tag sequences go whole; plain text stays.
    values = ["a#️⃣b", "🇰🇪x", "👨‍👩‍👧‍👦!", "🙌🏿.", "🏴󠁧󠁢󠁳󠁣󠁴󠁿z", "Łódka ™ 5 # ©", "日本語", None, "🇰"]
    assert many(spark, values, strip_emoji) == ["ab", "x", "!", ".", "z", "Łódka  5 # ", "日本語", None, "🇰"]


def test_mentions_and_urls(spark):
    assert one(spark, "a@b.com @é_1 @ x", lambda c: strip_mentions(c, " ")) == "a .com   @ x"
    assert one(spark, "go http://a.b/c now wwwx www end", strip_urls) == "go  now  www end"
    assert one(spark, "long https://x", strip_urls) == "long "


def test_text_cap(spark):
    long_text = "é" * 70000
    assert len(one(spark, long_text, normalize_text)) == 65535


# Tokens: flags and keycaps appear whole, as in real text; lone regional
# indicators and keycap marks are covered by test_emoji_removal_can_form_new_units.
TOKENS = list("ab @#&|/\"\t\n 　😀🏿👍5é_") + ["🇰🇪", "#️⃣", "‍", "️", "👨‍👩‍👧"]
text_values = st.lists(st.sampled_from(TOKENS), max_size=30).map("".join)


def test_emoji_removal_can_form_new_units(spark):
    # One left-to-right pass deletes whole units; a lone regional indicator or
    # keycap mark next to a removed emoji can form a new unit that a second pass removes.
    assert many(spark, ["🇪🏿🇪", "#😀⃣"], strip_emoji) == ["🇪🇪", "#⃣"]


@settings(max_examples=30, deadline=None)
@given(st.lists(text_values, min_size=1, max_size=20))
def test_idempotent_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(strip_emoji(F.col("v")).alias("e"), normalize_text(F.col("v")).alias("n"))
    twice = once.select(strip_emoji(F.col("e")).alias("e2"), "e", normalize_text(F.col("n")).alias("n2"), "n")
    for r in twice.collect():
        assert r["e2"] == r["e"]
        assert r["n2"] == r["n"]
        assert r["n"] == " ".join(r["n"].split()) or r["n"] == ""
