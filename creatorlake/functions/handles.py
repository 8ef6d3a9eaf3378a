"""Handle normalisation, handle extraction from links and canonical URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorlake.functions.text import SPACES, strip_edges

PLATFORMS = ("instagram", "youtube", "tiktok", "x")

# Canonical profile URL prefixes (and the Instagram suffix) per platform.
INSTAGRAM_PROFILE_PREFIX = "https://www.instagram.com/"
YOUTUBE_PROFILE_PREFIX = "https://www.youtube.com/@"
TIKTOK_PROFILE_PREFIX = "https://www.tiktok.com/@"
YOUTUBE_WATCH_PREFIX = "https://www.youtube.com/watch?v="

# Second path segments of instagram.com links that are not profiles.
NON_PROFILE_SEGMENTS = ("p", "explore", "reel", "tv")


def normalize_handle(c: Column, platform: str = "instagram") -> Column:
    """Trim Unicode white space and lower-case; X handles also lose leading '@', and space after it.

    Trimming needs no pattern, so Spark may build a Bloom filter from normalised handles and
    drop rows of other keys before a join sends them over the network.
    """
    out = F.lower(F.btrim(c, F.lit(SPACES)))
    return F.ltrim(out, F.lit("@" + SPACES)) if platform == "x" else out


def nonempty(c: Column) -> Column:
    """'' becomes null."""
    return F.when(c != "", c)


def instagram_segment(url: Column) -> Column:
    """Fourth '/'-piece of a link: the handle slot of 'https://www.instagram.com/<h>/'."""
    return F.get(F.split(url, "/"), 3)


def is_instagram_profile(url: Column) -> Column:
    """True when the link contains 'instagram.com' and its fourth piece is a handle."""
    seg = instagram_segment(url)
    return F.coalesce(
        url.contains("instagram.com")
        & seg.isNotNull()
        & (seg != "")
        & ~seg.isin(*NON_PROFILE_SEGMENTS),
        F.lit(False),
    )


def youtube_handle(url: Column) -> Column:
    """Text after the last '@' up to the next '/', edge white space stripped."""
    return strip_edges(F.substring_index(F.substring_index(url, "@", -1), "/", 1))


def youtube_fallback_handle(url: Column) -> Column:
    """Text after the last '/@', stripped; any trailing path is kept. '' is null."""
    return nonempty(strip_edges(F.substring_index(url, "/@", -1)))


def tiktok_handle(url: Column) -> Column:
    """First run of letters, digits, '_', '.', '-' after 'tiktok.com/@'; null if none."""
    return nonempty(F.regexp_extract(url, r"tiktok\.com/@([\p{L}\p{N}_.\-]+)", 1))


def tiktok_video_id(url: Column) -> Column:
    """Digits right after the first '/video/' of a link; null when there are none."""
    return nonempty(F.regexp_extract(url, "/video/([0-9]*)", 1))


def instagram_profile_url(handle: Column) -> Column:
    return F.concat(F.lit(INSTAGRAM_PROFILE_PREFIX), handle, F.lit("/"))


def youtube_profile_url(handle: Column) -> Column:
    return F.concat(F.lit(YOUTUBE_PROFILE_PREFIX), handle)


def tiktok_profile_url(handle: Column) -> Column:
    return F.concat(F.lit(TIKTOK_PROFILE_PREFIX), handle)


def youtube_video_url(video_id: Column) -> Column:
    return F.concat(F.lit(YOUTUBE_WATCH_PREFIX), video_id)
