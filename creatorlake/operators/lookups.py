"""Candidate handles from captured lookup pages, and matching them to Instagram handles.

A lookup page is fetched per discovered Instagram handle and is compared
only with that handle, so every match here is an equi-join on the page key
plus a residual predicate, never an all-pairs comparison. "First" means the
smallest position on the page, chosen with ``min`` over ``(pos, …)`` structs
in a partially aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlake.functions.handles import (
    tiktok_handle,
    youtube_fallback_handle,
    youtube_handle,
)
from creatorlake.functions.text import strip_edges
from creatorlake.sources import captures as cap
from creatorlake.sources.html import (
    fallback_link_col,
    first_at_span_col,
    tiktok_links_col,
    youtube_links_col,
)


def _links(captures: DataFrame, kind: str, extractor) -> DataFrame:
    pages = cap.latest_usable(captures, kind).select("key", "body")
    return pages.select("key", F.posexplode(extractor(F.col("body"))).alias("pos", "href")).select(
        "key", F.col("pos").cast("int").alias("pos"), "href"
    )


def youtube_candidates(captures: DataFrame) -> DataFrame:
    """key, pos, href, candidate for each YouTube channel link on lookup pages."""
    return _links(captures, "youtube_lookup", youtube_links_col).withColumn(
        "candidate", youtube_handle(F.col("href"))
    )


def tiktok_candidates(captures: DataFrame) -> DataFrame:
    """key, pos, href, candidate for each TikTok profile link on lookup pages."""
    return _links(captures, "tiktok_lookup", tiktok_links_col).withColumn(
        "candidate", tiktok_handle(F.col("href"))
    )


def youtube_fallback_candidates(captures: DataFrame) -> DataFrame:
    """key, href, candidate: the single fallback channel of each fallback page."""
    pages = cap.latest_usable(captures, "youtube_fallback").select("key", "body")
    return (
        pages.select("key", fallback_link_col(F.col("body")).alias("href"))
        .filter(F.col("href").isNotNull())
        .select("key", "href", youtube_fallback_handle(F.col("href")).alias("candidate"))
    )


def x_candidates(captures: DataFrame) -> DataFrame:
    """key, candidate: the first '@handle' span of each X lookup page, '@'s removed."""
    pages = cap.latest_usable(captures, "x_lookup").select("key", "body")
    return (
        pages.select("key", first_at_span_col(F.col("body")).alias("text"))
        .filter(F.col("text").isNotNull())
        .select("key", F.regexp_replace(strip_edges(F.col("text")), "^@+", "").alias("candidate"))
    )


def _first_by_pos(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    picked = df.groupBy(*keys).agg(
        F.min(F.struct("pos", *value_cols)).alias("m")
    )
    return picked.select(*keys, "m.pos", *[F.col(f"m.{c}").alias(c) for c in value_cols])


def first_match(youtube: DataFrame, tiktok: DataFrame) -> DataFrame:
    """Per (platform, key): the first candidate equal to the key ignoring case."""
    both = youtube.select(F.lit("youtube").alias("platform"), "key", "pos", "candidate").unionByName(
        tiktok.select(F.lit("tiktok").alias("platform"), "key", "pos", "candidate")
    )
    equal = both.filter(F.lower(F.col("candidate")) == F.lower(F.col("key")))
    return _first_by_pos(equal, ["platform", "key"], ["candidate"]).select(
        "platform", "key", "pos", "candidate"
    )


def match_youtube(youtube: DataFrame) -> DataFrame:
    """Per key: the first candidate containing the key ignoring case (exact or partial)."""
    lc, lk = F.lower(F.col("candidate")), F.lower(F.col("key"))
    hits = youtube.filter(lc.contains(lk)).withColumn(
        "match_kind", F.when(lc == lk, F.lit("exact")).otherwise(F.lit("partial"))
    )
    first = _first_by_pos(hits, ["key"], ["candidate", "match_kind"])
    return first.select("key", F.col("candidate").alias("youtube_username"), "match_kind")


def match_tiktok(tiktok: DataFrame) -> DataFrame:
    equal = tiktok.filter(F.lower(F.col("candidate")) == F.lower(F.col("key")))
    first = _first_by_pos(equal, ["key"], ["candidate"])
    return first.select("key", F.col("candidate").alias("tiktok_username"))


def match_x(x: DataFrame) -> DataFrame:
    return x.filter(F.lower(F.col("candidate")) == F.lower(F.col("key"))).select(
        "key", F.col("candidate").alias("x_username")
    )


def match_youtube_fallback(
    handles: DataFrame, youtube_matches: DataFrame, fallbacks: DataFrame
) -> DataFrame:
    """Every handle's YouTube match, else the fallback page's channel, unchecked."""
    h = handles.select(F.col("handle").alias("instagram_username"))
    m = youtube_matches.select(
        F.col("key").alias("instagram_username"),
        F.col("youtube_username").alias("m_user"),
        F.col("match_kind").alias("m_kind"),
    )
    fb = fallbacks.select(
        F.col("key").alias("instagram_username"), F.col("candidate").alias("f_user")
    )
    joined = h.join(m, "instagram_username", "left").join(fb, "instagram_username", "left")
    use_fb = F.col("m_user").isNull() & F.col("f_user").isNotNull()
    return joined.select(
        "instagram_username",
        F.coalesce("m_user", "f_user").alias("youtube_username"),
        F.when(F.col("m_user").isNotNull(), F.col("m_kind"))
        .when(use_fb, F.lit("fallback"))
        .alias("match_kind"),
    )


def link_identities(
    handles: DataFrame,
    youtube_resolved: DataFrame,
    tiktok_matches: DataFrame,
    x_matches: DataFrame,
) -> DataFrame:
    """One row per handle with its YouTube, TikTok and X matches; unmatched stay null."""
    yt = youtube_resolved.select(
        "instagram_username",
        "youtube_username",
        F.col("match_kind").alias("youtube_match_kind"),
    )
    tt = tiktok_matches.select(F.col("key").alias("instagram_username"), "tiktok_username")
    xx = x_matches.select(F.col("key").alias("instagram_username"), "x_username")
    base = handles.select(F.col("handle").alias("instagram_username"))
    return (
        base.join(yt, "instagram_username", "left")
        .join(tt, "instagram_username", "left")
        .join(xx, "instagram_username", "left")
        .select(
            "instagram_username",
            "youtube_username",
            "youtube_match_kind",
            "tiktok_username",
            "x_username",
        )
    )


def match_kind_summary(identities: DataFrame) -> DataFrame:
    """Handles per (platform, outcome): how each platform was matched."""
    outcomes = identities.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("youtube").alias("platform"),
                    F.coalesce("youtube_match_kind", F.lit("none")).alias("outcome"),
                ),
                F.struct(
                    F.lit("tiktok").alias("platform"),
                    F.when(F.col("tiktok_username").isNotNull(), F.lit("matched"))
                    .otherwise(F.lit("none"))
                    .alias("outcome"),
                ),
                F.struct(
                    F.lit("x").alias("platform"),
                    F.when(F.col("x_username").isNotNull(), F.lit("matched"))
                    .otherwise(F.lit("none"))
                    .alias("outcome"),
                ),
            )
        )
    )
    return outcomes.groupBy("platform", "outcome").agg(F.count(F.lit(1)).alias("handles"))
