"""Search-result extraction and qualification of Instagram creators.

A search page holds result blocks; a block qualifies when its first link is
an Instagram profile and its follower line parses to at least the
threshold. The page HTML is parsed once per latest usable capture; the rest
is native Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlake.functions.counts import parse_follower_text
from creatorlake.functions.handles import instagram_segment, is_instagram_profile
from creatorlake.sources import captures as cap
from creatorlake.sources.html import search_blocks_col

DEFAULT_THRESHOLD = 50_000


def search_results(captures: DataFrame) -> DataFrame:
    """One row per result block of every latest usable search page.

    Columns: capture_id, key, pos, url, follower_text.
    """
    pages = cap.latest_usable(captures, "search_page").select("capture_id", "key", "body")
    blocks = pages.select(
        "capture_id", "key", F.posexplode(search_blocks_col(F.col("body"))).alias("pos", "b")
    )
    return blocks.select(
        "capture_id",
        "key",
        F.col("pos").cast("int").alias("pos"),
        F.col("b.url").alias("url"),
        F.col("b.follower_text").alias("follower_text"),
    )


def with_followers(results: DataFrame) -> DataFrame:
    return results.withColumn("followers", parse_follower_text(F.col("follower_text")))


def parse_follower_lines(results: DataFrame) -> DataFrame:
    return with_followers(results).select("capture_id", "pos", "follower_text", "followers")


def profile_links(results: DataFrame) -> DataFrame:
    """Whether each result link is an Instagram profile, and its handle."""
    is_profile = is_instagram_profile(F.col("url"))
    return results.select(
        "capture_id",
        "pos",
        "url",
        is_profile.alias("is_profile"),
        F.when(is_profile, instagram_segment(F.col("url"))).alias("handle"),
    )


def min_followers(results: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Results whose follower line parses to at least ``threshold``."""
    return (
        with_followers(results)
        .filter(F.col("followers") >= F.lit(threshold))
        .select("capture_id", "pos", "url", "followers")
    )


def qualifying_results(results: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Results whose link is a profile and whose followers reach ``threshold``.

    Adds handle, followers, keyword (key before its last ':') and offset.
    """
    scored = with_followers(results)
    keyword = F.regexp_extract(F.col("key"), "^(.*):[^:]*$", 1)
    has_colon = F.col("key").contains(":")
    offset_text = F.substring_index(F.col("key"), ":", -1)
    return scored.filter(
        is_instagram_profile(F.col("url")) & (F.col("followers") >= F.lit(threshold))
    ).select(
        "capture_id",
        "key",
        "pos",
        instagram_segment(F.col("url")).alias("handle"),
        "followers",
        F.when(has_colon, keyword).otherwise(F.col("key")).alias("keyword"),
        F.when(has_colon, offset_text.try_cast("bigint")).alias("offset"),
    )


def qualified_creators(results: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct qualifying handles (case-sensitive) with sightings, peak followers, keywords."""
    return (
        qualifying_results(results, threshold)
        .groupBy("handle")
        .agg(
            F.count(F.lit(1)).alias("sightings"),
            F.max("followers").alias("max_followers"),
            F.count_distinct("keyword").alias("keywords"),
        )
    )


def distinct_discovered(results: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct qualifying handles per keyword, with the first qualifying offset."""
    return (
        qualifying_results(results, threshold)
        .groupBy("keyword", "handle")
        .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("sightings"))
    )


def approx_distinct_discovered(
    results: DataFrame, threshold: int = DEFAULT_THRESHOLD, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct qualifying handles per keyword.

    ``rsd`` 0.01 keeps the estimate well inside a few percent of the exact
    count while the per-keyword state stays a few kilobytes, however many
    handles there are.
    """
    return (
        qualifying_results(results, threshold)
        .groupBy("keyword")
        .agg(F.approx_count_distinct("handle", rsd).cast("long").alias("distinct_handles"))
    )
