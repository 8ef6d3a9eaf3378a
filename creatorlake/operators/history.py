"""Audience over time: the follower count every usable profile capture showed.

Unlike the loads, which keep only each profile's latest capture, this keeps
every distinct usable capture, so growth can be charted per creator. Each
platform's payload is read with the same extractors as the loads (JSON
schemas for Instagram, YouTube and X; the HTML pass for TikTok pages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlake import schemas
from creatorlake.functions.counts import parse_compact_count
from creatorlake.operators.instagram import with_profile
from creatorlake.operators.youtube import quoted_count
from creatorlake.sources import captures as cap
from creatorlake.sources.html import tiktok_profile_col


def follower_history(captures: DataFrame) -> DataFrame:
    """platform, key, capture_id, fetched_at, followers for every usable profile capture."""
    def rows(kind: str) -> DataFrame:
        return cap.usable(cap.of_kinds(captures, kind))

    ig = with_profile(rows("instagram_profile")).filter(F.col("r").isNotNull()).select(
        F.lit("instagram").alias("platform"), "key", "capture_id", "fetched_at",
        F.col("r.followers_count").alias("followers"),
    )
    yt = (
        rows("youtube_channel")
        .select("key", "capture_id", "fetched_at",
                F.get(F.from_json("body", schemas.YOUTUBE_CHANNEL)["items"], 0).alias("i"))
        .filter(F.col("i.id").isNotNull())
        .select(
            F.lit("youtube").alias("platform"), "key", "capture_id", "fetched_at",
            F.when(F.col("i.statistics").isNotNull(), quoted_count(F.col("i.statistics.subscriberCount")))
            .alias("followers"),
        )
    )
    xx = (
        rows("x_user")
        .select("key", "capture_id", "fetched_at", F.get(F.from_json("body", schemas.X_USER)["data"], 0).alias("u"))
        .filter(F.col("u").isNotNull())
        .select(
            F.lit("x").alias("platform"), "key", "capture_id", "fetched_at",
            F.col("u.public_metrics.followers_count").alias("followers"),
        )
    )
    tt = (
        rows("tiktok_profile")
        .select("key", "capture_id", "fetched_at", tiktok_profile_col(F.col("body")).alias("p"))
        .select(
            F.lit("tiktok").alias("platform"), "key", "capture_id", "fetched_at",
            parse_compact_count(F.col("p.followers_text")).alias("followers"),
        )
    )
    # Repeated rows go last, when a capture is down to its count.
    return cap.distinct_captures(ig.unionByName(yt).unionByName(xx).unionByName(tt))
