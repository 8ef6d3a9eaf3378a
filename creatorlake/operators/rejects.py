"""What the loads leave out of usable responses, and why."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlake.functions.handles import tiktok_video_id
from creatorlake.functions.times import parse_iso_offset, parse_strict_utc
from creatorlake.operators import instagram, tiktok, youtube


def load_rejects(captures: DataFrame, as_of: dt.datetime, days: int, limit: int) -> DataFrame:
    """kind, key, pos and reason of each post, video and channel that no load would keep.

    The reason is the first that holds: ``beyond_limit``; for dated posts ``bad_time`` or
    ``too_old``; for TikTok videos ``not_owned`` or ``no_id``; for channels ``incomplete``.
    """

    def rejected(kind: str, items: DataFrame, **reasons: Column) -> DataFrame:
        reason = F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in reasons.items()])
        rows = items.select(F.lit(kind).alias("kind"), "key", "pos", reason.alias("reason"))
        return rows.filter(F.col("reason").isNotNull())

    def dated(published: Column) -> dict[str, Column]:
        return {
            "beyond_limit": F.col("pos") >= limit,
            "bad_time": published.isNull(),
            "too_old": published < instagram.cutoff(as_of, days),
        }

    link = F.col("video_url")
    parts = [
        rejected(
            "instagram_profile",
            instagram.media_items(instagram.ok_responses(captures)),
            **dated(parse_iso_offset(F.col("m.timestamp"))),
        ),
        rejected(
            "youtube_playlist",
            youtube.playlist_items(captures),
            **dated(parse_strict_utc(F.col("v.contentDetails.videoPublishedAt"))),
        ),
        rejected(
            "tiktok_profile",
            tiktok.video_blocks(tiktok.parsed_profiles(captures)),
            beyond_limit=F.col("pos") >= limit,
            not_owned=~tiktok.is_owned(link, F.col("key")),
            no_id=tiktok_video_id(link).isNull(),
        ),
        rejected(
            "youtube_channel",
            youtube.channel_items(captures).withColumn("pos", F.lit(0)),
            incomplete=~youtube.is_complete(F.col("i")),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)
