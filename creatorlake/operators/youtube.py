"""YouTube Data API responses: channels, uploads playlists and video statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlake import schemas
from creatorlake.functions.handles import youtube_profile_url, youtube_video_url
from creatorlake.functions.text import blank_chars, normalize_text, strip_emoji
from creatorlake.functions.times import parse_strict_utc, parse_utc_fraction
from creatorlake.operators.instagram import cutoff
from creatorlake.sources import captures as cap

DEFAULT_DAYS = 180
DEFAULT_LIMIT = 10


def quoted_count(c: Column) -> Column:
    """A count sent as quoted text: its integer value, 0 when absent, null when not an integer."""
    valid = c.rlike(r"^[ \t\n\r]*[+-]?[0-9]+[ \t\n\r]*$")
    return F.when(c.isNull(), F.lit(0).cast("long")).when(valid, F.trim(c).try_cast("long"))


def _count_ok(c: Column) -> Column:
    return c.isNull() | quoted_count(c).isNotNull()


def channel_items(captures: DataFrame) -> DataFrame:
    """``i``, the first item of each latest usable channel response."""
    item = F.get(F.from_json("body", schemas.YOUTUBE_CHANNEL)["items"], 0)
    return cap.latest_read(captures, "youtube_channel", i=item).filter(F.col("i").isNotNull())


def is_complete(item: Column) -> Column:
    """The channel item has an id, integer counts, a picture and an uploads playlist."""
    st = item["statistics"]
    return (
        item["id"].isNotNull()
        & st.isNotNull()
        & item["snippet"]["thumbnails"]["high"]["url"].isNotNull()
        & item["contentDetails"]["relatedPlaylists"]["uploads"].isNotNull()
        & _count_ok(st["subscriberCount"])
        & _count_ok(st["viewCount"])
        & _count_ok(st["videoCount"])
    )


def youtube_channels(captures: DataFrame) -> DataFrame:
    """The channel record of each latest usable channel response; incomplete ones dropped."""
    st = F.col("i.statistics")
    return channel_items(captures).filter(is_complete(F.col("i"))).select(
        "key",
        F.col("i.id").alias("channel_id"),
        normalize_text(F.col("i.snippet.title")).alias("channel_title"),
        normalize_text(F.col("i.snippet.description")).alias("channel_description"),
        parse_utc_fraction(F.col("i.snippet.publishedAt")).alias("channel_created_at"),
        quoted_count(st["subscriberCount"]).alias("subscriber_count"),
        quoted_count(st["viewCount"]).alias("total_view_count"),
        quoted_count(st["videoCount"]).alias("total_video_count"),
        F.col("i.contentDetails.relatedPlaylists.uploads").alias("uploads_playlist_id"),
        F.col("i.snippet.thumbnails.high.url").alias("thumbnail_url"),
        youtube_profile_url(F.col("key")).alias("profile_url"),
        "fetched_at",
        "capture_id",
    )


def playlist_items(captures: DataFrame, limit: int | None = None) -> DataFrame:
    """Items of latest usable playlist responses with 0-based positions."""
    items = F.from_json("body", schemas.YOUTUBE_PLAYLIST)["items"]
    if limit is not None:
        items = F.slice(items, 1, limit)
    return cap.latest_read(captures, "youtube_playlist", items=items).select(
        "capture_id", "key", "fetched_at", F.posexplode("items").alias("pos", "v")
    ).withColumn("pos", F.col("pos").cast("int"))


def youtube_videos(
    captures: DataFrame,
    as_of: dt.datetime,
    days: int = DEFAULT_DAYS,
    limit: int = DEFAULT_LIMIT,
    with_order: bool = False,
) -> DataFrame:
    """First ``limit`` playlist items, strictly timed, published within ``days`` of as_of."""
    items = playlist_items(captures, limit).withColumn(
        "published", parse_strict_utc(F.col("v.contentDetails.videoPublishedAt"))
    )
    kept = items.filter(F.col("published") >= cutoff(as_of, days))
    video_id = F.col("v.contentDetails.videoId")
    cols = [
        "key",
        "pos",
        video_id.alias("video_id"),
        normalize_text(F.col("v.snippet.title")).alias("video_title"),
        normalize_text(F.col("v.snippet.description")).alias("video_description"),
        F.col("published").alias("video_published_at"),
        youtube_video_url(video_id).alias("video_url"),
    ]
    if with_order:
        cols += ["fetched_at", "capture_id"]
    return kept.select(*cols)


def stats_items(captures: DataFrame) -> DataFrame:
    """Statistics items of latest usable stats responses: capture, key, pos, counts."""
    listed = F.from_json("body", schemas.YOUTUBE_STATS)["items"]
    items = cap.latest_read(captures, "youtube_stats", items=listed).select(
        "capture_id",
        "key",
        "fetched_at",
        F.posexplode("items").alias("pos", "s"),
    ).filter(F.col("s.id").isNotNull())
    st = F.col("s.statistics")
    ok = _count_ok(st["viewCount"]) & _count_ok(st["likeCount"]) & _count_ok(st["commentCount"])
    return items.filter(ok).select(
        "capture_id",
        "key",
        "fetched_at",
        "pos",
        F.col("s.id").alias("video_id"),
        quoted_count(st["viewCount"]).alias("views"),
        quoted_count(st["likeCount"]).alias("likes"),
        quoted_count(st["commentCount"]).alias("comments"),
    )


def youtube_video_stats(captures: DataFrame) -> DataFrame:
    """Per (stats key, video id): counts of the last item in response order."""
    items = stats_items(captures)
    last = items.groupBy("key", "video_id").agg(
        F.max(F.struct("pos", "views", "likes", "comments")).alias("s")
    )
    return last.select("key", "video_id", "s.views", "s.likes", "s.comments")


def channel_videos(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Channels paired with their uploads playlist's kept videos (inner join)."""
    v = videos.withColumnRenamed("key", "uploads_playlist_id")
    return channels.join(v, "uploads_playlist_id", "inner")


def attach_video_stats(pairs: DataFrame, captures: DataFrame) -> DataFrame:
    """Counts for each channel video from the latest stats capture listing it; else 0.

    A stats capture key lists several ids; it is exploded into (video id,
    capture) pairs so the lookup is an equi-join on video id, and the latest
    capture per video is chosen by a partially aggregated max.
    """
    listed = cap.latest_read(captures, "youtube_stats").select(
        "capture_id", "key", "fetched_at", F.explode(F.split("key", ",")).alias("video_id")
    )
    owner = listed.groupBy("video_id").agg(
        F.max(F.struct("fetched_at", "capture_id", "key")).alias("o")
    ).select("video_id", F.col("o.key").alias("stats_key"))
    stats = youtube_video_stats(captures).withColumnRenamed("key", "stats_key")
    zero = F.lit(0).cast("long")
    return (
        pairs.join(owner, "video_id", "left")
        .join(stats, ["stats_key", "video_id"], "left")
        .select(
            "*",
            F.coalesce("views", zero).alias("_views"),
            F.coalesce("likes", zero).alias("_likes"),
            F.coalesce("comments", zero).alias("_comments"),
        )
        .drop("views", "likes", "comments", "stats_key")
        .withColumnRenamed("_views", "views")
        .withColumnRenamed("_likes", "likes")
        .withColumnRenamed("_comments", "comments")
    )


def video_id_batches(pairs: DataFrame) -> DataFrame:
    """Per channel key: its video ids in playlist order, comma-joined, and their number."""
    agg = pairs.groupBy("key", "channel_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "video_id"))).alias("v"),
        F.count(F.lit(1)).alias("n_videos"),
    )
    return agg.select(
        "key",
        "channel_id",
        F.array_join(F.col("v.video_id"), ",").alias("video_ids"),
        "n_videos",
    )


def clean_video_text(c: Column) -> Column:
    """Normalise white space, remove emoji, blank '#', '|', '@', '/', '&'."""
    return blank_chars(strip_emoji(normalize_text(c)), "#|@/&")


def clean_channel_description(c: Column) -> Column:
    """Normalise white space, remove emoji, blank '#', '|', '@', '/'; '&' stays."""
    return blank_chars(strip_emoji(normalize_text(c)), "#|@/")
