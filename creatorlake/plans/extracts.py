"""Extraction jobs over captured API responses and profile pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.functions.times import parse_iso_offset, parse_strict_utc
from creatorlake.operators import instagram, rejects, tiktok, x, youtube
from creatorlake.operators.instagram import cutoff
from creatorlake.plans.common import DEFAULT_AS_OF, Inputs
from creatorlake.sources import captures as cap


def _captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).captures


def latest_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture that counts per requested item, with the number of attempts."""
    return cap.latest_captures(_captures(spark, tables_dir))


def usable_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct captures holding a response worth parsing."""
    return cap.usable_captures(_captures(spark, tables_dir))


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each Instagram profile request's latest capture."""
    return instagram.classify_responses(_captures(spark, tables_dir))


def instagram_posts(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = instagram.DEFAULT_DAYS,
    limit: int = instagram.DEFAULT_LIMIT,
) -> DataFrame:
    """The Instagram loader's raw batch: recent posts of OK responses with the profile repeated."""
    return instagram.instagram_posts(_captures(spark, tables_dir), as_of, days, limit)


def cast_with_defaults(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The Instagram batch with stored types and defaults (missing counts 0, missing name '')."""
    return instagram.cast_with_defaults(instagram_posts(spark, tables_dir, as_of))


def post_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like and comment counts of each Instagram post at every capture that showed it."""
    return instagram.post_count_history(_captures(spark, tables_dir))


def latest_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Instagram post's most recently observed counts and how often it was observed."""
    return instagram.latest_post_counts(_captures(spark, tables_dir))


def _timed_items(captures: DataFrame, instagram_limit=None, youtube_limit=None) -> DataFrame:
    ig = instagram.media_items(instagram.ok_responses(captures), instagram_limit).select(
        F.lit("instagram").alias("platform"),
        "key",
        "pos",
        F.col("m.id").alias("item_id"),
        F.col("m.timestamp").alias("raw"),
        parse_iso_offset(F.col("m.timestamp")).alias("parsed"),
    )
    yt = youtube.playlist_items(captures, youtube_limit).select(
        F.lit("youtube").alias("platform"),
        "key",
        "pos",
        F.col("v.contentDetails.videoId").alias("item_id"),
        F.col("v.contentDetails.videoPublishedAt").alias("raw"),
        parse_strict_utc(F.col("v.contentDetails.videoPublishedAt")).alias("parsed"),
    )
    return ig.unionByName(yt)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured Instagram and YouTube post times parsed to UTC."""
    return _timed_items(_captures(spark, tables_dir)).select("platform", "key", "pos", "raw", "parsed")


def recent_posts(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = instagram.DEFAULT_DAYS,
) -> DataFrame:
    """Instagram posts and YouTube videos within the recency window, before any limit."""
    items = _timed_items(_captures(spark, tables_dir))
    return items.filter(F.col("parsed") >= cutoff(as_of, days)).select(
        "platform", "key", "pos", "item_id", F.col("parsed").alias("published_at")
    )


# Posts kept per profile, in source order, before any other filter.
FIRST_N = {"instagram": 10, "youtube": 10, "tiktok": 10, "x": 5}


def first_n_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first N items of each captured profile in source order (10, or 5 for X)."""
    captures = _captures(spark, tables_dir)
    timed = _timed_items(captures, FIRST_N["instagram"], FIRST_N["youtube"]).select(
        "platform", "key", "pos", "item_id"
    )
    tt = tiktok.video_ids(tiktok.video_blocks(tiktok.parsed_profiles(captures), FIRST_N["tiktok"])).select(
        F.lit("tiktok").alias("platform"), "key", "pos", F.col("video_id").alias("item_id")
    )
    xt = x.x_tweets(captures, FIRST_N["x"]).select(
        F.lit("x").alias("platform"), F.col("user_id").alias("key"), "pos", F.col("tweet_id").alias("item_id")
    )
    return timed.unionByName(tt).unionByName(xt)


def youtube_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel record of each captured YouTube channel response; incomplete ones dropped."""
    return youtube.youtube_channels(_captures(spark, tables_dir)).drop("fetched_at", "capture_id")


def youtube_videos(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Recent, strictly timed videos among the first ten items of each uploads playlist."""
    return youtube.youtube_videos(_captures(spark, tables_dir), as_of)


def youtube_video_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View, like and comment counts per video of each statistics response."""
    return youtube.youtube_video_stats(_captures(spark, tables_dir))


def _channel_pairs(captures: DataFrame, as_of: dt.datetime) -> DataFrame:
    return youtube.channel_videos(youtube.youtube_channels(captures), youtube.youtube_videos(captures, as_of))


def channel_videos(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each extracted channel paired with the kept videos of its uploads playlist."""
    return _channel_pairs(_captures(spark, tables_dir), as_of).select(
        "key", "channel_id", "pos", "video_id", "video_published_at"
    )


def attach_video_stats(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each channel video with its view, like and comment counts (0 when missing)."""
    captures = _captures(spark, tables_dir)
    pairs = _channel_pairs(captures, as_of).select("key", "pos", "video_id")
    return youtube.attach_video_stats(pairs, captures).select(
        "key", "pos", "video_id", "views", "likes", "comments"
    )


def video_id_batches(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each channel's kept video ids, in playlist order, as the comma list for a statistics request."""
    return youtube.video_id_batches(_channel_pairs(_captures(spark, tables_dir), as_of))


def x_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user record of each captured X user response."""
    return x.x_profiles(_captures(spark, tables_dir))


def x_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tweet of each captured X tweets response, in response order."""
    return x.x_tweets(_captures(spark, tables_dir))


def profile_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each X profile repeated on every one of its tweets."""
    captures = _captures(spark, tables_dir)
    return x.profile_tweets(x.x_profiles(captures), x.x_tweets(captures))


def tiktok_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower count, like count and bio of each captured TikTok profile page."""
    return tiktok.tiktok_profiles(tiktok.parsed_profiles(_captures(spark, tables_dir)))


def tiktok_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every video block of each TikTok profile page with its link and view count."""
    return tiktok.tiktok_videos(tiktok.parsed_profiles(_captures(spark, tables_dir)))


def _blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiktok.video_blocks(tiktok.parsed_profiles(_captures(spark, tables_dir)))


def parse_compact_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view count text of every TikTok video block as an integer."""
    return tiktok.parse_views(_blocks(spark, tables_dir))


def video_id_from_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric video id in each TikTok video link."""
    return tiktok.video_ids(_blocks(spark, tables_dir))


def owned_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TikTok video blocks linking to the profile's own account and carrying an id."""
    return tiktok.owned_videos(_blocks(spark, tables_dir)).select("key", "pos", "video_url", "video_id")


def load_rejects(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = instagram.DEFAULT_DAYS,
    limit: int = instagram.DEFAULT_LIMIT,
) -> DataFrame:
    """Every captured post, video and channel that the loads leave out, with the reason."""
    return rejects.load_rejects(_captures(spark, tables_dir), as_of, days, limit)
