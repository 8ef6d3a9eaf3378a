"""Schemas of the input tables, the stored tables and the captured JSON payloads."""

from __future__ import annotations

from pyspark.sql import types as T

CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

KEYWORDS = T.StructType([T.StructField("keyword", T.StringType())])

HANDLE_CSV = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

# Stored tables, columns in table order, primary key first. The types are the
# ones the stored tables are described with; loads write 64-bit counters.
STORED = {
    "username_search": "id bigint, instagram_username string, youtube_username string, "
    "tiktok_username string, x_username string, created_at timestamp_ntz",
    "insta_user_data": "user_id string, username string, name string, profile_url string, "
    "follower_count bigint, bio string, media_count int, profile_picture_url string",
    "insta_post_data": "post_id string, post_caption string, like_count bigint, "
    "comments_count bigint, timestamp timestamp_ntz, post_media_url string, "
    "post_permalink string, user_id string",
    "tiktok_user_data": "username string, profile_url string, followers bigint, "
    "total_likes bigint, bio string",
    "tiktok_post_data": "video_id string, username string, video_url string, video_views int",
    "youtube_user_data": "channel_id string, username string, channel_title string, "
    "channel_description string, subscriber_count bigint, total_view_count bigint, "
    "total_video_count bigint, uploads_playlist_id string, channel_created_at timestamp_ntz, "
    "profile_url string, thumbnail_url string",
    "youtube_post_data": "video_id string, channel_id string, video_title string, "
    "video_description string, video_published_at timestamp_ntz, video_url string, "
    "video_views bigint, video_likes bigint, video_comments bigint, "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
    "influencer_x": "id string, created_at timestamp_ntz, username string, bio string, "
    "location string, profile_image_url string, followers int, is_verified boolean, "
    "published_at timestamp_ntz, text string, likes int, retweets int, comments_count int",
}

PRIMARY_KEYS = {
    "username_search": "id",
    "insta_user_data": "user_id",
    "insta_post_data": "post_id",
    "tiktok_user_data": "username",
    "tiktok_post_data": "video_id",
    "youtube_user_data": "channel_id",
    "youtube_post_data": "video_id",
    "influencer_x": "id",
}

# Columns of each stored table as the loads write them (counters widened to bigint).
LOADED = {
    name: ddl.replace(" int,", " bigint,").replace(" int", " bigint")
    if name != "username_search"
    else ddl
    for name, ddl in STORED.items()
}
# Grows with every captured tweet; it is no target of the platform loads.
LOADED["x_post_data"] = (
    "tweet_id string, user_id string, published_at timestamp_ntz, text string, "
    "likes bigint, retweets bigint, comments_count bigint"
)


def stored_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(STORED[name])


def loaded_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(LOADED[name])


# --- captured JSON payloads (kept narrow: only the fields the jobs read) ---------

INSTAGRAM_PROFILE = (
    "error struct<code: bigint, message: string>, "
    "business_discovery struct<id: string, username: string, name: string, biography: string, "
    "profile_picture_url: string, followers_count: bigint, media_count: bigint, "
    "media: struct<data: array<struct<id: string, caption: string, like_count: bigint, "
    "comments_count: bigint, timestamp: string, media_url: string, permalink: string>>>>"
)

# What tells how a profile request ended.
INSTAGRAM_OUTCOME = "error struct<code: bigint, message: string>, business_discovery struct<id: string>"

YOUTUBE_CHANNEL = (
    "items array<struct<id: string, "
    "snippet: struct<title: string, description: string, publishedAt: string, "
    "thumbnails: struct<high: struct<url: string>>>, "
    "statistics: struct<subscriberCount: string, videoCount: string, viewCount: string>, "
    "contentDetails: struct<relatedPlaylists: struct<uploads: string>>>>"
)

YOUTUBE_PLAYLIST = (
    "items array<struct<snippet: struct<title: string, description: string>, "
    "contentDetails: struct<videoId: string, videoPublishedAt: string>>>"
)

YOUTUBE_STATS = (
    "items array<struct<id: string, "
    "statistics: struct<viewCount: string, likeCount: string, commentCount: string>>>"
)

X_USER = (
    "data array<struct<id: string, name: string, username: string, description: string, "
    "created_at: string, verified: boolean, location: string, profile_image_url: string, "
    "public_metrics: struct<followers_count: bigint, following_count: bigint, "
    "tweet_count: bigint, listed_count: bigint>>>"
)

X_TWEETS = (
    "data array<struct<id: string, text: string, created_at: string, "
    "public_metrics: struct<retweet_count: bigint, reply_count: bigint, "
    "like_count: bigint, quote_count: bigint>>>"
)
