"""Jobs over the registry, the stored tables and the capture log."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from creatorlake import schemas
from creatorlake.operators import audience, clusters, constraints, health, history, outages, registry, similar, stored
from creatorlake.plans.common import DEFAULT_AS_OF, Inputs
from creatorlake.sources.store import TableStore, warehouse_root


def normalize_handle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry handles as the loaders read them: trimmed, lower-cased, X without '@'."""
    return registry.normalize_handles(Inputs(spark, tables_dir).registry)


def scan_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored non-null registry handle per platform, unchanged."""
    return registry.scan_handles(Inputs(spark, tables_dir).registry)


def distinct_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised registry handles per platform with first id and frequency."""
    return registry.distinct_handles(Inputs(spark, tables_dir).registry)


def canonical_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical Instagram, YouTube and TikTok profile URL of every registry handle."""
    return registry.canonical_urls(Inputs(spark, tables_dir).registry)


def registry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creators entered more than once in the registry, with how their links disagree."""
    return registry.registry_duplicates(Inputs(spark, tables_dir).registry)


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows grouped into creators by shared handles, transitively."""
    return clusters.identity_clusters(Inputs(spark, tables_dir).registry)


def read_handles_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handles of the header-less handle file: first CSV field, unquoted and stripped."""
    return registry.read_handles_csv(Inputs(spark, tables_dir).handle_csv)


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page and response the jobs need captured."""
    inputs = Inputs(spark, tables_dir)
    return health.lookup_requests(inputs.keywords, inputs.registry)


def missing_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested pages and responses without a usable capture, for re-fetching."""
    inputs = Inputs(spark, tables_dir)
    return health.missing_captures(health.lookup_requests(inputs.keywords, inputs.registry), inputs.captures)


def capture_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture health per kind: attempts, usable, failed, unanswered, repeated, late."""
    return health.capture_status_summary(Inputs(spark, tables_dir).captures)


def registered_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile captures whose key is a registry handle of that platform."""
    inputs = Inputs(spark, tables_dir)
    return health.registered_captures(inputs.captures, inputs.registry)


def stale_profiles(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, max_age_days: int = 30
) -> DataFrame:
    """Stored profiles whose freshest usable capture is too old, or that were never captured."""
    inputs = Inputs(spark, tables_dir)
    tables = {
        t: inputs.stored(t)
        for t in ("insta_user_data", "tiktok_user_data", "youtube_user_data", "influencer_x")
    }
    return health.stale_profiles(inputs.captures, tables, as_of, max_age_days)


def cross_platform_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registry entry's audience on every platform from the stored user tables."""
    inputs = Inputs(spark, tables_dir)
    return stored.cross_platform_profiles(
        inputs.registry,
        inputs.stored("insta_user_data"),
        inputs.stored("tiktok_user_data"),
        inputs.stored("youtube_user_data"),
        inputs.stored("influencer_x"),
    )


def approx_follower_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate follower-count quantiles per platform from the stored user tables."""
    inputs = Inputs(spark, tables_dir)
    return stored.approx_follower_quantiles(
        inputs.stored("insta_user_data"),
        inputs.stored("tiktok_user_data"),
        inputs.stored("youtube_user_data"),
        inputs.stored("influencer_x"),
    )


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that break key, required-column, reference or length rules."""
    inputs = Inputs(spark, tables_dir)
    return constraints.check_constraints({t: inputs.stored(t) for t in schemas.PRIMARY_KEYS})


def clean_instagram_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Instagram names and bios cleaned by the loader's rules."""
    return stored.clean_instagram_text(Inputs(spark, tables_dir).stored("insta_user_data"))


def clean_instagram_caption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Instagram captions without mentions, URLs and emoji."""
    return stored.clean_instagram_caption(Inputs(spark, tables_dir).stored("insta_post_data"))


def clean_youtube_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored YouTube video titles and descriptions cleaned by the loader's rules."""
    return stored.clean_youtube_text(Inputs(spark, tables_dir).stored("youtube_post_data"))


def clean_youtube_channel_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored YouTube channel titles (white space only) and descriptions (also emoji and symbols)."""
    return stored.clean_youtube_channel_text(Inputs(spark, tables_dir).stored("youtube_user_data"))


def clean_x_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored X usernames, bios and tweet texts cleaned by the loader's rules."""
    return stored.clean_x_text(Inputs(spark, tables_dir).stored("influencer_x"))


def clean_tiktok_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored TikTok bios stripped and without emoji."""
    return stored.clean_tiktok_bio(Inputs(spark, tables_dir).stored("tiktok_user_data"))


def strip_emoji(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Instagram captions with every emoji sequence removed."""
    return stored.strip_emoji_captions(Inputs(spark, tables_dir).stored("insta_post_data"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored YouTube video descriptions with white space normalised and length capped."""
    return stored.normalize_descriptions(Inputs(spark, tables_dir).stored("youtube_post_data"))


def strip_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Instagram bios with mentions replaced by a space and removed."""
    return stored.strip_mentions_bios(Inputs(spark, tables_dir).stored("insta_user_data"))


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Instagram captions without URL-like runs."""
    return stored.strip_urls_captions(Inputs(spark, tables_dir).stored("insta_post_data"))


def strip_trailing_slash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Instagram picture and media URLs without trailing slashes."""
    inputs = Inputs(spark, tables_dir)
    return stored.strip_trailing_slashes(inputs.stored("insta_user_data"), inputs.stored("insta_post_data"))


ENSURED = list(schemas.STORED)


def ensure_tables(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Create missing target tables empty; report every column of the eight tables."""
    Inputs(spark, tables_dir)
    store = store or TableStore(spark, warehouse_root(spark), seed_dir=tables_dir)
    rows = []
    for name in ENSURED:
        if not store.exists(name):
            store.write(name, spark.createDataFrame([], schemas.stored_schema(name)))
        df = store.read(name)
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string"
    )


def follower_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower count of every profile at every usable capture, per platform."""
    return history.follower_history(Inputs(spark, tables_dir).captures)


def creator_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly the audience of every stored creator reacts to their posts, per platform."""
    stored_table = Inputs(spark, tables_dir).stored
    platforms = [
        ("instagram", "insta_user_data", "user_id", "follower_count", "insta_post_data", "user_id", ("like_count", "comments_count"), None),
        ("tiktok", "tiktok_user_data", "username", "followers", "tiktok_post_data", "username", (), "video_views"),
        ("youtube", "youtube_user_data", "channel_id", "subscriber_count", "youtube_post_data", "channel_id", ("video_likes", "video_comments"), "video_views"),
        ("x", "influencer_x", "id", "followers", "x_post_data", "user_id", ("likes", "retweets", "comments_count"), None),
    ]
    return reduce(
        DataFrame.unionByName,
        (
            audience.engagement(platform, stored_table(users), key, followers, stored_table(posts), *rest)
            for platform, users, key, followers, posts, *rest in platforms
        ),
    )


def mentioned_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instagram accounts that stored creators mention but the registry lacks: candidates for the next discovery."""
    inputs = Inputs(spark, tables_dir)
    return audience.mentioned_accounts(inputs.stored("insta_user_data"), inputs.stored("insta_post_data"), inputs.registry)


def similar_creators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stored Instagram creators whose captions are most like each one's, to extend a campaign to lookalikes."""
    return similar.similar_creators(Inputs(spark, tables_dir).stored("insta_post_data"))


def capture_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans in which captures of a kind kept failing, to tell blocks and outages from single misses."""
    return outages.capture_outages(Inputs(spark, tables_dir).captures)
