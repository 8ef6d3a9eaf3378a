"""Platform loads: captured responses to the stored user and post tables.

Each load limits captures to registry handles (a semi-join), extracts and
cleans one batch, stages it once in the table store (so the user and post
tables are derived from one parse, and the lineage is cut), then upserts
users before posts. Every table write is a new committed version, so a
reader sees the old or the new table, and rerunning a load over the same
inputs leaves the tables as they are (upserting a batch twice equals once).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake import schemas
from creatorlake.functions.counts import parse_compact_count
from creatorlake.functions.handles import nonempty, normalize_handle, tiktok_profile_url, tiktok_video_id
from creatorlake.functions.text import normalize_text
from creatorlake.operators import instagram, tiktok, x, youtube
from creatorlake.operators.registry import held_handles
from creatorlake.operators.upsert import ORDER, last_write_wins, upsert
from creatorlake.plans.common import DEFAULT_AS_OF, Inputs, log
from creatorlake.operators.search import DEFAULT_THRESHOLD
from creatorlake.plans.discovery import identities, refresh_registry
from creatorlake.sources import captures as cap
from creatorlake.sources.store import TableStore, warehouse_root


@dataclass
class LoadResult:
    users: DataFrame
    posts: DataFrame
    user_batch: DataFrame
    post_batch: DataFrame
    # handle, user_key, post_key: what the captures of each registry handle gave
    made: DataFrame


def _store(spark: SparkSession, tables_dir: str, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, warehouse_root(spark), seed_dir=tables_dir)


def _registry(store: TableStore, inputs: Inputs) -> DataFrame:
    """The registry that the latest discovery run wrote to the store, else the given one."""
    written = store.read("username_search", schemas.loaded_schema("username_search"))
    return inputs.registry if written is None else written


def _captures(store: TableStore, inputs: Inputs) -> DataFrame:
    """The captures that an erasure left in the store, else the given ones."""
    written = store.read("captures", schemas.CAPTURES)
    return inputs.captures if written is None else written


def registered(captures: DataFrame, registry: DataFrame, platform: str, kind: str) -> DataFrame:
    """Captures of ``kind`` whose key is a normalised registry handle of ``platform``.

    The handles aren't made distinct first: only so does Spark, where the registry is too
    large to broadcast, filter large captures by a Bloom filter before their bodies are shuffled.
    """
    handles = held_handles(registry, platform).withColumnRenamed("handle", "key")
    return cap.of_kinds(captures, kind).join(handles, "key", "left_semi")


def _stage(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` once to the store and read it back, logging its row count.

    The count of a written Parquet table comes from the file footers, so it
    costs no second pass over the data.
    """
    staged = store.spark.read.parquet(store.write(name, df))
    log.info("%s: %s rows staged", name, staged.count())
    return staged


def _merge(store: TableStore, table: str, batch: DataFrame, key: str) -> DataFrame:
    schema = schemas.loaded_schema(table)
    target = store.read_or_empty(table, schema)
    merged = upsert(target, last_write_wins(batch, key), key)
    return store.spark.read.parquet(store.write(table, merged.select(*schema.fieldNames())))


# --- Instagram -------------------------------------------------------------------


def instagram_batches(
    captures: DataFrame, registry: DataFrame, as_of: dt.datetime, days: int, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Instagram user and post batches of registry handles, not yet merged."""
    regd = registered(captures, registry, "instagram", "instagram_profile")
    posts = instagram.instagram_posts(regd, as_of, days, limit, with_order=True)
    return instagram.user_batch(posts), instagram.post_batch(posts)


INSTAGRAM_TABLES = ("insta_user_data", "insta_post_data")


def load_instagram_tables(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = instagram.DEFAULT_DAYS,
    limit: int = instagram.DEFAULT_LIMIT,
    store: TableStore | None = None,
    captures: DataFrame | None = None,
    tables: tuple[str, ...] = INSTAGRAM_TABLES,
    run_key: str | None = None,
) -> LoadResult:
    """Instagram load; ``tables`` limits which stored tables are written (users first).

    With ``run_key``, which stands for the inputs as they are now, a record of completed writes is kept in the store
    (``_instagram_run``): a rerun under the same key reuses the staged batch
    and skips tables that the earlier, interrupted run already committed.
    """
    inputs = Inputs(spark, tables_dir)
    store = _store(spark, tables_dir, store)
    captures = _captures(store, inputs) if captures is None else captures
    registry = _registry(store, inputs)
    if run_key:
        run_key = f"{run_key}|{_state(captures)}|{_state(registry)}"
    record = store.read_json("_instagram_run") if run_key else None
    if record is None or record.get("run") != run_key:
        record = {"run": run_key, "done": [], "batch": None}
    if record["batch"]:
        posts = spark.read.parquet(record["batch"])
    else:
        regd = registered(captures, registry, "instagram", "instagram_profile")
        batch = instagram.instagram_posts(regd, as_of, days, limit, with_order=True)
        posts = _stage(store, "_batch_instagram", batch)
        record["batch"] = store.current_path("_batch_instagram")
        if run_key:
            store.write_json("_instagram_run", record)
    users_b, posts_b = instagram.user_batch(posts), instagram.post_batch(posts)
    batches = {"insta_user_data": (users_b, "user_id"), "insta_post_data": (posts_b, "post_id")}
    for table in INSTAGRAM_TABLES:
        if table not in tables or table in record["done"]:
            continue
        batch, key = batches[table]
        _merge(store, table, batch, key)
        record["done"].append(table)
        if run_key:
            store.write_json("_instagram_run", record)
    schema_u, schema_p = (schemas.loaded_schema(t) for t in INSTAGRAM_TABLES)
    return LoadResult(
        store.read_or_empty("insta_user_data", schema_u),
        store.read_or_empty("insta_post_data", schema_p),
        users_b,
        posts_b,
        _made(posts, "key", "user_id", "post_id"),
    )


def _made(batch: DataFrame, handle: str, user_key: str, post_key: str | None = None) -> DataFrame:
    post = F.col(post_key) if post_key else F.lit(None).cast("string")
    return batch.select(F.col(handle).alias("handle"), F.col(user_key).alias("user_key"), post.alias("post_key"))


def _state(table: DataFrame) -> str:
    """Changes when rows of the table do; captured bodies never change under one id, so they aren't read."""
    columns = [c for c in table.columns if c != "body"]
    return ":".join(map(str, table.agg(F.count("*"), F.bit_xor(F.xxhash64(*columns)), F.sum(F.hash(*columns).cast("long"))).first()))


def run_key_for(tables_dir: str, as_of: dt.datetime, *params) -> str:
    """Identity of one load run: the same inputs and parameters give the same key."""
    return "|".join(str(p) for p in (tables_dir, as_of.isoformat(), *params))


def resume_instagram_load(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    store: TableStore | None = None,
) -> DataFrame:
    """Run, or finish an interrupted run of, the Instagram load; returns the post table.

    Table writes are atomic versions and the run record lists the tables
    already committed, so the stored tables end as after one uninterrupted
    run; upserting the same batch again would change nothing either.
    """
    key = run_key_for(tables_dir, as_of, instagram.DEFAULT_DAYS, instagram.DEFAULT_LIMIT)
    return load_instagram_tables(spark, tables_dir, as_of, store=store, run_key=key).posts


def incremental_instagram_load(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    watermark: int | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Load only captures above the watermark; record the new watermark after the writes.

    Without an explicit ``watermark`` the one recorded by the previous run in
    the store is used (none on a first run). The filter on ``capture_id``
    reaches the Parquet scan, so a run reads only new row groups.
    """
    store = _store(spark, tables_dir, store)
    state = store.read_json("_instagram_watermark")
    if watermark is None and state is not None:
        watermark = state.get("watermark")
    captures = _captures(store, Inputs(spark, tables_dir))
    if watermark is not None:
        captures = captures.filter(F.col("capture_id") > F.lit(watermark))
    newest = captures.agg(F.max("capture_id").alias("m")).first()["m"]
    result = load_instagram_tables(spark, tables_dir, as_of, store=store, captures=captures)
    store.write_json(
        "_instagram_watermark", {"watermark": newest if newest is not None else watermark}
    )
    return result.posts


def load_instagram(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """Instagram load; returns the post table after the upsert."""
    return load_instagram_tables(spark, tables_dir, as_of, store=store).posts


def upsert_instagram_users(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """Instagram load; returns the user table after the upsert."""
    return load_instagram_tables(spark, tables_dir, as_of, store=store).users


# --- TikTok ------------------------------------------------------------------------


def tiktok_batches(parsed: DataFrame, limit: int = tiktok.DEFAULT_LIMIT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """User batch, video batch and owned video items lacking an id, from parsed profile pages."""
    blocks = tiktok.video_blocks(parsed, limit, with_order=True)
    owned = tiktok.owned_videos(blocks)
    posts_b = owned.select(
        "video_id",
        F.col("key").alias("username"),
        "video_url",
        parse_compact_count(F.col("views_text")).alias("video_views"),
        F.struct("fetched_at", "capture_id", "pos").alias(ORDER),
    )
    with_posts = parsed.join(owned.select("key").distinct(), "key", "left_semi")
    profiles = tiktok.tiktok_profiles(with_posts).join(
        with_posts.select("key", "fetched_at", "capture_id"), ["key", "capture_id"]
    )
    users_b = profiles.select(
        F.col("key").alias("username"),
        tiktok_profile_url(F.col("key")).alias("profile_url"),
        "followers",
        "total_likes",
        tiktok.clean_bio(F.col("bio")).alias("bio"),
        F.struct("fetched_at", "capture_id").alias(ORDER),
    )
    missing_id = blocks.filter(
        tiktok.is_owned(F.col("video_url"), F.col("key"))
        & tiktok_video_id(F.col("video_url")).isNull()
    )
    return users_b, posts_b, missing_id


def load_tiktok_tables(
    spark: SparkSession,
    tables_dir: str,
    limit: int = tiktok.DEFAULT_LIMIT,
    store: TableStore | None = None,
) -> LoadResult:
    """TikTok profiles and their own videos of registry handles, upserted users first."""
    inputs = Inputs(spark, tables_dir)
    store = _store(spark, tables_dir, store)
    regd = registered(_captures(store, inputs), _registry(store, inputs), "tiktok", "tiktok_profile")
    parsed = _stage(store, "_batch_tiktok", tiktok.parsed_profiles(regd))
    users_b, posts_b, missing_id = tiktok_batches(parsed, limit)
    users = _merge(store, "tiktok_user_data", users_b, "username")
    posts = _merge(store, "tiktok_post_data", posts_b, "video_id")
    # Reported, not written: the parsed pages are staged, so this reads no captures.
    log.info("tiktok: %s video items without an id were not written", missing_id.count())
    return LoadResult(users, posts, users_b, posts_b, _made(posts_b, "username", "username", "video_id"))


def load_tiktok(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """TikTok load; returns the video table after the upsert."""
    return load_tiktok_tables(spark, tables_dir, store=store).posts


def upsert_tiktok_users(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """TikTok load; returns the user table after the upsert."""
    return load_tiktok_tables(spark, tables_dir, store=store).users


# --- YouTube -----------------------------------------------------------------------


def registered_channels(captures: DataFrame, registry: DataFrame) -> DataFrame:
    """Channel records of registry handles, with the capture that each comes from."""
    regd = registered(captures, registry, "youtube", "youtube_channel")
    return youtube.youtube_channels(regd).withColumnsRenamed(
        {"fetched_at": "c_fetched_at", "capture_id": "c_capture_id"}
    )


def youtube_videos_with_stats(
    captures: DataFrame, channels: DataFrame, as_of: dt.datetime, days: int, limit: int
) -> DataFrame:
    """Channels paired with their kept videos and statistics (one row per video).

    Only the playlists of these channels are parsed.
    """
    playlists = channels.select(F.col("uploads_playlist_id").alias("key")).distinct()
    uploads = cap.of_kinds(captures, "youtube_playlist").join(playlists, "key", "left_semi")
    videos = youtube.youtube_videos(uploads, as_of, days, limit, with_order=True)
    return youtube.attach_video_stats(youtube.channel_videos(channels, videos), captures)


def youtube_batches(staged: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Channel batch and video batch from channel videos with statistics."""
    stamp = F.lit(as_of).cast("timestamp_ntz")
    posts_b = staged.select(
        "video_id",
        "channel_id",
        youtube.clean_video_text(F.col("video_title")).alias("video_title"),
        youtube.clean_video_text(F.col("video_description")).alias("video_description"),
        "video_published_at",
        "video_url",
        F.col("views").alias("video_views"),
        F.col("likes").alias("video_likes"),
        F.col("comments").alias("video_comments"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
        F.struct("fetched_at", "capture_id", "pos").alias(ORDER),
    )
    users_b = staged.select(
        "channel_id",
        F.col("key").alias("username"),
        normalize_text(F.col("channel_title")).alias("channel_title"),
        youtube.clean_channel_description(F.col("channel_description")).alias("channel_description"),
        "subscriber_count",
        "total_view_count",
        "total_video_count",
        "uploads_playlist_id",
        "channel_created_at",
        "profile_url",
        "thumbnail_url",
        F.struct(F.col("c_fetched_at"), F.col("c_capture_id")).alias(ORDER),
    )
    return users_b, posts_b


def load_youtube_tables(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = youtube.DEFAULT_DAYS,
    limit: int = youtube.DEFAULT_LIMIT,
    store: TableStore | None = None,
) -> LoadResult:
    """YouTube channels and recent videos with statistics of registry handles, upserted channels first."""
    inputs = Inputs(spark, tables_dir)
    store = _store(spark, tables_dir, store)
    captures = _captures(store, inputs)
    channels = _stage(store, "_channels_youtube", registered_channels(captures, _registry(store, inputs)))
    staged = _stage(store, "_batch_youtube", youtube_videos_with_stats(captures, channels, as_of, days, limit))
    users_b, posts_b = youtube_batches(staged, as_of)
    users = _merge(store, "youtube_user_data", users_b, "channel_id")
    posts = _merge(store, "youtube_post_data", posts_b, "video_id")
    return LoadResult(users, posts, users_b, posts_b, _made(staged, "key", "channel_id", "video_id"))


def load_youtube(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """YouTube load; returns the video table after the upsert."""
    return load_youtube_tables(spark, tables_dir, as_of, store=store).posts


def upsert_youtube_channels(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """YouTube load; returns the channel table after the upsert."""
    return load_youtube_tables(spark, tables_dir, as_of, store=store).users


# --- X -------------------------------------------------------------------------------


def registered_x_profiles(captures: DataFrame, registry: DataFrame) -> DataFrame:
    """X user records of registry handles, with the capture that each comes from."""
    return x.x_profiles(registered(captures, registry, "x", "x_user"), with_order=True)


def tweet_responses(captures: DataFrame, profiles: DataFrame) -> DataFrame:
    """Tweet captures of the given users."""
    users = profiles.select(F.col("user_id").alias("key")).distinct()
    return cap.of_kinds(captures, "x_tweets").join(users, "key", "left_semi")


def x_batch(captures: DataFrame, profiles: DataFrame, limit: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per X user from its last kept tweet, cleaned, with write order."""
    tweets = x.x_tweets(tweet_responses(captures, profiles), limit)
    last = tweets.groupBy("user_id").agg(
        F.max(
            F.struct("pos", "created_at", "text", "like_count", "retweet_count", "reply_count")
        ).alias("t")
    )
    joined = profiles.join(last, "user_id", "inner")
    zero = F.lit(0).cast("long")
    return joined.select(
        *extra,
        F.col("user_id").alias("id"),
        "created_at",
        x.clean_x_username(F.col("username")).alias("username"),
        x.clean_x_text(F.col("description")).alias("bio"),
        "location",
        "profile_image_url",
        F.coalesce("followers_count", zero).alias("followers"),
        F.coalesce("verified", F.lit(False)).alias("is_verified"),
        F.col("t.created_at").alias("published_at"),
        x.clean_x_text(F.col("t.text")).alias("text"),
        F.coalesce("t.like_count", zero).alias("likes"),
        F.coalesce("t.retweet_count", zero).alias("retweets"),
        F.coalesce("t.reply_count", zero).alias("comments_count"),
        F.struct("fetched_at", "capture_id").alias(ORDER),
    )


def load_x_tables(
    spark: SparkSession,
    tables_dir: str,
    limit: int = x.DEFAULT_LIMIT,
    store: TableStore | None = None,
) -> LoadResult:
    """X profiles with their last kept tweet for registry handles, upserted by user id."""
    inputs = Inputs(spark, tables_dir)
    store = _store(spark, tables_dir, store)
    profiles = _stage(store, "_profiles_x", registered_x_profiles(_captures(store, inputs), _registry(store, inputs)))
    staged = _stage(store, "_batch_x", x_batch(_captures(store, inputs), profiles, limit, extra=("key",)))
    batch = staged.drop("key")
    table = _merge(store, "influencer_x", batch, "id")
    return LoadResult(table, table, batch, batch, _made(staged, "key", "id"))


def load_x(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """X load; returns the X table after the upsert (one row per user)."""
    return load_x_tables(spark, tables_dir, store=store).posts


def tweet_batch(captures: DataFrame, registry: DataFrame) -> DataFrame:
    """Every tweet in any usable response of registered X users, cleaned, with write order."""
    responses = cap.usable(tweet_responses(captures, registered_x_profiles(captures, registry)))
    zero = F.lit(0).cast("long")
    return x.tweets_in(responses).select(
        "tweet_id",
        "user_id",
        F.col("created_at").alias("published_at"),
        x.clean_x_text(F.col("text")).alias("text"),
        F.coalesce("like_count", zero).alias("likes"),
        F.coalesce("retweet_count", zero).alias("retweets"),
        F.coalesce("reply_count", zero).alias("comments_count"),
        F.struct("t_fetched_at", "t_capture_id", "pos").alias(ORDER),
    )


def load_x_history(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Keep every captured tweet of registered X users; returns the tweet table after the upsert.

    ``load_x`` keeps one tweet per user. Here older responses count too, each tweet
    with its latest observed counts, and stored tweets are never deleted.
    """
    inputs = Inputs(spark, tables_dir)
    store = _store(spark, tables_dir, store)
    return _merge(store, "x_post_data", tweet_batch(_captures(store, inputs), _registry(store, inputs)), "tweet_id")


# --- all platforms ---------------------------------------------------------------------


def _load_each(spark: SparkSession, tables_dir: str, as_of: dt.datetime, store: TableStore) -> dict[str, LoadResult]:
    """Results of the four loads by platform.

    Loads are independent: if one fails, the others are still written, and then
    the failures are raised together.
    """
    jobs = {
        "instagram": lambda: load_instagram_tables(spark, tables_dir, as_of, store=store),
        "tiktok": lambda: load_tiktok_tables(spark, tables_dir, store=store),
        "youtube": lambda: load_youtube_tables(spark, tables_dir, as_of, store=store),
        "x": lambda: load_x_tables(spark, tables_dir, store=store),
    }
    results: dict[str, LoadResult] = {}
    failures: list[Exception] = []
    for platform, job in jobs.items():
        try:
            results[platform] = job()
        except Exception as error:
            error.add_note(f"in the {platform} load")
            failures.append(error)
    if failures:
        raise ExceptionGroup("some platforms were not loaded", failures)
    return results


def load_all_platforms(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    store: TableStore | None = None,
) -> DataFrame:
    """Run the four loads over one capture table; row count per stored table afterwards."""
    store = _store(spark, tables_dir, store)
    _load_each(spark, tables_dir, as_of, store)
    tables = [
        "insta_user_data",
        "insta_post_data",
        "tiktok_user_data",
        "tiktok_post_data",
        "youtube_user_data",
        "youtube_post_data",
        "influencer_x",
    ]
    counts = None
    for name in tables:
        df = store.read(name)
        if df is None:
            continue
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def discover_and_load(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    as_of: dt.datetime = DEFAULT_AS_OF,
    store: TableStore | None = None,
) -> DataFrame:
    """Discover creators, make them the registry, and load them on all platforms.

    Returns what the loads made of each registry row. With a ``store`` that lasts, its
    registry and tables are where the next run starts.
    """
    store = _store(spark, tables_dir, store)
    rows = refresh_registry(spark, tables_dir, threshold, as_of, store)
    results = _load_each(spark, tables_dir, as_of, store)
    columns = {
        "instagram": ("instagram_user_id", "instagram_posts"),
        "tiktok": ("tiktok_profile", "tiktok_videos"),
        "youtube": ("youtube_channel_id", "youtube_videos"),
        "x": ("x_user_id", None),
    }
    kept = ["instagram_username"]
    for platform, (user, posts) in columns.items():
        made = results[platform].made.groupBy(F.col("handle").alias("_handle")).agg(
            F.max("user_key").alias(user), F.count_distinct("post_key").alias("_posts")
        )
        handle = nonempty(normalize_handle(F.col(f"{platform}_username"), platform))
        # Rows without a handle get a value that no handle has, each its own, so they don't meet in one task.
        rows = rows.withColumn("_handle", F.coalesce(handle, F.concat(F.lit(" "), F.col("id").cast("string"))))
        rows = rows.join(made, "_handle", "left").drop("_handle")
        rows = rows.withColumn(posts, F.coalesce("_posts", F.lit(0)).cast("long")) if posts else rows
        rows = rows.drop("_posts")
        kept += [user, posts] if posts else [user]
    return rows.select(kept)


def run_counts(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    threshold: int = 50_000,
) -> DataFrame:
    """The counts the jobs log: handles found and matched, and batch sizes of each load.

    Batch sizes are distinct keys of the batches before they are merged with
    the stored tables. Nothing is written.
    """
    inputs = Inputs(spark, tables_dir)
    captures, reg = inputs.captures, inputs.registry
    _, ig_posts = instagram_batches(captures, reg, as_of, instagram.DEFAULT_DAYS, instagram.DEFAULT_LIMIT)
    parsed = tiktok.parsed_profiles(registered(captures, reg, "tiktok", "tiktok_profile"))
    # A profile is loaded only with videos, so the video batch names every loaded profile.
    _, tt_posts, _ = tiktok_batches(parsed, tiktok.DEFAULT_LIMIT)
    yt_videos = youtube_videos_with_stats(
        captures, registered_channels(captures, reg), as_of, youtube.DEFAULT_DAYS, youtube.DEFAULT_LIMIT
    )
    x_users = x_batch(captures, registered_x_profiles(captures, reg), x.DEFAULT_LIMIT)

    def counts(df: DataFrame, **metrics: Column) -> DataFrame:
        """One row per metric, all from one pass over ``df``."""
        pairs = [F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in metrics]
        return df.agg(*[c.alias(name) for name, c in metrics.items()]).select(F.inline(F.array(*pairs)))

    parts = [
        counts(
            identities(captures, threshold),
            discovered_handles=F.count(F.lit(1)),
            youtube_matched=F.count("youtube_username"),
            tiktok_matched=F.count("tiktok_username"),
            x_matched=F.count("x_username"),
        ),
        counts(ig_posts, instagram_users=F.count_distinct("user_id"), instagram_posts=F.count_distinct("post_id")),
        counts(tt_posts, tiktok_users=F.count_distinct("username"), tiktok_videos=F.count_distinct("video_id")),
        counts(yt_videos, youtube_channels=F.count_distinct("channel_id"), youtube_videos=F.count_distinct("video_id")),
        counts(x_users, x_users=F.count_distinct("id")),
    ]
    return reduce(DataFrame.unionByName, parts)
