"""Instagram Graph API responses: classification, flattening, cleaning and batches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlake import schemas
from creatorlake.functions.handles import instagram_profile_url
from creatorlake.functions.text import (
    blank_chars,
    delete_chars,
    strip_emoji,
    strip_mentions,
    strip_trailing_slash,
    strip_urls,
)
from creatorlake.functions.times import parse_iso_offset
from creatorlake.sources import captures as cap

# Graph API error codes that mean "slow down".
RATE_LIMIT_CODES = (4, 17, 613)
DEFAULT_DAYS = 180
DEFAULT_LIMIT = 10


def parse_profile(body: Column) -> Column:
    return F.from_json(body, schemas.INSTAGRAM_PROFILE)


def _with_parsed(parsed: Column, use: Callable[[Column], Column]) -> Column:
    """``use(parsed)`` with the response parsed once, however often ``use`` mentions it."""
    return F.transform(F.array(parsed), use)[0]


def classify(body: Column, http_status: Column, parsed: Column | None = None) -> Column:
    """Outcome of one response: OK, RATE_LIMIT, API_ERROR, NOT_BUSINESS or NETWORK_FAIL."""
    if parsed is None:
        outline = F.from_json(body, schemas.INSTAGRAM_OUTCOME)
        return _with_parsed(outline, lambda p: classify(body, http_status, p))
    is_object = F.json_object_keys(body).isNotNull()
    err = parsed["error"]
    msg = F.lower(err["message"])
    rate = err["code"].isin(*RATE_LIMIT_CODES) | msg.contains("rate limit") | msg.contains(
        "too many"
    )
    return (
        F.when(
            (http_status != 200) | http_status.isNull() | body.isNull() | ~F.coalesce(is_object, F.lit(False)),
            F.lit("NETWORK_FAIL"),
        )
        .when(err.isNotNull() & F.coalesce(rate, F.lit(False)), F.lit("RATE_LIMIT"))
        .when(err.isNotNull(), F.lit("API_ERROR"))
        .when(parsed["business_discovery"].isNull(), F.lit("NOT_BUSINESS"))
        .otherwise(F.lit("OK"))
    )


def classify_responses(captures: DataFrame) -> DataFrame:
    """Per instagram_profile key: the status of its latest capture of any status."""
    latest = cap.latest_of(
        cap.of_kinds(captures, "instagram_profile"), status=classify(F.col("body"), F.col("http_status"))
    )
    return latest.select("key", "capture_id", "status")


def with_profile(rows: DataFrame) -> DataFrame:
    """Adds ``r``, the business_discovery struct of responses that classify OK, else null."""
    body, http_status = F.col("body"), F.col("http_status")
    ok = lambda p: F.when(classify(body, http_status, p) == "OK", p["business_discovery"])
    return rows.withColumn("r", _with_parsed(parse_profile(body), ok))


def latest_responses(captures: DataFrame) -> DataFrame:
    """Latest usable instagram_profile capture of each key, parsed.

    Columns: capture_id, key, fetched_at, r (see ``with_profile``).
    """
    return cap.latest_of(with_profile(cap.usable(cap.of_kinds(captures, "instagram_profile"))), r=F.col("r"))


def ok_responses(captures: DataFrame) -> DataFrame:
    """The latest responses that classify OK."""
    return latest_responses(captures).filter(F.col("r").isNotNull())


def media_items(responses: DataFrame, limit: int | None = None) -> DataFrame:
    """One row per media item (optionally only the first ``limit``), with its position."""
    items = F.col("r.media.data")
    if limit is not None:
        items = F.slice(items, 1, limit)
    return responses.select(
        "capture_id", "key", "fetched_at", "r", F.posexplode(items).alias("pos", "m")
    ).withColumn("pos", F.col("pos").cast("int"))


def cutoff(as_of: dt.datetime, days: int) -> Column:
    return F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))


def instagram_posts(
    captures: DataFrame,
    as_of: dt.datetime,
    days: int = DEFAULT_DAYS,
    limit: int = DEFAULT_LIMIT,
    with_order: bool = False,
) -> DataFrame:
    """The loader's raw batch: first ``limit`` media of OK responses, kept when recent."""
    return recent_media(ok_responses(captures), as_of, days, limit, with_order)


def recent_media(
    responses: DataFrame, as_of: dt.datetime, days: int, limit: int, with_order: bool = False
) -> DataFrame:
    """The raw batch of responses that are already chosen and parsed (see ``ok_responses``)."""
    items = media_items(responses, limit).withColumn(
        "ts", parse_iso_offset(F.col("m.timestamp"))
    )
    kept = items.filter(F.col("ts") >= cutoff(as_of, days))
    cols = [
        "key",
        "pos",
        F.col("r.id").alias("user_id"),
        F.col("r.username").alias("username"),
        F.col("r.name").alias("name"),
        F.col("r.biography").alias("bio"),
        F.col("r.profile_picture_url").alias("profile_picture_url"),
        F.col("r.followers_count").alias("follower_count"),
        F.col("r.media_count").alias("media_count"),
        F.col("m.id").alias("post_id"),
        F.col("m.caption").alias("post_caption"),
        F.col("m.like_count").alias("like_count"),
        F.col("m.comments_count").alias("comments_count"),
        F.col("ts").alias("timestamp"),
        F.col("m.media_url").alias("post_media_url"),
        F.col("m.permalink").alias("post_permalink"),
        instagram_profile_url(F.col("r.username")).alias("profile_url"),
    ]
    if with_order:
        cols += ["fetched_at", "capture_id"]
    return kept.select(*cols)


def cast_with_defaults(posts: DataFrame) -> DataFrame:
    """Stored types and defaults: null counts 0, null name ''."""
    zero = F.lit(0).cast("long")
    return posts.select(
        "key",
        "pos",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("follower_count", zero).alias("follower_count"),
        F.coalesce("media_count", zero).alias("media_count"),
        F.coalesce("like_count", zero).alias("like_count"),
        F.coalesce("comments_count", zero).alias("comments_count"),
        F.col("post_id").cast("string").alias("post_id"),
    )


# --- cleaning chains -------------------------------------------------------------


def clean_name(c: Column) -> Column:
    """Null to '', then emoji removed."""
    return strip_emoji(F.coalesce(c, F.lit("")))


def clean_bio(c: Column) -> Column:
    """Delete '/', mentions to a space, emoji removed, blank '|', '#', '&'."""
    return blank_chars(strip_emoji(strip_mentions(delete_chars(c, "/"), " ")), "|#&")


def clean_caption(c: Column) -> Column:
    """Mentions deleted, URL-like runs deleted, emoji removed; hashtags stay."""
    return strip_emoji(strip_urls(strip_mentions(c, "")))


# --- batches for the stored tables -------------------------------------------------


def post_batch(posts: DataFrame) -> DataFrame:
    """Cleaned post rows with their write order (fetched_at, capture_id, pos)."""
    zero = F.lit(0).cast("long")
    return posts.select(
        F.col("post_id"),
        clean_caption(F.col("post_caption")).alias("post_caption"),
        F.coalesce("like_count", zero).alias("like_count"),
        F.coalesce("comments_count", zero).alias("comments_count"),
        F.col("timestamp"),
        strip_trailing_slash(F.col("post_media_url")).alias("post_media_url"),
        F.col("post_permalink"),
        F.col("user_id"),
        F.struct("fetched_at", "capture_id", "pos").alias("_order"),
    )


def user_batch(posts: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Cleaned user rows, one per post (collapsed later by key), with write order."""
    zero = F.lit(0).cast("long")
    return posts.select(
        *extra,
        F.col("user_id"),
        F.col("username"),
        clean_name(F.col("name")).alias("name"),
        F.col("profile_url"),
        F.coalesce("follower_count", zero).alias("follower_count"),
        clean_bio(F.col("bio")).alias("bio"),
        F.coalesce("media_count", zero).alias("media_count"),
        strip_trailing_slash(F.col("profile_picture_url")).alias("profile_picture_url"),
        F.struct("fetched_at", "capture_id").alias("_order"),
    )


# --- observation history -------------------------------------------------------------


def ok_observations(captures: DataFrame) -> DataFrame:
    """Every usable instagram_profile capture whose body classifies OK, parsed.

    Repeated rows of a capture stay: removing them here would shuffle whole responses,
    and the callers group by capture anyway.
    """
    rows = with_profile(cap.usable(cap.of_kinds(captures, "instagram_profile")))
    return rows.filter(F.col("r").isNotNull()).select("capture_id", "key", "fetched_at", "r")


def post_count_history(captures: DataFrame) -> DataFrame:
    """Like and comment counts of each post at every capture that showed it."""
    items = media_items(ok_observations(captures)).filter(F.col("m.id").isNotNull())
    first = items.groupBy(F.col("m.id").alias("post_id"), "capture_id").agg(
        F.min(
            F.struct(
                "pos",
                "fetched_at",
                F.col("r.id").alias("user_id"),
                F.col("m.like_count").alias("like_count"),
                F.col("m.comments_count").alias("comments_count"),
            )
        ).alias("o")
    )
    return first.select(
        "post_id",
        "capture_id",
        "o.fetched_at",
        "o.user_id",
        "o.like_count",
        "o.comments_count",
    )


def latest_post_counts(captures: DataFrame) -> DataFrame:
    """Per post: the most recently observed counts and how many captures showed it."""
    items = media_items(ok_observations(captures)).filter(F.col("m.id").isNotNull())
    agg = items.groupBy(F.col("m.id").alias("post_id")).agg(
        F.max(
            F.struct(
                "fetched_at",
                "capture_id",
                "pos",
                F.col("r.id").alias("user_id"),
                F.col("m.like_count").alias("like_count"),
                F.col("m.comments_count").alias("comments_count"),
            )
        ).alias("o"),
        F.count_distinct("capture_id").alias("n_observations"),
    )
    return agg.select(
        "post_id",
        "o.user_id",
        "o.capture_id",
        "o.fetched_at",
        "o.like_count",
        "o.comments_count",
        "n_observations",
    )
