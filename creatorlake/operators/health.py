"""Capture bookkeeping: what to fetch, what is missing, what is stale, how healthy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlake.functions.handles import nonempty, normalize_handle
from creatorlake.functions.text import strip_edges
from creatorlake.operators.registry import HANDLE_COLUMNS
from creatorlake.sources import captures as cap

SEARCH_OFFSETS = (0, 10, 20, 30)
LOOKUP_KINDS = ("youtube_lookup", "youtube_fallback", "tiktok_lookup", "x_lookup")
PROFILE_KINDS = {
    "instagram_profile": "instagram",
    "tiktok_profile": "tiktok",
    "youtube_channel": "youtube",
    "x_user": "x",
}


def lookup_requests(
    keywords: DataFrame, registry: DataFrame, offsets: tuple[int, ...] = SEARCH_OFFSETS
) -> DataFrame:
    """Every (kind, key) the jobs need captured, distinct."""
    search = keywords.select(
        F.lit("search_page").alias("kind"),
        F.explode(
            F.transform(
                F.array(*[F.lit(o) for o in offsets]),
                lambda o: F.concat(F.col("keyword"), F.lit(":"), o.cast("string")),
            )
        ).alias("key"),
    )
    ig = nonempty(strip_edges(F.col("instagram_username")))
    lookups = registry.select(
        F.explode(F.array(*[F.lit(k) for k in LOOKUP_KINDS])).alias("kind"), ig.alias("key")
    )
    profiles = registry.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(kind).alias("kind"),
                        nonempty(normalize_handle(F.col(HANDLE_COLUMNS[p]), p)).alias("key"),
                    )
                    for kind, p in PROFILE_KINDS.items()
                ]
            )
        )
    )
    return (
        search.unionByName(lookups)
        .unionByName(profiles)
        .filter(F.col("key").isNotNull())
        .distinct()
    )


def missing_captures(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Requests without a usable capture, with attempts and the last attempt's status."""
    kinds = [r for r in ("search_page", *LOOKUP_KINDS, *PROFILE_KINDS)]
    attempts = (
        cap.of_kinds(captures, kinds)
        .select(
            "kind",
            "key",
            "capture_id",
            "fetched_at",
            "http_status",
            cap.is_usable(F.col("http_status"), F.col("body")).alias("ok"),
        )
        .groupBy("kind", "key")
        .agg(
            F.count_distinct("capture_id").alias("attempts"),
            F.max("ok").alias("any_ok"),
            F.max(F.struct("fetched_at", "capture_id", "http_status")).alias("last"),
        )
    )
    joined = requests.join(attempts, ["kind", "key"], "left")
    return joined.filter(~F.coalesce(F.col("any_ok"), F.lit(False))).select(
        "kind",
        "key",
        F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
        F.col("last.http_status").alias("last_status"),
    )


ID_RANGES = 4096


def capture_status_summary(captures: DataFrame) -> DataFrame:
    """Per kind: rows, distinct captures, usable, failed, no response, repeated rows, late.

    A capture is late when some capture of any kind with a smaller id was
    fetched later (see ``late_captures``).
    """
    # Only whether there is a body matters; bodies themselves stay out of the shuffle.
    distinct = captures.select(
        "capture_id", "kind", "fetched_at", "http_status", F.col("body").isNotNull().alias("has_body")
    ).dropDuplicates(["capture_id"])
    late = late_captures(distinct.select("capture_id", "fetched_at"))
    per_capture = distinct.join(late, "capture_id", "left")
    stats = per_capture.groupBy("kind").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count(F.when((F.col("http_status") == 200) & F.col("has_body"), 1)).alias(
            "usable"
        ),
        F.count(F.when(F.col("http_status").isNotNull() & (F.col("http_status") != 200), 1)).alias(
            "failed"
        ),
        F.count(F.when(F.col("http_status").isNull(), 1)).alias("no_response"),
        F.count(F.when(F.coalesce(F.col("is_late"), F.lit(False)), 1)).alias("late"),
    )
    rows = captures.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(stats, "kind").select(
        "kind",
        "rows",
        "captures",
        "usable",
        "failed",
        "no_response",
        (F.col("rows") - F.col("captures")).alias("repeated"),
        "late",
    )


def late_captures(ids: DataFrame) -> DataFrame:
    """capture_id, is_late: whether any smaller capture id has a later fetched_at.

    That is a running maximum of fetched_at in capture-id order. A single
    ordered window would pull every row into one task, so the ids, which are
    arrival numbers, are cut into ``ID_RANGES`` ranges of equal width between the
    least and the largest. Each range keeps its own running maximum, and the
    maximum of all earlier ranges comes from a broadcast of one row per range.
    """
    bounds = ids.agg(F.min("capture_id").alias("low"), F.max("capture_id").alias("high")).first()
    low, high = bounds["low"] or 0, bounds["high"] or 0
    width = (high - low) // ID_RANGES + 1
    ranged = ids.withColumn("rng", F.floor((F.col("capture_id") - low) / width))
    w = Window.partitionBy("rng").orderBy("capture_id").rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("prev_max", F.max("fetched_at").over(w))
    range_max = ranged.groupBy("rng").agg(F.max("fetched_at").alias("rmax"))
    earlier = range_max.withColumn(
        "before_max",
        F.max("rmax").over(Window.orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("rng", "before_max")
    joined = within.join(F.broadcast(earlier), "rng", "left")
    prior = F.greatest(F.col("prev_max"), F.col("before_max"))
    return joined.select(
        "capture_id", F.coalesce(prior > F.col("fetched_at"), F.lit(False)).alias("is_late")
    )


def registered_captures(captures: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct profile captures whose key is a registry handle of that platform."""
    handles = registry.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(kind).alias("kind"),
                        nonempty(normalize_handle(F.col(HANDLE_COLUMNS[p]), p)).alias("key"),
                    )
                    for kind, p in PROFILE_KINDS.items()
                ]
            )
        )
    ).filter(F.col("key").isNotNull()).distinct()
    rows = cap.of_kinds(captures, list(PROFILE_KINDS)).select("capture_id", "kind", "key", "fetched_at")
    kept = rows.join(handles, ["kind", "key"], "left_semi")
    return cap.distinct_captures(kept).select("capture_id", "kind", "key", "fetched_at")


def stale_profiles(
    captures: DataFrame,
    stored: dict[str, DataFrame],
    as_of: dt.datetime,
    max_age_days: int = 30,
) -> DataFrame:
    """Stored profiles whose freshest usable capture is older than ``max_age_days`` or absent."""
    parts = []
    for table, kind, key_expr, pk in (
        ("insta_user_data", "instagram_profile", F.lower(strip_edges(F.col("username"))), "user_id"),
        ("tiktok_user_data", "tiktok_profile", F.lower(strip_edges(F.col("username"))), "username"),
        ("youtube_user_data", "youtube_channel", F.lower(strip_edges(F.col("username"))), "channel_id"),
        ("influencer_x", "x_tweets", F.col("id"), "id"),
    ):
        parts.append(
            stored[table].select(
                F.lit(table).alias("table_name"),
                F.lit(kind).alias("kind"),
                key_expr.alias("key"),
                F.col(pk).cast("string").alias("profile_key"),
            )
        )
    profiles = parts[0]
    for p in parts[1:]:
        profiles = profiles.unionByName(p)
    fresh = (
        cap.usable(cap.of_kinds(captures, ["instagram_profile", "tiktok_profile", "youtube_channel", "x_tweets"]))
        .groupBy("kind", "key")
        .agg(F.max("fetched_at").alias("last_fetched"))
    )
    limit = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(max_age_days))
    joined = profiles.join(fresh, ["kind", "key"], "left")
    return joined.filter(F.col("last_fetched").isNull() | (F.col("last_fetched") < limit)).select(
        "table_name", "profile_key", "last_fetched"
    )
