"""What to erase when creators ask for it.

A request names a handle, valid on every platform. Registry rows that are the same creator
go together, with all their handles. Handles compare trimmed, in lower case and without
leading '@'.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlake.functions.handles import PLATFORMS, nonempty, normalize_handle
from creatorlake.operators.clusters import identity_clusters
from creatorlake.operators.registry import scan_handles
from creatorlake.operators.x import x_profiles
from creatorlake.operators.youtube import youtube_channels
from creatorlake.sources import captures as cap

# Platform, user table with its key, post table with its key and the column that names the user.
STORED = (
    ("instagram", "insta_user_data", "user_id", "insta_post_data", "post_id", "user_id"),
    ("tiktok", "tiktok_user_data", "username", "tiktok_post_data", "video_id", "username"),
    ("youtube", "youtube_user_data", "channel_id", "youtube_post_data", "video_id", "channel_id"),
    ("x", "influencer_x", "id", "x_post_data", "tweet_id", "user_id"),
)
# Whose handle the key of a capture is.
KEYED_BY_HANDLE = {
    "instagram": ("instagram_profile", "youtube_lookup", "youtube_fallback", "tiktok_lookup", "x_lookup"),
    "tiktok": ("tiktok_profile",),
    "youtube": ("youtube_channel",),
    "x": ("x_user",),
}


def _plain(handle: str | Column) -> Column:
    return nonempty(normalize_handle(F.col(handle) if isinstance(handle, str) else handle, "x"))


def erased_creators(requests: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registry ``id`` of every row to erase, and ``platform`` and ``handle`` of all that goes with them."""
    asked = requests.select(_plain("handle").alias("handle")).filter("handle IS NOT NULL").distinct()
    held = scan_handles(registry).select("id", "platform", _plain("handle").alias("handle"))
    clusters = identity_clusters(registry).select("id", "cluster_id")
    hit = held.join(asked, "handle", "left_semi").select("id").distinct().join(clusters, "id").select("cluster_id").distinct()
    ids = clusters.join(hit, "cluster_id", "left_semi").select("id").checkpoint()
    everywhere = asked.select(F.explode(F.array(*map(F.lit, PLATFORMS))).alias("platform"), "handle")
    own = held.join(ids, "id", "left_semi").select("platform", "handle").filter("handle IS NOT NULL")
    return ids, everywhere.union(own).distinct().checkpoint()


def erased_rows(tables: dict[str, DataFrame], captures: DataFrame, ids: DataFrame, handles: DataFrame) -> DataFrame:
    """``table_name`` and ``key_value`` of every stored row, registry row and capture to erase, each once."""

    def of(platform: str, rows: DataFrame, column: str) -> DataFrame:
        erased = handles.filter(F.col("platform") == platform).select(F.col("handle").alias("_handle"))
        return rows.join(erased, _plain(column) == F.col("_handle"), "left_semi")

    def listed(name: str, rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"))

    found = [listed("username_search", ids, "id")]
    users = {}
    for platform, user_table, user_key, post_table, post_key, post_user in STORED:
        users[platform] = of(platform, tables[user_table], "username")
        gone = users[platform].select(F.col(user_key).alias(post_user))
        found += [listed(user_table, users[platform], user_key), listed(post_table, tables[post_table].join(gone, post_user, "left_semi"), post_key)]
    # Bodies are needed only to read channels and profiles, never in the joins below.
    keys = captures.select("capture_id", "kind", "key")
    for platform, kinds in KEYED_BY_HANDLE.items():
        found.append(listed("captures", of(platform, cap.of_kinds(keys, kinds), "key"), "capture_id"))
    made = {
        "youtube_playlist": of("youtube", youtube_channels(captures).select("key", F.col("uploads_playlist_id").alias("made")), "key")
        .select("made")
        .union(users["youtube"].select("uploads_playlist_id")),
        "x_tweets": of("x", x_profiles(captures).select("key", F.col("user_id").alias("made")), "key").select("made").union(users["x"].select("id")),
    }
    for kind, owners in made.items():
        rows = cap.of_kinds(keys, kind)
        found.append(listed("captures", rows.join(owners, rows["key"] == owners["made"], "left_semi"), "capture_id"))
    return reduce(DataFrame.union, found).distinct()


def without(table: DataFrame, erased: DataFrame) -> DataFrame:
    """The rows of a table whose first column isn't among the ``key_value`` of ``erased``."""
    return table.join(erased, table[table.columns[0]].cast("string") == erased["key_value"], "left_anti")
