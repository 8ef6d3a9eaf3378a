"""Versions of public profiles: which username, name and bio were current when.

Sightings are kept, not only versions: a late capture may fall inside a version and cut it
in two, which needs the times at which that version was seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlake import schemas
from creatorlake.operators.growth import PROFILE, first_item, with_last_before
from creatorlake.operators.instagram import with_profile
from creatorlake.sources import captures as cap
from creatorlake.sources.html import tiktok_profile_col

SHOWN = ["username", "name", "bio"]


def sightings(captures: DataFrame) -> DataFrame:
    """What every usable profile capture showed: ``platform``, ``profile_key``, ``fetched_at``, ``capture_id`` and the texts."""

    def responses(kind: str) -> DataFrame:
        return cap.usable(cap.of_kinds(captures, kind))

    def of(platform: str, rows: DataFrame, key: str, username: str, name: str | None, bio: str) -> DataFrame:
        return rows.select(
            F.lit(platform).alias("platform"),
            F.col(key).alias("profile_key"),
            "fetched_at",
            "capture_id",
            F.col(username).alias("username"),
            (F.col(name) if name else F.lit(None).cast("string")).alias("name"),
            F.col(bio).alias("bio"),
        )

    channels = responses("youtube_channel").withColumn("r", first_item(schemas.YOUTUBE_CHANNEL, "items"))
    x_users = responses("x_user").withColumn("r", first_item(schemas.X_USER, "data"))
    pages = responses("tiktok_profile").withColumn("r", tiktok_profile_col(F.col("body")))
    found = [
        of("instagram", with_profile(responses("instagram_profile")), "r.id", "r.username", "r.name", "r.biography"),
        of("youtube", channels, "r.id", "key", "r.snippet.title", "r.snippet.description"),
        of("x", x_users, "r.id", "r.username", "r.name", "r.description"),
        of("tiktok", pages, "key", "key", None, "r.bio"),
    ]
    return reduce(DataFrame.unionByName, found).filter("profile_key IS NOT NULL")


def profile_versions(seen: DataFrame) -> DataFrame:
    """A row for each longest run of sightings of a profile that show the same texts.

    Null equals null. Of sightings at one moment the latest capture's counts. Only the first
    sighting of each run goes on to the step that orders all versions of a profile.
    """
    shown = F.struct(*SHOWN)
    moments = (
        seen.groupBy(*PROFILE, "fetched_at")
        .agg(F.max(F.struct("capture_id", shown.alias("shown")))["shown"].alias("shown"))
    )
    first = with_last_before(moments, "shown", "fetched_at").filter(~F.col("earlier").eqNullSafe(F.col("shown")))
    following = F.lead("fetched_at").over(Window.partitionBy(*PROFILE).orderBy("fetched_at"))
    return first.select(*PROFILE, "shown.*", F.col("fetched_at").alias("valid_from"), following.alias("valid_to"))
