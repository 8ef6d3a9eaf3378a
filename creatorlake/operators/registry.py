"""Jobs over the creator registry (``username_search``) and the handle file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlake.functions.handles import (
    PLATFORMS,
    instagram_profile_url,
    nonempty,
    normalize_handle,
    tiktok_profile_url,
    youtube_profile_url,
)
from creatorlake.functions.text import strip_edges

HANDLE_COLUMNS = {p: f"{p}_username" for p in PLATFORMS}


def normalize_handles(registry: DataFrame) -> DataFrame:
    """id and the four handle columns trimmed, lower-cased, X without leading '@'."""
    return registry.select(
        "id",
        *[normalize_handle(F.col(c), p).alias(c) for p, c in HANDLE_COLUMNS.items()],
    )


def scan_handles(registry: DataFrame) -> DataFrame:
    """(id, platform, handle) for every non-null stored handle, unchanged."""
    long = registry.select(
        "id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(p).alias("platform"), F.col(c).alias("handle"))
                    for p, c in HANDLE_COLUMNS.items()
                ]
            )
        ),
    )
    return long.filter(F.col("handle").isNotNull())


def platform_handles(registry: DataFrame) -> DataFrame:
    """(id, platform, handle) with normalised, non-empty handles."""
    long = registry.select(
        "id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(p).alias("platform"),
                        nonempty(normalize_handle(F.col(c), p)).alias("handle"),
                    )
                    for p, c in HANDLE_COLUMNS.items()
                ]
            )
        ),
    )
    return long.filter(F.col("handle").isNotNull())


def held_handles(registry: DataFrame, platform: str) -> DataFrame:
    """Normalised, non-empty handles of one platform (column ``handle``), repeated ones included."""
    return registry.select(normalize_handle(F.col(HANDLE_COLUMNS[platform]), platform).alias("handle")).filter("handle != ''")


def handles_for(registry: DataFrame, platform: str) -> DataFrame:
    """Distinct normalised, non-empty handles of one platform (column ``handle``)."""
    return held_handles(registry, platform).distinct()


def distinct_handles(registry: DataFrame) -> DataFrame:
    """Per (platform, normalised handle): the first registry id holding it and how many rows."""
    return (
        platform_handles(registry)
        .groupBy("platform", "handle")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n_rows"))
    )


def canonical_urls(registry: DataFrame) -> DataFrame:
    """Canonical profile URL per (registry id, platform) for Instagram, YouTube, TikTok."""
    builders = {
        "instagram": instagram_profile_url,
        "youtube": youtube_profile_url,
        "tiktok": tiktok_profile_url,
    }
    long = registry.select(
        "id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(p).alias("platform"),
                        nonempty(F.lower(strip_edges(F.col(HANDLE_COLUMNS[p])))).alias("handle"),
                    )
                    for p in builders
                ]
            )
        ),
    ).filter(F.col("handle").isNotNull())
    url = F.when(F.col("platform") == "instagram", builders["instagram"](F.col("handle")))
    url = url.when(F.col("platform") == "youtube", builders["youtube"](F.col("handle")))
    url = url.otherwise(builders["tiktok"](F.col("handle")))
    return long.select("id", "platform", "handle", url.alias("url"))


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """Registry entries sharing a normalised Instagram handle, with disagreeing links counted."""
    n = registry.select(
        "id",
        *[
            nonempty(normalize_handle(F.col(c), p)).alias(p)
            for p, c in HANDLE_COLUMNS.items()
        ],
    ).filter(F.col("instagram").isNotNull())
    return (
        n.groupBy(F.col("instagram").alias("instagram_handle"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.count_distinct("youtube").alias("youtube_variants"),
            F.count_distinct("tiktok").alias("tiktok_variants"),
            F.count_distinct("x").alias("x_variants"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def read_handles_csv(lines: DataFrame) -> DataFrame:
    """First CSV field of each non-empty line, unquoted and stripped; '@' and case kept."""
    raw = F.col("line")
    # A quoted first field runs to the matching quote; "" inside stands for one quote.
    # Text after the closing quote, up to the next comma, still belongs to the field.
    # Possessive repeats: nothing is kept for backtracking, so a field may have any length.
    pattern = r'^"((?:[^"]++|"")*+)"?([^,]*+)'
    quoted = F.concat(
        F.regexp_replace(F.regexp_extract(raw, pattern, 1), '""', '"'),
        F.regexp_extract(raw, pattern, 2),
    )
    first = F.when(raw.startswith('"'), quoted).otherwise(F.substring_index(raw, ",", 1))
    return lines.filter(raw != "").select("line_no", strip_edges(first).alias("handle"))
