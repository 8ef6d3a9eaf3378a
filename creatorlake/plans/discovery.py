"""Discovery: search pages and lookup pages to the creator registry.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame;
nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.functions.handles import instagram_segment
from creatorlake.operators import audience, lookups, scoring, search
from creatorlake.operators.search import DEFAULT_THRESHOLD
from creatorlake.plans.common import DEFAULT_AS_OF, Inputs, log
from creatorlake.sources.store import TableStore, warehouse_root


def search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result blocks (first link, follower line) of the latest usable capture of every search page."""
    return search.search_results(Inputs(spark, tables_dir).captures)


def parse_follower_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search result's follower line as an integer count."""
    return search.parse_follower_lines(search_results(spark, tables_dir))


def profile_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each search-result link is an Instagram profile, and its handle."""
    return search.profile_links(search_results(spark, tables_dir))


def min_followers(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Search results whose follower line reaches the threshold, profile links or not."""
    return search.min_followers(search_results(spark, tables_dir), threshold)


def qualified_creators(
    spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Distinct Instagram handles seen as profile links with at least the threshold of followers."""
    return search.qualified_creators(search_results(spark, tables_dir), threshold)


def distinct_discovered(
    spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Distinct qualifying handles per search keyword, with the first page offset that showed them."""
    return search.distinct_discovered(search_results(spark, tables_dir), threshold)


def approx_distinct_discovered(
    spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Estimated number of distinct qualifying handles per keyword (HyperLogLog++)."""
    return search.approx_distinct_discovered(search_results(spark, tables_dir), threshold)


def youtube_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """YouTube channel handles linked from each lookup page, in page order."""
    return lookups.youtube_candidates(Inputs(spark, tables_dir).captures)


def youtube_fallback_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single fallback channel handle of each YouTube fallback page."""
    return lookups.youtube_fallback_candidates(Inputs(spark, tables_dir).captures)


def tiktok_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TikTok handles linked from each lookup page, in page order."""
    return lookups.tiktok_candidates(Inputs(spark, tables_dir).captures)


def x_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first '@handle' shown on each X lookup page."""
    return lookups.x_candidates(Inputs(spark, tables_dir).captures)


def handle_from_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured link with the handle read by its page's dialect."""
    captures = Inputs(spark, tables_dir).captures
    ig = search.search_results(captures).select(
        F.lit("instagram").alias("dialect"), "key", "pos", "url",
        instagram_segment(F.col("url")).alias("handle"),
    )
    yt = lookups.youtube_candidates(captures).select(
        F.lit("youtube").alias("dialect"), "key", "pos", F.col("href").alias("url"),
        F.col("candidate").alias("handle"),
    )
    fb = lookups.youtube_fallback_candidates(captures).select(
        F.lit("youtube_fallback").alias("dialect"), "key", F.lit(0).alias("pos"),
        F.col("href").alias("url"), F.col("candidate").alias("handle"),
    )
    tt = lookups.tiktok_candidates(captures).select(
        F.lit("tiktok").alias("dialect"), "key", "pos", F.col("href").alias("url"),
        F.col("candidate").alias("handle"),
    )
    return ig.unionByName(yt).unionByName(fb).unionByName(tt)


def first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per YouTube or TikTok lookup page, the first candidate equal to the looked-up handle."""
    captures = Inputs(spark, tables_dir).captures
    return lookups.first_match(lookups.youtube_candidates(captures), lookups.tiktok_candidates(captures))


def match_youtube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per looked-up handle, the first YouTube candidate containing it (exact or partial match)."""
    return lookups.match_youtube(youtube_candidates(spark, tables_dir))


def match_tiktok(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per looked-up handle, the first TikTok candidate equal to it ignoring case."""
    return lookups.match_tiktok(tiktok_candidates(spark, tables_dir))


def match_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per looked-up handle, the X page's '@handle' when equal to it ignoring case."""
    return lookups.match_x(x_candidates(spark, tables_dir))


def _identities(captures: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    handles = search.qualified_creators(search.search_results(captures), threshold)
    youtube = lookups.match_youtube_fallback(
        handles,
        lookups.match_youtube(lookups.youtube_candidates(captures)),
        lookups.youtube_fallback_candidates(captures),
    )
    return handles, youtube


def match_youtube_fallback(
    spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Every qualified handle's YouTube match, falling back to the unchecked fallback channel."""
    _, youtube = _identities(Inputs(spark, tables_dir).captures, threshold)
    return youtube


def identities(captures: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Qualified handles with their YouTube (and match kind), TikTok and X matches."""
    handles, youtube = _identities(captures, threshold)
    return lookups.link_identities(
        handles,
        youtube,
        lookups.match_tiktok(lookups.tiktok_candidates(captures)),
        lookups.match_x(lookups.x_candidates(captures)),
    )


def link_identities(
    spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Every qualified handle with its YouTube, TikTok and X matches (nulls kept)."""
    return identities(Inputs(spark, tables_dir).captures, threshold)


def match_kind_summary(
    spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """How many qualified handles were matched, and how, per platform."""
    return lookups.match_kind_summary(link_identities(spark, tables_dir, threshold))


def registry_rows(identity_rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Identity rows as registry rows; the id is a hash of the handle, stable across reruns."""
    return identity_rows.select(
        F.xxhash64("instagram_username").alias("id"),
        "instagram_username",
        "youtube_username",
        "youtube_match_kind",
        "tiktok_username",
        "x_username",
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
    )


def discover_creators_frame(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Registry rows of the current discovery run, not yet written."""
    return registry_rows(identities(Inputs(spark, tables_dir).captures, threshold), as_of)


REGISTRY_COLUMNS = [
    "id",
    "instagram_username",
    "youtube_username",
    "tiktok_username",
    "x_username",
    "created_at",
]


def refresh_registry(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    as_of: dt.datetime = DEFAULT_AS_OF,
    store: TableStore | None = None,
) -> DataFrame:
    """Replace the stored registry, as a whole, with the current discovery run."""
    store = store or TableStore(spark, warehouse_root(spark), seed_dir=tables_dir)
    rows = discover_creators_frame(spark, tables_dir, threshold, as_of)
    path = store.write("username_search", rows.select(*REGISTRY_COLUMNS))
    return spark.read.parquet(path)


def discover_creators(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    as_of: dt.datetime = DEFAULT_AS_OF,
    store: TableStore | None = None,
) -> DataFrame:
    """Build the registry from captured pages, write it, and log found and matched counts."""
    store = store or TableStore(spark, warehouse_root(spark), seed_dir=tables_dir)
    rows = discover_creators_frame(spark, tables_dir, threshold, as_of)
    path = store.write("username_search_identities", rows)
    written = spark.read.parquet(path)
    store.write("username_search", written.select(*REGISTRY_COLUMNS))
    counts = written.agg(
        F.count(F.lit(1)).alias("found"),
        F.count("youtube_username").alias("youtube"),
        F.count("tiktok_username").alias("tiktok"),
        F.count("x_username").alias("x"),
    ).first()
    log.info(
        "discovered %s handles; matched youtube %s, tiktok %s, x %s",
        counts["found"], counts["youtube"], counts["tiktok"], counts["x"],
    )
    return written


def score_match_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup-page candidate scored by a model learned from the registry's links."""
    inputs = Inputs(spark, tables_dir)
    captures = inputs.captures
    candidates = scoring.candidate_table(
        lookups.youtube_candidates(captures),
        lookups.tiktok_candidates(captures),
        lookups.x_candidates(captures),
    )
    scored, auc = scoring.score_candidates(candidates, inputs.registry)
    log.info("candidate model: held-out ROC AUC %s", auc)
    return scored


def handle_changes(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    store: TableStore | None = None,
) -> DataFrame:
    """Creators whose linked handles differ between the stored registry and the next discovery run.

    Nothing is written, so this runs before ``refresh_registry`` replaces the registry.
    """
    inputs = Inputs(spark, tables_dir)
    stored = inputs.registry if store is None else store.read("username_search")
    return audience.handle_changes(stored, identities(inputs.captures, threshold))
