"""Each item is rejected for its first fault or kept by a load; all responses are made up."""

import json

from pyspark.sql import functions as F

from creatorlake.operators.rejects import load_rejects
from creatorlake.plans import extracts
from tests.conftest import make_captures
from tests.test_loads import AS_OF


def test_reasons(spark):
    times = ["2025-12-31T10:00:00+0000", "yesterday", "2020-01-01T00:00:00+0000", None]
    media = [{"id": str(i), "timestamp": t} for i, t in enumerate(times)]
    profile = {"business_discovery": {"id": "1", "username": "ada", "media": {"data": media}}}
    videos = [{"contentDetails": {"videoId": "v", "videoPublishedAt": t}} for t in ("2025-12-31T10:00:00Z", "2025-12-31")]
    captures = make_captures(spark, [
        (1, "instagram_profile", "ada", 1, 200, json.dumps(profile)),
        (2, "instagram_profile", "bob", 1, 200, json.dumps({"error": {"code": 4}})),
        (3, "youtube_playlist", "UU1", 1, 200, json.dumps({"items": videos})),
        (4, "youtube_channel", "ada", 1, 200, json.dumps({"items": [{"id": "c"}]})),
        (5, "youtube_channel", "bob", 1, 200, json.dumps({"items": []})),
    ])
    got = load_rejects(captures, AS_OF, days=180, limit=3).collect()
    assert sorted(tuple(r) for r in got) == [
        ("instagram_profile", "ada", 1, "bad_time"),
        ("instagram_profile", "ada", 2, "too_old"),
        ("instagram_profile", "ada", 3, "beyond_limit"),
        ("youtube_channel", "ada", 0, "incomplete"),
        ("youtube_playlist", "UU1", 1, "bad_time"),
    ]


def test_every_item_is_kept_or_rejected(spark, odd):
    rejects = extracts.load_rejects(spark, odd).select("kind", "key", "pos")
    owned = extracts.owned_videos(spark, odd).filter(F.col("pos") < 10)

    def keys(df, kind):
        return df.select(F.lit(kind).alias("kind"), "key", "pos")

    kept = (
        keys(extracts.instagram_posts(spark, odd), "instagram_profile")
        .unionByName(keys(extracts.youtube_videos(spark, odd), "youtube_playlist"))
        .unionByName(keys(owned, "tiktok_profile"))
    )
    timed = extracts.parse_timestamps(spark, odd).replace(
        {"instagram": "instagram_profile", "youtube": "youtube_playlist"}, subset="platform"
    )
    items = timed.select(F.col("platform").alias("kind"), "key", "pos").unionByName(
        keys(extracts.tiktok_videos(spark, odd), "tiktok_profile")
    )
    rejected = rejects.filter(F.col("kind") != "youtube_channel")
    seen = [tuple(r) for r in kept.unionByName(rejected).collect()]
    assert len(seen) == len(set(seen))
    assert set(seen) == {tuple(r) for r in items.collect()}
