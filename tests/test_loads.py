"""Platform loads and upserts on small made-up captures, including the edge rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from creatorlake import schemas
from creatorlake.operators import instagram
from creatorlake.operators.upsert import last_write_wins, upsert
from creatorlake.plans import loads
from creatorlake.sources.store import TableStore
from tests.conftest import make_captures

AS_OF = dt.datetime(2025, 7, 1)


def write_tables(spark, folder, frames):
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def empty_stored(spark):
    return {name: spark.createDataFrame([], schemas.stored_schema(name)) for name in schemas.STORED}


def registry(spark, rows):
    return spark.createDataFrame(
        [(i, *r, dt.datetime(2024, 1, 1)) for i, r in enumerate(rows, start=1)],
        schemas.stored_schema("username_search"),
    )


def ig_body(user_id, username, times, name="Ada 😀", bio="Hi @ada/b | a&b #x 😀"):
    media = [
        {"id": f"{user_id}-{i}", "caption": "awwww @adé see https://t.co/x #ok", "like_count": i,
         "timestamp": t, "media_url": "https://cdn/m.jpg//", "permalink": "https://p"}
        for i, t in enumerate(times)
    ]
    return json.dumps({"business_discovery": {
        "id": user_id, "username": username, "name": name, "biography": bio,
        "profile_picture_url": "https://cdn/p.jpg/", "followers_count": 10,
        "media": {"data": media}}})


def test_upsert_last_write_wins(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "c", 1), (2, "d", 2), (3, "e", 1)], "k int, v string, _order int")
    once = upsert(target, last_write_wins(batch, "k"), "k")
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (2, "d"), (3, "e")]
    twice = upsert(once, last_write_wins(batch, "k"), "k")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_leaves_out_null_keys_so_reruns_change_nothing(spark):
    target = spark.createDataFrame([(1, "a"), (None, "dirty")], "k int, v string")
    batch = spark.createDataFrame([(None, "x", 1), (1, "b", 1)], "k int, v string, _order int")
    once = upsert(target, last_write_wins(batch, "k"), "k")
    twice = upsert(once, last_write_wins(batch, "k"), "k")
    assert sorted(map(tuple, once.collect()), key=repr) == [(1, "b"), (None, "dirty")]
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_classification(spark):
    rows = [
        (1, "a", 200, json.dumps({"error": {"code": 17, "message": "x"}})),
        (2, "b", 200, json.dumps({"error": {"code": 100, "message": "Too Many calls"}})),
        (3, "c", 200, json.dumps({"error": {"code": 100, "message": "bad"}})),
        (4, "d", 200, "{}"),
        (5, "e", 404, ig_body("1", "e", [])),
        (6, "f", 200, ig_body("1", "f", [])),
        (7, "g", 200, "[1, 2]"),
        (8, "h", None, None),
        (9, "i", 200, json.dumps({"error": "text", "business_discovery": {"id": "9"}})),
    ]
    caps = make_captures(spark, [(c, "instagram_profile", k, 1, s, b) for c, k, s, b in rows])
    got = {r["key"]: r["status"] for r in instagram.classify_responses(caps).collect()}
    assert got == {"a": "RATE_LIMIT", "b": "RATE_LIMIT", "c": "API_ERROR", "d": "NOT_BUSINESS",
                   "e": "NETWORK_FAIL", "f": "OK", "g": "NETWORK_FAIL", "h": "NETWORK_FAIL", "i": "OK"}


def test_instagram_recency_and_limit(spark, tmp_path):
    boundary = ["2025-01-02T00:00:00Z", "2025-01-01T23:59:59+0000"]
    eleven = ["2020-01-01T00:00:00Z"] * 10 + ["2025-06-01T00:00:00Z"]
    caps = make_captures(spark, [
        (1, "instagram_profile", "ada", 1, 200, ig_body("u1", "Ada", boundary)),
        (2, "instagram_profile", "bob", 1, 200, ig_body("u2", "bob", eleven)),
        (3, "instagram_profile", "unregistered", 1, 200, ig_body("u3", "x", ["2025-06-01T00:00:00Z"])),
    ])
    frames = empty_stored(spark)
    frames["username_search"] = registry(spark, [(" ADA ", None, None, None), ("bob", None, None, None)])
    frames["captures"] = caps
    folder = write_tables(spark, tmp_path, frames)
    store = TableStore(spark, str(tmp_path / "wh"), seed_dir=folder)
    result = loads.load_instagram_tables(spark, folder, AS_OF, store=store)
    posts = result.posts.collect()
    assert [(p["post_id"], p["post_caption"], p["post_media_url"], p["like_count"]) for p in posts] == [
        ("u1-0", "a  see  #ok", "https://cdn/m.jpg", 0)]
    users = result.users.collect()
    assert [(u["user_id"], u["name"], u["bio"], u["profile_url"], u["profile_picture_url"], u["media_count"])
            for u in users] == [("u1", "Ada ", "Hi     a b  x ", "https://www.instagram.com/Ada/", "https://cdn/p.jpg", 0)]
    # A rerun over the same inputs leaves both tables as they are.
    again = loads.load_instagram_tables(spark, folder, AS_OF, store=store)
    assert sorted(map(tuple, again.posts.collect())) == sorted(map(tuple, posts))
    assert sorted(map(tuple, again.users.collect())) == sorted(map(tuple, users))


def yt_channel(cid, playlist, stats=True):
    item = {"id": cid, "snippet": {"title": " T ", "description": "d & e #x", "publishedAt": "2010-01-01T00:00:00.5Z",
                                   "thumbnails": {"high": {"url": "https://img"}}},
            "contentDetails": {"relatedPlaylists": {"uploads": playlist}}}
    if stats:
        item["statistics"] = {"subscriberCount": "7", "viewCount": "8"}
    return json.dumps({"items": [item]})


def yt_playlist(items):
    return json.dumps({"items": [
        {"snippet": {"title": f"t{v}", "description": "x"}, "contentDetails": {"videoId": v, "videoPublishedAt": t}}
        for v, t in items]})


def test_youtube_load(spark, tmp_path):
    caps = make_captures(spark, [
        (1, "youtube_channel", "ada", 1, 200, yt_channel("C1", "P1")),
        (2, "youtube_playlist", "P1", 1, 200, yt_playlist([
            ("v1", "2025-06-01T00:00:00Z"), ("v2", "2025-06-01T00:00:00.5Z"), ("v3", "2025-06-02T00:00:00Z")])),
        (3, "youtube_stats", "v1,v9", 1, 200, json.dumps({"items": [
            {"id": "v1", "statistics": {"viewCount": "5", "likeCount": "1"}},
            {"id": "v1", "statistics": {"viewCount": "6", "likeCount": "2", "commentCount": "3"}}]})),
        (4, "youtube_channel", "bob", 1, 200, yt_channel("C2", "P2", stats=False)),
    ])
    frames = empty_stored(spark)
    frames["username_search"] = registry(spark, [(None, "Ada", None, None), (None, "bob", None, None)])
    frames["captures"] = caps
    folder = write_tables(spark, tmp_path, frames)
    store = TableStore(spark, str(tmp_path / "wh"), seed_dir=folder)
    result = loads.load_youtube_tables(spark, folder, AS_OF, store=store)
    posts = {r["video_id"]: r for r in result.posts.collect()}
    assert set(posts) == {"v1", "v3"}
    assert (posts["v1"]["video_views"], posts["v1"]["video_likes"], posts["v1"]["video_comments"]) == (6, 2, 3)
    assert (posts["v3"]["video_views"], posts["v3"]["video_likes"], posts["v3"]["video_comments"]) == (0, 0, 0)
    assert posts["v1"]["created_at"] == AS_OF
    users = result.users.collect()
    assert [(u["channel_id"], u["username"], u["channel_title"], u["channel_description"], u["total_video_count"],
             u["profile_url"]) for u in users] == [("C1", "ada", "T", "d & e  x", 0, "https://www.youtube.com/@ada")]


def test_tiktok_load(spark, tmp_path):
    blocks = "".join(
        f'<div data-e2e="user-post-item"><a href="https://www.tiktok.com/@{"other" if i == 0 else "ada"}/video/{i}">'
        f'<strong data-e2e="video-views">{i}K</strong></a></div>'
        for i in range(12)
    ) + '<div data-e2e="user-post-item"><a href="https://www.tiktok.com/@ada/video/x"></a></div>'
    page = ('<strong data-e2e="followers-count">1.2M</strong><h2 data-e2e="user-bio"> Jokes 😀 </h2>' + blocks)
    caps = make_captures(spark, [(1, "tiktok_profile", "ada", 1, 200, page)])
    frames = empty_stored(spark)
    frames["username_search"] = registry(spark, [(None, None, "ADA", None)])
    frames["captures"] = caps
    folder = write_tables(spark, tmp_path, frames)
    store = TableStore(spark, str(tmp_path / "wh"), seed_dir=folder)
    result = loads.load_tiktok_tables(spark, folder, store=store)
    vids = sorted((r["video_id"], r["video_views"]) for r in result.posts.collect())
    # The first block links to another account: dropped, but it used one of the ten slots.
    assert vids == sorted((str(i), i * 1000) for i in range(1, 10))
    assert [tuple(r) for r in result.users.collect()] == [
        ("ada", "https://www.tiktok.com/@ada", 1200000, 0, "Jokes ")]


def test_x_load_keeps_last_of_first_five(spark, tmp_path):
    user = json.dumps({"data": [{"id": "9", "username": "ada 😀", "description": 'say "hi" @a|b',
                                  "created_at": "2010-01-01T00:00:00.000Z",
                                  "public_metrics": {"followers_count": 3}}]})
    tweets = json.dumps({"data": [
        {"id": f"t{i}", "text": f"n{i}", "created_at": "2025-01-01T00:00:00.000Z",
         "public_metrics": {"like_count": i, "reply_count": 1}} for i in range(7)]})
    none_user = json.dumps({"data": [{"id": "8", "username": "bob"}]})
    caps = make_captures(spark, [
        (1, "x_user", "ada", 1, 200, user), (2, "x_tweets", "9", 1, 200, tweets),
        (3, "x_user", "bob", 1, 200, none_user), (4, "x_tweets", "8", 1, 200, json.dumps({"meta": {}})),
    ])
    frames = empty_stored(spark)
    frames["username_search"] = registry(spark, [(None, None, None, "@Ada"), (None, None, None, "bob")])
    frames["captures"] = caps
    folder = write_tables(spark, tmp_path, frames)
    store = TableStore(spark, str(tmp_path / "wh"), seed_dir=folder)
    rows = loads.load_x_tables(spark, folder, store=store).posts.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["id"], r["username"], r["bio"], r["text"], r["likes"], r["comments_count"], r["retweets"],
            r["is_verified"], r["followers"]) == ("9", "ada ", "say  hi   a b", "n4", 4, 1, 0, False, 3)


def test_resume_after_stop_equals_one_run(spark, tmp_path):
    caps = make_captures(spark, [
        (1, "instagram_profile", "ada", 1, 200, ig_body("u1", "ada", ["2025-06-01T00:00:00Z"] * 3)),
    ])
    frames = empty_stored(spark)
    frames["insta_post_data"] = spark.createDataFrame(
        [("old", "c", 1, 1, dt.datetime(2024, 1, 1), "m", "p", "u0")], schemas.stored_schema("insta_post_data"))
    frames["username_search"] = registry(spark, [("ada", None, None, None)])
    frames["captures"] = caps
    folder = write_tables(spark, tmp_path, frames)
    once = TableStore(spark, str(tmp_path / "once"), seed_dir=folder)
    expected = sorted(map(tuple, loads.load_instagram_tables(spark, folder, AS_OF, store=once).posts.collect()))
    stopped = TableStore(spark, str(tmp_path / "stopped"), seed_dir=folder)
    key = loads.run_key_for(folder, AS_OF, 180, 10)
    loads.load_instagram_tables(spark, folder, AS_OF, store=stopped, tables=("insta_user_data",), run_key=key)
    assert stopped.current_version("insta_post_data") is None
    resumed = loads.resume_instagram_load(spark, folder, AS_OF, store=stopped)
    assert sorted(map(tuple, resumed.collect())) == expected
    assert stopped.current_version("insta_user_data") == 1
    again = loads.resume_instagram_load(spark, folder, AS_OF, store=stopped)
    assert sorted(map(tuple, again.collect())) == expected


def test_incremental_watermark(spark, tmp_path):
    caps = make_captures(spark, [
        (1, "instagram_profile", "ada", 1, 200, ig_body("u1", "ada", ["2025-06-01T00:00:00Z"])),
        (2, "instagram_profile", "bob", 2, 200, ig_body("u2", "bob", ["2025-06-01T00:00:00Z"])),
    ])
    frames = empty_stored(spark)
    frames["username_search"] = registry(spark, [("ada", None, None, None), ("bob", None, None, None)])
    frames["captures"] = caps
    folder = write_tables(spark, tmp_path, frames)
    store = TableStore(spark, str(tmp_path / "wh"), seed_dir=folder)
    first = loads.incremental_instagram_load(spark, folder, AS_OF, watermark=1, store=store)
    assert [r["user_id"] for r in first.collect()] == ["u2"]
    assert store.read_json("_instagram_watermark") == {"watermark": 2}
    second = loads.incremental_instagram_load(spark, folder, AS_OF, store=store)
    assert [r["user_id"] for r in second.collect()] == ["u2"]


def test_rerun_over_odd_tables_changes_nothing(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"), seed_dir=odd)
    names = ["insta_user_data", "insta_post_data", "tiktok_user_data", "tiktok_post_data",
             "youtube_user_data", "youtube_post_data", "influencer_x"]
    loads.load_all_platforms(spark, odd, AS_OF, store=store)
    first = {n: sorted(map(tuple, store.read(n).collect()), key=repr) for n in names}
    loads.load_all_platforms(spark, odd, AS_OF, store=store)
    second = {n: sorted(map(tuple, store.read(n).collect()), key=repr) for n in names}
    assert first == second
    for n in names:
        key = schemas.PRIMARY_KEYS[n]
        keys = [r[0] for r in store.read(n).select(key).collect() if r[0] is not None]
        assert len(keys) == len(set(keys)), n
