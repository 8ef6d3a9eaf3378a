"""Engagement, mentions, handle changes and the whole flow over one lasting store; all rows are made up."""

import datetime as dt
import json

from creatorlake import schemas
from creatorlake.operators import audience
from creatorlake.plans import discovery, loads
from creatorlake.sources.store import TableStore
from tests.conftest import make_captures
from tests.test_loads import AS_OF, empty_stored, ig_body, registry, write_tables


def test_engagement(spark):
    users = spark.createDataFrame([("1", 10), ("2", 0), ("3", None), ("4", 5)], "id string, followers int")
    posts = spark.createDataFrame([("1", 4, None), ("1", 5, 1), ("2", 3, 3), ("9", 1, 1)], "user string, likes long, replies long")
    got = audience.engagement("x", users, "id", "followers", posts, "user", ("likes", "replies"))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        ("1", 10, 2, 10, None, 0.5), ("2", 0, 1, 6, None, None), ("3", None, 0, 0, None, None), ("4", 5, 0, 0, None, None)
    ]
    seen = audience.engagement("tiktok", users, "id", "followers", posts, "user", views="likes")
    assert {r["profile_key"]: (r["interactions"], r["views"], r["engagement_rate"]) for r in seen.collect()}["1"] == (None, 9, None)


def test_mentions(spark):
    users = spark.createDataFrame([("1", " Bob ", "with @ada.k"), ("2", "eve", None)], "user_id string, username string, bio string")
    posts = spark.createDataFrame(
        [("p", "1", "(@Ada.K.) @ada.k mail a@b.example @... @bob @known"), ("q", "7", "@@ada.k"), ("r", "7", None)],
        "post_id string, user_id string, post_caption string",
    )
    known = registry(spark, [("Known", None, None, None)])
    assert [tuple(r) for r in audience.mentioned_accounts(users, posts, known).collect()] == [("ada.k", 2, 2)]


def test_handle_changes(spark):
    old = registry(spark, [("Ada", "tube", None, "@ada"), (" ada ", "TUBE", "tok", ""), ("gone", "a", None, None), (None, "b", None, None)])
    new = registry(spark, [("ada", "tube", None, "ADA"), ("new", "c", None, None)])
    assert [tuple(r) for r in audience.handle_changes(old, new).collect()] == [("ada", "tiktok", ["tok"], [])]


def x_rows():
    user = {"data": [{"id": "7", "username": "ada"}]}
    tweets = lambda *likes: json.dumps({"data": [{"id": f"t{i}", "text": "#hi", "public_metrics": {"like_count": n}} for i, n in enumerate(likes)]})
    return [
        (1, "x_user", "ada", 0, 200, json.dumps(user)),
        (2, "x_tweets", "7", 5, 200, tweets(9)),
        (3, "x_tweets", "7", 1, 200, tweets(1, 2, 3, 4, 5, 6, 7)),
        (4, "x_tweets", "8", 1, 200, tweets(1)),
    ]


def test_every_tweet_is_kept(spark, tmp_path):
    tables = {**empty_stored(spark), "captures": make_captures(spark, x_rows()), "username_search": registry(spark, [("ada", None, None, "@Ada")])}
    tables["x_post_data"] = spark.createDataFrame([("old", "5", None, "x", 1, 1, 1)], schemas.loaded_schema("x_post_data"))
    folder = write_tables(spark, tmp_path / "in", tables)
    store = TableStore(spark, str(tmp_path / "store"), seed_dir=folder)
    first = {r["tweet_id"]: r["likes"] for r in loads.load_x_history(spark, folder, store=store).collect()}
    assert first == {"old": 1, "t0": 9, "t1": 2, "t2": 3, "t3": 4, "t4": 5, "t5": 6, "t6": 7}
    assert {r["tweet_id"]: r["likes"] for r in loads.load_x_history(spark, folder, store=store).collect()} == first


def test_loads_follow_discovery_in_one_store(spark, tmp_path):
    page = '<div class="MjjYud"><a href="https://www.instagram.com/Ada/">x</a><div class="byrV5b">90K followers</div></div>'
    recent = (AS_OF - dt.timedelta(days=3)).strftime("%Y-%m-%dT%H:%M:%S+0000")
    captures = [
        (1, "search_page", "art:0", 0, 200, page),
        (2, "instagram_profile", "ada", 0, 200, ig_body("u1", "ada", [recent, recent])),
        (3, "instagram_profile", "old", 0, 200, ig_body("u2", "old", [recent])),
    ]
    tables = {**empty_stored(spark), "captures": make_captures(spark, captures), "username_search": registry(spark, [("old", None, None, None)])}
    folder = write_tables(spark, tmp_path / "in", tables)
    store = TableStore(spark, str(tmp_path / "store"), seed_dir=folder)
    assert discovery.handle_changes(spark, folder, store=store).count() == 0
    for _ in range(2):
        rows = loads.discover_and_load(spark, folder, as_of=AS_OF, store=store).collect()
        assert [tuple(r) for r in rows] == [("Ada", "u1", 2, None, 0, None, 0, None)]
        assert [r["user_id"] for r in store.read("insta_user_data").collect()] == ["u1"]
    assert loads.incremental_instagram_load(spark, folder, AS_OF, store=store).count() == 2
    assert store.read_json("_instagram_watermark") == {"watermark": 3}
    assert loads.incremental_instagram_load(spark, folder, AS_OF, store=store).count() == 2
    assert store.read("_batch_instagram").count() == 0
