"""Erasure requests; all creators are made up for the tests."""

from creatorlake import schemas
from creatorlake.plans import loads
from creatorlake.plans.erasure import POST_TABLES, USER_TABLES, erase_creators
from creatorlake.sources.store import TableStore
from tests.conftest import make_captures


def write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def tables(spark, folder):
    """One creator with two registry rows linked by a YouTube handle, one other, and one asked for under an X handle."""
    rows = {
        "username_search": [(1, "Ana", "anatube", None, None), (2, "ana.two", "ANAtube ", "anatok", None), (3, "bo", None, None, None), (4, "cy", None, None, "@CyX")],
        "insta_user_data": [("u1", "ana"), ("u2", "Ana.Two"), ("u3", "bo")],
        "insta_post_data": [("p1", "u1"), ("p2", "u2"), ("p3", "u3")],
        "tiktok_user_data": [("anatok",), ("botok",)],
        "tiktok_post_data": [("t1", "anatok"), ("t2", "botok")],
        "youtube_user_data": [("c1", "anatube", "UP1"), ("c2", "other", "UP2")],
        "youtube_post_data": [("v1", "c1"), ("v2", "c2")],
        "influencer_x": [("x1", "cyx"), ("x2", "dee")],
        "x_post_data": [("w1", "x1"), ("w2", "x2")],
    }
    columns = {
        "username_search": ["id", "instagram_username", "youtube_username", "tiktok_username", "x_username"],
        "insta_user_data": ["user_id", "username"],
        "insta_post_data": ["post_id", "user_id"],
        "tiktok_user_data": ["username"],
        "tiktok_post_data": ["video_id", "username"],
        "youtube_user_data": ["channel_id", "username", "uploads_playlist_id"],
        "youtube_post_data": ["video_id", "channel_id"],
        "influencer_x": ["id", "username"],
        "x_post_data": ["tweet_id", "user_id"],
    }
    for name, values in rows.items():
        schema = schemas.loaded_schema(name)
        full = [tuple(dict(zip(columns[name], row)).get(field) for field in schema.fieldNames()) for row in values]
        write(spark.createDataFrame(full, schema), folder, name)
    x_user = '{"data": [{"id": "x9", "username": "CyX", "public_metrics": {}}]}'
    write(
        make_captures(
            spark,
            [
                (1, "instagram_profile", "ana", 0, 200, "{}"),
                (1, "instagram_profile", "ana", 0, 200, "{}"),
                (2, "x_lookup", "ANA.two", 0, 500, None),
                (3, "youtube_channel", "anatube", 0, 404, None),
                (4, "youtube_playlist", "UP1", 0, 200, "{}"),
                (5, "x_user", "cyx", 0, 200, x_user),
                (6, "x_tweets", "x9", 0, 200, "{}"),
                (7, "x_tweets", "x1", 0, 200, "{}"),
                (8, "search_page", "ana:0", 0, 200, ""),
                (9, "instagram_profile", "bo", 0, 200, "{}"),
                (10, "youtube_playlist", "UP2", 0, 200, "{}"),
                (11, "tiktok_profile", "ana", 0, 200, ""),  # another creator's handle on this platform
            ],
        ),
        folder,
        "captures",
    )
    write(spark.createDataFrame([(1, " @ANA"), (2, "cyx,more"), (3, ""), (4, "@")], schemas.HANDLE_CSV), folder, "handle_csv")


EXPECTED = {
    "username_search": {"1", "2", "4"},
    "insta_user_data": {"u1", "u2"},
    "insta_post_data": {"p1", "p2"},
    "tiktok_user_data": {"anatok"},
    "tiktok_post_data": {"t1"},
    "youtube_user_data": {"c1"},
    "youtube_post_data": {"v1"},
    "influencer_x": {"x1"},
    "x_post_data": {"w1"},
    "captures": {"1", "2", "3", "4", "5", "6", "7", "11"},
}


def test_creators_go_with_all_that_is_theirs(spark, tmp_path):
    folder = f"file://{tmp_path}/in"
    tables(spark, folder)
    store = TableStore(spark, f"file://{tmp_path}/store", seed_dir=folder)
    rows = [tuple(row) for row in erase_creators(spark, folder, store).collect()]
    assert len(rows) == len(set(rows))
    assert {name: {key for table, key in rows if table == name} for name, _ in rows} == EXPECTED
    for name, gone in EXPECTED.items():
        schema = schemas.CAPTURES if name == "captures" else schemas.loaded_schema(name)
        before, after = spark.read.parquet(f"{folder}/{name}.parquet"), store.read(name, schema)
        left = {str(row[0]) for row in after.collect()}
        assert left == {str(row[0]) for row in before.collect()} - gone, name
    # A second run erases nothing, and loads don't bring anybody back.
    assert erase_creators(spark, folder, store).count() == 0
    assert loads.load_instagram(spark, folder, store=store).filter("user_id IN ('u1', 'u2')").count() == 0


def test_posts_go_before_users_and_the_registry_last(spark, tmp_path, monkeypatch):
    folder = f"file://{tmp_path}/in"
    tables(spark, folder)
    store, written = TableStore(spark, f"file://{tmp_path}/store", seed_dir=folder), []
    monkeypatch.setattr(TableStore, "write", lambda self, name, df: written.append(name))
    erase_creators(spark, folder, store)
    assert written == [*POST_TABLES, "captures", *USER_TABLES, "username_search"]


def test_a_stopped_run_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    folder = f"file://{tmp_path}/in"
    tables(spark, folder)
    store, write_table = TableStore(spark, f"file://{tmp_path}/store", seed_dir=folder), TableStore.write

    def stop_at_users(self, name, df):
        if name == "tiktok_user_data":
            raise RuntimeError("stopped")
        return write_table(self, name, df)

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "write", stop_at_users)
        try:
            erase_creators(spark, folder, store)
        except RuntimeError:
            pass
    rows = {tuple(row) for row in erase_creators(spark, folder, store).collect()}
    assert {name for name, _ in rows} == {"tiktok_user_data", "youtube_user_data", "influencer_x", "username_search"}
    assert store.read("username_search").count() == 1
