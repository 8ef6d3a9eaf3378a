"""End to end: made-up search and lookup pages to the written registry."""

import datetime as dt

from pyspark.sql import functions as F

from creatorlake import schemas
from creatorlake.plans import discovery
from creatorlake.sources.store import TableStore
from tests.conftest import make_captures

AS_OF = dt.datetime(2025, 7, 1)


def block(handle, followers):
    return (f'<div class="MjjYud"><a href="https://www.instagram.com/{handle}/">x</a>'
            f'<div class="byrV5b">{followers}</div></div>')


def test_discover_creators_end_to_end(spark, tmp_path):
    page0 = block("ada", "2.5M+ followers") + block("bob", "60K") + block("cy", "49.9K") + block("p/1", "9M")
    page1 = block("ada", "1M") + block("Dee", "12 books")
    caps = make_captures(spark, [
        (1, "search_page", "comedian:0", 1, 200, page0),
        (2, "search_page", "actor:10", 1, 200, page1),
        (3, "youtube_lookup", "ada", 1, 200, '<a href="https://www.youtube.com/@AdaComedy/videos">a</a>'),
        (4, "youtube_lookup", "bob", 1, 500, None),
        (5, "youtube_fallback", "bob", 1, 200, '<a class="channel-link" href="/@BobTV">b</a>'),
        (6, "tiktok_lookup", "ada", 1, 200, '<a href="https://www.tiktok.com/@ADA?lang=en">t</a>'),
        (7, "x_lookup", "ada", 1, 200, "<span>@other</span><span>@ada</span>"),
        (8, "x_lookup", "bob", 1, 200, "<span>@Bob</span>"),
    ])
    folder = tmp_path / "tables"
    caps.write.parquet(str(folder / "captures.parquet"))
    spark.createDataFrame([], schemas.stored_schema("username_search")).write.parquet(
        str(folder / "username_search.parquet"))
    store = TableStore(spark, str(tmp_path / "wh"), seed_dir=str(folder))
    rows = discovery.discover_creators(spark, str(folder), as_of=AS_OF, store=store)
    got = {r["instagram_username"]: (r["youtube_username"], r["youtube_match_kind"], r["tiktok_username"],
                                     r["x_username"], r["created_at"]) for r in rows.collect()}
    assert got == {
        "ada": ("AdaComedy", "partial", "ADA", None, AS_OF),
        "bob": ("BobTV", "fallback", None, "Bob", AS_OF),
        "Dee": (None, None, None, None, AS_OF),
    }
    registry = store.read("username_search")
    assert registry.columns == ["id", "instagram_username", "youtube_username", "tiktok_username", "x_username",
                                "created_at"]
    first_ids = {r["instagram_username"]: r["id"] for r in registry.collect()}
    assert len(set(first_ids.values())) == 3
    discovery.refresh_registry(spark, str(folder), as_of=AS_OF, store=store)
    again = {r["instagram_username"]: r["id"] for r in store.read("username_search").collect()}
    assert again == first_ids
    assert store.read("username_search").filter(F.col("instagram_username") == "cy").count() == 0
