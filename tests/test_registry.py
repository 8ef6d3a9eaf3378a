"""Handle-file parsing and registry normalisation on made-up rows."""

import datetime as dt

from creatorlake import schemas
from creatorlake.operators import health, registry


def test_handle_file_csv_rules(spark):
    lines = spark.createDataFrame(
        [
            (1, "  @Ada ,extra,1"),
            (2, '"a,b",x'),
            (3, '"x""y",z'),
            (4, ""),
            (5, " \t "),
            (6, '"open'),
            (7, '"q"tail,rest'),
            (8, "plain"),
        ],
        "line_no bigint, line string",
    )
    got = {r["line_no"]: r["handle"] for r in registry.read_handles_csv(lines).collect()}
    assert got == {1: "@Ada", 2: "a,b", 3: 'x"y', 5: "", 6: "open", 7: "qtail", 8: "plain"}


def test_registry_normalisation_and_requests(spark):
    rows = [
        (1, " Ada ", "AdaTV", None, "@@Ada", dt.datetime(2024, 1, 1)),
        (2, "ada", None, " ", "", dt.datetime(2024, 1, 1)),
        (3, None, None, "Bob", None, dt.datetime(2024, 1, 1)),
    ]
    reg = spark.createDataFrame(rows, schemas.stored_schema("username_search"))
    distinct = {(r["platform"], r["handle"]): (r["first_id"], r["n_rows"]) for r in registry.distinct_handles(reg).collect()}
    assert distinct == {("instagram", "ada"): (1, 2), ("youtube", "adatv"): (1, 1),
                        ("tiktok", "bob"): (3, 1), ("x", "ada"): (1, 1)}
    dupes = registry.registry_duplicates(reg).collect()
    assert [(r["instagram_handle"], r["n_rows"], r["youtube_variants"], r["x_variants"]) for r in dupes] == [
        ("ada", 2, 1, 1)]
    keywords = spark.createDataFrame([("comedian",), ("comedian",)], "keyword string")
    req = {(r["kind"], r["key"]) for r in health.lookup_requests(keywords, reg).collect()}
    assert ("search_page", "comedian:30") in req and ("youtube_lookup", "Ada") in req
    assert ("instagram_profile", "ada") in req and ("x_user", "ada") in req and ("tiktok_profile", "bob") in req
    assert len([k for k in req if k[0] == "search_page"]) == 4
    assert ("tiktok_profile", "") not in req
