"""Values and pages at the edge of what the rules allow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creatorlake.functions import handles, text, times
from creatorlake.operators.health import late_captures
from creatorlake.operators.registry import read_handles_csv
from creatorlake.plans import loads
from creatorlake.sources import html


def values(spark, function, rows):
    df = spark.createDataFrame([(i, row) for i, row in enumerate(rows)], "i int, v string")
    return [r[1] for r in df.select("i", function(F.col("v"))).sort("i").collect()]


def test_times(spark):
    at = dt.datetime(2025, 1, 2, 3, 4, 5)
    assert values(spark, times.parse_strict_utc, ["2025-01-02T03:04:05Z", "2025-01-02T03:04:05Z\n"]) == [at, None]
    fractions = ["2025-01-02T03:04:05.123456789Z", "2025-01-02T03:04:05.5Z\n", "2025-01-02T03:04:05.Z"]
    assert values(spark, times.parse_utc_fraction, fractions) == [at.replace(microsecond=123456), None, None]
    offsets = ["2025-01-02T05:04:05+0200", "2025-01-02T03:04:05+99:99", "2025-01-02T03:04:05.0000000Z"]
    assert values(spark, times.parse_iso_offset, offsets) == [at, None, at]


def test_white_space(spark):
    assert values(spark, text.strip_urls, ["a http://b\x1cc d", "a www.x\u2003b"]) == ["a  d", "a \u2003b"]
    assert values(spark, text.normalize_text, ["\x1c a\x1d\x1eb "]) == ["a b"]
    assert values(spark, lambda c: handles.normalize_handle(c, "x"), [" @ Ada", "@@ada", "ada"]) == ["ada"] * 3


def test_long_quoted_field(spark):
    lines = spark.createDataFrame([(1, '"' + 'a""' * 50_000 + '",x'), (2, '"b"c,d')], "line_no long, line string")
    assert {r[0]: len(r[1]) for r in read_handles_csv(lines).collect()} == {1: 100_000, 2: 2}


def block(inner):
    return f'<div class="MjjYud">{inner}</div>'


@pytest.mark.parametrize(
    "page",
    [
        block('<ul><li><ul><li>x</li></ul><a href="u">n</a><div class="byrV5b">60K</div></li></ul>'),
        block('<span><div><a href="u">n</a></span><div class="byrV5b">60K</div></div></span>'),
        "<title><div class='MjjYud'></title>" + block('<a href="u">n</a><div class="byrV5b">60K</div>'),
        "<textarea><a href='no'></textarea><![foo]>" + block('<![bar[><a href="u">n</a><div class="byrV5b">60K</div>'),
    ],
)
def test_pages_are_read_as_browsers_do(page):
    assert html.search_blocks(page) == [{"url": "u", "follower_text": "60K"}]


def test_nested_list_keeps_a_video():
    item = '<div data-e2e="user-post-item"><ul><li>a</li></ul><a href="v">x</a><strong data-e2e="video-views">1M</strong></div>'
    assert html.tiktok_profile(f"<ul><li>{item}</li></ul>")["videos"] == [{"video_url": "v", "views_text": "1M"}]


def test_late_captures_over_many_partitions(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [(i * 7, start + dt.timedelta(hours=i - (50 if i % 97 == 0 else 0))) for i in range(1, 1000)]
    ids = spark.createDataFrame(rows, "capture_id long, fetched_at timestamp_ntz").repartition(600)
    newest, late = start, set()
    for capture_id, fetched_at in rows:
        late |= {capture_id} if newest > fetched_at else set()
        newest = max(newest, fetched_at)
    assert {r[0] for r in late_captures(ids).filter("is_late").collect()} == late


def test_a_failed_platform_is_reported_after_the_others_are_loaded(spark, sf001, tmp_path, monkeypatch):
    from creatorlake.sources.store import TableStore

    def fail(*args, **kwargs):
        raise ValueError("no pages")

    monkeypatch.setattr(loads, "load_tiktok_tables", fail)
    store = TableStore(spark, str(tmp_path), seed_dir=sf001)
    with pytest.raises(ExceptionGroup) as raised:
        loads.load_all_platforms(spark, sf001, store=store)
    assert [str(error) for error in raised.value.exceptions] == ["no pages"]
    assert store.current_version("influencer_x") == 1
