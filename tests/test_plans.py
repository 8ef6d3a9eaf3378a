"""Physical plans: no cartesian products, Python only where HTML is parsed, filters at the scan."""

import contextlib
import io
import re

import pytest

from creatorlake.plans import discovery, extracts, loads, reports
from creatorlake.plans.common import Inputs
from creatorlake.schemas import PRIMARY_KEYS

HTML_JOBS = {
    discovery.search_results, discovery.qualified_creators, discovery.distinct_discovered,
    discovery.link_identities, discovery.youtube_candidates, discovery.tiktok_candidates,
    discovery.x_candidates, discovery.youtube_fallback_candidates,
    extracts.tiktok_profiles, extracts.tiktok_videos, extracts.owned_videos, extracts.first_n_posts,
}
JSON_JOBS = {
    extracts.classify_responses, extracts.instagram_posts, extracts.youtube_channels,
    extracts.youtube_videos, extracts.attach_video_stats, extracts.x_profiles, extracts.x_tweets,
    extracts.latest_post_counts, extracts.latest_captures,
}
TABLE_JOBS = {
    reports.distinct_handles, reports.cross_platform_profiles, reports.check_constraints,
    reports.missing_captures, reports.registered_captures, reports.clean_instagram_caption,
    reports.strip_emoji, reports.canonical_urls, reports.registry_duplicates,
}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", sorted(HTML_JOBS | JSON_JOBS | TABLE_JOBS, key=lambda j: j.__name__))
def test_plan_shape(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    python_eval = "ArrowEvalPython" in plan or "BatchEvalPython" in plan
    assert python_eval == (job in HTML_JOBS)
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "job", sorted((HTML_JOBS | JSON_JOBS) - {extracts.latest_captures}, key=lambda j: j.__name__)
)
def test_capture_scans_are_pruned(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "captures" in block]
    assert scans
    for scan in scans:
        assert "PushedFilters: [" in scan and "kind" in scan.split("PushedFilters:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "job", [discovery.x_candidates, discovery.youtube_fallback_candidates, extracts.tiktok_profiles]
)
def test_each_page_is_parsed_once(spark, sf001, job):
    assert plan_of(job(spark, sf001)).count("ArrowEvalPython (") == 1


@pytest.mark.parametrize(
    "job",
    sorted(JSON_JOBS | {extracts.post_count_history, reports.follower_history}, key=lambda j: j.__name__),
)
def test_bodies_of_json_responses_are_not_shuffled(spark, sf001, job):
    exchanges = [block for block in plan_of(job(spark, sf001)).split("\n\n") if ") Exchange" in block]
    assert exchanges
    assert not [block for block in exchanges if "body#" in block]


def test_constraints_scan_a_table_at_most_three_times(spark, sf001):
    plan = plan_of(reports.check_constraints(spark, sf001))
    scans = [line for line in plan.split("\n") if line.startswith("Location:")]
    for table in PRIMARY_KEYS:
        assert 1 <= len([s for s in scans if f"/{table}.parquet" in s]) <= 3


def test_captures_of_other_keys_are_dropped_before_the_shuffle(spark, sf001):
    """With a registry too large to broadcast, a Bloom filter of its handles is applied where captures are scanned."""
    inputs = Inputs(spark, sf001)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for platform, kind in (("instagram", "instagram_profile"), ("x", "x_user")):
            plan = loads.registered(inputs.captures, inputs.registry, platform, kind)._jdf.queryExecution().optimizedPlan().toString()
            assert re.search(r"might_contain\(scalar-subquery#\d+ \[\], xxhash64\(key#", plan), platform
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
