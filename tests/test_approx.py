"""Estimates stay within their stated bounds of the exact answers."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creatorlake.plans import discovery, reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_handles_estimate_within_five_percent(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    exact = {
        r["keyword"]: r["n"]
        for r in discovery.distinct_discovered(spark, tables_dir)
        .groupBy("keyword").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    approx = {r["keyword"]: r["distinct_handles"] for r in discovery.approx_distinct_discovered(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


COUNTS = {
    "instagram": ("insta_user_data", "follower_count"),
    "tiktok": ("tiktok_user_data", "followers"),
    "youtube": ("youtube_user_data", "subscriber_count"),
    "x": ("influencer_x", "followers"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follower_quantiles_rank_within_one_percent(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    rows = reports.approx_follower_quantiles(spark, tables_dir).collect()
    for platform, (table, col) in COUNTS.items():
        values = sorted(pd.read_parquet(os.path.join(tables_dir, f"{table}.parquet"))[col].dropna().astype("int64"))
        got = {r["quantile"]: r["value"] for r in rows if r["platform"] == platform}
        if not values:
            assert not got
            continue
        n = len(values)
        assert set(got) == {0.5, 0.9, 0.99}
        for q, v in got.items():
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # some rank of v lies within 1% of n (at least one position) of q * n
            assert lo - max(0.01 * n, 1) <= q * n <= hi + max(0.01 * n, 1)
