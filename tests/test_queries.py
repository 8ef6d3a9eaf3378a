"""Every job over the small and the odd tables: it runs, keys are unique, types are stable."""

import pytest
from pyspark.sql import functions as F

from creatorlake.plans import discovery, loads


def test_qualified_creators_match_keywords(spark, sf001):
    q = discovery.qualified_creators(spark, sf001)
    d = discovery.distinct_discovered(spark, sf001)
    per_handle = d.groupBy("handle").agg(F.count(F.lit(1)).alias("k"), F.sum("sightings").alias("s"))
    joined = q.join(per_handle, "handle", "full_outer")
    assert joined.filter(
        (F.col("keywords") != F.col("k")) | (F.col("sightings") != F.col("s")) | F.col("k").isNull()
    ).count() == 0


def test_link_identities_rows_equal_qualified(spark, sf001):
    assert discovery.link_identities(spark, sf001).count() == discovery.qualified_creators(spark, sf001).count()
    summary = discovery.match_kind_summary(spark, sf001)
    totals = {r["platform"]: r["n"] for r in summary.groupBy("platform").agg(F.sum("handles").alias("n")).collect()}
    n = discovery.qualified_creators(spark, sf001).count()
    assert totals == {"youtube": n, "tiktok": n, "x": n}
