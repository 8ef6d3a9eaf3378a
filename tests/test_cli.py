"""The command line runs a job by name and writes its result."""

import pytest

from creatorlake import cli
from creatorlake.plans import discovery, loads


def test_find_job():
    assert cli.find_job("qualified_creators") is discovery.qualified_creators
    assert cli.find_job("load_instagram") is loads.load_instagram
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_run_writes_result(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["classify_responses", sf001, out, "--as-of", "2026-01-01T00:00:00"])
    assert spark.read.parquet(out).columns == ["key", "capture_id", "status"]
