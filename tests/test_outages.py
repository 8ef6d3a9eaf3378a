"""Outages against a plain loop over the captures of each kind."""

import random
from itertools import groupby

from creatorlake.operators.outages import capture_outages, failed_captures
from creatorlake.plans import reports
from tests.conftest import make_captures

LIMITED = '{"error": {"code": 4, "message": "slow down"}}'


def by_loop(rows):
    """Outages of (kind, fetched_at, capture_id, failed) rows."""
    found = set()
    for kind, own in groupby(sorted(set(rows)), key=lambda row: row[0]):
        runs = [(failed, list(run)) for failed, run in groupby(own, key=lambda row: row[3])]
        for (failed, run), (_, following) in zip(runs, [*runs[1:], (None, None)]):
            if failed:
                found.add((kind, run[0][2], run[0][1], run[-1][1], following and following[0][1], len(run)))
    return found


def test_outages_cross_hours_and_repeated_rows_count_once(spark):
    random_ = random.Random(4)
    answers = [(200, "{}", False)] * 3 + [(500, None, True), (None, None, True), (200, None, True), (200, LIMITED, None)]
    rows, expected = [], []
    for capture_id in range(400):
        kind = random_.choice(["instagram_profile", "x_user"])
        status, body, failed = random_.choice(answers[3:] if capture_id % 90 < 40 else answers)
        when = capture_id // 3 * 0.4 + random_.choice([0, 0, 7])  # ties, late rows and empty hours
        rows += [(capture_id, kind, "a", round(when, 1), status, body)] * random_.choice([1, 1, 2])
        expected.append((capture_id, kind, failed if failed is not None else kind == "instagram_profile"))
    captures = make_captures(spark, rows).repartition(5)
    times = {row["capture_id"]: row["fetched_at"] for row in captures.collect()}
    want = by_loop([(kind, times[capture_id], capture_id, failed) for capture_id, kind, failed in expected])
    assert {tuple(row) for row in capture_outages(captures).collect()} == want
    assert any(row[4] is None for row in want) and max(row[5] for row in want) > 10
    assert capture_outages(captures.limit(0)).count() == 0


def test_every_failure_lies_in_one_outage(spark, sf01):
    captures = spark.read.parquet(f"{sf01}/captures.parquet")
    rows = failed_captures(captures).collect()
    want = by_loop([(row["kind"], row["at"]["fetched_at"], row["at"]["capture_id"], row["failed"]) for row in rows])
    assert {tuple(row) for row in reports.capture_outages(spark, sf01).collect()} == want
