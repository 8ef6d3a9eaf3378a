"""Profile versions against a loop over sightings; all captures are made up."""

import json
import random
from itertools import groupby

from creatorlake.operators import versions


def x_user(capture_id, hours, username, bio, user="7"):
    return capture_id, "x_user", "k", hours, 200, json.dumps({"data": [{"id": user, "username": username, "description": bio}]})


def by_loop(seen):
    """Versions of sightings, each platform, key, time, capture id and three texts."""
    found = set()
    for profile, own in groupby(sorted(seen, key=lambda row: row[:4]), key=lambda row: row[:2]):
        moments = {row[2]: row[4:] for row in own}
        runs = [(texts, next(run)[0]) for texts, run in groupby(moments.items(), key=lambda item: item[1])]
        for (texts, start), (_, end) in zip(runs, [*runs[1:], (None, None)]):
            found.add((*profile, *texts, start, end))
    return found


def test_stored_captures(spark, sf01):
    seen = versions.sightings(spark.read.parquet(f"{sf01}/captures.parquet"))
    rows = [tuple(row) for row in seen.collect()]
    assert {row[0] for row in rows} == {"instagram", "youtube", "x", "tiktok"}
    assert {tuple(row) for row in versions.profile_versions(seen).collect()} == by_loop(rows)
