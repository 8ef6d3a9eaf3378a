"""The kind-partitioned capture layout reads back unchanged and prunes by kind."""

import contextlib
import io

from creatorlake.operators import instagram
from creatorlake.sources import layout, tables


def test_layout_round_trip_and_pruning(spark, sf001, tmp_path):
    original = tables.read_captures(spark, sf001)
    folder = tmp_path / "tables"
    layout.write_captures_by_kind(original, str(folder / "captures.parquet"))
    rewritten = tables.read_captures(spark, str(folder))
    assert rewritten.columns == original.columns
    assert sorted(map(tuple, rewritten.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)
    classified = instagram.classify_responses(rewritten)
    assert sorted(map(tuple, classified.collect())) == sorted(map(tuple, instagram.classify_responses(original).collect()))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        classified.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(kind" in out.getvalue()
