"""Storage layout of the capture log for large installations.

Every job filters captures by ``kind`` and groups by ``key``. Rewriting the
append-only log partitioned by ``kind`` lets each job read only its kinds'
folders (partition pruning instead of row-group filtering), and clustering
rows by ``key`` inside each file keeps Parquet statistics on ``key`` tight,
so lookups of a few handles skip most row groups. The rewritten folder is a
drop-in ``captures.parquet`` dataset: readers discover ``kind`` from the
folder names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creatorlake import schemas


def write_captures_by_kind(captures: DataFrame, path: str) -> None:
    """Write ``captures`` to ``path`` partitioned by kind, clustered by key within each kind.

    Rows are dealt in ranges of kind, key and fetch time. The ranges are of about equal
    size, one for each shuffle partition of the session, so a key holding a large share of
    all rows spans several of them. For larger tables set more shuffle partitions.
    """
    order = ["kind", "key", "fetched_at", "capture_id"]
    (
        captures.select(*[f.name for f in schemas.CAPTURES.fields])
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .partitionBy("kind")
        .parquet(path)
    )
