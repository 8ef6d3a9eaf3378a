"""Merging batches into stored tables by primary key.

``upsert`` is the set-based form of row-by-row ``INSERT … ON CONFLICT DO
UPDATE``: rows sharing a key in the batch collapse to the last written (by
an explicit order column, since Spark has no write order), then the batch
replaces every stored row with the same key and stored rows with other keys
stay. Nothing is ever deleted, and applying the same batch twice equals
applying it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = "_order"


def last_write_wins(batch: DataFrame, key: str, order: str = ORDER) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    A partially aggregated ``max`` over a struct led by the order column, so a
    key repeated many times is reduced inside each map partition before the
    shuffle.
    """
    values = [c for c in batch.columns if c not in (key, order)]
    picked = batch.groupBy(key).agg(F.max(F.struct(order, *values)).alias("_w"))
    return picked.select(key, *[F.col(f"_w.{c}").alias(c) for c in values])


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key the batch lacks, plus the batch rows (columns of ``target``).

    Batch rows without a key cannot be stored under a primary key and are
    left out; otherwise every rerun would add them again.
    """
    cols = target.columns
    batch = batch.filter(F.col(key).isNotNull()).select(*cols)
    kept = target.join(batch.select(key).distinct(), key, "left_anti")
    return kept.unionByName(batch)
