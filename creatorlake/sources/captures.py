"""Choosing the captures that count.

The capture log is append-only and dirty: rows repeat, late rows arrive with
older fetch times, and the same ``(kind, key)`` is fetched many times. Every
job reads through these helpers so that each requested item is answered by
exactly one capture: the latest usable one (greatest ``fetched_at``, ties by
greater ``capture_id``).

Selection runs as a sort aggregation on the key with partial
aggregation on the map side, so a hot key (one creator holding a large share
of all captures) is collapsed inside each input partition before the shuffle
and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlake.functions.text import WHITESPACE


def is_usable(captures_http_status: Column, body: Column) -> Column:
    """A response worth parsing: HTTP 200 with a body."""
    return (captures_http_status == 200) & body.isNotNull()


def of_kinds(captures: DataFrame, kinds: str | Iterable[str]) -> DataFrame:
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    return captures.filter(F.col("kind").isin(*kinds))


def usable(captures: DataFrame) -> DataFrame:
    return captures.filter(is_usable(F.col("http_status"), F.col("body")))


def latest_usable(captures: DataFrame, kinds: str | Iterable[str]) -> DataFrame:
    """One row per ``(kind, key)``: its latest usable capture, body included.

    Columns: capture_id, kind, key, fetched_at, http_status, body.
    """
    picked = (
        usable(of_kinds(captures, kinds))
        .groupBy("kind", "key")
        .agg(F.max(F.struct("fetched_at", "capture_id", "http_status", "body")).alias("c"))
    )
    return picked.select(
        F.col("c.capture_id").alias("capture_id"),
        "kind",
        "key",
        F.col("c.fetched_at").alias("fetched_at"),
        F.col("c.http_status").alias("http_status"),
        F.col("c.body").alias("body"),
    )


def latest_read(captures: DataFrame, kind: str, **fields: Column) -> DataFrame:
    """One row per key of ``kind``: what ``fields`` read from its latest usable capture.

    The fields are computed where a capture is scanned, so bodies never cross the
    network. That suits JSON, which is cheap to read; pages, which are not, go through
    ``latest_usable``.
    Columns: capture_id, key, fetched_at and the fields.
    """
    return latest_of(usable(of_kinds(captures, kind)), **fields)


def latest_of(rows: DataFrame, **fields: Column) -> DataFrame:
    """One row per key: ``fields`` of its latest row (see ``latest_read``)."""
    read = rows.select("key", "fetched_at", "capture_id", *[c.alias(name) for name, c in fields.items()])
    picked = read.groupBy("key").agg(F.max(F.struct("fetched_at", "capture_id", *fields)).alias("c"))
    return picked.select("c.capture_id", "key", "c.fetched_at", *[f"c.{name}" for name in fields])


def latest_captures(captures: DataFrame) -> DataFrame:
    """Per ``(kind, key)`` with a usable capture: the one that counts, plus attempts.

    n_captures counts distinct capture ids of any status for the item.
    """
    small = captures.select("capture_id", "kind", "key", "fetched_at", "http_status", "body")
    flagged = small.select(
        "capture_id",
        "kind",
        "key",
        "fetched_at",
        is_usable(F.col("http_status"), F.col("body")).alias("ok"),
    )
    agg = flagged.groupBy("kind", "key").agg(
        F.max(F.when(F.col("ok"), F.struct("fetched_at", "capture_id"))).alias("best"),
        F.count_distinct("capture_id").alias("n_captures"),
    )
    return agg.filter(F.col("best").isNotNull()).select(
        "kind",
        "key",
        F.col("best.capture_id").alias("capture_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        "n_captures",
    )


def usable_captures(captures: DataFrame) -> DataFrame:
    """Distinct usable captures (HTTP 200, body with a non-white-space character)."""
    ok = captures.filter(
        (F.col("http_status") == 200)
        & F.col("body").isNotNull()
        & F.col("body").rlike(f"[^{WHITESPACE}]")
    )
    return (
        ok.groupBy("capture_id")
        .agg(
            F.first("kind").alias("kind"),
            F.first("key").alias("key"),
            F.first("fetched_at").alias("fetched_at"),
            F.max(F.length("body")).cast("long").alias("body_chars"),
        )
        .select("capture_id", "kind", "key", "fetched_at", "body_chars")
    )


def distinct_captures(captures: DataFrame) -> DataFrame:
    """Repeated rows (same capture id, all columns equal) collapsed to one."""
    return captures.dropDuplicates(["capture_id"])
