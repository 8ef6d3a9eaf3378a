"""Balanced contiguous shards from global byte-size prefix sums.

Documents are laid out in one global order by content, so copies of a text are
neighbours. Each partition of that order sums its bytes; the running sum of these
totals gives every document its byte offset in the whole corpus, and the corpus is
cut at equal byte targets. A cut that falls into a group of copies moves to the
group's nearer end when that shifts it by at most ``COPIES_SLACK`` of a shard, so
copies stay together as far as balance allows; a group larger than that is split.
Only one total for each partition and one row for each cut reach the driver.

A document counts its UTF-8 bytes plus 8 for its header; a null text has no bytes.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorlake.llm.common import read, saved

HEADER_BYTES = 8
SHARDS = 24
COPIES_SLACK = 0.005


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``, the gapless place in the shard."""
    text = F.coalesce("text", F.lit(""))
    laid_out = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("content"),
        )
        .repartitionByRange("content", "doc_id")
        .withColumn("part", F.spark_partition_id())
    )
    totals = laid_out.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("n")).sort("part").collect()
    if not totals:
        return laid_out.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    bytes_before = [0, *accumulate(row["size"] for row in totals)]
    rows_before = [0, *accumulate(row["n"] for row in totals)]
    offsets = docs.sparkSession.createDataFrame(
        [(row["part"], bytes_before[i], rows_before[i]) for i, row in enumerate(totals)],
        "part int, bytes_before long, rows_before long",
    )
    in_part = Window.partitionBy("part").orderBy("content", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        laid_out.join(F.broadcast(offsets), "part")
        .withColumn("end", F.col("bytes_before") + F.sum("size").over(in_part))
        .withColumn("row", F.col("rows_before") + F.count("*").over(in_part) - 1)
        .withColumn("start", F.col("end") - F.col("size"))
    )
    cuts = _cuts(placed, bytes_before[-1], shards)
    cut = F.lit(cuts).cast("array<double>")
    middle = F.col("start") + F.col("size") / 2
    placed = placed.withColumn("shard", F.size(F.filter(cut, lambda at: at <= middle)))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def _cuts(placed: DataFrame, total: int, shards: int) -> list[float]:
    """The byte offsets between shards: equal targets, moved out of small groups of copies."""
    share = total / shards
    targets = [share * k for k in range(1, shards)]
    if not targets:
        return []
    hit = [(F.col("start") < at) & (at < F.col("end")) | (F.col("start") == at) for at in targets]
    groups = (
        placed.join(F.broadcast(placed.filter(_any(hit)).select("content").distinct()), "content")
        .groupBy("content")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .collect()
    )
    cuts = []
    for at in targets:
        ends = [end for g in groups if g["start"] < at < g["end"] for end in (g["start"], g["end"])]
        nearest = min(ends, key=lambda end: abs(end - at), default=at)
        cuts.append(float(nearest if abs(nearest - at) <= COPIES_SLACK * share else at))
    return cuts


def _any(conditions: list) -> F.Column:
    """True where one of the conditions holds, as a balanced tree."""
    while len(conditions) > 1:
        conditions = [a | b for a, b in zip(conditions[::2], conditions[1::2])] + conditions[len(conditions) & ~1 :]
    return conditions[0]


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents as Parquet, one folder ``shard=N`` for each shard, in slot order."""
    where = assigned.select(F.col("doc_id").alias("_id"), "shard", "slot")
    placed = docs.join(where, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 24 with near equal bytes, and its place in it."""
    assigned = assign_shards(read(spark, tables_dir, "documents", "doc_id", "text"))
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
