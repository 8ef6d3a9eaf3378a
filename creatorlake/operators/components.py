"""Connected components of an undirected graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlake.sources.store import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the least node reachable from it, for every node with a link.

    Alternates the two star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond": each node hands its larger neighbours, then its smaller
    ones, to the least neighbour it knows. The number of links never grows, and
    rounds grow with the logarithm of a component's length, not with the length.
    It runs until nothing changes. Each round is checkpointed, so a lost executor
    costs at most one round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    high, low = F.greatest(a, b), F.least(a, b)
    edges = links.filter(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct().checkpoint()
    state = None
    while (now := _state(edges)) != state:
        state = now
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v"), F.col("v")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    handed = edges.join(least, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return handed.union(least).distinct()
