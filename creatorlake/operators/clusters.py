"""Registry rows of one creator: rows that share a normalised handle, transitively.

A row is linked to the first row holding the same handle on the same platform, not
to every such row, so a handle held by a million rows costs a million links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlake.operators.components import connected_components
from creatorlake.operators.registry import platform_handles


def identity_clusters(registry: DataFrame) -> DataFrame:
    """id, cluster_id (smallest id in the cluster), cluster_size."""
    held = platform_handles(registry).select("id", "platform", "handle")
    first = held.groupBy("platform", "handle").agg(F.min("id").alias("first"))
    links = held.join(first, ["platform", "handle"]).select("id", "first")
    found = connected_components(links, "id", "first").withColumnRenamed("node", "id")
    labels = registry.select("id").distinct().join(found, "id", "left")
    labels = labels.select("id", F.coalesce("component", "id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")
