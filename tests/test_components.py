"""Connected components and the registry clusters built on them."""

import random

from creatorlake.operators.clusters import identity_clusters
from creatorlake.operators.components import connected_components


def test_long_chain_is_one_component(spark):
    nodes = list(range(1000))
    random.Random(3).shuffle(nodes)
    links = [*zip(nodes, nodes[1:]), (2001, 2000), (2001, 2002), (7, 7), (3000, 3000)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert got == {**dict.fromkeys(range(1000), 0), **dict.fromkeys((2000, 2001, 2002), 2000)}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_rows_linked_one_after_another_form_one_cluster(spark):
    """Row i shares its Instagram handle with row i-1 and its X handle with row i+1 (made-up handles)."""
    rows = [(i, f"ig{i // 2}", None, None, f"x{(i + 1) // 2}") for i in range(400)] + [(900, None, None, None, None)]
    schema = "id long, instagram_username string, youtube_username string, tiktok_username string, x_username string"
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(spark.createDataFrame(rows, schema)).collect()}
    assert got == {**dict.fromkeys(range(400), (0, 400)), 900: (900, 1)}
