"""Influence among creators: who is mentioned by accounts that are themselves much mentioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlake.functions.handles import nonempty, normalize_handle
from creatorlake.operators.audience import mentions
from creatorlake.sources.store import ensure_checkpoint_dir

# How often a reader follows a link instead of turning to any account.
FOLLOW = 0.85
# Steps between two checkpoints, and the largest relative change over them that ends the search.
STEPS = 8
TOLERANCE = 1e-5


def accounts_and_links(users: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``handle`` of every stored or mentioned account, and the distinct links ``source``, ``target`` between two accounts."""
    owners = users.select("user_id", nonempty(normalize_handle(F.col("username"))).alias("source")).filter("source IS NOT NULL")
    texts = users.select("user_id", F.col("bio").alias("text")).union(posts.select("user_id", "post_caption"))
    # One row for each mentioned account and user before the join, however many posts repeat it.
    mentioned = texts.select("user_id", F.explode(mentions(F.col("text"))).alias("target")).distinct()
    found = mentioned.join(owners, "user_id").select("source", "target").distinct().checkpoint()
    accounts = owners.select("source").union(found.select("target")).distinct().withColumnRenamed("source", "handle")
    return accounts, found.filter("source != target")


def mention_scores(links: DataFrame) -> DataFrame:
    """``handle`` and ``score`` of every linked-to account, in proportion to its rank; other accounts score 1.

    An account scores 1 plus, from each account that links to it, 0.85 of that one's score
    shared among its links. Readers who turn to any account do so alike everywhere, so they
    only scale all scores and needn't be followed.

    Scores rise towards the solution. What is still missing when no score has risen by more
    than ``TOLERANCE`` over ``STEPS`` steps is at most about 17 times that share, even for a
    billion accounts, because visits to an account come on average from under 140 steps.

    Links stay partitioned by source on shared storage, so a step shuffles only scores.
    """
    links_of = links.groupBy("source").agg(F.count("*").alias("links"))
    shares = links.join(links_of, "source").select("source", "target", (FOLLOW / F.col("links")).alias("share"))
    shares = shares.repartition("source").checkpoint()
    scores = shares.select(F.col("target").alias("handle")).distinct().withColumn("score", F.lit(1.0)).checkpoint()
    rise = 1.0
    while rise > TOLERANCE:
        later = scores
        for _ in range(STEPS):
            visits = F.coalesce("score", F.lit(1.0)) * F.col("share")
            later = (
                shares.join(later.withColumnRenamed("handle", "source"), "source", "left")
                .groupBy(F.col("target").alias("handle"))
                .agg((1 + F.sum(visits)).alias("score"))
            )
        later = later.checkpoint()
        change = later.join(scores.withColumnRenamed("score", "before"), "handle").agg(F.max(1 - F.col("before") / F.col("score")))
        rise = change.first()[0] or 0.0
        scores = later
    return scores


def mention_ranking(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Every stored or mentioned account with its ``rank``, the share of a random reader's visits, and how many accounts mention it."""
    ensure_checkpoint_dir(users.sparkSession)
    accounts, links = accounts_and_links(users, posts)
    scored = (
        accounts.join(mention_scores(links), "handle", "left")
        .join(links.groupBy(F.col("target").alias("handle")).agg(F.count("*").alias("mentioned_by")), "handle", "left")
        .select("handle", F.coalesce("score", F.lit(1.0)).alias("score"), F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"))
        .checkpoint()
    )
    total = scored.agg(F.sum("score")).first()[0]
    return scored.select("handle", (F.col("score") / F.lit(total)).alias("rank"), "mentioned_by")
