"""How audiences react to stored creators, and whom these creators mention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlake.functions.handles import nonempty, normalize_handle

# '@' that isn't inside an address or a name, and the account name after it.
MENTION = r"(?<![A-Za-z0-9_.])@([A-Za-z0-9_.]+)"


def engagement(
    platform: str,
    users: DataFrame,
    user_key: str,
    followers: str,
    posts: DataFrame,
    post_user: str,
    reactions: tuple[str, ...] = (),
    views: str | None = None,
) -> DataFrame:
    """One row per stored user with its posts' summed reactions and views.

    Sums are null where the platform's posts have no such counts. The rate is
    reactions for each post and follower. Posts are summed by user before the join.
    """

    def total(columns: tuple[str, ...]) -> Column:
        return F.sum(sum((F.coalesce(c, F.lit(0)) for c in columns), F.lit(0))).cast("long")

    def of_users(column: str, stored: bool) -> Column:
        return F.coalesce(column, F.lit(0)).cast("long") if stored else F.lit(None).cast("long")

    sums = posts.groupBy(F.col(post_user).alias("profile_key")).agg(
        F.count("*").alias("n"), total(reactions).alias("reactions"), total((views,) if views else ()).alias("seen")
    )
    rows = users.select(F.col(user_key).alias("profile_key"), F.col(followers).cast("long").alias("followers"))
    counted = rows.join(sums, "profile_key", "left").select(
        F.lit(platform).alias("platform"),
        "profile_key",
        "followers",
        of_users("n", True).alias("posts"),
        of_users("reactions", bool(reactions)).alias("interactions"),
        of_users("seen", bool(views)).alias("views"),
    )
    rate = F.col("interactions") / F.col("posts") / F.col("followers")
    return counted.withColumn("engagement_rate", F.when((F.col("posts") > 0) & (F.col("followers") > 0), rate))


def mentions(text: Column) -> Column:
    """The distinct accounts that a text mentions, in lower case, without the dots that end a sentence."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(MENTION), 1)
    names = F.transform(found, lambda name: F.lower(F.regexp_replace(name, r"\.+$", "")))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def mentioned_accounts(users: DataFrame, posts: DataFrame, registry: DataFrame) -> DataFrame:
    """Accounts mentioned in captions and bios that neither the registry nor the user table has."""
    in_posts = posts.select("user_id", F.lit(True).alias("post"), F.explode(mentions(F.col("post_caption"))).alias("handle"))
    in_bios = users.select("user_id", F.lit(False).alias("post"), F.explode(mentions(F.col("bio"))).alias("handle"))
    known = reduce(
        DataFrame.union,
        (df.select(normalize_handle(F.col(c)).alias("handle")) for df, c in ((registry, "instagram_username"), (users, "username"))),
    )
    return (
        in_posts.union(in_bios)
        .groupBy("handle")
        .agg(F.count_distinct("user_id").alias("creators"), F.count_if("post").alias("posts"))
        .join(known.distinct(), "handle", "left_anti")
    )


def linked_handles(registry: DataFrame) -> DataFrame:
    """``instagram_handle``, ``platform`` and the sorted distinct ``handles`` linked to it there, all normalised."""
    links = F.array(
        *(
            F.struct(F.lit(p).alias("platform"), nonempty(normalize_handle(F.col(f"{p}_username"), p)).alias("handle"))
            for p in ("youtube", "tiktok", "x")
        )
    )
    creator = nonempty(normalize_handle(F.col("instagram_username")))
    return (
        registry.select(creator.alias("instagram_handle"), F.inline(links))
        .filter(F.col("instagram_handle").isNotNull())
        .groupBy("instagram_handle", "platform")
        .agg(F.sort_array(F.collect_set("handle")).alias("handles"))
    )


def handle_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Creators of both registries whose linked handles differ on a platform."""
    old = linked_handles(earlier).withColumnRenamed("handles", "old_handles")
    new = linked_handles(later).withColumnRenamed("handles", "new_handles")
    return old.join(new, ["instagram_handle", "platform"]).filter(F.col("old_handles") != F.col("new_handles"))
