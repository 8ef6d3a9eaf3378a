"""Every profile's audience, growth, posts and reactions, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlake.operators.growth import PROFILE, readings, tiktok_readings
from creatorlake.operators.reach import posts


def month_of(time: Column) -> Column:
    """The first day of the month."""
    return F.trunc(F.to_date(time), "month")


def monthly_audience(read: DataFrame, last_month: Column) -> DataFrame:
    """``followers`` at the end of each month from a profile's first reading to ``last_month``, and their ``growth``.

    A month without a reading repeats the one before. Growth is null in the first month.
    """
    ends = read.groupBy(*PROFILE, month_of(F.col("fetched_at")).alias("start")).agg(
        F.max(F.struct("fetched_at", "followers"))["followers"].alias("followers")
    )
    in_order = Window.partitionBy(*PROFILE).orderBy("start")
    until = F.coalesce(F.add_months(F.lead("start").over(in_order), -1), last_month)
    gained = F.col("followers") - F.lag("followers").over(in_order)
    return (
        ends.select("*", until.alias("until"), gained.alias("gained"))
        .select("*", F.explode(F.sequence("start", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .select(*PROFILE, "month", "followers", F.when(F.col("month") == F.col("start"), F.col("gained")).otherwise(0).alias("growth"))
    )


def monthly_creator_report(captures: DataFrame) -> DataFrame:
    """The audience of each profile and month with the posts published in it and their reactions.

    TikTok's pages don't tell when a video was published, so its posts and reactions are null.
    """
    last = captures.agg(F.max("fetched_at")).first()[0]
    read = readings(captures).unionByName(tiktok_readings(captures))
    audience = monthly_audience(read, month_of(F.lit(last).cast("timestamp_ntz")))
    published = (
        posts(captures)
        .groupBy(*PROFILE, month_of(F.col("published_at")).alias("month"))
        .agg(F.count("*").alias("posts"), F.sum("interactions").alias("interactions"))
    )
    has_times = F.col("platform") != "tiktok"
    return audience.join(published, [*PROFILE, "month"], "left").select(
        *PROFILE,
        "month",
        "followers",
        "growth",
        *(F.when(has_times, F.coalesce(c, F.lit(0))).alias(c) for c in ("posts", "interactions")),
    )
