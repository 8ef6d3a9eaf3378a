"""Spans in which captures of a kind kept failing.

An outage is a run of failures between two captures that worked. Runs are found within
the hours of a kind, and what worked last before and first after an hour comes from a small
table with a row for each kind and hour. So no task ever orders all captures of a kind, and
an outage may cross any number of hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlake.operators.instagram import classify
from creatorlake.sources import captures as cap

# All earlier rows of an ordered window. Later ones are the earlier ones of the opposite order.
EARLIER = (Window.unboundedPreceding, -1)


def failed_captures(captures: DataFrame) -> DataFrame:
    """``kind``, ``hour``, ``at`` (time and id) and ``failed`` of each capture, once."""
    limited = (F.col("kind") == "instagram_profile") & (classify(F.col("body"), F.col("http_status")) == "RATE_LIMIT")
    failed = ~cap.is_usable(F.col("http_status"), F.col("body")) | limited
    rows = captures.select("capture_id", "kind", "fetched_at", F.coalesce(failed, F.lit(True)).alias("failed"))
    return cap.distinct_captures(rows).select(
        "kind", F.date_trunc("hour", "fetched_at").alias("hour"), F.struct("fetched_at", "capture_id").alias("at"), "failed"
    )


def capture_outages(captures: DataFrame) -> DataFrame:
    """A row for each outage: its first capture, when it began, last failed and ended (null if it didn't), and its failures."""
    rows = failed_captures(captures).withColumn("worked", F.when(~F.col("failed"), F.col("at")))
    hours = rows.groupBy("kind", "hour").agg(F.min("worked").alias("first"), F.max("worked").alias("last"))
    of_kind, in_hour = Window.partitionBy("kind"), Window.partitionBy("kind", "hour")
    around = hours.select(
        "kind",
        "hour",
        F.last("last", True).over(of_kind.orderBy("hour").rowsBetween(*EARLIER)).alias("hour_before"),
        F.last("first", True).over(of_kind.orderBy(F.desc("hour")).rowsBetween(*EARLIER)).alias("hour_after"),
    )
    runs = (
        rows.withColumn("before", F.last("worked", True).over(in_hour.orderBy("at").rowsBetween(*EARLIER)))
        .withColumn("after", F.last("worked", True).over(in_hour.orderBy(F.desc("at")).rowsBetween(*EARLIER)))
        .filter("failed")
        .join(around, ["kind", "hour"])
    )
    return (
        runs.groupBy("kind", F.coalesce("before", "hour_before").alias("run"))
        .agg(
            F.min("at").alias("first"),
            F.max("at.fetched_at").alias("last_failed_at"),
            F.min(F.coalesce("after", "hour_after")).alias("next"),
            F.count("*").alias("failures"),
        )
        .select(
            "kind",
            F.col("first.capture_id").alias("first_capture_id"),
            F.col("first.fetched_at").alias("started_at"),
            "last_failed_at",
            F.col("next.fetched_at").alias("recovered_at"),
            "failures",
        )
    )
