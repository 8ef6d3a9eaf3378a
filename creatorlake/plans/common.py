"""Shared set-up for jobs: session settings, inputs and defaults."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from creatorlake.sources import tables

log = logging.getLogger("creatorlake")

# Default evaluation time of recency windows and load timestamps: the end of
# the captured period. Jobs take ``as_of`` explicitly so reruns are repeatable.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1)


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


class Inputs:
    """Lazily read input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        prepare(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    @property
    def captures(self) -> DataFrame:
        return tables.read_captures(self.spark, self.tables_dir)

    @property
    def registry(self) -> DataFrame:
        return tables.read_registry(self.spark, self.tables_dir)

    @property
    def keywords(self) -> DataFrame:
        return tables.read_keywords(self.spark, self.tables_dir)

    @property
    def handle_csv(self) -> DataFrame:
        return tables.read_handle_csv(self.spark, self.tables_dir)

    def stored(self, name: str) -> DataFrame:
        return tables.read_stored(self.spark, self.tables_dir, name)
