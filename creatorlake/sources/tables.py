"""Reading the input tables with fixed schemas.

Every table is a Parquet dataset named ``<name>.parquet`` under one folder.
Columns are selected and cast to the schemas in ``creatorlake.schemas`` so
downstream plans never depend on what a writer inferred, and Parquet column
pruning and filter push-down still reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else (
        tables_dir.rstrip("/") + f"/{name}.parquet"
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; absent columns are null."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(table_path(tables_dir, name)), schema)


def read_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "captures", schemas.CAPTURES)


def read_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keywords", schemas.KEYWORDS)


def read_handle_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "handle_csv", schemas.HANDLE_CSV)


def read_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as written by earlier loads (counters widened to bigint)."""
    return read_table(spark, tables_dir, name, schemas.loaded_schema(name))


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored(spark, tables_dir, "username_search")
