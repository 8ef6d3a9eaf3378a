"""Helpers shared by the corpus operators: reading tables, cutting lineage, binding values."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.sources.store import ensure_checkpoint_dir
from creatorlake.sources.tables import table_path

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The table ``name`` of ``tables_dir``, only the given columns when any are named."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's checkpoint directory.

    The files lie on storage that every executor reads, so losing an executor
    loses nothing, and later uses don't repeat the work.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``saved``, but as compressed Parquet: for tables about as large as the texts."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` mentions it.

    Without this the optimizer may copy an expression into the body of a
    higher-order function, which would compute it again for every element.
    """
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text, in order; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def fold(doc_id: Column, n: int) -> Column:
    """A stable fold 0 to n-1 of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % n
