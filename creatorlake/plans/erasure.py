"""Erasing creators from the registry, the stored tables and the captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlake import schemas
from creatorlake.operators import erasure
from creatorlake.operators.registry import read_handles_csv
from creatorlake.plans.common import Inputs
from creatorlake.sources.store import TableStore, ensure_checkpoint_dir, warehouse_root

USER_TABLES = tuple(entry[1] for entry in erasure.STORED)
POST_TABLES = tuple(entry[3] for entry in erasure.STORED)


def erase_creators(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Erase the creators whose handles are in the handle file; returns one row for each erased key.

    What goes is listed before anything is deleted. Posts go first, then captures, users
    and the registry, which tells whose they are: a run that was stopped on the way can be
    started again and finds the rest. Tables that lose nothing aren't written, so a second
    run changes nothing. Loads that use the same ``store`` read its captures from then on.
    """
    inputs = Inputs(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    store = store or TableStore(spark, warehouse_root(spark), seed_dir=tables_dir)
    tables = {name: store.read_or_empty(name, schemas.loaded_schema(name)) for name in (*POST_TABLES, *USER_TABLES, "username_search")}
    tables["captures"] = store.read_or_empty("captures", schemas.CAPTURES)
    ids, handles = erasure.erased_creators(read_handles_csv(inputs.handle_csv), tables["username_search"])
    erased = erasure.erased_rows(tables, tables["captures"], ids, handles).checkpoint()
    touched = {row["table_name"] for row in erased.select("table_name").distinct().collect()}
    for name in (*POST_TABLES, "captures", *USER_TABLES, "username_search"):
        if name in touched:
            store.write(name, erasure.without(tables[name], erased.filter(erased["table_name"] == name)))
    return erased
