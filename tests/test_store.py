"""The versioned table store: seed reads, committed versions, failed writes."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from creatorlake.sources.store import TableStore, _is_machine_local


def test_versions_seed_and_failed_write(spark, tmp_path):
    seed = tmp_path / "seed"
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(str(seed / "t.parquet"))
    store = TableStore(spark, str(tmp_path / "wh"), seed_dir=str(seed))
    assert store.exists("t") and store.current_version("t") is None
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a")]
    assert not store.exists("absent") and store.read("absent") is None

    store.write("t", spark.createDataFrame([(2, "b")], "k int, v string"))
    assert store.current_version("t") == 1

    # A write whose tasks fail never commits: readers keep the previous version.
    failing = spark.range(3).select(
        F.col("id").cast("int").alias("k"),
        F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure for the test"))).otherwise("x").alias("v"),
    )
    with pytest.raises(Exception):
        store.write("t", failing)
    assert store.current_version("t") == 1
    assert [tuple(r) for r in store.read("t").collect()] == [(2, "b")]

    store.write("t", spark.createDataFrame([(3, "c")], "k int, v string"))
    assert store.current_version("t") == 3
    assert [tuple(r) for r in store.read("t").collect()] == [(3, "c")]

    store.write_json("_state", {"watermark": 7})
    assert store.read_json("_state") == {"watermark": 7}


def test_default_warehouse_is_refused_on_a_cluster():
    default = f"file:{os.getcwd()}/spark-warehouse"
    assert _is_machine_local(default, "yarn")
    assert not _is_machine_local(default, "local[4]")
    assert not _is_machine_local("hdfs:///warehouse", "yarn")
