"""A versioned Parquet table store with atomic table replacement.

Each table lives under ``<root>/<name>/`` as numbered version folders
``v0000000001``, ``v0000000002``, … written by Spark's file commit protocol.
A version counts only once its ``_SUCCESS`` marker exists, which Spark
writes after every task's output is committed, so readers see either the
old or the new table and never a half-written one. A job can therefore read
the current version and write its successor in the same plan, and a failed
or killed write leaves the previous version in force.

Tables that have never been written here are read from an optional seed
folder of ``<name>.parquet`` datasets (the state left by earlier loads).
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creatorlake.sources.tables import conform, table_path

_VERSION = "v{:010d}"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # --- paths ----------------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed_versions(self, name: str) -> list[int]:
        path = self._Path(self._table_dir(name))
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("v") and leaf[1:].isdigit():
                if self._fs.exists(self._Path(f"{self._table_dir(name)}/{leaf}/_SUCCESS")):
                    out.append(int(leaf[1:]))
        return sorted(out)

    def current_version(self, name: str) -> int | None:
        versions = self._committed_versions(name)
        return versions[-1] if versions else None

    def current_path(self, name: str) -> str | None:
        v = self.current_version(name)
        return None if v is None else f"{self._table_dir(name)}/{_VERSION.format(v)}"

    def _seed_exists(self, name: str) -> bool:
        if self.seed_dir is None:
            return False
        p = self._Path(table_path(self.seed_dir, name))
        return bool(p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p))

    # --- reads ----------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None or self._seed_exists(name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.current_path(name)
        if path is not None:
            df = self.spark.read.parquet(path)
        elif self._seed_exists(name):
            df = self.spark.read.parquet(table_path(self.seed_dir, name))
        else:
            return None
        return df if schema is None else conform(df, schema)

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        df = self.read(name, schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    # --- writes ---------------------------------------------------------------
    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next version of ``name`` and return its path.

        The write goes to a fresh folder; the table switches to it only when
        Spark commits the job (the ``_SUCCESS`` marker).
        """
        current = self.current_version(name) or 0
        existing = self._Path(self._table_dir(name))
        taken = 0
        if self._fs.exists(existing):
            for status in self._fs.listStatus(existing):
                leaf = status.getPath().getName()
                if leaf.startswith("v") and leaf[1:].isdigit():
                    taken = max(taken, int(leaf[1:]))
        version = max(current, taken) + 1
        path = f"{self._table_dir(name)}/{_VERSION.format(version)}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def write_json(self, name: str, record: dict) -> None:
        """Record a small JSON document (for example a load's watermark) as a new version."""
        rows = [(json.dumps(record, sort_keys=True, default=str),)]
        self.write(name, self.spark.createDataFrame(rows, "doc string").coalesce(1))

    def read_json(self, name: str) -> dict | None:
        path = self.current_path(name)
        if path is None:
            return None
        rows = self.spark.read.parquet(path).limit(1).collect()
        return json.loads(rows[0]["doc"]) if rows else None


def warehouse_root(spark: SparkSession, run_scoped: bool = True) -> str:
    """Where jobs write their tables.

    ``spark.creatorlake.warehouse`` when set, else a ``creatorlake`` folder in
    Spark's own ``spark.sql.warehouse.dir``. With ``run_scoped`` each call gets its own
    sub-folder, so a job run starts from the seed state. On a cluster it must be shared storage.
    If tasks don't find in Spark's default, in the working directory, what this process makes
    there, tables of one run go beside the session's checkpoints; lasting ones are refused.
    """
    root = spark.conf.get("spark.creatorlake.warehouse", None)
    if not root:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if _is_machine_local(folder, spark.sparkContext.master) and not _is_shared(spark, folder):
            checkpoints = spark.sparkContext.getCheckpointDir() if run_scoped else None
            if not checkpoints or not _is_shared(spark, checkpoints):
                raise ValueError(f"{folder} is not shared; set spark.creatorlake.warehouse or spark.sql.warehouse.dir")
            folder = checkpoints.rstrip("/")
        root = folder + "/creatorlake"
    if run_scoped:
        root = root.rstrip("/") + "/run-" + uuid.uuid4().hex[:12]
    return root


def _is_machine_local(folder: str, master: str) -> bool:
    """``folder`` is Spark's default warehouse, in the working directory, and tasks may run on other machines."""
    default = os.path.join(os.getcwd(), "spark-warehouse")
    return urlparse(folder).path == default and master.partition("[")[0] != "local"


def _is_shared(spark: SparkSession, folder: str) -> bool:
    """Whether all tasks reach ``folder``; only folders on a machine's own disk are tried."""
    url = urlparse(folder)
    return url.scheme not in ("", "file") or _tasks_see(spark, url.path)


def _tasks_see(spark: SparkSession, folder: str) -> bool:
    """Whether tasks on all cores find a new folder that this process makes in ``folder``, if it can."""
    try:
        os.makedirs(folder, exist_ok=True)
        probe = tempfile.mkdtemp(prefix="probe-", dir=folder)
    except OSError:
        return False
    try:
        cores = spark.sparkContext.defaultParallelism
        return all(spark.sparkContext.parallelize([probe] * cores, cores).map(os.path.isdir).collect())
    finally:
        os.rmdir(probe)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; when none is configured, one under the warehouse."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or warehouse_root(spark, run_scoped=False) + "/_checkpoints")
    return sc.getCheckpointDir()
