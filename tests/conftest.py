import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from creatorlake import schemas


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("creatorlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set("spark.creatorlake.warehouse", str(tmp_path_factory.mktemp("warehouse")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


T0 = dt.datetime(2025, 6, 1)


def make_captures(spark, rows):
    """rows: (capture_id, kind, key, fetched_at or hours after T0, http_status, body)."""
    fixed = []
    for cid, kind, key, when, status, body in rows:
        if not isinstance(when, dt.datetime):
            when = T0 + dt.timedelta(hours=when)
        fixed.append((cid, kind, key, when, status, body))
    return spark.createDataFrame(fixed, schemas.CAPTURES)
