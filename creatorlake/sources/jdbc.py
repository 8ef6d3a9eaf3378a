"""Publishing stored tables to an external relational database (PostgreSQL dialect).

Spark's JDBC writer has no upsert mode, so each table is first written in
parallel by the executors to a staging table, and then one set-based
``INSERT … ON CONFLICT … DO UPDATE`` per table merges staging into target
inside a single database transaction on the driver's connection: users
before posts, all or nothing. Only the merge statements run on the driver;
rows never pass through it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def merge_statement(target: str, staging: str, columns: Sequence[str], key: str) -> str:
    """``INSERT … ON CONFLICT (key) DO UPDATE`` overwriting every non-key column."""
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c != key)
    return (
        f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
        f"ON CONFLICT ({key}) DO UPDATE SET {updates}"
    )


def publish_jdbc(
    spark: SparkSession,
    url: str,
    tables: Sequence[tuple[str, DataFrame, str]],
    properties: dict[str, str] | None = None,
    staging_suffix: str = "_staging",
    max_connections: int = 16,
) -> None:
    """Merge each ``(target table, rows, primary key)`` into the database, in order, atomically.

    Staging tables are replaced on every call; the targets must already
    exist with a unique constraint on the key.
    """
    properties = dict(properties or {})
    for target, df, _ in tables:
        (
            df.write.mode("overwrite")
            .option("truncate", "true")
            .option("numPartitions", max_connections)
            .jdbc(url, target + staging_suffix, properties=properties)
        )
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for target, df, key in tables:
            stmt.executeUpdate(merge_statement(target, target + staging_suffix, df.columns, key))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def publish_instagram(spark: SparkSession, url: str, users: DataFrame, posts: DataFrame, properties=None) -> None:
    """Users, then posts, merged in one transaction."""
    publish_jdbc(
        spark,
        url,
        [("insta_user_data", users, "user_id"), ("insta_post_data", posts, "post_id")],
        properties,
    )
