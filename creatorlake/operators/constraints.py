"""Database rules of the stored tables, checked as a job that returns violating rows.

Rules: primary keys are unique and not null, required columns are not null,
references resolve, and text fits its declared length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlake.schemas import PRIMARY_KEYS

REQUIRED = {
    "insta_user_data": ["username"],
    "insta_post_data": ["user_id"],
    "tiktok_post_data": ["username"],
    "youtube_user_data": ["username"],
}

# (child table, column, parent table), by the parent's primary key
REFERENCES = [
    ("insta_post_data", "user_id", "insta_user_data"),
    ("tiktok_post_data", "username", "tiktok_user_data"),
    ("youtube_post_data", "channel_id", "youtube_user_data"),
]

# Declared maximum lengths in characters.
LENGTHS = {
    "username_search": {
        "instagram_username": 150,
        "youtube_username": 150,
        "tiktok_username": 150,
        "x_username": 150,
    },
    "insta_user_data": {"username": 100, "name": 100},
    "tiktok_user_data": {"username": 100},
    "tiktok_post_data": {"username": 100, "video_id": 100},
    "youtube_user_data": {"channel_id": 100, "username": 100, "uploads_playlist_id": 100},
    "youtube_post_data": {"video_id": 100, "channel_id": 100},
    "influencer_x": {"id": 50},
}


def _rule(rule: str, column: str, broken: Column) -> Column:
    """The rule and its column where ``broken`` holds, else null."""
    return F.when(broken, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violating row and rule: table_name, rule, column_name, key_value.

    All rules of a table are tested in one pass over its rows. Repeated keys and missing
    references are looked up in the key counts of the table itself and of its parents.
    """
    counts = {
        table: tables[table].groupBy(F.col(pk).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        for table, pk in PRIMARY_KEYS.items()
    }
    parts = []
    for table, pk in PRIMARY_KEYS.items():
        required, lengths = REQUIRED.get(table, []), LENGTHS.get(table, {})
        references = [(column, parent) for child, column, parent in REFERENCES if child == table]
        columns = dict.fromkeys([pk, *required, *lengths, *(column for column, _ in references)])
        repeated = counts[table].filter(F.col("_n") > 1).select(F.col("_key").alias(pk), F.lit(True).alias("_repeated"))
        rows = tables[table].select(*columns).join(repeated, pk, "left")
        rules = [_rule("pk", pk, F.col(pk).isNull() | F.col("_repeated"))]
        rules += [_rule("not_null", column, F.col(column).isNull()) for column in required]
        rules += [_rule("length", column, F.length(column) > limit) for column, limit in lengths.items()]
        for column, parent in references:
            found = f"_found_{column}"
            rows = rows.join(counts[parent].select(F.col("_key").alias(column), F.lit(True).alias(found)), column, "left")
            rules.append(_rule("fk", column, F.col(column).isNotNull() & F.col(found).isNull()))
        broken = rows.select(F.col(pk).cast("string").alias("key_value"), F.inline(F.array_compact(F.array(*rules))))
        parts.append(broken.select(F.lit(table).alias("table_name"), "rule", "column_name", "key_value"))
    return reduce(DataFrame.unionByName, parts)
