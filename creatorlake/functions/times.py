"""Timestamp parsing to UTC wall-clock ``TIMESTAMP_NTZ`` values.

Parsing never depends on the session time zone: the local date-time part is
cast to ``TIMESTAMP_NTZ`` and the explicit offset is subtracted as an
interval. Anything that does not match the accepted form gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fraction of any length; microseconds are kept.
_FRACTION = r"(?:(\.\d{1,6})\d*)?"
_DATE_TIME = r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})"


def _local(c: Column, pattern: str) -> Column:
    return F.regexp_extract(c, pattern, 1)


def parse_iso_offset(c: Column) -> Column:
    """ISO-8601 with optional fraction and 'Z', '±HH:MM' or '±HHMM' (Instagram)."""
    pattern = "^" + _DATE_TIME + _FRACTION + r"(Z|([+-])([01]\d|2[0-3]):?([0-5]\d))\z"
    ok = c.rlike(pattern)
    local = F.concat(
        F.regexp_extract(c, pattern, 1), F.regexp_extract(c, pattern, 2)
    ).try_cast("timestamp_ntz")
    sign = F.when(F.regexp_extract(c, pattern, 4) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(c, pattern, 5)
    minutes = F.regexp_extract(c, pattern, 6)
    offset = F.make_dt_interval(
        F.lit(0),
        F.coalesce(hours.try_cast("int"), F.lit(0)),
        F.coalesce(minutes.try_cast("int"), F.lit(0)),
    )
    utc = local - offset * sign
    return F.when(ok, utc)


def parse_strict_utc(c: Column) -> Column:
    """Exactly 'YYYY-MM-DDTHH:MM:SSZ' (YouTube video publish times)."""
    pattern = "^" + _DATE_TIME + r"Z\z"
    return F.when(c.rlike(pattern), _local(c, pattern).try_cast("timestamp_ntz"))


def parse_utc_fraction(c: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS[.fraction]Z' (YouTube channels, X users and tweets)."""
    pattern = "^" + _DATE_TIME + _FRACTION + r"Z\z"
    local = F.concat(F.regexp_extract(c, pattern, 1), F.regexp_extract(c, pattern, 2))
    return F.when(c.rlike(pattern), local.try_cast("timestamp_ntz"))
