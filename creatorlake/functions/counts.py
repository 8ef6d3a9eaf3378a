"""Parsing of human-formatted counts ('2.5M+ followers', '30K') into integers.

Two dialects exist: search-result follower lines allow white space between
the number and its suffix, TikTok counters do not. Both multiply in double
precision and truncate, so '4.1M' is 4,099,999. A number that is not a valid
decimal ('.', '1.2.3') gives null for that value only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorlake.functions.text import WHITESPACE, strip_edges

_SCALE = {"k": 1_000.0, "m": 1_000_000.0, "b": 1_000_000_000.0}


def _scaled(text: Column, pattern: str) -> Column:
    number = F.regexp_extract(text, pattern, 1)
    suffix = F.regexp_extract(text, pattern, 2)
    factor = (
        F.when(suffix == "k", F.lit(_SCALE["k"]))
        .when(suffix == "m", F.lit(_SCALE["m"]))
        .when(suffix == "b", F.lit(_SCALE["b"]))
        .otherwise(F.lit(1.0))
    )
    value = (number.try_cast("double") * factor).try_cast("long")
    return F.when(number == "", F.lit(0).cast("long")).otherwise(value)


def parse_follower_text(c: Column) -> Column:
    """Search-result follower line to a count.

    Null or empty gives 0; otherwise strip, lower-case, drop ',' and '+', take
    the first ``[0-9.]+`` run with an optional white-space-separated k/m/b.
    """
    text = F.translate(F.lower(strip_edges(c)), ",+", "")
    parsed = _scaled(text, f"([0-9.]+)[{WHITESPACE}]*([kmb]?)")
    return F.when(c.isNull() | (c == ""), F.lit(0).cast("long")).otherwise(parsed)


def parse_compact_count(c: Column) -> Column:
    """TikTok compact count ('1.2M', '30K') to an integer; the suffix must touch the number."""
    text = strip_edges(F.translate(F.lower(c), ",", ""))
    parsed = _scaled(text, "([0-9.]+)([kmb]?)")
    return F.when(c.isNull(), F.lit(0).cast("long")).otherwise(parsed)
