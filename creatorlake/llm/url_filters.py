"""URL filter: explicit rules first, a character language-model ratio for the rest.

Two variable-order Markov models read a URL character by character, one of accepted
and one of rejected URLs. Each predicts from up to ``ORDER`` preceding characters and
falls back on shorter contexts as far as the longer ones are rare. A URL's score is
the difference of the two log-likelihoods divided by its length, and the threshold is
the one that best parts labelled URLs which the models haven't seen.

Characters are reduced to letters, one digit, ``/ . -`` and one sign for all others, so
the model has at most 32**4 rows, about 60 MB, however many URLs there are. Everything
is built-in column functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorlake.llm.common import read, saved

# Rule (host and path prefix) to its verdict. A rule covers subdomains; the longest that fits decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
ORDER = 3
ALPHABET = 32
# Weight of the shorter context against one observation in the longer.
BACKOFF = 2.0
HELD_OUT = 5

_PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """From the first ``://`` to the path, in lower case; empty for a null URL or one without it."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def longest_rule(url_host: Column, url_path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""

    def fits(rule: str) -> Column:
        rule_host, slash, rule_path = rule.partition("/")
        return ((url_host == rule_host) | url_host.endswith("." + rule_host)) & url_path.startswith(slash + rule_path)

    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=len, reverse=True)))


def _grams(url: Column) -> Column:
    """Each character of a URL with the ``ORDER`` before it."""
    text = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "^.*?://", "")
    text = F.regexp_replace(F.regexp_replace(text, "[0-9]", "0"), "[^a-z0/.-]", "?")
    padded = F.concat(F.lit("^" * ORDER), text)
    return F.transform(F.sequence(F.lit(1), F.length(padded) - ORDER), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def _placed_grams(urls: DataFrame, *keep: str) -> DataFrame:
    blank = F.regexp_replace(F.coalesce("url", F.lit("")), "^.*?://", "") == ""
    return urls.select(*keep, F.explode_outer(F.when(~blank, _grams(F.col("url")))).alias("gram"))


def fit(urls: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``, the log of how much likelier its last character is in accepted URLs.

    ``urls`` has ``url`` and ``accepted`` (true, false, or null for URLs that only
    need a score); the result covers the grams of all of them.
    """
    counts = _placed_grams(urls, "accepted").filter("gram IS NOT NULL").groupBy("gram").agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )

    def likelihood(seen: str) -> Column:
        chance = F.lit(1 / ALPHABET)
        for length in range(1, ORDER + 1):
            context = F.substring("gram", ORDER + 1 - length, length)
            both = F.sum(seen).over(Window.partitionBy(F.substring("gram", ORDER + 1 - length, length + 1)))
            chance = (both + BACKOFF * chance) / (F.sum(seen).over(Window.partitionBy(context)) + BACKOFF)
        return chance

    return counts.select("gram", (F.log(likelihood("good")) - F.log(likelihood("bad"))).alias("ratio"))


def score(urls: DataFrame, model: DataFrame, *keep: str) -> DataFrame:
    """The kept columns and ``score``, the mean ratio over a URL's characters; 0 for an empty URL."""
    return (
        _placed_grams(urls, *keep)
        .join(F.broadcast(model), "gram", "left")
        .groupBy(*keep)
        .agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score"))
    )


def calibrate(scored: DataFrame) -> float:
    """The threshold with the best balanced accuracy on rows of ``score`` and ``accepted``; 0 if one side is missing."""
    bins = (
        scored.groupBy(F.round(F.col("score") * 100).alias("bin"))
        .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
        .sort("bin")
        .collect()
    )
    good, bad = sum(row["good"] for row in bins), sum(row["bad"] for row in bins)
    if not good or not bad:
        return 0.0
    best, threshold, lost, stopped, below = -1.0, 0.0, 0, 0, bins[0]["bin"] - 1
    for row in bins:  # everything below this bin is rejected; the threshold lies midway in the gap
        if (balance := (good - lost) / good + stopped / bad) > best:
            best, threshold = balance, (row["bin"] + below) / 200
        below = row["bin"]
        lost, stopped = lost + row["good"], stopped + row["bad"]
    return threshold


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    URLs that a rule decides teach the models what is accepted and rejected. A page
    that is listed twice with the same URL gives one row.
    """
    rule = longest_rule(host(F.col("url")), path(F.col("url")), rules)
    verdict_of = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    urls = pages.select("page_id", "url", (verdict_of[rule] == "allow").alias("accepted"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    model = saved(fit(urls.withColumn("accepted", F.when(~held_out, F.col("accepted")))))
    scored = saved(score(urls, model, "page_id", "url", "accepted"))
    threshold = calibrate(scored.filter(held_out & F.col("accepted").isNotNull()))
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select(
        "page_id",
        "url",
        host(F.col("url")).alias("host"),
        path(F.col("url")).alias("path"),
        rule.alias("rule"),
        F.coalesce(verdict_of[rule], by_model).alias("verdict"),
        "score",
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page, by the standing rules and what they teach."""
    return judge(read(spark, tables_dir, "pages", "page_id", "url"), RULES).drop("url")
