"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps the measurements
and one bit for each failed rule, so a policy, which is a versioned choice of
rules, is applied later by a bitwise test without reading any text again, and so
is the question how many documents each rule alone removes.

Words are runs of anything but ASCII white space. A null text has no words.
Everything is built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.common import bind, read, words

SYMBOLS = "#*$%&|<>"
# Rule name to the condition under which a document fails it. A rule's bit is its place here: append only.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"],
    "shouting": lambda m: 10 * m["n_shouts"] > 3 * m["n_words"],
}
BASE_RULES = ("few_words", "repeated_windows")
# Versions are never changed, only added. Repeated lines are recorded but in no policy:
# what that rule removes alone is mostly good text with a refrain.
POLICIES = {1: BASE_RULES, 2: (*BASE_RULES, "many_symbols", "shouting")}
CURRENT_POLICY = 2


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice."""

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("hash"), i.alias("at")),
        )

    def repeated(s: Column) -> Column:  # sorted, so that equal windows are neighbours
        def twice(x: Column, i: Column) -> Column:
            same = [F.coalesce(F.get(s, i + step)["hash"] == x["hash"], F.lit(False)) for step in (-1, 1)]
            return same[0] | same[1]

        return F.filter(s, twice)

    def count(w: Column) -> Column:
        found = bind(F.sort_array(windows(w)), repeated)
        covered = F.flatten(F.transform(found, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
        return F.when(F.size(w) > 3, F.size(F.array_distinct(covered))).otherwise(0)

    return bind(tokens, count)


def measure(text: Column) -> Column:
    """All that the rules need to know of a text, as one struct of longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))

    def measures(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.length(F.regexp_replace(text, "[^!]+", "")).cast("long").alias("n_shouts"),
        )

    return bind(words(text), measures)


def failed_rules(measures: Column) -> Column:
    """The bits of the rules that a document with these measurements fails."""
    bits = [F.when(fails(measures), F.lit(1 << i)).otherwise(0) for i, fails in enumerate(RULES.values())]
    return reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long")


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed``, the bits of the rules that the document fails."""
    measured = docs.select("doc_id", measure(F.col("text")).alias("measures"))
    return measured.select("doc_id", "measures.*", failed_rules(F.col("measures")).alias("failed"))


def passes(failed: Column, policy: int = CURRENT_POLICY) -> Column:
    """Whether a document with these failure bits satisfies a policy."""
    return failed.bitwiseAND(mask(POLICIES[policy])) == 0


def keep_passing(docs: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """The documents, all columns, that satisfy a policy."""
    return docs.filter(bind(measure(F.col("text")), lambda m: passes(failed_rules(m), policy)))


def ablation(recorded: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy, from a ledger: the documents that fail it, and those that fail it alone.

    The second figure is what the policy would keep more without the rule.
    """
    relevant = F.col("failed").bitwiseAND(mask(POLICIES[policy]))
    patterns = recorded.groupBy(relevant.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).cast("long").alias("bit")) for rule in POLICIES[policy]))
    return (
        patterns.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base rules and of the current policy."""
    recorded = ledger(read(spark, tables_dir, "documents", "doc_id", "text"))
    return recorded.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("failed").bitwiseAND(mask(BASE_RULES)) != 0).alias("base_failed"),
        passes(F.col("failed")).alias("kept"),
        "failed",
        F.lit(CURRENT_POLICY).alias("policy"),
    )
