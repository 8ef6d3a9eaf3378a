"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words that ignores some places, so a passage
is still found when words at ignored places were replaced. Seeds of all documents
meet those of the benchmark in a hash join. Around each hit the item is laid over
the document: a document is contaminated if at least ``MIN_SHARE`` of the item's words
within ``REACH`` of the seed are in place, or ``MIN_RUN`` of them in a row, which is a
quote of a part of the item.

Only benchmark seeds are broadcast, in blocks of at most ``BLOCK_WORDS`` words of
benchmark text or about 70 MB; a larger benchmark means more passes over the
documents, not a larger broadcast. Document texts are never shuffled. Words are
lower-case runs of letters and digits. Items shorter than a mask, under ``MIN_WORDS``
words, must be there word for word. Those under ``min_quote`` words, which ordinary text
has too, count only where they are the whole document. Null texts hold nothing, and items
without a word are in no document. Everything is built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.common import read

MASKS = ("1110111", "11011011", "10111101")
MIN_WORDS = 8
MIN_QUOTE = 5
MIN_SHARE = 0.5
MIN_RUN = 13
REACH = 24
BLOCK_WORDS = 50_000


def _word_hashes(text: Column) -> Column:
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    return F.transform(found, lambda w: F.xxhash64(w))


def _seeds(hashes: Column, at: Column) -> Column:
    """One hash for each mask laid on at a place; the mask's number keeps seeds of different masks apart."""
    return F.array(
        *(
            F.xxhash64(F.lit(number), *(F.get(hashes, at + i) for i, used in enumerate(mask) if used == "1"))
            for number, mask in enumerate(MASKS)
        )
    )


def _seeded(texts: DataFrame, *keep: str) -> DataFrame:
    """A row for each place and mask of every text: the kept columns, ``at`` and ``seed``."""
    places = texts.select(*keep, "hashes", F.explode(F.sequence(F.lit(0), F.size("hashes") - MIN_WORDS)).alias("at"))
    return places.select(*keep, "hashes", "at", F.explode(_seeds(F.col("hashes"), F.col("at"))).alias("seed"))


def _short_leaks(texts: DataFrame, items: DataFrame, min_quote: int) -> list[DataFrame]:
    """Where items of fewer than ``MIN_WORDS`` words stand, in blocks like the longer ones; a pass for each of their lengths."""
    found = []
    for row in items.groupBy(F.size("hashes").alias("length")).count().sort("length").collect():
        length, blocks = row["length"], -(-row["length"] * row["count"] // BLOCK_WORDS)
        places = F.sequence(F.lit(0), F.size("hashes") - length)
        fits = F.size("hashes") >= length if length >= min_quote else F.size("hashes") == length
        quote = F.xxhash64(*(F.get("hashes", F.col("start") + i) for i in range(length)))
        quotes = texts.filter(fits).select("doc_id", "hashes", F.explode(places).alias("start")).select("doc_id", "start", quote.alias("quote"))
        for block in range(blocks):
            key = F.xxhash64(*(F.get("hashes", F.lit(i)) for i in range(length)))
            part = items.filter((F.size("hashes") == length) & (F.pmod(F.xxhash64("item_id", "hashes"), F.lit(blocks)) == block))
            hits = quotes.join(F.broadcast(part.select("item_id", key.alias("quote"))), "quote")
            n = F.lit(length)
            found.append(hits.groupBy("doc_id", "item_id").agg(F.min("start").alias("start")).select("*", n.alias("n_matched"), n.alias("n_compared")))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_quote: int = MIN_QUOTE) -> DataFrame:
    """Where items lie in documents: ``doc_id``, ``item_id``, ``start``, ``n_matched`` and ``n_compared``.

    ``start`` is the word of the document at which the item begins, or would begin
    if its first words are missing; the counts are those of the best hit.
    """
    long_enough = F.size("hashes") >= MIN_WORDS
    all_texts = docs.select("doc_id", _word_hashes(F.col("text")).alias("hashes"))
    all_items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("hashes")).distinct()
    texts, items = all_texts.filter(long_enough), all_items.filter(long_enough)
    total = items.agg(F.sum(F.size("hashes"))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS) or 1
    first = F.greatest(F.col("at") - REACH, F.lit(0))
    found = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "hashes"), F.lit(blocks)) == block)
        seeds = _seeded(part, "item_id").select(
            "seed",
            "item_id",
            F.col("at").alias("item_at"),
            (F.col("at") - first).alias("before"),
            F.slice("hashes", first + 1, F.col("at") - first + REACH + 1).alias("around"),
        )
        # Only the words near the seed leave the join: a long text must not be copied for each hit.
        left = F.col("at") - F.col("before")
        near = F.slice("hashes", F.greatest(left, F.lit(0)) + 1, F.size("around"))
        found.append(
            _seeded(texts, "doc_id")
            .join(F.broadcast(seeds), "seed")
            .select(
                "doc_id",
                "item_id",
                (F.col("at") - F.col("item_at")).alias("start"),
                "around",
                near.alias("near"),
                F.greatest(-left, F.lit(0)).alias("missing"),
            )
            .select("doc_id", "item_id", "start", _in_place().alias("in_place"), F.size("around").alias("n_compared"))
            .withColumn("n_matched", F.length(F.replace("in_place", F.lit("0"), F.lit(""))))
        )
    share = F.col("n_matched") / F.col("n_compared")
    quoted = F.col("in_place").contains("1" * MIN_RUN)
    enough = (share >= MIN_SHARE) | quoted
    best = F.max(F.struct(enough.alias("enough"), share.alias("share"), "n_matched", (-F.col("start")).alias("back"), "n_compared")).alias("best")
    long_leaks = (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .filter("best.enough")
        .select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.n_matched", "best.n_compared")
    )
    return reduce(DataFrame.union, _short_leaks(all_texts, all_items.filter(~long_enough & (F.size("hashes") > 0)), min_quote), long_leaks)


def _in_place() -> Column:
    """A 1 for each of the item's words ``around`` the seed that is at the same place ``near`` it in the document, else a 0.

    The first ``missing`` of them would lie before the document's first word.
    """

    def same(word: Column, i: Column) -> Column:
        at = i - F.col("missing")
        there = (at >= 0) & (at < F.size("near")) & F.coalesce(F.get("near", at) == word, F.lit(False))
        return F.when(there, "1").otherwise("0")

    return F.array_join(F.transform("around", same), "")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark item."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["_leak"], "left_anti")


def find_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with where it starts and how much of it is there."""
    return find_leaks(
        read(spark, tables_dir, "documents", "doc_id", "text"), read(spark, tables_dir, "benchmark", "item_id", "text")
    )
