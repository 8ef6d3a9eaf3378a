"""How filters of documents interact: what each removes in every order of applying them.

Each text is read once. Per part (the documents of one source) and range of ids, every
filter keeps the sorted list of ids that fail it; labelled good and toxic documents have
such lists too. A merge that gallops over the lists of a range counts how many ids lie in
exactly which of them. Sums of these counts over ranges are the sizes of all unions and
differences that an order of filters asks for, so no order is ever applied to the texts.

Ranges are runs of the documents sorted by part and id, so a source with most of all
documents is spread over many tasks. Null texts are empty, a null source is ``''``. Rows
that repeat a ``doc_id`` count as one document if their texts are equal, else each counts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.common import bind, read, saved, words

FILTERS = "ABCDE"
# The lists of a range, in the order of their bits: failing documents of each filter, then the labelled ones.
LISTS = (*FILTERS, "good", "toxic")
_GOOD, _TOXIC = 1 << LISTS.index("good"), 1 << LISTS.index("toxic")
_MASKS = np.arange(1 << len(LISTS))


def text_failures(text: Column) -> dict[str, Column]:
    """For each filter that looks at one text, whether the text fails it."""
    counted = bind(words(text), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": counted["all"] < 200,
        "B": 100 * counted["distinct"] < 50 * counted["all"],
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``doc_id`` and a boolean for each of ``LISTS``.

    Filter E fails copies of a text that a smaller ``doc_id`` has, in any part.
    """
    text = F.coalesce("text", F.lit(""))
    read_once = saved(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            *(fails.alias(name) for name, fails in text_failures(text).items()),
        ).dropDuplicates(["doc_id", "digest"])
    )
    # The first holder of each text, by id: unlike a join on the text, this one has no hot key.
    first = read_once.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = read_once.join(first, ["doc_id", "digest"], "left").join(judged, "doc_id", "left").withColumn("E", F.col("first").isNull())
    return known.select("part", "doc_id", *(F.coalesce(name, F.lit(False)).alias(name) for name in LISTS))


def posting_lists(failed: DataFrame) -> DataFrame:
    """A row for each part and range of ids: ``part``, ``n_docs`` and the sorted ids in each of ``LISTS``."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges = [
                (part, len(rows), *(rows["doc_id"].to_numpy()[rows[name].to_numpy()] for name in LISTS))
                for part, rows in batch.groupby("part", sort=False)
            ]
            yield pd.DataFrame(ranges, columns=["part", "n_docs", *LISTS])

    ordered = failed.filter("doc_id IS NOT NULL").repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    return ordered.mapInPandas(cut, "part string, n_docs long, " + ", ".join(f"{name} array<long>" for name in LISTS))


def gallop(ids: Sequence[int], at: int, limit: float) -> int:
    """The first place from ``at`` on whose id isn't below ``limit``, in steps that double, then by bisection."""
    step = 1
    while at + step < len(ids) and ids[at + step] < limit:
        step *= 2
    return bisect_left(ids, limit, at + step // 2, min(at + step, len(ids)))


def merge(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many ids lie in exactly which of the sorted lists, one bit a list."""
    end = float("inf")
    counts: Counter[int] = Counter()
    at, heads = [0] * len(lists), [ids[0] if len(ids) else end for ids in lists]
    while (least := min(heads)) < end:
        holders = [i for i, head in enumerate(heads) if head == least]
        if len(holders) == 1:  # alone up to the next id of any other list
            (i,) = holders
            heads[i] = end
            to = gallop(lists[i], at[i], min(heads))
            counts[1 << i] += to - at[i]
            at[i] = to
        else:
            counts[sum(1 << i for i in holders)] += 1
            for i in holders:
                at[i] += 1
        for i in holders:
            heads[i] = lists[i][at[i]] if at[i] < len(lists[i]) else end
    return counts


def overlaps(lists: DataFrame) -> DataFrame:
    """``part``, ``mask`` and ``n``, the documents of a part that lie in exactly the lists of the mask."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part, n_docs, *ids in batch.itertuples(index=False):
                counts = merge([some.tolist() for some in ids])
                counts[0] = n_docs - counts.total()
                rows += [(part, mask, n) for mask, n in counts.items()]
            yield pd.DataFrame(rows, columns=["part", "mask", "n"])

    return lists.mapInPandas(count, "part string, mask int, n long").groupBy("part", "mask").agg(F.sum("n").alias("n"))


def _steps() -> pd.DataFrame:
    """Every order of the filters, step by step, with the bits of the step's filter and of those before it."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            rows.append(("".join(order), step, bit, before))
            before |= bit
    return pd.DataFrame(rows, columns=["filter_order", "step", "bit", "before"])


def audit(counted: DataFrame) -> DataFrame:
    """A row for each part, order of the filters and step, from ``overlaps``.

    Documents of the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter but removed earlier), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed by it, by label), and ``shapley``, what its
    filter removes summed over all orders.
    """

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros(len(_MASKS), np.int64)
        n[rows["mask"]] = rows["n"]
        out = _steps()
        bit, before = out.pop("bit").to_numpy()[:, None], out.pop("before").to_numpy()[:, None]
        fails, gone = (_MASKS & bit) > 0, (_MASKS & before) > 0
        removed = fails & ~gone
        out.insert(0, "part", rows["part"].iat[0])
        out["kept"] = ~(fails | gone) @ n
        out["removed"] = removed @ n
        out["redundant"] = (fails & gone) @ n
        out["unique_fails"] = ((_MASKS & (1 << len(FILTERS)) - 1) == bit) @ n
        out["good_lost"] = (removed & ((_MASKS & _GOOD) > 0)) @ n
        out["toxic_lost"] = (removed & ((_MASKS & _TOXIC) > 0)) @ n
        out["shapley"] = out["removed"].groupby(bit[:, 0]).transform("sum")
        return out

    counts = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    return counted.groupBy("part").applyInPandas(
        report, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in counts)
    )


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each filter removes from each source's documents in every order; see ``audit``."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text", "source")
    labels = read(spark, tables_dir, "labels", "doc_id", "quality", "toxic")
    return audit(overlaps(posting_lists(failures(docs, labels))))
