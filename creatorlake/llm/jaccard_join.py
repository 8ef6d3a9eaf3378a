"""Near-duplicate texts: every pair whose word n-grams overlap by the given Jaccard similarity.

1. Texts with the same set of n-grams are copies; one of them stands for all.
2. MinHash LSH proposes links. Each tree keeps some hash values of every text, and
   texts that agree in all of them share a run. Their number is such that a pair of the
   given similarity shares a run in some tree with the target recall. Within a run the
   whole signatures are compared until every text is linked, if only through others,
   to all that are alike. No pair of a run is passed over, however many texts it has;
   long runs, as of texts from one template, are compared in pairs of blocks.
3. Connected proposals form a group. Within a group all pairs are compared exactly,
   in blocks of bounded size, and only counts and a spanning set of links come out.
   So no link inside a group depends on the hashes. The price is that comparisons
   grow with the square of a group of different but similar texts, spread over
   blocks; exact copies cost nothing.
4. Texts joined by exact links are one class, named by its least ``doc_id``.

A text shorter than ``n`` words has one n-gram, all of it. Texts without a word,
null ones included, are alone, and so are rows without a ``doc_id``. Rows that repeat a
``doc_id`` count once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.common import read, saved, words
from creatorlake.operators.components import connected_components

WORDS = 5
SIMILARITY = 0.8
TREES = 12
DEPTH = 8
TARGET_RECALL = 0.995
# Runs with more texts than this are compared in blocks of about this size.
RUN_TEXTS = 4_000
# Signatures that agree less than this below the similarity don't belong to a link (over three deviations).
SIGNATURE_SLACK = 0.14
# Within a group, texts are compared in blocks of at most about so many bytes and texts.
BLOCK_BYTES = 4_000_000
BLOCK_TEXTS = 1_000
# Pairs whose overlaps are counted at once.
STRIP_PAIRS = 2_000_000

_random = np.random.default_rng(23)
_FACTORS = _random.integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shortest_prefix(similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> int:
    """The longest prefix length at which some tree joins a pair of that similarity with the wanted probability."""
    fits = (d for d in range(DEPTH, 0, -1) if 1 - (1 - similarity**d) ** TREES >= recall)
    return next(fits, 1)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's n-grams, from the hashes of its words."""
    hashes = np.asarray(hashes).view(np.uint64)
    n = min(n, len(hashes))
    if not n:
        return hashes
    grams = np.zeros(len(hashes) - n + 1, np.uint64)
    for place in range(n):
        grams += hashes[place : place + len(grams)] * _PLACES[place % 64]
        grams ^= grams >> np.uint64(31)
    return np.unique(grams)


def signature(grams: np.ndarray) -> bytes:
    """The least value of each hash function, 16 bits each, so that bytes sort as the trees' paths."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for start in range(0, len(grams), 4096):
        np.minimum(least, (grams[start : start + 4096, None] * _FACTORS).min(axis=0), out=least)
    least *= _PLACES[0]  # minima are small numbers; their upper bits alone would agree by chance
    return (least >> np.uint64(48)).astype(">u2").tobytes()


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _sketches(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``copies`` (one value for each set of n-grams, null without words) and ``sketch``."""

    @F.pandas_udf("copies binary, sketch binary")
    def sketch(rows: pd.Series) -> pd.DataFrame:
        out = []
        for hashes in rows:
            grams = ngrams(hashes, n)
            mixed = (grams * _PLACES[1]) ^ (grams >> np.uint64(29))
            same = np.array([grams.sum(), mixed.sum(), len(grams)], np.uint64).tobytes()
            out.append((same, signature(grams)) if len(grams) else (None, None))
        return pd.DataFrame(out, columns=["copies", "sketch"])

    sketched = docs.select("doc_id", sketch(word_hashes(F.col("text"))).alias("s"))
    return sketched.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("s.copies")).alias("copies"), "s.sketch")


def _spanning_links(sketches: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Places of texts and of others alike to them, enough to connect all that are connected.

    A text is compared with those that no link has reached yet, so texts that are
    mostly alike take few comparisons.
    """
    left, reached = np.arange(len(sketches)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        alike = (sketches[left] == sketches[at]).mean(axis=1) >= least
        if alike.any():
            yield at, left[alike]
            reached.extend(left[alike])
            left = left[~alike]


def _proposals(sketches: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all texts which share a run and are alike in signature."""
    prefix, path = 2 * shortest_prefix(similarity), 2 * DEPTH
    least = similarity - SIGNATURE_SLACK
    trees = F.array(*(F.concat(F.lit(bytes([t])), F.substring("sketch", path * t + 1, prefix)) for t in range(TREES)))
    # At most a row for each RUN_TEXTS texts and tree, so small enough to broadcast.
    long_runs = (
        sketches.select(F.explode(trees).alias("run"))
        .groupBy("run")
        .count()
        .filter(F.col("count") > RUN_TEXTS)
        .select("run", F.ceil(F.col("count") / RUN_TEXTS).cast("int").alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    # A text meets every block, its own included, in the group of that pair of blocks.
    spread = (
        sketches.select("doc_id", "sketch", F.explode(trees).alias("run"))
        .join(F.broadcast(long_runs), "run", "left")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("doc_id", "sketch", "run", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            run, low, high = rows["run"].to_numpy(), rows["low"].to_numpy(), rows["high"].to_numpy()
            new = (run[1:] != run[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            starts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(rows)]])
            if batch is not None:  # the last group may go on in the next batch
                rest = rows.iloc[starts[-2] :]
                starts = starts[:-1]
            ids, found = rows["doc_id"].to_numpy(), []
            values = rows["sketch"].to_numpy()
            for i in np.flatnonzero(np.diff(starts) > 1):
                start, end = starts[i], starts[i + 1]
                group = np.frombuffer(b"".join(values[start:end]), ">u2").reshape(end - start, -1)
                for at, others in _spanning_links(group, least):
                    found.append(np.column_stack([np.full(len(others), ids[start + at]), ids[start + others]]))
            if found:
                yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return (
        spread.repartition("run", "low", "high")
        .sortWithinPartitions("run", "low", "high")
        .mapInPandas(compare, "a long, b long")
        .distinct()
    )


def shared_ngrams(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each text of ``rows`` shares with each of ``columns``; all are sorted and distinct.

    N-grams that many texts hold are multiplied as a dense matrix; for the others, which
    are most, the pairs of texts that hold them are listed.
    """
    shared = np.zeros((len(rows), len(columns)), np.float32)
    grams, row_of, column_of = np.concatenate([*rows, *columns]), *(
        np.repeat(np.arange(len(texts)), [len(text) for text in texts]) for texts in (rows, columns)
    )
    ids = np.unique(grams, return_inverse=True)[1]
    row_ids, column_ids = ids[: len(row_of)], ids[len(row_of) :]
    held = np.bincount(column_ids, minlength=len(ids) and ids.max() + 1)
    common = np.flatnonzero(held > max(len(columns) / 8, 1))
    for start in range(0, len(common), 512):
        place = np.full(len(held), -1)
        place[common[start : start + 512]] = np.arange(len(common[start : start + 512]))
        dense = []
        for texts, of, own in ((rows, row_of, row_ids), (columns, column_of, column_ids)):
            matrix, at = np.zeros((len(texts), 512), np.float32), place[own]
            matrix[of[at >= 0], at[at >= 0]] = 1
            dense.append(matrix)
        shared += dense[0] @ dense[1].T
    held[common] = 0
    # Holders of the other n-grams, one n-gram after the other.
    column_of = column_of[np.argsort(column_ids, kind="stable")]
    first = np.concatenate([[0], np.bincount(column_ids, minlength=len(held)).cumsum()])[:-1]
    wanted = np.flatnonzero(held[row_ids])
    for part in np.array_split(wanted, held[row_ids[wanted]].sum() // STRIP_PAIRS + 1):
        times = held[row_ids[part]]
        within = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
        holders = column_of[np.repeat(first[row_ids[part]], times) + within]
        shared += np.bincount(np.repeat(row_of[part], times) * len(columns) + holders, minlength=shared.size).reshape(shared.shape)
    return shared


def _exact_links(texts: DataFrame, n: int, similarity: float) -> DataFrame:
    """Links of each text, and a spanning set of pairs, from all pairs within each ``component``.

    ``texts`` has ``doc_id``, ``text``, ``component`` and ``n_copies``. A row of the
    result has ``a`` and either the linked documents ``n`` or a linked text ``b``.
    """
    sizes = texts.groupBy("component").agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("texts"))
    wanted = F.ceil(F.greatest(F.col("bytes") / BLOCK_BYTES, F.col("texts") / BLOCK_TEXTS)).cast("int")
    # At most a row for each full block, so small enough to broadcast: the texts of a group never meet in one task.
    large = sizes.select("component", wanted.alias("blocks")).filter("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    # A text meets every block, its own included, in the task of that pair of blocks.
    spread = (
        texts.join(F.broadcast(large), "component", "left")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "component",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "doc_id",
            "n_copies",
            word_hashes(F.col("text")).alias("hashes"),
        )
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iat[0], rows["high"].iat[0]
        ids, copies, block = rows["doc_id"].to_numpy(), rows["n_copies"].to_numpy(), rows["block"].to_numpy()
        grams = [ngrams(hashes, n) for hashes in rows["hashes"]]
        sizes = np.array([len(text) for text in grams])
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        counts, group, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        step = max(STRIP_PAIRS // max(len(right), 1), 1)
        for strip in (left[start : start + step] for start in range(0, len(left) if len(right) else 0, step)):
            shared = shared_ngrams([grams[i] for i in strip], [grams[i] for i in right])
            alike = shared >= similarity * (sizes[strip, None] + sizes[right] - shared)
            alike &= strip[:, None] != right
            counts[strip] += alike @ copies[right]
            if low != high:
                counts[right] += copies[strip] @ alike
            for i, found in zip(strip, alike):
                # One link to each set of texts that no link has joined to this one yet.
                apart = right[found & (group[right] != group[i])]
                for j in apart[np.unique(group[apart], return_index=True)[1]]:
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        counted = pd.DataFrame({"a": ids, "b": pd.NA, "n": counts})[counts > 0]
        linked = pd.DataFrame(links, columns=["a", "b"]).assign(n=0)
        return pd.concat([counted, linked]).astype({"a": "int64", "b": "Int64", "n": "int64"})

    return spread.groupBy("component", "low", "high").applyInPandas(compare, "a long, b long, n long")


def near_duplicates(docs: DataFrame, n: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links``, the other documents at least that similar to it."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = saved(_sketches(docs, n))
    copies = sketched.filter("copies IS NOT NULL").groupBy("copies").agg(
        F.min("doc_id").alias("first"), F.countDistinct("doc_id").alias("n_copies"), F.first("sketch").alias("sketch")
    )
    copies = saved(copies)
    groups = connected_components(_proposals(copies.select(F.col("first").alias("doc_id"), "sketch"), similarity))
    grouped = groups.join(copies.select(F.col("first").alias("node"), "n_copies"), "node").withColumnRenamed("node", "doc_id")
    texts = docs.join(grouped, "doc_id").dropDuplicates(["doc_id"])
    exact = saved(_exact_links(texts, n, similarity))
    classes = connected_components(exact.filter("b IS NOT NULL").select("a", "b"))
    counts = exact.filter("b IS NULL").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    known = (
        copies.select("copies", "first", "n_copies")
        .join(classes.withColumnRenamed("node", "first"), "first", "left")
        .join(counts, "first", "left")
    )
    return sketched.select("doc_id", "copies").distinct().join(known, "copies", "left").select(
        "doc_id",
        F.coalesce("component", "first", "doc_id").alias("class_id"),
        (F.coalesce("n_copies", F.lit(1)) - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns, without near duplicates: the least ``doc_id`` of each class stays."""
    found = near_duplicates(docs)
    gone = found.filter(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document, by word five-grams and a similarity of 0.8."""
    return near_duplicates(read(spark, tables_dir, "documents", "doc_id", "text"))
