import random

import numpy as np

from creatorlake.llm import jaccard_join

from .conftest import prose


def changed(text, n, seed):
    """The text with ``n`` words replaced."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def by_hand(texts, n=5, similarity=0.8):
    sets = []
    for text in texts:
        words = (text or "").split()
        size = min(n, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    links = [{j for j, b in enumerate(sets) if j != i and a and len(a & b) >= similarity * len(a | b)} for i, a in enumerate(sets)]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min([classes[i], *(classes[j] for j in links[i])]) for i in range(len(texts))]
    return {i: (classes[i], len(links[i])) for i in range(len(texts))}


def test_equals_comparing_all_pairs(spark, monkeypatch):
    """Copies, a chain of near copies, a group spread over several blocks, and odd texts."""
    texts = [prose(i, 150) for i in range(40)]
    texts += [texts[0]] * 5 + [changed(texts[i % 3], 1 + i % 7, i) for i in range(60)]
    texts += [None, "", " ", "one", "one", "two words", "a b c d e", "a b c d e f", "\n".join(texts[3].split())]
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 9_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == by_hand(texts)


def test_one_of_each_class_stays(odd_docs, no_docs):
    kept = jaccard_join.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(10))
    assert jaccard_join.keep_one_of_each(no_docs).count() == 0


def test_prefix_reaches_the_recall():
    d = jaccard_join.shortest_prefix(0.8, 0.995)
    assert 1 - (1 - 0.8**d) ** jaccard_join.TREES >= 0.995 > 1 - (1 - 0.8 ** (d + 1)) ** jaccard_join.TREES


def test_all_texts_that_share_a_prefix_are_compared(spark, monkeypatch):
    """Two alike texts are found among many others of the same prefix, in one block or several."""
    values = np.random.default_rng(1).integers(0, 2**16, (40, jaccard_join.TREES * jaccard_join.DEPTH)).astype(">u2")
    values[:, : jaccard_join.DEPTH] = 7
    values[39] = values[0]
    values[39, jaccard_join.DEPTH :: jaccard_join.DEPTH] += 1  # they share a prefix in the first tree only
    sketches = spark.createDataFrame([(i, bytearray(v.tobytes())) for i, v in enumerate(values)], "doc_id long, sketch binary")
    for size in (4_000, 9):
        monkeypatch.setattr(jaccard_join, "RUN_TEXTS", size)
        assert {frozenset(r) for r in jaccard_join._proposals(sketches, 0.8).collect()} == {frozenset([0, 39])}


def test_texts_of_a_group_are_not_gathered_before_they_are_spread(spark):
    texts = spark.createDataFrame([(1, "a b", 1, 1)], "doc_id long, text string, component long, n_copies long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jaccard_join._exact_links(texts, 5, 0.8)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_shared_ngrams_are_counted(monkeypatch):
    """Sets with common and rare members, counted at once or in small strips."""
    random_ = np.random.default_rng(3)
    texts = [np.unique(np.concatenate([random_.integers(0, 20, 9), random_.integers(20, 900, size)])).astype(np.uint64) for size in range(40)]
    expected = [[len(np.intersect1d(a, b)) for b in texts[5:]] for a in texts]
    for pairs in (2_000_000, 50):
        monkeypatch.setattr(jaccard_join, "STRIP_PAIRS", pairs)
        assert jaccard_join.shared_ngrams(texts, texts[5:]).tolist() == expected


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    texts = [changed(prose(7, 120), i % 9, i) for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 12)
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == by_hand(texts)


def test_a_missing_id_leaves_large_ids_alone(spark):
    """Ids beyond the whole numbers that a float holds; the row without an id is alone."""
    text = prose(8, 120)
    docs = spark.createDataFrame([(2**60 + 1, text), (2**60 + 2, changed(text, 1, 1)), (None, text)], "doc_id long, text string")
    got = {(r["doc_id"], r["class_id"], r["n_links"]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {(2**60 + 1, 2**60 + 1, 1), (2**60 + 2, 2**60 + 1, 1), (None, None, 0)}
