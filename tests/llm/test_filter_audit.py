"""The audit against filters that are really applied one after the other."""

import random
from collections import Counter
from itertools import permutations

from creatorlake.llm.filter_audit import FILTERS, audit, audit_filters, failures, gallop, merge, overlaps, posting_lists
from tests.llm.conftest import prose


def failing(docs):
    """The filters that each document fails, by plain Python."""
    first = {}
    for doc_id, text, _ in sorted(docs):
        first.setdefault(text or "", doc_id)
    out = {}
    for doc_id, text, _ in docs:
        text = text or ""
        words = text.replace("\t", " ").replace("\n", " ").split(" ")
        words = [word for word in words if word]
        capitals = sum("A" <= c <= "Z" for c in text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * capitals > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": first[text] != doc_id,
        }
        out[doc_id] = {name for name, fails in tests.items() if fails}
    return out


def applied_in_order(docs, good, toxic):
    failed, rows = failing(docs), {}
    for part in {source or "" for _, _, source in docs}:
        ids = [doc_id for doc_id, _, source in docs if (source or "") == part]
        shapley = Counter()
        for order in permutations(FILTERS):
            left = set(ids)
            for step, name in enumerate(order, 1):
                removed = {i for i in left if name in failed[i]}
                fails = {i for i in ids if name in failed[i]}
                left -= removed
                shapley[name] += len(removed)
                alone = sum(failed[i] == {name} for i in ids)
                rows[part, "".join(order), step] = [
                    len(left), len(removed), len(fails - removed), alone, len(removed & good), len(removed & toxic)
                ]
        for (of, order, step), row in rows.items():
            if of == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_audit_equals_filters_applied_in_order(spark):
    random_ = random.Random(5)
    texts = [None, "", prose(1, 300), prose(2, 300), "same words " * 150, prose(3, 300) + " | X", "CAPITALS Only", "a # b"]
    docs = [(i, random_.choice(texts), random_.choice(["web", "web", "web", "books", None])) for i in range(0, 900, 3)]
    labels = [(doc_id, doc_id % 2, doc_id % 5 == 0) for doc_id, _, _ in docs[::2]]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    marked = spark.createDataFrame([(i, q, int(t)) for i, q, t in labels], "doc_id long, quality int, toxic int")
    found = audit(overlaps(posting_lists(failures(table, marked)))).collect()
    expected = applied_in_order(docs, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t})
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found} == expected


def test_merge_counts_exact_memberships():
    random_ = random.Random(8)
    lists = [sorted(random_.sample(range(400), size)) for size in (0, 5, 200, 399, 40, 1, 90)]
    expected = Counter(sum(1 << i for i, ids in enumerate(lists) if doc_id in ids) for doc_id in range(400))
    del expected[0]
    assert merge(lists) == expected
    assert [gallop(range(0, 100, 2), 3, limit) for limit in (0, 7, 50, 51, 1000)] == [3, 4, 25, 26, 50]


def test_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1, None), (3, 1, 1), (99, None, 0)], "doc_id long, quality int, toxic int")
    rows = audit(overlaps(posting_lists(failures(odd_docs, labels)))).collect()
    assert len(rows) == 600 and {row["part"] for row in rows} == {""}
    n_docs = odd_docs.select("doc_id").distinct().count()
    assert {row["kept"] + row["removed"] for row in rows if row["step"] == 1} == {n_docs}
    assert audit(overlaps(posting_lists(failures(no_docs, labels)))).count() == 0


def test_job_audits_every_source(spark, sf001):
    sources = spark.read.parquet(f"{sf001}/documents.parquet").select("source").distinct().count()
    assert audit_filters(spark, sf001).count() == 600 * sources
