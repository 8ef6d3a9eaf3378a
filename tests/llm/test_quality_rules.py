import re

from creatorlake.llm import quality_rules as rules

from .conftest import ODD_TEXTS, prose


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for found in windows.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measurements_equal_a_plain_count(spark, odd_docs):
    got = {r["doc_id"]: tuple(r)[1:6] for r in rules.ledger(odd_docs).collect()}
    assert got == {i: by_hand(text) for i, text in enumerate(ODD_TEXTS)}


def test_policy_and_ablation(spark):
    texts = [prose(5), prose(6) + " ###" * 20, "few words", "few ### words ###", prose(7, 30) * 3]
    recorded = rules.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = [r[0] for r in recorded.filter(rules.passes(recorded["failed"])).select("doc_id").collect()]
    assert kept == [0]
    found = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in rules.ablation(recorded).collect()}
    assert found["few_words"] == (2, 1)
    assert found["many_symbols"][0] == 2 and found["repeated_windows"] == (1, 1)


def test_keeps_all_columns(odd_docs, no_docs):
    kept = rules.keep_passing(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {6, 9, 10}
    assert rules.keep_passing(no_docs).count() == 0
