from creatorlake.llm import decontamination

from .conftest import prose


def test_passages_are_found_though_words_changed(spark, monkeypatch):
    items = [prose(100 + i, 30) for i in range(6)] + ["too short", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    every_fifth = " ".join("changed" if i % 5 == 2 else word for i, word in enumerate(items[1].split()))
    texts = [
        f"{prose(1)} {items[0]} {prose(2)}",
        f"{prose(3)}\n{every_fifth}",
        items[2].upper().replace(" ", ", ") + "!",
        f"{prose(4)} {' '.join(items[3].split()[:8])} {prose(5)}",
        prose(6),
        None,
        "",
        f"{items[4]} {items[5]} {items[4]}",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {(0, 0, 80), (1, 1, 80), (2, 2, 0), (7, 4, 0), (7, 5, 30)}
    found = lambda: {(r["doc_id"], r["item_id"], r["start"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found() == want
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 70)
    assert found() == want
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6}


def test_quotes_of_thirteen_words_are_found(spark):
    item = prose(200, 60)
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    quotes = [item.split()[start : start + size] for start, size in ((0, 13), (20, 13), (47, 13), (20, 12))]
    docs = spark.createDataFrame([(i, f"{prose(i)} {' '.join(q)} {prose(50 + i)}") for i, q in enumerate(quotes)], "doc_id long, text string")
    found = {(r["doc_id"], r["start"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 80), (1, 60), (2, 33)}


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    items = odd_docs.selectExpr("doc_id AS item_id", "text")
    assert {(0, 0)} & {(r[0], r[1]) for r in decontamination.find_leaks(odd_docs, items).collect()} == set()
    kept = decontamination.drop_contaminated(odd_docs, items.limit(0))
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert decontamination.drop_contaminated(no_docs, items).count() == 0


def test_short_items_must_stand_word_for_word(spark, monkeypatch):
    """Five words are found anywhere, fewer only as a whole document."""
    items = ["Five words are enough here", "only three words", "?!", None, "one two three four five six seven"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [items[0], f"{prose(1)} {items[0].lower()}! {prose(2)} {items[0]}", "five words were enough here", "Only three, words", f"{items[1]} more", None, items[4]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for words in (50_000, 3):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", words)
        found = {tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()}
        assert found == {(0, 0, 0, 5, 5), (1, 0, 80, 5, 5), (3, 1, 0, 3, 3), (6, 4, 0, 7, 7)}
