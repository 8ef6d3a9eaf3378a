"""Held-out accuracy of the two learned models, and their odd rows."""

from pyspark.sql import functions as F

from creatorlake.llm import language_id, quality_classifier

from .conftest import prose


def test_quality_on_held_out_documents(spark, sf01):
    scored = quality_classifier.score_documents(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 40
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.93 * len(rows)


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    """Labels are made up: prose is good, symbols are bad."""
    texts = [prose(i) if i % 2 else "### !! " * (10 + i) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_docs.select(F.col("doc_id") + 100, "text").toDF("doc_id", "text"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(100, None)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality_classifier.keep_good(docs, labels).collect()}
    assert {i for i in kept if i < 60} == set(range(1, 60, 2))
    assert {109, 110} <= kept
    none = labels.limit(0)
    assert quality_classifier.keep_good(odd_docs, none).columns == odd_docs.columns
    assert quality_classifier.keep_good(no_docs, labels).count() == 0


def test_isotonic_curve_rises():
    import numpy as np

    x, y = quality_classifier.isotonic(np.arange(4.0), np.array([0.0, 0.6, 0.2, 1.0]), np.ones(4))
    assert list(x) == [0, 1.5, 3] and np.allclose(y, [0, 0.4, 1])


def test_languages_of_held_out_documents(spark, sf01):
    found = language_id.identify_languages(spark, sf01).filter("held_out")
    langs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = found.join(langs, "doc_id").filter("lang IS NOT NULL").collect()
    assert len(rows) > 200
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.95 * len(rows)


def test_texts_without_letters_are_unknown(odd_docs, no_docs):
    detect = language_id.detector(language_id.fit(odd_docs))
    found = {r[0]: r[1] for r in odd_docs.select("doc_id", detect(F.col("text"))).collect()}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {0, 1, 2, 4}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language_id.fit(no_docs) is None
    assert {r[0]["lang_pred"] for r in odd_docs.select(language_id.detector(None)(F.col("text"))).collect()} == {"und"}
