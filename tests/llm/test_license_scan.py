"""Licence labels; the notices are short quotes of public licences, all other text is made up."""

import re

from creatorlake.llm import license_scan
from creatorlake.llm.license_scan import LicenceIndex, find_licences

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def brute_force(text):
    """Every place of every phrase, word by word."""
    raw = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", raw)
    places = [
        (at, label)
        for phrase, label in PHRASES.items()
        for at in range(len(words))
        if words[at : at + len(phrase.split())] == phrase.split()
    ]
    starts, labels = [at for at, _ in places], sorted({label for _, label in places})
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels)


TEXTS = [
    None,
    "",
    "Released under the MIT\n * License. Also under the  mit license!",
    "under the mit. under the mit license",
    "Licensed under the Apache License, Version 2.0, CC BY-NC 4.0 and under the MIT license",
    "apache license version 2" * 3,
    "the Kelvin sign is no letter k: cc by nc",
    "cc by nc " * 5_000,
    "éunder the mit license",
    "mit license the under",
]


def test_places_equal_brute_force(spark, odd_docs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    found = find_licences(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    expected = [(row["doc_id"], *brute_force(row["text"])) for row in docs.collect()]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_base_places_do_not_depend_on_frequencies():
    text = TEXTS[4].encode()
    rare = LicenceIndex({word: -i for i, word in enumerate(license_scan.licence_words())})
    assert rare.scan(text) == LicenceIndex({}).scan(text)


def test_notices_with_changed_words_are_found(spark):
    notice = license_scan.NOTICES[0][1].translate(str.maketrans("", "", "[]"))
    cases = {
        1: (notice.replace("publish", "print").title(), "mit", True),
        2: (notice.replace("without restriction", "with care"), "", False),  # a mandatory phrase is missing
        3: ("This work is licensed under the GNU General Public License, version 3.", "gpl-3", True),
        4: ("Ask for permission to publish a copy of this software in any version.", "", False),
    }
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in cases.items()], "doc_id long, text string")
    found = {row["doc_id"]: row for row in find_licences(docs).collect()}
    for i, (_, labels, scored) in cases.items():
        assert found[i]["labels"] == labels
        assert (found[i]["score"] > 0) == scored
    assert found[1]["score"] < 1 and found[3]["score"] == 1


def test_long_texts_are_read_in_parts(monkeypatch):
    index = LicenceIndex({})
    text = ("word é under the mit license " * 50).encode()
    whole = index.scan(text)
    monkeypatch.setattr(license_scan, "_PART", 7)
    assert index.scan(text) == whole and whole[1] == 50


def test_no_documents(no_docs):
    assert find_licences(no_docs).count() == 0


def test_job_reads_the_documents_of_a_folder(spark, sf001):
    found = license_scan.scan_licences(spark, sf001)
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert found.filter("base_labels != '' AND labels = ''").count() == 0
