"""Small documents with every kind of odd row; all texts are made up for the tests."""

import random

import pytest

SYLLABLES = "the ing er on tion and ble st re ou ha ti es en".split()


def prose(seed, n_words=80):
    """Repeatable nonsense of ``n_words`` words."""
    random_ = random.Random(seed)
    return " ".join("".join(random_.choices(SYLLABLES, k=random_.randint(1, 4))) for _ in range(n_words))


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "Word",
    "12 345 ***",
    "a" * 30_000,
    prose(1, 20_000),
    "\n".join(["same line here"] * 40),
    "É 日本語 🇪🏿 \x00 it's",
    prose(2),
    prose(2),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, blank and very long texts, ties, a repeated row, and columns named like inner ones."""
    rows = [(i, text, None if i % 4 == 0 else "en", None, 0.5, "x", b"y", 7) for i, text in enumerate(ODD_TEXTS)]
    schema = "doc_id long, text string, lang string, source string, score double, hashes string, tokens binary, component int"
    return spark.createDataFrame([*rows, rows[-1]], schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
