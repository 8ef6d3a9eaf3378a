"""Licences named or quoted in texts, found through a positional index of rare words.

A template is the wording of a licence notice, with some phrases marked as mandatory. It
is indexed by the rarest of its mandatory words, by document frequency in the whole corpus.
The licence words of a text are looked up from the rarest down. From each place of such a
word, the places of the template's other mandatory words are intersected by their distance
to it, next rarest first, and where all are in place the template is laid over the text. It
counts if at least ``MIN_SHARE`` of its words are there. So names, years and odd words
inside a notice don't hide it, and ordinary text costs one look-up for each of its words.

Words are runs of ASCII letters, digits and anything beyond ASCII, A-Z in lower case. Null
and empty texts have no words and no licence. Every row is scanned on its own: repeated
rows give equal results.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.common import read

# Phrases whose places are counted, and the licences that they name.
NAMES = (
    ("mit", "[under the mit license]"),
    ("apache-2", "[apache license version 2]"),
    ("cc-by-nc", "[cc by nc]"),
)
# Sentences of licence notices as their authors published them. Phrases in brackets are mandatory.
NOTICES = (
    (
        "mit",
        "[permission is hereby granted free of charge to any person obtaining a copy] of this software and associated documentation "
        "files the software to [deal in the software without restriction] including without limitation the rights to use copy modify "
        "merge publish distribute sublicense and or sell copies of the software",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose [with or without fee is hereby granted] provided "
        "that the above copyright notice and this permission notice [appear in all copies]",
    ),
    ("bsd", "[redistribution and use in source and binary forms] with or without modification are permitted"),
    ("bsd", "[under the bsd license]"),
    ("gpl-2", "[gnu general public license version 2]"),
    ("gpl-2", "[gnu general public license as published by the free software foundation] either [version 2 of the license]"),
    ("gpl-3", "[gnu general public license version 3]"),
    ("gpl-3", "[gnu general public license as published by the free software foundation] either [version 3 of the license]"),
    ("lgpl", "[gnu lesser general public license]"),
    ("agpl-3", "[gnu affero general public license]"),
    ("mpl-2", "[mozilla public license] v [2 0]"),
    ("epl", "[eclipse public license]"),
    ("boost", "[boost software license]"),
    ("unlicense", "this is [free and unencumbered software released into the public domain]"),
    ("cc0", "[cc0 1 0 universal]"),
    ("cc-by", "[creative commons attribution 4 0 international]"),
    ("cc-by-sa", "[cc by sa]"),
    ("cc-by-sa", "[creative commons attribution sharealike]"),
    ("cc-by-nc", "[creative commons attribution noncommercial]"),
)
MIN_SHARE = 0.7

_GAP = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BREAK = re.compile(rb"[^0-9a-z\x80-\xff]")
# Bytes of a text whose words are listed at once: bounds the memory of very long texts.
_PART = 4_000_000


@dataclass
class Template:
    """A notice as numbers of words, with the places of its mandatory ones, rarest first."""

    label: str
    named: bool  # one of NAMES
    words: np.ndarray
    mandatory: list[int]


def _split(notice: str) -> tuple[list[str], list[int]]:
    """Words of a notice, and the places of those in brackets."""
    words, mandatory, inside = [], [], False
    for word in re.findall(r"[\[\]]|\w+", notice):
        if word in "[]":
            inside = word == "["
        else:
            if inside:
                mandatory.append(len(words))
            words.append(word)
    return words, mandatory


def licence_words() -> list[str]:
    """Every word that a template has."""
    return sorted({word for _, notice in (*NAMES, *NOTICES) for word in _split(notice)[0]})


def document_frequencies(texts: DataFrame) -> dict[str, int]:
    """In how many texts each licence word occurs; at most one row for each such word reaches the driver."""
    lower = F.translate("text", _LETTERS, _LETTERS.lower())
    wanted = F.array(*map(F.lit, licence_words()))
    found = texts.select(F.explode(F.array_intersect(F.split(lower, _GAP), wanted)).alias("word"))
    return {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}


class LicenceIndex:
    """Templates by their rarest mandatory word. Words are numbered from the rarest up."""

    def __init__(self, frequencies: dict[str, int]):
        ordered = sorted(licence_words(), key=lambda word: (frequencies.get(word, 0), word))
        self.number_of = {word.encode(): number for number, word in enumerate(ordered)}
        self.postings: dict[int, list[Template]] = defaultdict(list)
        self.longest = 0
        for named, notices in ((True, NAMES), (False, NOTICES)):
            for label, notice in notices:
                words, mandatory = _split(notice)
                numbers = np.array([self.number_of[word.encode()] for word in words])
                mandatory.sort(key=lambda place: numbers[place])
                self.postings[numbers[mandatory[0]]].append(Template(label, named, numbers, mandatory))
                self.longest = max(self.longest, len(words))

    def numbers(self, text: bytes) -> np.ndarray:
        """The text as numbers of licence words, -1 for every other word."""
        text, at, parts = text.lower(), 0, [np.empty(0, np.int32)]
        while at < len(text):
            gap = _BREAK.search(text, at + _PART)
            end = gap.start() if gap else len(text)
            words = _WORD.findall(text, at, end)
            parts.append(np.fromiter(map(self.number_of.get, words, repeat(-1)), np.int32, len(words)))
            at = end
        return np.concatenate(parts)

    def scan(self, text: bytes) -> tuple:
        """``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels`` and ``score`` of a text."""
        words = self.numbers(text)
        # Templates may begin before the text or end after it.
        padded = np.pad(words, self.longest, constant_values=-1)
        places: list[int] = []
        named, labels, score, n_named = set(), set(), 0.0, 0
        for rarest in np.unique(words[words >= 0]):
            for template in self.postings.get(rarest, ()):
                first, *others = template.mandatory
                starts = np.flatnonzero(padded == rarest) - first
                for place in others:
                    starts = starts[padded[starts + place] == template.words[place]]
                    if not len(starts):
                        break
                if not len(starts):
                    continue
                share = sum((padded[starts + place] == word).astype(float) for place, word in enumerate(template.words)) / len(template.words)
                if share.max() < MIN_SHARE:
                    continue
                labels.add(template.label)
                score = max(score, float(share.max()))
                if template.named:
                    named.add(template.label)
                    n_named += len(starts)
                    places += [int(starts.min()) - self.longest, int(starts.max()) - self.longest]
        joined = (",".join(sorted(found)) for found in (named, labels))
        return len(words), n_named, min(places, default=None), max(places, default=None), *joined, score


def scanner(index: LicenceIndex) -> Callable[[Column], Column]:
    """A function from a text column to a struct of what ``LicenceIndex.scan`` finds in it."""
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame(list(map(index.scan, texts)), columns=columns)
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return lambda text: scan(F.coalesce(text, F.lit("")).cast("binary"))


def find_licences(docs: DataFrame) -> DataFrame:
    """What every text says about its licence.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the places of
    ``NAMES`` alone, ``labels`` about all templates. ``score`` is the share of the best
    template's words that are in place, 0 if none was found.
    """
    scan = scanner(LicenceIndex(document_frequencies(docs)))
    return docs.select("doc_id", scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document; see ``find_licences``."""
    return find_licences(read(spark, tables_dir, "documents", "doc_id", "text"))
