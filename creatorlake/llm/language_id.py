"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes, all of it. Filters several bytes
wide slide over a window, each keeps its strongest response, and a softmax layer
turns these into language probabilities; a text's are the averages over its
windows, weighted by their letters. On bytes a filter is a table look-up for each
of its places, so no embedding is computed. The network is trained in numpy on a
bounded sample of labelled documents.

Null texts and texts without any letter are ``und`` with score 0, and so is every
text if no labelled one exists.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.common import fold, read

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Labelled documents that the network learns from, one window each.
SAMPLE = 6_000
EPOCHS = 12
BATCH = 64
# Windows evaluated at once: bounds the memory of very long texts.
BLOCK = 512
UNKNOWN = "und"

_LETTER = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


@dataclass
class ByteNetwork:
    """One table (place, byte, filter) for each filter width, their biases, and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    biases: list[np.ndarray]
    dense: np.ndarray
    dense_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of every filter in every window, and where it was."""
        best, places = [], []
        for table, bias in zip(self.tables, self.biases):
            width = len(table)
            size = windows.shape[1] - width + 1
            response = table[0][windows[:, :size]]
            for place in range(1, width):
                response += table[place][windows[:, place : place + size]]
            at = response.argmax(axis=1)
            places.append(at)
            best.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0] + bias)
        return np.maximum(np.concatenate(best, axis=1), 0), places

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.dense + self.dense_bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and its probability."""
        total = np.zeros((len(texts), len(self.languages)))
        windows, owners = [], []

        def flush() -> None:
            if windows:
                block = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW)
                letters = _LETTER[block].sum(axis=1)
                np.add.at(total, owners, self.softmax(self.pooled(block)[0]) * letters[:, None])
                windows.clear()
                owners.clear()

        for i, text in enumerate(texts):
            raw = text.lower().encode("utf-8", "surrogatepass")
            for start in range(0, len(raw), WINDOW):
                windows.append(raw[start : start + WINDOW].ljust(WINDOW, b" "))
                owners.append(i)
                if len(windows) == BLOCK:
                    flush()
        flush()
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        return total.argmax(axis=1), total.max(axis=1, initial=0)


def train(texts: list[str], labels: list[str]) -> ByteNetwork:
    """A network from labelled passages, by Adam on the cross-entropy; the same input gives the same network."""
    languages = sorted(set(labels))
    random = np.random.default_rng(11)
    raw = [text.lower().encode("utf-8", "surrogatepass")[:WINDOW].ljust(WINDOW, b" ") for text in texts]
    windows = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, WINDOW)
    target = np.eye(len(languages), dtype=np.float32)[[languages.index(label) for label in labels]]
    # Languages weigh alike, however often each occurs.
    target_weight = (len(labels) / len(languages) / target.sum(axis=0))[target.argmax(axis=1)]
    draw = lambda *shape, scale: (random.normal(size=shape) * scale).astype(np.float32)
    tables = [draw(width, 256, FILTERS, scale=0.3) for width in WIDTHS]
    biases = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
    dense = draw(FILTERS * len(WIDTHS), len(languages), scale=0.1)
    net = ByteNetwork(languages, tables, biases, dense, np.zeros(len(languages), np.float32))
    weights = [*tables, *biases, net.dense, net.dense_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(len(windows)), max(1, len(windows) // BATCH)):
            pooled, places = net.pooled(windows[rows])
            error = (net.softmax(pooled) - target[rows]) * target_weight[rows, None] / len(rows)
            back = (error @ net.dense.T * (pooled > 0)).reshape(len(rows), len(WIDTHS), FILTERS)
            gradients = [np.zeros_like(table) for table in tables]
            for k, width in enumerate(WIDTHS):
                for place in range(width):
                    found = windows[rows][np.arange(len(rows))[:, None], places[k] + place]
                    np.add.at(gradients[k][place], (found, np.arange(FILTERS)), back[:, k])
            gradients += [*back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> ByteNetwork | None:
    """A network from ``doc_id``, ``text`` and ``lang``; None without a labelled text.

    Learns from at most ``sample`` documents, chosen by a hash of their id, and from
    one window at a hashed place of each.
    """
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    labelled = labelled.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    # Every task offers its first rows to the driver, so those that can't be among the first of all stay behind.
    share = min((sample + 10 * sample**0.5) / max(labelled.count(), 1), 1)
    rows = (
        labelled.select(F.xxhash64("doc_id").alias("order"), F.substring("text", start, F.lit(WINDOW)).alias("text"), "lang")
        .filter(F.col("order") <= int(share * (2**64 - 1)) - 2**63)
        .sort("order", "lang", "text")
        .limit(sample)
        .collect()
    )
    return train([row["text"] for row in rows], [row["lang"] for row in rows]) if rows else None


def detector(net: ByteNetwork | None) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``lang_pred`` and ``score``."""

    @F.pandas_udf("lang_pred string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        known = texts.notna()
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        if net is not None and known.any():
            best, score = net.predict(list(texts[known]))
            out.loc[known, "lang_pred"] = np.array(net.languages, object)[best]
            out.loc[known, "score"] = score
        return out

    return lambda text: detect(F.when(has_letter(text), text))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the documents, by id, is held out from learning."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    detect = detector(fit(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), detect(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )
