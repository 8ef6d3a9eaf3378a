"""A quality score from document statistics.

A document is described by a few statistics of its whole text. Random Fourier
features approximate a Gaussian kernel over them, ridge regression on the features
is solved from normal equations that each partition sums over its own labelled
rows, and isotonic regression turns the raw value into the probability of label 1.
What reaches the driver has a fixed size: one matrix for each of ``SUM_GROUPS``
groups of partitions and one count for each of ``BINS`` score bins.

Null texts count as empty and get a score like any other. Without any labelled row
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorlake.llm.common import fold, read, saved

# Bytes whose share of a text is one statistic each.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\v\f",
    b"\n",
    b".,;:?",
    b"!",
    b"#*$%&|<>",
    b"()[]{}\"'/\\_=+-@~^`",
    bytes(range(128, 256)),
]
STATISTICS = len(BYTE_CLASSES) + 5
FEATURES = 192
RIDGE = 1e-2
SUM_GROUPS = 32
BINS = 512
THRESHOLD = 0.3

_CLASS_OF = np.stack([np.isin(np.arange(256), list(members)) for members in BYTE_CLASSES], axis=1).astype(float)


def document_statistics(text: str) -> np.ndarray:
    """Character shares, length, word length and repetition of one text."""
    raw = text.encode("utf-8", "surrogatepass")
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS_OF / max(len(raw), 1)
    tokens = text.split()
    lines = [line for line in text.split("\n") if line]
    n = len(tokens)
    return np.append(
        np.sqrt(shares),
        [
            np.log1p(n),
            np.log1p(len(text) / max(n, 1)),
            len(set(tokens)) / max(n, 1),
            len(set(zip(tokens, tokens[1:]))) / max(n - 1, 1),
            len(set(lines)) / max(len(lines), 1),
        ],
    )


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return texts.map(document_statistics)


def statistics(text: Column) -> Column:
    """The statistics of a whole text as an array."""
    return _statistics(F.coalesce(text, F.lit("")))


@dataclass
class QualityModel:
    """Scale of the statistics, random features, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        directions = random.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS)
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos(np.clip((rows - self.mean) / self.scale, -8, 8) @ directions + phases)
        return np.column_stack([waves * np.sqrt(2 / FEATURES), np.ones(len(rows))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.curve is None:
            return np.full(len(rows), 0.5)
        return np.interp(self.raw(rows), *self.curve)


def isotonic(values: np.ndarray, means: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to the means, by pooling neighbours that fall; one point for each pool."""
    pools: list[list[float]] = []
    for pool in zip(values, means, counts):
        pools.append(list(pool))
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            x, y, n = pools.pop()
            last = pools[-1]
            total = last[2] + n
            pools[-1] = [(last[0] * last[2] + x * n) / total, (last[1] * last[2] + y * n) / total, total]
    x, y, _ = np.array(pools).T
    return x, y


def fit(labelled: DataFrame) -> QualityModel:
    """A model from rows of ``doc_id``, ``statistics`` and ``label`` (0 or 1); a quarter of them calibrates."""
    moments = labelled.select(
        *(f(F.col("statistics")[i]).alias(f"{name}{i}") for name, f in (("m", F.avg), ("s", F.stddev_pop)) for i in range(STATISTICS))
    ).first()
    if moments["m0"] is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS))
    mean, scale = np.array(moments, float).reshape(2, STATISTICS)
    model = QualityModel(mean, np.where(scale > 1e-6, scale, 1.0))
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0

    def equations(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch["statistics"]))
                total += x.T @ np.column_stack([x, batch["label"]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sums": [sum(np.frombuffer(sums) for sums in group["sums"]).tobytes()]})

    partial = labelled.filter(~calibrates).select("statistics", "label").mapInPandas(equations, "sums binary")
    summed = partial.groupBy(F.spark_partition_id() % SUM_GROUPS).applyInPandas(add, "sums binary").collect()
    total = sum(np.frombuffer(row["sums"]) for row in summed).reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])

    @F.pandas_udf("double")
    def raw(rows: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(rows)))

    bins = (
        labelled.filter(calibrates)
        .select(F.round(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), raw("statistics"))) * (BINS / 2)).alias("bin"), "label")
        .groupBy("bin")
        .agg(F.avg("label").alias("mean"), F.count("*").alias("n"))
        .sort("bin")
        .collect()
    )
    if bins:
        model.curve = isotonic(*np.array([(2 * row["bin"] / BINS, row["mean"], row["n"]) for row in bins]).T)
    return model


def scorer(model: QualityModel) -> Callable[[Column], Column]:
    """A function from a column of statistics to the score, 0 to 1."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows)) if len(rows) else [], dtype=float)

    return score


def with_labels(described: DataFrame, labels: DataFrame) -> DataFrame:
    """The described documents that have a quality label."""
    known = labels.filter(F.col("quality").isNotNull()).select(F.col("doc_id"), F.col("quality").cast("double").alias("label"))
    return described.join(known, "doc_id")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, all columns, whose score reaches the threshold; learned from their labels."""
    described = with_labels(docs.select("doc_id", statistics(F.col("text")).alias("statistics")), labels)
    score = scorer(fit(saved(described)))
    return docs.filter(score(statistics(F.col("text"))) >= threshold)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents, by id, is held out from learning."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    described = saved(docs.select("doc_id", statistics(F.col("text")).alias("statistics")))
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read(spark, tables_dir, "labels", "doc_id", "quality")
    score = scorer(fit(with_labels(described.filter(~held_out), labels)))
    scored = described.select("doc_id", held_out.alias("held_out"), score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
