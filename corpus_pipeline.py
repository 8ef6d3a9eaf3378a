"""From raw documents to training tokens.

``run(spark, tables_dir)`` takes the ``documents`` table through all stages: each
one's result is written as Parquet on shared storage and read again by the next, so a
stage works on what its predecessors kept. Given the same folder again after a failure,
it goes on with the first stage that isn't finished.
Documents leave for good when a stage rejects them; the rest keep all their columns up
to the last stage, which returns packed token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from creatorlake.llm import byte_bpe, decontamination, jaccard_join, quality_classifier, quality_rules
from creatorlake.llm.common import read
from creatorlake.sources.store import TableStore, ensure_checkpoint_dir


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, learned from ``labels``, gives a fair chance of good quality."""
    return quality_classifier.keep_good(docs, read(spark, tables_dir, "labels", "doc_id", "quality"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that satisfy the current rule policy."""
    return quality_rules.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return decontamination.drop_contaminated(docs, read(spark, tables_dir, "benchmark", "item_id", "text"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    return byte_bpe.encoded_documents(docs, byte_bpe.read_ranks(byte_bpe.rank_file()))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the last one's result.

    ``folder`` keeps the stages' results; stages finished there aren't repeated. By default each run has its own.
    """
    results = TableStore(spark, folder or f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}")
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        name = f"stage-{number}"
        if not results.exists(name):
            results.write(name, stage(spark, docs, tables_dir))
        docs = results.read(name)
    return docs
