"""Learned scoring of cross-platform candidate handles.

Every candidate on a lookup page (YouTube and TikTok links, the X '@handle')
is described by string-similarity features computed as native expressions
(case-folded equality and containment, edit distance, equality after
dropping separators, length ratio, position on the page). Labels come from
the registry: a candidate is positive when it is the handle the registry
links to that Instagram handle on that platform. A logistic regression is
fitted with Spark ML on a deterministic hash split by Instagram handle, so
the held-out part measures how well the model generalises to creators it
never saw.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlake.functions.handles import nonempty, normalize_handle
from creatorlake.operators.registry import HANDLE_COLUMNS
from creatorlake.sources.store import ensure_checkpoint_dir

FEATURES = ["f_equal", "f_contains", "f_within", "f_alnum_equal", "f_edit", "f_len_ratio", "f_first"]
HELD_OUT_PERCENT = 20


def candidate_table(youtube: DataFrame, tiktok: DataFrame, x: DataFrame) -> DataFrame:
    """platform, key, pos, candidate for every candidate of every lookup page."""
    return (
        youtube.select(F.lit("youtube").alias("platform"), "key", "pos", "candidate")
        .unionByName(tiktok.select(F.lit("tiktok").alias("platform"), "key", "pos", "candidate"))
        .unionByName(x.select(F.lit("x").alias("platform"), "key", F.lit(0).alias("pos"), "candidate"))
        .filter(F.col("candidate").isNotNull() & (F.col("candidate") != ""))
    )


def with_features(candidates: DataFrame) -> DataFrame:
    c, k = F.lower(F.col("candidate")), F.lower(F.col("key"))
    alnum_c = F.regexp_replace(c, r"[^\p{L}\p{N}]", "")
    alnum_k = F.regexp_replace(k, r"[^\p{L}\p{N}]", "")
    longest = F.greatest(F.length(c), F.length(k), F.lit(1))
    return candidates.select(
        "*",
        (c == k).cast("double").alias("f_equal"),
        c.contains(k).cast("double").alias("f_contains"),
        k.contains(c).cast("double").alias("f_within"),
        (alnum_c == alnum_k).cast("double").alias("f_alnum_equal"),
        (F.levenshtein(c, k) / longest).cast("double").alias("f_edit"),
        (F.least(F.length(c), F.length(k)) / longest).cast("double").alias("f_len_ratio"),
        (F.col("pos") == 0).cast("double").alias("f_first"),
    )


def registry_links(registry: DataFrame) -> DataFrame:
    """(platform, key, linked): the registry's linked handle per Instagram handle."""
    ig = nonempty(normalize_handle(F.col("instagram_username"), "instagram"))
    rows = registry.select(
        ig.alias("key"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(p).alias("platform"),
                        nonempty(normalize_handle(F.col(HANDLE_COLUMNS[p]), p)).alias("linked"),
                    )
                    for p in ("youtube", "tiktok", "x")
                ]
            )
        ),
    )
    return rows.filter(F.col("key").isNotNull() & F.col("linked").isNotNull()).distinct()


def labelled(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """Candidates with ``label`` (1/0, null when the registry knows no link) and ``held_out``."""
    links = registry_links(registry)
    known = links.select("platform", "key").distinct().withColumn("_known", F.lit(True))
    positive = links.withColumn("_pos", F.lit(True))
    out = (
        with_features(candidates)
        .withColumn("_k", F.lower(F.col("key")))
        .withColumn("_c", F.lower(F.col("candidate")))
        .join(known.withColumnRenamed("key", "_k"), ["platform", "_k"], "left")
        .join(
            positive.withColumnRenamed("key", "_k").withColumnRenamed("linked", "_c"),
            ["platform", "_k", "_c"],
            "left",
        )
    )
    label = F.when(F.col("_known"), F.coalesce(F.col("_pos"), F.lit(False)).cast("double"))
    held_out = F.pmod(F.xxhash64(F.lower(F.col("key"))), F.lit(100)) < HELD_OUT_PERCENT
    return out.select(
        *candidates.columns, *FEATURES, label.alias("label"), held_out.alias("held_out")
    ).dropDuplicates(["platform", "key", "pos"])


def score_candidates(candidates: DataFrame, registry: DataFrame) -> tuple[DataFrame, float | None]:
    """Scored candidates (``score`` = probability of a true link) and the held-out ROC AUC."""
    # Fitting iterates over the data; checkpoint it once so page parsing is not repeated.
    ensure_checkpoint_dir(candidates.sparkSession)
    data = labelled(candidates, registry).checkpoint()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(data.filter(F.col("label").isNotNull() & ~F.col("held_out")))
    model = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label").fit(train)
    scored = model.transform(assembler.transform(data))
    scored = scored.withColumn("score", vector_to_array("probability")[1])
    auc = held_out_auc(scored.filter(F.col("label").isNotNull() & F.col("held_out")))
    out = scored.select(
        "platform", "key", "pos", "candidate", "label", "held_out", F.col("score").cast("double")
    )
    return out, auc


AUC_BINS = 100_000


def held_out_auc(scored: DataFrame, bins: int = AUC_BINS) -> float | None:
    """ROC AUC of ``score`` against ``label`` from a score histogram.

    Scores are cut into ``bins`` equal-width bins and only the per-bin counts
    of positives and negatives reach the driver (at most ``bins`` rows), so the
    cost does not grow with the number of candidates. Pairs within one bin
    count as ties (half), which bounds the error by the bin width.
    """
    hist = (
        scored.select(
            F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int").alias("b"),
            F.col("label"),
        )
        .groupBy("b")
        .agg(
            F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).alias("pos"),
            F.sum(F.when(F.col("label") == 0.0, 1).otherwise(0)).alias("neg"),
        )
        .collect()
    )
    n_pos = sum(r["pos"] for r in hist)
    n_neg = sum(r["neg"] for r in hist)
    if n_pos == 0 or n_neg == 0:
        return None
    wins, negatives_below = 0.0, 0
    for r in sorted(hist, key=lambda r: r["b"]):
        wins += r["pos"] * (negatives_below + 0.5 * r["neg"])
        negatives_below += r["neg"]
    return wins / (n_pos * n_neg)
