"""Exact stratified ranks, splits and folds without a global sort.

Every row gets a seeded hash ``u``.  Its exact rank within its label is the
number of rows of that label in lower hash buckets (a running sum over a
small table of per-bucket counts) plus its position inside its own bucket (a
window over one bucket).  No task ever holds more than one bucket, the result
does not depend on partitioning, and the split sizes are exact:

* test part: the lowest-ranked ``q_c`` rows of each label, where the ``q_c``
  add up to ``ceil(test_share * n)`` and each is within 1 of
  ``test_share * n_c`` (largest-remainder allocation);
* folds: training rows dealt round-robin by rank, so each fold holds an equal
  share of every label.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

# log2 of the number of hash buckets used for exact ranking.
RANK_BUCKET_BITS = 12


def label_ranks(df: DataFrame, label: str, key: str, seed: int = 42,
                bucket_bits: int = RANK_BUCKET_BITS) -> DataFrame:
    """Add ``label_rank``: the 0-based rank of each row within its label by seeded hash."""
    u = F.xxhash64(F.lit(seed), F.col(key))
    hashed = df.withColumn("_u", u).withColumn("_b", F.shiftright("_u", 64 - bucket_bits))
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(label, "_b").orderBy("_u", key)
    # The start table has at most 2**bucket_bits rows per label.
    return (hashed.join(F.broadcast(starts), [label, "_b"])
            .withColumn("label_rank", (F.col("_start") + F.row_number().over(inside) - 1).cast("long"))
            .drop("_u", "_b", "_start"))


def holdout_quotas(label_counts: dict, test_share: float) -> dict:
    """Per-label test sizes summing to ceil(share * n), each within 1 of share * n_c."""
    n = sum(label_counts.values())
    target = math.ceil(round(test_share * n, 9))
    base = {c: math.floor(test_share * k) for c, k in label_counts.items()}
    rest = target - sum(base.values())
    order = sorted(label_counts, key=lambda c: (-(test_share * label_counts[c] - base[c]), str(c)))
    for c in order[:max(rest, 0)]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str = "risk_label", key: str = "scan_id",
                     test_share: float = 0.2, seed: int = 42, folds: int = 5) -> DataFrame:
    """Add ``part`` ('train' or 'test') and, for training rows, ``fold`` (0..folds-1)."""
    ranked = label_ranks(df, label, key, seed)
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    quotas = holdout_quotas(counts, test_share)
    quota = F.lit(0)
    for value, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(value), F.lit(q)).otherwise(quota)
    is_test = F.col("label_rank") < quota
    return (ranked.withColumn("part", F.when(is_test, "test").otherwise("train"))
            .withColumn("fold", F.when(is_test, F.lit(None))
                        .otherwise(F.pmod(F.col("label_rank") - quota, F.lit(folds))).cast("int"))
            .drop("label_rank"))
