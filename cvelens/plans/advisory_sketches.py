"""Distinct advisories over any period, from small daily sketches instead of the findings themselves.

Distinct counts of days don't add up, but sketches of days merge: a month, a
quarter or a rolling window is a union of stored rows of a few KB each, so
the findings of a day are read once, when its sketch is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cvelens.functions.columns import midnight_minus_days, utc_date
from cvelens.plans.scoring import append_new, stored

#: Base-2 logarithm of a sketch's buckets; 12 gives errors of about 1.6 %.
SKETCH_BITS = 12


def keep_sketches(spark: SparkSession, scans: DataFrame, findings: DataFrame, roots: list[str], out_store: str, as_of=None) -> None:
    """Store a sketch per severity for every UTC day before ``as_of`` that has none yet."""
    kept = stored(spark, roots, "advisory_sketches")
    days = scans.filter(F.col("scan_id").isNotNull() & (F.col("scan_timestamp") < midnight_minus_days(as_of, 0))).select(
        "scan_id", utc_date("scan_timestamp").alias("day"))
    rows = findings.select("scan_id", "cve_id", "severity").join(
        days.join(kept.select("day").distinct(), "day", "left_anti"), "scan_id")
    sketches = rows.groupBy("day", "severity").agg(
        F.count("*").alias("findings"), F.hll_sketch_agg("cve_id", F.lit(SKETCH_BITS)).alias("sketch"))
    append_new(sketches, kept, ["day", "severity"], out_store, "advisory_sketches")


def advisory_counts(sketches: DataFrame, period: str = "month") -> DataFrame:
    """Findings and about how many distinct advisories each period has, per severity."""
    start = F.trunc("day", period)
    return sketches.groupBy(start.alias("period_start"), "severity").agg(
        F.sum("findings").alias("findings"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_advisories"))
