"""Will an image's next scan bring a new critical finding?  Forecasts tested month by month against what happened.

Each month's scans are judged by a model that saw only outcomes known before the month began, so the
probabilities of past months are what the team would have been told then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cvelens.functions.buckets import HOT_BUCKET_ROWS, with_time_buckets
from cvelens.functions.columns import utc_date
from cvelens.operators.features import FEATURE_COLUMNS, build_scan_features
from cvelens.operators.fleet import eligible_scans
from cvelens.session import materialize


def next_scans(scans: DataFrame, bucket_hours: int = 1, hot_rows: int = HOT_BUCKET_ROWS) -> DataFrame:
    """Each timed scan with the one that follows it in its image and tag, by time, then id: ``next`` (ts, id, scan_id).

    The order is kept within time buckets; the last scan of a bucket is followed by the first one of the next bucket.
    """
    series = ["image_name", "image_tag"]
    timed = with_time_buckets(scans.filter(F.col("scan_timestamp").isNotNull()), series, bucket_hours, hot_rows)
    scan = F.struct(F.col("scan_timestamp").alias("ts"), "id", "scan_id")
    after = F.lead(scan).over(Window.partitionBy(*series, "bucket").orderBy("scan_timestamp", "id"))
    first = timed.groupBy(*series, "bucket").agg(F.min(scan).alias("first")).select(
        *series, "bucket", F.lead("first").over(Window.partitionBy(*series).orderBy("bucket")).alias("later"))
    return (timed.withColumn("next", after).join(first, [*series, "bucket"])
            .withColumn("next", F.coalesce("next", "later")).drop("later", "bucket"))


def new_critical_outcomes(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Scans with stored findings (id, scan_id, scan_timestamp, next_ts) and whether the next one lists a new critical finding."""
    links = next_scans(eligible_scans(scans, findings)).select(
        "id", "scan_id", "scan_timestamp", F.col("next.ts").alias("next_ts"), F.col("next.scan_id").alias("next_id"))
    pair = ["cve_id", "package_name"]
    critical = findings.filter("severity = 'CRITICAL'").select(F.col("scan_id").alias("next_id"), *pair).distinct()
    listed = findings.select("scan_id", *pair).distinct()
    new = (links.select("id", "scan_id", "next_id").join(critical, "next_id").join(listed, ["scan_id", *pair], "left_anti")
           .select("id").distinct().withColumn("found", F.lit(True)))
    outcome = F.when(F.col("next_ts").isNotNull(), F.coalesce("found", F.lit(False)))
    return links.join(new, "id", "left").select("id", "scan_id", "scan_timestamp", "next_ts", outcome.alias("new_critical"))


def _month(ts: str) -> Column:
    return F.trunc(utc_date(ts), "month")


def _fit(rows: DataFrame):
    """A logistic model of the outcome."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.01, maxIter=50)]).fit(rows)


def forecast_new_criticals(spark: SparkSession, scans: DataFrame, findings: DataFrame) -> DataFrame:
    """For every scan: what the next one brought, and the probability given by the model of the scan's month.

    ``trained_on`` counts the scans whose next scan came before the month began (UTC).  Without any, or if they
    all had the same outcome, the probability is null.  One model is fitted per month.
    """
    features = build_scan_features(scans, findings)
    # Counts have long tails, so all features enter by the logarithm of their size.
    logs = [(F.signum(c) * F.log1p(F.abs(c))).cast("double").alias(c) for c in FEATURE_COLUMNS]
    rows = new_critical_outcomes(scans, findings).join(features.select("id", *logs), "id").withColumns(
        {"month": _month("scan_timestamp"), "known_from": _month("next_ts"), "label": F.col("new_critical").cast("double")})
    rows = materialize(spark, rows)
    # One entry per calendar month from here on.
    known = rows.filter("known_from is not null").groupBy("known_from").agg(
        F.count("*").alias("n"), F.count_if("new_critical").alias("found")).collect()
    parts = []
    for month in sorted(r.month for r in rows.select("month").distinct().collect()):
        before = [r for r in known if r.known_from < month]
        n, found = sum(r.n for r in before), sum(r.found for r in before)
        asked = rows.filter(F.col("month") == F.lit(month)).withColumn("trained_on", F.lit(n).cast("long"))
        if 0 < found < n:
            model = _fit(rows.filter(F.col("known_from") < F.lit(month)))
            asked = model.transform(asked).withColumn("probability", vector_to_array("probability")[1])
        else:
            asked = asked.withColumn("probability", F.lit(None).cast("double"))
        parts.append(asked.select("id", "scan_id", "scan_timestamp", "new_critical", "trained_on", "probability"))
    empty = spark.createDataFrame([], "id LONG, scan_id STRING, scan_timestamp TIMESTAMP, new_critical BOOLEAN, "
                                      "trained_on LONG, probability DOUBLE")
    return reduce(DataFrame.unionByName, parts, empty)


NEW_CRITICAL_OUTCOMES_SQL = """
WITH known AS (SELECT DISTINCT scan_id FROM vulnerabilities),
e AS (SELECT s.id, s.scan_id, s.scan_timestamp, LEAD(s.scan_id) OVER o AS next_id, LEAD(s.scan_timestamp) OVER o AS next_ts
      FROM scan_results s LEFT JOIN known k ON s.scan_id = k.scan_id
      WHERE scan_timestamp IS NOT NULL AND NOT (COALESCE(total_vulnerabilities, 0) > 0 AND k.scan_id IS NULL)
      WINDOW o AS (PARTITION BY image_name, image_tag ORDER BY scan_timestamp, s.id))
SELECT id, scan_id, scan_timestamp, next_ts, CASE WHEN next_ts IS NOT NULL THEN EXISTS (
         SELECT 1 FROM vulnerabilities n WHERE n.scan_id = e.next_id AND n.severity = 'CRITICAL' AND NOT EXISTS (
           SELECT 1 FROM vulnerabilities v WHERE v.scan_id = e.scan_id AND v.cve_id = n.cve_id AND v.package_name = n.package_name)) END AS new_critical
FROM e
"""
