"""Following up on stored scans: answered requests, current exploit scores, drifting features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from cvelens.functions.columns import split_image_ref
from cvelens.operators.features import STORED_FEATURES, build_scan_features, stored_feature_values
from cvelens.session import as_utc

MICROS_PER_HOUR = 3_600_000_000


def scan_request_status(requests: DataFrame, scans: DataFrame) -> DataFrame:
    """For every request, the first scan of its image and tag at or after it, and the seconds waited.

    Failed scans and scans without a time answer nothing.  Scans are compared
    within an hour first, then by the first scan of each later hour, so a very
    busy image is spread over as many groups as it has hours.
    """
    name, tag = split_image_ref("image_ref")
    series = ["image_name", "image_tag"]
    asked = requests.select("request_id", name.alias("image_name"), tag.alias("image_tag"), "requested_at",
                            F.floor(F.unix_micros("requested_at") / MICROS_PER_HOUR).alias("hour"))
    answers = (scans.filter(F.col("scan_timestamp").isNotNull() & F.coalesce(F.col("scan_status") != "failed", F.lit(True)))
               .groupBy(*series, F.col("scan_timestamp").alias("at"))
               .agg(F.min(F.struct("scan_timestamp", "id", "scan_id")).alias("answer"))
               .withColumn("hour", F.floor(F.unix_micros("at") / MICROS_PER_HOUR)))

    newest_first = (Window.partitionBy(*series, "hour").orderBy(F.desc("at"), F.col("request_id").isNotNull())
                    .rowsBetween(Window.unboundedPreceding, 0))
    same_hour = (answers.unionByName(asked.withColumnRenamed("requested_at", "at"), allowMissingColumns=True)
                 .withColumn("soon", F.min("answer").over(newest_first)).filter("request_id IS NOT NULL"))
    hours = (answers.select(*series, "hour", "answer")
             .unionByName(asked.select(*series, "hour").distinct(), allowMissingColumns=True)
             .groupBy(*series, "hour").agg(F.min("answer").alias("first")))
    after = Window.partitionBy(*series).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = hours.select(*series, "hour", F.min("first").over(after).alias("later"))
    found = same_hour.join(later, [*series, "hour"], "left").withColumn("answer", F.coalesce("soon", "later"))
    waited = F.unix_micros("answer.scan_timestamp") - F.unix_micros("at")
    return found.select("request_id", *series, F.col("at").alias("requested_at"), F.col("answer").isNotNull().alias("answered"),
                        "answer.scan_id", "answer.scan_timestamp", F.floor(waited / 1_000_000).alias("waited_seconds"))


SCAN_REQUEST_STATUS_SQL = """
WITH refs AS (
  SELECT *, CASE WHEN strpos(image_ref, '/') > 0 THEN split_part(image_ref, '/', -1) ELSE image_ref END AS part
  FROM scan_requests),
asked AS (
  SELECT request_id, requested_at,
         CASE WHEN strpos(part, ':') > 0
              THEN substr(image_ref, 1, length(image_ref) - length(part) + strpos(part, ':') - 1)
              ELSE image_ref END AS image_name,
         CASE WHEN strpos(part, ':') > 0 THEN substr(part, strpos(part, ':') + 1) ELSE 'latest' END AS image_tag
  FROM refs)
SELECT a.request_id, a.image_name, a.image_tag, a.requested_at, s.id IS NOT NULL AS answered, s.scan_id, s.scan_timestamp,
       (epoch_us(s.scan_timestamp) - epoch_us(a.requested_at)) // 1000000 AS waited_seconds
FROM asked a LEFT JOIN scan_results s
  ON s.image_name = a.image_name AND s.image_tag = a.image_tag AND s.scan_timestamp >= a.requested_at
  AND s.scan_status IS DISTINCT FROM 'failed'
QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY s.scan_timestamp, s.id) = 1
"""


def refresh_epss_scores(findings: DataFrame, scans: DataFrame) -> DataFrame:
    """All findings with the exploit-probability columns brought up to date.

    An advisory's score is the one its most recently scanned finding carries
    (0 means that the report had none).  The percentile ranks it among the
    scores of all advisories, each counted once.
    """
    times = scans.filter("scan_id IS NOT NULL").groupBy("scan_id").agg(F.max("scan_timestamp").alias("scanned"))
    known = (findings.filter("cve_id != 'N/A' AND epss_score != 0").select("cve_id", "scan_id", "id", "epss_score")
             .join(times, "scan_id", "left").groupBy("cve_id")
             .agg(F.max(F.struct("scanned", "id", "epss_score")).alias("newest"))
             .select("cve_id", F.col("newest.epss_score").alias("score"), F.col("newest.scanned").alias("scanned")))
    # Scores have four decimals, so there are at most 100,000 different ones.
    scores = known.groupBy("score").count()
    upto, total = F.sum("count").over(Window.orderBy("score")), F.sum("count").over(Window.partitionBy())
    ranks = (scores.select("score", upto.alias("upto"), total.alias("total"))
             .select("score", F.expr("CAST(((20000 * upto + total) DIV (2 * total)) / 10000BD AS DECIMAL(5,4))").alias("rank")))
    fresh = known.join(F.broadcast(ranks), "score")
    return findings.join(fresh, "cve_id", "left").select(*[
        {"epss_score": F.coalesce("score", "epss_score").alias(c), "epss_percentile": F.col("rank").alias(c),
         "epss_updated_at": F.col("scanned").alias(c)}.get(c, F.col(c)) for c in findings.columns])


REFRESH_EPSS_SCORES_SQL = """
WITH times AS (SELECT scan_id, max(scan_timestamp) AS scanned FROM scan_results GROUP BY scan_id),
known AS (
  SELECT v.cve_id, v.epss_score AS score, t.scanned FROM vulnerabilities v LEFT JOIN times t ON v.scan_id = t.scan_id
  WHERE v.cve_id <> 'N/A' AND v.epss_score <> 0
  QUALIFY row_number() OVER (PARTITION BY v.cve_id ORDER BY t.scanned DESC NULLS LAST, v.id DESC) = 1),
ranked AS (
  SELECT *, (20000 * count(*) OVER (ORDER BY score) + count(*) OVER ()) // (2 * count(*) OVER ()) AS place FROM known)
SELECT v.id, v.cve_id, coalesce(r.score, v.epss_score) AS epss_score, r.place / 10000 AS epss_percentile,
       r.scanned AS epss_updated_at
FROM vulnerabilities v LEFT JOIN ranked r ON v.cve_id = r.cve_id
"""


def feature_drift(scans: DataFrame, findings: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per stored feature, how far the scans of the last ``days`` days have moved from the earlier ones.

    drift_score is the largest distance between the two cumulative
    distributions (Kolmogorov-Smirnov): 0 for equal ones, 1 for disjoint ones.
    Equal values are counted first, so the running sums see distinct values only.
    """
    start = F.lit(as_utc(as_of) - dt.timedelta(days=days)).cast("timestamp")
    rows = stored_feature_values(build_scan_features(scans, findings), extra=("scan_timestamp",)).filter(
        "scan_timestamp IS NOT NULL").withColumn("recent", F.col("scan_timestamp") > start)
    cells = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in STORED_FEATURES))
    counts = (rows.select("recent", F.inline(cells)).filter("value IS NOT NULL").groupBy("feature", "value")
              .agg(F.count_if(F.col("recent")).alias("r"), F.count_if(~F.col("recent")).alias("b")))
    whole, upto = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("value")
    share = lambda c: F.try_divide(F.sum(c).over(upto), F.sum(c).over(whole))
    mean = lambda c: F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(c))
    drift = (counts.withColumn("gap", F.abs(share("r") - share("b"))).groupBy("feature").agg(
        F.sum("b").alias("baseline_count"), F.sum("r").alias("recent_count"), mean("b").alias("baseline_mean"),
        mean("r").alias("recent_mean"), F.max("gap").alias("drift_score")))
    names = scans.sparkSession.createDataFrame([(c,) for c in STORED_FEATURES], "feature STRING")
    return names.join(drift, "feature", "left").na.fill(0, ["baseline_count", "recent_count"])
