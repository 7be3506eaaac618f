"""Fleet posture: what the newest scan of every image and tag says, and how it changed.

The "current fleet" is the newest scan per (image_name, image_tag), picked by a
map-side ``max`` over an ordering struct.  Roll-ups that count distinct series
or images are written as successive ``groupBy`` levels (series, then image,
then advisory or package) so every level combines partially before its
shuffle; a single advisory found in a tenth of all rows is then reduced in
parallel rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cvelens.functions.buckets import HOT_BUCKET_ROWS, with_time_buckets
from cvelens.functions.columns import (
    fix_available, priority_score, severity_rank, whole_days_between,
)
from cvelens.operators.reporting import current_predictions, newest_scan_per_series


def current_fleet_findings(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Finding rows of the newest scan of each image and tag, with series columns."""
    current = newest_scan_per_series(scans).filter(F.col("scan_id").isNotNull()).select(
        "scan_id", "image_name", "image_tag")
    return findings.join(current, "scan_id")


def fleet_cve_exposure(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Per advisory: affected series and images, worst scores, exploit and fix availability."""
    rows = current_fleet_findings(scans, findings).select(
        "cve_id", "image_name", "image_tag", "cvss_score", "epss_score",
        F.coalesce(F.col("exploit_available"), F.lit(False)).alias("exploit"),
        fix_available().alias("fix"), priority_score().alias("priority"))
    per_series = rows.groupBy("cve_id", "image_name", "image_tag").agg(
        F.max("cvss_score").alias("cvss"), F.max("epss_score").alias("epss"),
        F.bool_or("exploit").alias("exploit"), F.bool_or("fix").alias("fix"),
        F.max("priority").alias("priority"))
    per_image = per_series.groupBy("cve_id", "image_name").agg(
        F.count(F.lit(1)).alias("series"), F.max("cvss").alias("cvss"), F.max("epss").alias("epss"),
        F.bool_or("exploit").alias("exploit"), F.bool_or("fix").alias("fix"),
        F.max("priority").alias("priority"))
    return per_image.groupBy("cve_id").agg(
        F.sum("series").cast("bigint").alias("affected_series"),
        F.count(F.lit(1)).alias("affected_images"),
        F.max("cvss").alias("max_cvss"), F.max("epss").alias("max_epss"),
        F.bool_or("exploit").alias("exploit_available"), F.bool_or("fix").alias("fix_available"),
        F.max("priority").alias("max_priority"))


# Newest scan per series, as the fleet queries define it, in DuckDB SQL.
CURRENT_SCANS_SQL = """
SELECT scan_id, image_name, image_tag FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY image_name, image_tag
                               ORDER BY scan_timestamp DESC NULLS FIRST, id DESC) AS rn
  FROM scan_results) WHERE rn = 1 AND scan_id IS NOT NULL
"""

_FLEET_ROWS_SQL = f"""
SELECT v.*, c.image_name, c.image_tag,
       COALESCE(v.fixed_version IS NOT NULL AND v.fixed_version NOT IN ('', 'N/A'), false) AS fix,
       CAST(LEAST(GREATEST(
         CASE v.severity WHEN 'CRITICAL' THEN 40 WHEN 'HIGH' THEN 30 WHEN 'MEDIUM' THEN 20
                         WHEN 'LOW' THEN 10 ELSE 5 END
         + COALESCE(2.5 * v.cvss_score, 0) + COALESCE(20 * v.epss_score, 0)
         + CASE WHEN v.exploit_available THEN 15 ELSE 0 END
         - CASE WHEN v.fixed_version IS NOT NULL AND v.fixed_version NOT IN ('', 'N/A') THEN 0 ELSE 10 END,
       0), 100) AS DECIMAL(7,4)) AS priority
FROM vulnerabilities v JOIN ({CURRENT_SCANS_SQL}) c ON v.scan_id = c.scan_id
"""

FLEET_CVE_EXPOSURE_SQL = f"""
SELECT cve_id, COUNT(DISTINCT (image_name, image_tag)) AS affected_series,
       COUNT(DISTINCT image_name) AS affected_images, MAX(cvss_score) AS max_cvss,
       MAX(epss_score) AS max_epss, COALESCE(BOOL_OR(exploit_available), false) AS exploit_available,
       BOOL_OR(fix) AS fix_available, MAX(priority) AS max_priority
FROM ({_FLEET_ROWS_SQL}) GROUP BY cve_id
"""


def fix_backlog_by_package(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Per package: open advisories in the current fleet, fixable and critical ones, images."""
    rows = current_fleet_findings(scans, findings).select(
        "package_name", "image_name", "image_tag", "cve_id", fix_available().alias("fix"),
        (F.col("severity") == "CRITICAL").alias("crit"))
    units = rows.groupBy("package_name", "image_name", "image_tag", "cve_id").agg(
        F.bool_or("fix").alias("fix"), F.bool_or("crit").alias("crit"))
    per_series = units.groupBy("package_name", "image_name", "image_tag").agg(
        F.count(F.lit(1)).alias("units"), F.count_if("fix").alias("fixable"),
        F.count_if("crit").alias("critical"))
    return per_series.groupBy("package_name").agg(
        F.sum("units").cast("bigint").alias("open_findings"),
        F.sum("fixable").cast("bigint").alias("fixable_findings"),
        F.sum("critical").cast("bigint").alias("critical_findings"),
        F.count(F.lit(1)).alias("images_affected"))


FIX_BACKLOG_BY_PACKAGE_SQL = f"""
WITH u AS (
  SELECT package_name, image_name, image_tag, cve_id, BOOL_OR(fix) AS fix,
         BOOL_OR(severity = 'CRITICAL') AS crit
  FROM ({_FLEET_ROWS_SQL}) GROUP BY ALL)
SELECT package_name, COUNT(*) AS open_findings, COUNT(*) FILTER (WHERE fix) AS fixable_findings,
       COUNT(*) FILTER (WHERE crit) AS critical_findings,
       COUNT(DISTINCT (image_name, image_tag)) AS images_affected
FROM u GROUP BY package_name
"""


def exploitable_without_fix(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Current-fleet findings with a known exploit and no fixed version: mitigate, don't patch."""
    rows = (current_fleet_findings(scans, findings)
            .filter(F.coalesce(F.col("exploit_available"), F.lit(False)) & ~fix_available())
            .withColumn("priority", priority_score()))
    best = F.max(F.struct("priority", "id", "severity"))
    return (rows.groupBy("image_name", "image_tag", "cve_id", "package_name")
            .agg(F.first("scan_id").alias("scan_id"), best.alias("b"),
                 F.max("epss_score").alias("max_epss"))
            .select("image_name", "image_tag", "cve_id", "package_name", "scan_id",
                    F.col("b.severity").alias("severity"), "max_epss",
                    F.col("b.priority").alias("max_priority")))


EXPLOITABLE_WITHOUT_FIX_SQL = f"""
SELECT image_name, image_tag, cve_id, package_name, MIN(scan_id) AS scan_id,
       arg_max(severity, (priority, id)) AS severity, MAX(epss_score) AS max_epss,
       MAX(priority) AS max_priority
FROM ({_FLEET_ROWS_SQL}) WHERE exploit_available AND NOT fix
GROUP BY image_name, image_tag, cve_id, package_name
"""


def latest_image_posture(scans: DataFrame, findings: DataFrame, predictions: DataFrame) -> DataFrame:
    """One posture line per image and tag from its newest scan."""
    current = newest_scan_per_series(scans).select(
        "image_name", "image_tag", "scan_id", "scan_timestamp", "critical_count")
    stats = (findings.join(current.select("scan_id"), "scan_id", "left_semi")
             .groupBy("scan_id")
             .agg(F.count(F.lit(1)).alias("finding_rows"), F.max(priority_score()).alias("max_priority"),
                  F.count_if(fix_available()).alias("fixable_rows"),
                  F.count_if(F.coalesce(F.col("exploit_available"), F.lit(False))).alias("exploitable_rows")))
    risk = current_predictions(predictions).select("scan_id", "risk_score")
    return (current.join(stats, "scan_id", "left").join(risk, "scan_id", "left")
            .select("image_name", "image_tag", "scan_id", "scan_timestamp", "critical_count",
                    F.coalesce("finding_rows", F.lit(0)).cast("bigint").alias("finding_rows"),
                    "max_priority",
                    F.coalesce("fixable_rows", F.lit(0)).cast("bigint").alias("fixable_rows"),
                    F.coalesce("exploitable_rows", F.lit(0)).cast("bigint").alias("exploitable_rows"),
                    "risk_score"))


LATEST_IMAGE_POSTURE_SQL = f"""
WITH c AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY image_name, image_tag
                   ORDER BY scan_timestamp DESC NULLS FIRST, id DESC) AS rn FROM scan_results)
  WHERE rn = 1),
f AS (SELECT scan_id, COUNT(*) AS finding_rows, MAX(priority) AS max_priority,
             COUNT(*) FILTER (WHERE fix) AS fixable_rows,
             COUNT(*) FILTER (WHERE exploit_available) AS exploitable_rows
      FROM ({_FLEET_ROWS_SQL}) GROUP BY scan_id),
p AS (SELECT scan_id, risk_score FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY scan_id
        ORDER BY prediction_timestamp DESC NULLS LAST, id DESC) AS rn FROM ml_predictions) WHERE rn = 1)
SELECT c.image_name, c.image_tag, c.scan_id, c.scan_timestamp, c.critical_count,
       COALESCE(f.finding_rows, 0) AS finding_rows, f.max_priority,
       COALESCE(f.fixable_rows, 0) AS fixable_rows, COALESCE(f.exploitable_rows, 0) AS exploitable_rows,
       p.risk_score
FROM c LEFT JOIN f ON c.scan_id = f.scan_id LEFT JOIN p ON c.scan_id = p.scan_id
"""


def previous_scans(scans: DataFrame, bucket_hours: int = 1, hot_rows: int = HOT_BUCKET_ROWS) -> DataFrame:
    """Each timed scan with its neighbours in the same image and tag (no time limit).

    The predecessor has the newest time strictly before the scan's (ties:
    larger id); ``previous_scan_id`` and ``previous_ts`` describe it, and
    ``next_ts`` is the oldest time strictly after the scan's.  All
    scans at one instant share it, so the search runs over instants: the
    newest scan per (image, tag, time) is a map-side ``max`` (many scans at
    one instant reduce in parallel), and each instant's neighbours are the
    instants before and after it, found by a window inside (image, tag, time
    bucket) and, at the ends of a bucket, from the nearest other bucket in a
    per-bucket summary.  No task holds more than one bucket of
    one series, and busy buckets are cut finer (``with_time_buckets``).
    """
    series = ["image_name", "image_tag"]
    timed = scans.filter(F.col("scan_timestamp").isNotNull())
    instants = with_time_buckets(
        timed.groupBy(*series, "scan_timestamp").agg(F.max(F.struct("id", "scan_id")).alias("newest")),
        series, bucket_hours, hot_rows, counted=scans)
    in_bucket = Window.partitionBy(*series, "bucket").orderBy("scan_timestamp")
    # Time first, so ``max`` over these structs picks the latest instant.
    prev = F.struct(F.col("scan_timestamp").alias("ts"), F.col("newest.scan_id").alias("scan_id"))
    local = (instants.withColumn("prev_local", F.lag(prev).over(in_bucket))
             .withColumn("first_of_bucket", F.lag("scan_timestamp").over(in_bucket).isNull())
             .withColumn("next_local", F.lead("scan_timestamp").over(in_bucket)))
    ends = instants.groupBy(*series, "bucket").agg(F.max(prev).alias("last"), F.min("scan_timestamp").alias("first"))
    by_bucket = Window.partitionBy(*series).orderBy("bucket")
    carry = ends.select(*series, "bucket", F.lag("last").over(by_bucket).alias("prev_bucket_last"),
                        F.lead("first").over(by_bucket).alias("next_bucket_first"))
    chosen = F.when(F.col("first_of_bucket"), F.col("prev_bucket_last")).otherwise(F.col("prev_local"))
    links = (local.join(carry, [*series, "bucket"])
             .select(*series, "scan_timestamp", chosen.alias("previous"),
                     F.coalesce("next_local", "next_bucket_first").alias("next_ts")))
    return (timed.join(links, [*series, "scan_timestamp"])
            .withColumn("previous_scan_id", F.col("previous.scan_id"))
            .withColumn("previous_ts", F.col("previous.ts"))
            .drop("previous"))


def finding_changes(scans: DataFrame, findings: DataFrame, bucket_hours: int = 1,
                    hot_rows: int = HOT_BUCKET_ROWS) -> DataFrame:
    """Findings new since, or resolved since, the previous scan of the same image and tag.

    Scans whose header counts findings that were never stored are skipped, so
    a lost upload is not read as "everything fixed".  A clean scan counts even
    if it has no scan_id: what it resolved, and what is new after it.  Each (scan, previous)
    link is fanned out into two lookup rows - the scan's own id tagged "now"
    and the previous scan's id tagged "before" - so one join with the distinct
    (scan, advisory, package) pairs and one aggregate compare both sets.
    """
    pairs = findings.filter(F.col("scan_id").isNotNull()).select(
        "scan_id", "cve_id", "package_name").distinct()
    links = (previous_scans(eligible_scans(scans, findings), bucket_hours, hot_rows)
             .filter(F.col("previous_ts").isNotNull())
             .select("id", "scan_id", "previous_scan_id", "image_name", "image_tag"))
    lookups = links.select(
        "id", "scan_id", "previous_scan_id", "image_name", "image_tag",
        F.explode(F.array(F.struct(F.col("scan_id").alias("key"), F.lit(True).alias("now")),
                          F.struct(F.col("previous_scan_id").alias("key"), F.lit(False).alias("now"))))
        .alias("l")).select("*", "l.key", "l.now").drop("l")
    keys = ["scan_id", "previous_scan_id", "image_name", "image_tag", "cve_id", "package_name"]
    seen = (lookups.join(pairs.withColumnRenamed("scan_id", "key"), "key")
            .groupBy("id", *keys).agg(F.bool_or("now").alias("in_now"), F.bool_or(~F.col("now")).alias("in_before")))
    return (seen.filter(F.col("in_now") != F.col("in_before"))
            .select(*keys, F.when(F.col("in_now"), "new").otherwise("resolved").alias("change")))


FINDING_CHANGES_SQL = """
WITH stored AS (SELECT DISTINCT scan_id FROM vulnerabilities),
e AS (SELECT s.* FROM scan_results s LEFT JOIN stored d ON s.scan_id = d.scan_id
      WHERE s.scan_timestamp IS NOT NULL
        AND NOT (COALESCE(s.total_vulnerabilities, 0) > 0 AND d.scan_id IS NULL)),
linked AS (SELECT e.scan_id, e.image_name, e.image_tag,
             (SELECT {'id': p.id, 'scan_id': p.scan_id} FROM e p
              WHERE p.image_name = e.image_name AND p.image_tag = e.image_tag AND p.scan_timestamp < e.scan_timestamp
              ORDER BY p.scan_timestamp DESC, p.id DESC LIMIT 1) AS previous
      FROM e),
l AS (SELECT *, struct_extract(previous, 'scan_id') AS previous_scan_id FROM linked),
pr AS (SELECT DISTINCT scan_id, cve_id, package_name FROM vulnerabilities)
SELECT l.scan_id, l.previous_scan_id, l.image_name, l.image_tag, n.cve_id, n.package_name, 'new' AS change
FROM l JOIN pr n ON n.scan_id = l.scan_id
WHERE l.previous IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pr o WHERE o.scan_id = l.previous_scan_id
  AND o.cve_id = n.cve_id AND o.package_name = n.package_name)
UNION ALL
SELECT l.scan_id, l.previous_scan_id, l.image_name, l.image_tag, o.cve_id, o.package_name, 'resolved'
FROM l JOIN pr o ON o.scan_id = l.previous_scan_id
WHERE NOT EXISTS (SELECT 1 FROM pr n WHERE n.scan_id = l.scan_id
  AND n.cve_id = o.cve_id AND n.package_name = o.package_name)
"""


def finding_lifetimes(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Per image, tag, advisory and package: first and last sighting, scans seen, still open."""
    timed = scans.filter(F.col("scan_timestamp").isNotNull()).select(
        "id", "scan_id", "scan_timestamp", "image_name", "image_tag")
    rows = findings.select("scan_id", "cve_id", "package_name").join(
        timed.select("scan_id", "scan_timestamp", "image_name", "image_tag"), "scan_id")
    keys = ["image_name", "image_tag", "cve_id", "package_name"]
    per_scan = rows.groupBy(*keys, "scan_id").agg(F.min("scan_timestamp").alias("ts"))
    spans = per_scan.groupBy(*keys).agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                                        F.count(F.lit(1)).alias("scans_seen"))
    newest = (timed.groupBy("image_name", "image_tag")
              .agg(F.max(F.struct("scan_timestamp", "id", "scan_id")).alias("n"))
              .select("image_name", "image_tag", F.col("n.scan_id").alias("scan_id")))
    open_pairs = (per_scan.join(newest, ["image_name", "image_tag", "scan_id"], "left_semi")
                  .select(*keys).withColumn("open_in_latest", F.lit(True)))
    return (spans.join(open_pairs, keys, "left")
            .withColumn("open_in_latest", F.coalesce("open_in_latest", F.lit(False))))


FINDING_LIFETIMES_SQL = """
WITH r AS (SELECT s.image_name, s.image_tag, v.cve_id, v.package_name, s.scan_id, s.scan_timestamp
           FROM vulnerabilities v JOIN scan_results s ON v.scan_id = s.scan_id
           WHERE s.scan_timestamp IS NOT NULL),
n AS (SELECT image_name, image_tag, scan_id FROM (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY image_name, image_tag ORDER BY scan_timestamp DESC, id DESC) AS rn
      FROM scan_results WHERE scan_timestamp IS NOT NULL) WHERE rn = 1)
SELECT image_name, image_tag, cve_id, package_name, MIN(scan_timestamp) AS first_seen,
       MAX(scan_timestamp) AS last_seen, COUNT(DISTINCT scan_id) AS scans_seen,
       BOOL_OR(scan_id IN (SELECT n.scan_id FROM n WHERE n.scan_id IS NOT NULL)) AS open_in_latest
FROM r GROUP BY image_name, image_tag, cve_id, package_name
"""


def eligible_scans(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Timed scans whose findings were stored (a header counting findings without rows is skipped)."""
    stored = (findings.filter(F.col("scan_id").isNotNull()).select("scan_id").distinct()
              .withColumn("has_rows", F.lit(True)))
    return (scans.filter(F.col("scan_timestamp").isNotNull()).join(stored, "scan_id", "left")
            .filter(~((F.coalesce("total_vulnerabilities", F.lit(0)) > 0) & F.col("has_rows").isNull()))
            .drop("has_rows"))


def finding_stretches(scans: DataFrame, findings: DataFrame, bucket_hours: int = 1,
                      hot_rows: int = HOT_BUCKET_ROWS) -> DataFrame:
    """Per image, tag, advisory and package: each stretch of scans in a row that list it.

    A finding that disappears and comes back starts a new stretch.  ``resolved_at``
    is the time of the first scan after the stretch, null while it lasts;
    ``severity`` is the worst one in it.  Only scans with stored findings
    count, so a lost upload is not read as a fix; scans at one instant count as one.

    Every scan knows the next instant of its image and tag before it meets its
    findings, so one ordering per finding tells where a sighting goes on from the one before.
    """
    series = ["image_name", "image_tag"]
    keys = [*series, "cve_id", "package_name"]
    times = previous_scans(eligible_scans(scans, findings), bucket_hours, hot_rows).select(
        "scan_id", *series, "scan_timestamp", "next_ts")
    seen = (findings.filter(F.col("cve_id").isNotNull() & F.col("package_name").isNotNull())
            .select("scan_id", "cve_id", "package_name", severity_rank_expr().alias("rank")).join(times, "scan_id"))
    in_order = Window.partitionBy(*keys).orderBy("scan_timestamp")
    # Scans at one instant, or a finding listed twice, follow a sighting at the same time.
    goes_on = (F.lag("next_ts").over(in_order).eqNullSafe(F.col("scan_timestamp"))
               | F.lag("scan_timestamp").over(in_order).eqNullSafe(F.col("scan_timestamp")))
    stretches = (seen.withColumn("start", F.when(~goes_on, F.col("scan_timestamp")))
                 .withColumn("first_seen", F.max("start").over(in_order))
                 .groupBy(*keys, "first_seen")
                 .agg(F.max("scan_timestamp").alias("last_seen"), F.max("next_ts").alias("after"), F.min("rank").alias("worst_rank")))
    # Without a later scan, ``after`` is null or the last sighting itself.
    resolved_at = F.when(F.col("after") > F.col("last_seen"), F.col("after"))
    return stretches.select(*keys, "first_seen", "last_seen", resolved_at.alias("resolved_at"),
                            rank_to_severity("worst_rank").alias("severity"))


def remediation_times(scans: DataFrame, findings: DataFrame, bucket_hours: int = 1,
                      hot_rows: int = HOT_BUCKET_ROWS) -> DataFrame:
    """Each stretch in which a finding was open and that has ended: how many whole days it lasted."""
    ended = finding_stretches(scans, findings, bucket_hours, hot_rows).filter(F.col("resolved_at").isNotNull())
    return ended.select("image_name", "image_tag", "cve_id", "package_name", "first_seen", "last_seen", "resolved_at",
                        whole_days_between("resolved_at", "first_seen").alias("days_open"), "severity")


def remediation_survival(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Per severity and number of days: the share of findings still open after them (Kaplan-Meier).

    Findings not yet fixed count as open up to the newest scan of their image
    and tag, where averages over resolved ones leave them out and look too good.
    """
    until = F.coalesce("resolved_at", "last_seen")  # an open finding is listed in the newest scan
    per_day = (finding_stretches(scans, findings)
               .groupBy("severity", whole_days_between(until, "first_seen").cast("bigint").alias("days_open"))
               .agg(F.count(F.lit(1)).alias("n"), F.count("resolved_at").alias("resolved")))
    # One row per severity and day from here on.
    by_day = Window.partitionBy("severity").orderBy("days_open")
    at_risk = per_day.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    share = F.product(1 - F.col("resolved") / F.col("at_risk")).over(by_day)
    return at_risk.withColumn("share_open", share).filter("resolved > 0").select(
        "severity", "days_open", "at_risk", "resolved", "share_open")


REMEDIATION_SURVIVAL_SQL = """
WITH known AS (SELECT DISTINCT scan_id FROM vulnerabilities),
e AS (SELECT s.*, DENSE_RANK() OVER (PARTITION BY image_name, image_tag ORDER BY scan_timestamp) AS step,
             MAX(scan_timestamp) OVER (PARTITION BY image_name, image_tag) AS newest
      FROM scan_results s LEFT JOIN known k ON s.scan_id = k.scan_id
      WHERE scan_timestamp IS NOT NULL AND NOT (COALESCE(total_vulnerabilities, 0) > 0 AND k.scan_id IS NULL)),
seen AS (SELECT image_name, image_tag, cve_id, package_name, step, scan_timestamp, newest,
                MIN(CASE severity WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 4 ELSE 5 END) AS r
         FROM vulnerabilities v JOIN e ON v.scan_id = e.scan_id GROUP BY ALL),
runs AS (SELECT *, step - ROW_NUMBER() OVER (PARTITION BY image_name, image_tag, cve_id, package_name ORDER BY step) AS run FROM seen),
stretch AS (SELECT image_name, image_tag, MIN(r) AS r, MIN(scan_timestamp) AS first_seen, MAX(step) AS last_step, MAX(newest) AS newest
            FROM runs GROUP BY image_name, image_tag, cve_id, package_name, run),
days AS (SELECT r, (epoch_us(COALESCE(n.t, newest)) - epoch_us(first_seen)) // 86400000000 AS d, n.t IS NOT NULL AS done
         FROM stretch LEFT JOIN (SELECT DISTINCT image_name, image_tag, step, scan_timestamp AS t FROM e) n
           ON n.image_name = stretch.image_name AND n.image_tag = stretch.image_tag AND n.step = last_step + 1),
counted AS (SELECT r, d, COUNT(*) FILTER (WHERE done) AS resolved,
                   SUM(COUNT(*)) OVER (PARTITION BY r ORDER BY d DESC) AS at_risk FROM days GROUP BY r, d)
SELECT ['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'UNKNOWN'][r] AS severity, d AS days_open, CAST(at_risk AS BIGINT) AS at_risk, resolved,
       (SELECT PRODUCT(1 - o.resolved / o.at_risk) FROM counted o WHERE o.r = c.r AND o.d <= c.d) AS share_open
FROM counted c WHERE resolved > 0
"""


def severity_rank_expr():
    return severity_rank("severity")


def rank_to_severity(rank_col: str):
    r = F.col(rank_col)
    return (F.when(r == 1, "CRITICAL").when(r == 2, "HIGH").when(r == 3, "MEDIUM").when(r == 4, "LOW")
            .otherwise("UNKNOWN"))


def mean_time_to_remediate(scans: DataFrame, findings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per worst severity: stretches of findings that ended, mean days open, and approximate median and 90th percentile."""
    times = remediation_times(scans, findings)
    return (times.groupBy("severity").agg(
        F.count(F.lit(1)).alias("resolved"),
        F.avg("days_open").alias("mean_days_open"),
        F.percentile_approx("days_open", 0.5, accuracy).alias("median_days_open"),
        F.percentile_approx("days_open", 0.9, accuracy).alias("p90_days_open"))
        .orderBy("severity"))
