"""Finding-level projections, filters, rankings and the remediation views.

All of these are narrow transformations of the findings table or equi-joins to
the scan headers on ``scan_id``.  Rankings use a window per scan; a group too
large for one task (such as all findings without a scan id) is ranked by a
distributed sort instead (``functions/ranking.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cvelens.functions.columns import (
    days_since_published, fix_available, priority_score, severity_rank,
)
from cvelens.functions.ranking import in_order, positions


def flag_fix_available(findings: DataFrame) -> DataFrame:
    """Per finding, whether a fixed version is published."""
    return findings.select("id", "fixed_version", fix_available().alias("fix_available"))


FLAG_FIX_AVAILABLE_SQL = """
SELECT id, fixed_version,
       COALESCE(fixed_version IS NOT NULL AND fixed_version NOT IN ('', 'N/A'), false) AS fix_available
FROM vulnerabilities
"""


def finding_age(findings: DataFrame, as_of=None) -> DataFrame:
    """Per finding, calendar days since the advisory was published (UTC dates)."""
    return findings.select("id", "published_date",
                           days_since_published("published_date", as_of).alias("days_since_published"))


FINDING_AGE_SQL = """
SELECT id, published_date,
       CAST(DATE '2025-07-01' - CAST(published_date AT TIME ZONE 'UTC' AS DATE) AS INTEGER)
         AS days_since_published
FROM vulnerabilities
"""


def with_priority(findings: DataFrame) -> DataFrame:
    return findings.withColumn("priority_score", priority_score())


def priority_scores(findings: DataFrame) -> DataFrame:
    """Remediation priority (0-100) of every finding."""
    return findings.select("id", priority_score().alias("priority_score"))


# Reference formula for the priority score, in DuckDB SQL over a finding row.
PRIORITY_EXPR_SQL = """
CAST(LEAST(GREATEST(
    CASE severity WHEN 'CRITICAL' THEN 40 WHEN 'HIGH' THEN 30 WHEN 'MEDIUM' THEN 20
                  WHEN 'LOW' THEN 10 ELSE 5 END
    + COALESCE(2.5 * cvss_score, 0) + COALESCE(20 * epss_score, 0)
    + CASE WHEN exploit_available THEN 15 ELSE 0 END
    - CASE WHEN fixed_version IS NOT NULL AND fixed_version NOT IN ('', 'N/A') THEN 0 ELSE 10 END,
  0), 100) AS DECIMAL(7,4))
"""

PRIORITY_SCORE_SQL = f"SELECT id, {PRIORITY_EXPR_SQL} AS priority_score FROM vulnerabilities"


def prioritized_vulnerabilities(findings: DataFrame, scans: DataFrame, as_of=None) -> DataFrame:
    """Findings of completed scans, scored and aged, ordered for remediation.

    The header side is filtered to ``scan_status = 'completed'`` before the
    join, so only matching scans are shuffled; the order is the remediation
    order (priority, then newest scan, then newest finding).
    """
    heads = (scans.filter(F.col("scan_status") == "completed")
             .select("scan_id", "image_name", "image_tag", "scan_timestamp"))
    joined = findings.join(heads, "scan_id")
    rows = joined.select(
        "id", "scan_id", "image_name", "image_tag", "cve_id", "package_name", "severity",
        "cvss_score", "epss_score", "exploit_available",
        fix_available().alias("fix_available"),
        priority_score().alias("priority_score"),
        days_since_published("published_date", as_of).alias("days_since_published"),
        "description", "fixed_version", "scan_timestamp")
    order = [F.desc("priority_score"), F.desc_nulls_first("scan_timestamp"), F.desc("id")]
    return in_order(rows, order, findings.count())


PRIORITIZED_VULNERABILITIES_SQL = f"""
SELECT v.id, v.scan_id, s.image_name, s.image_tag, v.cve_id, v.package_name, v.severity,
       v.cvss_score, v.epss_score, v.exploit_available,
       COALESCE(v.fixed_version IS NOT NULL AND v.fixed_version NOT IN ('', 'N/A'), false) AS fix_available,
       v.priority_score,
       CAST(DATE '2025-07-01' - CAST(v.published_date AT TIME ZONE 'UTC' AS DATE) AS INTEGER)
         AS days_since_published,
       v.description, v.fixed_version, s.scan_timestamp
FROM (SELECT *, {PRIORITY_EXPR_SQL} AS priority_score FROM vulnerabilities) v
JOIN scan_results s ON v.scan_id = s.scan_id
WHERE s.scan_status = 'completed'
"""


def high_risk_vulnerabilities(findings: DataFrame, scans: DataFrame,
                              predictions: DataFrame) -> DataFrame:
    """Critical/high, exploitable or likely-exploited findings with image and risk.

    The finding filter runs before both joins; a scan's predictions are
    left-joined, so a scan with two predictions lists each finding twice.
    """
    risky = findings.filter(
        F.col("severity").isin("CRITICAL", "HIGH")
        | F.coalesce(F.col("exploit_available"), F.lit(False))
        | F.coalesce(F.col("epss_score") > F.lit(0.5), F.lit(False)))
    heads = scans.select("scan_id", "image_name", "image_tag", "scan_timestamp")
    preds = predictions.filter(F.col("scan_id").isNotNull()).select("scan_id", "risk_score")
    rows = (risky.join(heads, "scan_id").join(preds, "scan_id", "left")
            .select("id", "scan_id", "cve_id", "package_name", "installed_version", "fixed_version",
                    "severity", "cvss_score", "epss_score", "exploit_available", "description",
                    "image_name", "image_tag", "scan_timestamp", "risk_score"))
    order = [F.desc_nulls_first("scan_timestamp"), F.desc_nulls_first("cvss_score")]
    return in_order(rows, order, findings.count())


HIGH_RISK_VULNERABILITIES_SQL = """
SELECT v.id, v.scan_id, v.cve_id, v.package_name, v.installed_version, v.fixed_version,
       v.severity, v.cvss_score, v.epss_score, v.exploit_available, v.description,
       s.image_name, s.image_tag, s.scan_timestamp, p.risk_score
FROM vulnerabilities v
JOIN scan_results s ON v.scan_id = s.scan_id
LEFT JOIN ml_predictions p ON s.scan_id = p.scan_id
WHERE v.severity IN ('CRITICAL', 'HIGH') OR v.exploit_available OR v.epss_score > 0.5
"""


def filter_findings(findings: DataFrame, severities=("CRITICAL", "HIGH")) -> DataFrame:
    """Findings whose severity is exactly one of ``severities``."""
    cols = ["id", "scan_id", "cve_id", "package_name", "installed_version", "fixed_version",
            "severity", "cvss_score"]
    sev = list(severities or [])
    if not sev:
        return findings.select(*cols).limit(0)
    return findings.filter(F.col("severity").isin(*sev)).select(*cols)


FILTER_FINDINGS_SQL = """
SELECT id, scan_id, cve_id, package_name, installed_version, fixed_version, severity, cvss_score
FROM vulnerabilities WHERE severity IN ('CRITICAL', 'HIGH')
"""


def findings_by_severity(findings: DataFrame) -> DataFrame:
    """Each scan's findings in detail-view order: severity rank, CVSS (NULLs last), id."""
    ranked = findings.select("scan_id", "id", "severity", "cvss_score",
                             severity_rank().alias("severity_rank"))
    out = positions(ranked, "scan_id", [F.asc("severity_rank"), F.desc_nulls_last("cvss_score")], "id")
    return out.withColumn("position", F.col("position").cast("int"))


FINDINGS_BY_SEVERITY_SQL = """
SELECT scan_id, id, severity, cvss_score, severity_rank,
       CAST(ROW_NUMBER() OVER (PARTITION BY scan_id
            ORDER BY severity_rank, cvss_score DESC NULLS LAST, id) AS INTEGER) AS position
FROM (SELECT *, CAST(CASE severity WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3
                     WHEN 'LOW' THEN 4 ELSE 5 END AS INTEGER) AS severity_rank
      FROM vulnerabilities)
"""


def findings_by_cvss(findings: DataFrame) -> DataFrame:
    """Each scan's findings by CVSS descending with unscored findings first."""
    rows = findings.select("scan_id", "id", "cve_id", "package_name", "severity", "cvss_score")
    out = positions(rows, "scan_id", [F.desc_nulls_first("cvss_score")], "id", id_desc=True)
    return out.withColumn("position", F.col("position").cast("int"))


FINDINGS_BY_CVSS_SQL = """
SELECT scan_id, id, cve_id, package_name, severity, cvss_score,
       CAST(ROW_NUMBER() OVER (PARTITION BY scan_id ORDER BY cvss_score DESC NULLS FIRST, id DESC)
            AS INTEGER) AS position
FROM vulnerabilities
"""


def scan_findings(findings: DataFrame, scan_ids: list[str]) -> DataFrame:
    """The findings of the chosen scans, each with its place in the order of ``findings_by_severity``."""
    rows = findings.filter(F.col("scan_id").isin(*[i for i in scan_ids if i is not None])).select(
        "scan_id", "id", "cve_id", "package_name", "installed_version", "fixed_version", "severity", "cvss_score",
        "description")
    out = positions(rows, "scan_id", [F.asc(severity_rank()), F.desc_nulls_last("cvss_score")], "id")
    return out.select("scan_id", F.col("position").cast("int").alias("position"), *rows.columns[1:])


SCAN_FINDINGS_SQL = """
SELECT scan_id, CAST(row_number() OVER (ORDER BY CASE severity WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2
         WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 4 ELSE 5 END, cvss_score DESC NULLS LAST, id) AS INTEGER) AS position,
       id, cve_id, package_name, installed_version, fixed_version, severity, cvss_score, description
FROM vulnerabilities
WHERE scan_id = (SELECT scan_id FROM scan_results ORDER BY scan_timestamp DESC NULLS FIRST, id DESC LIMIT 1)
"""
