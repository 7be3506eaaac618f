"""What to upgrade first: packages of each image's current state by the remediation priority they would remove."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cvelens.functions.columns import fix_available, priority_score
from cvelens.operators.fleet import eligible_scans


def version_key(version) -> Column:
    """A sortable key of a version text: its runs of digits as whole numbers, left to right.

    A number is its length and its digits without leading zeros, which orders
    numbers of any length; of two lists, one that ends first is lower.
    """
    numbers = F.regexp_extract_all(version, F.lit("[0-9]+"), F.lit(0))
    return F.transform(numbers, lambda n: F.struct(
        F.length(F.regexp_replace(n, "^0+(?=.)", "")).alias("size"), F.regexp_replace(n, "^0+(?=.)", "").alias("digits")))


def current_usable_scans(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """The newest scan (ties: larger id) of every image and tag that has a time, did not fail and has its findings stored."""
    usable = eligible_scans(scans.filter(F.coalesce("scan_status", F.lit("")) != "failed"), findings)
    return (usable.groupBy("image_name", "image_tag").agg(F.max(F.struct("scan_timestamp", "id", "scan_id")).alias("s"))
            .select("image_name", "image_tag", "s.scan_timestamp", "s.scan_id"))


def upgrade_plan(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Per image and tag, the packages with a fixed version, most removed priority first.

    ``target_version`` is the highest fixed version of the package's findings.
    Advisories listed repeatedly count once, with their highest priority.
    """
    current = current_usable_scans(scans, findings).select("image_name", "image_tag", "scan_id")
    package = ["image_name", "image_tag", "package_name"]
    fix = fix_available()
    rows = findings.join(current, "scan_id").select(
        *package, "cve_id", F.when(fix, priority_score()).alias("priority"),
        F.when(fix, F.struct(version_key("fixed_version").alias("key"), F.col("fixed_version").alias("text"))).alias("version"))
    advisories = rows.groupBy(*package, "cve_id").agg(F.max("priority").alias("priority"), F.max("version").alias("version"))
    packages = advisories.groupBy(*package).agg(
        F.max("version").alias("version"), F.count("priority").alias("fixed_advisories"),
        F.count_if(F.col("priority").isNull()).alias("open_advisories"),
        F.sum("priority").cast("decimal(17,4)").alias("priority_removed")).filter("fixed_advisories > 0")
    # As many rows as an image has packages.
    first = Window.partitionBy("image_name", "image_tag").orderBy(F.desc("priority_removed"), "package_name")
    return packages.select("image_name", "image_tag", F.row_number().over(first).alias("position"), "package_name",
                           F.col("version.text").alias("target_version"), "fixed_advisories", "open_advisories",
                           "priority_removed")


# The newest usable scan of every image and tag.
CURRENT_USABLE_SQL = """
SELECT * FROM (
  SELECT s.*, ROW_NUMBER() OVER (PARTITION BY image_name, image_tag ORDER BY scan_timestamp DESC, id DESC) AS rn
  FROM scan_results s
  WHERE scan_timestamp IS NOT NULL AND scan_status IS DISTINCT FROM 'failed'
    AND (COALESCE(total_vulnerabilities, 0) <= 0 OR EXISTS (SELECT 1 FROM vulnerabilities v WHERE v.scan_id = s.scan_id)))
WHERE rn = 1
"""

UPGRADE_PLAN_SQL = f"""
WITH f AS (
  SELECT c.image_name, c.image_tag, v.package_name, v.cve_id, v.fixed_version,
         v.fixed_version IS NOT NULL AND v.fixed_version NOT IN ('', 'N/A') AS fix,
         CAST(LEAST(GREATEST(
           CASE v.severity WHEN 'CRITICAL' THEN 40 WHEN 'HIGH' THEN 30 WHEN 'MEDIUM' THEN 20 WHEN 'LOW' THEN 10 ELSE 5 END
           + COALESCE(2.5 * v.cvss_score, 0) + COALESCE(20 * v.epss_score, 0)
           + CASE WHEN v.exploit_available THEN 15 ELSE 0 END, 0), 100) AS DECIMAL(7,4)) AS priority
  FROM vulnerabilities v JOIN ({CURRENT_USABLE_SQL}) c ON v.scan_id = c.scan_id),
a AS (SELECT image_name, image_tag, package_name, cve_id, MAX(priority) FILTER (WHERE fix) AS priority FROM f GROUP BY ALL),
t AS (SELECT image_name, image_tag, package_name,
             arg_max(fixed_version, (list_transform(regexp_extract_all(fixed_version, '[0-9]+'), lambda n: CAST(n AS HUGEINT)), fixed_version)) AS target_version
      FROM f WHERE fix GROUP BY ALL)
SELECT image_name, image_tag, CAST(ROW_NUMBER() OVER (PARTITION BY image_name, image_tag ORDER BY SUM(priority) DESC, package_name) AS INTEGER) AS position,
       package_name, ANY_VALUE(target_version) AS target_version, COUNT(priority) AS fixed_advisories,
       COUNT(*) - COUNT(priority) AS open_advisories, SUM(priority) AS priority_removed
FROM a JOIN t USING (image_name, image_tag, package_name) GROUP BY image_name, image_tag, package_name
"""


def fixes_already_installed(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Findings of the current scans whose installed version is at or past the fixed one.

    The package was upgraded, yet the scanner still reports it: its advisory data is out of date, or the
    old files were left behind.  An epoch (``1:`` before the version) counts only if both versions have one.
    """
    current = current_usable_scans(scans, findings).select("image_name", "image_tag", "scan_id")
    epoch = "^[0-9]+:"
    both = F.col("installed_version").rlike(epoch) & F.col("fixed_version").rlike(epoch)
    key = lambda name: version_key(F.when(both, F.col(name)).otherwise(F.regexp_replace(name, epoch, "")))
    installed, fixed = key("installed_version"), key("fixed_version")
    rows = findings.filter(fix_available() & (F.size(fixed) > 0) & (F.size(installed) > 0) & (installed >= fixed))
    return rows.join(current, "scan_id").select("image_name", "image_tag", "package_name", "cve_id", "installed_version",
                                                "fixed_version", priority_score().alias("priority_score")).distinct()


FIXES_ALREADY_INSTALLED_SQL = f"""
WITH v AS (
  SELECT *, regexp_matches(installed_version, '^[0-9]+:') AND regexp_matches(fixed_version, '^[0-9]+:') AS both_epochs
  FROM vulnerabilities WHERE fixed_version IS NOT NULL AND fixed_version NOT IN ('', 'N/A')),
k AS (
  SELECT *, list_transform(regexp_extract_all(CASE WHEN both_epochs THEN installed_version
                             ELSE regexp_replace(installed_version, '^[0-9]+:', '') END, '[0-9]+'), lambda n: CAST(n AS HUGEINT)) AS installed,
            list_transform(regexp_extract_all(CASE WHEN both_epochs THEN fixed_version
                             ELSE regexp_replace(fixed_version, '^[0-9]+:', '') END, '[0-9]+'), lambda n: CAST(n AS HUGEINT)) AS fixed
  FROM v)
SELECT DISTINCT c.image_name, c.image_tag, package_name, cve_id, installed_version, fixed_version,
       CAST(LEAST(GREATEST(
         CASE severity WHEN 'CRITICAL' THEN 40 WHEN 'HIGH' THEN 30 WHEN 'MEDIUM' THEN 20 WHEN 'LOW' THEN 10 ELSE 5 END
         + COALESCE(2.5 * cvss_score, 0) + COALESCE(20 * epss_score, 0)
         + CASE WHEN exploit_available THEN 15 ELSE 0 END, 0), 100) AS DECIMAL(7,4)) AS priority_score
FROM k JOIN ({CURRENT_USABLE_SQL}) c ON k.scan_id = c.scan_id
WHERE len(installed) > 0 AND len(fixed) > 0 AND installed >= fixed
"""
