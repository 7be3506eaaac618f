"""Writing runs that stop half-way, deliveries that come late, and stores that are their own output."""

import os

import pytest

from cvelens import jobs
from cvelens.operators.fleet import finding_changes
from cvelens.operators.features import build_scan_features
from cvelens.sources.tables import  read_table, read_table_or_empty


def _copy(spark, source, target, names):
    for name in names:
        read_table_or_empty(spark, source, name).write.parquet(os.path.join(target, f"{name}.parquet"))


def test_a_clean_unnamed_scan_is_a_previous_scan(spark):
    scans = spark.sql("""SELECT 1L AS id, cast(null AS string) AS scan_id, timestamp'2025-01-01' AS scan_timestamp,
        'i' AS image_name, 't' AS image_tag, 0 AS total_vulnerabilities UNION ALL
        SELECT 2L, 'b', timestamp'2025-01-02', 'i', 't', 1""")
    findings = spark.createDataFrame([("b", "C-1", "p")], "scan_id string, cve_id string, package_name string")
    assert [(r.scan_id, r.previous_scan_id, r.change) for r in finding_changes(scans, findings).collect()] == [("b", None, "new")]


def test_means_are_rounded_once(spark):
    assert str(jobs.ro.scan_statistics(spark.range(202).selectExpr(
        "'i' AS image_name", "cast(id = 0 AS int) AS total_vulnerabilities", "0 AS critical_count", "0 AS high_count"
    )).first().avg_vulns_per_scan) == "0.00"
