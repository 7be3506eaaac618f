import pytest
from pyspark.sql import functions as F

from cvelens import jobs
from cvelens.operators import findings as fo
from cvelens.operators import reporting as ro
from tests.oracle import assert_same_rows, duck

CASES = [
    ("flag_fix_available", jobs.flag_fix_available, fo.FLAG_FIX_AVAILABLE_SQL),
    ("finding_age", jobs.finding_age, fo.FINDING_AGE_SQL),
    ("priority_score", jobs.priority_score, fo.PRIORITY_SCORE_SQL),
    ("prioritized_vulnerabilities", jobs.prioritized_vulnerabilities, fo.PRIORITIZED_VULNERABILITIES_SQL),
    ("high_risk_vulnerabilities", jobs.high_risk_vulnerabilities, fo.HIGH_RISK_VULNERABILITIES_SQL),
    ("filter_findings", jobs.filter_findings, fo.FILTER_FINDINGS_SQL),
    ("findings_by_severity", jobs.findings_by_severity, fo.FINDINGS_BY_SEVERITY_SQL),
    ("findings_by_cvss", jobs.findings_by_cvss, fo.FINDINGS_BY_CVSS_SQL),
    ("current_predictions", jobs.current_predictions, ro.CURRENT_PREDICTIONS_SQL),
    ("latest_scans", jobs.latest_scans, ro.LATEST_SCANS_SQL),
    ("newest_scans", jobs.newest_scans, ro.NEWEST_SCANS_SQL),
    ("recent_scans", jobs.recent_scans, ro.RECENT_SCANS_SQL),
    ("recent_predictions", jobs.recent_predictions, ro.RECENT_PREDICTIONS_SQL),
    ("active_alerts", jobs.active_alerts, ro.ACTIVE_ALERTS_SQL),
    ("recent_active_alerts", jobs.recent_active_alerts, ro.RECENT_ACTIVE_ALERTS_SQL),
    ("open_critical_alerts", jobs.open_critical_alerts, ro.OPEN_CRITICAL_ALERTS_SQL),
    ("filter_alerts", jobs.filter_alerts, ro.FILTER_ALERTS_SQL),
    ("riskiest_images", jobs.riskiest_images, ro.RISKIEST_IMAGES_SQL),
    ("executive_summary", jobs.executive_summary, ro.EXECUTIVE_SUMMARY_SQL),
    ("vulnerability_trends", jobs.vulnerability_trends, ro.VULNERABILITY_TRENDS_SQL),
    ("quick_stats", jobs.quick_stats, ro.QUICK_STATS_SQL),
    ("overview_kpis", jobs.overview_kpis, ro.OVERVIEW_KPIS_SQL),
    ("severity_distribution", jobs.severity_distribution, ro.SEVERITY_DISTRIBUTION_SQL),
    ("risk_category_distribution", jobs.risk_category_distribution, ro.RISK_CATEGORY_DISTRIBUTION_SQL),
    ("vulnerability_timeline", jobs.vulnerability_timeline, ro.VULNERABILITY_TIMELINE_SQL),
    ("scan_statistics", jobs.scan_statistics, ro.SCAN_STATISTICS_SQL),
    ("prediction_statistics", jobs.prediction_statistics, ro.PREDICTION_STATISTICS_SQL),
    ("alert_statistics", jobs.alert_statistics, ro.ALERT_STATISTICS_SQL),
    ("recent_activity", jobs.recent_activity, ro.RECENT_ACTIVITY_SQL),
    ("model_performance_summary", jobs.model_performance_summary, ro.MODEL_PERFORMANCE_SUMMARY_SQL),
    ("table_counts", jobs.table_counts, ro.TABLE_COUNTS_SQL),
    ("release_gate", jobs.release_gate, ro.RELEASE_GATE_SQL),
    ("split_image_refs", jobs.split_image_refs, ro.SPLIT_IMAGE_REFS_SQL),
]


@pytest.mark.parametrize("store_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, store_name):
    from tests.conftest import data_root
    import os
    store = os.path.join(data_root(), store_name)
    assert_same_rows(job(spark, store), duck(store), sql)


def test_recent_predictions_skip_predictions_of_unknown_scans(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 6, 1)
    scans = spark.createDataFrame(
        [(f"s{i}", f"img{i}", i) for i in range(3)],
        "scan_id STRING, image_name STRING, total_vulnerabilities INT")
    # Eight newest predictions point at scans that were never stored.
    rows = [(100 + i, f"gone{i}", t0 + dt.timedelta(hours=10 + i)) for i in range(8)]
    rows += [(i, f"s{i}", t0 + dt.timedelta(hours=i)) for i in range(3)]
    preds = spark.createDataFrame(rows, "id BIGINT, scan_id STRING, prediction_timestamp TIMESTAMP").select(
        "*", F.lit(50.0).cast("decimal(5,2)").alias("risk_score"), F.lit("medium").alias("risk_category"),
        F.lit(False).alias("is_anomaly"), F.lit(0.5).cast("decimal(5,4)").alias("confidence_score"))
    got = [r.prediction_id for r in ro.recent_predictions(preds, scans, 2).collect()]
    assert got == [2, 1]
    assert [r.prediction_id for r in ro.recent_predictions(preds, scans, 5).collect()] == [2, 1, 0]
