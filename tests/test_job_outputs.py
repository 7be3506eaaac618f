"""Jobs that also store their result: features, quarantine and alerts written once."""

import hashlib
import json
from collections import defaultdict

from pyspark.sql import functions as F

from cvelens import jobs
from cvelens.sources.tables import ScanStore


def _alert_id(*parts):
    h = hashlib.md5("\u241f".join(p for p in parts if p is not None).encode()).hexdigest()
    return "-".join((h[:8], h[8:12], h[12:16], h[16:20], h[20:32]))


def _read(spark, out, table):
    return spark.read.parquet(f"{out}/{table}.parquet")


def test_build_scan_features_stores_missing_features_once(spark, odd, scratch_dir):
    feats = jobs.build_scan_features(spark, odd, scratch_dir)
    stored = _read(spark, scratch_dir, "ml_features")
    with_id = feats.filter(F.col("scan_id").isNotNull()).count()
    assert stored.count() == with_id == stored.select("scan_id").distinct().count()
    row = stored.filter(F.col("features_json").isNotNull()).first()
    assert len(json.loads(row.features_json)) == 30
    jobs.build_scan_features(spark, odd, scratch_dir).count()
    assert _read(spark, scratch_dir, "ml_features").count() == with_id


def test_rejected_reports_keeps_text_once(spark, odd, scratch_dir):
    rejected = {r.report_path: r.reason for r in jobs.rejected_reports(spark, odd, scratch_dir).collect()}
    texts = {r.report_path: r.report_json for r in ScanStore(spark, odd).reports.collect()}
    kept = _read(spark, scratch_dir, "quarantine").collect()
    assert {r.report_path: r.reason for r in kept} == rejected and len(kept) == len(rejected)
    assert all(r.report_json == texts.get(r.report_path) for r in kept)
    jobs.rejected_reports(spark, odd, scratch_dir).count()
    assert _read(spark, scratch_dir, "quarantine").count() == len(rejected)


def test_generate_alerts_stores_one_set_per_scan_and_version(spark, odd, scratch_dir):
    s = ScanStore(spark, odd)
    jobs.generate_alerts(spark, odd, scratch_dir).count()
    known = {r.scan_id for r in s.scans.select("scan_id").collect() if r.scan_id is not None}
    exploits = defaultdict(int)
    for r in s.findings.select("scan_id", "exploit_available").collect():
        exploits[r.scan_id] += bool(r.exploit_available)
    # Newest prediction per (scan, model version), ties broken by the larger id.
    newest = {}
    for p in s.predictions.collect():
        if p.scan_id not in known:
            continue
        key = (p.scan_id, p.model_version)
        rank = (p.prediction_timestamp is not None, p.prediction_timestamp or 0, p.id)
        if key not in newest or rank > newest[key][0]:
            newest[key] = (rank, p)
    expected = set()
    for (scan, version), (_, p) in newest.items():
        if p.is_anomaly:
            expected.add((scan, version, "anomaly"))
        if p.risk_score is not None and p.risk_score >= 80:
            expected.add((scan, version, "high_risk"))
        if exploits[scan] > 0:
            expected.add((scan, version, "exploit_available"))
    stored = {r.alert_id: r for r in _read(spark, scratch_dir, "security_alerts").collect()}
    assert len(stored) == len(expected)
    for scan, version, kind in expected:
        alert = stored[_alert_id(scan, version, kind)]
        assert (alert.scan_id, alert.alert_type, alert.status) == (scan, kind, "open")
        assert alert.recommended_actions == newest[(scan, version)][1].recommendations
    jobs.generate_alerts(spark, odd, scratch_dir).count()
    assert _read(spark, scratch_dir, "security_alerts").count() == len(expected)


def test_predict_scans_with_saved_models_equals_fitting(spark, tiny, scratch_dir):
    jobs.train_security_models(spark, tiny, f"{scratch_dir}/train").count()
    saved = jobs.predict_scans(spark, tiny, f"{scratch_dir}/a", model_root=f"{scratch_dir}/train/models")
    fitted = jobs.predict_scans(spark, tiny, f"{scratch_dir}/b")
    assert saved.count() == fitted.count() > 0
    assert saved.exceptAll(fitted).count() == 0 and fitted.exceptAll(saved).count() == 0
