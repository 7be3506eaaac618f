"""Upgrades, alert upkeep, incidents, survival and scan details on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cvelens import jobs
from cvelens.operators import fleet, reporting
from cvelens.operators.upgrades import version_key
from cvelens.plans import alert_upkeep
from cvelens.sources.tables import TABLE_SCHEMAS, columns_of, read_table, table_path
from cvelens.streaming.incidents import new_alerts, stream_alert_incidents

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _rows(spark, name, rows):
    """A stored table from dicts; missing columns are null."""
    columns = columns_of(TABLE_SCHEMAS[name])
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], TABLE_SCHEMAS[name])


def _at(days, hours=0):
    return DAY + dt.timedelta(days=days, hours=hours)


def _scans(spark, days, **more):
    return _rows(spark, "scan_results", [{"id": k, "scan_id": f"s{k}", "scan_timestamp": _at(d), "image_name": "app", "image_tag": "1",
                                          "total_vulnerabilities": 0, **more} for k, d in enumerate(days)])


def test_versions_are_compared_by_their_numbers(spark):
    ordered = ["none", "1", "1.2.9", "1.2.10-3", "1.02.11", "1.10", "2.0~rc1", "10", "99999999999999999999999999999999999999999.1"]
    rows = spark.createDataFrame([(v,) for v in reversed(ordered)], "v string")
    assert [r.v for r in rows.orderBy(version_key("v")).collect()] == ordered


def test_findings_that_come_back_start_a_new_stretch(spark):
    scans = _scans(spark, [0, 2, 5, 9, 10, 10])
    found = [(0, "a"), (1, "a"), (3, "a"), (4, "a"), (0, "b"), (5, "c")]  # scan and advisory
    findings = _rows(spark, "vulnerabilities", [{"id": k, "scan_id": f"s{s}", "cve_id": c, "package_name": "p", "severity": "HIGH" if s else "LOW"}
                                                for k, (s, c) in enumerate(found)])
    got = {(r.cve_id, (r.first_seen - DAY.replace(tzinfo=None)).days): r for r in fleet.finding_stretches(scans, findings).withColumns(
        {c: F.to_timestamp_ntz(F.col(c).cast("string")) for c in ("first_seen", "resolved_at")}).collect()}
    assert {k: r.resolved_at and (r.resolved_at - DAY.replace(tzinfo=None)).days for k, r in got.items()} == {
        ("a", 0): 5, ("a", 9): None, ("b", 0): 2, ("c", 10): None}
    assert got["a", 0].severity == "HIGH" and got["b", 0].severity == "LOW"
    survival = fleet.remediation_survival(scans, findings).orderBy("severity").collect()
    assert [tuple(r) for r in survival] == [("HIGH", 5, 1, 1, 0.0), ("LOW", 2, 1, 1, 0.0)]


def test_stretches_with_repeated_and_missing_values(spark):
    scans = _scans(spark, [0, 2, 2, 5]).unionByName(_scans(spark, [0, 2])).unionByName(_scans(spark, [0, 2], image_tag=None))
    found = [("s0", "a"), ("s0", "a"), ("s1", "a"), ("s2", "a"), ("s0", None), (None, "a"), ("s3", "b")]
    findings = _rows(spark, "vulnerabilities", [{"id": k, "scan_id": s, "cve_id": c, "package_name": "p", "severity": "LOW"}
                                                for k, (s, c) in enumerate(found)])
    day = lambda c: F.datediff(c, F.lit(DAY.date()))
    for size in ({}, {"bucket_hours": 1000}, {"bucket_hours": 1000, "hot_rows": 1}):
        got = fleet.finding_stretches(scans, findings, **size).select(
            "image_tag", "cve_id", day("first_seen"), day("last_seen"), day("resolved_at"), "severity")
        assert sorted(map(tuple, got.collect())) == [("1", "a", 0, 2, 5, "LOW"), ("1", "b", 5, 5, None, "LOW")]


def test_survival_moves_sightings_once_per_finding(spark):
    scans, findings = _scans(spark, [0]), _rows(spark, "vulnerabilities", [])
    plan = fleet.remediation_survival(scans, findings)._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "cve_id" in line for line in plan.splitlines()) == 1


def test_resolving_alerts_twice_changes_nothing_more(spark, sf001, scratch_dir):
    first = jobs.close_outdated_alerts(spark, sf001, f"{scratch_dir}/first")
    assert first.filter("new_status != status").count() > 0
    before, after = read_table(spark, sf001, "security_alerts"), read_table(spark, f"{scratch_dir}/first", "security_alerts")
    kept = [c for c in before.columns if c not in ("status", "resolved_at")]
    assert before.select(*kept).exceptAll(after.select(*kept)).isEmpty() and before.count() == after.count()
    inactive = before.filter("status not in ('open', 'acknowledged')")
    assert inactive.exceptAll(after).isEmpty()
    others = [read_table(spark, sf001, n) for n in ("scan_results", "vulnerabilities", "ml_predictions")]
    assert alert_upkeep.outdated_alerts(after, *others).filter("new_status != status").isEmpty()


def test_incidents_from_a_stream_in_any_order(spark, scratch_dir):
    store, out = f"{scratch_dir}/store", f"{scratch_dir}/out"
    _scans(spark, [0]).write.parquet(table_path(store, "scan_results"))
    alert = lambda k, hours, **more: {"id": k, "scan_id": "s0", "alert_timestamp": _at(0, hours), "alert_type": "anomaly", "severity": "high", **more}
    deliveries = [[alert(1, 0), alert(2, 40, severity="critical"), alert(3, 64), alert(4, 5, scan_id="unknown")],
                  [alert(1, 0), alert(5, 20, alert_type="high_risk"), alert(6, 1, alert_timestamp=None)]]
    got = []
    for delivery in deliveries:
        _rows(spark, "security_alerts", delivery).coalesce(1).write.mode("append").parquet(table_path(store, "security_alerts"))
        got.append(sorted((r.alerts, r.alert_types, r.has_critical) for r in stream_alert_incidents(spark, store, out).collect()))
    # The late alert at 20 hours joins those at 0 and 40; the one at 64 follows after exactly 24 hours.
    assert got == [[(1, ["anomaly"], False), (1, ["anomaly"], False), (1, ["anomaly"], True)],
                   [(1, ["anomaly"], False), (3, ["anomaly", "high_risk"], True)]]
    again = stream_alert_incidents(spark, store, out, gap="25 hours").collect()
    assert [r.alerts for r in again] == [4]


def test_many_deliveries_join_the_scans_once_and_send_none_to_the_driver(spark, scratch_dir):
    store, out = f"{scratch_dir}/store", f"{scratch_dir}/out"
    scans, alerts = _scans(spark, [0]), _rows(spark, "security_alerts", [
        {"id": k, "scan_id": "s0", "alert_timestamp": _at(k), "alert_type": "anomaly", "severity": "high"} for k in range(6)])
    scans.write.parquet(table_path(store, "scan_results"))
    alerts.repartition(3, "id").write.parquet(table_path(store, "security_alerts"))
    found = stream_alert_incidents(spark, store, out, files_per_batch=1)
    assert [r.alerts for r in found.collect()] == [1] * 6
    assert len({f.rsplit("-", 1)[0] for f in spark.read.parquet(table_path(out, "incident_alerts")).inputFiles()}) == 1
    plan = new_alerts(alerts, _rows(spark, "security_alerts", []), scans)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("wanted,expected", [(["s0"], [("s0", None)]), (["s1"], [("s1", 1)]), (["s2", "no such scan"], [("s2", 2), ("s2", 3)]),
                                             (["no such scan"], []), ([], [])])
def test_details_of_scans_with_none_one_and_two_predictions(spark, wanted, expected):
    predictions = _rows(spark, "ml_predictions", [{"id": k, "scan_id": s, "risk_score": None} for k, s in ((1, "s1"), (2, "s2"), (3, "s2"))])
    found = reporting.scan_details(_scans(spark, [0, 1, 2]), predictions, wanted)
    assert sorted((r.scan_id, r.prediction_id) for r in found.collect()) == expected
