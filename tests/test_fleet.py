import datetime as dt
import os

import pytest

from cvelens import jobs
from cvelens.operators import fleet as fl
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck


def test_approx_unique_cves_within_five_percent(spark, sf001):
    exact = {r.date: r.unique_cves for r in jobs.vulnerability_statistics(spark, sf001).collect()}
    approx = jobs.approx_daily_unique_cves(spark, sf001).collect()
    assert approx and len(approx) == len(exact)
    for r in approx:
        assert abs(r.approx_unique_cves - exact[r.date]) <= 0.05 * exact[r.date]


def test_finding_changes_independent_of_bucket_size(spark, odd):
    from cvelens.sources.tables import ScanStore
    s = ScanStore(spark, odd)
    a = fl.finding_changes(s.scans, s.findings, bucket_hours=24)
    b = fl.finding_changes(s.scans, s.findings, bucket_hours=1)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("store_name", ["sf0.01", "odd"])
def test_finding_changes_with_cut_busy_buckets_match_sql(spark, store_name):
    from cvelens.sources.tables import ScanStore
    store = os.path.join(data_root(), store_name)
    s = ScanStore(spark, store)
    changes = fl.finding_changes(s.scans, s.findings, bucket_hours=24, hot_rows=1)
    assert_same_rows(changes, duck(store), fl.FINDING_CHANGES_SQL)


def _brute_remediation(store):
    import collections
    con = duck(store)
    scans = con.sql("SELECT id, scan_id, scan_timestamp, image_name, image_tag, total_vulnerabilities "
                    "FROM scan_results WHERE scan_timestamp IS NOT NULL").fetchall()
    rows = con.sql("SELECT scan_id, cve_id, package_name, severity FROM vulnerabilities").fetchall()
    by_scan = collections.defaultdict(list)
    for sid, cve, pkg, sev in rows:
        if sid is not None:
            by_scan[sid].append((cve, pkg, sev))
    elig = [s for s in scans if not ((s[5] or 0) > 0 and s[1] not in by_scan)]
    series = collections.defaultdict(list)
    for s in elig:
        series[(s[3], s[4])].append(s)
    rank = {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3, "LOW": 4}
    names = {1: "CRITICAL", 2: "HIGH", 3: "MEDIUM", 4: "LOW", 5: "UNKNOWN"}
    out = {}
    for (img, tag), ss in series.items():
        listed = collections.defaultdict(dict)  # per instant: each finding's worst severity
        for s in ss:
            for cve, pkg, sev in by_scan.get(s[1], []):
                listed[s[2]][cve, pkg] = min(listed[s[2]].get((cve, pkg), 5), rank.get(sev, 5))
        still = {}  # findings of the instant before: since when, and how bad
        for at in sorted({s[2] for s in ss}):
            for finding in still.keys() - listed[at].keys():
                first, worst = still.pop(finding)
                out[(img, tag, *finding, first)] = (at, int((at - first).total_seconds() // 86400), names[worst])
            for finding, worst in listed[at].items():
                first, before = still.get(finding, (at, 5))
                still[finding] = first, min(worst, before)
    return out


@pytest.mark.parametrize("store_name", ["sf0.01", "odd"])
def test_remediation_times_brute_force(spark, store_name):
    store = os.path.join(data_root(), store_name)
    from cvelens.sources.tables import ScanStore
    s = ScanStore(spark, store)
    want = _brute_remediation(store)
    utc = lambda t: t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    want = {(*k[:4], utc(k[4])): v for k, v in want.items()}
    got = {(r.image_name, r.image_tag, r.cve_id, r.package_name, utc(r.first_seen)): (r.resolved_at, r.days_open, r.severity)
           for r in fl.remediation_times(s.scans, s.findings).collect()}
    assert got.keys() == want.keys()
    for k, (resolved, days, sev) in want.items():
        g = got[k]
        assert utc(g[0]) == utc(resolved)
        assert (g[1], g[2]) == (days, sev)


def test_advisory_counts_from_stored_sketches(spark, sf001, scratch_dir, monkeypatch):
    exact = duck(sf001).sql("""
        SELECT date_trunc('month', s.scan_timestamp AT TIME ZONE 'UTC')::DATE, v.severity, COUNT(*), COUNT(DISTINCT v.cve_id)
        FROM vulnerabilities v JOIN scan_results s ON v.scan_id = s.scan_id
        WHERE s.scan_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY ALL""").fetchall()
    exact = {(month, severity): counts for month, severity, *counts in exact}
    for _ in range(2):  # the second run reads the sketches of the first
        found = {(r.period_start, r.severity): (r.findings, r.approx_advisories)
                 for r in jobs.advisory_count_rollups(spark, sf001, scratch_dir).collect()}
        assert found.keys() == exact.keys()
        assert all(found[k][0] == n and abs(found[k][1] - distinct) <= max(1, 0.05 * distinct) for k, (n, distinct) in exact.items())
