"""Request status, exploit scores, feature drift, ingestion and scoring with saved models."""

import os

import numpy as np
import pytest

from cvelens import jobs
from cvelens.functions.percentiles import exact_percentiles
from cvelens.operators import findings, upkeep
from cvelens.operators.features import STORED_FEATURES
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_jobs_equal_their_sql(spark, request, store):
    store = request.getfixturevalue(store)
    con = duck(store)
    assert_same_rows(jobs.scan_request_status(spark, store), con, upkeep.SCAN_REQUEST_STATUS_SQL)
    assert_same_rows(jobs.refresh_epss_scores(spark, store), con, upkeep.REFRESH_EPSS_SCORES_SQL)
    assert_same_rows(jobs.scan_findings(spark, store), con, findings.SCAN_FINDINGS_SQL)


def test_refreshed_findings_keep_their_other_columns(spark, tiny, scratch_dir):
    jobs.refresh_epss_scores(spark, tiny, scratch_dir)
    changed = ["epss_score", "epss_percentile", "epss_updated_at"]
    before = spark.read.parquet(f"{tiny}/vulnerabilities.parquet").drop(*changed)
    after = spark.read.parquet(f"{scratch_dir}/vulnerabilities.parquet").drop(*changed).select(*before.columns)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_feature_drift_equals_numpy(spark, tiny):
    got = {r.feature: r for r in jobs.feature_drift(spark, tiny).collect()}
    assert set(got) == set(STORED_FEATURES)
    times = spark.read.parquet(f"{tiny}/scan_results.parquet").selectExpr(
        "scan_id", "scan_timestamp > timestamp'2025-06-01 00:00:00Z' AS recent").filter("recent IS NOT NULL")
    rows = jobs.recent_features(spark, tiny, None).join(times, "scan_id").toPandas()
    for name in STORED_FEATURES:
        recent, base = (rows[rows.recent == part][name].dropna().to_numpy(float) for part in (True, False))
        at = np.union1d(recent, base)
        share = lambda x: np.searchsorted(np.sort(x), at, "right") / len(x)
        assert got[name].drift_score == pytest.approx(np.abs(share(recent) - share(base)).max())
        assert got[name].recent_mean == pytest.approx(recent.mean())


def test_ingestion_from_files_equals_the_table_and_adds_nothing_twice(spark, tiny, scratch_dir):
    reports = spark.read.parquet(f"{tiny}/scan_reports.parquet").limit(20).collect()
    os.mkdir(f"{scratch_dir}/reports")
    for r in reports:
        with open(f"{scratch_dir}/reports/{os.path.basename(r.report_path)}", "w", newline="") as f:
            f.write(r.report_json)
    out = f"{scratch_dir}/out"
    stored = jobs.ingest_scan_reports(spark, tiny, out)
    n = spark.read.parquet(f"{out}/vulnerabilities.parquet").count()
    assert n == stored.agg({"total_vulnerabilities": "sum"}).first()[0] == jobs.flatten_report_findings(spark, tiny).count()
    assert jobs.ingest_scan_reports(spark, tiny, out).count() == stored.count()
    assert spark.read.parquet(f"{out}/vulnerabilities.parquet").count() == n
    assert spark.read.parquet(f"{out}/scan_results.parquet").count() == stored.count()
    named = {os.path.basename(r.report_path) for r in reports}
    from_files = jobs.ingest_scan_reports(spark, tiny, f"{scratch_dir}/other", report_files=f"{scratch_dir}/reports")
    want = {tuple(r)[2:] for r in stored.collect() if os.path.basename(r.report_path) in named}
    assert {tuple(r)[2:] for r in from_files.collect()} == want


def test_saved_models_score_newer_scans_alike(spark, tiny, scratch_dir):
    first = jobs.score_with_saved_models(spark, tiny, out=scratch_dir)
    again = jobs.score_with_saved_models(spark, tiny, model_root=f"{scratch_dir}/models")
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    new = spark.read.parquet(f"{tiny}/scan_results.parquet").filter("scan_timestamp >= timestamp'2025-06-01 00:00:00Z'")
    assert first.count() == new.count() > 0


def test_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    data = np.column_stack([rng.normal(size=5000), rng.integers(0, 4, 5000), np.zeros(5000)])
    df = spark.createDataFrame([(*map(float, r), None) for r in data], "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    shares = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    got = exact_percentiles(df.repartition(7), ["a", "b", "c", "d"], shares)
    for k, name in enumerate("abc"):
        assert got[name] == pytest.approx(np.quantile(data[:, k], shares).tolist())
    assert got["d"] == [None] * 6
    assert exact_percentiles(df.limit(0), ["a"], [0.5]) == {"a": [None]}
