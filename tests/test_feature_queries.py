"""Feature-derived queries checked against brute-force computations."""

import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cvelens import jobs
from cvelens.operators import features as fe
from cvelens.operators.features import ANOMALY_INPUTS, STORED_FEATURES
from cvelens.sources.tables import ScanStore
from tests.oracle import duck


def _round(x, typ):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    if typ == "int":
        return int(x)
    scale = int(typ.split(",")[1].rstrip(")"))
    precision = int(typ.split("(")[1].split(",")[0])
    d = Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    return None if d.adjusted() >= precision - scale else d


@pytest.fixture(scope="module")
def brute_features(sf001):
    con = duck(sf001)
    sql = (f"SELECT f.*, s.id AS _id, s.scan_timestamp AS _ts FROM ({fe.BUILD_SCAN_FEATURES_SQL}) f "
           "JOIN scan_results s ON f.scan_id = s.scan_id")
    return con.sql(sql).df()


def test_recent_features_match_rounded_brute_force(spark, sf001, brute_features):
    pdf = brute_features.sort_values(["_ts", "_id"], ascending=[False, False], na_position="last").head(1000)
    want = {r.scan_id: tuple(_round(getattr(r, c), t) for c, t in STORED_FEATURES.items())
            for r in pdf.itertuples()}
    got = {r.scan_id: tuple((Decimal(r[c]) if r[c] is not None and not isinstance(r[c], int) else r[c])
                            for c in STORED_FEATURES)
           for r in jobs.recent_features(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], (k, got[k], want[k])


def test_feature_profile_matches_pandas_describe(spark, sf001):
    rows = jobs.recent_features(spark, sf001).toPandas()
    prof = {r.feature: r for r in jobs.feature_profile(spark, sf001).collect()}
    assert list(prof) == list(STORED_FEATURES)
    for c in STORED_FEATURES:
        d = rows[c].astype(float).describe()
        r = prof[c]
        assert r["count"] == d["count"]
        for ours, theirs in ((r.mean, d["mean"]), (r["std"], d["std"]), (r["min"], d["min"]),
                             (r.p25, d["25%"]), (r.p50, d["50%"]), (r.p75, d["75%"]), (r["max"], d["max"])):
            assert ours == pytest.approx(theirs)


def test_approx_quantiles_within_rank_error(spark, sf001):
    s = ScanStore(spark, sf001)
    values = fe.all_stored_features(s.scans, s.findings).select(*ANOMALY_INPUTS).toPandas().astype(float)
    for r in jobs.approx_feature_quantiles(spark, sf001).collect():
        col = values[r.feature].to_numpy()
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = np.quantile(col, max(q - 0.01, 0)), np.quantile(col, min(q + 0.01, 1))
            assert lo - 1e-9 <= v <= hi + 1e-9
        assert r.iqr == pytest.approx(r.p75 - r.p25)


def test_scan_recommendations_brute_force(spark, sf001):
    s = ScanStore(spark, sf001)
    feats = {r.scan_id: r for r in fe.all_stored_features(s.scans, s.findings).collect()}
    got = {r.prediction_id: r for r in jobs.scan_recommendations(spark, sf001).collect()}
    preds = [p for p in s.predictions.collect() if p.scan_id in feats]
    assert set(got) == {p.id for p in preds}
    for p in preds:
        f = feats[p.scan_id]
        want = []
        if p.is_anomaly:
            want.append("investigate_anomaly")
        if p.risk_score is not None and p.risk_score >= 80:
            want.append("remediate_24h")
        if f.critical_count > 0:
            want.append("patch_critical")
        if f.exploitable_count > 0:
            want.append("known_exploits")
        if f.vuln_growth_rate > Decimal("0.5"):
            want.append("review_growth")
        if f.avg_epss_score > Decimal("0.3"):
            want.append("order_by_epss")
        r = got[p.id]
        assert r.rules == (want or ["keep_monitoring"])
        growth = int((f.vuln_growth_rate * 100).quantize(Decimal(1), ROUND_HALF_EVEN))
        assert r.growth_percent == growth


def test_predict_scans_laws(spark, sf001):
    out = jobs.predict_scans(spark, sf001)
    rows = out.collect()
    assert len(rows) == ScanStore(spark, sf001).scans.count()
    order = ["total_vulnerabilities", "critical_count", "high_count", "vuln_per_package", "critical_ratio",
             "high_ratio", "avg_cvss_score", "max_cvss_score", "exploitable_count", "avg_epss_score",
             "high_epss_count", "vuln_growth_rate"]
    for r in rows:
        assert r.model_version == "v1.0"
        risk = float(r.risk_score)
        cat = r.risk_category
        assert cat == ("critical" if risk >= 80 else "high" if risk >= 60 else "medium" if risk >= 40
                       else "low") or abs(risk - round(risk)) < 0.01
        assert float(r.confidence_score) == pytest.approx(max(risk, 100 - risk) / 100, abs=1e-3)
        assert 0.5 <= float(r.anomaly_score) <= 0.7311
        top = r.top_contributing_features
        assert len(top) == 10 and len({t.feature for t in top}) == 10
        keys = [(-t.importance * abs(t.value), order.index(t.feature)) for t in top]
        assert keys == sorted(keys)
        assert r.recommendations


def test_predict_scans_appends_once(spark, tiny, scratch_dir):
    first = jobs.predict_scans(spark, tiny, scratch_dir)
    stored = spark.read.parquet(f"{scratch_dir}/ml_predictions.parquet")
    expected = first.filter(F.col("scan_id").isNotNull()).count()
    assert stored.count() == expected == stored.select("id").distinct().count()
    jobs.predict_scans(spark, tiny, scratch_dir).count()
    again = spark.read.parquet(f"{scratch_dir}/ml_predictions.parquet")
    assert again.count() == expected
    assert again.filter(F.col("model_version") != "v1.0").count() == 0


def test_read_table_binds_parameters(spark, sf001):
    df = jobs.read_table(spark, sf001, "vulnerabilities", "severity = :sev AND cvss_score >= :min",
                         {"sev": "CRITICAL", "min": 9.0}, ["id", "severity", "cvss_score"])
    rows = df.collect()
    assert rows and all(r.severity == "CRITICAL" and r.cvss_score >= 9 for r in rows)
    n = duck(sf001).sql("SELECT count(*) FROM vulnerabilities WHERE severity = 'CRITICAL' "
                        "AND cvss_score >= 9").fetchall()[0][0]
    assert len(rows) == n


def test_unprocessed_scans(spark, sf001, scratch_dir):
    from cvelens.plans.documents import unprocessed_scans
    s = ScanStore(spark, sf001)
    done = s.scans.filter(F.col("id") % 2 == 0).select("scan_id")
    left = unprocessed_scans(s.scans, done)
    assert left.count() == s.scans.filter(F.col("id") % 2 == 1).count()
