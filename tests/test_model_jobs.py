"""Model jobs end to end, checked against the laws their results must satisfy."""

import math
from collections import Counter, defaultdict

import pytest

from cvelens import jobs
from cvelens.operators.features import RISK_INPUTS


def test_stratified_split_job_sizes(spark, sf001):
    rows = jobs.stratified_split(spark, sf001).collect()
    n = len(rows)
    test = [r for r in rows if r.part == "test"]
    assert {r.part for r in rows} == {"train", "test"}
    assert len(test) == math.ceil(0.2 * n)
    per_label = Counter(r.risk_label for r in rows)
    test_per_label = Counter(r.risk_label for r in test)
    for label, count in per_label.items():
        assert abs(test_per_label[label] - 0.2 * count) <= 1
    again = {r.scan_id: r.part for r in jobs.stratified_split(spark, sf001).collect()}
    assert again == {r.scan_id: r.part for r in rows}


def test_score_risk_laws(spark, sf001):
    rows = jobs.score_risk(spark, sf001).collect()
    agree = 0
    for r in rows:
        assert 0 <= r.risk_score <= 100
        assert r.confidence_score == pytest.approx(max(r.risk_score, 100 - r.risk_score) / 100)
        agree += (r.risk_score >= 50) == (r.risk_label == 1)
    assert agree >= 0.95 * len(rows)


def test_risk_feature_importance_ranks(spark, tiny):
    rows = sorted(jobs.risk_feature_importance(spark, tiny).collect(), key=lambda r: r.rank)
    assert sorted(r.feature for r in rows) == sorted(RISK_INPUTS)
    assert [r.rank for r in rows] == list(range(1, 13))
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in rows)
    keys = [(-r.importance, RISK_INPUTS.index(r.feature)) for r in rows]
    assert keys == sorted(keys)
    assert [r.top5 for r in rows] == [True] * 5 + [False] * 7


def test_cross_validation_accuracy(spark, sf001):
    row = jobs.cross_validate_risk_model(spark, sf001).collect()
    assert len(row) == 1 and row[0].folds == 5
    assert 0.9 <= row[0].mean_accuracy <= 1 and 0 <= row[0].std_accuracy <= 1


def test_mean_time_to_remediate_aggregates_remediation_times(spark, odd):
    days = defaultdict(list)
    for r in jobs.remediation_times(spark, odd).collect():
        days[r.severity].append(r.days_open)
    got = {r.severity: r for r in jobs.mean_time_to_remediate(spark, odd).collect()}
    assert set(got) == set(days)
    for severity, values in days.items():
        values.sort()
        row = got[severity]
        assert row.resolved == len(values)
        assert row.mean_days_open == pytest.approx(sum(values) / len(values))
        # Smallest value with at least the given share of values at or below it.
        for share, value in ((0.5, row.median_days_open), (0.9, row.p90_days_open)):
            assert value == values[max(math.ceil(share * len(values)) - 1, 0)]
