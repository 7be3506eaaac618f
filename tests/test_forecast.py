"""Forecasts of new critical findings, and features that are stored once and read back."""

import pytest

from cvelens import jobs
from cvelens.models import forecast
from cvelens.operators import features
from cvelens.sources.tables import ScanStore, read_table
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_outcomes_equal_their_sql(spark, request, store):
    store = request.getfixturevalue(store)
    s = ScanStore(spark, store)
    assert_same_rows(forecast.new_critical_outcomes(s.scans, s.findings), duck(store), forecast.NEW_CRITICAL_OUTCOMES_SQL)
    whole = forecast.next_scans(s.scans, bucket_hours=24 * 365).select("id", "next.id").toPandas()
    cut = forecast.next_scans(s.scans, bucket_hours=1, hot_rows=1).select("id", "next.id").toPandas()
    assert whole.set_axis(["a", "b"], axis=1).sort_values("a").reset_index(drop=True).equals(
        cut.set_axis(["a", "b"], axis=1).sort_values("a").reset_index(drop=True))


def test_forecasts_know_only_earlier_outcomes(spark, sf001):
    rows = jobs.forecast_new_criticals(spark, sf001).toPandas()
    outcomes = {r.id: r.next_ts for r in forecast.new_critical_outcomes(*(read_table(spark, sf001, n) for n in (
        "scan_results", "vulnerabilities"))).collect() if r.next_ts}
    assert rows.probability.dropna().between(0, 1).all() and rows.id.is_unique
    for r in rows.sample(40, random_state=1).itertuples():
        start = r.scan_timestamp.to_pydatetime().replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        assert r.trained_on == sum(t.replace(tzinfo=None) < start for t in outcomes.values())
    judged = rows.dropna(subset=["probability", "new_critical"])
    assert len(judged) > 300 and abs(judged.probability.mean() - judged.new_critical.astype(float).mean()) < 0.12
    hit, missed = (judged.probability[judged.new_critical == x].mean() for x in (True, False))
    assert hit > missed
