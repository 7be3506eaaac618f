"""Day buckets and cut-offs are UTC whatever the session time zone."""

import pytest

from cvelens import jobs

DAY_JOBS = ["recent_activity", "vulnerability_trends", "vulnerability_statistics", "finding_age",
            "executive_summary", "riskiest_images", "build_scan_features", "finding_changes"]


@pytest.mark.parametrize("name", DAY_JOBS)
def test_same_result_in_another_session_zone(spark, odd, name):
    utc = getattr(jobs, name)(spark, odd).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = getattr(jobs, name)(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(str, utc)) == sorted(map(str, other))
