import os

import pytest

from cvelens.operators import features as fe
from cvelens.sources.tables import ScanStore
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("store_name", ["sf0.01", "odd"])
def test_scan_features_match_sql(spark, store_name):
    store = os.path.join(data_root(), store_name)
    s = ScanStore(spark, store)
    assert_same_rows(fe.scan_features(s.scans, s.findings), duck(store), fe.BUILD_SCAN_FEATURES_SQL)


@pytest.mark.parametrize("store_name", ["sf0.01", "odd"])
def test_scan_history_matches_sql(spark, store_name):
    store = os.path.join(data_root(), store_name)
    s = ScanStore(spark, store)
    assert_same_rows(fe.scan_history(s.scans), duck(store), fe.SCAN_HISTORY_SQL)


def test_small_buckets_give_the_same_history(spark, odd):
    s = ScanStore(spark, odd)
    a = fe.scan_histories(s.scans).select("id", "history")
    for hours in (24, 96, 720, 1080):
        b = fe.scan_histories(s.scans, bucket_hours=hours).select("id", "history")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("store_name", ["sf0.01", "odd"])
def test_cut_busy_buckets_give_the_same_history(spark, store_name):
    s = ScanStore(spark, os.path.join(data_root(), store_name))
    a = fe.scan_histories(s.scans).select("id", "history")
    # Every day holding more than one scan of a series is cut into one-second pieces.
    b = fe.scan_histories(s.scans, bucket_hours=24, hot_rows=1).select("id", "history")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
