"""Every job runs on a store whose tables exist but are empty (a new deployment)."""

import pytest

from cvelens import jobs
from cvelens.__main__ import job_names
from cvelens.sources.tables import TABLE_SCHEMAS, table_path

NEEDS_TRAINING_ROWS = {"fit_anomaly_detector", "score_anomalies", "score_risk", "risk_feature_importance",
                       "cross_validate_risk_model", "predict_scans", "train_security_models",
                       "score_with_saved_models"}


@pytest.fixture(scope="module")
def empty_store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-store"))
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("name", [n for n in job_names() if n not in NEEDS_TRAINING_ROWS])
def test_job_runs_on_empty_tables(spark, empty_store, name):
    assert getattr(jobs, name)(spark, empty_store).count() >= 0


@pytest.mark.parametrize("name", sorted(NEEDS_TRAINING_ROWS))
def test_training_needs_rows(spark, empty_store, name):
    with pytest.raises(ValueError, match="at least 10"):
        getattr(jobs, name)(spark, empty_store).count()
