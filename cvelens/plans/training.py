"""Model training runs: fit, evaluate, save a versioned model set, record metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from cvelens.functions.columns import id_from
from cvelens.models.registry import save_model_set
from cvelens.models.risk import RiskForestParams, classification_metrics, cross_validate
from cvelens.models.training import (
    checked_rows, fit_anomaly_detector, fit_risk_model, labelled_rows, metrics_rows, new_model_version, split_rows,
    training_rows,
)
from cvelens.operators.features import model_features
from cvelens.session import materialize
from cvelens.sources.tables import TABLE_SCHEMAS, table_path

METRICS_COLUMNS = ["model_name", "model_version", "training_samples", "validation_samples",
                   "training_accuracy", "validation_accuracy", "precision_score", "recall_score",
                   "f1_score", "roc_auc"]


def append_metrics(metrics: DataFrame, out_store: str) -> None:
    """Append metrics rows to ``model_metrics`` with ids derived from name and version."""
    cols = [c.split(" ")[0] for c in TABLE_SCHEMAS["model_metrics"].split(", ")]
    rows = (metrics.withColumn("id", id_from("model_name", "model_version"))
            .withColumn("data_drift_score", F.lit(None).cast("decimal(5,4)"))
            .withColumn("concept_drift_detected", F.lit(None).cast("boolean"))
            .select(*cols))
    rows.write.mode("append").parquet(table_path(out_store, "model_metrics"))


def train_security_models(spark: SparkSession, scans: DataFrame, findings: DataFrame, out_store: str,
                          model_root: str, params: RiskForestParams | None = None,
                          now: dt.datetime | None = None, folds: int = 5, features: DataFrame | None = None):
    """Train both models on every stored scan, evaluate, save and record them.

    ``features`` are the scans' rows of ``build_scan_features`` when the caller has them already.
    Returns (metrics rows, detector, risk model, version).
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    rows = checked_rows(spark, training_rows(scans, findings) if features is None
                        else labelled_rows(model_features(features)))
    detector = fit_anomaly_detector(spark, rows)
    split = materialize(spark, split_rows(rows))
    risk = fit_risk_model(split, params)
    test_eval = classification_metrics(risk.score(split.filter(F.col("part") == "test")))
    train_eval = classification_metrics(risk.score(split.filter(F.col("part") == "train")))
    cv = cross_validate(split.filter(F.col("part") == "train"), params, folds)
    version = new_model_version(now)
    save_model_set(spark, model_root, version, detector, risk)
    metrics = metrics_rows(spark, version, detector, test_eval, train_eval, cv, risk.importances, now, params)
    append_metrics(metrics, out_store)
    return metrics.select(*METRICS_COLUMNS), detector, risk, version
