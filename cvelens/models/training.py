"""Training, scoring and prediction with the anomaly detector and the risk forest.

Training rows are every stored scan's features with stored rounding and NULLs
as 0, plus the rule-based label.  They are checkpointed once to the shared
checkpoint folder, because every later step (quartiles, forest pool, label
counts, fits, evaluation) reads them again.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from cvelens.functions.columns import risk_category, round_half_up
from cvelens.functions.percentiles import exact_percentiles
from cvelens.models.isolation_forest import IsolationForestModel, fit_isolation_forest
from cvelens.models.risk import RiskForestParams, feature_importances, fit_risk_forest, score_risk_forest
from cvelens.models.scaling import RobustScaler, fit_robust_scaler, variance_importance
from cvelens.models.split import stratified_split
from cvelens.operators.features import ANOMALY_INPUTS, RISK_INPUTS, all_stored_features
from cvelens.operators.rules import label_expr, recommendation_codes
from cvelens.session import materialize

MIN_TRAINING_ROWS = 10
CONTAMINATION = 0.1
PREDICTION_MODEL_VERSION = "v1.0"
TOP_FEATURES = 10


def training_rows(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Stored-rounding features of every scan (NULL as 0) with ``risk_label``."""
    return labelled_rows(all_stored_features(scans, findings))


def labelled_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn("risk_label", label_expr())


def checked_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    rows = materialize(spark, rows)
    if rows.count() < MIN_TRAINING_ROWS:
        raise ValueError(f"at least {MIN_TRAINING_ROWS} scans with features are needed to train")
    return rows


@dataclass
class AnomalyDetector:
    scaler: RobustScaler
    forest: IsolationForestModel
    threshold: float
    training_rows: int = 0
    flagged: int = 0
    importances: list[float] = field(default_factory=list)

    def raw_scores(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        scaled = [((F.col(c).cast("double") - F.lit(m)) / F.lit(s))
                  for c, m, s in zip(self.scaler.features, self.scaler.medians, self.scaler.scales)]
        return rows.withColumn("raw_score", self.forest.raw_score_column(spark, scaled))

    def score(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """Add raw_score, anomaly_score (1/(1+exp(raw))), threshold and is_anomaly."""
        return (self.raw_scores(spark, rows)
                .withColumn("anomaly_score", 1.0 / (1.0 + F.exp("raw_score")))
                .withColumn("threshold", F.lit(self.threshold))
                .withColumn("is_anomaly", F.col("raw_score") < F.lit(self.threshold)))


def fit_anomaly_detector(spark: SparkSession, rows: DataFrame, n_trees: int = 200,
                         max_samples: int = 256, seed: int = 42, contamination: float = CONTAMINATION) -> AnomalyDetector:
    """Fit the robust scaler and the isolation forest on all training rows."""
    scaler = fit_robust_scaler(rows, ANOMALY_INPUTS)
    scaled = scaler.transform(rows.select("id", *ANOMALY_INPUTS))
    forest = fit_isolation_forest(spark, scaled, ANOMALY_INPUTS, "id", n_trees, max_samples, seed)
    detector = AnomalyDetector(scaler, forest, 0.0)
    raw = materialize(spark, detector.raw_scores(spark, rows.select(*ANOMALY_INPUTS)).select("raw_score"))
    detector.threshold = exact_percentiles(raw, ["raw_score"], [contamination])["raw_score"][0]
    forest.threshold = detector.threshold
    detector.training_rows, detector.flagged = raw.agg(
        F.count(F.lit(1)), F.count_if(F.col("raw_score") < F.lit(detector.threshold))).first()
    detector.importances = variance_importance(scaled, ANOMALY_INPUTS)
    return detector


def anomaly_fit_report(spark: SparkSession, detector: AnomalyDetector) -> DataFrame:
    """One row per anomaly input: position, median, IQR and variance importance."""
    s = detector.scaler
    data = [(f, i + 1, s.medians[i], s.iqrs[i], detector.importances[i]) for i, f in enumerate(s.features)]
    return spark.createDataFrame(data, "feature STRING, position INT, median DOUBLE, iqr DOUBLE, "
                                       "importance DOUBLE")


@dataclass
class RiskModel:
    forest: object
    importances: list[tuple[str, float, int]]

    def score(self, rows: DataFrame) -> DataFrame:
        return score_risk_forest(self.forest, rows)


def split_rows(rows: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Stratified 80/20 split keyed by the unique header id."""
    return stratified_split(rows, "risk_label", "id", test_share, seed)


def fit_risk_model(split: DataFrame, params: RiskForestParams | None = None) -> RiskModel:
    model = fit_risk_forest(split.filter(F.col("part") == "train"), params)
    return RiskModel(model, feature_importances(model))


def top_features_column(importances: list[tuple[str, float, int]], inputs: list[str] = RISK_INPUTS):
    """The top inputs by importance x |value|, ties by input order, as (feature, importance, value)."""
    imp = {name: value for name, value, _ in importances}
    items = F.array(*[
        F.struct((-F.lit(imp[c]) * F.abs(F.col(c).cast("double"))).alias("key"), F.lit(i).alias("pos"),
                 F.lit(c).alias("feature"), F.lit(imp[c]).alias("importance"),
                 F.col(c).cast("double").alias("value"))
        for i, c in enumerate(inputs)])
    top = F.slice(F.array_sort(items), 1, TOP_FEATURES)
    return F.transform(top, lambda e: F.struct(e["feature"].alias("feature"),
                                                e["importance"].alias("importance"),
                                                e["value"].alias("value")))


def predict(spark: SparkSession, detector: AnomalyDetector, risk: RiskModel, rows: DataFrame,
            model_version: str = PREDICTION_MODEL_VERSION, extra: tuple = ()) -> DataFrame:
    """Full prediction rows: flag, scores, category, confidence, top inputs, recommendations.

    ``extra`` names further columns of ``rows`` to keep.
    """
    scored = risk.score(detector.score(spark, rows))
    return scored.select(
        "scan_id", F.lit(model_version).alias("model_version"), "is_anomaly",
        F.col("anomaly_score").cast("decimal(5,4)").alias("anomaly_score"),
        round_half_up("risk_score", 2, 5).alias("risk_score"),
        risk_category("risk_score").alias("risk_category"),
        F.col("confidence_score").cast("decimal(5,4)").alias("confidence_score"),
        top_features_column(risk.importances).alias("top_contributing_features"),
        recommendation_codes("is_anomaly", "risk_score", "critical_count", "exploitable_count",
                             "vuln_growth_rate", "avg_epss_score").alias("recommendations"),
        F.col("raw_score"), F.col("risk_score").alias("risk_score_unrounded"),
        "critical_count", "high_count", "exploitable_count", "vuln_growth_rate", *extra)


def new_model_version(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return "v" + now.strftime("%Y%m%dT%H%M%S")


def metrics_rows(spark: SparkSession, version: str, detector: AnomalyDetector, risk_eval: dict,
                 train_eval: dict, cv: tuple[float, float, list[float]], importances, timestamp,
                 params: RiskForestParams | None = None, contamination: float = CONTAMINATION) -> DataFrame:
    """One ``model_metrics`` row per model, with the parameters it was trained with and extras as JSON."""
    params = params or RiskForestParams()
    def dec(x):
        return None if x is None else round(float(x), 4)
    anomaly_json = json.dumps({"n_estimators": detector.forest.n_trees, "contamination": contamination,
                               "max_samples": detector.forest.psi, "threshold": detector.threshold,
                               "flagged": detector.flagged,
                               "flagged_share": detector.flagged / max(detector.training_rows, 1),
                               "n_features": len(ANOMALY_INPUTS)})
    top5 = [name for name, _, rank in sorted(importances, key=lambda t: t[2]) if rank <= 5]
    risk_json = json.dumps({"n_estimators": params.num_trees, "max_depth": params.max_depth, "cv_folds": len(cv[2]),
                            "cv_mean_accuracy": cv[0], "cv_std_accuracy": cv[1], "top_features": top5})
    rows = [
        ("anomaly_detector", version, detector.training_rows, None, None, None, None, None, None, None,
         anomaly_json),
        ("risk_scorer", version, train_eval["samples"], risk_eval["samples"], dec(train_eval["accuracy"]),
         dec(risk_eval["accuracy"]), dec(risk_eval["precision"]), dec(risk_eval["recall"]),
         dec(risk_eval["f1"]), dec(risk_eval["roc_auc"]), risk_json),
    ]
    schema = ("model_name STRING, model_version STRING, training_samples INT, validation_samples INT, "
              "training_accuracy DOUBLE, validation_accuracy DOUBLE, precision_score DOUBLE, "
              "recall_score DOUBLE, f1_score DOUBLE, roc_auc DOUBLE, metrics_json STRING")
    df = spark.createDataFrame(rows, schema)
    for c in ("training_accuracy", "validation_accuracy", "precision_score", "recall_score", "f1_score",
              "roc_auc"):
        df = df.withColumn(c, F.col(c).cast("decimal(5,4)"))
    return df.withColumn("metric_timestamp", F.lit(timestamp).cast("timestamp"))
