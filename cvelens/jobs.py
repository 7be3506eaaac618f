"""Runnable jobs: each takes a session and the folder of a table store.

These are the entry points a scheduler or notebook calls.  Each reads the
tables it needs from ``store`` (one ``<table>.parquet`` dataset per table),
calls the DataFrame operator that does the work, and returns the result
lazily.  Jobs that write take an explicit output folder, or a fresh folder
below the cluster's ``spark.checkpoint.dir`` when none is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from cvelens.operators import features as fe
from cvelens.operators import findings as fo
from cvelens.operators import fleet as fl
from cvelens.operators import quality as qu
from cvelens.operators import reporting as ro
from cvelens.operators import rules as ru
from cvelens.operators import statistics as st
from cvelens.operators import upgrades as ug
from cvelens.operators import upkeep as up
from cvelens.models import forecast, risk, split
from cvelens.models.registry import latest_version, load_model_set
from cvelens.models import training as tr
from cvelens.plans import advisory_sketches, alert_upkeep, documents, maintenance, scoring
from cvelens.plans import statistics_store as stats_store
from cvelens.plans import training as pt
from cvelens.streaming import incidents
from cvelens.streaming import scoring as streaming
from cvelens.session import as_utc, materialize, new_work_dir
from cvelens.sources import reports as rp
from cvelens.sources.tables import ScanStore, read_filtered, read_table_or_empty, table_path


def _store(spark: SparkSession, store: str) -> ScanStore:
    return ScanStore(spark, store)


# Findings -----------------------------------------------------------------

def flag_fix_available(spark: SparkSession, store: str) -> DataFrame:
    """Per finding, whether a fixed version is published."""
    return fo.flag_fix_available(_store(spark, store).findings)


def finding_age(spark: SparkSession, store: str, as_of=None) -> DataFrame:
    """Per finding, calendar days from publication to ``as_of`` (UTC dates)."""
    return fo.finding_age(_store(spark, store).findings, as_of)


def priority_score(spark: SparkSession, store: str) -> DataFrame:
    """Remediation priority (0-100, exact decimal) of every finding."""
    return fo.priority_scores(_store(spark, store).findings)


def prioritized_vulnerabilities(spark: SparkSession, store: str, as_of=None) -> DataFrame:
    """Findings of completed scans with image, fix flag, priority and age: what to fix first."""
    s = _store(spark, store)
    return fo.prioritized_vulnerabilities(s.findings, s.scans, as_of)


def high_risk_vulnerabilities(spark: SparkSession, store: str) -> DataFrame:
    """Critical/high, exploitable or likely-exploited findings with image, scan time and risk."""
    s = _store(spark, store)
    return fo.high_risk_vulnerabilities(s.findings, s.scans, s.predictions)


def filter_findings(spark: SparkSession, store: str, severities=("CRITICAL", "HIGH")) -> DataFrame:
    """Findings of the chosen severities (default critical and high)."""
    return fo.filter_findings(_store(spark, store).findings, severities)


def findings_by_severity(spark: SparkSession, store: str) -> DataFrame:
    """Each scan's findings in detail-view order with their position."""
    return fo.findings_by_severity(_store(spark, store).findings)


def findings_by_cvss(spark: SparkSession, store: str) -> DataFrame:
    """Each scan's findings by CVSS, highest first, unscored first."""
    return fo.findings_by_cvss(_store(spark, store).findings)


def scan_findings(spark: SparkSession, store: str, scan_ids: list[str] | None = None) -> DataFrame:
    """Findings of the chosen scans, most severe first; by default of the newest scan."""
    s = _store(spark, store)
    if scan_ids is None:
        scan_ids = [r.scan_id for r in ro.newest_scans(s.scans, 1).collect()]
    return fo.scan_findings(s.findings, scan_ids)


def refresh_epss_scores(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Write the findings with up-to-date exploit probabilities to ``out``; returns the new values."""
    s = _store(spark, store)
    out = out or new_work_dir(spark, "epss")
    up.refresh_epss_scores(s.findings, s.scans).write.parquet(table_path(out, "vulnerabilities"))
    return _store(spark, out).findings.select("id", "cve_id", "epss_score", "epss_percentile", "epss_updated_at")


# Scans, predictions and alerts ----------------------------------------------

def current_predictions(spark: SparkSession, store: str) -> DataFrame:
    """The latest prediction of every scored scan, so re-runs do not inflate reports."""
    return ro.current_predictions(_store(spark, store).predictions)


def latest_scans(spark: SparkSession, store: str) -> DataFrame:
    """The newest scan of every image and tag with its latest prediction."""
    s = _store(spark, store)
    return ro.latest_scans(s.scans, s.predictions)


def newest_scans(spark: SparkSession, store: str, n: int | None = 10) -> DataFrame:
    """The newest ``n`` scan headers, or all of them."""
    return ro.newest_scans(_store(spark, store).scans, n)


def recent_scans(spark: SparkSession, store: str, limit: int | None = 10) -> DataFrame:
    """The newest scan rows with their predictions (overview list)."""
    s = _store(spark, store)
    return ro.recent_scans(s.scans, s.predictions, limit)


def recent_predictions(spark: SparkSession, store: str, limit: int | None = 10) -> DataFrame:
    """The newest predictions of known scans with image name and finding total."""
    s = _store(spark, store)
    return ro.recent_predictions(s.predictions, s.scans, limit)


def active_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Open or acknowledged alerts with the image, tag and time of their scan."""
    s = _store(spark, store)
    return ro.active_alerts(s.alerts, s.scans)


def recent_active_alerts(spark: SparkSession, store: str, limit: int | None = 20) -> DataFrame:
    """The newest open or acknowledged alerts (overview list)."""
    return ro.recent_active_alerts(_store(spark, store).alerts, limit)


def open_critical_alerts(spark: SparkSession, store: str, limit: int = 10) -> DataFrame:
    """The newest open alerts of critical or high severity (security report)."""
    return ro.open_critical_alerts(_store(spark, store).alerts, limit)


def filter_alerts(spark: SparkSession, store: str, statuses=ro.ACTIVE_STATUSES, types=None) -> DataFrame:
    """Alerts of the chosen statuses and types."""
    return ro.filter_alerts(_store(spark, store).alerts, statuses, types)


def riskiest_images(spark: SparkSession, store: str, as_of=None, limit: int = 10) -> DataFrame:
    """The highest-risk scans of the last 30 days (security report)."""
    s = _store(spark, store)
    return ro.riskiest_images(s.scans, s.predictions, as_of, limit=limit)


def executive_summary(spark: SparkSession, store: str, as_of=None) -> DataFrame:
    """One-row summary of the last 30 days: images, scans, findings, criticals, mean risk."""
    s = _store(spark, store)
    return ro.executive_summary(s.scans, s.predictions, as_of)


def vulnerability_trends(spark: SparkSession, store: str, as_of=None, days: int = 30) -> DataFrame:
    """Daily mean findings per scan over the last ``days`` days (trend chart)."""
    return ro.vulnerability_trends(_store(spark, store).scans, as_of, days)


def quick_stats(spark: SparkSession, store: str, scan_limit: int = 100, alert_limit: int = 20) -> DataFrame:
    """Side-panel figures over the newest scans and alerts."""
    s = _store(spark, store)
    return ro.quick_stats(s.scans, s.predictions, s.alerts, scan_limit, alert_limit)


def overview_kpis(spark: SparkSession, store: str, limit: int = 50) -> DataFrame:
    """Findings, criticals, anomalies and mean risk over the newest scan rows."""
    s = _store(spark, store)
    return ro.overview_kpis(s.scans, s.predictions, limit)


def severity_distribution(spark: SparkSession, store: str, as_of=None, limit: int = 200,
                          days: int = 30) -> DataFrame:
    """Finding counts by severity over the newest scans of the time range."""
    s = _store(spark, store)
    return ro.severity_distribution(s.scans, s.predictions, as_of, limit, days)


def risk_category_distribution(spark: SparkSession, store: str, as_of=None, limit: int = 200,
                               days: int = 30) -> DataFrame:
    """Scored rows per risk category over the newest scans of the time range."""
    s = _store(spark, store)
    return ro.risk_category_distribution(s.scans, s.predictions, as_of, limit, days)


def vulnerability_timeline(spark: SparkSession, store: str, as_of=None, limit: int = 200,
                           days: int = 30) -> DataFrame:
    """Daily sums of total, critical and high findings over the newest scans of the time range."""
    s = _store(spark, store)
    return ro.vulnerability_timeline(s.scans, s.predictions, as_of, limit, days)


def scan_statistics(spark: SparkSession, store: str) -> DataFrame:
    """Whole-table scan figures."""
    return ro.scan_statistics(_store(spark, store).scans)


def prediction_statistics(spark: SparkSession, store: str) -> DataFrame:
    """Whole-table prediction figures."""
    return ro.prediction_statistics(_store(spark, store).predictions)


def alert_statistics(spark: SparkSession, store: str) -> DataFrame:
    """Whole-table alert figures."""
    return ro.alert_statistics(_store(spark, store).alerts)


def recent_activity(spark: SparkSession, store: str, as_of=None) -> DataFrame:
    """Scans per day over the last week."""
    return ro.recent_activity(_store(spark, store).scans, as_of)


def model_performance_summary(spark: SparkSession, store: str) -> DataFrame:
    """Per model name and version: last evaluation, mean accuracy and F1, evaluations."""
    return ro.model_performance_summary(_store(spark, store).metrics)


def table_counts(spark: SparkSession, store: str) -> DataFrame:
    """Row counts of the stored tables: is there data to report on or train with?"""
    s = _store(spark, store)
    return ro.table_counts({name: s.table(name) for name in
                            ("scan_results", "vulnerabilities", "ml_predictions",
                             "security_alerts", "model_metrics")})


def scan_details(spark: SparkSession, store: str, scan_ids=None) -> DataFrame:
    """Header and prediction rows of the chosen scans.

    Without ``scan_ids`` it details the scans of the newest ten headers, as the
    detail screen opens on the scan list.
    """
    s = _store(spark, store)
    if scan_ids is None:
        scan_ids = [r.scan_id for r in ro.newest_scans(
            s.scans.filter("scan_id IS NOT NULL"), 10).select("scan_id").collect()]
    return ro.scan_details(s.scans, s.predictions, scan_ids)


def release_gate(spark: SparkSession, store: str) -> DataFrame:
    """Per scan, pass or block for pushing the image: any finding blocks it."""
    return ro.release_gate(_store(spark, store).scans)


def split_image_refs(spark: SparkSession, store: str) -> DataFrame:
    """Requested image references split into name and tag (tag defaults to latest)."""
    return ro.split_image_refs(_store(spark, store).requests)


def read_table(spark: SparkSession, store: str, name: str = "scan_results", where: str | None = None,
               args: dict | None = None, columns: list[str] | None = None) -> DataFrame:
    """Read a stored table with a caller's filter and bound parameters; every row without a filter."""
    return read_filtered(spark, store, name, where, args, columns)


def scan_request_status(spark: SparkSession, store: str) -> DataFrame:
    """For every requested image, the first scan that answered and how long it took."""
    s = _store(spark, store)
    return up.scan_request_status(s.requests, s.scans)


# Ingestion ------------------------------------------------------------------

def flatten_report_findings(spark: SparkSession, store: str) -> DataFrame:
    """Every finding of every accepted raw report as one typed row."""
    s = _store(spark, store)
    return rp.flatten_report_findings(s.manifest, s.reports)


def ingest_scan_reports(spark: SparkSession, store: str, out: str | None = None,
                        report_files: str | None = None) -> DataFrame:
    """Store delivered reports as scan headers with their findings; returns the headers.

    ``report_files`` names a folder of JSON report files to read instead of the
    scan_reports table; a file belongs to the manifest row of the same file name.
    """
    s = _store(spark, store)
    reports = s.reports if report_files is None else rp.match_files(rp.read_report_files(spark, report_files), s.manifest)
    return scoring.ingest_scan_reports(spark, s.manifest, reports, out or new_work_dir(spark, "ingested"))


def rejected_reports(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """The quarantine list: delivered reports or manifest rows that cannot be ingested, with the reason.

    Each rejected report's text and reason are also kept once in the
    quarantine table of ``out`` (by default a fresh folder).
    """
    s = _store(spark, store)
    out = out or new_work_dir(spark, "quarantine")
    rejected = materialize(spark, rp.rejected_reports(s.manifest, s.reports, keep_text=True))
    scoring.append_quarantine(spark, rejected, out)
    return rejected.select("report_path", "reason")


# Features -------------------------------------------------------------------

def build_scan_features(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """The 30 model features of every stored scan (flagship job).

    Features are computed for scans that have none stored (in ``store`` or
    ``out``) and appended to the ml_features of ``out``, by default a fresh folder:
    the 17 stored features rounded to their decimal types, all 30 as JSON text,
    and the feature timestamp.  All others are read back.
    """
    s = _store(spark, store)
    out = out or new_work_dir(spark, "features")
    scoring.backfill_features(spark, s.scans, [store, out], None, out)
    return scoring.kept_features(spark, s.scans, s.findings, [store, out])


def scan_history(spark: SparkSession, store: str) -> DataFrame:
    """Per scan, the earlier scans of its image and tag within 30 days that trends compare against."""
    return fe.scan_history(_store(spark, store).scans)


def recent_features(spark: SparkSession, store: str, limit: int | None = 1000) -> DataFrame:
    """The 17 stored features of the newest ``limit`` scans, rounded to their stored types."""
    s = _store(spark, store)
    return fe.recent_features(s.scans, s.findings, limit)


def feature_profile(spark: SparkSession, store: str, limit: int | None = 1000) -> DataFrame:
    """count, mean, std, min, quartiles and max of each stored feature over the recent rows."""
    s = _store(spark, store)
    return fe.feature_profile(s.scans, s.findings, limit)


def approx_feature_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """Approximate quartiles and IQR of the anomaly inputs over every scan."""
    s = _store(spark, store)
    return fe.approx_feature_quantiles(s.scans, s.findings)


def feature_drift(spark: SparkSession, store: str, as_of=None, days: int = 30) -> DataFrame:
    """Per feature, how far recent scans have moved from the earlier ones: is it time to retrain?"""
    s = _store(spark, store)
    return up.feature_drift(s.scans, s.findings, as_of, days)


# Fleet posture and statistics -------------------------------------------------

def fleet_cve_exposure(spark: SparkSession, store: str) -> DataFrame:
    """Per advisory, how much of the current fleet it affects."""
    s = _store(spark, store)
    return fl.fleet_cve_exposure(s.scans, s.findings)


def fix_backlog_by_package(spark: SparkSession, store: str) -> DataFrame:
    """Per package, open advisories in the current fleet and how many have a fix."""
    s = _store(spark, store)
    return fl.fix_backlog_by_package(s.scans, s.findings)


def exploitable_without_fix(spark: SparkSession, store: str) -> DataFrame:
    """Current-fleet findings with a known exploit and no fix: mitigate rather than patch."""
    s = _store(spark, store)
    return fl.exploitable_without_fix(s.scans, s.findings)


def latest_image_posture(spark: SparkSession, store: str) -> DataFrame:
    """One posture line per image and tag from its newest scan."""
    s = _store(spark, store)
    return fl.latest_image_posture(s.scans, s.findings, s.predictions)


def finding_changes(spark: SparkSession, store: str) -> DataFrame:
    """Findings new since, or resolved since, the previous scan of the same image and tag."""
    s = _store(spark, store)
    return fl.finding_changes(s.scans, s.findings)


def finding_lifetimes(spark: SparkSession, store: str) -> DataFrame:
    """Per image, tag, advisory and package: first and last sighting, scans seen, still open."""
    s = _store(spark, store)
    return fl.finding_lifetimes(s.scans, s.findings)


def vulnerability_statistics(spark: SparkSession, store: str, as_of=None) -> DataFrame:
    """Daily vulnerability statistics of the last 90 days of scans."""
    s = _store(spark, store)
    return st.vulnerability_statistics(s.scans, s.findings, as_of)


def approx_daily_unique_cves(spark: SparkSession, store: str, as_of=None) -> DataFrame:
    """Per scan day of the last 90 days: findings and an approximate distinct advisory count."""
    s = _store(spark, store)
    return st.approx_daily_unique_cves(s.scans, s.findings, as_of)


# Rules and quality ------------------------------------------------------------

def risk_label(spark: SparkSession, store: str) -> DataFrame:
    """Per scan, the rule-based high-risk label the risk model learns."""
    s = _store(spark, store)
    return ru.risk_label(s.scans, s.findings)


def scan_recommendations(spark: SparkSession, store: str) -> DataFrame:
    """Per stored prediction, the ordered recommendation codes its flag, risk and features trigger."""
    s = _store(spark, store)
    return ru.scan_recommendations(s.predictions, s.scans, s.findings)


def generate_alerts(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Per stored prediction, the alerts its three rules fire.

    The alerts are also appended to the security_alerts of ``out`` (by default
    a fresh folder) with ids from scan, model version and type and the
    recommendations as actions; a rerun adds nothing.
    """
    s = _store(spark, store)
    out = out or new_work_dir(spark, "alerts")
    scoring.store_alerts(spark, s.predictions, s.scans, s.findings, [store, out], out)
    return ru.generate_alerts(s.predictions, s.scans, s.findings)


def validate_tables(spark: SparkSession, store: str) -> DataFrame:
    """Stored rows that break the declared constraints, one row per violation."""
    s = _store(spark, store)
    return qu.validate_tables({name: s.table(name) for name in
                               ("scan_results", "vulnerabilities", "ml_predictions",
                                "security_alerts", "model_metrics")})


# Models -----------------------------------------------------------------------

def _training_rows(spark: SparkSession, store: str):
    s = _store(spark, store)
    return tr.checked_rows(spark, tr.training_rows(s.scans, s.findings))


def stratified_split(spark: SparkSession, store: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Every scan's label with its 80/20 stratified train/test part."""
    s = _store(spark, store)
    labelled = ru.risk_label(s.scans, s.findings, keep_id=True)
    return split.stratified_split(labelled, "risk_label", "id", test_share, seed).select(
        "scan_id", "risk_label", "part")


def fit_anomaly_detector(spark: SparkSession, store: str, model_dir: str | None = None) -> DataFrame:
    """Fit scaler and forest on every scan; save them; report scaling and importance."""
    detector = tr.fit_anomaly_detector(spark, _training_rows(spark, store))
    model_dir = model_dir or new_work_dir(spark, "anomaly-model")
    spark.createDataFrame(detector.scaler.to_pandas()).write.parquet(f"{model_dir}/scaler")
    spark.createDataFrame(detector.forest.nodes).write.parquet(f"{model_dir}/forest")
    spark.createDataFrame(
        [(detector.training_rows, len(detector.scaler.features), detector.flagged,
          detector.flagged / max(detector.training_rows, 1), detector.threshold, detector.forest.psi)],
        "training_rows LONG, features INT, flagged LONG, flagged_share DOUBLE, threshold DOUBLE, psi INT",
    ).write.parquet(f"{model_dir}/summary")
    return tr.anomaly_fit_report(spark, detector)


def score_anomalies(spark: SparkSession, store: str) -> DataFrame:
    """Isolation-forest raw score, 0-1 anomaly score and flag of every scan."""
    rows = _training_rows(spark, store)
    detector = tr.fit_anomaly_detector(spark, rows)
    return detector.score(spark, rows).select("scan_id", "raw_score", "anomaly_score", "threshold",
                                              "is_anomaly")


def _risk(spark: SparkSession, store: str, params=None):
    rows = _training_rows(spark, store)
    parts = materialize(spark, tr.split_rows(rows))
    return rows, parts, tr.fit_risk_model(parts, params)


def score_risk(spark: SparkSession, store: str) -> DataFrame:
    """Risk score (0-100) and confidence of every scan from the random-forest classifier."""
    rows, _, model = _risk(spark, store)
    return model.score(rows).select("scan_id", "risk_label", "risk_score", "confidence_score")


def risk_feature_importance(spark: SparkSession, store: str) -> DataFrame:
    """Impurity importance of each risk-model input, ranked, top five marked."""
    _, _, model = _risk(spark, store)
    data = [(name, imp, rank, rank <= 5) for name, imp, rank in model.importances]
    return spark.createDataFrame(data, "feature STRING, importance DOUBLE, rank INT, top5 BOOLEAN")


def cross_validate_risk_model(spark: SparkSession, store: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated accuracy (mean and std) of the risk classifier."""
    parts = materialize(spark, tr.split_rows(_training_rows(spark, store)))
    mean, std, _ = risk.cross_validate(parts.filter("part = 'train'"), None, folds)
    return spark.createDataFrame([(folds, mean, std)], "folds INT, mean_accuracy DOUBLE, std_accuracy DOUBLE")


def predict_scans(spark: SparkSession, store: str, out: str | None = None, now=None,
                  model_root: str | None = None) -> DataFrame:
    """Full prediction row for every stored scan, also appended to ``out``'s ml_predictions.

    The models are the latest set published under ``model_root`` when there
    is one (as saved by ``train_security_models``), otherwise both are fitted
    on the stored scans.  Stored rows get an id per scan and model version;
    ids already in ``store`` or ``out`` are skipped, so rerunning with the
    same models adds nothing.
    """
    rows = _training_rows(spark, store)
    if model_root is not None and latest_version(spark, model_root) is not None:
        detector, model, _ = load_model_set(spark, model_root)
    else:
        detector = tr.fit_anomaly_detector(spark, rows)
        model = tr.fit_risk_model(materialize(spark, tr.split_rows(rows)))
    pred = materialize(spark, tr.predict(spark, detector, model, rows).select(
        "scan_id", "model_version", "is_anomaly", "anomaly_score", "risk_score", "risk_category",
        "confidence_score", "top_contributing_features", "recommendations"))
    out = out or new_work_dir(spark, "predictions")
    when = as_utc(now) if now else dt.datetime.now(dt.timezone.utc)
    scoring.append_predictions(spark, pred, [store, out], out, when)
    return pred


def score_with_saved_models(spark: SparkSession, store: str, model_root: str | None = None,
                            cutoff=dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc), out: str | None = None) -> DataFrame:
    """Score the scans since ``cutoff`` with saved models, next to the label the risk model learns.

    Without ``model_root``, a set is trained on the scans before ``cutoff`` and saved under ``out``/models.
    """
    s, since = _store(spark, store), F.lit(as_utc(cutoff)).cast("timestamp")
    if model_root is None:
        out = out or new_work_dir(spark, "training")
        model_root = f"{out}/models"
        pt.train_security_models(spark, s.scans.filter(F.col("scan_timestamp") < since), s.findings, out, model_root)
    detector, model, _ = load_model_set(spark, model_root)
    rows = tr.training_rows(s.scans, s.findings).filter(F.col("scan_timestamp") >= since)
    return tr.predict(spark, detector, model, rows, extra=("risk_label",)).select(
        "scan_id", "is_anomaly", "anomaly_score", "risk_score", "risk_category", "confidence_score", "risk_label")


def train_security_models(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Train, evaluate and save both models; metrics rows go to ``out``'s model_metrics."""
    s = _store(spark, store)
    out = out or new_work_dir(spark, "training")
    metrics, _, _, _ = pt.train_security_models(spark, s.scans, s.findings, out, f"{out}/models")
    return metrics


# Pipelines, storage and exports ------------------------------------------------

def score_new_scans(spark: SparkSession, store: str, out: str | None = None,
                    model_root: str | None = None) -> DataFrame:
    """Batch scoring run over the delivered reports; new rows are appended to ``out``.

    Uses the latest model set under ``model_root`` (default ``out``/models), trained first if there is none.
    """
    out = out or new_work_dir(spark, "scoring")
    return scoring.score_new_scans(spark, store, out, model_root)


def stream_scan_scoring(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Streaming scoring run (process everything delivered, then stop)."""
    out = out or new_work_dir(spark, "stream-scoring")
    return streaming.stream_scan_scoring(spark, store, out)


def refresh_vulnerability_statistics(spark: SparkSession, store: str, out: str | None = None,
                                     as_of=None) -> DataFrame:
    """Recompute and publish the daily statistics of the last 90 days under ``out``."""
    s = _store(spark, store)
    out = out or new_work_dir(spark, "statistics")
    return stats_store.refresh_vulnerability_statistics(spark, s.scans, s.findings,
                                                        f"{out}/vulnerability_statistics", as_of)


def stream_vulnerability_statistics(spark: SparkSession, store: str, out: str | None = None,
                                    as_of=None) -> DataFrame:
    """Streaming upkeep of the daily statistics as scans arrive; rewrites only touched days."""
    out = out or new_work_dir(spark, "stream-statistics")
    return streaming.stream_vulnerability_statistics(spark, store, out, as_of)


def purge_scans(spark: SparkSession, store: str, out: str | None = None, cutoff=None) -> DataFrame:
    """Write the store without scans older than ``cutoff`` (and their child rows) to ``out``."""
    out = out or new_work_dir(spark, "purged")
    return maintenance.purge_scans(spark, store, out, cutoff)


def export_tables_csv(spark: SparkSession, store: str, out: str | None = None, as_of=None) -> DataFrame:
    """Write the four scan tables as CSV with a header under a folder named by ``as_of``."""
    out = out or new_work_dir(spark, "export")
    return maintenance.export_tables_csv(spark, store, out, as_of)


def export_predictions_json(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Write every prediction as one JSON document per line; returns the predictions."""
    out = out or new_work_dir(spark, "export")
    return maintenance.export_predictions_json(spark, store, out)


def export_scan_documents(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Write one normalised JSON document per scan: header, severity counts, findings."""
    out = out or new_work_dir(spark, "export")
    return documents.export_scan_documents(spark, store, out)


def export_asff_findings(spark: SparkSession, store: str, out: str | None = None,
                         account: str = "000000000000", region: str = "us-east-1",
                         generator: str = "cvelens", as_of=None) -> DataFrame:
    """Write one AWS Security Finding Format document per finding of the delivered reports."""
    out = out or new_work_dir(spark, "export")
    return documents.export_asff_findings(spark, store, out, account, region, generator, as_of)


def unprocessed_scans(spark: SparkSession, store: str) -> DataFrame:
    """Stored scans without a stored feature row (the work list of the next scoring run)."""
    s = _store(spark, store)
    return documents.unprocessed_scans(s.scans, read_table_or_empty(spark, store, "ml_features"))


def remediation_times(spark: SparkSession, store: str) -> DataFrame:
    """Per image, tag, advisory and package that was fixed: first seen, resolved at, days open."""
    s = _store(spark, store)
    return fl.remediation_times(s.scans, s.findings)


def mean_time_to_remediate(spark: SparkSession, store: str) -> DataFrame:
    """Per worst severity: resolved findings and their mean, median and 90th-percentile days open."""
    s = _store(spark, store)
    return fl.mean_time_to_remediate(s.scans, s.findings)


def remediation_survival(spark: SparkSession, store: str) -> DataFrame:
    """Per severity, the share of findings still open after each number of days, unfixed ones included."""
    s = _store(spark, store)
    return fl.remediation_survival(s.scans, s.findings)


def upgrade_plan(spark: SparkSession, store: str) -> DataFrame:
    """Per image and tag, which packages to upgrade to which version, most removed priority first."""
    s = _store(spark, store)
    return ug.upgrade_plan(s.scans, s.findings)


def close_outdated_alerts(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Resolve active alerts whose cause is gone from the image's newest scan; the new table goes to ``out``."""
    s = _store(spark, store)
    out = out or new_work_dir(spark, "alerts")
    return alert_upkeep.close_outdated_alerts(spark, s.alerts, s.scans, s.findings, s.predictions, out)


def stream_alert_incidents(spark: SparkSession, store: str, out: str | None = None, gap: str = "24 hours") -> DataFrame:
    """Alerts as incidents per image and tag, kept up to date as alerts stream in."""
    return incidents.stream_alert_incidents(spark, store, out or new_work_dir(spark, "incidents"), gap)


def forecast_new_criticals(spark: SparkSession, store: str) -> DataFrame:
    """For every scan, the probability that the image's next scan brings a new critical finding, and what it brought."""
    s = _store(spark, store)
    return forecast.forecast_new_criticals(spark, s.scans, s.findings)


def fixes_already_installed(spark: SparkSession, store: str) -> DataFrame:
    """Current findings whose installed version is at or past the fixed one: outdated advisory data or leftovers."""
    s = _store(spark, store)
    return ug.fixes_already_installed(s.scans, s.findings)


def finding_count_shifts(spark: SparkSession, store: str) -> DataFrame:
    """Per image and tag, the day from which its scans list lastingly more or fewer findings."""
    return st.finding_count_shifts(_store(spark, store).scans)


def advisory_count_rollups(spark: SparkSession, store: str, out: str | None = None, period: str = "month", as_of=None) -> DataFrame:
    """About how many distinct advisories each month (week, quarter, year) and severity has, from stored daily sketches."""
    s = _store(spark, store)
    out = out or new_work_dir(spark, "sketches")
    advisory_sketches.keep_sketches(spark, s.scans, s.findings, [store, out], out, as_of)
    return advisory_sketches.advisory_counts(scoring.stored(spark, [store, out], "advisory_sketches"), period)
