"""Dashboard and report queries over scans, predictions, alerts and model metrics.

"Newest per group" is written as a ``max`` over an ordering struct rather than a
``row_number`` window: the aggregate is combined map-side, so an image holding a
third of all scans still reduces in parallel instead of landing in one task.
Top-N reports take the N newest scan headers first and only then join their
predictions, so the large tables are never shuffled for a ten-row answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from cvelens.functions.columns import (
    mean_in_cents, midnight_minus_days, round_half_up, split_image_ref, utc_date,
)
from cvelens.session import as_utc

# Largest top-N result that is broadcast to the join with predictions.
BROADCAST_TOP_N = 100_000

SCAN_COLS = ["id", "scan_id", "scan_timestamp", "image_name", "image_tag", "total_vulnerabilities",
             "critical_count", "high_count", "medium_count", "low_count", "unknown_count",
             "scan_duration_seconds", "scan_status"]

PREDICTION_COLS = ["id", "scan_id", "prediction_timestamp", "model_version", "is_anomaly",
                   "anomaly_score", "risk_score", "risk_category", "confidence_score"]


def _newest_first_key() -> list:
    """Ordering used by the scan lists: time descending (NULL newest), then id descending."""
    return [F.desc_nulls_first("scan_timestamp"), F.desc("id")]


def _maybe_broadcast(df: DataFrame, n: int | None) -> DataFrame:
    return F.broadcast(df) if n is not None and n <= BROADCAST_TOP_N else df


def current_predictions(predictions: DataFrame) -> DataFrame:
    """One prediction per scored scan: the latest (NULL time oldest, ties larger id)."""
    key = F.struct(F.col("prediction_timestamp").alias("k_ts"), F.col("id").alias("k_id"),
                   F.struct(*[F.col(c) for c in PREDICTION_COLS]).alias("p"))
    best = (predictions.filter(F.col("scan_id").isNotNull())
            .groupBy("scan_id").agg(F.max(key).alias("best")))
    out_cols = ["scan_id", "id", "prediction_timestamp"] + PREDICTION_COLS[3:]
    return best.select(*[F.col(f"best.p.{c}").alias(c) for c in out_cols])


CURRENT_PREDICTIONS_SQL = """
SELECT scan_id, id, prediction_timestamp, model_version, is_anomaly, anomaly_score, risk_score,
       risk_category, confidence_score
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY scan_id
          ORDER BY prediction_timestamp DESC NULLS LAST, id DESC) AS rn
      FROM ml_predictions WHERE scan_id IS NOT NULL)
WHERE rn = 1
"""


def newest_scan_per_series(scans: DataFrame) -> DataFrame:
    """The newest header per (image_name, image_tag): NULL time counts newest, ties larger id."""
    key = F.struct(F.col("scan_timestamp").isNull().alias("k_null"),
                   F.col("scan_timestamp").alias("k_ts"), F.col("id").alias("k_id"),
                   F.struct(*[F.col(c) for c in SCAN_COLS]).alias("h"))
    return (scans.groupBy("image_name", "image_tag").agg(F.max(key).alias("best"))
            .select(*[F.col(f"best.h.{c}").alias(c) for c in SCAN_COLS]))


def latest_scans(scans: DataFrame, predictions: DataFrame) -> DataFrame:
    """The newest scan of every image and tag with its latest prediction, if any."""
    newest = newest_scan_per_series(scans)
    preds = current_predictions(predictions).select(
        "scan_id", "risk_score", "risk_category", "is_anomaly")
    return (newest.join(preds, "scan_id", "left")
            .select("image_name", "image_tag", "id", "scan_id", "scan_timestamp",
                    "total_vulnerabilities", "critical_count", "high_count", "medium_count",
                    "low_count", "scan_status", "risk_score", "risk_category", "is_anomaly"))


LATEST_SCANS_SQL = """
SELECT image_name, image_tag, id, scan_id, scan_timestamp, total_vulnerabilities, critical_count,
       high_count, medium_count, low_count, scan_status, risk_score, risk_category, is_anomaly
FROM (SELECT s.*, p.risk_score, p.risk_category, p.is_anomaly,
             ROW_NUMBER() OVER (PARTITION BY s.image_name, s.image_tag
               ORDER BY s.scan_timestamp DESC NULLS FIRST, s.id DESC,
                        p.prediction_timestamp DESC NULLS LAST, p.id DESC NULLS LAST) AS rn
      FROM scan_results s LEFT JOIN ml_predictions p ON s.scan_id = p.scan_id)
WHERE rn = 1
"""


def newest_scans(scans: DataFrame, n: int | None = 10) -> DataFrame:
    """The newest ``n`` scan headers (time descending, NULL first, then id), or all."""
    ordered = scans.select(*SCAN_COLS).orderBy(*_newest_first_key())
    return ordered if n is None else ordered.limit(n)


NEWEST_SCANS_SQL = """
SELECT id, scan_id, scan_timestamp, image_name, image_tag, total_vulnerabilities, critical_count,
       high_count, medium_count, low_count, unknown_count, scan_duration_seconds, scan_status
FROM scan_results ORDER BY scan_timestamp DESC NULLS FIRST, id DESC LIMIT 10
"""


def recent_scans(scans: DataFrame, predictions: DataFrame, limit: int | None = 10) -> DataFrame:
    """The newest scan rows left-joined to their predictions, ``limit`` rows.

    Every scan yields at least one joined row and the order leads with the
    scan keys, so the answer lies within the ``limit`` newest scans: those are
    taken first and only they meet the predictions table.
    """
    heads = scans.select("id", "scan_id", "image_name", "image_tag", "scan_timestamp",
                         "total_vulnerabilities", "critical_count", "high_count", "medium_count",
                         "low_count")
    if limit is not None:
        heads = _maybe_broadcast(heads.orderBy(*_newest_first_key()).limit(limit), limit)
    preds = predictions.filter(F.col("scan_id").isNotNull()).select(
        "scan_id", F.col("id").alias("prediction_id"), "risk_score", "risk_category", "is_anomaly")
    if limit is not None:
        preds = preds.join(heads.select("scan_id"), "scan_id", "left_semi")
    joined = heads.join(preds, "scan_id", "left").orderBy(
        F.desc_nulls_first("scan_timestamp"), F.desc("id"), F.desc_nulls_last("prediction_id"))
    if limit is not None:
        joined = joined.limit(limit)
    return joined.select("scan_id", "image_name", "image_tag", "scan_timestamp",
                         "total_vulnerabilities", "critical_count", "high_count", "medium_count",
                         "low_count", "prediction_id", "risk_score", "risk_category", "is_anomaly")


def _recent_scans_sql(limit: int) -> str:
    return f"""
SELECT s.scan_id, s.image_name, s.image_tag, s.scan_timestamp, s.total_vulnerabilities,
       s.critical_count, s.high_count, s.medium_count, s.low_count, p.id AS prediction_id,
       p.risk_score, p.risk_category, p.is_anomaly
FROM scan_results s LEFT JOIN ml_predictions p ON s.scan_id = p.scan_id
ORDER BY s.scan_timestamp DESC NULLS FIRST, s.id DESC, p.id DESC NULLS LAST
LIMIT {limit}
"""


RECENT_SCANS_SQL = _recent_scans_sql(10)


def recent_predictions(predictions: DataFrame, scans: DataFrame, limit: int | None = 10) -> DataFrame:
    """The newest predictions of known scans with image name and finding total.

    With a limit, only the newest predictions meet the headers.  A prediction
    matches at most one header, so when the newest ``k`` predictions yield
    ``limit`` matches, those are the answer; ``k`` starts at ``limit`` and
    grows fourfold while predictions of unknown scans leave it short.
    """
    heads = scans.filter(F.col("scan_id").isNotNull()).select(
        "scan_id", "image_name", "total_vulnerabilities")

    def with_heads(preds: DataFrame) -> DataFrame:
        return (preds.join(heads, "scan_id")
                .select(F.col("id").alias("prediction_id"), "image_name", "total_vulnerabilities",
                        "risk_score", "risk_category", "is_anomaly", "confidence_score",
                        "prediction_timestamp")
                .orderBy(F.desc_nulls_first("prediction_timestamp"), F.desc("prediction_id")))

    if limit is None:
        return with_heads(predictions)
    newest = [F.desc_nulls_first("prediction_timestamp"), F.desc("id")]
    k, total = limit, None
    while True:
        if k > BROADCAST_TOP_N:  # few predictions match: let every partition find its own newest
            return with_heads(predictions).limit(limit)
        joined = with_heads(_maybe_broadcast(predictions.orderBy(*newest).limit(k), k))
        if joined.count() >= limit:
            break
        total = predictions.count() if total is None else total
        if k >= total:
            break
        k *= 4
    return joined.limit(limit)


RECENT_PREDICTIONS_SQL = """
SELECT p.id AS prediction_id, s.image_name, s.total_vulnerabilities, p.risk_score, p.risk_category,
       p.is_anomaly, p.confidence_score, p.prediction_timestamp
FROM ml_predictions p JOIN scan_results s ON p.scan_id = s.scan_id
ORDER BY p.prediction_timestamp DESC NULLS FIRST, p.id DESC LIMIT 10
"""

ACTIVE_STATUSES = ("open", "acknowledged")

ALERT_COLS = ["id", "alert_id", "scan_id", "alert_timestamp", "alert_type", "severity", "title",
              "description", "status"]


def active_alerts(alerts: DataFrame, scans: DataFrame) -> DataFrame:
    """Open or acknowledged alerts with the image, tag and time of their scan."""
    heads = scans.filter(F.col("scan_id").isNotNull()).select(
        "scan_id", "image_name", "image_tag", "scan_timestamp")
    return (alerts.filter(F.col("status").isin(*ACTIVE_STATUSES)).select(*ALERT_COLS)
            .join(heads, "scan_id")
            .select(*ALERT_COLS, "image_name", "image_tag", "scan_timestamp")
            .orderBy(F.desc_nulls_first("alert_timestamp")))


ACTIVE_ALERTS_SQL = """
SELECT a.id, a.alert_id, a.scan_id, a.alert_timestamp, a.alert_type, a.severity, a.title,
       a.description, a.status, s.image_name, s.image_tag, s.scan_timestamp
FROM security_alerts a JOIN scan_results s ON a.scan_id = s.scan_id
WHERE a.status IN ('open', 'acknowledged')
"""


def recent_active_alerts(alerts: DataFrame, limit: int | None = 20) -> DataFrame:
    """The newest open or acknowledged alerts (time descending, NULL first, then id)."""
    out = (alerts.filter(F.col("status").isin(*ACTIVE_STATUSES))
           .select("id", "alert_id", "alert_timestamp", "alert_type", "severity", "title",
                   "description", "status")
           .orderBy(F.desc_nulls_first("alert_timestamp"), F.desc("id")))
    return out if limit is None else out.limit(limit)


RECENT_ACTIVE_ALERTS_SQL = """
SELECT id, alert_id, alert_timestamp, alert_type, severity, title, description, status
FROM security_alerts WHERE status IN ('open', 'acknowledged')
ORDER BY alert_timestamp DESC NULLS FIRST, id DESC LIMIT 20
"""


def open_critical_alerts(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """The newest open alerts of severity critical or high."""
    return (alerts.filter((F.col("status") == "open") & F.col("severity").isin("critical", "high"))
            .select("id", "alert_type", "title", "severity", "alert_timestamp")
            .orderBy(F.desc_nulls_first("alert_timestamp"), F.desc("id")).limit(limit))


OPEN_CRITICAL_ALERTS_SQL = """
SELECT id, alert_type, title, severity, alert_timestamp FROM security_alerts
WHERE status = 'open' AND severity IN ('critical', 'high')
ORDER BY alert_timestamp DESC NULLS FIRST, id DESC LIMIT 10
"""


def filter_alerts(alerts: DataFrame, statuses=ACTIVE_STATUSES, types=None) -> DataFrame:
    """Alerts whose status and type are among the chosen ones (exact match).

    ``types=None`` means every type present; NULL values never match.
    """
    cond = F.col("status").isin(*list(statuses or []))
    if types is None:
        cond = cond & F.col("alert_type").isNotNull()
    else:
        cond = cond & F.col("alert_type").isin(*list(types))
    return alerts.filter(cond).select(*ALERT_COLS)


FILTER_ALERTS_SQL = """
SELECT id, alert_id, scan_id, alert_timestamp, alert_type, severity, title, description, status
FROM security_alerts WHERE status IN ('open', 'acknowledged') AND alert_type IS NOT NULL
"""


def riskiest_images(scans: DataFrame, predictions: DataFrame, as_of=None, days: int = 30,
                    limit: int = 10) -> DataFrame:
    """The highest-risk scans of the last ``days`` days (an image may repeat)."""
    heads = scans.filter(F.col("scan_timestamp") > midnight_minus_days(as_of, days)).select(
        "id", "scan_id", "image_name", "image_tag", "total_vulnerabilities", "critical_count")
    preds = predictions.filter(F.col("scan_id").isNotNull()).select(
        "scan_id", F.col("id").alias("prediction_id"), "risk_score")
    return (heads.join(preds, "scan_id", "left")
            .orderBy(F.desc_nulls_last("risk_score"), F.desc("id"), F.desc_nulls_last("prediction_id"))
            .limit(limit)
            .select("scan_id", "prediction_id",
                    F.concat_ws(":", "image_name", "image_tag").alias("image"),
                    F.col("total_vulnerabilities").alias("vulns"),
                    F.col("critical_count").alias("critical"),
                    round_half_up("risk_score", 1).alias("risk")))


RISKIEST_IMAGES_SQL = """
SELECT s.scan_id, p.id AS prediction_id, s.image_name || ':' || s.image_tag AS image,
       s.total_vulnerabilities AS vulns, s.critical_count AS critical,
       CAST(ROUND(p.risk_score, 1) AS DECIMAL(10,1)) AS risk
FROM scan_results s LEFT JOIN ml_predictions p ON s.scan_id = p.scan_id
WHERE s.scan_timestamp > TIMESTAMPTZ '2025-06-01 00:00:00+00'
ORDER BY p.risk_score DESC NULLS LAST, s.id DESC, p.id DESC NULLS LAST LIMIT 10
"""


def executive_summary(scans: DataFrame, predictions: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """One row over the last ``days`` days of scans joined to their predictions."""
    heads = scans.filter(F.col("scan_timestamp") > midnight_minus_days(as_of, days)).select(
        "scan_id", "image_name", "total_vulnerabilities", "critical_count")
    preds = predictions.filter(F.col("scan_id").isNotNull()).select("scan_id", "risk_score")
    return (heads.join(preds, "scan_id", "left")
            .agg(F.count_distinct("image_name").alias("total_images"),
                 F.count(F.lit(1)).alias("total_scans"),
                 F.sum("total_vulnerabilities").cast("bigint").alias("total_vulnerabilities"),
                 F.sum("critical_count").cast("bigint").alias("critical_vulnerabilities"),
                 mean_in_cents("risk_score").alias("avg_risk_score")))


EXECUTIVE_SUMMARY_SQL = """
SELECT COUNT(DISTINCT s.image_name) AS total_images, COUNT(*) AS total_scans,
       CAST(SUM(s.total_vulnerabilities) AS BIGINT) AS total_vulnerabilities,
       CAST(SUM(s.critical_count) AS BIGINT) AS critical_vulnerabilities,
       CAST(ROUND(AVG(p.risk_score), 2) AS DECIMAL(10,2)) AS avg_risk_score
FROM scan_results s LEFT JOIN ml_predictions p ON s.scan_id = p.scan_id
WHERE s.scan_timestamp > TIMESTAMPTZ '2025-06-01 00:00:00+00'
"""


def vulnerability_trends(scans: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Daily mean findings per scan over the ``days`` days before ``as_of`` (exact instant)."""
    start = F.lit(as_utc(as_of) - dt.timedelta(days=days)).cast("timestamp")
    return (scans.filter(F.col("scan_timestamp") > start)
            .groupBy(utc_date("scan_timestamp").alias("date"))
            .agg(F.avg("total_vulnerabilities").cast("double").alias("avg_vulns"),
                 F.avg("critical_count").cast("double").alias("avg_critical"),
                 F.avg("high_count").cast("double").alias("avg_high"),
                 F.count(F.lit(1)).alias("scan_count"))
            .orderBy("date"))


VULNERABILITY_TRENDS_SQL = """
SELECT CAST(scan_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
       AVG(total_vulnerabilities) AS avg_vulns, AVG(critical_count) AS avg_critical,
       AVG(high_count) AS avg_high, COUNT(*) AS scan_count
FROM scan_results WHERE scan_timestamp > TIMESTAMPTZ '2025-06-01 00:00:00+00'
GROUP BY 1
"""


def quick_stats(scans: DataFrame, predictions: DataFrame, alerts: DataFrame,
                scan_limit: int = 100, alert_limit: int = 20) -> DataFrame:
    """Side-panel figures; counts stop at the limits because the limits apply first."""
    scan_rows = recent_scans(scans, predictions, scan_limit).select(
        F.lit(1).alias("s"), F.col("risk_score").cast("double").alias("r"), F.lit(0).alias("a"))
    alert_rows = recent_active_alerts(alerts, alert_limit).select(
        F.lit(0).alias("s"), F.lit(None).cast("double").alias("r"), F.lit(1).alias("a"))
    return (scan_rows.unionByName(alert_rows)
            .agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("scan_rows"),
                 F.avg("r").alias("avg_risk_score"),
                 F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("active_alert_rows")))


QUICK_STATS_SQL = f"""
SELECT (SELECT COUNT(*) FROM ({_recent_scans_sql(100)})) AS scan_rows,
       (SELECT AVG(CAST(risk_score AS DOUBLE)) FROM ({_recent_scans_sql(100)})) AS avg_risk_score,
       (SELECT COUNT(*) FROM ({RECENT_ACTIVE_ALERTS_SQL})) AS active_alert_rows
"""


def overview_kpis(scans: DataFrame, predictions: DataFrame, limit: int = 50) -> DataFrame:
    """Findings, criticals, anomalies and mean risk over the newest ``limit`` scan rows."""
    rows = recent_scans(scans, predictions, limit)
    return rows.agg(
        F.coalesce(F.sum("total_vulnerabilities"), F.lit(0)).cast("bigint").alias("total_vulnerabilities"),
        F.coalesce(F.sum("critical_count"), F.lit(0)).cast("bigint").alias("total_critical"),
        F.count_if(F.coalesce(F.col("is_anomaly"), F.lit(False))).cast("bigint").alias("anomaly_count"),
        F.avg(F.col("risk_score").cast("double")).alias("avg_risk_score"))


OVERVIEW_KPIS_SQL = f"""
SELECT CAST(COALESCE(SUM(total_vulnerabilities), 0) AS BIGINT) AS total_vulnerabilities,
       CAST(COALESCE(SUM(critical_count), 0) AS BIGINT) AS total_critical,
       CAST(COUNT(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomaly_count,
       AVG(CAST(risk_score AS DOUBLE)) AS avg_risk_score
FROM ({_recent_scans_sql(50)})
"""


def _analytics_input(scans, predictions, as_of, limit, days):
    if not 7 <= days <= 90:
        raise ValueError("days must lie between 7 and 90")
    start = F.lit(as_utc(as_of) - dt.timedelta(days=days)).cast("timestamp")
    return recent_scans(scans, predictions, limit).filter(F.col("scan_timestamp") >= start)


def severity_distribution(scans: DataFrame, predictions: DataFrame, as_of=None, limit: int = 200,
                          days: int = 30) -> DataFrame:
    """Finding counts per severity over the newest scan rows of the time range (4 rows)."""
    rows = _analytics_input(scans, predictions, as_of, limit, days)
    sums = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in
                      ("critical_count", "high_count", "medium_count", "low_count")])
    return sums.select(F.expr(
        "stack(4, 'Critical', critical_count, 'High', high_count, 'Medium', medium_count, "
        "'Low', low_count) AS (severity, count)"))


def _analytics_sql(limit: int = 200) -> str:
    return (f"SELECT * FROM ({_recent_scans_sql(limit)}) "
            "WHERE scan_timestamp >= TIMESTAMPTZ '2025-06-01 00:00:00+00'")


SEVERITY_DISTRIBUTION_SQL = f"""
WITH r AS ({_analytics_sql()})
SELECT 'Critical' AS severity, CAST(COALESCE(SUM(critical_count), 0) AS BIGINT) AS count FROM r
UNION ALL SELECT 'High', CAST(COALESCE(SUM(high_count), 0) AS BIGINT) FROM r
UNION ALL SELECT 'Medium', CAST(COALESCE(SUM(medium_count), 0) AS BIGINT) FROM r
UNION ALL SELECT 'Low', CAST(COALESCE(SUM(low_count), 0) AS BIGINT) FROM r
"""


def risk_category_distribution(scans: DataFrame, predictions: DataFrame, as_of=None,
                               limit: int = 200, days: int = 30) -> DataFrame:
    """Rows per non-NULL risk category over the analytics input, largest first."""
    rows = _analytics_input(scans, predictions, as_of, limit, days)
    return (rows.filter(F.col("risk_category").isNotNull()).groupBy("risk_category")
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "risk_category"))


RISK_CATEGORY_DISTRIBUTION_SQL = f"""
SELECT risk_category, COUNT(*) AS count FROM ({_analytics_sql()})
WHERE risk_category IS NOT NULL GROUP BY risk_category
"""


def vulnerability_timeline(scans: DataFrame, predictions: DataFrame, as_of=None,
                           limit: int = 200, days: int = 30) -> DataFrame:
    """Daily sums of total, critical and high findings over the analytics input."""
    rows = _analytics_input(scans, predictions, as_of, limit, days)
    return (rows.groupBy(utc_date("scan_timestamp").alias("date"))
            .agg(F.sum("total_vulnerabilities").cast("bigint").alias("total_vulnerabilities"),
                 F.sum("critical_count").cast("bigint").alias("critical_count"),
                 F.sum("high_count").cast("bigint").alias("high_count"))
            .orderBy("date"))


VULNERABILITY_TIMELINE_SQL = f"""
SELECT CAST(scan_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(SUM(total_vulnerabilities) AS BIGINT) AS total_vulnerabilities,
       CAST(SUM(critical_count) AS BIGINT) AS critical_count,
       CAST(SUM(high_count) AS BIGINT) AS high_count
FROM ({_analytics_sql()}) GROUP BY 1
"""


def scan_statistics(scans: DataFrame) -> DataFrame:
    """Whole-table scan figures."""
    return scans.agg(
        F.count(F.lit(1)).alias("total_scans"),
        F.count_distinct("image_name").alias("unique_images"),
        F.sum("total_vulnerabilities").cast("bigint").alias("total_vulns"),
        mean_in_cents("total_vulnerabilities").alias("avg_vulns_per_scan"),
        F.sum("critical_count").cast("bigint").alias("total_critical"),
        F.sum("high_count").cast("bigint").alias("total_high"))


SCAN_STATISTICS_SQL = """
SELECT COUNT(*) AS total_scans, COUNT(DISTINCT image_name) AS unique_images,
       CAST(SUM(total_vulnerabilities) AS BIGINT) AS total_vulns,
       CAST(ROUND(CAST(SUM(total_vulnerabilities) AS DECIMAL(38,6)) / COUNT(total_vulnerabilities), 2)
            AS DECIMAL(10,2)) AS avg_vulns_per_scan,
       CAST(SUM(critical_count) AS BIGINT) AS total_critical,
       CAST(SUM(high_count) AS BIGINT) AS total_high
FROM scan_results
"""


def prediction_statistics(predictions: DataFrame) -> DataFrame:
    """Whole-table prediction figures (repeats of a scan included)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.sum(F.when(F.col("is_anomaly"), 1).otherwise(0)).cast("bigint").alias("anomalies_detected"),
        mean_in_cents("risk_score").alias("avg_risk_score"),
        F.count_if(F.col("risk_score") >= 80).cast("bigint").alias("critical_risk_scans"))


PREDICTION_STATISTICS_SQL = """
SELECT COUNT(*) AS total_predictions,
       CAST(SUM(CASE WHEN is_anomaly THEN 1 ELSE 0 END) AS BIGINT) AS anomalies_detected,
       CAST(ROUND(CAST(SUM(risk_score) AS DECIMAL(38,6)) / COUNT(risk_score), 2) AS DECIMAL(10,2))
         AS avg_risk_score,
       CAST(COUNT(*) FILTER (WHERE risk_score >= 80) AS BIGINT) AS critical_risk_scans
FROM ml_predictions
"""


def alert_statistics(alerts: DataFrame) -> DataFrame:
    """Whole-table alert figures."""
    return alerts.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.sum(F.when(F.col("status") == "open", 1).otherwise(0)).cast("bigint").alias("open_alerts"),
        F.count_distinct("alert_type").alias("alert_types"))


ALERT_STATISTICS_SQL = """
SELECT COUNT(*) AS total_alerts,
       CAST(SUM(CASE WHEN status = 'open' THEN 1 ELSE 0 END) AS BIGINT) AS open_alerts,
       COUNT(DISTINCT alert_type) AS alert_types
FROM security_alerts
"""


def recent_activity(scans: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Scans per UTC day since midnight of ``as_of`` minus ``days`` days, newest first."""
    return (scans.filter(F.col("scan_timestamp") > midnight_minus_days(as_of, days))
            .groupBy(utc_date("scan_timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("scans")).orderBy(F.desc("date")))


RECENT_ACTIVITY_SQL = """
SELECT CAST(scan_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(*) AS scans
FROM scan_results WHERE scan_timestamp > TIMESTAMPTZ '2025-06-24 00:00:00+00' GROUP BY 1
"""


def model_performance_summary(metrics: DataFrame) -> DataFrame:
    """Per model name and version: last evaluation, mean accuracy and F1, evaluations."""
    return (metrics.groupBy("model_name", "model_version")
            .agg(F.max("metric_timestamp").alias("last_updated"),
                 F.avg("validation_accuracy").cast("double").alias("avg_accuracy"),
                 F.avg("f1_score").cast("double").alias("avg_f1_score"),
                 F.count(F.lit(1)).alias("evaluation_count"))
            .orderBy(F.desc_nulls_last("last_updated")))


MODEL_PERFORMANCE_SUMMARY_SQL = """
SELECT model_name, model_version, MAX(metric_timestamp) AS last_updated,
       AVG(validation_accuracy) AS avg_accuracy, AVG(f1_score) AS avg_f1_score,
       COUNT(*) AS evaluation_count
FROM model_metrics GROUP BY model_name, model_version
"""


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the given tables, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = """
SELECT 'scan_results' AS table_name, COUNT(*) AS row_count FROM scan_results
UNION ALL SELECT 'vulnerabilities', COUNT(*) FROM vulnerabilities
UNION ALL SELECT 'ml_predictions', COUNT(*) FROM ml_predictions
UNION ALL SELECT 'security_alerts', COUNT(*) FROM security_alerts
UNION ALL SELECT 'model_metrics', COUNT(*) FROM model_metrics
"""


def scan_details(scans: DataFrame, predictions: DataFrame, scan_ids) -> DataFrame:
    """Header rows of the chosen scans, each with every prediction row (or NULLs)."""
    ids = [s for s in (scan_ids or [])]
    heads = scans.filter(F.col("scan_id").isin(*ids) if ids else F.lit(False)).select(
        "scan_id", "image_name", "image_tag", "scan_timestamp", "total_vulnerabilities",
        "critical_count", "high_count", "medium_count", "low_count", "unknown_count", "scan_status")
    preds = predictions.filter(F.col("scan_id").isin(*ids) if ids else F.lit(False)).select(
        "scan_id", F.col("id").alias("prediction_id"), "model_version", "is_anomaly",
        "anomaly_score", "risk_score", "risk_category", "confidence_score")
    return heads.join(preds, "scan_id", "left")


def release_gate(scans: DataFrame) -> DataFrame:
    """Pass only images whose scan counts no findings at all."""
    return scans.select("scan_id", "image_name", "image_tag", "total_vulnerabilities",
                        (F.coalesce(F.col("total_vulnerabilities"), F.lit(0)) == 0).alias("passed"))


RELEASE_GATE_SQL = """
SELECT scan_id, image_name, image_tag, total_vulnerabilities,
       COALESCE(total_vulnerabilities, 0) = 0 AS passed
FROM scan_results
"""


def split_image_refs(requests: DataFrame) -> DataFrame:
    """Split each requested reference into image name and tag (tag defaults to latest)."""
    name, tag = split_image_ref("image_ref")
    return requests.select("request_id", "image_ref", name.alias("image_name"), tag.alias("image_tag"))


SPLIT_IMAGE_REFS_SQL = """
SELECT request_id, image_ref,
       CASE WHEN strpos(last, ':') > 0
            THEN substr(image_ref, 1, length(image_ref) - length(last) + strpos(last, ':') - 1)
            ELSE image_ref END AS image_name,
       CASE WHEN strpos(last, ':') > 0 THEN substr(last, strpos(last, ':') + 1) ELSE 'latest' END
         AS image_tag
FROM (SELECT *, CASE WHEN strpos(image_ref, '/') > 0
                     THEN split_part(image_ref, '/', -1) ELSE image_ref END AS last
      FROM scan_requests)
"""


SCAN_DETAILS_SQL = """
SELECT s.scan_id, s.image_name, s.image_tag, s.scan_timestamp, s.total_vulnerabilities, s.critical_count,
       s.high_count, s.medium_count, s.low_count, s.unknown_count, s.scan_status, p.id AS prediction_id,
       p.model_version, p.is_anomaly, p.anomaly_score, p.risk_score, p.risk_category, p.confidence_score
FROM scan_results s LEFT JOIN ml_predictions p ON s.scan_id = p.scan_id
WHERE s.scan_id IN (SELECT scan_id FROM scan_results WHERE scan_id IS NOT NULL
                    ORDER BY scan_timestamp DESC NULLS FIRST, id DESC LIMIT 10)
"""
