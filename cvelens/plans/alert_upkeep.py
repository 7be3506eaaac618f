"""Upkeep of stored alerts: resolve those that no longer hold, and group them into incidents as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cvelens.operators.reporting import current_predictions
from cvelens.operators.upgrades import CURRENT_USABLE_SQL, current_usable_scans
from cvelens.session import materialize
from cvelens.sources.tables import table_path

ACTIVE = ("open", "acknowledged")
HIGH_RISK = 80


def outdated_alerts(alerts: DataFrame, scans: DataFrame, findings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every active alert with the status and resolution time it should have.

    An alert is resolved when a later scan of its image and tag no longer
    meets its rule: no exploitable finding, or a newest prediction that says
    neither anomaly nor high risk.  Whatever can't be judged stays as it is.
    """
    current = current_usable_scans(scans, findings).select(
        "image_name", "image_tag", F.col("scan_id").alias("current_id"), F.col("scan_timestamp").alias("current_ts"))
    exploitable = findings.filter("exploit_available").select(F.col("scan_id").alias("current_id")).distinct().withColumn(
        "exploitable", F.lit(True))
    judged = current_predictions(predictions).select(F.col("scan_id").alias("current_id"), "is_anomaly", "risk_score")
    state = current.join(exploitable, "current_id", "left").join(judged, "current_id", "left")
    own = scans.filter(F.col("scan_id").isNotNull()).select("scan_id", "image_name", "image_tag", "scan_timestamp")
    active = alerts.filter(F.col("status").isin(*ACTIVE)).select("id", "scan_id", "alert_type", "status", "resolved_at")
    gone = (F.when(F.col("alert_type") == "exploit_available", F.col("exploitable").isNull())
            .when(F.col("alert_type") == "anomaly", ~F.col("is_anomaly"))
            .when(F.col("alert_type") == "high_risk", F.col("risk_score") < HIGH_RISK))
    outdated = F.coalesce((F.col("current_ts") > F.col("scan_timestamp")) & gone, F.lit(False))
    return active.join(own, "scan_id", "left").join(state, ["image_name", "image_tag"], "left").select(
        "id", "scan_id", "alert_type", "status", F.when(outdated, "resolved").otherwise(F.col("status")).alias("new_status"),
        F.when(outdated, F.col("current_ts")).otherwise(F.col("resolved_at")).alias("resolved_at"))


def close_outdated_alerts(spark: SparkSession, alerts: DataFrame, scans: DataFrame, findings: DataFrame,
                          predictions: DataFrame, out_store: str) -> DataFrame:
    """Write the alerts table with outdated alerts resolved to ``out_store``; returns every active alert's old and new state."""
    judged = materialize(spark, outdated_alerts(alerts, scans, findings, predictions))
    changed = judged.filter("new_status != status").select("id", F.col("new_status").alias("_status"), F.col("resolved_at").alias("_at"))
    table = alerts.join(changed, "id", "left").withColumns({
        "status": F.coalesce("_status", "status"), "resolved_at": F.coalesce("_at", "resolved_at")})
    table.select(*alerts.columns).write.parquet(table_path(out_store, "security_alerts"))
    return judged


CLOSE_OUTDATED_ALERTS_SQL = f"""
WITH c AS ({CURRENT_USABLE_SQL}),
p AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY scan_id ORDER BY prediction_timestamp DESC NULLS LAST, id DESC) AS n
                     FROM ml_predictions) WHERE n = 1),
j AS (SELECT a.id, a.scan_id, a.alert_type, a.status, a.resolved_at, c.scan_timestamp AS t,
             COALESCE(c.scan_timestamp > s.scan_timestamp AND CASE a.alert_type
               WHEN 'exploit_available' THEN NOT EXISTS (SELECT 1 FROM vulnerabilities v WHERE v.scan_id = c.scan_id AND v.exploit_available)
               WHEN 'anomaly' THEN NOT p.is_anomaly WHEN 'high_risk' THEN p.risk_score < 80 END, false) AS outdated
      FROM security_alerts a LEFT JOIN scan_results s ON a.scan_id = s.scan_id
      LEFT JOIN c ON c.image_name = s.image_name AND c.image_tag = s.image_tag LEFT JOIN p ON p.scan_id = c.scan_id
      WHERE a.status IN ('open', 'acknowledged'))
SELECT id, scan_id, alert_type, status, CASE WHEN outdated THEN 'resolved' ELSE status END AS new_status,
       CASE WHEN outdated THEN t ELSE resolved_at END AS resolved_at FROM j
"""


def alert_incidents(alerts: DataFrame, gap: str = "24 hours") -> DataFrame:
    """Incidents of alerts (id, image_name, image_tag, alert_timestamp, alert_type, severity), each counted once.

    An alert less than ``gap`` after the one before it of the same image and tag
    belongs to the same incident.
    """
    # Spark joins what follows after exactly the gap, which starts a new incident here.
    session = F.session_window("alert_timestamp", f"{gap} -1 microseconds")
    return alerts.groupBy("image_name", "image_tag", session).agg(
        F.min("alert_timestamp").alias("started_at"), F.max("alert_timestamp").alias("last_alert_at"),
        F.count("*").alias("alerts"), F.sort_array(F.collect_set("alert_type")).alias("alert_types"),
        F.coalesce(F.bool_or(F.col("severity") == "critical"), F.lit(False)).alias("has_critical")).drop("session_window")


ALERT_INCIDENTS_SQL = """
WITH a AS (SELECT a.id, s.image_name, s.image_tag, a.alert_timestamp AS t, a.alert_type, a.severity
           FROM security_alerts a JOIN scan_results s ON a.scan_id = s.scan_id WHERE a.alert_timestamp IS NOT NULL),
o AS (SELECT *, COALESCE(t - LAG(t) OVER (PARTITION BY image_name, image_tag ORDER BY t) >= INTERVAL 24 HOUR, true) AS starts FROM a),
n AS (SELECT *, SUM(CAST(starts AS INTEGER)) OVER (PARTITION BY image_name, image_tag ORDER BY t, id ROWS UNBOUNDED PRECEDING) AS incident FROM o)
SELECT image_name, image_tag, MIN(t) AS started_at, MAX(t) AS last_alert_at, COUNT(DISTINCT id) AS alerts,
       list_sort(list(DISTINCT alert_type)) AS alert_types, COALESCE(BOOL_OR(severity = 'critical'), false) AS has_critical
FROM n GROUP BY image_name, image_tag, incident
"""
