"""Readers for the stored tables and the raw report deliveries.

Every table is read with an explicit schema so no job pays for inference and
the Parquet scan only materialises the columns a query selects.  A store is a
folder holding one ``<table>.parquet`` dataset per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the stored tables (Spark DDL).
TABLE_SCHEMAS: dict[str, str] = {
    "scan_manifest": (
        "report_path STRING, image_name STRING, image_tag STRING, scan_timestamp TIMESTAMP, "
        "scan_duration_seconds DECIMAL(10,2), received_at TIMESTAMP"
    ),
    "scan_reports": "report_path STRING, report_json STRING",
    "scan_results": (
        "id BIGINT, scan_id STRING, scan_timestamp TIMESTAMP, image_name STRING, image_tag STRING, "
        "total_vulnerabilities INT, critical_count INT, high_count INT, medium_count INT, "
        "low_count INT, unknown_count INT, scan_duration_seconds DECIMAL(10,2), "
        "scan_status STRING, metadata STRING"
    ),
    "vulnerabilities": (
        "id BIGINT, scan_id STRING, cve_id STRING, package_name STRING, installed_version STRING, "
        "fixed_version STRING, severity STRING, cvss_score DECIMAL(3,1), description STRING, "
        "reference_urls ARRAY<STRING>, published_date TIMESTAMP, last_modified_date TIMESTAMP, "
        "exploit_available BOOLEAN, epss_score DECIMAL(5,4), created_at TIMESTAMP, "
        "epss_percentile DECIMAL(5,4), epss_updated_at TIMESTAMP"
    ),
    "ml_predictions": (
        "id BIGINT, scan_id STRING, prediction_timestamp TIMESTAMP, model_version STRING, "
        "is_anomaly BOOLEAN, anomaly_score DECIMAL(5,4), anomaly_threshold DECIMAL(5,4), "
        "risk_score DECIMAL(5,2), risk_category STRING, confidence_score DECIMAL(5,4), "
        "top_contributing_features STRING, recommendations ARRAY<STRING>, "
        "priority_actions ARRAY<STRING>"
    ),
    "security_alerts": (
        "id BIGINT, alert_id STRING, scan_id STRING, alert_timestamp TIMESTAMP, alert_type STRING, "
        "severity STRING, title STRING, description STRING, affected_packages ARRAY<STRING>, "
        "recommended_actions ARRAY<STRING>, status STRING, acknowledged_by STRING, "
        "acknowledged_at TIMESTAMP, resolved_at TIMESTAMP, metadata STRING"
    ),
    "model_metrics": (
        "id BIGINT, metric_timestamp TIMESTAMP, model_name STRING, model_version STRING, "
        "training_samples INT, validation_samples INT, training_accuracy DECIMAL(5,4), "
        "validation_accuracy DECIMAL(5,4), precision_score DECIMAL(5,4), recall_score DECIMAL(5,4), "
        "f1_score DECIMAL(5,4), roc_auc DECIMAL(5,4), data_drift_score DECIMAL(5,4), "
        "concept_drift_detected BOOLEAN, metrics_json STRING"
    ),
    "scan_requests": "request_id BIGINT, image_ref STRING, requested_at TIMESTAMP",
    "ml_features": (
        "id BIGINT, scan_id STRING, feature_timestamp TIMESTAMP, vuln_per_package DECIMAL(10,4), "
        "critical_ratio DECIMAL(5,4), high_ratio DECIMAL(5,4), medium_ratio DECIMAL(5,4), "
        "low_ratio DECIMAL(5,4), vuln_growth_rate DECIMAL(10,4), new_critical_count INT, "
        "severity_trend_score DECIMAL(10,4), unique_packages INT, packages_with_vulns INT, "
        "avg_cvss_score DECIMAL(3,1), max_cvss_score DECIMAL(3,1), exploitable_count INT, "
        "avg_epss_score DECIMAL(5,4), high_epss_count INT, days_since_last_scan INT, "
        "scan_frequency DECIMAL(10,4), features_json STRING"
    ),
    "advisory_sketches": "day DATE, severity STRING, findings BIGINT, sketch BINARY",
}

# Tables that the reporting screens may read through ``read_table``.
STORED_TABLES = ("scan_results", "vulnerabilities", "ml_predictions", "security_alerts", "model_metrics")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    schema = TABLE_SCHEMAS[name]
    # Partition folders (such as scan_day=...) add columns; readers get the declared ones.
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*columns_of(schema))


def columns_of(schema: str) -> list[str]:
    """Column names of a DDL schema string."""
    return [c.strip().split(" ")[0] for c in schema.split(", ")]


def read_table_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table, or an empty frame of its schema when it does not exist yet."""
    path = table_path(root, name)
    if _exists(spark, path):
        return read_table(spark, root, name)
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class ScanStore:
    """Lazy handles on the tables of one store folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def scans(self) -> DataFrame:
        return self.table("scan_results")

    @property
    def findings(self) -> DataFrame:
        return self.table("vulnerabilities")

    @property
    def predictions(self) -> DataFrame:
        return self.table("ml_predictions")

    @property
    def alerts(self) -> DataFrame:
        return self.table("security_alerts")

    @property
    def metrics(self) -> DataFrame:
        return self.table("model_metrics")

    @property
    def manifest(self) -> DataFrame:
        return self.table("scan_manifest")

    @property
    def reports(self) -> DataFrame:
        return self.table("scan_reports")

    @property
    def requests(self) -> DataFrame:
        return self.table("scan_requests")


def read_filtered(spark: SparkSession, root: str, name: str, where: str | None = None,
                  args: dict | None = None, columns: list[str] | None = None) -> DataFrame:
    """Read a stored table with a caller's filter and bound parameters.

    ``where`` is a SQL predicate using named markers (``:image``); values come
    from ``args`` and are bound by Spark, never spliced into the text.  The
    filter and the column list reach the Parquet scan as pushed filters and a
    pruned read schema.
    """
    if name not in STORED_TABLES:
        raise KeyError(f"{name!r} is not a readable stored table")
    df = read_table(spark, root, name)
    if where:
        view = f"cvelens_read_{name}"
        df.createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in columns) if columns else "*"
        return spark.sql(f"SELECT {cols} FROM {view} WHERE {where}", args=args or {})
    return df.select(*columns) if columns else df
