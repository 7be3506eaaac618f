"""Scoring runs, the statistics store, purging and exports."""

import csv
import glob
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from cvelens.models.risk import RiskForestParams
from cvelens.plans import maintenance
from cvelens.plans.training import train_security_models
from cvelens.sources.tables import read_table

SMALL = RiskForestParams(num_trees=20)
TABLES = ("scan_results", "vulnerabilities", "ml_features", "ml_predictions", "security_alerts")


def _counts(spark, store):
    return {t: spark.read.parquet(f"{store}/{t}.parquet").count() for t in TABLES}


def test_purge_keeps_no_orphans(spark, odd, scratch_dir):
    report = {r.table_name: r for r in maintenance.purge_scans(spark, odd, scratch_dir).collect()}
    kept = read_table(spark, scratch_dir, "scan_results")
    cutoff = maintenance.DEFAULT_PURGE_CUTOFF
    assert kept.filter(F.col("scan_timestamp") < F.lit(cutoff).cast("timestamp")).count() == 0
    original = read_table(spark, odd, "scan_results")
    purged = original.filter(F.col("scan_timestamp") < F.lit(cutoff).cast("timestamp")).select("scan_id")
    for name in ("vulnerabilities", "ml_predictions", "security_alerts"):
        child = read_table(spark, scratch_dir, name)
        assert child.join(purged, "scan_id", "left_semi").count() == 0
        r = report[name]
        assert r.rows_after == child.count() == r.rows_before - r.rows_removed


def test_csv_export_reads_back_intact(spark, odd, scratch_dir):
    report = {r.table_name: r.rows_written for r in maintenance.export_tables_csv(spark, odd, scratch_dir).collect()}
    folder = glob.glob(f"{scratch_dir}/export_*")[0]
    for name, n in report.items():
        rows = []
        for part in sorted(glob.glob(f"{folder}/{name}/*.csv")):
            with open(part, newline="", encoding="utf-8") as fh:
                rows.extend(csv.DictReader(fh))
        assert len(rows) == n == read_table(spark, odd, name).count()
    vulns = {r.id: r.description for r in read_table(spark, odd, "vulnerabilities").collect()}
    for part in glob.glob(f"{folder}/vulnerabilities/*.csv"):
        with open(part, newline="", encoding="utf-8") as fh:
            for row in csv.DictReader(fh):
                assert row["description"] == (vulns[int(row["id"])] or "")


def test_predictions_json_export(spark, odd, scratch_dir):
    preds = maintenance.export_predictions_json(spark, odd, scratch_dir)
    docs = []
    for part in glob.glob(f"{scratch_dir}/predictions/*.json"):
        with open(part, encoding="utf-8") as fh:
            docs.extend(json.loads(line) for line in fh if line.strip())
    assert len(docs) == preds.count()
    with_contrib = [d for d in docs if "top_contributing_features" in d]
    assert with_contrib and all(isinstance(d["top_contributing_features"], dict) for d in with_contrib)
