"""Retention and exports of the stored tables.

Purging writes the retained rows of the four scan tables to a new store
folder; child rows are dropped by an anti-join on the purged scan ids, so no
retained finding, prediction or alert points at a purged scan.  Exports write
each table with Spark's own writers, one folder per table, in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from cvelens.session import DEFAULT_AS_OF, as_utc
from cvelens.sources.tables import read_table, table_path

SCAN_TABLES = ("scan_results", "vulnerabilities", "ml_predictions", "security_alerts")

# Default retention: scans older than 90 days before the default reporting instant.
DEFAULT_PURGE_CUTOFF = DEFAULT_AS_OF - dt.timedelta(days=90)


def purge_scans(spark: SparkSession, store: str, out_store: str, cutoff=None) -> DataFrame:
    """Write the scans at or after ``cutoff`` (or without a time) and their child rows to ``out_store``."""
    cutoff = as_utc(cutoff) if cutoff is not None else DEFAULT_PURGE_CUTOFF
    scans = read_table(spark, store, "scan_results")
    old = F.coalesce(F.col("scan_timestamp") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    purged_ids = scans.filter(old & F.col("scan_id").isNotNull()).select("scan_id").distinct()
    report = []
    for name in SCAN_TABLES:
        df = read_table(spark, store, name)
        if name == "scan_results":
            kept = df.filter(~old)
        else:
            kept = df.join(purged_ids, "scan_id", "left_anti").select(*df.columns)
        kept.write.mode("errorifexists").parquet(table_path(out_store, name))
        before = df.count()
        after = spark.read.parquet(table_path(out_store, name)).count()
        report.append((name, before, before - after, after))
    return spark.createDataFrame(report, "table_name STRING, rows_before BIGINT, rows_removed BIGINT, "
                                         "rows_after BIGINT")


def _flat_for_csv(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, so every column fits a CSV field."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_tables_csv(spark: SparkSession, store: str, out_dir: str, as_of=None) -> DataFrame:
    """Write the four scan tables as CSV with a header under ``<out_dir>/export_<as_of>/``."""
    stamp = as_utc(as_of).strftime("%Y%m%d_%H%M%S")
    target = f"{out_dir.rstrip('/')}/export_{stamp}"
    report = []
    for name in SCAN_TABLES:
        df = read_table(spark, store, name)
        (_flat_for_csv(df).write.mode("errorifexists")
         .option("header", True).option("quote", '"').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .csv(f"{target}/{name}"))
        report.append((name, df.count()))
    return spark.createDataFrame(report, "table_name STRING, rows_written BIGINT")


CONTRIBUTIONS_TYPE = "map<string, struct<importance: double, value: double>>"


def export_predictions_json(spark: SparkSession, store: str, out_dir: str) -> DataFrame:
    """Write every prediction as one JSON document per line; return the predictions."""
    preds = read_table(spark, store, "ml_predictions")
    docs = preds.withColumn("top_contributing_features",
                            F.from_json("top_contributing_features", CONTRIBUTIONS_TYPE))
    docs.write.mode("errorifexists").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") \
        .json(f"{out_dir.rstrip('/')}/predictions")
    return preds
