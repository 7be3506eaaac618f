"""Constraint checks on the stored tables.

Parquet enforces no constraints, so the ones the tables declare are checked
as queries: required values, text length limits (in characters), a unique
``scan_id`` and child rows that point at an existing scan.  All column rules of
a table are checked in one pass over it; keys are checked with joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

# Columns that must not be NULL, per table.
REQUIRED = {
    "scan_results": ("image_name", "image_tag"),
    "vulnerabilities": ("cve_id", "package_name", "severity"),
    "security_alerts": ("alert_type", "severity", "title"),
    "model_metrics": ("model_name", "model_version"),
}

# Longest allowed text, in characters, per table and column.
MAX_LENGTH = {
    "scan_results": {"image_name": 255, "image_tag": 100, "scan_status": 50},
    "vulnerabilities": {"cve_id": 50, "package_name": 255, "installed_version": 100,
                        "fixed_version": 100, "severity": 20},
    "ml_predictions": {"model_version": 50, "risk_category": 20},
    "security_alerts": {"alert_type": 50, "severity": 20, "title": 500, "status": 20,
                        "acknowledged_by": 100},
    "model_metrics": {"model_name": 100, "model_version": 50},
}

# Child tables whose scan_id must name a stored scan.
CHILD_TABLES = ("vulnerabilities", "ml_predictions", "security_alerts")


def _violations(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").cast("bigint").alias("id"),
                     F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (row, rule, column) that breaks a declared constraint."""
    parts = []
    for table in dict.fromkeys([*REQUIRED, *MAX_LENGTH]):
        broken = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name")))
                  for c in REQUIRED.get(table, ())]
        broken += [F.when(F.length(c) > n, F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name")))
                   for c, n in MAX_LENGTH.get(table, {}).items()]
        parts.append(tables[table].select(F.lit(table).alias("table_name"), F.col("id").cast("bigint").alias("id"),
                                          F.inline(F.array_compact(F.array(*broken)))))
    scans = tables["scan_results"]
    dup_ids = (scans.filter(F.col("scan_id").isNotNull()).groupBy("scan_id").count()
               .filter(F.col("count") > 1).select("scan_id"))
    parts.append(_violations(scans.join(dup_ids, "scan_id", "left_semi"), "scan_results",
                             "duplicate_key", "scan_id"))
    known = scans.filter(F.col("scan_id").isNotNull()).select("scan_id").distinct()
    for table in CHILD_TABLES:
        orphans = tables[table].filter(F.col("scan_id").isNotNull()).join(known, "scan_id", "left_anti")
        parts.append(_violations(orphans, table, "missing_parent", "scan_id"))
    return reduce(DataFrame.unionByName, parts)


def _validate_sql() -> str:
    parts = []
    for table, cols in REQUIRED.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, id, 'not_null' AS rule, '{c}' AS column_name "
                         f"FROM {table} WHERE {c} IS NULL")
    for table, limits in MAX_LENGTH.items():
        for c, n in limits.items():
            parts.append(f"SELECT '{table}', id, 'too_long', '{c}' FROM {table} WHERE length({c}) > {n}")
    parts.append("SELECT 'scan_results', id, 'duplicate_key', 'scan_id' FROM scan_results WHERE scan_id IN "
                 "(SELECT scan_id FROM scan_results WHERE scan_id IS NOT NULL GROUP BY scan_id "
                 "HAVING COUNT(*) > 1)")
    for table in CHILD_TABLES:
        parts.append(f"SELECT '{table}', id, 'missing_parent', 'scan_id' FROM {table} t "
                     f"WHERE t.scan_id IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM scan_results s WHERE s.scan_id = t.scan_id)")
    return "\nUNION ALL\n".join(parts)


VALIDATE_TABLES_SQL = _validate_sql()
