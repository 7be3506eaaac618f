"""SQL functions for users who query the stored tables with Spark SQL.

``register_sql_functions`` defines session-scoped SQL functions whose bodies
are plain SQL expressions, so they inline into the query plan like built-ins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PRIORITY_SCORE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION priority_score(
    severity STRING, cvss DECIMAL(3,1), epss DECIMAL(5,4), exploit BOOLEAN, fixed_version STRING)
RETURNS DECIMAL(7,4)
RETURN CAST(LEAST(GREATEST(
    CAST(CASE severity WHEN 'CRITICAL' THEN 40 WHEN 'HIGH' THEN 30 WHEN 'MEDIUM' THEN 20
                       WHEN 'LOW' THEN 10 ELSE 5 END AS DECIMAL(9,4))
    + COALESCE(CAST(cvss AS DECIMAL(9,4)) * 2.5, 0) + COALESCE(CAST(epss AS DECIMAL(9,4)) * 20, 0)
    + CASE WHEN exploit THEN 15 ELSE 0 END
    - CASE WHEN fixed_version IS NOT NULL AND fixed_version NOT IN ('', 'N/A') THEN 0 ELSE 10 END,
  0), 100) AS DECIMAL(7,4))
"""

FIX_AVAILABLE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION fix_available(fixed_version STRING)
RETURNS BOOLEAN
RETURN COALESCE(fixed_version IS NOT NULL AND fixed_version NOT IN ('', 'N/A'), false)
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Define ``priority_score(...)`` and ``fix_available(...)`` for Spark SQL in this session."""
    spark.sql(PRIORITY_SCORE_FUNCTION)
    spark.sql(FIX_AVAILABLE_FUNCTION)
