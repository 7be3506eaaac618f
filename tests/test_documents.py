"""Document exports and the SQL functions."""

from pyspark.sql import functions as F

from cvelens.functions.columns import priority_score
from cvelens.functions.sql import register_sql_functions
from cvelens.plans import documents
from cvelens.sources.tables import ScanStore


def test_scan_documents_hold_each_scans_findings(spark, odd):
    s = ScanStore(spark, odd)
    docs = documents.scan_documents(s.scans, s.findings)
    assert docs.count() == s.scans.filter("scan_id IS NOT NULL").count()
    per_scan = s.findings.groupBy("scan_id").count()
    joined = docs.join(per_scan, "scan_id", "left").filter(
        F.size("vulnerabilities") != F.coalesce(F.col("count"), F.lit(0)))
    assert joined.count() == 0


def test_sql_priority_function_matches_dataframe(spark, odd):
    register_sql_functions(spark)
    s = ScanStore(spark, odd)
    s.findings.createOrReplaceTempView("findings_view")
    sql = spark.sql("SELECT id, priority_score(severity, cvss_score, epss_score, exploit_available, "
                    "fixed_version) AS p FROM findings_view")
    df = s.findings.select("id", priority_score().alias("p"))
    assert sql.exceptAll(df).count() == 0 and df.exceptAll(sql).count() == 0


def test_worked_example_priorities(spark):
    # Made-up findings for the test, with hand-computed priorities.
    rows = [(1, "CRITICAL", "9.8", "0.9", True, "3.0.2", "97.5"),
            (2, "HIGH", "7.5", "0.5", False, None, "48.75"),
            (3, "MEDIUM", "5.0", "0", False, "", "22.5"),
            (4, "UNKNOWN", None, "0", False, "N/A", "0")]
    df = spark.createDataFrame(rows, "id INT, severity STRING, c STRING, e STRING, exploit_available BOOLEAN, "
                                     "fixed_version STRING, want STRING")
    df = (df.withColumn("cvss_score", F.col("c").cast("decimal(3,1)"))
          .withColumn("epss_score", F.col("e").cast("decimal(5,4)")))
    got = df.select("want", priority_score().alias("p")).collect()
    for r in got:
        assert float(r.p) == float(r.want)
