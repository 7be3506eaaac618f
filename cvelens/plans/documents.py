"""Document exports: one normalised document per scan, one ASFF document per finding.

Both are built with nested ``struct``/``array``/``map`` expressions and written
with Spark's JSON writer, one document per line, by every task in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cvelens.functions.columns import asff_severity_label, utc_iso
from cvelens.session import as_utc
from cvelens.sources import reports as rp
from cvelens.sources.tables import read_table, read_table_or_empty

# Fixed fields of an AWS Security Finding Format document, including the
# identity of the scanner that produced the findings.
ASFF_SCHEMA_VERSION = "2018-10-08"
ASFF_RECORD_STATE = "ACTIVE"
ASFF_TYPES = ["Software and Configuration Checks/Vulnerabilities/CVE"]
ASFF_PRODUCT_ARN = "arn:aws:securityhub:{region}::product/aquasecurity/aquasecurity"
ASFF_PRODUCT_FIELDS = {"Product Name": "Trivy"}
ASFF_RESOURCE_TYPE = "Container"
ASFF_PARTITION = "aws"
ASFF_REMEDIATION_TEXT = "Upgrade the package to the patched version named in the finding."
# Longest description kept whole; longer ones keep this many characters plus "..".
ASFF_DESCRIPTION_LIMIT = 1021


def scan_documents(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Per scan: header fields, a severity-count map and the sorted list of its findings."""
    items = (findings.filter(F.col("scan_id").isNotNull())
             .groupBy("scan_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "cve_id", "package_name", "installed_version", "fixed_version", "severity",
                 "cvss_score", "epss_score", "exploit_available", "id")))
                  .alias("vulnerabilities")))
    counts = F.create_map(*[x for sev, c in (("CRITICAL", "critical_count"), ("HIGH", "high_count"),
                                             ("MEDIUM", "medium_count"), ("LOW", "low_count"),
                                             ("UNKNOWN", "unknown_count"))
                            for x in (F.lit(sev), F.coalesce(F.col(c), F.lit(0)))])
    return (scans.filter(F.col("scan_id").isNotNull())
            .join(items, "scan_id", "left")
            .select("scan_id", "image_name", "image_tag",
                    utc_iso("scan_timestamp").alias("scan_timestamp"),
                    "scan_duration_seconds", "total_vulnerabilities", counts.alias("severity_counts"),
                    F.coalesce("vulnerabilities", F.array().cast(items.schema["vulnerabilities"].dataType))
                    .alias("vulnerabilities")))


def export_scan_documents(spark: SparkSession, store: str, out_dir: str) -> DataFrame:
    docs = scan_documents(read_table(spark, store, "scan_results"), read_table(spark, store, "vulnerabilities"))
    docs.write.mode("errorifexists").json(f"{out_dir.rstrip('/')}/scan_documents")
    return docs


def _package(version: str):
    return F.concat_ws(" ", "package_name", version)


def asff_findings(accepted: DataFrame, account: str, region: str, generator: str, as_of=None) -> DataFrame:
    """One ASFF document per finding of the accepted reports."""
    flat = rp.flatten_findings(accepted, extra_cols=("image_name", "image_tag"), raw_text=True)
    image = F.concat_ws(":", "image_name", "image_tag")
    stamp = F.lit(as_utc(as_of).strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
    desc = F.col("raw_description")
    description = F.when(F.length(desc) > ASFF_DESCRIPTION_LIMIT,
                         F.concat(F.substring(desc, 1, ASFF_DESCRIPTION_LIMIT), F.lit(".."))).otherwise(desc)
    label = asff_severity_label("severity")
    return flat.select(
        "report_path", "result_index", "finding_index",
        F.lit(ASFF_SCHEMA_VERSION).alias("SchemaVersion"),
        F.concat(image, F.lit("/"), F.col("cve_id")).alias("Id"),
        F.lit(ASFF_PRODUCT_ARN.format(region=region)).alias("ProductArn"),
        F.lit(generator).alias("GeneratorId"), F.lit(account).alias("AwsAccountId"),
        F.array(*[F.lit(t) for t in ASFF_TYPES]).alias("Types"),
        stamp.alias("CreatedAt"), stamp.alias("UpdatedAt"),
        F.struct(label.alias("Product"), (label * 10).alias("Normalized")).alias("Severity"),
        F.format_string("Vulnerability %s found in image %s", F.col("cve_id"), image).alias("Title"),
        description.alias("Description"),
        F.struct(F.struct(F.lit(ASFF_REMEDIATION_TEXT).alias("Text"),
                          F.try_element_at("reference_urls", F.lit(1)).alias("Url")).alias("Recommendation"))
        .alias("Remediation"),
        F.create_map(*[F.lit(x) for kv in ASFF_PRODUCT_FIELDS.items() for x in kv]).alias("ProductFields"),
        F.array(F.struct(
            F.lit(ASFF_RESOURCE_TYPE).alias("Type"), image.alias("Id"), F.lit(ASFF_PARTITION).alias("Partition"),
            F.lit(region).alias("Region"),
            F.struct(F.struct(image.alias("ImageName")).alias("Container"),
                     F.create_map(F.lit("CVE ID"), F.col("cve_id"), F.lit("CVE Title"), F.col("title"),
                                  F.lit("Installed Package"), _package("installed_version"),
                                  F.lit("Patched Package"), _package("fixed_version")).alias("Other"))
            .alias("Details"))).alias("Resources"),
        F.lit(ASFF_RECORD_STATE).alias("RecordState"))


def export_asff_findings(spark: SparkSession, store: str, out_dir: str, account: str = "000000000000",
                         region: str = "us-east-1", generator: str = "cvelens", as_of=None) -> DataFrame:
    """Write one ASFF document per finding of every accepted raw report."""
    accepted = rp.accepted_reports(read_table_or_empty(spark, store, "scan_manifest"),
                                   read_table_or_empty(spark, store, "scan_reports"))
    docs = asff_findings(accepted, account, region, generator, as_of)
    docs.drop("report_path", "result_index", "finding_index").write.mode("errorifexists") \
        .json(f"{out_dir.rstrip('/')}/asff_findings")
    return docs


def unprocessed_scans(scans: DataFrame, features: DataFrame) -> DataFrame:
    """Stored scans that have no feature row yet."""
    return scans.join(features.select("scan_id").distinct(), "scan_id", "left_anti")
