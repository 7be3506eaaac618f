"""Alert incidents from a stream: repeated and late alerts change the incidents they belong to, not their number.

Micro-batches only keep the delivered alerts in the output store.  Once all
are in, the new ones get the image and tag of their scans in one join, however many
batches there were; an alert delivered twice, or a batch that runs again after
a failure, adds nothing.  Incidents are sessions over what is stored, so the order of
arrival doesn't matter and a late alert can join two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cvelens.plans.alert_upkeep import alert_incidents
from cvelens.sources.tables import _exists, columns_of, read_table_or_empty, table_path
from cvelens.streaming.scoring import FILES_PER_BATCH, run_available, table_stream

SCHEMA = "id BIGINT, image_name STRING, image_tag STRING, alert_timestamp TIMESTAMP, alert_type STRING, severity STRING"
INBOX_SCHEMA = "id BIGINT, scan_id STRING, alert_timestamp TIMESTAMP, alert_type STRING, severity STRING"


def stored_alerts(spark: SparkSession, out_store: str) -> DataFrame:
    path = table_path(out_store, "incident_alerts")
    return spark.read.schema(SCHEMA).parquet(path) if _exists(spark, path) else spark.createDataFrame([], SCHEMA)


def new_alerts(delivered: DataFrame, known: DataFrame, scans: DataFrame) -> DataFrame:
    """The delivered alerts whose id is not ``known`` yet, with the image and tag of their scans.

    Both joins are merge joins: alerts and scans grow with the history, so neither is sent whole to the driver.
    """
    new = (delivered.filter(F.col("alert_timestamp").isNotNull()).dropDuplicates(["id"])
           .join(known.select("id").hint("merge"), "id", "left_anti"))
    heads = scans.filter(F.col("scan_id").isNotNull()).select("scan_id", "image_name", "image_tag")
    return new.join(heads.hint("merge"), "scan_id").select(*columns_of(SCHEMA))


def stream_alert_incidents(spark: SparkSession, store: str, out_store: str, gap: str = "24 hours",
                           checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Take in every alert delivered so far, then stop; returns the incidents.

    Alerts without a stored scan or without a time are left out.
    """
    inbox = table_path(out_store, "incident_alerts_inbox")

    def take_in(batch: DataFrame, epoch_id: int) -> None:
        batch.select(*columns_of(INBOX_SCHEMA)).write.mode("append").parquet(inbox)

    stream = table_stream(spark, store, "security_alerts", files_per_batch)
    run_available(stream.writeStream.foreachBatch(take_in), checkpoint or f"{out_store}/_checkpoints/incidents")
    if _exists(spark, inbox):
        scans = read_table_or_empty(spark, store, "scan_results")
        new = new_alerts(spark.read.schema(INBOX_SCHEMA).parquet(inbox), stored_alerts(spark, out_store), scans)
        new.write.mode("append").parquet(table_path(out_store, "incident_alerts"))
    return alert_incidents(stored_alerts(spark, out_store), gap)
