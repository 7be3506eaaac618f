"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cvelens.session import new_work_dir


def stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` once below ``spark.checkpoint.dir`` and read them back.

    Later steps read the files, so a lost executor costs no recomputation of what came before, and
    row order and partitioning inside a file stay the same at each reading.
    """
    path = new_work_dir(spark, purpose)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
