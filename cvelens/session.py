"""Spark session settings the jobs rely on.

All report cut-offs are stated in UTC, so the session time zone is pinned to
UTC.  Adaptive query execution is on so that shuffle partitions coalesce for
small inputs and skewed joins are split at run time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession

# Default reporting instant: the end of the scan window the tables cover.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def build_session(master: str | None = None, app_name: str = "cvelens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the cvelens jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Remove checkpoint files once the checkpointed data is no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # A reused session keeps its own settings; the time zone must still be UTC.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder so
    that every executor sees the same files.  The setting comes from the
    cluster (or, where a test owns the session, from ``setCheckpointDir``); it
    is an error to run such a job without it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "cvelens", f"{purpose}-{uuid.uuid4().hex[:12]}")


def as_utc(value) -> dt.datetime:
    """Normalise a datetime or ISO text to an aware UTC datetime."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def utc_midnight(value) -> dt.datetime:
    """Midnight (UTC) of the day of ``value``."""
    t = as_utc(value)
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def ship_package_code() -> None:
    """Pickle cvelens functions by value, so executors run UDFs without installing it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["cvelens"])


def materialize(spark: SparkSession, df):
    """Cut a DataFrame's lineage by checkpointing it to the shared checkpoint folder.

    The data is written below ``spark.checkpoint.dir``, so losing an executor
    later does not force a recomputation from the raw tables.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
