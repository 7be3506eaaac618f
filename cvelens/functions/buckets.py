"""Time buckets that split a busy series into ordered pieces of bounded size.

Windows over "the scans of one image and tag" are run per bucket of scan
time, so a series with a third of all scans is spread over many tasks.  A
bucket is normally ``bucket_hours`` long; a bucket holding more than
``hot_rows`` scans is cut further into one-second pieces.  Bucket ids grow
with time inside a series and scans with equal times always share a bucket,
which is all the bucketed windows rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Scans one bucket may hold before it is cut into one-second pieces.
HOT_BUCKET_ROWS = 200_000

_MICROS_PER_SECOND = 1_000_000


def with_time_buckets(timed: DataFrame, series: list[str], bucket_hours: int = 1,
                      hot_rows: int = HOT_BUCKET_ROWS, ts: str = "scan_timestamp",
                      counted: DataFrame | None = None) -> DataFrame:
    """Add a BIGINT ``bucket`` to rows with a non-null ``ts``.

    Busy buckets are found with a map-side count per (series, bucket) of
    ``counted`` (by default ``timed`` itself; a cheaper frame with the same
    series and times may stand in); there are at most (rows / ``hot_rows``)
    of them, so that list is broadcast.
    """
    seconds = bucket_hours * 3_600
    micros = F.unix_micros(ts)
    coarse = F.floor(micros / F.lit(seconds * _MICROS_PER_SECOND))
    rows = timed.withColumn("_coarse", coarse)
    counted = timed if counted is None else counted
    hot = (counted.filter(F.col(ts).isNotNull()).select(*series, coarse.alias("_coarse"))
           .groupBy(*series, "_coarse").count().filter(F.col("count") > hot_rows)
           .select(*series, "_coarse", F.lit(True).alias("_hot")))
    second = F.floor(micros / F.lit(_MICROS_PER_SECOND)) - F.col("_coarse") * F.lit(seconds)
    bucket = F.col("_coarse") * F.lit(seconds) + F.when(F.col("_hot"), second).otherwise(F.lit(0))
    return (rows.join(F.broadcast(hot), [*series, "_coarse"], "left")
            .withColumn("bucket", bucket.cast("bigint"))
            .drop("_coarse", "_hot"))
