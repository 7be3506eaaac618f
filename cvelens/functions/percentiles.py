"""Exact percentiles of many columns without gathering a column's values in one task.

Equal values are counted before any shuffle, and the counts are dealt out by value range. The size of
each range tells in which ranges the wanted positions lie; only those are read again, each on its own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from cvelens.session import materialize


def exact_percentiles(df: DataFrame, columns: list[str], shares: list[float]) -> dict[str, list[float | None]]:
    """The percentiles of each column at ``shares`` (0 to 1), interpolated linearly between neighbours.

    Nulls don't count; a column without values has None everywhere.
    """
    spark = df.sparkSession
    cells = F.array(*(F.struct(F.lit(i).alias("at"), F.col(c).cast("double").alias("value"))
                      for i, c in enumerate(columns)))
    counts = (df.select(F.explode(cells).alias("cell")).select("cell.*").filter("value IS NOT NULL")
              .groupBy("at", "value").agg(F.count(F.lit(1)).alias("n")))
    # Checkpointed so that a range keeps its number if a task runs again.
    ranges = materialize(spark, counts.repartitionByRange("at", "value").withColumn("part", F.spark_partition_id()))
    sizes = {}
    for r in ranges.groupBy("at", "part").agg(F.sum("n").alias("n")).orderBy("at", "part").collect():
        sizes.setdefault(r["at"], []).append((r["part"], r["n"]))

    wanted = set()
    for at, parts in sizes.items():
        last, before = sum(n for _, n in parts) - 1, 0
        places = {f(s * last) for s in shares for f in (math.floor, math.ceil)}
        for part, n in parts:
            wanted |= {(at, part, p, p - before) for p in places if before <= p < before + n}
            before += n
    if not wanted:
        return {c: [None] * len(shares) for c in columns}
    places = spark.createDataFrame(sorted(wanted), "at INT, part INT, place LONG, inside LONG")
    upto = F.sum("n").over(Window.partitionBy("at", "part").orderBy("value"))
    found = (ranges.join(F.broadcast(places.select("at", "part").distinct()), ["at", "part"], "left_semi")
             .withColumn("upto", upto).join(F.broadcast(places), ["at", "part"])
             .filter("inside < upto AND inside >= upto - n").select("at", "place", "value").collect())
    value = {(r["at"], r["place"]): r["value"] for r in found}

    def interpolated(at: int, share: float) -> float | None:
        if at not in sizes:
            return None
        place = share * (sum(n for _, n in sizes[at]) - 1)
        low, high = value[at, math.floor(place)], value[at, math.ceil(place)]
        return low if low == high else low + (high - low) * (place - math.floor(place))

    return {c: [interpolated(i, s) for s in shares] for i, c in enumerate(columns)}
