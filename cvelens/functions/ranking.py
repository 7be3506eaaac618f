"""Exact 1-based positions within groups that stay parallel when a group is huge.

Ordinary groups are ranked with one window each.  A group holding more than
``hot_rows`` rows (for example every finding with a NULL scan id) would put
all its rows in one task, so hot groups are ranked by a distributed sort:
their rows are range-partitioned on (group, sort keys, id) into partitions of
about ``hot_rows`` rows and sorted inside each partition.  A row's position is
then the number of rows of its group in earlier partitions (a running sum over
a summary with one row per partition and group) plus its place inside its own
partition.  The sort order is total (ids are unique), so the positions do not
depend on where the partition boundaries fall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cvelens.session import materialize

HOT_GROUP_ROWS = 1_000_000
# Whole rows, with their texts, that one task sorts.
SORTED_ROWS = 200_000


def in_order(df: DataFrame, order: list[Column], n_rows: int, task_rows: int = SORTED_ROWS) -> DataFrame:
    """``df`` in total order, sorted in tasks of about ``task_rows`` rows.

    ``n_rows`` is the number of rows of ``df`` or more.  A plain sort has as many tasks as the session sets,
    however many rows there are, and merges tasks whose texts compress well, so its tasks grow with the table.
    """
    parts = max(1, -(-n_rows // task_rows))
    return df.repartitionByRange(parts, *order).orderBy(*order)


def positions(df: DataFrame, group: str, keys: list[Column], id_col: str, id_desc: bool = False,
              out: str = "position", hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Add ``out``: the row's place in its group ordered by ``keys``, then by id.

    ``keys`` are sort expressions (``F.asc``, ``F.desc_nulls_last`` ...); ids
    must be unique.  NULL ``group`` values form one group of their own.
    """
    id_order = F.desc(id_col) if id_desc else F.asc(id_col)
    gkey = F.coalesce(F.col(group).cast("string"), F.lit("\u0000null"))
    tagged = df.withColumn("_g", gkey)
    sizes = tagged.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    # Kept cached (it is tiny) because the ranked result reads it again when it runs.
    hot = sizes.filter(F.col("_n") > hot_rows).persist()
    hot_total = hot.agg(F.sum("_n")).first()[0] or 0
    # Hot groups number at most rows / hot_rows, so their keys are a bounded broadcast.
    hot_keys = F.broadcast(hot.select("_g"))

    normal = tagged.join(hot_keys, "_g", "left_anti")
    w = Window.partitionBy("_g").orderBy(*keys, id_order)
    normal = normal.withColumn(out, F.row_number().over(w).cast("long"))
    if hot_total == 0:
        return normal.drop("_g")

    parts = int(hot_total // hot_rows) + 1
    # Checkpointed so the partition-derived ids stay fixed if a task is recomputed.
    heavy = materialize(df.sparkSession, tagged.join(hot_keys, "_g", "left_semi")
                        .repartitionByRange(parts, F.asc("_g"), *keys, id_order)
                        .sortWithinPartitions(F.asc("_g"), *keys, id_order)
                        .withColumn("_m", F.monotonically_increasing_id())
                        .withColumn("_p", F.shiftright("_m", 33)))
    summary = heavy.groupBy("_p", "_g").agg(F.count(F.lit(1)).alias("_c"), F.min("_m").alias("_first"))
    earlier = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.withColumn("_o", F.coalesce(F.sum("_c").over(earlier), F.lit(0))).drop("_c")
    ranked = (heavy.join(F.broadcast(offsets), ["_p", "_g"])
              .withColumn(out, (F.col("_o") + (F.col("_m") - F.col("_first")) + 1).cast("long"))
              .drop("_m", "_p", "_o", "_first"))
    return normal.unionByName(ranked).drop("_g")
