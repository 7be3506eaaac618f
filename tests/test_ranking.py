"""Hot-group ranking equals the plain window ranking."""

import pytest
from pyspark.sql import Window, functions as F

from cvelens.functions.ranking import in_order, positions
from cvelens.sources.tables import ScanStore


@pytest.mark.parametrize("hot_rows", [2, 7, 50])
@pytest.mark.parametrize("id_desc", [False, True])
def test_hot_groups_rank_like_a_window(spark, odd, hot_rows, id_desc):
    findings = ScanStore(spark, odd).findings.select("id", "scan_id", "severity", "cvss_score")
    keys = [F.asc("severity"), F.desc_nulls_last("cvss_score")]
    id_order = F.desc("id") if id_desc else F.asc("id")
    window = Window.partitionBy("scan_id").orderBy(*keys, id_order)
    want = findings.withColumn("position", F.row_number().over(window).cast("long"))
    got = positions(findings, "scan_id", keys, "id", id_desc=id_desc, hot_rows=hot_rows)
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0


def test_a_sort_has_as_many_tasks_as_its_rows_need(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("score"), "id")
    order = [F.desc("score"), F.asc("id")]
    got = in_order(rows, order, 1000, task_rows=100)
    sizes = got.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= 8 and max(r["count"] for r in sizes) < 250
    assert got.collect() == rows.orderBy(*order).collect()
