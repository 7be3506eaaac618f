"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelens.llm.storage import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node with a link; component is its smallest reachable node.

    ``links`` has the long columns a and b, in any direction, repeats allowed. Alternating stars: every
    node first hands its larger, then its smaller neighbours to the smallest node it knows, until each
    component is one star. Rounds grow with the logarithm of the longest chain, and every round is a
    grouped minimum (combined before the shuffle) and a join that adaptive execution can split.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    pairs, state = stored(spark, pairs, "links"), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        pairs = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Now a > b in every pair: hand the smaller neighbours of a, and a itself, to the smallest of them.
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        pairs = (pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).filter("a != b").distinct())
        pairs = stored(spark, pairs, "links")
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
