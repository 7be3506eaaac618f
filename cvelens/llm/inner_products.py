"""Exact top-k search by inner product, with early rejection by length and by partial sums.

Vectors are dealt into blocks from the longest to the shortest. The product of two vectors is at most
the product of their lengths, so a query skips blocks, and the rest of a block, once that bound is
below its k-th best score. What remains is rotated so that the first coordinates carry most of the
corpus's length (the singular vectors of all rows): the sum over those plus the product of the two
remainders' lengths bounds a score from above, and only pairs whose bound reaches the k-th best score
are computed in full, in whole numbers.

Queries are grouped as well, by the length from which on a vector can still matter to them. Each pair of a
group and a block is one unit of work of bounded size, and pairs whose bounds rule each other out are never
formed: neither their vectors nor their queries are moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cvelens.llm.storage import stored
from cvelens.session import ship_package_code

TOP = 5
BLOCK_ROWS = 8192
QUERY_ROWS = 4096

_STEP = 1024


def whole_components(embedding: Column) -> Column:
    """floor(256 * x) of every component; null if the vector or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256).cast("double")))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; shorter vectors are filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _rotation(rows: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all rows, strongest first, from the summed width x width products."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0), width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total.tolist())], names=["i", "x"])

    sums = rows.select("x").mapInArrow(products, "i int, x array<double>").groupBy("i").agg(
        F.array(*(F.sum(F.col("x")[k]) for k in range(width))).alias("x"))
    gram = np.zeros((width, width))
    for r in sums.collect():
        gram[r.i] = r.x
    return np.linalg.eigh(gram)[1][:, ::-1].copy()


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Which entries are among the ``top`` of their query: high scores first, then small ids."""
    order = np.lexsort((ids, -scores, query))
    sorted_query = query[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
    return order[rank < top]


def _search(rotation, width: int, top: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                          "score": pa.array([], pa.int64())})
        if not len(vectors) or not len(queries):
            return empty
        turn = rotation.value
        x, q = _matrix(vectors["x"], width), _matrix(queries["x"], width)
        ids, own = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        length = np.linalg.norm(x, axis=1)
        order = np.lexsort((ids, -length))
        x, ids, length = x[order], ids[order], length[order]
        head = max(1, width // 4)
        x_turned, q_turned = x @ turn, q @ turn
        x_rest, q_rest = np.linalg.norm(x_turned[:, head:], axis=1), np.linalg.norm(q_turned[:, head:], axis=1)
        q_length = np.linalg.norm(q, axis=1)
        least = queries["least"].to_numpy(zero_copy_only=False).astype(float)
        least = np.where(np.isnan(least), -np.inf, least)
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        slack = 1e-6 * (1 + q_length * length[0])  # rounding of the rotated sums
        for at in range(0, len(x), _STEP):
            part = slice(at, at + _STEP)
            open_ = np.flatnonzero(q_length * length[at] + slack >= least)
            if not len(open_):
                break
            bound = q_turned[open_, :head] @ x_turned[part, :head].T + np.outer(q_rest[open_], x_rest[part])
            near = bound + slack[open_, None] >= least[open_, None]
            if np.count_nonzero(near) > near.size // 8:
                scores = q[open_] @ x[part].T
                scores[own[open_, None] == ids[part]] = -np.inf
                if scores.shape[1] > top and np.isneginf(least[open_]).any():
                    least[open_] = np.maximum(least[open_], np.partition(scores, -top, axis=1)[:, -top])
                i, j = np.nonzero(scores >= least[open_, None])
                scores = scores[i, j]
            else:
                i, j = np.nonzero(near)
                scores = np.einsum("ij,ij->i", q[open_[i]], x[j + at])
            i, j = open_[i], j + at
            # Only scores that can still be among the best are sorted.
            good = (scores >= least[i]) & (own[i] != ids[j])
            i, j, scores = i[good], j[good], scores[good]
            merged = [np.append(a, b) for a, b in zip(found, (i, ids[j], scores), strict=True)]
            keep = _best(*merged, top)
            found = [a[keep] for a in merged]
            n = np.bincount(found[0], minlength=len(q))
            worst = np.full(len(q), np.inf)
            np.minimum.at(worst, found[0], found[2])
            least = np.where(n >= top, np.maximum(least, worst), least)
        return pa.table({"query_id": own[found[0]], "vec_id": found[1], "score": found[2].astype(np.int64)})
    return run


def _open_pairs(dealt: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The last block that each group of queries needs, and the last group that each block after the first is needed by.

    Blocks go from long to short vectors and groups from those that need short vectors to those that don't, so
    both are ranges from the start. There is one row per block and one per group, each for thousands of vectors.
    """
    spark = dealt.sparkSession
    blocks = dealt.groupBy("block").agg(F.sqrt(F.max("length")).alias("longest")).orderBy("block").toPandas()
    groups = asked.groupBy("group").agg(F.min("shortest").alias("shortest")).orderBy("group").toPandas()
    longest, shortest = blocks["longest"].to_numpy(float), groups["shortest"].to_numpy(float)
    needed = np.searchsorted(-longest, -shortest, "right")  # blocks with a vector that is long enough
    wanted = np.searchsorted(shortest, longest, "right")  # groups that such a vector can matter to
    last_block = [(int(g), int(blocks["block"][n - 1])) for g, n in zip(groups["group"], needed, strict=True)
                  if n and blocks["block"][n - 1] > 0]
    last_group = [(int(b), int(groups["group"][n - 1])) for b, n in zip(blocks["block"], wanted, strict=True) if n and b > 0]
    return (spark.createDataFrame(last_block, "group long, last_block int"),
            spark.createDataFrame(last_group, "block int, last_group long"))


def top_products(spark: SparkSession, vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` highest inner products of every query with all other rows: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; components count as floor(256 * x). Ties go to the smaller
    vec_id. A query with fewer other rows gets them all. Vectors that are null or hold a null or
    non-finite component take no part; of rows that share a vec_id the smallest vector counts; a shorter
    vector counts as if filled up with zeros.
    """
    ship_package_code()
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_components(F.col("embedding")).alias("x"))
    whole = whole.filter("vec_id is not null and x is not null").groupBy("vec_id").agg(F.min("x").alias("x"))
    length = F.aggregate("x", F.lit(0.0), lambda a, x: a + x * x)
    whole = stored(spark, whole.withColumn("length", length), "whole-vectors")
    n, width, n_queries = whole.agg(F.count("*"), F.max(F.size("x")), F.count_if(is_query)).first()
    schema = "query_id long, vec_id long, score long"
    width = max(width or 0, 1)
    blocks, groups = -(-n // BLOCK_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1
    rotation = spark.sparkContext.broadcast(_rotation(whole, width))
    dealt = stored(spark, whole.repartitionByRange(blocks, F.desc("length"), "vec_id").withColumn(
        "block", F.spark_partition_id()), "vector-blocks")
    search = _search(rotation, width, top)
    queries = dealt.filter(is_query).select("vec_id", "x", "length")
    dealt = dealt.select("vec_id", "x", "length", "block")

    def products(rows: DataFrame, asked: DataFrame) -> DataFrame:
        return (rows.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(search, schema))

    # The longest vectors first: they give every query a score that later candidates have to reach.
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    longest = stored(spark, products(dealt.filter("block = 0").withColumn("group", each), queries.select(
        "vec_id", "x", F.lit(0).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group"),
        F.lit(None).cast("double").alias("least"))), "longest-vectors")
    reached = longest.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("s")).select(
        F.col("query_id").alias("vec_id"), F.when(F.col("n") >= top, F.col("s")).cast("double").alias("least"))
    # A vector shorter than this can't reach the query's score; rounding is allowed for.
    shortest = F.when((F.col("least") > 0) & (F.col("length") > 0), F.col("least") / F.sqrt("length") * (1 - 1e-9))
    asked = queries.join(reached, "vec_id", "left").withColumn("shortest", F.coalesce(shortest, F.lit(0.0)))
    asked = stored(spark, asked.repartitionByRange(groups, "shortest", "vec_id").withColumn(
        "part", F.spark_partition_id().cast("long")), "query-groups")
    # A session may make more partitions than asked for; neighbouring ones share a group then.
    parts = 1 + (asked.agg(F.max("part")).first()[0] or 0)
    asked = asked.withColumn("group", F.floor(F.col("part") * min(groups, parts) / parts))
    last_block, last_group = _open_pairs(dealt, asked)
    later = dealt.join(F.broadcast(last_group), "block").withColumn(
        "group", F.explode(F.sequence(F.lit(0).cast("long"), "last_group")))
    asked = asked.join(F.broadcast(last_block), "group").withColumn("block", F.explode(F.sequence(F.lit(1), "last_block")))
    found = longest.union(products(later, asked.select("vec_id", "x", "block", "group", "least")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
