"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting.  Each tree sees ``psi = min(max_samples, n)`` rows: those with the
lowest seeded hash of (key, tree), so every row can enter every tree and the
forest does not depend on partitioning.  Only rows below a hash bound that holds
a few more than ``psi`` rows are shuffled, one group per tree, and the trees are
grown with NumPy inside ``applyInPandas``.
A tree splits a uniformly chosen non-constant input at a uniform point until
depth ``ceil(log2(psi))``.

Scoring.  The forest has at most ``n_trees * (2 psi - 1)`` nodes; it is
collected once, broadcast, and every row is scored in Arrow batches by walking
all trees at once with vectorised NumPy indexing, a few hundred rows at a time, so
that a worker's memory doesn't depend on the batch.  The raw score is
``-2 ** (-mean path length / c(psi))`` in [-1, 0); lower is more anomalous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cvelens.session import materialize, ship_package_code

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = ("tree INT, node INT, feature INT, threshold DOUBLE, left INT, right INT, "
               "size INT, depth INT")


def average_path_length(n) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n items."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict[str, list]:
    """One isolation tree as flat node arrays (leaves have feature -1)."""
    nodes = {"feature": [], "threshold": [], "left": [], "right": [], "size": [], "depth": []}

    def new_node(depth):
        for k, v in (("feature", -1), ("threshold", 0.0), ("left", -1), ("right", -1), ("size", 0),
                     ("depth", depth)):
            nodes[k].append(v)
        return len(nodes["feature"]) - 1

    stack = [(np.arange(len(X)), new_node(0))]
    while stack:
        rows, node = stack.pop()
        depth = nodes["depth"][node]
        nodes["size"][node] = len(rows)
        if depth >= max_depth or len(rows) <= 1:
            continue
        sub = X[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        q = int(rng.choice(usable))
        thr = float(rng.uniform(lo[q], hi[q]))
        go_left = sub[:, q] <= thr
        left, right = new_node(depth + 1), new_node(depth + 1)
        nodes["feature"][node], nodes["threshold"][node] = q, thr
        nodes["left"][node], nodes["right"][node] = left, right
        stack.append((rows[~go_left], right))
        stack.append((rows[go_left], left))
    return nodes


def _grow_fn(features: list[str], psi: int, seed: int):
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        sample = pdf.sort_values(["hash", "key_id"], kind="mergesort").head(psi)
        nodes = pd.DataFrame(grow_tree(sample[features].to_numpy(dtype=float), np.random.default_rng([seed, tree]),
                                       max_depth))
        nodes.insert(0, "node", np.arange(len(nodes), dtype=np.int32))
        nodes.insert(0, "tree", np.int32(tree))
        return nodes
    return grow


@dataclass
class IsolationForestModel:
    features: list[str]
    nodes: pd.DataFrame
    psi: int
    n_trees: int
    threshold: float | None = None

    def _packed(self) -> dict[str, np.ndarray]:
        nd = self.nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        counts = nd.groupby("tree")["node"].count().sort_index()
        offsets = np.concatenate([[0], np.cumsum(counts.to_numpy())[:-1]]).astype(np.int64)
        off = offsets[np.searchsorted(counts.index.to_numpy(), nd["tree"].to_numpy())]
        left = np.where(nd["left"] >= 0, nd["left"] + off, -1)
        right = np.where(nd["right"] >= 0, nd["right"] + off, -1)
        leaf_value = nd["depth"].to_numpy(float) + average_path_length(nd["size"].to_numpy())
        return {"feature": nd["feature"].to_numpy(np.int64), "threshold": nd["threshold"].to_numpy(float),
                "left": left.astype(np.int64), "right": right.astype(np.int64),
                "leaf_value": leaf_value, "roots": offsets,
                "max_depth": int(nd["depth"].max()) if len(nd) else 0,
                "norm": float(average_path_length([self.psi])[0]) or 1.0}

    def raw_score_column(self, spark: SparkSession, cols: list[Column] | None = None) -> Column:
        """A column with the raw isolation score of the (scaled) input columns."""
        ship_package_code()
        bc = spark.sparkContext.broadcast(self._packed())
        cols = cols if cols is not None else [F.col(c) for c in self.features]

        @F.pandas_udf("double")
        def score(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(score_batch(bc.value, batch.to_numpy(dtype=float)))

        return score(F.struct(*[c.cast("double") for c in cols]))


# Rows walked at once: each takes several numbers per tree.
ROWS_AT_ONCE = 256


def score_batch(packed: dict, X: np.ndarray) -> np.ndarray:
    """Raw isolation scores of a batch of rows."""
    scores = np.zeros(len(X))
    for start in range(0, len(X), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        scores[rows] = _walk_trees(packed, X[rows])
    return scores


def _walk_trees(packed: dict, X: np.ndarray) -> np.ndarray:
    """Raw isolation scores of some rows, walking every tree at once."""
    m = X.shape[0]
    cur = np.broadcast_to(packed["roots"], (m, len(packed["roots"]))).copy()
    rows = np.arange(m)[:, None]
    feature, threshold = packed["feature"], packed["threshold"]
    for _ in range(packed["max_depth"] + 1):
        f = feature[cur]
        inner = f >= 0
        if not inner.any():
            break
        x = X[rows, np.maximum(f, 0)]
        nxt = np.where(x <= threshold[cur], packed["left"][cur], packed["right"][cur])
        cur = np.where(inner, nxt, cur)
    depth = packed["leaf_value"][cur].mean(axis=1)
    return -np.power(2.0, -depth / packed["norm"])


# Rows drawn for a tree, relative to the rows wanted; the surplus makes a
# second, wider draw practically never needed.
DRAW_SURPLUS = 1.5


def draw_samples(spark: SparkSession, df: DataFrame, key: str, n_trees: int, psi: int, n: int,
                 seed: int) -> DataFrame:
    """At least ``psi`` of the ``n`` rows for each tree, with a ``hash`` to choose among them.

    One hash deals a row to at most one of as many trees as the wanted share
    allows, so over many rows a single hash serves all trees.
    """
    share = min(1.0, DRAW_SURPLUS * psi / n)
    while True:
        dealt = int(1 / share)  # trees served by one hash
        place = lambda r: F.floor(F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.lit(r)), F.lit(1 << 53)) / F.lit(share * (1 << 53)))
        trees = F.array(*(F.when(place(r) < min(dealt, n_trees - r), place(r).cast("int") + r) for r in range(0, n_trees, dealt)))
        drawn = materialize(spark, df.withColumn("tree", F.explode(F.array_compact(trees))).withColumn(
            "hash", F.xxhash64(F.lit(seed), F.col(key), F.col("tree"), F.lit("order"))))
        if share >= 1 or drawn.groupBy("tree").count().filter(F.col("count") >= psi).count() == n_trees:
            return drawn
        share = min(1.0, share * 2)


def fit_isolation_forest(spark: SparkSession, df: DataFrame, features: list[str], key: str = "scan_id",
                         n_trees: int = 200, max_samples: int = 256, seed: int = 42) -> IsolationForestModel:
    """Grow the forest from the (already scaled) input columns of ``df``."""
    ship_package_code()
    n = df.count()
    if n == 0:
        raise ValueError("no training rows")
    psi = int(min(max_samples, n))
    keyed = df.select(F.col(key).cast("string").alias("key_id"), *[F.col(c).cast("double").alias(c) for c in features])
    nodes = (draw_samples(spark, keyed, "key_id", n_trees, psi, n, seed).groupBy("tree")
             .applyInPandas(_grow_fn(features, psi, seed), NODE_SCHEMA).toPandas())
    return IsolationForestModel(list(features), nodes, psi, n_trees)
