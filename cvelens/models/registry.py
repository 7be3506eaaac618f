"""Versioned model sets: scaler statistics, forest nodes and the risk forest.

A model set lives in ``<root>/<version>/``; it becomes visible only when its
marker ``<root>/_published/<version>/`` is written, after every part is
complete.  The newest published version is the latest model set, so a
half-written set is never loaded and publishing needs no in-place rename.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from cvelens.models.isolation_forest import IsolationForestModel
from cvelens.models.scaling import RobustScaler
from cvelens.models.training import AnomalyDetector, RiskModel


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def save_model_set(spark: SparkSession, root: str, version: str, detector: AnomalyDetector,
                   risk: RiskModel) -> str:
    base = f"{root.rstrip('/')}/{version}"
    spark.createDataFrame(detector.scaler.to_pandas()).write.mode("errorifexists").parquet(f"{base}/scaler")
    spark.createDataFrame(detector.forest.nodes).write.mode("errorifexists").parquet(f"{base}/forest")
    meta = {"psi": detector.forest.psi, "n_trees": detector.forest.n_trees, "threshold": detector.threshold,
            "training_rows": detector.training_rows, "flagged": detector.flagged,
            "importances": detector.importances, "features": detector.forest.features,
            "risk_importances": [list(t) for t in risk.importances]}
    spark.createDataFrame([(json.dumps(meta),)], "meta STRING").coalesce(1).write.mode("errorifexists") \
        .parquet(f"{base}/meta")
    risk.forest.write().save(f"{base}/risk_forest")
    spark.createDataFrame([(version,)], "version STRING").coalesce(1).write.mode("errorifexists") \
        .parquet(f"{root.rstrip('/')}/_published/{version}")
    return base


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version under ``root``, or None."""
    path, fs = _fs(spark, f"{root.rstrip('/')}/_published")
    if not fs.exists(path):
        return None
    done = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        marker, _ = _fs(spark, f"{st.getPath().toString()}/_SUCCESS")
        if fs.exists(marker):
            done.append(name)
    return max(done) if done else None


def load_model_set(spark: SparkSession, root: str, version: str | None = None
                   ) -> tuple[AnomalyDetector, RiskModel, str]:
    version = version or latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published model set under {root}")
    base = f"{root.rstrip('/')}/{version}"
    meta = json.loads(spark.read.parquet(f"{base}/meta").first()["meta"])
    scaler = RobustScaler.from_pandas(spark.read.parquet(f"{base}/scaler").toPandas())
    nodes: pd.DataFrame = spark.read.parquet(f"{base}/forest").toPandas()
    forest = IsolationForestModel(meta["features"], nodes, meta["psi"], meta["n_trees"], meta["threshold"])
    detector = AnomalyDetector(scaler, forest, meta["threshold"], meta["training_rows"], meta["flagged"],
                               meta["importances"])
    risk = RiskModel(RandomForestClassificationModel.load(f"{base}/risk_forest"),
                     [tuple(t) for t in meta["risk_importances"]])
    return detector, risk, version
