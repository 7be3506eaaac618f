"""Random-forest risk classifier on the rule-based high-risk label.

Training, evaluation and cross-validation all run in MLlib on the cluster; the
driver only sees a handful of numbers (class counts, confusion counts,
importances).  Classes are balanced with instance weights ``n / (2 n_c)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from cvelens.operators.features import RISK_INPUTS


@dataclass
class RiskForestParams:
    num_trees: int = 200
    max_depth: int = 10
    min_instances_per_node: int = 2
    max_bins: int = 64
    seed: int = 42
    # Larger node groups mean fewer passes over the data per tree level.
    max_memory_mb: int = 1024


def assemble(df: DataFrame, inputs: list[str] = RISK_INPUTS) -> DataFrame:
    """Add the ``features`` vector of the risk inputs (NULL as 0)."""
    filled = df.na.fill(0, subset=inputs)
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(filled)


def balanced_weights(df: DataFrame, label: str = "risk_label") -> DataFrame:
    """Add ``weight`` = n / (2 n_c); a single-class label is an error."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    if len(counts) < 2:
        raise ValueError("the risk label has a single class; the classifier cannot be trained")
    n = sum(counts.values())
    w = F.lit(None).cast("double")
    for value, k in counts.items():
        w = F.when(F.col(label) == F.lit(value), F.lit(n / (len(counts) * k))).otherwise(w)
    return df.withColumn("weight", w)


def fit_risk_forest(train: DataFrame, params: RiskForestParams | None = None,
                    label: str = "risk_label") -> RandomForestClassificationModel:
    p = params or RiskForestParams()
    data = balanced_weights(assemble(train), label).withColumn("label", F.col(label).cast("double"))
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                numTrees=p.num_trees, maxDepth=p.max_depth,
                                minInstancesPerNode=p.min_instances_per_node, maxBins=p.max_bins,
                                featureSubsetStrategy="sqrt", seed=p.seed,
                                maxMemoryInMB=p.max_memory_mb, cacheNodeIds=True)
    return rf.fit(data)


def score_risk_forest(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``p_risk`` (probability of label 1), ``risk_score`` (0-100) and ``confidence_score``."""
    prob = vector_to_array(F.col("probability"))
    out = model.transform(assemble(df)).withColumn("p_risk", prob[1])
    return (out.withColumn("risk_score", F.col("p_risk") * 100.0)
            .withColumn("confidence_score", F.greatest(F.col("p_risk"), 1.0 - F.col("p_risk")))
            .drop("features", "rawPrediction", "probability", "prediction"))


def classification_metrics(scored: DataFrame, label: str = "risk_label") -> dict:
    """Accuracy, precision, recall and F1 of class 1 (threshold 0.5), and ROC AUC."""
    pred = (F.col("p_risk") > 0.5).cast("int")
    y = F.col(label)
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if((pred == 1) & (y == 1)).alias("tp"),
                     F.count_if((pred == 1) & (y == 0)).alias("fp"),
                     F.count_if((pred == 0) & (y == 0)).alias("tn"),
                     F.count_if((pred == 0) & (y == 1)).alias("fn")).first()
    n, tp, fp, tn, fn = row["n"], row["tp"], row["fp"], row["tn"], row["fn"]
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    auc = None
    if tp + fn > 0 and tn + fp > 0:
        ev = BinaryClassificationEvaluator(rawPredictionCol="p_risk", labelCol="y", numBins=0)
        auc = ev.evaluate(scored.select(F.col("p_risk"), y.cast("double").alias("y")))
    return {"samples": n, "accuracy": (tp + tn) / n if n else 0.0, "precision": precision,
            "recall": recall, "f1": f1, "roc_auc": auc}


def cross_validate(train: DataFrame, params: RiskForestParams | None = None, folds: int = 5,
                   label: str = "risk_label") -> tuple[float, float, list[float]]:
    """Mean and population std of accuracy over the ``fold`` column's stratified folds."""
    train = train.persist()
    accs = []
    for k in range(folds):
        model = fit_risk_forest(train.filter(F.col("fold") != k), params, label)
        scored = score_risk_forest(model, train.filter(F.col("fold") == k))
        accs.append(classification_metrics(scored, label)["accuracy"])
    train.unpersist()
    mean = sum(accs) / len(accs)
    std = (sum((a - mean) ** 2 for a in accs) / len(accs)) ** 0.5
    return mean, std, accs


def feature_importances(model: RandomForestClassificationModel, inputs: list[str] = RISK_INPUTS
                        ) -> list[tuple[str, float, int]]:
    """(input, importance, rank) with rank by importance descending, ties by input order."""
    imp = [float(x) for x in model.featureImportances.toArray()]
    order = sorted(range(len(inputs)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(inputs[i], imp[i], rank[i]) for i in range(len(inputs))]
