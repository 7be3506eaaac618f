"""Behaviour of the anomaly detector, the split and the risk classifier."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cvelens.models import isolation_forest as iso
from cvelens.models.registry import latest_version, load_model_set, save_model_set
from cvelens.models.split import holdout_quotas
from cvelens.models.training import (
    checked_rows, fit_anomaly_detector, fit_risk_model, split_rows, training_rows,
)
from cvelens.models.risk import RiskForestParams
from cvelens.operators.features import ANOMALY_INPUTS
from cvelens.session import materialize
from cvelens.sources.tables import ScanStore

SMALL_FOREST = RiskForestParams(num_trees=20)


@pytest.fixture(scope="module")
def rows(spark, sf001):
    s = ScanStore(spark, sf001)
    return checked_rows(spark, training_rows(s.scans, s.findings))


@pytest.fixture(scope="module")
def detector(spark, rows):
    return fit_anomaly_detector(spark, rows)


def test_scaler_matches_numpy_quartiles(rows, detector):
    pdf = rows.select(*ANOMALY_INPUTS).toPandas().astype(float)
    for i, c in enumerate(ANOMALY_INPUTS):
        q1, med, q3 = np.percentile(pdf[c], [25, 50, 75])
        assert detector.scaler.medians[i] == pytest.approx(med)
        assert detector.scaler.iqrs[i] == pytest.approx(q3 - q1)
    assert sum(detector.importances) == pytest.approx(1.0)


def test_about_a_tenth_flagged_and_scores_in_range(spark, rows, detector):
    scored = detector.score(spark, rows)
    agg = scored.agg(F.count_if("is_anomaly").alias("k"), F.count(F.lit(1)).alias("n"),
                     F.min("raw_score").alias("lo"), F.max("raw_score").alias("hi"),
                     F.min("anomaly_score").alias("alo"), F.max("anomaly_score").alias("ahi")).first()
    assert abs(agg.k / agg.n - 0.1) <= 0.02
    assert -1.0 <= agg.lo and agg.hi < 0.0
    assert 0.5 <= agg.alo and agg.ahi <= 0.7311


def test_equal_inputs_get_equal_scores(spark, rows, detector):
    scored = detector.score(spark, rows)
    spread = scored.groupBy(*ANOMALY_INPUTS).agg((F.max("raw_score") - F.min("raw_score")).alias("d"))
    assert spread.agg(F.max("d")).first()[0] == 0.0


def test_forest_does_not_depend_on_partitioning(spark, rows, detector):
    other = fit_anomaly_detector(spark, rows.repartition(7))
    assert other.threshold == detector.threshold
    a = detector.forest.nodes.sort_values(["tree", "node"]).reset_index(drop=True)
    b = other.forest.nodes.sort_values(["tree", "node"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_planted_outliers_rank_highest(spark):
    # Made-up rows for the test: a dense cloud plus five far-away points.
    rng = np.random.default_rng(7)
    normal = rng.normal(0, 1, size=(400, 3))
    outliers = rng.normal(12, 1, size=(5, 3))
    X = np.vstack([normal, outliers])
    pdf = pd.DataFrame(X, columns=["a", "b", "c"])
    pdf.insert(0, "scan_id", [f"s{i}" for i in range(len(pdf))])
    df = spark.createDataFrame(pdf)
    model = iso.fit_isolation_forest(spark, df, ["a", "b", "c"], n_trees=100, max_samples=128)
    scored = df.withColumn("raw", model.raw_score_column(spark)).orderBy("raw").limit(5)
    assert {r.scan_id for r in scored.collect()} == {f"s{i}" for i in range(400, 405)}


def test_split_sizes_and_stability(spark, rows):
    a = split_rows(rows)
    b = split_rows(rows.repartition(5))
    assert a.select("scan_id", "part", "fold").exceptAll(b.select("scan_id", "part", "fold")).count() == 0
    n = rows.count()
    counts = {r.risk_label: r["count"] for r in rows.groupBy("risk_label").count().collect()}
    test = {r.risk_label: r["count"] for r in a.filter("part = 'test'").groupBy("risk_label").count().collect()}
    assert sum(test.values()) == -(-n // 5)
    for label, k in counts.items():
        assert abs(test.get(label, 0) - 0.2 * k) <= 1
    folds = a.filter("part = 'train'").groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]


def test_quotas_are_exact():
    q = holdout_quotas({0: 417, 1: 183}, 0.2)
    assert sum(q.values()) == 120 and q == {0: 83, 1: 37}
    q = holdout_quotas({0: 3, 1: 3, 2: 3}, 0.2)
    assert sum(q.values()) == 2 and all(abs(v - 0.6) <= 1 for v in q.values())


def test_risk_scores_follow_the_label(spark, rows):
    parts = materialize(spark, split_rows(rows))
    model = fit_risk_model(parts, SMALL_FOREST)
    scored = model.score(rows)
    agg = scored.agg(
        F.avg(((F.col("risk_score") >= 50).cast("int") == F.col("risk_label")).cast("double")).alias("agree"),
        F.max(F.abs(F.col("confidence_score") - F.greatest("risk_score", 100 - F.col("risk_score")) / 100))
        .alias("conf_err"),
        F.min("risk_score").alias("lo"), F.max("risk_score").alias("hi")).first()
    assert agg.agree >= 0.95
    assert agg.conf_err < 1e-9
    assert 0 <= agg.lo and agg.hi <= 100
    assert sum(imp for _, imp, _ in model.importances) == pytest.approx(1.0)


def test_model_set_round_trip(spark, rows, detector, scratch_dir):
    parts = materialize(spark, split_rows(rows))
    model = fit_risk_model(parts, SMALL_FOREST)
    save_model_set(spark, scratch_dir, "v20250101T000000", detector, model)
    assert latest_version(spark, scratch_dir) == "v20250101T000000"
    det2, risk2, _ = load_model_set(spark, scratch_dir)
    a = detector.score(spark, rows).select("scan_id", "raw_score", "is_anomaly")
    b = det2.score(spark, rows).select("scan_id", "raw_score", "is_anomaly")
    assert a.exceptAll(b).count() == 0
    ra = model.score(rows).select("scan_id", "risk_score")
    rb = risk2.score(rows).select("scan_id", "risk_score")
    assert ra.exceptAll(rb).count() == 0


def test_too_few_rows_is_an_error(spark, rows):
    with pytest.raises(ValueError):
        checked_rows(spark, rows.limit(5))


def test_held_out_accuracy(spark, rows):
    from cvelens.models.risk import classification_metrics
    parts = materialize(spark, split_rows(rows))
    model = fit_risk_model(parts, SMALL_FOREST)
    held_out = classification_metrics(model.score(parts.filter("part = 'test'")))
    assert held_out["accuracy"] >= 0.9 and held_out["samples"] == -(-rows.count() // 5)


def test_every_tree_draws_enough_of_all_rows(spark):
    from cvelens.models.isolation_forest import draw_samples
    df = spark.range(20_000).selectExpr("CAST(id AS STRING) AS key_id")
    drawn = draw_samples(spark, df, "key_id", 50, 256, 20_000, 42)
    sizes = [r["count"] for r in drawn.groupBy("tree").count().collect()]
    assert len(sizes) == 50 and min(sizes) >= 256 and max(sizes) < 600
    # 50 draws of about 384 rows: without a common pool, most rows of them differ.
    assert drawn.select("key_id").distinct().count() > 10_000
    assert draw_samples(spark, df.limit(300), "key_id", 5, 256, 300, 42).count() == 5 * 300


def test_scoring_a_large_batch_takes_little_memory():
    rng = np.random.default_rng(1)
    trees = [pd.DataFrame(iso.grow_tree(rng.normal(size=(256, 3)), rng, 8)).assign(tree=t) for t in range(200)]
    nodes = pd.concat([t.assign(node=range(len(t))) for t in trees])
    packed = iso.IsolationForestModel(["a", "b", "c"], nodes, 256, 200)._packed()
    rows = rng.normal(size=(5000, 3))
    tracemalloc.start()
    scores = iso.score_batch(packed, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10e6  # all rows at once take over 30 MB
    assert np.array_equal(scores[1000:1003], iso.score_batch(packed, rows[1000:1003]))
