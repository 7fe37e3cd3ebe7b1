"""Propensity models: planted signal is learned, reloads score identically, MLE is exact."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from adlens import queries
from adlens.operators import models
from adlens.plans import training
from adlens.plans.layers import Layers
from adlens.sources.tables import TableStore
from tests.conftest import data_dir


def _planted(spark, n=4000, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        imp = int(rng.integers(0, 12))
        clk = int(rng.integers(1, 4))
        p = 1 / (1 + np.exp(-(-1.0 - 0.4 * imp + 0.9 * clk)))
        rows.append((i % 700 if i % 97 else None, dt.date(2026, 1, 1) + dt.timedelta(days=i % 30),
                     int(rng.random() < p), imp if i % 13 else None, clk))
    return spark.createDataFrame(rows, "user_id int, date date, converted int, impressions bigint, clicks bigint")


def test_logistic_coefficients_match_newton(spark):
    df = _planted(spark)
    got = {r.term: r.coefficient for r in models.logistic_coefficients(df).collect()}
    pdf = df.toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf.impressions.fillna(0).to_numpy(float),
                         pdf.clicks.fillna(0).to_numpy(float)])
    y = pdf.converted.to_numpy(float)
    b = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ b))
        step = np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    assert got["intercept"] == pytest.approx(b[0], rel=1e-4)
    assert got["impressions"] == pytest.approx(b[1], rel=1e-4)
    assert got["clicks"] == pytest.approx(b[2], rel=1e-4)


def test_search_learns_planted_signal_and_respects_budget(spark):
    df = _planted(spark)
    result = models.model_search(df, timeout_minutes=0.0)
    rows = result.trials.collect()
    assert len(rows) == 1 and rows[0].trial_id == 1 and rows[0].best
    full = models.model_search(df, timeout_minutes=10.0).trials.collect()
    assert sum(r.best for r in full) == 1
    best = max(full, key=lambda r: (r.holdout_auc, -r.trial_id))
    assert best.best and best.holdout_auc > 0.7


def test_tasks_of_a_trial_follow_the_cores(spark):
    parts = []

    class Watched(LogisticRegression):
        def _fit(self, dataset):
            parts.append(dataset.rdd.getNumPartitions())
            return super()._fit(dataset)

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        models.model_search(_planted(spark), candidates=[("logistic_regression", Watched(maxIter=2))])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(parts) == 1 and parts[0] <= models.TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def test_saved_model_reloads_and_scores_identically(spark, tmp_path):
    df = _planted(spark, n=1500)
    store = TableStore(spark, str(tmp_path / "store"))
    result = models.model_search(df, timeout_minutes=0.0)
    path = training.save_best_model(store, result)
    model, loaded_path = training.load_best_model(store)
    assert loaded_path == path
    a = {(r.user_id, r.date, i): r.probability for i, r in enumerate(models.score(result.best_model, df).orderBy("user_id", "date", "converted").collect())}
    b = {(r.user_id, r.date, i): r.probability for i, r in enumerate(models.score(model, df).orderBy("user_id", "date", "converted").collect())}
    assert a == b
    assert all(0.0 <= v <= 1.0 for v in a.values())


def test_scoring_on_test_tables_reaches_quality(spark):
    folder = data_dir("sf0.01")
    trials = queries.propensity_model_search(spark, folder, timeout_minutes=10.0).collect()
    assert max(r.holdout_auc for r in trials) >= 0.75
    scored = queries.propensity_scoring(spark, folder)
    assert scored.count() == queries.propensity_training_set(spark, folder).count()
    store = queries.batch.dataset_store(spark, folder)
    held = models.with_predictors(training.training_set(store, Layers(spark, folder))).where("holdout")
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    joined = scored.join(held.select("user_id").distinct(), "user_id", "left_semi")
    auc = BinaryClassificationEvaluator(labelCol="converted", rawPredictionCol="probability").evaluate(
        joined.selectExpr("cast(converted as double) as converted", "probability"))
    assert auc >= 0.75


def test_search_cancels_a_trial_that_outlasts_the_budget(spark):
    import time
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    df = _planted(spark, n=3000)
    slow = RandomForestClassifier(numTrees=400, maxDepth=14, seed=1)
    start = time.monotonic()
    candidates = [("logistic_regression", LogisticRegression(maxIter=20))] + [
        ("random_forest", slow)] * 5
    result = models.model_search(df, timeout_minutes=0.02, candidates=candidates)
    rows = result.trials.collect()
    assert rows[0].trial_id == 1
    assert len(rows) < len(candidates)
    assert time.monotonic() - start < 60
