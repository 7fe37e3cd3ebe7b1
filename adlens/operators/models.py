"""Conversion propensity models with Spark MLlib.

The search fits a small, seeded grid of MLlib classifiers (logistic
regression, random forest, gradient-boosted trees) on the propensity
training set and ranks them by ROC AUC on held-out users. Users are split
by a hash of ``user_id``, so the fan-out copies of one click never sit on
both sides. Trials run one after another, each fitted by the executors; the
search stops when the time budget is spent.

Predictors are the user-day's impression and click counts (NULL as 0), the
clicks per impression and the weekday. They describe the whole day of the
label, so the model measures same-day association rather than predicting
ahead.
"""

from __future__ import annotations

import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ["impressions", "clicks", "clicks_per_impression", "weekday"]
HOLDOUT_BUCKETS = 5  # one bucket in five of the users is held out
SEED = 42
FIRST_TRIAL_MINUTES = 2.0
TASKS_PER_CORE = 2  # of a trial's stages; every task reports to the driver, in hundreds of stages


def with_predictors(training: DataFrame, *kept: str) -> DataFrame:
    """Model inputs (NULL counts as 0), the label, the user-hash holdout flag and the ``kept`` columns."""
    imp = F.coalesce(F.col("impressions"), F.lit(0)).cast("double")
    clk = F.coalesce(F.col("clicks"), F.lit(0)).cast("double")
    return training.select(
        "user_id", "date", "converted",
        imp.alias("impressions"), clk.alias("clicks"),
        (clk / (imp + F.lit(1.0))).alias("clicks_per_impression"),
        F.coalesce(F.dayofweek("date"), F.lit(0)).cast("double").alias("weekday"),
        (F.pmod(F.xxhash64("user_id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("holdout"),
        F.col("converted").cast("double").alias("label"), *kept)


def candidate_grid() -> list[tuple[str, object]]:
    """(family, estimator) pairs tried in this order."""
    return [
        ("logistic_regression", LogisticRegression(maxIter=100, regParam=0.0)),
        ("random_forest", RandomForestClassifier(numTrees=60, maxDepth=6, seed=SEED)),
        ("gradient_boosted_trees", GBTClassifier(maxIter=40, maxDepth=4, seed=SEED)),
        ("logistic_regression", LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0)),
        ("random_forest", RandomForestClassifier(numTrees=120, maxDepth=10, seed=SEED)),
    ]


@dataclass
class SearchResult:
    trials: DataFrame
    best_trial_id: int
    best_family: str
    best_auc: float
    best_model: PipelineModel
    model_path: str | None = None


def _run_trial(spark: SparkSession, trial, seconds: float):
    """Run ``trial()`` (a fit plus its evaluation); cancel its Spark jobs after ``seconds``.

    The trial runs in a worker thread under its own job group. When the time
    is up the group's jobs are cancelled and ``None`` is returned.
    """
    sc = spark.sparkContext
    group = f"propensity-trial-{uuid.uuid4().hex}"
    outcome: dict = {}

    def work() -> None:
        sc.setJobGroup(group, "propensity model trial", interruptOnCancel=True)
        try:
            outcome["value"] = trial()
        except Exception as error:  # surfaced below unless the trial was cancelled
            outcome["error"] = error

    worker = threading.Thread(target=work, daemon=True)
    worker.start()
    worker.join(timeout=seconds)
    if worker.is_alive():
        sc.cancelJobGroup(group)
        worker.join()
        return None
    if "error" in outcome:
        raise outcome["error"]
    return outcome["value"]


def model_search(training: DataFrame, timeout_minutes: float = 10.0,
                 candidates: list[tuple[str, object]] | None = None) -> SearchResult:
    """Fit candidate classifiers until the budget is spent; rank by held-out ROC AUC.

    ``training`` must hold ``user_id, date, converted, impressions, clicks``.
    Trials start only while budget remains and are cancelled (their Spark jobs
    stopped) when it runs out. The first trial has at least ``FIRST_TRIAL_MINUTES``;
    if it doesn't end by then, the search fails with a ``TimeoutError``. Rows that agree in all predictors and the label are
    counted once and weighted, so a trial's work depends on the number of
    different user-days, not on the number of clicks, and its number of tasks
    on the cluster's cores, not on the input. The search is
    rejected when the held-out users hold a single class. Ties on AUC go to
    the lower trial id.
    """
    spark = training.sparkSession
    deadline = time.monotonic() + timeout_minutes * 60.0
    data = with_predictors(training).groupBy(*FEATURES, "label", "holdout").agg(
        F.count(F.lit(1)).cast("double").alias("weight")).coalesce(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism).cache()
    fit_rows = data.where(~F.col("holdout"))
    held_out = data.where(F.col("holdout"))
    classes = held_out.agg(F.countDistinct("label").alias("c")).first()["c"]
    if classes < 2:
        raise ValueError("the held-out users hold a single class; AUC is undefined")
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", weightCol="weight")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    results, models = [], {}
    for trial_id, (family, estimator) in enumerate(candidates or candidate_grid(), start=1):
        remaining = deadline - time.monotonic()
        if trial_id == 1:
            remaining = max(remaining, FIRST_TRIAL_MINUTES * 60)
        elif remaining <= 0:
            break
        estimator = estimator.copy()
        estimator.setLabelCol("label").setFeaturesCol("features").setWeightCol("weight")

        def trial(estimator=estimator):
            model = Pipeline(stages=[assembler, estimator]).fit(fit_rows)
            return model, evaluator.evaluate(model.transform(held_out))

        outcome = _run_trial(spark, trial, remaining)
        if outcome is None:
            break
        model, auc = outcome
        results.append((trial_id, family, float(auc)))
        models[trial_id] = model
    data.unpersist()
    if not results:
        raise TimeoutError("the first trial took too long")
    best = max(results, key=lambda r: (r[2], -r[0]))
    rows = [(t, f, a, t == best[0]) for t, f, a in results]
    trials = spark.createDataFrame(rows, "trial_id int, model_family string, holdout_auc double, best boolean")
    return SearchResult(trials, best[0], best[1], best[2], models[best[0]])


def score(model: PipelineModel, training: DataFrame) -> DataFrame:
    """Conversion probability per training row (user_id, date and converted copied)."""
    scored = model.transform(with_predictors(training))
    return scored.select("user_id", "date", F.col("converted").cast("int").alias("converted"),
                         vector_to_array("probability")[1].alias("probability"))


def logistic_coefficients(training: DataFrame, tol: float = 1e-10) -> DataFrame:
    """Unpenalised maximum-likelihood logistic regression of conversion on the day's counts.

    Fitted by iteratively reweighted least squares (MLlib's generalized
    linear regression), whose per-iteration work is one distributed
    aggregation of a 3 x 3 normal matrix.
    """
    data = training.select(
        F.coalesce(F.col("impressions"), F.lit(0)).cast("double").alias("impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("double").alias("clicks"),
        F.col("converted").cast("double").alias("label"))
    assembled = VectorAssembler(inputCols=["impressions", "clicks"], outputCol="features").transform(data)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0,
                                      maxIter=100, tol=tol, fitIntercept=True)
    model = glm.fit(assembled)
    spark: SparkSession = training.sparkSession
    coef = model.coefficients.toArray().tolist()
    return spark.createDataFrame(
        [("intercept", float(model.intercept)), ("impressions", float(coef[0])),
         ("clicks", float(coef[1]))], "term string, coefficient double")
