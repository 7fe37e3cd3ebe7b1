"""Propensity training job: training set, time-boxed model search, saved model, scores.

The training set is stored as a table first, which cuts the lineage back to
the raw events: every trial reads the stored rows, and a lost executor costs
a re-read of a few Parquet files rather than a recomputation of the joins.
The best model is saved to a new version folder; a ``_committed`` marker is
written only after the save finished, so a stopped run never leaves a
half-written model that readers would pick up.
"""

from __future__ import annotations

import logging
import time

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators import models, propensity
from adlens.sources.tables import TableStore

TRAINING_TABLE = "propensity_training_set"
MODEL_NAME = "propensity_model"
COMMIT_MARKER = "_committed/_SUCCESS"

log = logging.getLogger(__name__)


def store_training_set(store: TableStore, layers) -> DataFrame:
    return store.write(propensity.propensity_training_set(layers.impressions, layers.clicks,
                                                          layers.orders), TRAINING_TABLE)


def training_set(store: TableStore, layers) -> DataFrame:
    """The stored training set, built and stored when absent or older than the inputs."""
    if store.is_current(TRAINING_TABLE):
        return store.read(TRAINING_TABLE)
    return store_training_set(store, layers)


def save_best_model(store: TableStore, result: models.SearchResult) -> str:
    """Save the best trial's pipeline to a new model version; return its path."""
    path = store.new_version_path(MODEL_NAME, f"trial{result.best_trial_id}")
    result.best_model.save(path)
    spark = store.spark
    (spark.createDataFrame([(result.best_trial_id, result.best_family, result.best_auc)],
                           "trial_id int, model_family string, holdout_auc double")
     .coalesce(1).write.mode("errorifexists").json(f"{path}/_committed"))
    result.model_path = path
    return path


def load_best_model(store: TableStore) -> tuple[PipelineModel, str] | None:
    path = store.current_path(MODEL_NAME, COMMIT_MARKER)
    if path is None:
        return None
    return PipelineModel.load(path), path


def ensure_model(store: TableStore, layers) -> PipelineModel:
    """The saved best model, searched for when none is saved yet."""
    loaded = load_best_model(store)
    if loaded is None:
        run_model_search(store, layers)
        loaded = load_best_model(store)
    return loaded[0]


def run_model_search(store: TableStore, layers, timeout_minutes: float = 10.0) -> models.SearchResult:
    started = time.monotonic()
    training = store_training_set(store, layers)
    # The budget covers the training set and leaves room for a first trial that outlasts it.
    spent = (time.monotonic() - started) / 60 + models.FIRST_TRIAL_MINUTES
    result = models.model_search(training, timeout_minutes - spent)
    path = save_best_model(store, result)
    log.info("best propensity trial %d (%s, holdout AUC %.4f) saved to %s",
             result.best_trial_id, result.best_family, result.best_auc, path)
    return result


def propensity_training_job(store: TableStore, layers, timeout_minutes: float = 10.0) -> DataFrame:
    """Labels, features and training set; search; save the best model; reload it and score.

    Returns one summary row: the best trial, its model path, the number of
    scored rows and the held-out AUC of the reloaded model's scores.
    """
    result = run_model_search(store, layers, timeout_minutes)
    model, path = load_best_model(store)
    training = store.read(TRAINING_TABLE)
    scored = models.score(model, training)
    holdout = models.with_predictors(training).where(F.col("holdout")).select("user_id").distinct()
    held = scored.join(holdout, "user_id", "left_semi").select(
        F.col("converted").cast("double").alias("label"), F.col("probability").alias("score"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score").evaluate(held)
    spark = store.spark
    return spark.createDataFrame(
        [(result.best_trial_id, result.best_family, result.best_auc, path,
          result.trials.count(), scored.count(), float(auc))],
        "best_trial_id int, model_family string, holdout_auc double, model_path string, "
        "trials bigint, scored_rows bigint, reloaded_holdout_auc double")
