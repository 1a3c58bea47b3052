"""Training jobs: boosted trees on the standardised training side, end to end."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.features import FEATURES, ID, LABEL, QUANTITATIVE
from canopy.operators import metrics, prepare, profile
from canopy.operators.boosting import BoostingParams, BoostingResult, train_softmax_trees
from canopy.plans.context import Folder
from canopy.plans.scoring import save_model, score_with_saved
from canopy.plans.splitting import export_parts
from canopy.workspace import new_run_dir

MODEL_ID = "cover_softmax_trees"


def fit(f: Folder, params: BoostingParams, work_dir: str) -> BoostingResult:
    """Train on the scaled train side of the default split."""
    train = f.scaled(f.train)
    classes = sorted(int(r[LABEL]) for r in train.select(LABEL).distinct().collect())
    return train_softmax_trees(train, classes, params, posixpath.join(work_dir, "boosting"), MODEL_ID, FEATURES)


def fit_boosted_classifier(
    spark: SparkSession, folder: str, rounds: int = 1000, depth: int = 6, learning_rate: float = 0.1
) -> DataFrame:
    """Train and predict the hold-out; the model is stored with its scaler and parameters."""
    f = Folder(spark, folder)
    run = new_run_dir(spark, "boosting")
    params = BoostingParams(rounds=rounds, depth=depth, learning_rate=learning_rate)
    result = fit(f, params, run)
    path = posixpath.join(run, "model")
    save_model(spark, path, result.model, f.scaler, vars(params))
    return score_with_saved(spark, path, f.holdout)


def training_loss_curve(spark: SparkSession, folder: str, rounds: int = 1000, depth: int = 6) -> DataFrame:
    f = Folder(spark, folder)
    result = fit(f, BoostingParams(rounds=rounds, depth=depth), new_run_dir(spark, "boosting"))
    return spark.createDataFrame(result.losses, "iteration int, loss double").orderBy("iteration")


def train_cover_model(spark: SparkSession, folder: str, rounds: int = 1000, depth: int = 6, learning_rate: float = 0.1) -> DataFrame:
    """Profile, split, standardise, train, evaluate, save, reload and export.

    Side outputs land in the run folder: ``profile`` and ``class_counts``,
    the saved ``model`` (with scaler statistics and feature order),
    ``loss_curve``, ``report`` and ``accuracy`` on the hold-out, and the CSV
    splits under ``splits``. Returns the reloaded model's hold-out
    predictions.
    """
    f = Folder(spark, folder)
    run = new_run_dir(spark, "train")
    labelled = f.samples.where(F.col(LABEL).isNotNull())
    profile.describe(labelled, [F.col(c) for c in QUANTITATIVE], QUANTITATIVE).write.parquet(posixpath.join(run, "profile"))
    prepare.class_distribution(labelled).write.parquet(posixpath.join(run, "class_counts"))
    f.scaler_stats.write.parquet(posixpath.join(run, "scaler"))
    params = BoostingParams(rounds=rounds, depth=depth, learning_rate=learning_rate)
    result = fit(f, params, run)
    spark.createDataFrame(result.losses, "iteration int, loss double").write.parquet(posixpath.join(run, "loss_curve"))
    path = posixpath.join(run, "model")
    save_model(spark, path, result.model, f.scaler, vars(params))
    before = result.model.predict_vectors(f.scaled(f.holdout)).select(ID, F.col("y_pred").alias("_before"))
    after = score_with_saved(spark, path, f.holdout)
    mismatched = after.join(before, ID).where(F.col("y_pred") != F.col("_before")).count()
    if mismatched:
        raise RuntimeError(f"reloaded model disagrees with the trained one on {mismatched} rows")
    counts = metrics.pair_counts(after)
    metrics.classification_report(counts).write.parquet(posixpath.join(run, "report"))
    metrics.accuracy_summary(counts).write.parquet(posixpath.join(run, "accuracy"))
    export_parts(f.samples, posixpath.join(run, "splits"))
    return after
