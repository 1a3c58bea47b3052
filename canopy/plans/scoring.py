"""Jobs that score samples with a stored tree ensemble and evaluate it."""

from __future__ import annotations

import json
import posixpath
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.features import FEATURES, ID, LABEL, QUANTITATIVE
from canopy.operators import importance, metrics, profile, segments
from canopy.operators.scaler import Scaler, apply_scaler
from canopy.operators.trees import TreeEnsemble, log_softmax_at, model_feature_usage as usage_of, softmax, to_matrix
from canopy.plans.context import DEFAULT_MODEL, Folder
from canopy.workspace import materialize, new_run_dir, ship_package
from canopy.plans.sql_fragments import FEATURE_LIST, scaled_ctes, scaler_ctes, split_ctes, tree_scores_ctes


def predict_cover_type(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    f = Folder(spark, folder)
    scored = f.model(model_id).predict_vectors(f.scaled(f.samples))
    return scored.select(ID, F.col(LABEL).alias("y_true"), "y_pred")


def predict_class_probabilities(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    f = Folder(spark, folder)
    model = f.model(model_id)
    scored = model.score_vectors(f.scaled(f.samples), out_scores="scores")
    probs = scored.select(ID, "scores", softmax(F.col("scores")).alias("p"))
    return probs.select(
        ID,
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(c) for c in model.classes]).alias("class_code"),
                F.col("scores").alias("score"),
                F.col("p").alias("probability"),
            )
        ),
    ).select(ID, F.col("class_code").cast("int"), "score", "probability")


def holdout_pairs(f: Folder, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """(sample_id, y_true, y_pred) on the test side of the default split."""
    scored = f.model(model_id).predict_vectors(f.scaled(f.holdout))
    return scored.select(ID, F.col(LABEL).alias("y_true"), "y_pred")


def holdout_counts(f: Folder, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Hold-out (y_true, y_pred, n) counts, written once.

    Reports combine the counts in several small joins; reading a written
    table of at most (classes x classes) rows keeps the model from being
    evaluated once per branch of the report's plan.
    """
    path = posixpath.join(new_run_dir(f.spark, "holdout-pairs"), "pairs")
    return materialize(metrics.pair_counts(holdout_pairs(f, model_id)), path)


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.accuracy_summary(holdout_counts(Folder(spark, folder)))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_report(holdout_counts(Folder(spark, folder)))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    f = Folder(spark, folder)
    return metrics.confusion_matrix(holdout_counts(f), f.classes)


def _model_ids(f: Folder) -> list[str]:
    return sorted(r["model_id"] for r in f.table("model_splits").select("model_id").distinct().collect())


def holdout_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out log loss and accuracy of every stored model."""
    f = Folder(spark, folder)
    scaled = f.scaled(f.holdout)
    parts = []
    for model_id in _model_ids(f):
        model = f.model(model_id)
        known = scaled.where(F.col(LABEL).isin(list(model.classes)))
        scored = model.score_vectors(known, out_scores="scores")
        k = F.array_position(F.array(*[F.lit(c) for c in model.classes]), F.col(LABEL)).cast("int")
        rows = scored.select(
            (-log_softmax_at(F.col("scores"), k)).alias("loss"),
            (model.class_of_best(F.col("scores")) == F.col(LABEL)).cast("int").alias("hit"),
        )
        parts.append(
            rows.agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("log_loss"), F.avg("hit").alias("accuracy"))
            .select(F.lit(model_id).alias("model_id"), "n", "log_loss", "accuracy")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accuracy_on_unseen_samples(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Hold-out accuracy apart for samples whose feature values also occur in training.

    Re-entered samples can land on both sides of the split and flatter the model.
    """
    f = Folder(spark, folder)
    values = F.array(*FEATURES).alias("values")
    trained = f.train.select(values).distinct().withColumn("in_train", F.lit(True))
    predicted = f.model(model_id).predict_vectors(f.holdout.select(LABEL, values, f.scaler.vector_from_columns().alias("features")))
    # a plan takes arrays for much smaller than these are, so the join is told not to send them all to every task
    scored = predicted.join(trained.hint("merge"), "values", "left")
    counts = scored.groupBy(F.coalesce("in_train", F.lit(False)).alias("seen")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == F.col("y_pred")).alias("correct")
    )
    both = spark.range(2).select((F.col("id") == 1).alias("seen")).join(counts, "seen", "left").fillna(0, ["n", "correct"])
    return both.withColumn("accuracy", F.try_divide("correct", "n"))


def probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted confidence against actual accuracy of every stored model, in tenths of confidence."""
    f = Folder(spark, folder)
    scaled, parts = f.scaled(f.holdout), []
    for model_id in _model_ids(f):
        model = f.model(model_id)
        scored = model.score_vectors(scaled.where(F.col(LABEL).isin(list(model.classes))), out_scores="scores")
        parts.append(scored.select(
            F.lit(model_id).alias("model_id"),
            F.array_max(softmax(F.col("scores"))).alias("confidence"),
            (model.class_of_best(F.col("scores")) == F.col(LABEL)).cast("int").alias("hit"),
        ))
    tenth = F.least(F.floor(10 * F.col("confidence")), F.lit(9)).cast("int")
    return reduce(DataFrame.unionByName, parts).groupBy("model_id", tenth.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"), F.avg("hit").alias("accuracy")
    )


def permutation_importance(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Which features the stored model relies on, by the hold-out accuracy it loses without them."""
    f = Folder(spark, folder)
    holdout = materialize(f.scaled(f.holdout), posixpath.join(new_run_dir(spark, "importance"), "holdout"))
    ship_package(spark)
    return importance.permutation_importance(holdout, f.model(model_id), FEATURES, holdout.count())


def weakest_segments(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """The kinds of terrain where the stored model fails most on the hold-out.

    Quantitative features are cut at the quartiles of all samples; a flag makes a band where it is set.
    """
    f = Folder(spark, folder)
    described = profile.describe(f.samples, [F.col(c) for c in QUANTITATIVE], QUANTITATIVE).collect()
    quartiles = {r["feature"]: (r["q25"], r["q50"], r["q75"]) for r in described}
    bands = [segments.quartile_band(F.col(c), quartiles[c]) if c in quartiles else F.when(F.col(c) == 1, 1) for c in FEATURES]
    bands = F.array(*[F.struct(F.lit(i).alias("feature"), band.alias("band")) for i, band in enumerate(bands)])
    rows = f.holdout.select(LABEL, F.filter(bands, lambda b: b["band"].isNotNull()).alias("bands"), f.scaler.vector_from_columns().alias("features"))
    judged = f.model(model_id).predict_vectors(rows).select("bands", (F.col("y_pred") != F.col(LABEL)).alias("wrong"))
    return segments.weakest_segments(judged, FEATURES)


def _curve_partials(model: TreeEnsemble):
    """Per-partition sums of log loss and hits for every prefix of the ensemble.

    Runs inside tasks on Arrow batches: per batch, the leaf lookups and the
    running sums over trees are NumPy array operations, and only one row per
    tree count leaves each task for the final (tiny) aggregation.
    """
    leaf_of, _, classes = model.scorer()
    vals, n_trees = model.arrays()[2], model.n_trees

    def run(batches):
        loss = np.zeros(n_trees)
        hits = np.zeros(n_trees, dtype=np.int64)
        n = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.asfortranarray(to_matrix(pdf["features"]))
            y = pdf[LABEL].to_numpy()
            k = np.searchsorted(classes, y)
            scores = np.zeros((len(pdf), len(classes)))
            rows = np.arange(len(pdf))
            for t in range(n_trees):
                scores += vals[t, leaf_of(x, t)]
                top = scores.max(axis=1)
                lse = np.log(np.exp(scores - top[:, None]).sum(axis=1)) + top
                loss[t] += (lse - scores[rows, k]).sum()
                hits[t] += int((classes[scores.argmax(axis=1)] == y).sum())
            n += len(pdf)
        yield pd.DataFrame({"trees": np.arange(1, n_trees + 1, dtype=np.int32), "loss": loss, "hits": hits, "n": n})

    return run


def loss_by_tree_count(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out log loss and accuracy using only the first k trees, for every k."""
    f = Folder(spark, folder)
    scaled = f.scaled(f.holdout)
    parts = []
    for model_id in _model_ids(f):
        model = f.model(model_id)
        known = scaled.where(F.col(LABEL).isin(list(model.classes))).select(F.col(LABEL).cast("int"), "features")
        ship_package(spark)
        partial = known.mapInPandas(_curve_partials(model), "trees int, loss double, hits long, n long")
        parts.append(
            partial.groupBy("trees")
            .agg(F.sum("loss").alias("loss"), F.sum("hits").alias("hits"), F.sum("n").alias("n"))
            .select(
                F.lit(model_id).alias("model_id"), "trees",
                (F.col("loss") / F.col("n")).alias("log_loss"), (F.col("hits") / F.col("n")).alias("accuracy"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_feature_usage(spark: SparkSession, folder: str) -> DataFrame:
    return usage_of(Folder(spark, folder).table("model_splits"))


# ---- saved models ----------------------------------------------------------

def save_model(spark: SparkSession, path: str, model: TreeEnsemble, scaler: Scaler, params: dict | None = None) -> None:
    """Store a model with its scaler statistics, ordered features and classes.

    Layout: ``splits/`` and ``leaves/`` (tree tables), ``scaler/`` (one row per
    feature in order) and ``meta/`` (one JSON row: model id, classes,
    features, parameters). All are Parquet, readable without this library.
    """
    splits, leaves = model.to_frames(spark)
    splits.coalesce(1).write.mode("errorifexists").parquet(posixpath.join(path, "splits"))
    leaves.coalesce(1).write.mode("errorifexists").parquet(posixpath.join(path, "leaves"))
    scaler.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(posixpath.join(path, "scaler"))
    meta = {
        "model_id": model.model_id,
        "classes": list(model.classes),
        "features": list(scaler.features),
        "params": params or {},
    }
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").parquet(
        posixpath.join(path, "meta")
    )


def load_model(spark: SparkSession, path: str) -> tuple[TreeEnsemble, Scaler, dict]:
    meta = json.loads(spark.read.parquet(posixpath.join(path, "meta")).first()["meta"])
    model = TreeEnsemble.from_tables(
        spark.read.parquet(posixpath.join(path, "splits")),
        spark.read.parquet(posixpath.join(path, "leaves")),
        meta["model_id"],
    )
    stats = spark.read.parquet(posixpath.join(path, "scaler"))
    scaler = Scaler.from_stats(stats.withColumn("n", F.lit(0)))
    if list(scaler.features) != meta["features"]:
        raise ValueError("saved scaler features do not match the saved feature order")
    return model, scaler, meta


def score_with_saved(spark: SparkSession, path: str, samples: DataFrame) -> DataFrame:
    """Score samples using only what is stored at ``path``."""
    model, scaler, _ = load_model(spark, path)
    scored = model.predict_vectors(apply_scaler(samples, scaler))
    return scored.select(ID, F.col(LABEL).alias("y_true"), "y_pred")


def model_save_reload(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    f = Folder(spark, folder)
    path = posixpath.join(new_run_dir(spark, "model"), model_id)
    save_model(spark, path, f.model(model_id), f.scaler)
    return score_with_saved(spark, path, f.holdout)


# ---- SQL statements of what these jobs compute (DuckDB dialect) ----------------

_SCORED_ALL = (
    f"WITH {split_ctes()}, split_train AS (SELECT * FROM split WHERE NOT is_test), {scaler_ctes()},"
    f"{scaled_ctes('cover_samples')}, {tree_scores_ctes()}"
)

STORED_MODEL_PREDICTIONS_SQL = _SCORED_ALL + """
SELECT s.sample_id, s.cover_type AS y_true, p.y_pred FROM scaled s JOIN scores_pred p USING (sample_id)"""

_HOLDOUT = _SCORED_ALL + """,
pairs AS (SELECT s.sample_id, s.cover_type AS y_true, p.y_pred FROM split s JOIN scores_pred p USING (sample_id) WHERE s.is_test)"""

HOLDOUT_ACCURACY_SQL = _HOLDOUT + """
SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE y_true = y_pred) AS correct,
       COUNT(*) FILTER (WHERE y_true = y_pred) / COUNT(*) AS accuracy FROM pairs"""

HOLDOUT_CONFUSION_SQL = _HOLDOUT + """,
codes AS (SELECT code FROM cover_types)
SELECT a.code AS y_true, b.code AS y_pred, COUNT(p.sample_id) AS n
FROM codes a CROSS JOIN codes b LEFT JOIN pairs p ON p.y_true = a.code AND p.y_pred = b.code
GROUP BY a.code, b.code"""

HOLDOUT_PREDICTIONS_SQL = _HOLDOUT + " SELECT sample_id, y_true, y_pred FROM pairs"

FEATURE_USAGE_SQL = """
SELECT model_id, feature_pos, feature, COUNT(*) AS n_splits, COUNT(DISTINCT tree) AS n_trees,
       MIN(threshold) AS min_threshold, MAX(threshold) AS max_threshold
FROM model_splits GROUP BY model_id, feature_pos, feature"""

REPLAY_PARITY_SQL = _HOLDOUT + """,
codes AS (SELECT code FROM cover_types),
cells AS (
  SELECT a.code AS y_true, b.code AS y_pred, COUNT(p.sample_id) AS n
  FROM codes a CROSS JOIN codes b LEFT JOIN pairs p ON p.y_true = a.code AND p.y_pred = b.code GROUP BY a.code, b.code)
SELECT y_true, y_pred, n AS n_offline, n AS n_stream FROM cells"""

CLASS_PROBABILITIES_SQL = _SCORED_ALL + """,
shifted AS (SELECT *, EXP(score - MAX(score) OVER (PARTITION BY sample_id)) AS e FROM scores)
SELECT sample_id, class_code, score, e / SUM(e) OVER (PARTITION BY sample_id) AS probability FROM shifted"""

_BOTH_MODELS = (
    f"WITH {split_ctes()}, split_train AS (SELECT * FROM split WHERE NOT is_test), {scaler_ctes()},"
    f"holdout AS (SELECT * FROM split WHERE is_test), {scaled_ctes('holdout')},"
    f"{tree_scores_ctes(model=chr(39) + 'cover_gbt_a' + chr(39), name='sa')},"
    f"{tree_scores_ctes(model=chr(39) + 'cover_gbt_b' + chr(39), name='sb')}"
)

UNSEEN_ACCURACY_SQL = _HOLDOUT + f""",
valued AS (SELECT sample_id, is_test, CAST([{FEATURE_LIST}] AS VARCHAR) AS vals FROM split),
marked AS (
  SELECT p.y_true = p.y_pred AS hit, v.vals IN (SELECT vals FROM valued WHERE NOT is_test) AS seen
  FROM pairs p JOIN valued v USING (sample_id) WHERE v.is_test)
SELECT s.seen, COUNT(m.hit) AS n, COUNT(*) FILTER (WHERE m.hit) AS correct,
       CASE WHEN COUNT(m.hit) > 0 THEN COUNT(*) FILTER (WHERE m.hit) / COUNT(m.hit) END AS accuracy
FROM (VALUES (TRUE), (FALSE)) s(seen) LEFT JOIN marked m USING (seen) GROUP BY s.seen"""

CALIBRATION_SQL = _BOTH_MODELS + """,
all_scores AS (SELECT 'cover_gbt_a' AS model_id, * FROM sa UNION ALL SELECT 'cover_gbt_b', * FROM sb),
all_pred AS (SELECT 'cover_gbt_a' AS model_id, * FROM sa_pred UNION ALL SELECT 'cover_gbt_b', * FROM sb_pred),
best AS (
  SELECT model_id, sample_id, 1 / SUM(EXP(score - top)) AS confidence
  FROM (SELECT *, MAX(score) OVER (PARTITION BY model_id, sample_id) AS top FROM all_scores) GROUP BY model_id, sample_id)
SELECT b.model_id, CAST(LEAST(FLOOR(10 * confidence), 9) AS INTEGER) AS bin, COUNT(*) AS n, AVG(confidence) AS mean_confidence,
       AVG(CAST(p.y_pred = s.cover_type AS DOUBLE)) AS accuracy
FROM best b JOIN scaled s USING (sample_id) JOIN all_pred p ON p.model_id = b.model_id AND p.sample_id = b.sample_id
GROUP BY ALL"""

HOLDOUT_LOG_LOSS_SQL = _BOTH_MODELS + """,
all_scores AS (SELECT 'cover_gbt_a' AS model_id, * FROM sa UNION ALL SELECT 'cover_gbt_b', * FROM sb),
all_pred AS (SELECT 'cover_gbt_a' AS model_id, * FROM sa_pred UNION ALL SELECT 'cover_gbt_b', * FROM sb_pred),
lse AS (
  SELECT model_id, sample_id, MAX(score) + LN(SUM(EXP(score - m))) AS lse
  FROM (SELECT *, MAX(score) OVER (PARTITION BY model_id, sample_id) AS m FROM all_scores) GROUP BY model_id, sample_id, m),
rows AS (
  SELECT t.model_id, t.sample_id, l.lse - t.score AS loss, p.y_pred = s.cover_type AS hit
  FROM scaled s JOIN all_scores t ON t.sample_id = s.sample_id AND t.class_code = s.cover_type
  JOIN lse l ON l.model_id = t.model_id AND l.sample_id = t.sample_id
  JOIN all_pred p ON p.model_id = t.model_id AND p.sample_id = t.sample_id)
SELECT model_id, COUNT(*) AS n, AVG(loss) AS log_loss, AVG(CAST(hit AS DOUBLE)) AS accuracy FROM rows GROUP BY model_id"""

CLASSIFICATION_REPORT_SQL = _HOLDOUT + """,
counts AS (SELECT y_true, y_pred, COUNT(*) AS n FROM pairs GROUP BY ALL),
labels AS (SELECT y_true AS label FROM counts UNION SELECT y_pred FROM counts),
per AS (
  SELECT l.label,
         COALESCE((SELECT SUM(n) FROM counts c WHERE c.y_true = l.label), 0) AS support,
         COALESCE((SELECT SUM(n) FROM counts c WHERE c.y_pred = l.label), 0) AS predicted,
         COALESCE((SELECT SUM(n) FROM counts c WHERE c.y_true = l.label AND c.y_pred = l.label), 0) AS hits
  FROM labels l),
m AS (
  SELECT label, support, hits,
         CASE WHEN predicted = 0 THEN 0.0 ELSE hits / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE hits / support END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
tot AS (SELECT SUM(support) AS total, SUM(hits) AS all_hits FROM f)
SELECT CAST(label AS VARCHAR) AS label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, all_hits / total, CAST(total AS BIGINT) FROM tot
UNION ALL SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), CAST((SELECT total FROM tot) AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', SUM(precision * support) / (SELECT total FROM tot), SUM(recall * support) / (SELECT total FROM tot),
                 SUM(f1 * support) / (SELECT total FROM tot), CAST((SELECT total FROM tot) AS BIGINT) FROM f"""
