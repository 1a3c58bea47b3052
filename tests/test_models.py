"""Tree ensembles: scoring against a brute-force reading of the trees, storage, training laws."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from canopy.operators.scaler import Scaler, apply_scaler, fit_scaler
from canopy.operators.split import stratified_split
from canopy.operators.trees import TreeEnsemble
from canopy.plans.scoring import load_model, save_model
from canopy.sources.tables import read_samples


def _toy_model() -> TreeEnsemble:
    # Two depth-2 trees over three features and three classes, made up for the test.
    splits = ((((0, 0.0), (1, 0.5))), (((2, -1.0), (0, 1.0))))
    rng = np.random.default_rng(7)
    values = tuple(tuple(float(v) for v in rng.normal(size=4 * 3)) for _ in range(2))
    return TreeEnsemble("toy", (2, 5, 7), splits, values, ("a", "b", "c"))


def _brute(model: TreeEnsemble, x):
    scores = np.zeros(len(model.classes))
    for t, levels in enumerate(model.splits):
        leaf = sum((1 << lvl) for lvl, (pos, thr) in enumerate(levels) if x[pos] is not None and x[pos] > thr)
        scores += np.array(model.values[t]).reshape(-1, len(model.classes))[leaf]
    return scores, model.classes[int(np.argmax(scores))]


def test_scoring_matches_brute_force(spark):
    model = _toy_model()
    random.seed(3)
    rows = [(i, [random.choice([None, random.uniform(-2, 2)]) for _ in range(3)]) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, features array<double>")
    got = model.score_vectors(model.predict_vectors(df), out_scores="scores").collect()
    for r in got:
        scores, best = _brute(model, r["features"])
        assert np.allclose(r["scores"], scores) and r["y_pred"] == best


def test_message_scoring_keeps_order(spark):
    model = _toy_model()
    msgs = [(0, [[0.1, 0.6, 0.0], [1.5, None, -2.0]]), (1, [[-1.0, 2.0, 3.0]])]
    df = spark.createDataFrame(msgs, "id int, rows array<array<double>>")
    got = {r["id"]: r["p"] for r in df.select("id", model.predict_rows(F.col("rows")).alias("p")).collect()}
    assert got == {i: [_brute(model, x)[1] for x in rows] for i, rows in msgs}


def test_ties_go_to_lowest_code(spark):
    model = TreeEnsemble("tie", (3, 4), (((0, 0.0),),), ((1.0, 1.0, 0.0, 0.0),), ("a",))
    df = spark.createDataFrame([(1, [-1.0])], "id int, features array<double>")
    assert model.predict_vectors(df).first()["y_pred"] == 3


def test_save_and_reload_scores_identically(spark):
    model = _toy_model()
    stats = spark.createDataFrame([(0, "a", 4, 0.0, 1.0), (1, "b", 4, 1.0, 2.0), (2, "c", 4, None, 1.0)],
                                  "pos int, feature string, n long, mean double, scale double")
    scaler = Scaler.from_stats(stats)
    path = os.path.join(tempfile.mkdtemp(prefix="canopy-model-"), "m")
    save_model(spark, path, model, scaler, {"rounds": 2})
    loaded, loaded_scaler, meta = load_model(spark, path)
    assert loaded == model and loaded_scaler == scaler and meta["classes"] == [2, 5, 7]


@pytest.fixture(scope="module")
def small_train(spark, sf0001):
    samples = read_samples(spark, sf0001)
    split = stratified_split(samples)
    scaler = Scaler.from_stats(fit_scaler(split.where(~F.col("is_test"))))
    return apply_scaler(split.where(~F.col("is_test")), scaler), apply_scaler(split.where(F.col("is_test")), scaler)
