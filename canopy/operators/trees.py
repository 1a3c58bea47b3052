"""Scoring with oblivious (symmetric) tree ensembles.

Every tree applies one split per level to every row: level ``l`` contributes
bit ``2**l`` to the leaf number when the feature value is greater than the
level's threshold (a null value is never greater). Each leaf holds one score
per class; a row's class scores are the sums over trees, its prediction the
class with the highest score (ties to the lowest code), and its probabilities
the softmax of the scores.

A model does not grow with the data, so it is collected once and shipped with a
vectorised Arrow function. Scoring is then a narrow projection with no join and
no shuffle, identical for tables and streams.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import numpy as np
import pandas as pd
import pyarrow as pa

from canopy.workspace import ship_package

#: Rows scored together.
BLOCK_ROWS = 16_384

SPLITS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType(), False),
        T.StructField("tree", T.IntegerType(), False),
        T.StructField("level", T.IntegerType(), False),
        T.StructField("feature_pos", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("threshold", T.DoubleType(), False),
    ]
)
LEAVES_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType(), False),
        T.StructField("tree", T.IntegerType(), False),
        T.StructField("leaf", T.IntegerType(), False),
        T.StructField("class_code", T.IntegerType(), False),
        T.StructField("value", T.DoubleType(), False),
    ]
)


@dataclass(frozen=True)
class TreeEnsemble:
    """An oblivious tree ensemble held on the driver."""

    model_id: str
    classes: tuple[int, ...]
    # splits[t] = ((feature_pos, threshold), ...) by level
    splits: tuple[tuple[tuple[int, float], ...], ...]
    # values[t] = leaf-major scores: values[t][leaf * n_classes + k]
    values: tuple[tuple[float, ...], ...]
    feature_names: tuple[str, ...] = ()

    @property
    def n_trees(self) -> int:
        return len(self.splits)

    @staticmethod
    def from_tables(splits: DataFrame, leaves: DataFrame, model_id: str) -> "TreeEnsemble":
        """Collect one model from split and leaf tables."""
        leaves_m = leaves.where(F.col("model_id") == model_id)
        split_rows = (
            splits.where(F.col("model_id") == model_id)
            .select("tree", "level", "feature_pos", "feature", "threshold")
            .toArrow()
            .to_pylist()
        )
        leaf_rows = leaves_m.select("tree", "leaf", "class_code", "value").toArrow().to_pylist()
        if not leaf_rows:
            raise ValueError(f"model {model_id!r} has no leaves")
        return TreeEnsemble.from_rows(model_id, split_rows, leaf_rows)

    @staticmethod
    def from_rows(model_id: str, split_rows, leaf_rows) -> "TreeEnsemble":
        classes = tuple(sorted({int(r["class_code"]) for r in leaf_rows}))
        k_of = {c: k for k, c in enumerate(classes)}
        trees = sorted({int(r["tree"]) for r in split_rows} | {int(r["tree"]) for r in leaf_rows})
        by_tree: dict[int, dict[int, tuple[int, float]]] = {t: {} for t in trees}
        names: dict[int, str] = {}
        for r in split_rows:
            by_tree[int(r["tree"])][int(r["level"])] = (int(r["feature_pos"]), float(r["threshold"]))
            names[int(r["feature_pos"])] = r["feature"]
        splits = tuple(tuple(by_tree[t][lvl] for lvl in sorted(by_tree[t])) for t in trees)
        index = {t: i for i, t in enumerate(trees)}
        vals = [[0.0] * ((1 << len(splits[i])) * len(classes)) for i in range(len(trees))]
        for r in leaf_rows:
            i = index[int(r["tree"])]
            vals[i][int(r["leaf"]) * len(classes) + k_of[int(r["class_code"])]] = float(r["value"])
        return TreeEnsemble(model_id, classes, splits, tuple(tuple(v) for v in vals),
                            tuple(names.get(i, "") for i in range(max(names) + 1)) if names else ())

    # ---- scoring -----------------------------------------------------
    # Scoring runs as vectorised Arrow functions: Spark splits rows into Arrow
    # batches, and per batch every level of a tree is one NumPy comparison.
    # The model travels with the UDF (its size is checked when collected), so
    # scoring is a narrow projection with no join and no shuffle, for tables
    # and streams alike.

    def arrays(self):
        """(positions [T, D], thresholds [T, D], values [T, 2**D, C], classes [C])."""
        depths = {len(levels) for levels in self.splits}
        if len(depths) != 1:
            raise ValueError("all trees of an oblivious ensemble must have the same depth")
        d = depths.pop()
        pos = np.array([[p for p, _ in levels] for levels in self.splits], dtype=np.int64).reshape(self.n_trees, d)
        thr = np.array([[t for _, t in levels] for levels in self.splits], dtype=np.float64).reshape(self.n_trees, d)
        vals = np.array(self.values, dtype=np.float64).reshape(self.n_trees, 1 << d, len(self.classes))
        return pos, thr, vals, np.array(self.classes, dtype=np.int64)

    def scorer(self):
        """(leaf_of, scores_of, classes): NumPy functions of a matrix of features, for use in tasks."""
        ship_package(SparkSession.getActiveSession())
        pos, thr, vals, classes = self.arrays()

        def leaf_of(x: np.ndarray, tree: int) -> np.ndarray:
            """Leaf number of every row in one tree; NaN (null) is never greater."""
            leaf = np.zeros(len(x), dtype=np.int64)
            for level, (feature, threshold) in enumerate(zip(pos[tree], thr[tree])):
                leaf += (x[:, feature] > threshold).astype(np.int64) << level
            return leaf

        def scores_of(x: np.ndarray) -> np.ndarray:
            """Summed leaf scores, tree by tree in blocks of rows, so memory does not grow with the model."""
            out = np.zeros((len(x), len(classes)))
            for start in range(0, len(x), BLOCK_ROWS):
                block, sums = np.asfortranarray(x[start:start + BLOCK_ROWS]), out[start:start + BLOCK_ROWS]
                for tree in range(len(pos)):
                    sums += vals[tree, leaf_of(block, tree)]
            return out

        return leaf_of, scores_of, classes

    def score_column(self, vector: Column) -> Column:
        """``array<double>`` of class scores (ascending class code)."""
        _, scores_of, classes = self.scorer()

        @F.arrow_udf(T.ArrayType(T.DoubleType()))
        def scores(vectors: pa.Array) -> pa.Array:
            ends = np.arange(len(vectors) + 1, dtype="i4") * len(classes)
            return pa.ListArray.from_arrays(ends, scores_of(arrow_matrix(vectors)).ravel())

        return scores(vector)

    def predict_column(self, vector: Column) -> Column:
        """Class with the highest score; the lowest code wins ties."""
        _, scores_of, classes = self.scorer()

        @F.arrow_udf(T.IntegerType())
        def predict(vectors: pa.Array) -> pa.Array:
            return pa.array(classes[scores_of(arrow_matrix(vectors)).argmax(axis=1)], pa.int32())

        return predict(vector)

    def predict_rows(self, rows: Column) -> Column:
        """Predicted class per element of an ``array<array<double>>`` column.

        A message stays one row: all its feature rows are scored in one batch
        and the predictions keep the message's row order.
        """
        _, scores_of, classes = self.scorer()

        @F.arrow_udf(T.ArrayType(T.IntegerType()))
        def predict(messages: pa.Array) -> pa.Array:
            best = classes[scores_of(arrow_matrix(messages.flatten())).argmax(axis=1)]
            sizes = messages.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype("i4")
            return pa.ListArray.from_arrays(ends, pa.array(best, pa.int32()), mask=messages.is_null())

        return predict(rows)

    def class_of_best(self, scores: Column) -> Column:
        """Class with the highest score in a scores array; the lowest code wins ties."""
        return F.element_at(F.array(*[F.lit(c) for c in self.classes]), F.array_position(scores, F.array_max(scores)).cast("int"))

    def score_vectors(self, df: DataFrame, vector: str = "features", out_scores: str = "scores") -> DataFrame:
        return df.withColumn(out_scores, self.score_column(F.col(vector)))

    def predict_vectors(self, df: DataFrame, vector: str = "features", out: str = "y_pred") -> DataFrame:
        return df.withColumn(out, self.predict_column(F.col(vector)))

    # ---- storage -----------------------------------------------------
    def to_frames(self, spark) -> tuple[DataFrame, DataFrame]:
        names = self.feature_names
        split_rows = [
            (self.model_id, t, lvl, pos, names[pos] if pos < len(names) else "", float(thr))
            for t, levels in enumerate(self.splits)
            for lvl, (pos, thr) in enumerate(levels)
        ]
        c = len(self.classes)
        leaf_rows = [
            (self.model_id, t, i // c, self.classes[i % c], float(v))
            for t, vals in enumerate(self.values)
            for i, v in enumerate(vals)
        ]
        return spark.createDataFrame(split_rows, SPLITS_SCHEMA), spark.createDataFrame(leaf_rows, LEAVES_SCHEMA)


def arrow_matrix(vectors: pa.Array) -> np.ndarray:
    """The matrix of equal-length Arrow lists, without a Python object for each row; null -> NaN."""
    if len(vectors) == 0:
        return np.zeros((0, 0))
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(vectors[0]))


def to_matrix(vectors: pd.Series) -> np.ndarray:
    """The same of a pandas series of equal-length vectors."""
    if len(vectors) == 0:
        return np.zeros((0, 0))
    return np.concatenate(vectors.to_list()).astype(np.float64).reshape(len(vectors), -1)


def softmax(scores: Column) -> Column:
    """Probabilities from class scores, shifted by the maximum for stability."""
    m = F.array_max(scores)
    exps = F.transform(scores, lambda s: F.exp(s - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, e: acc + e)
    return F.transform(exps, lambda e: e / total)


def log_softmax_at(scores: Column, k: Column) -> Column:
    """Natural log of the softmax probability at 1-based position ``k``."""
    m = F.array_max(scores)
    lse = F.log(F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + F.exp(s - m))) + m
    return F.element_at(scores, k) - lse


def model_feature_usage(splits: DataFrame) -> DataFrame:
    """Per model and feature position: split count, tree count and threshold range."""
    return splits.groupBy("model_id", "feature_pos", "feature").agg(
        F.count(F.lit(1)).alias("n_splits"),
        F.countDistinct("tree").alias("n_trees"),
        F.min("threshold").alias("min_threshold"),
        F.max("threshold").alias("max_threshold"),
    ).select("model_id", F.col("feature_pos").cast("int"), "feature", "n_splits", "n_trees", "min_threshold", "max_threshold")
