"""Nearest class centroid, a simple model every learned model should beat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_centroids(train: DataFrame, vector: str = "features", label: str = "cover_type", n_features: int = 54):
    """Mean scaled vector per class (nulls counted as 0), collected: one row per class."""
    filled = train.select(
        F.col(label), *[F.coalesce(F.col(vector)[i], F.lit(0.0)).alias(f"f{i}") for i in range(n_features)]
    )
    rows = filled.groupBy(label).agg(*[F.avg(f"f{i}").alias(f"f{i}") for i in range(n_features)]).collect()
    return sorted((int(r[label]), [float(r[f"f{i}"]) for i in range(n_features)]) for r in rows)


def predict_nearest(centroids, vector: Column) -> Column:
    """Class of the nearest centroid by squared Euclidean distance; ties to the lowest code."""
    codes = [c for c, _ in centroids]
    filled = F.transform(vector, lambda x: F.coalesce(x, F.lit(0.0)))
    dists = F.array(
        *[
            F.aggregate(
                F.zip_with(filled, F.lit(means), lambda x, m: (x - m) * (x - m)), F.lit(0.0), lambda a, b: a + b
            )
            for _, means in centroids
        ]
    )
    return F.element_at(F.lit(codes), F.array_position(dists, F.array_min(dists)).cast("int"))
