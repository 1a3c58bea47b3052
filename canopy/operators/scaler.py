"""Standardisation with frozen training statistics.

Statistics are the mean and the population standard deviation of every
feature's non-null training values; a feature whose values are all equal (or
absent) gets scale 1, so it maps to 0 rather than failing on a zero divisor.
The statistics are one small row per feature and are applied as literals, so
scaling is a single projection that stays inside generated code, and the same
frozen values serve batch jobs and streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.features import FEATURES

STATS_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("n", T.LongType(), False),
        T.StructField("mean", T.DoubleType(), True),
        T.StructField("scale", T.DoubleType(), False),
    ]
)


def fit_scaler(train: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row per feature: pos, feature, n, mean and scale.

    The features are turned into (pos, value) pairs and aggregated by
    position: five small aggregates instead of hundreds of wide ones, with
    map-side partial aggregation, so the shuffle carries one row per feature
    per task.
    """
    pairs = train.select(F.posexplode(F.array(*[F.col(f).cast("double") for f in features])).alias("pos", "x"))
    stats = pairs.groupBy("pos").agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("sd"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    names = F.lit(list(features))
    return stats.select(
        F.col("pos").cast("int").alias("pos"),
        F.element_at(names, F.col("pos") + 1).alias("feature"),
        F.col("n").cast("long").alias("n"),
        F.col("mean"),
        F.when((F.col("n") == 0) | (F.col("lo") == F.col("hi")), F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
    )


@dataclass(frozen=True)
class Scaler:
    """Frozen per-feature statistics, in feature order."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float, ...]

    @staticmethod
    def from_stats(stats: DataFrame) -> "Scaler":
        """Collect the statistics table (one row per feature) to the driver."""
        rows = sorted(stats.select("pos", "feature", "mean", "scale").collect(), key=lambda r: r["pos"])
        return Scaler(
            tuple(r["feature"] for r in rows),
            tuple(r["mean"] for r in rows),
            tuple(float(r["scale"]) for r in rows),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(i, f, 0, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))],
            STATS_SCHEMA,
        ).drop("n")

    def scale_value(self, i: int, x: Column) -> Column:
        mean = self.means[i]
        if mean is None:
            return F.lit(None).cast("double")
        return (x.cast("double") - F.lit(float(mean))) / F.lit(float(self.scales[i]))

    def vector_from_columns(self) -> Column:
        """Scaled feature columns as one ordered ``array<double>``."""
        return F.array(*[self.scale_value(i, F.col(f)) for i, f in enumerate(self.features)])

    def vector_from_array(self, vec: Column) -> Column:
        """Scale an unscaled ``array<double>`` already in feature order."""
        return F.array(*[self.scale_value(i, vec.getItem(i)) for i in range(len(self.features))])


def apply_scaler(samples: DataFrame, scaler: Scaler, keep: list[str] = ("sample_id", "cover_type")) -> DataFrame:
    """Keep ``keep`` columns and add the scaled vector ``features``."""
    return samples.select(*keep, scaler.vector_from_columns().alias("features"))
