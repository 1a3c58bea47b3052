"""Where a model fails most: error rates over all bands of features and pairs of them."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.workspace import materialize, new_run_dir


def quartile_band(value: Column, quartiles: tuple[float, float, float]) -> Column:
    """1 to 4 by the quartiles that the value is above, 0 for null."""
    above = sum(((value > q).cast("int") for q in quartiles), F.lit(1))
    return F.coalesce(above, F.lit(0))


def weakest_segments(judged: DataFrame, features: list[str], min_share: float = 0.01) -> DataFrame:
    """One row per segment with at least ``min_share`` of all rows, with its error rate and place.

    ``judged`` has (bands, wrong): the array of a row's (feature position, band)
    in feature order, and whether its prediction is wrong. A segment is one of
    these bands, or two of different features. Counts are summed before the
    shuffle, which carries one row for each segment and task.
    """
    alone = F.transform("bands", lambda a: F.struct(a.alias("a"), F.when(F.lit(False), a).alias("b")))
    pairs = F.flatten(F.transform("bands", lambda a, i: F.transform(
        F.slice("bands", i + 2, F.size("bands")), lambda b: F.struct(a.alias("a"), b.alias("b"))
    )))
    everything = F.array(F.when(F.lit(False), F.get(alone, F.lit(0))))
    segments = judged.select("wrong", F.explode(F.concat(everything, alone, pairs)).alias("segment"))
    counts = segments.groupBy("segment").agg(F.count("*").alias("n"), F.count_if("wrong").alias("wrong"))
    counts = materialize(counts, posixpath.join(new_run_dir(judged.sparkSession, "segments"), "counts"))
    # The segment without a band holds all rows; a table without rows has none.
    total = (counts.where("segment is null").first() or {"n": 0})["n"]

    names = F.array(*map(F.lit, features))
    named = [c for side in "ab" for c in (
        F.get(names, F.col(f"segment.{side}.feature")).alias(f"feature_{side}"), F.col(f"segment.{side}.band").alias(f"band_{side}")
    )]
    rates = counts.where(F.col("segment").isNotNull() & (F.col("n") >= min_share * total))
    rates = rates.select(*named, "n", "wrong", (F.col("wrong") / F.col("n")).alias("error_rate"))
    # At most a few thousand segments, however many rows were judged.
    return rates.withColumn("place", F.rank().over(Window.orderBy(F.desc("error_rate"))).cast("long"))
