"""How much accuracy a model loses when samples exchange the values of one feature."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.features import ID, LABEL
from canopy.operators.trees import TreeEnsemble, to_matrix


def exchanged_values(scaled: DataFrame, features: list[str], n_rows: int, rows_per_range: int = 1_000_000) -> DataFrame:
    """(sample_id, cover_type, features, exchanged): each value, and the one that its next neighbour has.

    For every feature the samples stand in a circle, in the order of a hash of
    its name and their id. Hashes are even, so ranges of them hold about
    ``rows_per_range`` rows; a range gets the value after its end from the first
    row of the next one, and no task sorts all samples.
    """
    n_ranges = max(1, math.ceil(n_rows / rows_per_range))
    values = scaled.select(F.col(ID).alias("id"), F.col(LABEL).alias("label"), F.posexplode("features").alias("pos", "x"))
    salted = F.concat(F.lit("perm:"), F.element_at(F.lit(features), F.col("pos") + 1), F.lit(":"), F.col("id").cast("string"))
    place = F.conv(F.substring("hash", 1, 8), 16, 10).cast("long")
    values = values.withColumn("hash", F.md5(salted)).withColumn("range", F.shiftright(place * n_ranges, 32))
    firsts = values.groupBy("pos", "range").agg(F.min_by(F.struct("x"), F.struct("hash", "id")).alias("first"))
    ranges = Window.partitionBy("pos").orderBy("range")
    circle = F.coalesce(F.lead("first").over(ranges), F.first("first").over(ranges))
    firsts = firsts.withColumn("after", circle).drop("first")
    following = F.lead(F.struct("x")).over(Window.partitionBy("pos", "range").orderBy("hash", "id"))
    moved = values.withColumn("following", following).join(firsts, ["pos", "range"])
    pair = F.struct("pos", "x", F.coalesce("following", "after")["x"].alias("other"))
    rows = moved.groupBy("id", "label").agg(F.array_sort(F.collect_list(pair)).alias("pairs"))
    return rows.select(F.col("id").alias(ID), F.col("label").alias(LABEL), F.col("pairs.x").alias("features"), F.col("pairs.other").alias("exchanged"))


def permutation_importance(scaled: DataFrame, model: TreeEnsemble, features: list[str], n_rows: int, rows_per_range: int = 1_000_000) -> DataFrame:
    """Per feature: correct predictions with its true and with exchanged values, and the share lost.

    A feature that no tree uses, or that has one value throughout, loses
    nothing. Tasks return one row of counts for each feature.
    """
    used = sorted({pos for levels in model.splits for pos, _ in levels})
    _, scores_of, classes = model.scorer()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, base, changed = 0, 0, np.zeros(len(features), "i8")
        for batch in batches:
            if len(batch):
                x, other, y = to_matrix(batch["features"]), to_matrix(batch["exchanged"]), batch[LABEL].to_numpy()
                hits = int((classes[scores_of(x).argmax(axis=1)] == y).sum())
                n, base, changed = n + len(y), base + hits, changed + hits
                for pos in used:
                    kept, x[:, pos] = x[:, pos].copy(), other[:, pos]
                    changed[pos] += int((classes[scores_of(x).argmax(axis=1)] == y).sum()) - hits
                    x[:, pos] = kept
        yield pd.DataFrame({"pos": np.arange(len(features), dtype="i4"), "n": n, "base_correct": base, "permuted_correct": changed})

    moved = exchanged_values(scaled, features, n_rows, rows_per_range)
    counts = moved.mapInPandas(count, "pos int, n long, base_correct long, permuted_correct long")
    sums = counts.groupBy("pos").agg(*[F.sum(c).alias(c) for c in ("n", "base_correct", "permuted_correct")])
    lost = F.try_divide(F.col("base_correct") - F.col("permuted_correct"), F.col("n")).alias("importance")
    return sums.select("pos", F.element_at(F.lit(features), F.col("pos") + 1).alias("feature"), "n", "base_correct", "permuted_correct", lost)
