"""Error rates of segments against counting every combination in plain Python."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from canopy.functions.features import FEATURES, ID, QUANTITATIVE
from canopy.operators.segments import weakest_segments
from canopy.plans import preparation, scoring
from canopy.plans.context import Folder


def ranked(rows: list[tuple[dict, bool]]) -> set[tuple]:
    """``rows`` has the band of each feature, in feature order, and whether the prediction is wrong."""
    n, wrong = Counter(), Counter()
    for bands, failed in rows:
        for segment in [*((b, (None, None)) for b in bands.items()), *combinations(bands.items(), 2)]:
            n[segment] += 1
            wrong[segment] += failed
    rates = {s: wrong[s] / n[s] for s in n if 100 * n[s] >= len(rows)}
    return {(*a, *b, n[a, b], wrong[a, b], rate, 1 + sum(r > rate for r in rates.values())) for (a, b), rate in rates.items()}


def test_segments_of_the_holdout(spark, sf0001):
    f = Folder(spark, sf0001)
    quartiles = {r.feature: (r.q25, r.q50, r.q75) for r in preparation.describe_features(spark, sf0001).collect()}
    failed = {r[ID]: r.y_true != r.y_pred for r in scoring.holdout_pairs(f).collect()}
    rows = []
    for r in f.holdout.collect():
        bands = {c: 0 if r[c] is None else 1 + sum(r[c] > q for q in quartiles[c]) for c in QUANTITATIVE}
        rows.append((bands | {c: 1 for c in FEATURES[len(QUANTITATIVE):] if r[c] == 1}, failed[r[ID]]))
    assert {tuple(r) for r in scoring.weakest_segments(spark, sf0001).collect()} == ranked(rows)


def test_ties_and_tables_without_rows(spark):
    made_up = [({"x": 1, "y": 2}, True), ({"x": 1}, True), ({"y": 2}, False), ({}, False)]
    data = [([("xy".index(c), b) for c, b in bands.items()], failed) for bands, failed in made_up]
    judged = spark.createDataFrame(data, "bands array<struct<feature:int,band:int>>, wrong boolean")
    assert {tuple(r) for r in weakest_segments(judged, ["x", "y"]).collect()} == ranked(made_up)
    assert weakest_segments(judged.where(F.lit(False)), ["x", "y"]).count() == 0
