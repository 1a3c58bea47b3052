"""Archives, continuous runs, CSV replay and retraining, on small tables."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.functions.features import FEATURES, ID, LABEL
from canopy.operators import messages
from canopy.operators.change_points import accuracy_change_points
from canopy.operators.importance import permutation_importance
from canopy.plans.context import Folder
from canopy.sources.archive import archive_contents, archive_messages, read_archive


def change_of(rows: list) -> tuple | None:
    """The change point of one source's messages by trying every place."""
    rows = sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset))
    total, hits, best = sum(r.n_rows for r in rows), sum(r.correct for r in rows), None
    for k in range(1, len(rows)):
        n, c = sum(r.n_rows for r in rows[:k]), sum(r.correct for r in rows[:k])
        if best is None or abs(c * total - n * hits) > best[0]:
            best = abs(c * total - n * hits), k, rows[k].timestamp, float(Fraction(c, n)), float(Fraction(hits - c, total - n))
    return best and (len(rows), *best[1:])


@pytest.mark.parametrize("rows_per_bucket", [40, 1_000_000])
def test_change_points_equal_a_search_of_every_place(spark, sf0001, rows_per_bucket):
    metrics = messages.message_metrics(messages.decode_result_messages(Folder(spark, sf0001).topic("result_messages"))).cache()
    sources = defaultdict(list)
    for row in metrics.collect():
        sources[row.key].append(row)
    expected = {key: change_of(rows) for key, rows in sources.items() if len(rows) > 1}
    assert {r.key: tuple(r)[1:] for r in accuracy_change_points(metrics, rows_per_bucket).collect()} == expected


def test_change_points_of_known_cases(spark):
    """Made-up messages of four rows: a clear change, no change at all (a tie, so the first place), and a single message."""
    hits = {"drop": [4, 4, 2, 2], "even": [3, 3, 3], None: [1, 4], "single": [4]}
    rows = [(k, 0, i, i, 4, h) for k, found in hits.items() for i, h in enumerate(found)]
    metrics = spark.createDataFrame(rows, "key string, partition int, offset long, s long, n_rows int, correct int").withColumn("timestamp", F.timestamp_seconds("s"))
    found = {r.key: (r.messages, r.messages_before, r.accuracy_before, r.accuracy_after) for r in accuracy_change_points(metrics, 2).collect()}
    assert found == {"drop": (4, 2, 1.0, 0.5), "even": (3, 1, 0.75, 0.75), None: (2, 1, 0.25, 1.0)}


def test_importance_equals_brute_force(spark, sf0001):
    f = Folder(spark, sf0001)
    scaled = f.scaled(f.holdout).orderBy(ID).cache()
    rows, model = scaled.collect(), f.model()
    x = np.array([[np.nan if v is None else v for v in r.features] for r in rows])
    y, (_, scores_of, classes) = np.array([r[LABEL] for r in rows]), model.scorer()
    hits = lambda x: int((classes[scores_of(x).argmax(axis=1)] == y).sum())
    expected = []
    for pos, feature in enumerate(FEATURES):
        order = sorted(range(len(rows)), key=lambda i: (hashlib.md5(f"perm:{feature}:{rows[i][ID]}".encode()).hexdigest(), rows[i][ID]))
        changed = x.copy()
        changed[order, pos] = x[np.roll(order, -1), pos]
        expected.append((pos, feature, len(rows), hits(x), hits(changed), (hits(x) - hits(changed)) / len(rows)))
    for rows_per_range in (25, 1_000_000):
        assert sorted(map(tuple, permutation_importance(scaled, model, FEATURES, len(rows), rows_per_range).collect())) == expected


def test_archive_holds_every_message_once(spark, sf0001, tmp_path):
    f = Folder(spark, sf0001)
    topics = [f.topic(name) for name in ("raw_messages", "result_messages")]
    late = topics[1].where("offset % 3 = 0")
    loads = {"once": topics, "again": [late, *topics, late, *topics], "backwards": [topics[1].where("partition = 0"), topics[1], topics[0]]}
    for name, exports in loads.items():
        for export in exports:
            archive_messages(export, f"{tmp_path}/{name}")
    once = sorted(map(tuple, archive_contents(read_archive(spark, f"{tmp_path}/once")).collect()))
    distinct = {(r.topic, r.partition, r.offset): r for t in topics for r in t.collect()}
    days = defaultdict(list)
    for row in distinct.values():
        days[row.topic, row.timestamp.date(), row.partition].append(row)
    assert once == sorted((*k, len(v), min(r.offset for r in v), max(r.offset for r in v), sum(len(r.value or b"") for r in v)) for k, v in days.items())
    for name in ("again", "backwards"):
        assert sorted(map(tuple, archive_contents(read_archive(spark, f"{tmp_path}/{name}")).collect())) == once
