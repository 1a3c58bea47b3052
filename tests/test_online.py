"""Online jobs checked by their laws: round trips, brute-force scoring and rank bounds."""

from __future__ import annotations

import numpy as np
import pytest
from canopy.operators import messages
from canopy.plans import messages as message_jobs
from canopy.plans.context import Folder


@pytest.fixture(scope="module")
def folder(sf0001):
    return sf0001


def _within_rank(values, q, p, count):
    ranks = [i for i, v in enumerate(values) if v == q]
    return any(abs(i - p * (count - 1)) <= 0.01 * count for i in ranks)


def test_replay_messages_cover_the_holdout_once(spark, folder):
    f = Folder(spark, folder)
    replayed = message_jobs.replay_messages(f.holdout).collect()
    assert sum(r["n_rows"] for r in replayed) == f.holdout.count()
    for key, size in (("producer_0", 64), ("producer_1", 32)):
        sizes = [r["n_rows"] for r in sorted((r for r in replayed if r["key"] == key), key=lambda r: r["seq"])]
        assert all(s == size for s in sizes[:-1]) and 0 < sizes[-1] <= size
