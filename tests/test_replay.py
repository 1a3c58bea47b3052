"""The hold-out as messages of a raw topic."""

from __future__ import annotations

from canopy.plans import messages
from canopy.plans.context import Folder


def test_replay_lists_the_messages_it_writes(spark, sf0001):
    sent = messages.replay_holdout_to_topic(spark, sf0001).collect()
    holdout = sorted(r[0] for r in Folder(spark, sf0001).holdout.select("sample_id").collect())
    sizes = {"producer_0": 64, "producer_1": 32}
    assert sum(r["n_rows"] for r in sent) == len(holdout)
    for key, size in sizes.items():
        of_source = sorted((r for r in sent if r["key"] == key), key=lambda r: r["seq"])
        assert [r["seq"] for r in of_source] == list(range(len(of_source)))
        assert all(r["n_rows"] == size for r in of_source[:-1]) and of_source[-1]["n_rows"] <= size
        assert all(a["last_sample_id"] < b["first_sample_id"] for a, b in zip(of_source, of_source[1:]))
