"""Ranked search against scores computed for every document and item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from canopy.llm import ranked_search
from tests.llm.rows import corpus, edited, odd_texts, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def counted(text: str | None) -> Counter:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return Counter(TERM.findall(lowered))


def expected(texts: list, items: list, k: int) -> list[tuple]:
    docs = [counted(t) for t in texts]
    n, total = sum(1 for d in docs if d), sum(d.total() for d in docs)
    df = Counter(term for d in docs for term in d)
    found = []
    for item_id, text in enumerate(items):
        scores = []
        for doc_id, doc in enumerate(docs):
            m = 100 - 75 + 75 * doc.total() * n // max(total, 1)
            score = 0
            for term, repeats in counted(text).items():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                score += repeats * weight * (10**9 * doc[term] // (1000 * doc[term] + 8 * m))
            scores.append((-score, doc_id))
        best = [s for s in sorted(scores) if s[0] < 0][:k]
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return found


def items_of(spark, texts: list):
    return spark.createDataFrame(list(enumerate(texts)), "item_id int, text string").selectExpr("*", "1 as rank", "2 as doc_id")


@pytest.mark.parametrize("queries", [10_000, 3])
def test_ranks_equal_scores_of_all_documents(spark, queries):
    # many copies and ties: texts made up for the test, some with parts of the items
    base = [prose(seed, 60, vocabulary=150) for seed in range(6)]
    texts = odd_texts() + [edited(base[i % 6], i, 0.05 * (i % 12)) for i in range(150)] + [base[0]] * 15
    items = [*base, None, "", "?!", "one one two", "İSTANBUL déjà", "never-seen-term", texts[12][:4000], "the"]
    found = ranked_search.ranked_search(corpus(spark, texts), items_of(spark, items), queries=queries)
    assert sorted(map(tuple, found.collect())) == expected(texts, items, 10)


def test_empty_tables(spark):
    docs, items = corpus(spark), items_of(spark, ["one two"])
    assert ranked_search.ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_search(docs, items.limit(0)).count() == 0


def test_reading_stops_before_the_ends_of_the_lists(spark, monkeypatch):
    """One document holds a rare passage; the common terms' lists are not read to the end."""
    scored = []
    plain = ranked_search.ImpactLists.scores
    monkeypatch.setattr(ranked_search.ImpactLists, "scores", lambda self, docs, repeats: scored.append(len(docs)) or plain(self, docs, repeats))
    import numpy as np
    import pyarrow as pa

    n = 5000
    rows = [([0], [1 + i % 3]) if i else ([0, 1, 2], [3, 2, 2]) for i in range(n)]
    batch = pa.RecordBatch.from_pydict({
        "doc_id": pa.array(range(n), pa.int64()), "n_terms": pa.array([50] * n, pa.int64()),
        "terms": pa.array([r[0] for r in rows], pa.list_(pa.int32())), "counts": pa.array([r[1] for r in rows], pa.list_(pa.int64())),
    })
    lists = ranked_search.ImpactLists(batch, np.array([10, 9000, 9000]), n, 50 * n)
    best = lists.best({0: 1, 1: 1, 2: 1}, [], 1)
    assert [doc for *_, doc in best] == [0] and sum(scored) < 100
