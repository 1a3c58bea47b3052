"""Exact and near duplicates against comparisons of all texts with each other."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from canopy.llm.components import components
from canopy.llm.exact_dedup import exact_duplicates
from canopy.llm.near_dedup import near_duplicates, without_near_duplicates
from tests.llm.rows import corpus, edited, odd_texts, prose


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_exact_duplicates(spark, hash_bits):
    """Two bits of hash make nearly all chunks share their hash, which must not change the result."""
    plain = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in odd_texts()]
    got = {r.doc_id: r for r in exact_duplicates(corpus(spark), hash_bits=hash_bits).collect()}
    assert len(got) == len(plain)
    for i, text in enumerate(plain):
        want = (plain.index(text), plain.count(text), plain.index(text) == i, hashlib.sha256(text.encode()).hexdigest())
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want


def shingles(text: str | None, width: int) -> set:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def all_components(texts, width: int, percent: int) -> list[int]:
    sets, component = [shingles(t, width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    return component


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates(spark, width):
    """Copies with more and more edits, some linked only through others, and chains of edits."""
    base, chain = prose(7, 300), [prose(8, 200)]
    for s in range(12):
        chain.append(edited(chain[-1], 100 + s, 0.02))
    texts = odd_texts() + [edited(base, s, 0.002 * s) for s in range(40)] + chain
    got = {r.doc_id: r for r in near_duplicates(corpus(spark, texts), width=width).collect()}
    want = all_components(texts, width, 80)
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t, width)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_one_of_each_group_stays(spark):
    docs = corpus(spark)
    left = without_near_duplicates(docs)
    want = [i for i, c in enumerate(all_components(odd_texts(), 5, 80)) if c == i]
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(149, 60), (5, 5), (0, 1)]
    got = dict(components(spark.createDataFrame(links, "x long, y long")).collect())
    assert got == {i: 0 for i in range(1, 51)} | {i: 60 for i in range(100, 150)}


def test_tables_without_rows(spark):
    none = corpus(spark).limit(0)
    assert exact_duplicates(none).count() == near_duplicates(none).count() == 0
    repeated = corpus(spark, ["a b c d e f"], extra=False)
    repeated = repeated.union(repeated).union(repeated.withColumn("doc_id", F.lit(None).cast("long")))
    assert near_duplicates(repeated).count() == exact_duplicates(repeated).count() == 3
