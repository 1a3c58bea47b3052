"""N-gram links against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from canopy.llm import ngram_join
from canopy.llm.near_dedup import shingle_set
from tests.llm.rows import corpus, edited, odd_texts, prose


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(texts: list, width: int, percent: int) -> list[tuple]:
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def chains(length: int, n_words: int) -> list[str]:
    """Texts made up for the test: each differs from the one before in one word, so links form long chains."""
    words, found = prose(9, n_words).split(), []
    for i in range(length):
        words[i * 5 % len(words)] = f"new{i}"
        found.append(" ".join(words))
    return found


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, width, percent):
    base = prose(4, 250)
    copies = [edited(base, seed, 0.004 * (seed % 9)) for seed in range(100)]  # similarities on both sides of the threshold
    texts = odd_texts() + copies + chains(40, 150) + [" ".join(f"w{i}" for i in range(n)) for n in range(5, 60)]
    random.Random(1).shuffle(texts)
    found = ngram_join.ngram_links(corpus(spark, texts), width, percent)
    assert sorted(map(tuple, found.collect())) == expected(texts, width, percent)


def test_empty_table(spark):
    assert ngram_join.ngram_links(corpus(spark).limit(0)).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_share_a_group_and_counts_bound_their_overlap(percent):
    rng = np.random.default_rng(3)
    for size in [1, 2, 7, 8, 9, 15, 16, 30, 31, 33, 64, 120, 250, 900]:
        for _ in range(40):
            whole = shingle_set(" ".join(map(str, rng.integers(0, 1 << 60, size))), 1)
            # the most that two sets may differ: some members gone, some new
            gone = int(rng.integers(0, size * (100 - percent) // 100 + 1))
            new = max(0, (100 * (size - gone)) // percent - size)
            other = np.unique(np.r_[whole[gone:], shingle_set(" ".join(map(str, rng.integers(0, 1 << 60, new))), 1)])
            common = len(np.intersect1d(whole, other))
            assert 100 * common >= percent * (len(whole) + len(other) - common)
            if not np.array_equal(whole, other):
                assert np.intersect1d(ngram_join.group_keys(whole, percent), ngram_join.group_keys(other, percent)).size
            points = [ngram_join.count_vector(s) for s in (whole, other)]
            assert np.minimum(*[ngram_join.folded(p, min(map(len, points))) for p in points]).sum() >= common


def test_frequent_phrases_connect_no_unrelated_sets():
    rng = np.random.default_rng(5)
    frequent = rng.integers(0, 1 << 63, 12, "u8")
    sets = [np.unique(np.r_[rng.choice(frequent, 6, replace=False), rng.integers(0, 1 << 63, 124, "u8")]) for _ in range(3000)]
    _, counts = np.unique(np.concatenate([ngram_join.group_keys(s, 90) for s in sets]), return_counts=True)
    assert (counts - 1).sum() < 0.01 * len(sets)
