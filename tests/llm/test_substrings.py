"""Suffix sorting and removal of repeated passages against direct comparison."""

from __future__ import annotations

import random

import numpy as np

from canopy.llm.substring_dedup import drop_repeated_passages, window_runs
from canopy.llm.suffixes import sorted_suffixes
from tests.llm.rows import corpus, odd_texts, prose


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for n in range(800):
        texts = [bytes(rng.choices(b"ab\x00\xff"[: 2 + n % 3], k=rng.randrange(12))) for _ in range(1 + n % 4)]
        order, starts = sorted_suffixes(texts)
        suffix = {start + i: text[i:] for start, text in zip(starts, texts) for i in range(len(text) + 1)}
        assert sorted(order) == sorted(suffix)
        assert [suffix[i] for i in order] == sorted(suffix.values())


def without_repeats(texts) -> list[tuple[bytes, int]]:
    seen, results = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw) + 1)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\x01" * 100
            seen.add(raw[i : i + 100])
        results.append((bytes(b for b, g in zip(raw, gone) if not g), sum(a < b for a, b in zip(b"\x00" + gone, gone))))
    return results


def test_repeated_passages(spark):
    """Passages of lengths around the window in changing surroundings, periodic texts and the odd rows."""
    rng, passages = random.Random(3), [prose(50 + i, 40)[: 95 + i] for i in range(12)]
    texts = []
    for i in range(60):
        parts = [prose(900 + i, 20)] + [rng.choice(passages)[rng.randrange(3) :] + rng.choice(["", "é", prose(2000 + i, 3)]) for _ in range(4)]
        texts.append("".join(rng.sample(parts, len(parts))))
    texts += ["ab" * 300, "x" * 99, "x" * 100, "abc" * 200 + "d" + "abc" * 100, *odd_texts()]
    got = {r.doc_id: r for r in drop_repeated_passages(corpus(spark, texts)).collect()}
    want = without_repeats(texts)
    assert [(bytes(got[i].kept), got[i].n_spans) for i in range(len(texts))] == want
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


def test_content_hashes_use_all_bits():
    """Runs of one anchor with equal hashes count as equal, so no bit may be given away."""
    (*_, content), = window_runs(np.frombuffer(prose(6, 2000).encode(), "u1"))
    assert np.bitwise_or.reduce(content) == -1 and np.bitwise_and.reduce(content) == 0


def test_table_without_rows(spark):
    assert drop_repeated_passages(corpus(spark).limit(0)).count() == 0
