"""Every column of the queries over a folder of documents, against plain Python."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import tiktoken

from canopy.llm import bpe_codec, exact_dedup, licenses, near_dedup, personal_data, quality, substring_dedup
from canopy.llm.vocab import SPLIT_PATTERN, read_ranks
from tests.llm.rows import corpus, odd_texts, prose
from tests.llm.test_duplicates import all_components, shingles
from tests.llm.test_substrings import without_repeats
from tests.llm.test_texts import PRIVATE, counts, plain_spans

PASSAGE = prose(70, 60)
#: Made up: odd texts, personal data, licence names, one passage in several texts, and a large group of copies.
TEXTS = [
    *odd_texts(), PRIVATE, "cc by cc by, mit license\nApache License", prose(71, 30) + PASSAGE, PASSAGE + prose(72, 30), "é" + PASSAGE,
    *["a copied text  of a few words"] * 90, *["a copied text of a few\twords"] * 90,
]


def sha256(raw: str | bytes) -> str:
    return hashlib.sha256(raw.encode() if isinstance(raw, str) else raw).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    corpus(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, 1), (8, 0), (9, None)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def rows_by_id(df) -> list[dict]:
    rows = sorted((r.asDict() for r in df.collect()), key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in rows] == list(range(len(TEXTS)))
    return rows


def test_exact_copies(spark, folder):
    plain = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in TEXTS]
    assert rows_by_id(exact_dedup.duplicate_documents(spark, folder)) == [
        {"doc_id": i, "keep_id": plain.index(t), "group_size": plain.count(t), "kept": plain.index(t) == i, "text_sha256": sha256(t)}
        for i, t in enumerate(plain)
    ]


def test_near_copies(spark, folder):
    component = all_components(TEXTS, 4, 80)
    assert rows_by_id(near_dedup.near_duplicate_documents(spark, folder)) == [
        {"doc_id": i, "n_shingles": len(shingles(t, 4)), "component_id": component[i], "kept": component[i] == i} for i, t in enumerate(TEXTS)
    ]


def test_encodings(spark, folder):
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = [np.array(library.encode_ordinary(t or ""), "<u4") for t in TEXTS]
    assert rows_by_id(bpe_codec.document_encodings(spark, folder)) == [
        {"doc_id": i, "n_tokens": len(x), "ids_sha256": sha256(x.tobytes()), "decoded_sha256": sha256(t or "")} for i, (t, x) in enumerate(zip(TEXTS, ids))
    ]


def test_quality(spark, folder):
    """Three labels prove no cut-off, so the base rule decides alone."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    want = [dict(zip(names, counts(t or ""))) for t in TEXTS]
    assert rows_by_id(quality.document_quality(spark, folder)) == [{"doc_id": i, **w, "kept": not w["base_failed"]} for i, w in enumerate(want)]


def test_personal_data(spark, folder):
    kinds = ["email", "ip", "card", "phone"]
    for text, row in zip(TEXTS, rows_by_id(personal_data.document_personal_data(spark, folder))):
        base = plain_spans(text or "") if len(text or "") < 30_000 else []
        listed = [f"{k}:{a}:{b}" for a, b, k in sorted(base, key=lambda s: (s[0], kinds.index(s[2])))]
        assert row["base_sha256"] == sha256(",".join(listed)) and set(listed) <= set(row["spans"].split(","))
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(k == kind for _, _, k in base) for kind in kinds]


def test_licences(spark, folder):
    for text, row in zip(TEXTS, rows_by_id(licenses.document_licenses(spark, folder))):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts, labels = [k for k, _ in places], ",".join(sorted({label for _, label in places}))
        assert (row["n_words"], row["n_base"], row["base_labels"], row["labels"]) == (len(words), len(places), labels, labels)
        assert (row["first_word"], row["last_word"], row["score"]) == (min(starts, default=None), max(starts, default=None), float(bool(places)))


def test_repeated_passages(spark, folder):
    want = []
    for i, (text, (kept, n_spans)) in enumerate(zip(TEXTS, without_repeats(TEXTS))):
        n_bytes = len((text or "").encode())
        want.append({"doc_id": i, "n_bytes": n_bytes, "n_removed": n_bytes - len(kept), "n_spans": n_spans, "kept_sha256": sha256(kept)})
    assert rows_by_id(substring_dedup.documents_without_repeats(spark, folder)) == want
