"""Manifests and proofs against a plain tree built row by row."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from canopy.llm.manifest import document_proofs
from tests.llm.rows import odd_texts


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and for every node what stands left and right of its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for way, k in zip(ways, at):
            run = runs[k // 16]
            way.append(("".join(run[: k % 16]), "".join(run[k % 16 + 1 :])))
        nodes, at = [digest(*run) for run in runs], [k // 16 for k in at]
    return nodes[0], ways


def expected(rows: list[tuple]) -> dict[int, tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(r for r in rows if r[1] == source) for source in sources]
    tops = [climb([leaf_of(*r) for r in group]) for group in groups]
    root, upper = climb([top for top, _ in tops])
    found = {}
    for group, (subroot, ways), above in zip(groups, tops, upper):
        for (doc_id, source, lang, n_chars, text), way in zip(group, ways):
            tampered = zlib.crc32(str(doc_id).encode()) % 5 == 0 and text is not None
            seen = text.encode().lower().decode() if tampered else text
            leaf, node = leaf_of(doc_id, source, lang, n_chars, text), leaf_of(doc_id, source, lang, n_chars, seen)
            for left, right in way + above:
                node = digest(left, node, right)
            proof = digest(*[x for pair in way + above for x in pair])
            found[doc_id] = (leaf, subroot, root, proof, node, node == root)
    return found


@pytest.mark.parametrize("n_rows, n_sources", [(1, 1), (17, 1), (150, 3), (4500, 2), (600, 40), (0, 1)])
def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path, n_rows, n_sources):
    texts = [t if t is None else t[:3000] for t in odd_texts()]
    rows = []
    for i in range(n_rows):
        # most rows have one source; null is a source of its own
        source = "Süd" if i % 3 else [None, *[f"s{k}" for k in range(n_sources - 1)]][i // 3 % n_sources]
        rows.append((i * 7 - 20, source if n_sources > 1 else "only", [None, "en"][i % 2], i if i % 4 else None, texts[i % len(texts)]))
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).selectExpr("*", "1 as tree", "2 as place", "3 as row").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r)[1:] for r in document_proofs(spark, str(tmp_path)).collect()}
    assert found == (expected(rows) if rows else {})
    if n_rows > 100:
        assert {verified for *_, verified in found.values()} == {True, False}
