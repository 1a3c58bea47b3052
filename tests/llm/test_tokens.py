"""Token operators against the libraries that define the vocabularies."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from canopy.llm.bpe_codec import encode_documents
from canopy.llm.packing import best_fit, pack_documents, pack_pieces
from canopy.llm.packing import packed_documents
from canopy.llm.token_counts import document_token_counts, even_batches, token_counter
from canopy.llm.vocab import SPLIT_PATTERN, read_ranks, vocabulary_path
from tests.llm.rows import corpus, odd_texts


def library_ids(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_codec_round_trip(spark):
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in encode_documents(corpus(spark), "byte_bpe_multi_50k.tiktoken").collect()}
    for i, text in enumerate(odd_texts()):
        assert np.frombuffer(bytes(got[i].ids), "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()


def test_token_counts(spark):
    """Small parts and batches, so that long texts are cut many times."""
    count = token_counter("byte_bpe_50k.json", part_chars=50, batch_bytes=300)
    docs = corpus(spark).na.fill("", ["text"])
    got = dict(docs.select("doc_id", count("text")).collect())
    assert [got[i] for i in range(len(got))] == list(map(len, library_ids(odd_texts())))


def test_batches_are_balanced():
    batches = list(even_batches(enumerate(["a b " * 1000, "", "c"]), 100, 500))
    assert "".join(p for _, parts in batches for p in parts) == "a b " * 1000 + "c"
    assert all(sum(map(len, parts)) <= 700 for _, parts in batches)


def test_packing(spark):
    texts = odd_texts()
    rows = pack_documents(corpus(spark), "byte_bpe_50k.json", capacity=128).collect()
    ids = [np.array([*x, 0], "<u4") for x in library_ids(texts)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, x in enumerate(ids):
        found = sorted(pieces[i])
        assert [p for p, _, _ in found] == list(range(-(-len(x) // 128)))
        assert [s for _, s, _ in found] == [0, *np.cumsum([n for _, _, n in found])[:-1]] and sum(n for _, _, n in found) == len(x)
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 128
    assert len(sequences) <= 1.002 * sum(map(len, ids)) / 128


def test_rounds_fill_sequences(spark):
    """Many small tasks leave many sequences half empty; the rounds join them."""
    pieces = spark.range(20_000).selectExpr("id as doc_id", "0 as piece", "0L as start", "1 + (id * 7919) % 700 as length", "id as ids_crc32")
    rows = pack_pieces(pieces, 1000, task_pieces=500).toPandas()
    assert len(rows) == 20_000 and rows.doc_id.is_unique
    filled = rows.groupby("sequence_id").length.sum()
    assert filled.max() <= 1000 and len(filled) <= 1.01 * rows.length.sum() / 1000
    rows = rows.sort_values("offset")
    assert (rows.groupby("sequence_id").length.cumsum() == rows.offset + rows.length).all()


def test_small_tables_are_packed_by_several_tasks(spark):
    """The number of a sequence holds the round and the task that packed it."""
    pieces = spark.range(4000).selectExpr("id as doc_id", "0 as piece", "0L as start", "1 + (id * 7919) % 700 as length", "id as ids_crc32")
    rows = pack_pieces(pieces, 1000).toPandas()
    assert len(rows) == 4000 and rows.doc_id.is_unique
    tasks = (rows.sequence_id // 2**32).value_counts()
    assert len(tasks) > 8 and tasks.max() < 1000
    assert rows.sequence_id.nunique() <= 1.01 * rows.length.sum() / 1000


def test_pieces_that_fit_nowhere_end_the_rounds(spark):
    pieces = spark.range(3000).selectExpr("id as doc_id", "0 as piece", "0L as start", "600L as length", "id as ids_crc32")
    assert pack_pieces(pieces, 1000, task_pieces=100).select("sequence_id").distinct().count() == 3000
    assert pack_pieces(pieces.limit(0), 1000).count() == 0


def test_best_fit_takes_the_fullest():
    bins, offsets = best_fit(np.array([3, 7, 6, 4, 10]), 10)
    assert len(set(bins)) == 3 and bins[0] == bins[1] and bins[2] == bins[3]


def test_long_white_space_gives_the_ids_of_the_library(spark, tmp_path):
    """White space of any length, before a word, a special token or the end; made up for the test."""
    texts = [" " * 2_000_000, "\n" * 2_000_000, f"one{' ' * 1_100_000}two", f"a {chr(0x3000) * 100_001}<|endoftext|> b", f"\t{' ' * 99_999}x", "short  text"]
    corpus(spark, texts + texts[2:4]).write.parquet(f"{tmp_path}/documents.parquet")
    library = library_ids(texts + texts[2:4])
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in document_token_counts(spark, str(tmp_path)).collect()}
    assert counts == {i: (len(t.encode()), len(ids), len(ids) > 512) for i, (t, ids) in enumerate(zip(texts + texts[2:4], library))}
    pieces = sorted(packed_documents(spark, str(tmp_path)).select("doc_id", "start", "length", "ids_crc32").collect())
    for doc_id, start, length, checksum in pieces:
        assert zlib.crc32(np.array([*library[doc_id], 0], "<u4")[start : start + length]) == checksum
    assert sum(r.length for r in pieces) == sum(len(ids) + 1 for ids in library)
