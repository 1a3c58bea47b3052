"""Encoding and decoding with a byte-level BPE vocabulary through sentencepiece.

The vocabulary becomes a sentencepiece model without any training: every token
is written with one printable character for each byte, and scores minus its
rank, so the best merge is the one of lowest rank. The model changes nothing in
its input. Texts are cut by the split pattern first, since merges stay inside
what it matches.
"""

from __future__ import annotations

from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.columns import id_and_text
from canopy.llm.vocab import SPLIT_PATTERN, byte_symbols, read_ranks
from canopy.workspace import ship_package


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model of the vocabulary; the id of a token is one above its place by rank."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    symbols = byte_symbols()
    model = proto.ModelProto()
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        model.pieces.add(piece="".join(symbols[b] for b in token), score=-rank)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id, model.trainer_spec.bos_id, model.trainer_spec.eos_id, model.trainer_spec.pad_id = 0, -1, -1, -1
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes texts to ids as little-endian unsigned 32-bit integers, and decodes them."""

    def __init__(self, ranks: dict[bytes, int], cached: int = 400_000):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.cached = cached
        self.matches = regex.compile(SPLIT_PATTERN).findall
        self.processor = SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.by_place = np.array([0, *sorted(ranks.values())], "<u4")
        self.place_of = {token: place for place, token in enumerate(sorted(ranks, key=ranks.get), 1)}
        self.token_of = {rank: token for token, rank in ranks.items()}
        self.symbols = byte_symbols()
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        matches = self.matches(text)
        if new := {m for m in matches if m not in self.known}:
            if len(self.known) + len(new) > self.cached:
                self.known, new = {}, set(matches)
            self.known.update(zip(new, self.encode_matches(list(new))))
        return b"".join(map(self.known.__getitem__, matches))

    def encode_matches(self, matches: list[str]) -> list[bytes]:
        """A match that is a token as a whole is that token; the others are merged."""
        raw = [m.encode() for m in matches]
        places = self.processor.encode([charmap_decode(r, "strict", self.symbols)[0] for r in raw], num_threads=1)
        places = [merged if whole not in self.place_of else [self.place_of[whole]] for whole, merged in zip(raw, places)]
        ids = self.by_place[list(chain.from_iterable(places))].tobytes()
        ends = [0, *accumulate(4 * len(p) for p in places)]
        return [ids[a:b] for a, b in pairwise(ends)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    return Codec(read_ranks(vocabulary))


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): the ids of every text as little-endian unsigned 32-bit integers, and their bytes.

    ``decoded`` is what the ids stand for, the text's UTF-8 bytes. Null and
    empty texts have no ids. Repeated rows are encoded each; further columns
    are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, decoded in encoded(batches, vocabulary):
            yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, "ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.binary())})

    ship_package(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: str, rows: int = 500):
    """Ids and decoded bytes of the texts, a few hundred at a time."""
    coder = codec(vocabulary)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            ids = [coder.encode(text) for text in part["text"].to_pylist()]
            yield part["doc_id"], ids, [coder.decode(x) for x in ids]


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of what these decode to."""
    coded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), "byte_bpe_multi_50k.tiktoken")
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
