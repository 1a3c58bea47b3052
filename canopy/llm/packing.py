"""Packing of tokenised documents into training sequences of a fixed length.

Pieces are packed by best fit inside each partition. Nearly full sequences are
final; the others go on, each as one item, to a round with fewer partitions,
until one partition has seen all that is left or nothing fits together any more.
Only lengths and places move between rounds, never texts or tokens.
"""

from __future__ import annotations

import math
import posixpath
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.columns import id_and_text
from canopy.llm.vocab import encode_text
from canopy.workspace import materialize, new_run_dir, ship_package

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"
#: Pieces that one task packs; it holds a few dozen bytes for each.
TASK_PIECES = 1_000_000
#: So many partitions become one in the next round; the first round has at least as many.
FAN_IN = 8


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """The tokens of each text and ``end_id``, cut so that all pieces but the first are full."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode_text(vocabulary, text.as_py()), end_id], "<u4")
                cuts = range(len(ids) % capacity or capacity, len(ids), capacity)
                for piece, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(ids)])):
                    found.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b])))
            yield rows_batch(found, ("doc_id", "piece", "start", "length", "ids_crc32"))

    ship_package(docs.sparkSession)
    return docs.mapInArrow(cut, PIECES)


def rows_batch(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    kinds = [pa.int32() if n == "piece" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=list(names))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each item, taking the longest first and the fullest sequence with room.

    ``with_room`` has bit r set while some sequence has exactly r tokens free.
    """
    bins, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    with_room, n_bins = 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := with_room >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            place = free[room].pop()
            if not free[room]:
                with_room ^= 1 << room
        else:
            room, place, n_bins = capacity, n_bins, n_bins + 1
        bins[item], offsets[item] = place, capacity - room
        if room > length:
            free[room - length].append(place)
            with_room |= 1 << (room - length)
    return bins, offsets


def pack_round(capacity: int, spare: int, first_id: int):
    """A task of one round: its sequences become items, and are packed together."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if not filled:
            return
        rows = pa.Table.from_batches(filled)
        rows = rows.sort_by([(c, "ascending") for c in ("sequence_id", "offset", "doc_id", "piece", "start")])
        length, before = rows["length"].to_numpy(), rows["sequence_id"].to_numpy()
        starts = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        item = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(before)]))
        bins, offsets = best_fit(np.add.reduceat(length, starts), capacity)
        used = np.bincount(bins[item], weights=length)
        ids = bins[item] + first_id + (TaskContext.get().partitionId() << 32)
        columns = {"sequence_id": ids, "offset": rows["offset"].to_numpy() + offsets[item]}
        columns["open"] = used[bins[item]] < capacity - spare
        for name, values in columns.items():
            rows = rows.drop_columns(name) if name in rows.column_names else rows
            rows = rows.append_column(name, pa.array(values))
        yield from rows.to_batches(max_chunksize=50_000)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int, task_pieces: int = TASK_PIECES) -> DataFrame:
    """``pieces`` with the sequence and the offset of each; every sequence is gapless from 0."""
    spark = pieces.sparkSession
    folder = new_run_dir(spark, "packing")
    # a first item is one piece; its number only has to differ from those beside it
    left = pieces.withColumns({"sequence_id": F.xxhash64("doc_id", "piece", "start", F.monotonically_increasing_id()), "offset": F.lit(0).cast("long")})
    left = materialize(left, posixpath.join(folder, "pieces"))
    n_left = left.count()
    n_tasks, done, k = max(FAN_IN, math.ceil(n_left / task_pieces)), [], 0
    while True:
        task = pack_round(capacity, spare=capacity // 64, first_id=k << 56)
        dealt = left.select(*PLACED_NAMES).repartition(n_tasks, "sequence_id")
        placed = materialize(dealt.mapInArrow(task, f"{PLACED}, open boolean"), posixpath.join(folder, f"round-{k}"))
        left, n_before = placed.where("open"), n_left
        n_left = left.count()
        fewer = max(math.ceil(n_left / task_pieces), n_tasks // FAN_IN, 1)
        if n_tasks == 1 or not n_left or (fewer == n_tasks and n_left > 0.99 * n_before):
            return union_of([*done, placed]).select(*PLACED_NAMES)
        done.append(placed.where("not open"))
        n_tasks, k = fewer, k + 1


PLACED_NAMES = [column.split()[0] for column in PLACED.split(", ")]


def union_of(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: its tokens' place in the document and in a sequence.

    Each text is followed by ``end_id``, so null and empty texts are pieces of
    one token. Repeated rows are packed each; further columns are ignored. An
    empty table gives no rows. ``ids_crc32`` is the checksum of the piece's
    ids as unsigned 32-bit little-endian integers.
    """
    return pack_pieces(token_pieces(id_and_text(docs, id_col, text_col), vocabulary, capacity, end_id), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), "byte_bpe_50k.json")
