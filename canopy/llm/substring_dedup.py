"""Removal of passages that occur before, in the same or another document.

A passage is any string of a fixed number of bytes, a window. Every window has an
anchor: the 32 bytes in it with the least hash. Equal windows have equal anchors
at the same place, so they can only meet among windows of the same anchor.

1. Neighbouring windows with one anchor form a run. Runs whose anchor occurs
   once are done.
2. Of runs with the same bytes, all but the first are repeated as a whole.
3. Different runs with the same anchor can still share some of their windows.
   Their suffixes are sorted, which brings equal windows together.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.columns import id_and_text
from canopy.llm.near_dedup import BYTE_VALUES, powers, scrambled
from canopy.llm.suffixes import sorted_suffixes
from canopy.workspace import materialize, new_run_dir, ship_package

WINDOW, ANCHOR = 100, 32
#: Windows looked at together; their places fit into the low 24 bits of a number.
BLOCK = 1 << 22
LOW = np.uint64((1 << 24) - 1)
#: Runs of one anchor are compared by so many neighbouring windows at a time.
STRIP = 8


def window_runs(raw: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of windows, distance to the anchor, anchor hash and content hash of each run."""
    for base in range(0, len(raw) - WINDOW + 1, BLOCK):
        part = raw[base : base + BLOCK + WINDOW - 1]
        up, down = powers(1 << len(part).bit_length())
        sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[part] * up[: len(part)])]
        hashes = scrambled((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(part) - ANCHOR + 1])
        least = hashes & ~LOW | np.arange(len(hashes), dtype="u8")
        width, span = WINDOW - ANCHOR + 1, 1
        while span < width:  # least[i] is the minimum of span hashes from i on
            step = min(span, width - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        end = np.r_[start[1:], len(least)]
        content = scrambled((sums[end + WINDOW - 1] - sums[start]) * down[start])
        to_anchor = (least[start] & LOW).astype("i8") - start
        yield start + base, end - start, to_anchor, (least[start] >> np.uint64(24)).view("i8"), content.view("i8")


def runs(docs: DataFrame) -> DataFrame:
    """The runs of every text with at least one window."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for found in window_runs(np.frombuffer(text.as_buffer() or b"", "u1")):
                    ids = pa.repeat(doc_id, len(found[0]))
                    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([ids, *[pa.array(x.astype("i8")).cast(k) for x, k in zip(found, kinds)]], names=RUN)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {kind}, start long, n int, to_anchor int, anchor long, content long")


RUN = ["doc_id", "start", "n", "to_anchor", "anchor", "content"]


def strips(run: dict) -> Iterator[tuple[tuple, tuple[int, bytes]]]:
    """Neighbouring windows of a run, under what all windows at their distance to the anchor share."""
    for strip in range((run["to_anchor"] - run["n"] + 1) // STRIP, run["to_anchor"] // STRIP + 1):
        first = max(0, run["to_anchor"] - strip * STRIP - STRIP + 1)
        last = min(run["n"] - 1, run["to_anchor"] - strip * STRIP)
        shared = run["to_anchor"] - strip * STRIP
        key = strip, run["bytes"][shared : shared + WINDOW - STRIP + 1]
        yield key, (first, run["bytes"][first : last + WINDOW])


def repeated_windows(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """(text, start) of every window that also starts earlier in the list of texts."""
    order, starts = sorted_suffixes(texts)
    owner = [k for k, text in enumerate(texts) for _ in range(len(text) + 1)]
    last, group = None, []
    for place in order:
        k = owner[place]
        at = place - starts[k]
        if at + WINDOW > len(texts[k]):
            continue
        window = texts[k][at : at + WINDOW]
        if window != last:
            yield from sorted(group)[1:]
            last, group = window, []
        group.append((k, at))
    yield from sorted(group)[1:]


def shared_windows(same_anchor: list[dict]) -> Iterator[tuple]:
    """(doc_id, start, n) of windows that an earlier run has too; runs come in the order of documents."""
    buckets: dict[tuple, dict[bytes, tuple]] = defaultdict(dict)
    for run in same_anchor:
        for key, (first, text) in strips(run):
            place = run["doc_id"], run["start"] + first
            if buckets[key].setdefault(text, place) is not place:
                yield *place, len(text) - WINDOW + 1
    for texts in buckets.values():
        if len(texts) > 1:
            places = list(texts.values())
            for k, at in repeated_windows(list(texts)):
                yield places[k][0], places[k][1] + at, 1


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, n): n windows from a start on that occur earlier."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "substring-dedup")
    keep = lambda df, name: materialize(df, posixpath.join(folder, name))
    kind = docs.schema["doc_id"].dataType.simpleString()

    found = keep(runs(docs), "runs")
    often = found.groupBy("anchor").agg(F.count("*").alias("n_runs")).where("n_runs > 1").select("anchor")
    found = keep(found.join(often, "anchor"), "repeated-anchors")
    first = F.min(F.struct("doc_id", "start", "n", "to_anchor")).alias("first")
    contents = keep(found.groupBy("anchor", "content").agg(first, F.count("*").alias("copies")), "contents")
    copies = found.join(contents.where("copies > 1"), ["anchor", "content"])
    copies = copies.where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))).select("doc_id", "start", "n")

    several = contents.groupBy("anchor").agg(F.count("*").alias("n_contents")).where("n_contents > 1").select("anchor")
    wanted = contents.join(several, "anchor").select("first.*", "anchor")
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "to_anchor", "anchor")).alias("wanted"))
    raw = F.to_binary("text", F.lit("utf-8"))
    texts = docs.select("doc_id", raw.alias("raw")).join(wanted, "doc_id").select("doc_id", "raw", F.explode("wanted").alias("run"))
    texts = texts.select("doc_id", "run.*", F.substring("raw", F.col("run.start").cast("int") + 1, F.col("run.n") + WINDOW - 1).alias("bytes"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, same_anchor in groupby(rows, itemgetter("anchor")):
            if shared := list(shared_windows(list(same_anchor))):
                yield pa.RecordBatch.from_pydict(dict(zip(["doc_id", "start", "n"], zip(*shared))), OUT)

    OUT = pa.schema([("doc_id", docs.limit(0).toArrow().schema.field("doc_id").type), ("start", pa.int64()), ("n", pa.int32())])
    dealt = texts.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    shared = dealt.mapInArrow(compare, f"doc_id {kind}, start long, n int")
    return keep(copies.unionByName(shared), "spans")


def cut_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """What is left of the text, and the number of connected parts that went."""
    left, n_parts, end = [], 0, -1
    for span in sorted(spans, key=itemgetter("start")):
        if span["start"] > end:
            left.append(text[max(end, 0) : span["start"]])
            n_parts += 1
        end = max(end, span["start"] + span["n"] + WINDOW - 1)
    return b"".join([*left, text[max(end, 0) :]]), n_parts


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept): each text's UTF-8 bytes without those that a repeated window covers.

    A window of 100 bytes is repeated when it also starts earlier: in a document
    of smaller id, or before in the same one. Windows are judged on the texts
    as they come. Null texts count as empty, and texts of under 100 bytes stay
    whole. Rows that repeat an id are one document: what is repeated in one of
    them goes at the same place of the others. Rows without an id stay whole.
    Further columns are ignored. ``kept`` need not be valid UTF-8.
    """
    ship_package(docs.sparkSession)
    docs = id_and_text(docs, id_col, text_col)
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py().encode() for text in batch["text"]]
            results = [cut_spans(text, spans or []) for text, spans in zip(texts, batch["spans"].to_pylist())]
            left, n_spans = zip(*results) if results else ((), ())
            columns = [batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(n_spans, pa.int64()), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "doc_id", "left").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    left = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    n_removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return left.select("doc_id", "n_bytes", n_removed, "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
