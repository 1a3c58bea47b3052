"""Ranked lexical search by the Best Position Algorithm.

Every batch of documents becomes one list for each query term, highest impact
first. A query reads its lists from the top, and each new document is scored at
once by direct access to all its terms. That also makes its places in the other
lists known, so a list's best position, up to which all places are known, often
lies far beyond the last one read. No unknown document scores above the sum of
the impacts at the best positions; once this is below the k-th best score, the
rest need not be read. Scores are whole numbers, so results do not depend on how
rows are dealt to tasks.
"""

from __future__ import annotations

import math
import posixpath
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.columns import id_and_text
from canopy.workspace import materialize, new_run_dir, ship_package

#: ASCII letters and digits, and every other character from U+0080 on, in UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Queries that one pass over the documents answers; tasks hold the terms of so many.
QUERIES = 10_000


def terms(text: str) -> Counter:
    """How often each term occurs, with only A-Z in lower case."""
    return Counter(TERM.findall(text.encode().lower()))


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts): all terms counted, those of the vocabulary by number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, often = [], [], []
            for text in batch["text"]:
                counts = terms(text.as_py())
                known = [(vocabulary[term], n) for term, n in counts.items() if term in vocabulary]
                sizes.append(counts.total())
                found.append([term for term, _ in known])
                often.append([n for _, n in known])
            kinds = {"n_terms": pa.int64(), "terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int64())}
            columns = [pa.array(values, kind) for values, kind in zip((sizes, found, often), kinds.values())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", *kinds])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc_id {kind}, n_terms long, terms array<int>, counts array<long>")


class ImpactLists:
    """A batch of documents as one list of impacts for each term, and by document."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_all: int):
        self.ids = batch["doc_id"]
        self.sizes = pc.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.term, count = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        length = 100 - 75 + 75 * batch["n_terms"].to_numpy() * n_docs // max(n_all, 1)
        self.impact = weights[self.term] * (1_000_000_000 * count // (1000 * count + 8 * length[owner]))
        order = np.lexsort((-self.impact, self.term))
        self.listed, self.listed_impact = owner[order], self.impact[order]
        self.bounds = np.searchsorted(self.term[order], np.arange(len(weights) + 1))

    def scores(self, docs: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Whole scores of documents with at least one term, by direct access."""
        ends = np.cumsum(self.sizes[docs])
        first = ends - self.sizes[docs]
        places = np.repeat(self.starts[docs] - first, self.sizes[docs]) + np.arange(ends[-1])
        return np.add.reduceat(self.impact[places] * repeats[self.term[places]], first)

    def best(self, query: dict[int, int], known: list[tuple], k: int) -> list[tuple]:
        """The k best of ``known`` and this batch, as (-score, has an id, id)."""
        repeats = np.zeros(len(self.bounds) - 1, "i8")
        repeats[list(query)] = list(query.values())
        seen, at, step = np.zeros(len(self.ids), bool), {t: self.bounds[t] for t in query}, 8
        while True:
            at = {t: place for t, place in at.items() if place < self.bounds[t + 1]}
            most = sum(query[t] * int(self.listed_impact[place]) for t, place in at.items())
            if most == 0 or (len(known) == k and most < -known[-1][0]):
                return known
            docs = np.unique(np.concatenate([self.listed[i : min(i + step, self.bounds[t + 1])] for t, i in at.items()]))
            docs = docs[~seen[docs]]
            seen[docs] = True
            scores = self.scores(docs, repeats)
            good = scores >= (-known[-1][0] if len(known) == k else 1)
            ids = self.ids.take(pa.array(docs[good])).to_pylist()
            known = sorted([*known, *((-s, i is not None, i) for s, i in zip(scores[good].tolist(), ids))])[:k]
            at, step = {t: first_unseen(seen, self.listed, i, self.bounds[t + 1]) for t, i in at.items()}, step * 2


def first_unseen(seen: np.ndarray, docs: np.ndarray, start: int, end: int) -> int:
    """The first place from ``start`` on whose document is not seen yet."""
    while start < end:
        part = seen[docs[start : min(start + 1024, end)]]
        if not part.all():
            return start + int(part.argmin())
        start += len(part)
    return end


def search_block(docs: DataFrame, queries: list[tuple], k: int, items: DataFrame) -> DataFrame:
    """(query, item_id, doc_id, score): the best of every task for queries that fit into memory."""
    vocabulary = {term: number for number, term in enumerate(sorted({t for _, counts in queries for t in counts}))}
    folder = new_run_dir(docs.sparkSession, "ranked-search")
    counted = materialize(term_counts(docs, vocabulary), posixpath.join(folder, "terms"))
    n_docs, n_all = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n_docs + 2)), "i8")
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    item_kind = items.limit(0).toArrow().schema.field("doc_id").type
    numbered = [(item, {vocabulary[term]: n for term, n in counts.items()}) for item, counts in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in numbered]
        id_kind = None
        for batch in batches:
            lists, id_kind = ImpactLists(batch, weights, n_docs, n_all), batch["doc_id"].type
            best = [lists.best(query, known, k) if query else known for (_, query), known in zip(numbered, best)]
        rows = [(q, numbered[q][0], doc_id, -score) for q, known in enumerate(best) for score, _, doc_id in known]
        if rows:
            kinds = {"query": pa.int32(), "item_id": item_kind, "doc_id": id_kind, "score": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], names=list(kinds))

    item, doc = (df.schema["doc_id"].dataType.simpleString() for df in (items, docs))
    return counted.mapInArrow(search, f"query int, item_id {item}, doc_id {doc}, score long")


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", queries: int = QUERIES,
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores for every item.

    A term's score grows with its occurrences in a document, less so in long
    ones, and with its rarity among all documents; terms that an item repeats
    count each time. Documents that share no term with an item have no score and
    are left out, so null and empty texts on either side give no rows. Equal
    scores are ranked by id. Rows that repeat an id are documents, or items, of
    their own. Further columns are ignored; an empty table gives no rows.
    Items are searched in blocks of about ``queries``.
    """
    ship_package(docs.sparkSession)
    docs, items = id_and_text(docs, id_col, text_col), id_and_text(items, item_col, item_text_col)
    n_blocks = max(1, math.ceil(items.count() / queries))
    found = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)) == block).collect()
        found.append(search_block(docs, [(row.doc_id, terms(row.text)) for row in rows], k, items).withColumn("block", F.lit(block)))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to every benchmark passage, to find leaked test material."""
    return ranked_search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
