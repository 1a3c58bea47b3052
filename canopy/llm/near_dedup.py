"""Near-duplicate documents by b-bit MinHash, confirmed on full sets of word shingles.

1. Every text gives a set of hashed shingles, the minima of the set under many
   permutations, hashes of bands of these minima, and a packed signature of two
   bits of each minimum. Documents with the same set go on as one.
2. Documents that share a band are candidates. In each band's bucket, all are
   compared with the first one. Signatures estimate the similarity; what is not
   clearly below the threshold is confirmed on the full sets.
3. Where a bucket still holds several components, each document outside its
   largest component tries the most similar of some members drawn from that one.
4. Those still outside are compared with all others of the bucket. So a large
   group of near copies costs a few comparisons for each member, and no pair that
   shares a band is left undecided.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.columns import id_and_text
from canopy.llm.components import components
from canopy.workspace import materialize, new_run_dir, ship_package

#: At a similarity of 0.8, documents share none of the 32 bands once in 20 million pairs.
BANDS, ROWS = 32, 4
#: Signatures hold two bits of each of 1024 minima, 32 in a long; the first of them also make the bands.
MINIMA, BITS = 1024, 2
#: The estimate's standard deviation is 0.015; pairs more than four and a half of them below are dropped.
MARGIN = 0.07
#: Members drawn from the largest component of each bucket.
DRAWN = 4
#: Words that are hashed at a time.
BLOCK = 100_000


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = scrambled(np.arange(1, 257, dtype="u8"))
FACTORS = (scrambled(np.arange(10_000, 10_000 + MINIMA, dtype="u8")) >> np.uint64(32)).astype("u4") | np.uint32(1)
SHIFTS = (scrambled(np.arange(50_000, 50_000 + MINIMA, dtype="u8")) >> np.uint64(32)).astype("u4")


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    base = 0x9E3779B97F4A7C15
    both = (np.full(size, x, "u8") for x in (base, pow(base, -1, 1 << 64)))
    return tuple(np.multiply.accumulate(x) for x in both)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run.

    A run's hash is a polynomial of its bytes, taken from running sums over the text.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, "u8")
    raw = np.frombuffer(b" ".join(words), "u1")
    spaces = np.flatnonzero(raw == 32)
    first = np.r_[0, spaces + 1][: max(1, len(words) - width + 1)]
    after = np.r_[spaces, len(raw)][min(width, len(words)) - 1 :]
    found = []
    for i in range(0, len(first), BLOCK):
        starts, ends = first[i : i + BLOCK] - first[i], after[i : i + BLOCK] - first[i]
        up, down = powers(1 << int(ends[-1]).bit_length())
        sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[raw[first[i] : first[i] + ends[-1]]] * up[: ends[-1]])]
        found.append(np.unique(scrambled((sums[ends] - sums[starts]) * down[starts])))
    return np.unique(np.concatenate(found)) if len(found) > 1 else found[0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each permutation."""
    values = (shingles >> np.uint64(32)).astype("u4")
    least = np.full(len(FACTORS), 0xFFFFFFFF, "u4")
    for i in range(0, len(values), 64):
        permuted = np.multiply.outer(values[i : i + 64], FACTORS)
        permuted += SHIFTS
        np.minimum(least, permuted.min(axis=0), out=least)
    return least


def sketch(shingles: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Identity of the set, packed signature, and a hash for each band."""
    least = minima(shingles).astype("u8")
    low = scrambled(least) & np.uint64((1 << BITS) - 1)
    places = np.arange(0, 64, BITS, dtype="u8")
    packed = np.bitwise_or.reduce(low.reshape(-1, 64 // BITS) << places, axis=1)
    bands = np.zeros(BANDS, "u8") + np.arange(BANDS, dtype="u8")
    for column in least[: BANDS * ROWS].reshape(BANDS, ROWS).T:
        bands = scrambled(bands * np.uint64(31) + column)
    key = np.array([shingles.sum(), np.bitwise_xor.reduce(scrambled(shingles))], "u8").tobytes()
    return key, packed.view("i8"), bands.view("i8")


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature, bands); the last three are null without words."""

    def sketch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                found.append(sketch(shingles) if len(shingles) else (None, None, None))
            kinds = {"set_key": pa.binary(), "signature": pa.list_(pa.int64()), "bands": pa.list_(pa.int64())}
            columns = {name: pa.array([x[k] for x in found], kind) for k, (name, kind) in enumerate(kinds.items())}
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), **columns})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch_all, f"doc_id {kind}, n_shingles long, set_key binary, signature array<long>, bands array<long>")


def estimate(one: Column, other: Column) -> Column:
    """Similarity from two signatures, corrected for bits that agree by chance."""
    chance = 0.5**BITS

    def differing(x: Column, y: Column) -> Column:
        either = x.bitwiseXOR(y).bitwiseOR(F.shiftrightunsigned(x.bitwiseXOR(y), 1))
        return F.bit_count(either.bitwiseAND(F.lit(0x5555555555555555)))

    # a loop over the signatures: written out, the compiled method is too large for the JVM to optimise
    differ = F.aggregate(F.zip_with(one, other, differing), F.lit(0), lambda total, n: total + n)
    return (1 - differ / MINIMA - chance) / (1 - chance)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` over all shuffle partitions, for rows of few bytes that each make much work."""
    # a hash of the keys, since Spark drops a repartition by keys that rows are partitioned by already
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(*keys))


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` per cent of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            linked = []
            for a, b in zip(batch["text_a"], batch["text_b"]):
                mine, other = shingle_set(a.as_py(), width), b.as_py()
                if other != last:
                    last, known = other, shingle_set(other, width)
                common = len(np.intersect1d(mine, known, assume_unique=True))
                linked.append(100 * common >= percent * (len(mine) + len(known) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    one, other = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return spread(pairs, "a", "b").join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; ``width`` of them make a shingle, and a shorter text is one shingle.
    Two documents are linked when their sets share at least ``percent`` per
    cent of their union, and ``component_id`` is the smallest id that links
    lead to. Null texts and texts without words are linked with nothing. Rows
    that repeat an id are one document. Further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "near-dedup")
    keep = lambda df, name: materialize(df, posixpath.join(folder, name))
    docs = id_and_text(docs, id_col, text_col)

    found = keep(sketches(docs, width), "sketches")
    sets = found.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.any_value("signature").alias("signature"), F.any_value("bands").alias("bands")
    )
    sets = keep(sets, "sets")
    buckets = sets.select("id", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = keep(buckets.join(leaders, "band"), "members")

    own = sets.select(F.col("id").alias("a"), "signature")
    other = sets.select(F.col("id").alias("b"), F.col("signature").alias("other"))
    similar = estimate(F.col("signature"), F.col("other")) >= percent / 100 - MARGIN
    first = members.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    first = keep(first.join(own, "a").join(other, "b").where(similar).select("a", "b"), "first-pairs")
    texts = keep(docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")
    links = keep(confirmed(first, texts, width, percent), "first-links")

    def undecided(name: str) -> DataFrame:
        """Members of buckets with several components: their own component, and the bucket's largest."""
        joined = components(links).withColumnRenamed("node", "id")
        placed = members.join(joined, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
        shares = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
        largest = shares.groupBy("band").agg(F.count("*").alias("parts"), F.max_by("component", F.struct("n", "component")).alias("largest"))
        return keep(placed.join(largest.where("parts > 1").drop("parts"), "band"), name)

    placed = undecided("after-leaders")
    drawn = F.array_distinct(F.array(*[F.min_by("id", F.xxhash64("band", "id", F.lit(k))) for k in range(DRAWN)]))
    drawn = placed.where("component = largest").groupBy("band").agg(drawn.alias("drawn"))
    second = placed.where("component <> largest").join(drawn, "band").select(F.col("id").alias("a"), F.explode("drawn").alias("b")).distinct()
    second = second.join(own, "a").join(other, "b").where(similar)
    second = second.groupBy("a").agg(F.max_by("b", estimate(F.col("signature"), F.col("other"))).alias("b"))
    second = keep(second.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "second-pairs")
    links = links.unionByName(keep(confirmed(second, texts, width, percent), "second-links"))

    placed = keep(undecided("after-draws").join(sets.select("id", "signature", "bands"), "id"), "undecided")
    outside = spread(placed.where("component <> largest"), "band", "id").select("band", F.col("id").alias("a"), "signature", "bands", F.col("component").alias("own"))
    others = placed.select("band", F.col("id").alias("b"), F.col("signature").alias("other"), F.col("bands").alias("other_bands"), "component")
    # a pair that shares several bands is taken from the least of them
    once = F.array_min(F.array_intersect("bands", "other_bands")) == F.col("band")
    rest = outside.join(others, "band").where((F.col("own") != F.col("component")) & similar & once)
    rest = rest.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().join(first.unionByName(second), ["a", "b"], "left_anti")
    links = links.unionByName(keep(confirmed(rest, texts, width, percent), "other-links"))

    joined = components(links).withColumnRenamed("node", "id")
    of_set = sets.select("set_key", "id").join(joined, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    result = found.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each group of near duplicates keeps the one of smallest id."""
    gone = near_duplicates(docs, id_col=id_col, text_col=text_col).where("not kept").select(F.col("doc_id").alias(id_col)).distinct()
    gone = materialize(gone, posixpath.join(new_run_dir(docs.sparkSession, "near-dedup"), "dropped"))
    return docs.join(gone, id_col, "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words, and the one of each that stays."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=4)
