"""Links between documents whose sets of word n-grams are nearly equal, by an R-tree over count vectors.

1. The n-grams of a set are dealt to groups by hash, and the number in each group
   makes the set a point. Two sets share no more than the sum of the smaller
   counts, group by group.
2. Nearly equal sets differ in few n-grams. Dealt to slightly more groups than
   that, at least one group is the same in both. Sets that such groups connect
   come into one tree; documents with the same set go on as one. Groups of very
   few n-grams are passed over, so that trees do not grow with the corpus.
3. Each document is first tried with the smallest id that it shares a group with.
   This joins most large groups of near copies with one comparison a document.
4. Where a tree still holds several components, its points are packed into the
   leaves of an R-tree. Leaves meet leaves, and points meet points, only where
   the smaller counts of their boxes, or their own, add up to enough.
5. What is left is verified on the full sets, the closest pair of two components
   first; a pair that is connected by then needs no look.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.columns import id_and_text
from canopy.llm.components import components
from canopy.llm.near_dedup import confirmed, scrambled, shingle_set
from canopy.workspace import materialize, new_run_dir, ship_package

#: Points in a leaf of the tree.
LEAF = 64
#: Ways of dealing a set to groups, tried until enough of them are filled.
DEALS = 8
#: So many ids, of a few dozen bytes each, are sent to all tasks; more are joined by a shuffle.
FEW = 2_000_000


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each group; sets have as many groups as shingles, or up to twice as many."""
    n_groups = max(16, 1 << len(shingles).bit_length())
    return np.bincount((shingles & np.uint64(n_groups - 1)).astype("i8"), minlength=n_groups).astype("u1")


def folded(points: np.ndarray, n_groups: int) -> np.ndarray:
    """The same points, counted in fewer groups."""
    while points.shape[-1] > n_groups:  # counts stay far below 256, as groups are about as many as shingles
        half = points.shape[-1] // 2
        points = points[..., :half] + points[..., half:]
    return points


def size_class(size: int) -> tuple[int, int]:
    """The first size of the class of ``size`` and the first one after it; a doubling has four classes."""
    step = 1 << max(0, size.bit_length() - 3)
    return size // step * step, size // step * step + step


def group_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of groups of the set; every set with ``percent`` per cent in common has one of them too.

    Pairs meet in the size class of the larger set, so a set also takes part in
    classes above if its partners may lie there. Groups that hold few shingles are
    passed over: in a large corpus, frequent phrases alone would connect most sets
    by them. If no more groups are left than can differ, the set is also dealt to
    groups in another way; so are all partners that it shares no group with by then.
    """
    size, found = len(shingles), []
    first, end = size_class(size)
    while 100 * size >= percent * first:
        differing = 2 * (end - 1) * (100 - percent) // (100 + percent)
        if differing:  # sets of such a size are else linked only if they are equal
            n_groups = differing + 2 + differing // 12
            held = percent * first // (100 * n_groups)  # by a group of the smallest set, on average
            for deal in range(DEALS if held > 1 else 1):
                dealt = scrambled(shingles + np.uint64(deal)) if deal else shingles
                group = (dealt % np.uint64(n_groups)).astype("i8")
                sums = np.zeros(n_groups, "u8")
                np.add.at(sums, group, shingles)
                filled = np.flatnonzero(np.bincount(group, minlength=n_groups) >= max(1, held // 2 - deal))
                found.append(scrambled(sums[filled] + scrambled(np.uint64((first << 28) + (deal << 24)) + filled.astype("u8"))))
                if len(filled) > differing:
                    break
            else:  # all groups that are equal may be empty ones
                found.append(scrambled(np.array([first], "u8")))
        first, end = size_class(end)
    return np.concatenate(found) if found else np.empty(0, "u8")


def described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, groups); the last two are null without words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                key = np.array([shingles.sum(), np.bitwise_xor.reduce(scrambled(shingles))], "u8").tobytes() if len(shingles) else None
                found.append((key, group_keys(shingles, percent).view("i8")) if key else (None, None))
            kinds = {"set_key": pa.binary(), "groups": pa.list_(pa.int64())}
            columns = {name: pa.array([x[k] for x in found], kind) for k, (name, kind) in enumerate(kinds.items())}
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), **columns})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"doc_id {kind}, n_shingles long, set_key binary, groups array<long>")


def points(texts: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, point) for every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch["text"]]
            columns = [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array([count_vector(s).tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "point"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"id {kind}, n_shingles long, point binary")


def tree_leaves(placed: DataFrame) -> DataFrame:
    """Leaves of up to 64 points of one tree, neighbours by component and size, each with its box.

    ``placed`` has (tree, component, n_shingles, id, point). ``box`` holds the
    largest count of each coordinate, and ``only`` the component if all points
    have the same.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            tree, leaves = batch["tree"].to_numpy(zero_copy_only=False), []
            borders = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]]).tolist() if len(tree) else []
            for first, end in zip(borders, [*borders[1:], len(tree)]):
                for start in range(first, end, LEAF):
                    leaf = batch.slice(start, min(LEAF, end - start))
                    points = [np.frombuffer(p.as_buffer(), "u1") for p in leaf["point"]]
                    n_groups = min(map(len, points))
                    points = np.stack([folded(p, n_groups) for p in points])
                    ids, owners, sizes = (leaf[c].to_pylist() for c in ("id", "component", "n_shingles"))
                    only = owners[0] if len(set(owners)) == 1 else None
                    leaves.append((tree[start], number, ids, owners, sizes, only, points.tobytes(), points.max(axis=0).tobytes()))
                    number += 1
            if leaves:
                id_kind, number_kind = batch["id"].type, pa.int64()
                kinds = [id_kind, number_kind, *map(pa.list_, (id_kind, id_kind, number_kind)), id_kind, pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*leaves), kinds)], names=names)

    names = ["tree", "leaf", "ids", "owners", "sizes", "only", "points", "box"]
    kind = placed.schema["id"].dataType.simpleString()
    order = ["tree", "component", "n_shingles", "id"]
    dealt = placed.select(*order, "point").repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.mapInArrow(pack, f"tree {kind}, leaf long, ids array<{kind}>, owners array<{kind}>, sizes array<long>, only {kind}, points binary, box binary")


def close_points(leaves: DataFrame, percent: int) -> DataFrame:
    """(a, b, owner_a, owner_b, shared): pairs of different components whose counts allow enough in common."""

    def enough(shared, sizes):
        return shared * (100 + percent) >= percent * sizes

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one, other = ({c: batch[f"{c}{side}"][row] for c in ("leaf", "ids", "owners", "sizes", "points", "box")} for side in ("", "_2"))
                boxes = [np.frombuffer(leaf["box"].as_buffer(), "u1") for leaf in (one, other)]
                n_groups = min(map(len, boxes))
                sizes = [leaf["sizes"].values.to_numpy() for leaf in (one, other)]
                if not enough(int(np.minimum(*[folded(b, n_groups) for b in boxes]).sum()), sizes[0].min() + sizes[1].min()):
                    continue
                mine, theirs = (
                    folded(np.frombuffer(leaf["points"].as_buffer(), "u1").reshape(len(n), -1), n_groups) for leaf, n in zip((one, other), sizes)
                )
                shared = np.stack([np.minimum(point, theirs).sum(axis=1, dtype="i8") for point in mine])
                close = enough(shared, sizes[0][:, None] + sizes[1])
                if one["leaf"] == other["leaf"]:
                    close = np.triu(close, 1)
                i, j = np.nonzero(close)
                if not len(i):
                    continue
                columns = [leaf[c].values.take(pa.array(k)) for c in ("ids", "owners") for leaf, k in ((one, i), (other, j))]
                share = pa.array(shared[i, j] / (sizes[0][i] + sizes[1][j]))
                yield pa.RecordBatch.from_arrays([*columns, share], names=["a", "b", "owner_a", "owner_b", "shared"])

    second = [F.col(c).alias(f"{c}_2") for c in leaves.columns if c != "tree"]
    within = leaves.where("only is null").select("*", *second)
    # leaves of the most frequent component have no business with each other, so a large group is read once for each other leaf
    counts = leaves.groupBy("tree", "only").agg(F.count("*").alias("n"))
    trees = counts.groupBy("tree").agg(F.sum("n").alias("n"), F.max_by("only", F.when(F.col("only").isNotNull(), F.col("n"))).alias("largest")).where("n > 1")
    several = leaves.join(trees.select("tree", "largest"), "tree").withColumn("inner", F.coalesce(F.col("only") == F.col("largest"), F.lit(False)))
    others = several.select("tree", *second, F.col("inner").alias("inner_2"))
    different = F.col("only").isNull() | F.col("only_2").isNull() | (F.col("only") != F.col("only_2"))
    between = several.where("not inner").drop("inner", "largest").join(others, "tree").where(different & (F.col("inner_2") | (F.col("leaf") < F.col("leaf_2"))))
    pairs = within.unionByName(between.drop("inner_2")).drop("tree", "only", "only_2")
    kind = leaves.schema["only"].dataType.simpleString()
    return pairs.mapInArrow(meet, f"a {kind}, b {kind}, owner_a {kind}, owner_b {kind}, shared double").where("owner_a <> owner_b")


def few(ids: DataFrame) -> DataFrame:
    """A written table of ids, marked to be sent to all tasks if it is small."""
    return F.broadcast(ids) if ids.count() <= FEW else ids


def ngram_links(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; ``width`` of them make a shingle, and a shorter text is one shingle.
    Two documents are linked when their sets share at least ``percent`` (50 or
    more) per cent of their union, and ``component_id`` is the smallest id that
    links lead to. Null texts and texts without words are linked with nothing.
    Rows that repeat an id are one document. Further columns are ignored; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "ngram-join")
    keep = lambda df, name: materialize(df, posixpath.join(folder, name))
    docs = id_and_text(docs, id_col, text_col)

    found = keep(described(docs, width, percent), "documents")
    sets = keep(found.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("id")), "sets")
    groups = found.join(few(sets.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi").select(F.col("doc_id").alias("id"), F.explode("groups").alias("group"))
    same = Window.partitionBy("group")
    members = groups.select("id", F.min("id").over(same).alias("first"), F.max("id").over(same).alias("last")).where("first <> last")
    members = keep(members.select("id", "first").distinct(), "members")

    texts = keep(docs.join(few(keep(members.select(F.col("id").alias("doc_id")).distinct(), "member-ids")), "doc_id", "left_semi"), "texts")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        ids = keep(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), f"{name}-ids")
        return keep(confirmed(pairs, texts.join(few(ids), "doc_id", "left_semi"), width, percent), f"{name}-links")

    first = keep(members.where("id <> first").groupBy(F.col("id").alias("a")).agg(F.min("first").alias("b")), "first-pairs")
    links = verified(first, "first")

    joined, trees = components(links), components(members)
    ids = texts.select(F.col("doc_id").alias("id")).distinct()
    placed = ids.join(joined.withColumnRenamed("node", "id"), "id", "left").join(trees.select(F.col("node").alias("id"), F.col("component").alias("tree")), "id", "left")
    placed = placed.select("id", F.coalesce("tree", "id").alias("tree"), F.coalesce("component", "id").alias("component"))
    several = placed.groupBy("tree").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most").select("tree")
    placed = keep(placed.join(several, "tree"), "undecided")
    wanted = texts.join(placed.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    placed = placed.join(keep(points(wanted, width), "points"), "id")
    close = close_points(keep(tree_leaves(placed), "leaves"), percent)
    close = close.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.greatest("owner_a", "owner_b").alias("owner_a"),
        F.least("owner_a", "owner_b").alias("owner_b"), "shared",
    )
    close = keep(close.distinct().join(first.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti"), "close")

    closest = close.groupBy("owner_a", "owner_b").agg(F.max_by(F.struct("a", "b"), F.struct("shared", "a", "b")).alias("pair")).select("pair.*")
    closest = keep(closest, "closest")
    links = links.unionByName(verified(closest, "closest"))
    joined = keep(components(links), "joined")
    rest = close.select("a", "b").join(closest, ["a", "b"], "left_anti")
    for c in "ab":
        rest = rest.join(joined.select(F.col("node").alias(c), F.col("component").alias(f"owner_{c}")), c, "left")
    rest = rest.where(F.coalesce("owner_a", "a") != F.coalesce("owner_b", "b")).select("a", "b")
    links = links.unionByName(verified(keep(rest, "other-pairs"), "other"))

    joined = components(links).withColumnRenamed("node", "id")
    of_set = sets.select("set_key", "id").join(joined, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    result = found.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return ngram_links(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)
