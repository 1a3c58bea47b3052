"""A Merkle manifest of a table: one digest for all of it, and a proof for every row.

Rows of a source are leaves in the order of their ids. Every 16 neighbours make a
node, whose digest covers theirs, up to one digest for the source; the sources'
digests are joined to one root in the same way.

The place of a row has a digit for each level. Rows are nested by grouping away
one digit after another, until a block of 16 * 16 * 16 rows is one row. Unfolding
a block then gives each of its rows the digests beside its way up, without a
join. Only whole blocks look up the way above them, in a tree built alike.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.workspace import materialize, new_run_dir

#: A node covers 2^4 others, and a block three levels of nodes.
DIGIT_BITS, LEVELS = 4, 3
FAN_OUT, BLOCK = 1 << DIGIT_BITS, 1 << DIGIT_BITS * LEVELS


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length before it; null is a dash."""
    texts = [column.cast("string") for column in columns]
    fields = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*[F.coalesce(field, F.lit("-")) for field in fields]), 256)


def with_places(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their place in their tree, from 0, and the tree's size.

    The rows are dealt to tasks in order and counted there, so no task sorts a
    whole tree.
    """
    dealt = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    dealt = materialize(dealt, path)
    counts = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    counts = counts.select("tree", "part", F.sum("n").over(tree).alias("size"), (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return dealt.withColumn("within", within).join(counts, ["tree", "part"]).withColumn("place", F.col("before") + F.col("within") - 1).drop("part", "within", "before")


def nested(nodes: DataFrame) -> DataFrame:
    """One row for each block of ``nodes`` (tree, size, place, digest, row), with its digest and its nodes in ``inner``."""
    digits = [F.shiftright("place", DIGIT_BITS * level).bitwiseAND(FAN_OUT - 1).cast("int").alias(f"digit_{level}") for level in range(LEVELS)]
    height = F.size(F.filter(F.array(*[F.lit(1 << DIGIT_BITS * level) for level in range(15)]), lambda reach: F.col("size") > reach))
    block = F.shiftright("place", DIGIT_BITS * LEVELS).alias("block")
    rows = nodes.select("tree", "size", height.alias("height"), block, *digits, "digest", F.col("row").alias("inner")).repartition("tree", "block")
    for level in range(LEVELS):
        above = [f"digit_{k}" for k in range(level + 1, LEVELS)]
        children = F.sort_array(F.collect_list(F.struct(f"digit_{level}", "digest", "inner")))
        rows = rows.groupBy("tree", "size", "height", "block", *above).agg(children.alias("inner"))
        joined = F.sha2(F.array_join(F.col("inner.digest"), ""), 256)
        rows = rows.withColumn("digest", F.when(F.col("height") > level, joined).otherwise(F.col("inner")[0]["digest"]))
    return rows


def unnested(blocks: DataFrame) -> DataFrame:
    """The nodes of all blocks, each with the digests left and right of its way up in ``path``."""
    for level in reversed(range(LEVELS)):
        digests = F.col("inner.digest")
        beside = lambda child, i: F.struct(
            child["inner"].alias("inner"), child["digest"].alias("digest"),
            F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"), F.array_join(F.slice(digests, i + 2, F.lit(FAN_OUT)), "").alias("right"),
        )
        others = [c for c in blocks.columns if c not in ("inner", "digest", "path")]
        blocks = blocks.select(*others, "path", F.explode(F.transform("inner", beside)).alias("child"))
        # a small tree ends below the upper levels of its block
        path = F.when(F.col("height") > level, F.concat(F.array(F.struct("child.left", "child.right")), "path")).otherwise(F.col("path"))
        blocks = blocks.select(*others, "child.inner", "child.digest", path.alias("path"))
    return blocks.withColumnRenamed("inner", "row")


def with_paths(nodes: DataFrame, folder: str, above: DataFrame | None = None) -> DataFrame:
    """(tree, place, digest, row, path, top) for every node: the way up, and the digest of its tree.

    ``above`` makes one tree of all trees: a function that gives (tree, path,
    root) for the trees' digests; the path then goes on to that root.
    """
    blocks = materialize(nested(nodes), posixpath.join(folder, "blocks"))
    if blocks.where("block > 0").isEmpty():
        ways = blocks.select("tree", "block", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.col("digest").alias("top"))
    else:
        n_blocks = F.ceil(F.col("size") / BLOCK).cast("long").alias("size")
        tops = blocks.select("tree", n_blocks, F.col("block").alias("place"), "digest", F.col("block").alias("row"))
        ways = with_paths(tops, posixpath.join(folder, "above")).select("tree", F.col("row").alias("block"), "path", "top")
    ways = materialize(ways, posixpath.join(folder, "ways"))
    if above is not None:
        roots = above(ways.select("tree", "top").distinct())
        ways = ways.join(roots, "tree").select("tree", "block", F.concat("path", "upper").alias("path"), "top", "root")
    return unnested(blocks.join(ways, ["tree", "block"])).drop("size", "height", "block")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def manifest(leaves: DataFrame, source_col: str, id_col: str, digest_col: str) -> DataFrame:
    """All columns of ``leaves`` in ``row``, with ``subroot``, ``root`` and the ``path`` from leaf to root.

    Leaves of a source stand in the order of their ids, nulls first, and equal
    ids in that of their digests; sources in the order of their UTF-8 bytes, null
    first. ``path`` has an entry for each level, with the joined digests on the
    ``left`` and ``right``; ``folded`` leads from a digest to the root. A table of
    one row has an empty path. An empty table gives no rows.
    """
    folder = new_run_dir(leaves.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree")
    rows = leaves.select(tree, F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), F.struct("*").alias("row"))

    def roots(tops: DataFrame) -> DataFrame:
        """One tree over the digests of all sources."""
        sources = tops.select(F.lit("").alias("tree"), F.col("tree").alias("row"), F.col("top").alias("digest"))
        placed = with_places(sources, ["row"], posixpath.join(folder, "sources", "order"))
        found = with_paths(placed, posixpath.join(folder, "sources"))
        return found.select(F.col("row").alias("tree"), F.col("path").alias("upper"), F.col("top").alias("root"))

    placed = with_places(rows, ["id", "digest"], posixpath.join(folder, "order"))
    return with_paths(placed, folder, roots).select("row", F.col("top").alias("subroot"), "root", "path")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents, and whether each proof holds.

    To show that proofs find changes, a fifth of the documents is checked with
    its text in lower case: their proofs fail unless that changes nothing.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf = row_digest(*fields, F.col("text"))
    seen = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(*fields, changed)).otherwise(leaf)
    proofs = manifest(docs.select("doc_id", "source", leaf.alias("leaf"), seen.alias("seen")), "source", "doc_id", "leaf")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    found = proofs.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("row.seen"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
