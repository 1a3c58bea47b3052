"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.workspace import materialize, new_run_dir


def smallest_linked(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links every node's neighbours to the smallest of them and the node itself.

    With ``larger_only`` it moves the neighbours larger than the node, else the
    smaller ones and the node. Done in turns, both leave each component as a
    star around its smallest node after a few steps, long chains included.
    """
    if larger_only:
        links = links.union(links.select(F.col("b"), F.col("a")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.join(least, "a").where("b > a" if larger_only else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = moved if larger_only else moved.union(least.select("a", "least"))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` that is not the smallest of its component.

    ``links`` has two columns of ids; their order, repeats and links of a node
    to itself do not matter.
    """
    folder = new_run_dir(links.sparkSession, "components")
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before, step = None, 0
    while True:
        links = materialize(smallest_linked(smallest_linked(links, True), False), posixpath.join(folder, f"step-{step}"))
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1
