"""Exact row numbers and running sums that do not run on a single partition.

A window ordered over a whole table, or over a key that holds a third of the
rows, sorts everything in one task. Instead rows are cut into ordered range
buckets: each bucket is counted (a small table of one row per bucket), running
offsets are taken over that small table, and rows are numbered within their
bucket. The result equals ``row_number()`` over the full order, but the big
sort is spread over as many tasks as there are buckets.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000
#: Buckets hold more rows, which tasks sort with spilling, rather than exceed this number.
MAX_BUCKETS = 4096
#: Sampled sort keys for each border between buckets.
KEYS_PER_BORDER = 64


def range_bucket(df: DataFrame, order_by: list[Column], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Column:
    """A bucket number that never decreases along ``order_by``.

    ``order_by`` holds numeric columns. The borders between buckets are quantiles
    of a sample of the full sort key, so each bucket gets about
    ``rows_per_bucket`` rows, whether values lie far out or many are equal. The
    sample decides only how even the buckets are, never a result.
    """
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order_by)])
    keys = df.select(key.alias("key"))
    n = keys.count()
    buckets = min(MAX_BUCKETS, math.ceil(n / max(1, rows_per_bucket)))
    if buckets <= 1:
        return F.lit(0).cast("long")
    sampled = keys.sample(min(1.0, KEYS_PER_BORDER * buckets / n), seed=0).agg(F.sort_array(F.collect_list("key")).alias("s"))
    nth = F.sequence(F.lit(1), F.lit(buckets - 1))
    at = lambda i: (i * F.size("s") / F.lit(buckets)).cast("int")
    borders = sampled.select(F.array_distinct(F.transform(nth, lambda i: F.get("s", at(i)))).alias("borders"))
    text = borders.select(F.to_json("borders", {"ignoreNullFields": "false"})).first()[0]
    return _borders_upto(key, F.from_json(F.lit(text), borders.schema["borders"].dataType), buckets)


def _borders_upto(key: Column, borders: Column, n: int) -> Column:
    """How many of at most ``n`` ascending borders are not above the key, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(n.bit_length()))])
    passed = lambda found, step: F.get(borders, found + step - 1) <= key
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(passed(found, step), found + step).otherwise(found)).cast("long")


def number_rows(
    df: DataFrame,
    order_by: list[Column],
    bucket: Column,
    partition_by: list[str] = (),
    running: list[str] = (),
    ordinal: str = "ordinal",
) -> DataFrame:
    """Add a 0-based ``ordinal`` per ``partition_by`` group in ``order_by`` order.

    ``bucket`` must not decrease along ``order_by`` within a group. For every
    column ``c`` in ``running`` a column ``running_<c>`` holds the sum of ``c``
    over the rows up to and including this one. Null group keys form a group.
    """
    parts = list(partition_by)
    b = df.withColumn("_bucket", bucket)
    sums = [F.sum(c).alias(f"_bs_{c}") for c in running]
    per_bucket = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_bn"), *sums)
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *parts,
        "_bucket",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_bs_{c}").over(before), F.lit(0)).alias(f"_boff_{c}") for c in running],
    )
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in parts], "_bucket", "_off",
                             *[f"_boff_{c}" for c in running]).withColumnRenamed("_bucket", "_o_bucket")
    on = [b["_bucket"] == offsets["_o_bucket"]] + [b[c].eqNullSafe(offsets[f"_o_{c}"]) for c in parts]
    joined = b.join(offsets, reduce(lambda x, y: x & y, on), "inner").drop(
        "_o_bucket", *[f"_o_{c}" for c in parts]
    )
    inside = Window.partitionBy(*parts, "_bucket").orderBy(*order_by)
    out = joined.withColumn(ordinal, (F.col("_off") + F.row_number().over(inside) - 1).cast("long"))
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    for c in running:
        out = out.withColumn(f"running_{c}", F.col(f"_boff_{c}") + F.sum(c).over(upto))
    return out.drop("_bucket", "_off", *[f"_boff_{c}" for c in running])


def rolling_mean(
    df: DataFrame,
    value: str,
    seq: str,
    width: int,
    partition_by: list[str] = (),
    out: str = "rolling",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Mean of ``value`` over this row and up to ``width - 1`` rows before it.

    ``seq`` numbers rows from 0 inside each group. Rows are cut into blocks of
    consecutive ``seq``; the last ``width - 1`` rows of every block are copied
    into the next block as context, so each block computes its frames alone.
    The copies add ``(width - 1) / block`` extra rows, and no group needs to be
    sorted in one task.
    """
    parts = list(partition_by)
    block = max(width, rows_per_bucket)
    own = df.withColumn("_blk", F.floor(F.col(seq) / block)).withColumn("_ctx", F.lit(False))
    context = (
        df.where(F.col(seq) % block >= block - (width - 1))
        .withColumn("_blk", F.floor(F.col(seq) / block) + 1)
        .withColumn("_ctx", F.lit(True))
    )
    frame = Window.partitionBy(*parts, "_blk").orderBy(seq).rowsBetween(-(width - 1), 0)
    return (
        own.unionByName(context)
        .withColumn(out, F.avg(value).over(frame))
        .where(~F.col("_ctx"))
        .drop("_blk", "_ctx")
    )
