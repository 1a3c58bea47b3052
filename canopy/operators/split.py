"""Seeded, exact stratified splits that do not depend on partitioning.

The test side of a split holds exactly ``ceil(f * N)`` rows. Each class gets
``floor(n_c * T / N)`` places and the leftover places go to the classes with
the largest remainders (ties to the lower class code). Inside a class, rows
are ordered by the lowercase hex MD5 of ``salt || id`` and then by id; the
first rows of that order form the test side.

So each class has one cut-off: the hash of its last test row (ids are unique,
and so are their hashes). It is found by selection, not by sorting the class:
a histogram over the first 20 bits of the hash tells in which of 2**20 ranges
the quota of a class ends, and only the rows of that range are ranked. Once the
cut-offs are known (one per class), a split is a comparison within each row:
one scan, and no shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from canopy.functions.features import ID, LABEL

HASH_BUCKET_HEX_DIGITS = 5  # 2**20 buckets per class


def split_hash(salt: str, id_col: str = ID):
    """Lowercase hex MD5 of the salt followed by the decimal id."""
    return F.md5(F.concat(F.lit(salt), F.col(id_col).cast("string")))


def hash_range(digest: Column) -> Column:
    """Number of the hash range that a hex digest lies in; it rises with the digest."""
    return F.conv(F.substring(digest, 1, HASH_BUCKET_HEX_DIGITS), 16, 10).cast("long")


def class_quotas(counts: DataFrame, fraction: float, label: str = LABEL) -> DataFrame:
    """Test places per class from a (label, _nc) table, by largest remainder.

    Exact integer arithmetic throughout: the fraction is a decimal, products
    are 38-digit decimals, and remainders are compared as integers.
    """
    frac = F.lit(Decimal(str(fraction))).cast("decimal(20,10)")
    everything = Window.partitionBy()
    n = F.sum("_nc").over(everything).cast("decimal(38,0)")
    with_t = counts.withColumn("_N", n).withColumn("_T", F.ceil(frac * F.col("_N")).cast("decimal(38,0)"))
    prod = F.col("_nc").cast("decimal(38,0)") * F.col("_T")
    with_q = with_t.withColumn("_rem", F.pmod(prod, F.col("_N"))).withColumn(
        "_q0", ((prod - F.col("_rem")) / F.col("_N")).cast("long")
    )
    leftover = F.col("_T").cast("long") - F.sum("_q0").over(everything)
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label).asc())
    return with_q.select(
        F.col(label),
        F.col("_nc"),
        (F.col("_q0") + F.when(F.row_number().over(order) <= leftover, 1).otherwise(0)).alias("_q"),
    )


def split_bounds(
    df: DataFrame, fraction: float, salt: str, id_col: str = ID, label: str = LABEL
) -> DataFrame:
    """Per class: the hash bucket where its test quota ends, and the rows still needed there.

    Built from a (class, bucket) histogram, so its size is bounded by the
    number of classes, whatever the number of rows.
    """
    hashed = df.where(F.col(label).isNotNull()).select(
        F.col(label), hash_range(split_hash(salt, id_col)).alias("_hb")
    )
    hist = hashed.groupBy(label, "_hb").agg(F.count(F.lit(1)).alias("_n"))
    quotas = class_quotas(hist.groupBy(label).agg(F.sum("_n").alias("_nc")), fraction, label)
    upto = Window.partitionBy(label).orderBy("_hb").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_upto", F.sum("_n").over(upto)).withColumn("_before", F.col("_upto") - F.col("_n"))
    boundary = (
        cum.join(quotas, label)
        .where((F.col("_before") < F.col("_q")) & (F.col("_q") <= F.col("_upto")))
        .select(label, F.col("_hb").alias("_qb"), (F.col("_q") - F.col("_before")).alias("_need"))
    )
    # One row per class: the boundary bucket, or -1 when the class has no test rows.
    return quotas.join(boundary, label, "left").select(
        label, F.coalesce("_qb", F.lit(-1)).alias("_qb"), F.coalesce("_need", F.lit(0)).alias("_need")
    )


def class_cutoffs(df: DataFrame, fraction: float, salt: str, id_col: str = ID, label: str = LABEL) -> list[Row]:
    """(label, hash) of the last test row of every class that has test rows."""
    bounds = [r for r in split_bounds(df, fraction, salt, id_col, label).collect() if r["_need"] > 0]
    if not bounds:
        return []
    per_class = lambda name: F.element_at(F.create_map(*[F.lit(x) for r in bounds for x in (r[label], int(r[name]))]), F.col(label))
    hashed = df.select(F.col(label), split_hash(salt, id_col).alias("_hash"))
    last_range = hashed.where(hash_range(F.col("_hash")) == per_class("_qb"))
    ranked = last_range.withColumn("_rank", F.row_number().over(Window.partitionBy(label).orderBy("_hash")))
    return ranked.where(F.col("_rank") == per_class("_need")).select(label, "_hash").collect()


def in_test(cutoffs: list[Row], salt: str, id_col: str = ID, label: str = LABEL) -> Column:
    """Whether a row lies at or before the cut-off of its class."""
    if not cutoffs:
        return F.lit(False)
    last = F.create_map(*[F.lit(x) for r in cutoffs for x in (r[label], r["_hash"])])
    return F.coalesce(split_hash(salt, id_col) <= F.element_at(last, F.col(label)), F.lit(False))


def stratified_split(
    df: DataFrame,
    fraction: float = 0.2,
    salt: str = "42:",
    id_col: str = ID,
    label: str = LABEL,
    out: str = "is_test",
) -> DataFrame:
    """Rows with a non-null label, all columns kept, plus boolean ``out``.

    Ids must be unique. Finding the cut-offs reads only the id and label columns.
    """
    labelled = df.where(F.col(label).isNotNull())
    cutoffs = class_cutoffs(labelled, fraction, salt, id_col, label)
    return labelled.withColumn(out, in_test(cutoffs, salt, id_col, label))


def stratified_shards(holdout: DataFrame, salt: str = "42:shard:", id_col: str = ID, label: str = LABEL) -> DataFrame:
    """Split hold-out rows into two class-balanced halves, ``test_1`` and ``test_2``."""
    halves = stratified_split(holdout, 0.5, salt, id_col, label, out="_second")
    return halves.withColumn("shard", F.when(F.col("_second"), "test_2").otherwise("test_1")).drop("_second")


def assign_parts(
    samples: DataFrame,
    fraction: float = 0.2,
    salt: str = "42:",
    shard_salt: str = "42:shard:",
    id_col: str = ID,
    label: str = LABEL,
) -> DataFrame:
    """Every labelled row with ``part``: 'train', 'test_1' or 'test_2'."""
    split = stratified_split(samples, fraction, salt, id_col, label)
    halves = class_cutoffs(split.where("is_test"), 0.5, shard_salt, id_col, label)
    shard = F.when(in_test(halves, shard_salt, id_col, label), "test_2").otherwise("test_1")
    return split.withColumn("part", F.when(F.col("is_test"), shard).otherwise("train")).drop("is_test")
