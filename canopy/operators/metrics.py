"""Classification metrics from (y_true, y_pred) pairs.

Everything starts from pair counts, ``groupBy(y_true, y_pred).count()``: a
table bounded by the square of the label domain, whatever the number of
rows. Reports, matrices and rankings are then computed on that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pair_counts(pairs: DataFrame) -> DataFrame:
    """(y_true, y_pred, n) over rows with both codes present."""
    return (
        pairs.where(F.col("y_true").isNotNull() & F.col("y_pred").isNotNull())
        .groupBy(F.col("y_true").cast("int").alias("y_true"), F.col("y_pred").cast("int").alias("y_pred"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def class_codes(classes: DataFrame) -> DataFrame:
    """One row holding the sorted array of dictionary codes."""
    return classes.agg(F.array_sort(F.collect_set(F.col("code").cast("int"))).alias("codes"))


def class_grid(classes: DataFrame) -> DataFrame:
    """Every (y_true, y_pred) pair of dictionary codes; the dictionary is a fixed, small table."""
    codes = class_codes(classes)
    return codes.select(F.explode("codes").alias("y_true"), "codes").select(
        "y_true", F.explode("codes").alias("y_pred")
    )


def code_list(classes: DataFrame) -> Column:
    """The dictionary's codes as a literal array, to give each row of another table all classes without a join."""
    return F.array(*[F.lit(row.code) for row in classes.select(F.col("code").cast("int")).distinct().orderBy("code").collect()])


def in_domain(counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Pair counts whose two codes are both dictionary codes."""
    codes = F.broadcast(classes.select(F.col("code").cast("int").alias("_c")).distinct())
    t = counts.join(codes, counts["y_true"] == codes["_c"], "left_semi")
    codes2 = F.broadcast(classes.select(F.col("code").cast("int").alias("_c")).distinct())
    return t.join(codes2, t["y_pred"] == codes2["_c"], "left_semi")


def confusion_matrix(counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Dense matrix over the dictionary grid, 0 for empty cells."""
    grid = class_grid(classes)
    return (
        grid.join(counts, ["y_true", "y_pred"], "left")
        .select("y_true", "y_pred", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def confusion_matrix_wide(counts: DataFrame, classes: DataFrame, codes: list[int] = tuple(range(1, 8))) -> DataFrame:
    """One row per dictionary code with its name and one count column per predicted code."""
    dense = confusion_matrix(counts, classes)
    wide = dense.groupBy("y_true").pivot("y_pred", list(codes)).agg(F.sum("n"))
    names = F.broadcast(classes.select(F.col("code").cast("int").alias("y_true"), "name"))
    return (
        wide.join(names, "y_true")
        .select("y_true", "name", *[F.coalesce(F.col(str(c)), F.lit(0)).cast("long").alias(f"p{c}") for c in codes])
        .orderBy("y_true")
    )


def accuracy_summary(counts: DataFrame) -> DataFrame:
    """One row: n, correct and accuracy."""
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum(F.when(F.col("y_true") == F.col("y_pred"), F.col("n"))), F.lit(0)).cast("long").alias("correct"),
    ).withColumn("accuracy", F.try_divide("correct", "n"))


def _safe_div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and averages.

    Classes are every code seen as a true or a predicted label; any 0/0 is 0.
    """
    support = counts.groupBy(F.col("y_true").alias("label")).agg(F.sum("n").alias("support"))
    predicted = counts.groupBy(F.col("y_pred").alias("label")).agg(F.sum("n").alias("predicted"))
    hit = counts.where(F.col("y_true") == F.col("y_pred")).select(F.col("y_true").alias("label"), F.col("n").alias("hits"))
    per = (
        support.join(predicted, "label", "full")
        .join(hit, "label", "left")
        .select(
            "label",
            F.coalesce("support", F.lit(0)).cast("long").alias("support"),
            F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
            F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        )
    )
    per = per.withColumn("precision", _safe_div(F.col("hits"), F.col("predicted"))).withColumn(
        "recall", _safe_div(F.col("hits"), F.col("support"))
    )
    per = per.withColumn(
        "f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    total = per.agg(
        F.sum("support").alias("total"),
        F.sum("hits").alias("all_hits"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    classes = per.select(
        F.col("label").cast("string").alias("label"), "precision", "recall", "f1", "support", F.col("label").cast("long").alias("_o")
    )
    def row(label, precision, recall, f1, order):
        return F.struct(
            F.lit(label).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            F.col("total").cast("long").alias("support"),
            F.lit(order).cast("long").alias("_o"),
        )

    none = F.lit(None).cast("double")
    total_rows = F.col("total")
    summary = total.select(
        F.inline(
            F.array(
                row("accuracy", none, none, _safe_div(F.col("all_hits"), total_rows), 1 << 40),
                row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), (1 << 40) + 1),
                row(
                    "weighted avg",
                    _safe_div(F.col("wp"), total_rows),
                    _safe_div(F.col("wr"), total_rows),
                    _safe_div(F.col("wf"), total_rows),
                    (1 << 40) + 2,
                ),
            )
        )
    )
    return classes.unionByName(summary).orderBy("_o").drop("_o")


def most_confused_pairs(counts: DataFrame, classes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent in-dictionary mistakes with their share of all in-dictionary rows."""
    dom = in_domain(counts, classes).withColumn("_total", F.sum("n").over(Window.partitionBy()))
    ranked = dom.where(F.col("y_true") != F.col("y_pred")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), "y_true", "y_pred")).cast("int")
    )
    return (
        ranked.where(F.col("rank") <= k)
        .select("rank", "y_true", "y_pred", F.col("n").cast("long"), (F.col("n") / F.col("_total")).alias("share"))
        .orderBy("rank")
    )
