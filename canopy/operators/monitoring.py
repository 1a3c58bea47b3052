"""Monitoring tables over result messages: per message, per source, over time.

These are the batch forms of what the monitoring stream keeps: they read a
stored results topic and give the same numbers, which is how the stream is
checked. Arrival order is (timestamp, partition, offset); ordinals and
running totals in that order come from bucketed numbering, so no step sorts
the whole topic, or one source's messages, in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.messages import message_metrics
from canopy.operators.sequence import number_rows, range_bucket, rolling_mean

ARRIVAL = ["timestamp", "partition", "offset"]


def arrival_bucket(df: DataFrame, rows_per_bucket: int | None = None) -> Column:
    """Ranges of arrival order for ``number_rows``."""
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    return range_bucket(df, [F.unix_micros("timestamp"), F.col("partition"), F.col("offset")], **kwargs)


def metric_history(decoded: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Every valid message numbered in arrival order, with running row and hit totals."""
    return number_messages(message_metrics(decoded), rows_per_bucket)


def number_messages(m: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Number per-message metric rows (n_rows, correct, ...) in arrival order."""
    numbered = number_rows(
        m, [F.col(c) for c in ARRIVAL], arrival_bucket(m, rows_per_bucket), running=["n_rows", "correct"]
    )
    return numbered.withColumnRenamed("running_n_rows", "running_rows")


def running_row_count(history: DataFrame) -> DataFrame:
    return history.select("ordinal", "partition", "offset", "n_rows", F.col("running_rows").cast("long"))


def cumulative_accuracy(history: DataFrame) -> DataFrame:
    return history.select(
        "ordinal", "partition", "offset",
        F.col("running_rows").cast("long"), F.col("running_correct").cast("long"),
        (F.col("running_correct") / F.col("running_rows")).alias("cumulative_accuracy"),
    )


def per_source_accuracy(decoded: DataFrame) -> DataFrame:
    m = message_metrics(decoded)
    return m.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("n_rows").cast("long").alias("rows"),
        F.sum("correct").cast("long").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def worst_messages(decoded: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` valid messages with the lowest accuracy (top-k, no full sort)."""
    m = message_metrics(decoded)
    order = [F.col("accuracy").asc(), F.col("n_rows").desc(), F.col("partition").asc(), F.col("offset").asc()]
    top = m.orderBy(*order).limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "partition", "offset", "key", "timestamp", "n_rows", "accuracy",
    )


def rolling_message_accuracy(decoded: DataFrame, width: int = 50, rows_per_bucket: int | None = None) -> DataFrame:
    """Per source, mean message accuracy over the latest ``width`` messages."""
    return rolling_accuracy(message_metrics(decoded), width, rows_per_bucket)


def rolling_accuracy(m: DataFrame, width: int = 50, rows_per_bucket: int | None = None) -> DataFrame:
    """Rolling mean accuracy per source over per-message metric rows."""
    numbered = number_rows(
        m, [F.col(c) for c in ARRIVAL], arrival_bucket(m, rows_per_bucket), partition_by=["key"], ordinal="seq"
    )
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    rolled = rolling_mean(numbered, "accuracy", "seq", width, partition_by=["key"], out="rolling_accuracy", **kwargs)
    return rolled.select("key", "seq", "partition", "offset", "accuracy", "rolling_accuracy")


def accuracy_by_window(decoded: DataFrame, width: str = "1 hour") -> DataFrame:
    """Accuracy per tumbling window of producer time; late messages count in their own window."""
    m = message_metrics(decoded)
    return (
        m.groupBy(F.window("timestamp", width).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("n_rows").cast("long").alias("rows"),
            F.sum("correct").cast("long").alias("correct"),
        )
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "messages", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"),
        )
    )
