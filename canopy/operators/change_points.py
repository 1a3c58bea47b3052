"""When the accuracy of each source shifted most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.monitoring import ARRIVAL, arrival_bucket
from canopy.operators.sequence import number_rows


def accuracy_change_points(metrics: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Per source with at least two messages: where its accuracy changed, and the accuracy before and after.

    ``metrics`` has one row per valid message. With constant accuracy, the
    correct rows grow in proportion to all rows; the change is where they are
    furthest from that, the earliest such place if several are. Sums are whole
    numbers, so ties are exact. Running sums are taken within ranges of time, so
    no task sorts all messages of a busy source.
    """
    order = [F.col(c) for c in ARRIVAL]
    bucket = arrival_bucket(metrics, rows_per_bucket)
    numbered = number_rows(metrics, order, bucket, partition_by=["key"], running=["n_rows", "correct"], ordinal="before")
    totals = metrics.groupBy(F.col("key").alias("source")).agg(
        F.count("*").alias("messages"), F.sum("n_rows").alias("all_rows"), F.sum("correct").alias("all_correct")
    )
    joined = numbered.where("before > 0").join(totals, F.col("key").eqNullSafe(F.col("source")))
    rows, correct = F.col("running_n_rows") - F.col("n_rows"), F.col("running_correct") - F.col("correct")
    exact = lambda count: count.cast("decimal(18,0)")
    deviation = F.abs(exact(correct) * exact(F.col("all_rows")) - exact(rows) * exact(F.col("all_correct")))
    change = F.struct(
        F.col("before").alias("messages_before"), F.col("timestamp").alias("changed_at"),
        F.try_divide(correct, rows).alias("accuracy_before"),
        F.try_divide(F.col("all_correct") - correct, F.col("all_rows") - rows).alias("accuracy_after"),
    )
    found = joined.groupBy("key", "messages").agg(F.max_by(change, F.struct(deviation, -F.col("before"))).alias("change"))
    return found.select("key", "messages", "change.*")
