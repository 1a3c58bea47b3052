"""Monitoring reports over the stored results topic (batch forms of the stream)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import change_points, messages, metrics, monitoring
from canopy.plans.context import Folder
from canopy.streaming.history import HistoryTable
from canopy.workspace import materialize, new_run_dir
from canopy.plans.sql_fragments import result_messages_ctes


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_result_messages(Folder(spark, folder).topic("result_messages"))


def _message_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-message metrics of the results topic, written once for jobs that read them twice.

    Numbering in arrival order first measures the time range and then ranks;
    reading a written table of one small row per message avoids decoding the
    topic's payloads twice.
    """
    path = posixpath.join(new_run_dir(spark, "message-metrics"), "metrics")
    return materialize(messages.message_metrics(_decoded(spark, folder)), path)


def message_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_metrics(_decoded(spark, folder)).select("partition", "offset", "key", "n_rows", "accuracy")


def message_micro_f1(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_metrics(_decoded(spark, folder)).select("partition", "offset", "key", "n_rows", "micro_f1")


def per_source_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.per_source_accuracy(_decoded(spark, folder))


def per_source_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per source key with a valid message, the dense matrix over the dictionary grid.

    A valid message has at least one row, so the keys with a valid message
    are exactly the keys of the pair counts, and the topic is decoded once.
    """
    f = Folder(spark, folder)
    rows = messages.explode_result_messages(f.topic("result_messages"))
    counts = rows.groupBy("key", "y_true", "y_pred").agg(F.count(F.lit(1)).alias("n"))
    codes = metrics.code_list(f.classes)
    keys = counts.select(F.col("key").alias("g_key")).distinct()
    grid = keys.withColumn("g_true", F.explode(codes)).withColumn("g_pred", F.explode(codes))
    cells = counts.select(F.col("key").alias("c_key"), F.col("y_true").alias("c_true"), F.col("y_pred").alias("c_pred"), "n")
    on = F.col("g_key").eqNullSafe(F.col("c_key")) & (F.col("g_true") == F.col("c_true")) & (F.col("g_pred") == F.col("c_pred"))
    return grid.join(cells, on, "left").select(
        F.col("g_key").alias("key"), F.col("g_true").alias("y_true"), F.col("g_pred").alias("y_pred"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def most_confused_pairs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    f = Folder(spark, folder)
    rows = messages.explode_result_messages(f.topic("result_messages"))
    return metrics.most_confused_pairs(metrics.pair_counts(rows), f.classes, k)


def worst_messages(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return monitoring.worst_messages(_decoded(spark, folder), k)


def accuracy_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Since when each source is better or worse than before."""
    return change_points.accuracy_change_points(_message_metrics(spark, folder))


def rolling_message_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.rolling_accuracy(_message_metrics(spark, folder))


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    h = monitoring.number_messages(_message_metrics(spark, folder))
    return h.select("ordinal", "partition", "offset", "key", "timestamp", "n_rows", "accuracy", "micro_f1")


def running_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.running_row_count(monitoring.number_messages(_message_metrics(spark, folder)))


def cumulative_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.cumulative_accuracy(monitoring.number_messages(_message_metrics(spark, folder)))


def confusion_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    f = Folder(spark, folder)
    rows = messages.explode_result_messages(f.topic("result_messages"))
    return metrics.confusion_matrix_wide(metrics.pair_counts(rows), f.classes)


def upsert_metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge message metrics into a keyed table three times: all, all again, an overlapping part.

    The part is every message at or before the middle of the topic's time
    range; the table must come out the same as after the first merge.
    """
    metrics_rows = _message_metrics(spark, folder).select(
        "topic", "partition", "offset", "key", "timestamp", "n_rows", "accuracy"
    )
    table = HistoryTable(spark, posixpath.join(new_run_dir(spark, "history"), "metric_history"))
    table.merge(metrics_rows)
    table.merge(metrics_rows)
    bounds = metrics_rows.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    if bounds["lo"] is not None:
        middle = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
        table.merge(metrics_rows.where(F.col("timestamp") <= F.lit(middle)))
    return table.read()


# ---- SQL statements of what these jobs compute (DuckDB dialect) ----------------

_RES = f"WITH {result_messages_ctes()}"

RESULT_VALIDITY_SQL = _RES + """
SELECT partition, "offset", key, valid, reason, CASE WHEN valid THEN CAST(len(y_true) AS INTEGER) END AS n FROM res"""

RESULT_ROWS_SQL = _RES + ' SELECT partition, "offset", key, timestamp, pos, y_true, y_pred FROM res_rows'

MESSAGE_ACCURACY_SQL = _RES + ' SELECT partition, "offset", key, n_rows, correct / n_rows AS accuracy FROM res_msg'

MESSAGE_MICRO_F1_SQL = _RES + ' SELECT partition, "offset", key, n_rows, correct / n_rows AS micro_f1 FROM res_msg'

SOURCE_ACCURACY_SQL = _RES + """
SELECT key, COUNT(*) AS messages, SUM(n_rows) AS rows, SUM(correct) AS correct, SUM(correct) / SUM(n_rows) AS accuracy
FROM res_msg GROUP BY key"""

SOURCE_CONFUSION_SQL = _RES + """,
codes AS (SELECT code FROM cover_types),
keys AS (SELECT DISTINCT key FROM res_msg),
counts AS (SELECT key, y_true, y_pred, COUNT(*) AS n FROM res_rows GROUP BY ALL)
SELECT k.key, a.code AS y_true, b.code AS y_pred, COALESCE(c.n, 0) AS n
FROM keys k CROSS JOIN codes a CROSS JOIN codes b
LEFT JOIN counts c ON c.key IS NOT DISTINCT FROM k.key AND c.y_true = a.code AND c.y_pred = b.code"""

RUNNING_CLASS_COUNTS_SQL = _RES + " SELECT y_true, COUNT(*) AS n FROM res_rows GROUP BY y_true"

RUNNING_CONFUSION_SQL = _RES + """,
codes AS (SELECT code FROM cover_types),
counts AS (SELECT y_true, y_pred, COUNT(*) AS n FROM res_rows GROUP BY ALL)
SELECT a.code AS y_true, b.code AS y_pred, COALESCE(c.n, 0) AS n
FROM codes a CROSS JOIN codes b LEFT JOIN counts c ON c.y_true = a.code AND c.y_pred = b.code"""

WIDE_CONFUSION_SQL = _RES + """,
counts AS (SELECT y_true, y_pred, COUNT(*) AS n FROM res_rows GROUP BY ALL)
SELECT t.code AS y_true, t.name,
""" + ",\n".join(
    f"  COALESCE(SUM(c.n) FILTER (WHERE c.y_pred = {k}), 0) AS p{k}" for k in range(1, 8)
) + """
FROM cover_types t LEFT JOIN counts c ON c.y_true = t.code AND c.y_pred IN (SELECT code FROM cover_types)
GROUP BY t.code, t.name"""

_ORDERED = _RES + """,
ordered AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY timestamp, partition, "offset") - 1 AS ordinal,
         SUM(n_rows) OVER (ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING) AS running_rows,
         SUM(correct) OVER (ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING) AS running_correct
  FROM res_msg)"""

MESSAGE_HISTORY_SQL = _ORDERED + """
SELECT ordinal, partition, "offset", key, timestamp, n_rows, correct / n_rows AS accuracy, correct / n_rows AS micro_f1
FROM ordered"""

RUNNING_ROWS_SQL = _ORDERED + ' SELECT ordinal, partition, "offset", n_rows, running_rows FROM ordered'

CUMULATIVE_ACCURACY_SQL = _ORDERED + """
SELECT ordinal, partition, "offset", running_rows, running_correct, running_correct / running_rows AS cumulative_accuracy
FROM ordered"""

ROLLING_ACCURACY_SQL = _RES + """,
acc AS (SELECT *, correct / n_rows AS accuracy FROM res_msg)
SELECT key, ROW_NUMBER() OVER w - 1 AS seq, partition, "offset", accuracy,
       AVG(accuracy) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS rolling_accuracy
FROM acc WINDOW w AS (PARTITION BY key ORDER BY timestamp, partition, "offset")"""

WORST_MESSAGES_SQL = _RES + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY correct / n_rows, n_rows DESC, partition, "offset") AS INTEGER) AS rank,
       partition, "offset", key, timestamp, n_rows, correct / n_rows AS accuracy
FROM res_msg ORDER BY rank LIMIT 20"""

MOST_CONFUSED_SQL = _RES + """,
dom AS (SELECT y_true, y_pred, COUNT(*) AS n FROM res_rows
        WHERE y_true IN (SELECT code FROM cover_types) AND y_pred IN (SELECT code FROM cover_types) GROUP BY ALL),
ranked AS (SELECT *, n / SUM(n) OVER () AS share FROM dom)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, y_true, y_pred) AS INTEGER) AS rank, y_true, y_pred, n, share
FROM ranked WHERE y_true <> y_pred ORDER BY rank LIMIT 10"""

HOURLY_ACCURACY_SQL = _RES + """
SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, time_bucket(INTERVAL 1 HOUR, timestamp) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS messages, SUM(n_rows) AS rows, SUM(correct) AS correct, SUM(correct) / SUM(n_rows) AS accuracy
FROM res_msg GROUP BY ALL"""

MERGED_HISTORY_SQL = _RES + """
SELECT topic, partition, "offset", key, timestamp, n_rows, correct / n_rows AS accuracy FROM res_msg"""

NAMED_CLASS_COUNTS_SQL = _RES + """
SELECT r.y_true, t.name, COUNT(*) AS n FROM res_rows r LEFT JOIN cover_types t ON t.code = r.y_true GROUP BY r.y_true, t.name"""

SKIPPED_MESSAGES_SQL = _RES + " SELECT reason, COUNT(*) AS n FROM res WHERE NOT valid GROUP BY reason"
