"""Message-level operators over topic tables and streams.

A message is identified by (topic, partition, offset); rows repeating that
identity are copies of one stored record and count once. Decoding, checks
and per-message metrics are narrow projections; only the de-duplication and
the per-source summaries shuffle, and those aggregate on the map side first.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions import payloads as P
from canopy.functions.features import FEATURES, ID, LABEL
from canopy.operators.sequence import number_rows, range_bucket
from canopy.workspace import materialize, new_run_dir

MESSAGE_ID = ["topic", "partition", "offset"]


#: Up to so many identities of repeated messages are sent to every task.
FEW_COPIES = 500_000


def distinct_messages(topic: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Payloads are large and copies are rare, so in a stored topic a first pass
    over the identities alone finds the repeated ones. Only messages stored
    more than once are then shuffled; all others stay where they are read.
    """
    if topic.isStreaming:
        return topic.dropDuplicates(MESSAGE_ID)
    repeated = topic.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    repeated = materialize(repeated, posixpath.join(new_run_dir(topic.sparkSession, "copies"), "identities"))
    n_repeated = repeated.count()
    if n_repeated == 0:
        return topic
    if n_repeated > FEW_COPIES:
        return topic.dropDuplicates(MESSAGE_ID)
    copies = F.broadcast(repeated)
    stored_once = topic.join(copies, MESSAGE_ID, "left_anti")
    return stored_once.unionByName(topic.join(copies, MESSAGE_ID, "left_semi").dropDuplicates(MESSAGE_ID))


def _envelope() -> list[Column]:
    return [
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        P.text(F.col("key")).alias("key"),
        F.col("timestamp"),
    ]


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, as the one element of an array that is unfolded.

    A filter on a decoded column would otherwise move below the decoding, and
    parse every payload again for each time that its condition refers to it.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


# ---- raw topic -----------------------------------------------------------

def decode_raw_messages(topic: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per message: envelope, ``reason`` (null when valid) and ``records``."""
    msgs = distinct_messages(topic) if dedupe else topic
    typed = msgs.withColumn("_typed", P.parse_raw(F.col("value")))
    reason = P.raw_reason(F.col("value"), F.col("_typed"))
    checked = typed.select(*_envelope(), reason.alias("reason"), "_typed")
    return computed_once(checked.select(
        "topic", "partition", "offset", "key", "timestamp", "reason",
        F.when(F.col("reason").isNull(), P.raw_records(F.col("_typed"))).alias("records"),
    ))


def quarantine_raw_messages(topic: DataFrame) -> DataFrame:
    return decode_raw_messages(topic).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "key", "timestamp", "reason"
    )


def explode_raw_records(decoded: DataFrame) -> DataFrame:
    """One row per record of a valid decoded raw message."""
    return decoded.where(F.col("reason").isNull()).select(
        "partition", "offset", "key", "timestamp", F.posexplode("records").alias("pos", "rec")
    ).select(
        "partition", "offset", "key", "timestamp", F.col("pos").cast("int"),
        F.col("rec.features").alias("features"), F.col("rec.y_true").alias("y_true"),
    )


def explode_raw_messages(topic: DataFrame) -> DataFrame:
    return explode_raw_records(decode_raw_messages(topic)).drop("timestamp")


def source_message_summary(topic: DataFrame) -> DataFrame:
    """Per source key: messages, valid messages and record counts."""
    d = decode_raw_messages(topic).withColumn(
        "_n", F.when(F.col("reason").isNull(), F.size("records"))
    )
    return d.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_records"),
        F.min("_n").cast("int").alias("min_records"),
        F.max("_n").cast("int").alias("max_records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def source_rate_per_minute(topic: DataFrame) -> DataFrame:
    """Messages and records per source key and minute of producer time."""
    d = decode_raw_messages(topic).withColumn("_n", F.when(F.col("reason").isNull(), F.size("records")))
    return d.groupBy("key", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("records"),
    )


# ---- processed topic -------------------------------------------------------

def decode_feature_messages(topic: DataFrame, dedupe: bool = True, allow_null: bool = False) -> DataFrame:
    msgs = distinct_messages(topic) if dedupe else topic
    typed = msgs.withColumn("_typed", P.parse_features(F.col("value")))
    reason = P.feature_reason(F.col("value"), F.col("_typed"), allow_null=allow_null)
    checked = typed.select(*_envelope(), reason.alias("reason"), "_typed")
    valid = F.col("reason").isNull()
    return computed_once(checked.select(
        "topic", "partition", "offset", "key", "timestamp", "reason",
        valid.alias("valid"),
        F.when(valid, P.feature_rows(F.col("_typed"))).alias("rows"),
        F.when(valid, P.feature_labels(F.col("_typed"))).alias("labels"),
    )).withColumn("n", F.when(F.col("valid"), F.size("rows")).cast("int"))


def validate_feature_messages(topic: DataFrame) -> DataFrame:
    return decode_feature_messages(topic).select("partition", "offset", "key", "valid", "reason", "n")


def explode_feature_messages(topic: DataFrame) -> DataFrame:
    return decode_feature_messages(topic).where("valid").select(
        "partition", "offset", "key", F.posexplode(F.arrays_zip("rows", "labels")).alias("pos", "z")
    ).select(
        "partition", "offset", "key", F.col("pos").cast("int"),
        F.col("z.rows").alias("features"), F.col("z.labels").alias("y_true"),
    )


# ---- results topic -------------------------------------------------------

def decode_result_messages(topic: DataFrame, dedupe: bool = True, allow_null: bool = False) -> DataFrame:
    """Per message: envelope, validity, reason, label arrays and per-message metrics."""
    msgs = distinct_messages(topic) if dedupe else topic
    codes, plain = F.col("_codes"), F.col("_plain")
    read = msgs.withColumn("_codes", P.parse_codes(F.col("value"))).withColumn("_plain", P.all_codes(codes))
    typed = read.withColumn("_typed", F.when(~plain, P.parse_results(F.col("value"))))
    reason = F.when(plain, P.result_shape(codes["y_true"], codes["y_pred"])).otherwise(
        P.result_reason(F.col("value"), F.col("_typed"), allow_null=allow_null)
    )
    checked = typed.select(*_envelope(), reason.alias("reason"), F.when(plain, codes).alias("_codes"), "_typed")
    y_true, y_pred = (F.coalesce(codes[name], x) for name, x in zip(("y_true", "y_pred"), P.result_arrays(F.col("_typed"))))
    valid = F.col("reason").isNull()
    arrays = computed_once(checked.select(
        "topic", "partition", "offset", "key", "timestamp", "reason", valid.alias("valid"),
        F.when(valid, y_true).alias("y_true"), F.when(valid, y_pred).alias("y_pred"),
    ))
    return arrays.withColumn("n", F.when(F.col("valid"), F.size("y_true")).cast("int")).withColumn(
        "correct", F.when(F.col("valid"), P.hits(F.col("y_true"), F.col("y_pred")))
    )


def validate_result_messages(topic: DataFrame) -> DataFrame:
    return decode_result_messages(topic).select("partition", "offset", "key", "valid", "reason", "n")


def explode_result_rows(decoded: DataFrame) -> DataFrame:
    """One row per position of every valid decoded result message."""
    return decoded.where("valid").select(
        "partition", "offset", "key", "timestamp",
        F.posexplode(F.arrays_zip("y_true", "y_pred")).alias("pos", "z"),
    ).select(
        "partition", "offset", "key", "timestamp", F.col("pos").cast("int"),
        F.col("z.y_true").alias("y_true"), F.col("z.y_pred").alias("y_pred"),
    )


def explode_result_messages(topic: DataFrame) -> DataFrame:
    return explode_result_rows(decode_result_messages(topic))


def message_metrics(decoded: DataFrame) -> DataFrame:
    """Per valid message: n_rows, correct, accuracy and micro-F1.

    Positions without a true label count neither as rows nor as misses; a
    message without any label has no accuracy.
    """
    n_rows = P.labelled(F.col("y_true"))
    return decoded.where("valid").select(
        "topic", "partition", "offset", "key", "timestamp",
        n_rows.alias("n_rows"), F.col("correct"),
        F.try_divide("correct", n_rows).alias("accuracy"),
        P.micro_f1(F.col("y_true"), F.col("y_pred")).alias("micro_f1"),
    )


# ---- all topics ------------------------------------------------------------

def duplicate_payloads(*topics: DataFrame) -> DataFrame:
    """Producer retries: the same key and payload at more than one offset.

    Payloads are compared by SHA-256 digest and length, so the shuffle
    carries 32-byte digests rather than the payloads themselves.
    """
    cols = ["topic", "partition", "offset", "key", "timestamp", "value"]
    union = topics[0].select(*cols)
    for t in topics[1:]:
        union = union.unionByName(t.select(*cols))
    digested = union.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", P.text(F.col("key")).alias("key"), "timestamp",
        F.sha2(F.col("value"), 256).alias("_digest"), F.length("value").alias("_len"),
    ).dropDuplicates(MESSAGE_ID)
    return (
        digested.groupBy("topic", "partition", "key", "_digest", "_len")
        .agg(
            F.min("offset").alias("first_offset"),
            F.count(F.lit(1)).alias("n_offsets"),
            F.min_by("timestamp", "offset").alias("first_ts"),
        )
        .where(F.col("n_offsets") > 1)
        .select("topic", "partition", "key", "first_offset", "n_offsets", "first_ts")
    )


#: Offsets of a partition that one task looks at together.
OFFSETS_PER_BUCKET = 1_000_000


def with_arrival_lag(arrivals: DataFrame, offsets_per_bucket: int = OFFSETS_PER_BUCKET) -> DataFrame:
    """Add ``lag``: seconds by which a message's time lies before the latest one at smaller offsets.

    ``arrivals`` has one row per message. A busy partition is cut into ranges
    of offsets; the latest time before each range comes from one row per range.
    """
    stream = ["topic", "partition"]
    timed = arrivals.withColumns({"_us": F.unix_micros("timestamp"), "_range": F.floor(F.col("offset") / offsets_per_bucket)})
    earlier = Window.partitionBy(*stream).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = timed.groupBy(*stream, "_range").agg(F.max("_us").alias("_max")).withColumn("_before", F.max("_max").over(earlier))
    inside = Window.partitionBy(*stream, "_range").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    joined = timed.join(ranges.drop("_max"), [*stream, "_range"], "left")
    behind = F.greatest(F.col("_before"), F.max("_us").over(inside)) - F.col("_us")
    return joined.withColumn("lag", F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0)) / 1e6).drop("_us", "_range", "_before")


def arrival_lag_by_source(*topics: DataFrame) -> DataFrame:
    """Per topic and source: messages, late ones, and exact percentiles of their lag."""
    columns = [*MESSAGE_ID, P.text(F.col("key")).alias("key"), "timestamp"]
    arrivals = reduce(DataFrame.unionByName, [t.select(*columns) for t in topics]).dropDuplicates(MESSAGE_ID)
    source = ["topic", "key"]
    counts = with_arrival_lag(arrivals).groupBy(*source, "lag").agg(F.count(F.lit(1)).alias("n"))
    # A second holds at most a million different lags, so no source is sorted in one task.
    upto = number_rows(counts, [F.col("lag")], F.floor("lag"), partition_by=source, running=["n"])
    totals = counts.groupBy(F.col("topic").alias("_topic"), F.col("key").alias("_key")).agg(F.sum("n").alias("messages"))
    upto = upto.join(totals, F.col("topic").eqNullSafe(F.col("_topic")) & F.col("key").eqNullSafe(F.col("_key")))
    lag_of = lambda percent: F.min(F.when(100 * F.col("running_n") >= percent * F.col("messages"), F.col("lag")))
    return upto.groupBy(*source, "messages").agg(
        F.coalesce(F.sum(F.when(F.col("lag") > 0, F.col("n"))), F.lit(0)).alias("late"),
        lag_of(50).alias("p50_lag"), lag_of(99).alias("p99_lag"), F.max("lag").alias("max_lag"),
    )


# ---- producing messages ----------------------------------------------------

def record_struct(cols: list[str] = FEATURES + [LABEL]) -> Column:
    """A record with the features and the label under their own names."""
    return F.struct(*[F.col(c) for c in cols])


def batch_rows_into_messages(
    samples: DataFrame, key: str = "producer_0", batch_size: int = 64, rows_per_bucket: int | None = None
) -> DataFrame:
    """Cut rows ordered by id into consecutive JSON messages of ``batch_size`` records.

    The rank of every row comes from ``number_rows`` (bucketed, so the global
    order is not sorted in one task); rows are grouped by ``rank div size``,
    so every group holds at most ``batch_size`` rows.
    """
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    ranked = number_rows(
        samples.select(ID, record_struct().alias("_rec")),
        order_by=[F.col(ID)],
        bucket=range_bucket(samples, [F.col(ID)], **kwargs),
        ordinal="_r",
    )
    grouped = ranked.groupBy(F.floor(F.col("_r") / batch_size).cast("long").alias("seq")).agg(
        F.array_sort(F.collect_list(F.struct("_r", F.col(ID).alias("_id"), "_rec"))).alias("_rows")
    )
    return grouped.select(
        F.lit(key).alias("key"),
        "seq",
        F.size("_rows").cast("int").alias("n_rows"),
        F.element_at("_rows", 1)["_id"].alias("first_sample_id"),
        F.element_at("_rows", -1)["_id"].alias("last_sample_id"),
        F.to_json(F.transform("_rows", lambda x: x["_rec"]), {"ignoreNullFields": "false"}).alias("value"),
    )
