"""Jobs over the stored topics: decoding, checks, source summaries and drift."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.features import ID, LABEL, QUANTITATIVE
from canopy.operators import drift, messages, profile
from canopy.operators.split import stratified_shards
from canopy.plans.context import SHARD_SALT, Folder
from canopy.sources.archive import archive_contents, archive_messages, read_archive
from canopy.sources.topics import as_topic_rows, write_topic_files
from canopy.workspace import materialize, new_run_dir
from canopy.plans.sql_fragments import QUANT_LIST, feature_messages_ctes, raw_messages_ctes, scaler_ctes, split_ctes


def batch_rows_into_messages(spark: SparkSession, folder: str, key: str = "producer_0", batch_size: int = 64) -> DataFrame:
    return messages.batch_rows_into_messages(Folder(spark, folder).samples, key, batch_size)


# Replay sources: key, shard and batch size; a source's partition is its position here.
REPLAY_SOURCES = (("producer_0", "test_1", 64), ("producer_1", "test_2", 32))


def replay_messages(holdout: DataFrame) -> DataFrame:
    """Two class-balanced shards of a hold-out as two keyed sources of JSON messages.

    ``test_1`` is sent as ``producer_0`` in batches of 64 and ``test_2`` as
    ``producer_1`` in batches of 32; both go to one topic.
    """
    shards = stratified_shards(holdout, SHARD_SALT)
    return source_messages({shard: shards.where(F.col("shard") == shard).drop("shard") for _, shard, _ in REPLAY_SOURCES})


def source_messages(shards: dict[str, DataFrame]) -> DataFrame:
    """The messages of each replay source, from the rows of its shard."""
    return reduce(DataFrame.unionByName, [messages.batch_rows_into_messages(shards[shard], key, size) for key, shard, size in REPLAY_SOURCES])


def publish_replay(replayed: DataFrame, topic_dir: str, topic: str = "raw_data", mode: str = "append") -> None:
    """Write replay messages to a topic folder in Kafka's layout.

    Each source key has its own partition and offsets follow the message
    sequence, as a broker assigns them for one producer per partition.
    """
    part = F.create_map(*[x for i, (key, _, _) in enumerate(REPLAY_SOURCES) for x in (F.lit(key), F.lit(i))])
    rows = replayed.withColumn("partition", F.element_at(part, F.col("key")).cast("int")).withColumn(
        "offset", F.col("seq")
    ).withColumn("timestamp", F.current_timestamp())
    write_topic_files(as_topic_rows(rows, topic), topic_dir, mode=mode)


def replay_holdout_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the hold-out into a raw topic folder; one row per message written."""
    run = new_run_dir(spark, "replay")
    replayed = materialize(replay_messages(Folder(spark, folder).holdout), posixpath.join(run, "messages"))
    publish_replay(replayed, posixpath.join(run, "raw_data"))
    return replayed.select("key", "seq", "n_rows", "first_sample_id", "last_sample_id")


def source_message_summary(spark: SparkSession, folder: str) -> DataFrame:
    return messages.source_message_summary(Folder(spark, folder).topic("raw_messages"))


def arrival_lag_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """How late the messages of each source arrive, to size event-time watermarks."""
    f = Folder(spark, folder)
    return messages.arrival_lag_by_source(*map(f.topic, ("raw_messages", "feature_messages", "result_messages")))


def archive_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the exports of all three topics, and list what the archive holds."""
    f, path = Folder(spark, folder), posixpath.join(new_run_dir(spark, "archive"), "messages")
    for name in ("raw_messages", "feature_messages", "result_messages"):
        archive_messages(f.topic(name), path)
    return archive_contents(read_archive(spark, path))


def source_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return messages.source_rate_per_minute(Folder(spark, folder).topic("raw_messages"))


def explode_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.explode_raw_messages(Folder(spark, folder).topic("raw_messages"))


def quarantine_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.quarantine_raw_messages(Folder(spark, folder).topic("raw_messages"))


def validate_result_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.validate_result_messages(Folder(spark, folder).topic("result_messages"))


def explode_result_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.explode_result_messages(Folder(spark, folder).topic("result_messages"))


def validate_feature_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.validate_feature_messages(Folder(spark, folder).topic("feature_messages"))


def explode_feature_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.explode_feature_messages(Folder(spark, folder).topic("feature_messages"))


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    f = Folder(spark, folder)
    return messages.duplicate_payloads(f.topic("raw_messages"), f.topic("feature_messages"), f.topic("result_messages"))


def label_drift(spark: SparkSession, folder: str) -> DataFrame:
    f = Folder(spark, folder)
    stream = messages.explode_raw_messages(f.topic("raw_messages")).select(F.col("y_true").alias(LABEL))
    return drift.label_drift(f.train.select(LABEL), stream)


def hourly_label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of producer time, class shares of raw-stream records against the training side."""
    f = Folder(spark, folder)
    decoded = messages.decode_raw_messages(f.topic("raw_messages"))
    records = messages.explode_raw_records(decoded).select("timestamp", "y_true")
    return drift.hourly_label_drift(f.train.select(LABEL), records)


def stream_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    f = Folder(spark, folder)
    return drift.feature_drift(f.scaler_stats, messages.explode_raw_messages(f.topic("raw_messages")))


def profile_stream_features(spark: SparkSession, folder: str) -> DataFrame:
    records = messages.explode_raw_messages(Folder(spark, folder).topic("raw_messages"))
    return profile.describe(records, [F.col("features")[i] for i in range(len(QUANTITATIVE))], QUANTITATIVE)


# ---- SQL statements of what these jobs compute (DuckDB dialect) ----------------

_RAW = f"WITH {raw_messages_ctes()}"

RAW_RECORDS_SQL = _RAW + ' SELECT partition, "offset", key, pos, features, y_true FROM raw_rec'

RAW_QUARANTINE_SQL = _RAW + ' SELECT partition, "offset", key, timestamp, reason FROM raw WHERE reason IS NOT NULL'

SOURCE_SUMMARY_SQL = _RAW + """,
sized AS (SELECT *, CASE WHEN reason IS NULL THEN CAST(json_array_length(s) AS INTEGER) END AS n FROM raw)
SELECT key, COUNT(*) AS n_messages, COUNT(*) FILTER (WHERE reason IS NULL) AS n_valid,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS n_records, MIN(n) AS min_records, MAX(n) AS max_records,
       MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts
FROM sized GROUP BY key"""

SOURCE_RATE_SQL = _RAW + """,
sized AS (SELECT *, CASE WHEN reason IS NULL THEN json_array_length(s) END AS n FROM raw)
SELECT key, date_trunc('minute', timestamp) AS minute, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE reason IS NULL) AS valid, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS records
FROM sized GROUP BY ALL"""

_FEATURES = f"WITH {feature_messages_ctes()}"

FEATURE_VALIDITY_SQL = _FEATURES + """
SELECT partition, "offset", key, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN CAST(json_array_length(s, '$.normalized_features') AS INTEGER) END AS n
FROM fm"""

FEATURE_ROWS_SQL = _FEATURES + ' SELECT partition, "offset", key, pos, features, y_true FROM fm_rows'

DUPLICATE_PAYLOADS_SQL = """
WITH t AS (
  SELECT topic, partition, "offset", key, timestamp, value FROM raw_messages
  UNION ALL SELECT topic, partition, "offset", key, timestamp, value FROM feature_messages
  UNION ALL SELECT topic, partition, "offset", key, timestamp, value FROM result_messages),
m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM t WHERE value IS NOT NULL)
SELECT topic, partition, decode(key) AS key, MIN("offset") AS first_offset, COUNT(*) AS n_offsets,
       arg_min(timestamp, "offset") AS first_ts
FROM m GROUP BY topic, partition, key, value HAVING COUNT(*) > 1"""

LABEL_DRIFT_SQL = f"""WITH {split_ctes()}, {raw_messages_ctes()},
tr AS (SELECT cover_type, COUNT(*) AS n FROM split WHERE NOT is_test GROUP BY cover_type),
st AS (SELECT y_true AS cover_type, COUNT(*) AS n FROM raw_rec WHERE y_true IS NOT NULL GROUP BY y_true),
j AS (
  SELECT COALESCE(tr.cover_type, st.cover_type) AS cover_type, COALESCE(tr.n, 0) AS train_n,
         COALESCE(tr.n / (SELECT SUM(n) FROM tr), 0) AS train_share,
         COALESCE(st.n, 0) AS stream_n, COALESCE(st.n / (SELECT SUM(n) FROM st), 0) AS stream_share
  FROM tr FULL JOIN st ON tr.cover_type = st.cover_type)
SELECT *, stream_share - train_share AS share_diff FROM j"""

FEATURE_DRIFT_SQL = f"""WITH {split_ctes()}, split_train AS (SELECT * FROM split WHERE NOT is_test), {scaler_ctes()},
{raw_messages_ctes()},
vals AS (SELECT UNNEST(range(0, 54)) AS pos, UNNEST(features) AS x FROM raw_rec),
st AS (SELECT pos, COUNT(x) AS n, AVG(x) AS mean, STDDEV_POP(x) AS sd FROM vals WHERE x IS NOT NULL GROUP BY pos)
SELECT s.pos, s.feature, s.mean AS train_mean, s.scale AS train_scale, COALESCE(st.n, 0) AS stream_n,
       st.mean AS stream_mean, st.sd AS stream_std, (st.mean - s.mean) / s.scale AS mean_shift
FROM stats s LEFT JOIN st ON st.pos = s.pos"""

STREAM_PROFILE_SQL = f"""WITH {raw_messages_ctes()},
long AS (SELECT UNNEST(range(0, 10)) AS i, UNNEST(features[1:10]) AS x FROM raw_rec),
names AS (SELECT UNNEST(range(0, 10)) AS i, UNNEST([{QUANT_LIST}]) AS feature)
SELECT n.feature, COUNT(l.x) AS count, AVG(l.x) AS mean, STDDEV_SAMP(l.x) AS std, MIN(l.x) AS min,
       QUANTILE_CONT(l.x, 0.25) AS q25, QUANTILE_CONT(l.x, 0.5) AS q50, QUANTILE_CONT(l.x, 0.75) AS q75, MAX(l.x) AS max
FROM names n LEFT JOIN long l ON l.i = n.i AND l.x IS NOT NULL GROUP BY n.feature"""

HOURLY_LABEL_DRIFT_SQL = f"""WITH {split_ctes()}, {raw_messages_ctes()},
tr AS (SELECT cover_type, COUNT(*) / SUM(COUNT(*)) OVER () AS train_share FROM split WHERE NOT is_test GROUP BY cover_type),
st AS (SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, y_true AS cover_type, COUNT(*) AS stream_n
       FROM raw_rec WHERE y_true IS NOT NULL GROUP BY ALL),
sh AS (SELECT *, stream_n / SUM(stream_n) OVER (PARTITION BY window_start) AS stream_share FROM st)
SELECT sh.window_start, sh.cover_type, sh.stream_n, sh.stream_share, COALESCE(tr.train_share, 0) AS train_share,
       sh.stream_share - COALESCE(tr.train_share, 0) AS share_diff
FROM sh LEFT JOIN tr USING (cover_type)"""

ARRIVAL_LAG_SQL = """
WITH t AS (
  SELECT topic, partition, "offset", key, timestamp FROM raw_messages
  UNION ALL SELECT topic, partition, "offset", key, timestamp FROM feature_messages
  UNION ALL SELECT topic, partition, "offset", key, timestamp FROM result_messages),
m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM t),
seen AS (
  SELECT *, MAX(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM m),
lags AS (SELECT topic, decode(key) AS key, GREATEST(COALESCE(epoch_us(latest) - epoch_us(timestamp), 0), 0) / 1e6 AS lag FROM seen),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, key ORDER BY lag) AS r, COUNT(*) OVER (PARTITION BY topic, key) AS n FROM lags)
SELECT topic, key, COUNT(*) AS messages, COUNT(*) FILTER (WHERE lag > 0) AS late, MIN(lag) FILTER (WHERE 100 * r >= 50 * n) AS p50_lag,
       MIN(lag) FILTER (WHERE 100 * r >= 99 * n) AS p99_lag, MAX(lag) AS max_lag
FROM ranked GROUP BY topic, key"""
