"""A lasting archive of message topics, divided by topic and day.

Exports of topics overlap: the same messages come again with later exports. The
archive holds each message once. A load reads the keys of the days it touches,
leaves out what is there, and appends the rest; no file is ever replaced, and a
load that failed can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.sources.topics import TOPIC_COLUMNS, TOPIC_SCHEMA
from canopy.workspace import path_exists

#: Columns that name a message; rows that share them are copies.
MESSAGE = ["topic", "day", "partition", "offset"]
ARCHIVE_SCHEMA = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("day", T.DateType())])


def utc_day(timestamp: str):
    """The date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived messages with their ``day``; empty before the first load."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def archive_messages(messages: DataFrame, path: str) -> None:
    """Append the messages that the archive does not hold yet."""
    spark = messages.sparkSession
    dated = messages.select(*TOPIC_COLUMNS, utc_day("timestamp").alias("day"))
    days = [row.day for row in dated.select("day").distinct().collect()]
    known = read_archive(spark, path).where(F.col("day").isin(days)).select(MESSAGE)
    new = dated.join(known, MESSAGE, "left_anti").dropDuplicates(MESSAGE)
    # large days are written by several tasks, small ones by one
    new.hint("rebalance", "topic", "day").write.mode("append").partitionBy("topic", "day").parquet(path)


def archive_contents(archive: DataFrame) -> DataFrame:
    """Messages, offsets and payload bytes for each topic, day and partition."""
    return archive.groupBy("topic", "day", "partition").agg(
        F.count("*").alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("payload_bytes"),
    )
