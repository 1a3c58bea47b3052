"""Keyed message topics: Kafka, or folders of files with Kafka's columns.

A topic row has Kafka's source columns: ``key`` and ``value`` (binary),
``topic``, ``partition``, ``offset`` and ``timestamp``. Operators only rely on
these columns, so the same code reads a live Kafka subscription, a stored
dump of a topic, or a folder written by another stage of the pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic (Parquet file or folder) as a table."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def stream_glob(path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob."""
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic as a stream, with the declared topic schema."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*TOPIC_COLUMNS)


def as_topic_rows(df: DataFrame, topic: str) -> DataFrame:
    """Shape (key string, value string, ...) rows as topic rows to publish."""
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        *[c for c in ("partition", "offset", "timestamp") if c in df.columns],
    )


def write_topic_files(df: DataFrame, path: str, mode: str = "append") -> None:
    """Publish topic rows to a folder; a failed write raises and fails the job."""
    df.write.mode(mode).parquet(path)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (key, value) rows to Kafka (needs the Kafka connector)."""
    (
        df.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
