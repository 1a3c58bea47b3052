"""A message-keyed table that merges repeated and overlapping loads.

Rows are keyed by message identity (topic, partition, offset). A merge
inserts new keys and replaces the rows of existing keys, and is written as a
new committed version, so running the same load twice, or loads that overlap,
never duplicates a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.workspace import read_latest, write_version

KEY = ["topic", "partition", "offset"]


class HistoryTable:
    def __init__(self, spark: SparkSession, path: str, key: list[str] = KEY):
        self.spark = spark
        self.path = path
        self.key = list(key)

    def read(self) -> DataFrame | None:
        return read_latest(self.spark, self.path)

    def merge(self, updates: DataFrame) -> None:
        """Insert new keys, update existing ones (one shuffle join on the key)."""
        incoming = updates.dropDuplicates(self.key)
        current = self.read()
        merged = incoming if current is None else current.join(incoming, self.key, "left_anti").unionByName(incoming)
        write_version(merged, self.path)
