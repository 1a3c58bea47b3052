"""Shared inputs of the jobs: tables of a folder, the split, the scaler, a model."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.scaler import Scaler, apply_scaler, fit_scaler
from canopy.operators.split import stratified_split
from canopy.operators.trees import TreeEnsemble
from canopy.sources import tables
from canopy.sources.topics import read_topic

DEFAULT_MODEL = "cover_gbt_a"
TEST_FRACTION = 0.2
SPLIT_SALT = "42:"
SHARD_SALT = "42:shard:"


class Folder:
    """The tables of one folder and the quantities jobs derive from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    def topic(self, name: str) -> DataFrame:
        return read_topic(self.spark, tables.table_path(self.folder, name))

    @property
    def samples(self) -> DataFrame:
        return tables.read_samples(self.spark, self.folder)

    @property
    def classes(self) -> DataFrame:
        return tables.read_classes(self.spark, self.folder)

    @cached_property
    def split(self) -> DataFrame:
        """Labelled samples with ``is_test`` from the default 80/20 split."""
        return stratified_split(self.samples, TEST_FRACTION, SPLIT_SALT)

    @property
    def train(self) -> DataFrame:
        return self.split.where(~F.col("is_test")).drop("is_test")

    @property
    def holdout(self) -> DataFrame:
        return self.split.where(F.col("is_test")).drop("is_test")

    @cached_property
    def scaler_stats(self) -> DataFrame:
        return fit_scaler(self.train)

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.from_stats(self.scaler_stats)

    def model(self, model_id: str = DEFAULT_MODEL) -> TreeEnsemble:
        return TreeEnsemble.from_tables(self.table("model_splits"), self.table("model_leaves"), model_id)

    def scaled(self, df: DataFrame) -> DataFrame:
        """(sample_id, cover_type, features) with features standardised."""
        return apply_scaler(df, self.scaler)
