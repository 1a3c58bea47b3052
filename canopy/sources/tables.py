"""Readers for the labelled survey table, its dictionary and stored models."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.features import FEATURES, ID, INDEX_COLUMNS, LABEL, TABLE_COLUMNS

# Declared schema of the labelled table: id, 54 integer features, label.
SAMPLES_SCHEMA = T.StructType(
    [T.StructField(ID, T.LongType(), False)]
    + [T.StructField(f, T.IntegerType(), True) for f in FEATURES]
    + [T.StructField(LABEL, T.IntegerType(), True)]
)

CLASSES_SCHEMA = T.StructType(
    [T.StructField("code", T.IntegerType(), False), T.StructField("name", T.StringType(), False)]
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cover_samples")


def read_classes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cover_types")


def read_splits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_splits")


def read_leaves(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_leaves")


def _typed(raw: Column, dtype: T.DataType) -> Column:
    """Cast CSV text to ``dtype``; 'NA', blanks and unparsable text give null.

    Writers that keep gaps in integer columns write ``13.0``, which is 13.
    """
    text = F.trim(raw)
    if isinstance(dtype, T.IntegralType):
        number = text.try_cast("double")
        value = F.coalesce(text.try_cast(dtype), F.when(number == F.floor(number), number.try_cast(dtype)))
        return F.when(text != "NA", value)
    return F.when(text.isNull() | (text == "") | (text == "NA"), F.lit(None).cast(dtype)).otherwise(
        text.try_cast(dtype)
    )


def read_samples_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of the labelled table with its declared schema.

    The header names the columns; a leading index column (``Unnamed: 0`` or a
    blank header) is dropped. Values are read as text and cast by name to the
    declared type, so no file's types are inferred, and 'NA' or an empty field
    is null.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", "")
        .option("enforceSchema", False)
        .csv(path)
    )
    keep = [c for c in raw.columns if c not in INDEX_COLUMNS]
    missing = [c for c in TABLE_COLUMNS if c not in keep]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(
        [_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in SAMPLES_SCHEMA.fields]
    )


def read_samples_any(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled table from Parquet, or from a CSV file or folder."""
    if path.endswith(".csv") or (os.path.isdir(path) and any(n.endswith(".csv") for n in os.listdir(path))):
        return read_samples_csv(spark, path)
    df = spark.read.parquet(path)
    keep = [c for c in df.columns if c not in INDEX_COLUMNS]
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in SAMPLES_SCHEMA.fields if f.name in keep]
    )
