"""Preparation of the labelled table: vectors, label checks and data quality.

All operators here are narrow projections or one aggregation; none needs a
driver-side loop. Label dictionaries are tiny dimension tables and are joined
with a broadcast hint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.features import FEATURES, ID, LABEL, SOIL, WILDERNESS


def feature_vector(cols: list[str] = FEATURES) -> Column:
    """The ordered feature columns as one ``array<double>``; nulls stay null."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def assemble_feature_vectors(samples: DataFrame) -> DataFrame:
    """One row per sample: id, ordered 54-feature vector and the label as given."""
    return samples.select(F.col(ID), feature_vector().alias("features"), F.col(LABEL).cast("int"))


def label_check(samples: DataFrame, classes: DataFrame) -> DataFrame:
    """Tag each sample with why its label is unusable, or null when it is a known class."""
    codes = F.broadcast(classes.select(F.col("code").alias("_code")).distinct())
    tagged = samples.join(codes, samples[LABEL] == codes["_code"], "left")
    reason = (
        F.when(F.col(LABEL).isNull(), "null_label")
        .when(F.col("_code").isNull(), "unknown_label")
    )
    return tagged.withColumn("label_issue", reason).drop("_code")


def load_labelled_table(samples: DataFrame, classes: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Keep rows whose label is a dictionary class, as (id, feature vector, label).

    Rows with a null or unknown label are written to ``quarantine_path`` (when
    given) together with the reason, instead of being silently dropped.
    """
    tagged = label_check(samples, classes)
    if quarantine_path is not None:
        (
            tagged.where(F.col("label_issue").isNotNull())
            .select(F.col(ID), F.col(LABEL), F.col("label_issue").alias("reason"))
            .write.mode("errorifexists")
            .parquet(quarantine_path)
        )
    return tagged.where(F.col("label_issue").isNull()).select(
        F.col(ID), feature_vector().alias("features"), F.col(LABEL).cast("int")
    )


def one_hot_violations(samples: DataFrame) -> DataFrame:
    """Samples whose area or soil flags do not mark exactly one of each."""

    def flag_sum(cols: list[str]) -> Column:
        return sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0)).cast("int")

    n_null = sum((F.col(c).isNull().cast("int") for c in WILDERNESS + SOIL), F.lit(0)).cast("int")
    return (
        samples.select(
            F.col(ID),
            flag_sum(WILDERNESS).alias("wilderness_sum"),
            flag_sum(SOIL).alias("soil_sum"),
            n_null.alias("n_null_flags"),
        )
        .where((F.col("wilderness_sum") != 1) | (F.col("soil_sum") != 1) | (F.col("n_null_flags") > 0))
    )


def missing_value_report(table: DataFrame) -> DataFrame:
    """Null count of every column, in table order, from a single pass."""
    cols = table.columns
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(cols)
    ]
    wide = table.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"), F.col(f"_m{i}").alias("n_null"))
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.col("_n").alias("n_rows"), F.inline(entries)).select(
        "column_name", F.col("pos").cast("int"), F.col("n_rows").cast("long"), F.col("n_null").cast("long")
    )


def conflicting_duplicate_samples(samples: DataFrame) -> DataFrame:
    """Groups of samples repeating all 54 feature values; flags disagreeing labels.

    Grouping keys treat a null as equal to a null at the same position. The
    aggregation is partial on the map side, so a very frequent value tuple does
    not funnel its rows into one task.
    """
    return (
        samples.groupBy(*FEATURES)
        .agg(
            F.min(ID).alias("first_sample_id"),
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(LABEL).alias("n_labels"),
        )
        .where(F.col("n_rows") >= 2)
        .select("first_sample_id", "n_rows", "n_labels", (F.col("n_labels") > 1).alias("conflicting"))
    )


def class_distribution(samples: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per observed non-null label, ascending by label."""
    return (
        samples.where(F.col(label).isNotNull())
        .groupBy(F.col(label).cast("int").alias(label))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(label)
    )


def decode_class_names(samples: DataFrame, classes: DataFrame) -> DataFrame:
    """Class counts with the dictionary name of each class (null when unknown)."""
    counts = class_distribution(samples)
    names = F.broadcast(classes.select(F.col("code").alias(LABEL), "name"))
    return counts.join(names, LABEL, "left").select(LABEL, "name", "n").orderBy(LABEL)
