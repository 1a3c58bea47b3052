"""Jobs over the labelled table: loading, vectors, data quality and profiles."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.features import QUANTITATIVE
from canopy.operators import prepare, profile
from canopy.plans.context import Folder
from canopy.workspace import new_run_dir
from canopy.plans.sql_fragments import FEATURE_DOUBLES, FEATURE_LIST, QUANT_LIST


def load_labelled_table(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled samples as (id, feature vector, label); bad labels go to quarantine."""
    f = Folder(spark, folder)
    quarantine = posixpath.join(new_run_dir(spark, "labelled"), "quarantine")
    return prepare.load_labelled_table(f.samples, f.classes, quarantine)


def label_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Samples kept out of training because their label is null or not a dictionary class."""
    f = Folder(spark, folder)
    tagged = prepare.label_check(f.samples, f.classes)
    return tagged.where(F.col("label_issue").isNotNull()).select(
        "sample_id", F.col("cover_type").cast("int"), F.col("label_issue").alias("reason")
    )


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.assemble_feature_vectors(Folder(spark, folder).samples)


def one_hot_violations(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.one_hot_violations(Folder(spark, folder).samples)


def missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.missing_value_report(Folder(spark, folder).samples)


def conflicting_duplicate_samples(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.conflicting_duplicate_samples(Folder(spark, folder).samples)


def decode_class_names(spark: SparkSession, folder: str) -> DataFrame:
    f = Folder(spark, folder)
    return prepare.decode_class_names(f.samples, f.classes)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.class_distribution(Folder(spark, folder).samples)


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe(Folder(spark, folder).samples, [F.col(c) for c in QUANTITATIVE], QUANTITATIVE)


def approx_feature_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_quartiles(Folder(spark, folder).samples, [F.col(c) for c in QUANTITATIVE], QUANTITATIVE)


# ---- SQL statements of what these jobs compute (DuckDB dialect) ----------------

LABELLED_TABLE_SQL = f"""
SELECT sample_id, [{FEATURE_DOUBLES}] AS features, cover_type
FROM cover_samples WHERE cover_type IN (SELECT code FROM cover_types)
"""

LABEL_QUARANTINE_SQL = """
SELECT sample_id, cover_type, CASE WHEN cover_type IS NULL THEN 'null_label' ELSE 'unknown_label' END AS reason
FROM cover_samples WHERE cover_type IS NULL OR cover_type NOT IN (SELECT code FROM cover_types)
"""

FEATURE_VECTORS_SQL = f"SELECT sample_id, [{FEATURE_DOUBLES}] AS features, cover_type FROM cover_samples"

ONE_HOT_VIOLATIONS_SQL = (
    "SELECT * FROM (SELECT sample_id, CAST("
    + " + ".join(f"COALESCE(wilderness_{i}, 0)" for i in range(1, 5))
    + " AS INTEGER) AS wilderness_sum, CAST("
    + " + ".join(f"COALESCE(soil_{i}, 0)" for i in range(1, 41))
    + " AS INTEGER) AS soil_sum, CAST("
    + " + ".join(f"CAST(wilderness_{i} IS NULL AS INTEGER)" for i in range(1, 5))
    + " + "
    + " + ".join(f"CAST(soil_{i} IS NULL AS INTEGER)" for i in range(1, 41))
    + " AS INTEGER) AS n_null_flags FROM cover_samples)"
    " WHERE wilderness_sum <> 1 OR soil_sum <> 1 OR n_null_flags > 0"
)

MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS pos, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS n_null FROM cover_samples"
    for i, c in enumerate(["sample_id"] + FEATURE_LIST.split(", ") + ["cover_type"])
)

CONFLICTING_DUPLICATES_SQL = f"""
SELECT MIN(sample_id) AS first_sample_id, COUNT(*) AS n_rows, COUNT(DISTINCT cover_type) AS n_labels,
       COUNT(DISTINCT cover_type) > 1 AS conflicting
FROM cover_samples GROUP BY {FEATURE_LIST} HAVING COUNT(*) >= 2
"""

CLASS_NAMES_SQL = """
SELECT s.cover_type, t.name, COUNT(*) AS n FROM cover_samples s LEFT JOIN cover_types t ON t.code = s.cover_type
WHERE s.cover_type IS NOT NULL GROUP BY s.cover_type, t.name
"""

CLASS_DISTRIBUTION_SQL = "SELECT cover_type, COUNT(*) AS n FROM cover_samples WHERE cover_type IS NOT NULL GROUP BY cover_type"

QUANT_DOUBLES = ", ".join(f"CAST({f} AS DOUBLE)" for f in QUANT_LIST.replace("'", "").split(", "))

DESCRIBE_FEATURES_SQL = f"""
WITH long AS (
  SELECT UNNEST(range(0, 10)) AS i, UNNEST([{QUANT_DOUBLES}]) AS x FROM cover_samples),
names AS (SELECT UNNEST(range(0, 10)) AS i, UNNEST([{QUANT_LIST}]) AS feature)
SELECT n.feature, COUNT(l.x) AS count, AVG(l.x) AS mean, STDDEV_SAMP(l.x) AS std, MIN(l.x) AS min,
       QUANTILE_CONT(l.x, 0.25) AS q25, QUANTILE_CONT(l.x, 0.5) AS q50, QUANTILE_CONT(l.x, 0.75) AS q75, MAX(l.x) AS max
FROM names n LEFT JOIN long l ON l.i = n.i AND l.x IS NOT NULL GROUP BY n.feature
"""
