"""From raw documents to packed training sequences, one stage after another.

Each stage gets all documents that the one before it kept, and its decisions
take effect: rejected documents and boilerplate lines go, one document of each
group of near duplicates stays, personal data is masked, and what is left is
packed. Stages are written as Parquet below ``spark.checkpoint.dir``, so a lost
executor never costs more than the stage that runs.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from canopy.llm.line_dedup import drop_boilerplate
from canopy.llm.near_dedup import without_near_duplicates
from canopy.llm.packing import pack_documents
from canopy.llm.personal_data import mask_personal_data
from canopy.llm.quality import good_documents
from canopy.workspace import materialize, new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_boilerplate(docs, host_col="source", text_col="text")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, "byte_bpe_50k.json")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document that the stages keep."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), posixpath.join(folder, name))
    return docs
