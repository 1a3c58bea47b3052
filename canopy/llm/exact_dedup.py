"""Exact duplicates among documents, found without moving long texts twice.

Every normalised text is cut into chunks at places that its content decides, so
equal texts give equal chunks. A text then is the ordered list of its chunks'
identifiers (its recipe), and only recipes are compared. An identifier is a
64-bit hash of the chunk, verified against the chunks themselves: each distinct
chunk is moved once, and where different chunks share a hash, the chunk itself
takes its place.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.columns import SPACE, id_and_text
from canopy.workspace import materialize, new_run_dir

#: A chunk ends with the first sentence that ends after 2000 characters, and after 8000 at the latest.
CHUNK = r"(?s).{2000,8000}?[.!?] |.{1,8000}"

#: A group of equal texts is dealt to at most so many tasks, one for each bit of a long.
PARTS = 64


def hashed(chunk: Column, bits: int) -> Column:
    """The leading ``bits`` of the chunk's 64-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(chunk), 64 - bits)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_bits: int = 64) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row.

    Texts are equal when they are identical after each run of ASCII white space
    is replaced by one space; of equal texts the row with the smallest id
    stays. Null counts as empty, and empty texts are equal to each other. Rows
    that repeat an id count each in ``group_size`` and share its decision.
    Further columns are ignored; an empty table gives no rows.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("text", F.regexp_replace("text", SPACE, " "))
    chunked = texts.withColumn("chunks", F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)))

    chunks = chunked.select(F.explode("chunks").alias("chunk"))
    dictionary = chunks.select(hashed(F.col("chunk"), hash_bits).alias("hash"), "chunk").distinct()
    # N chunks share about N * N / 2^65 hashes: fewer than 300 among 10^11 chunks.
    shared = [row.hash for row in dictionary.groupBy("hash").count().where("count > 1").collect()]

    def identifier(chunk: Column) -> Column:
        number = hashed(chunk, hash_bits)
        plain = number.cast("string")
        return F.when(number.isin(shared), F.concat(F.lit("="), chunk)).otherwise(plain) if shared else plain

    recipes = chunked.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.transform("chunks", identifier).alias("recipe"))
    recipes = materialize(recipes, posixpath.join(new_run_dir(docs.sparkSession, "exact-dedup"), "recipes"))
    # Rows of a frequent recipe lie in several parts, each of which gets the one row of their group.
    recipes = recipes.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    parts = F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts")
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"), parts)
    groups = groups.withColumn("part", F.explode(F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.getbit("parts", part) == 1)))
    return recipes.join(groups, ["recipe", "part"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies of another, and which one of them stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
