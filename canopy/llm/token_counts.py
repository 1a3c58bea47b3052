"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.columns import id_and_text
from canopy.llm.vocab import apart_from_long_space, cut_safely, encode_long_space, json_encoding
from canopy.workspace import ship_package

#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 200_000
#: A call of the tokenizer gets parts of about this many bytes together.
BATCH_BYTES = 1_000_000


def even_batches(texts: Iterable[tuple[int, str]], part_chars: int, batch_bytes: int) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of the (row, text) pairs, with the row of each, in batches of about ``batch_bytes``."""
    rows, parts, size = [], [], 0
    for row, text in texts:
        for part in cut_safely(text, part_chars) if len(text) > part_chars else [text]:
            rows.append(row)
            parts.append(part)
            size += len(part.encode())
            if size >= batch_bytes:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def token_counter(vocabulary: str, part_chars: int = PART_CHARS, batch_bytes: int = BATCH_BYTES):
    """A function of a text column that gives the number of tokens of each text."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoding, counts = json_encoding(vocabulary), [0] * len(texts)

        def plain() -> Iterator[tuple[int, str]]:
            """What is left of the texts when long white space is counted by itself."""
            for row, text in enumerate(texts):
                for part in apart_from_long_space(text, encoding.special_tokens_set) if len(text) >= 100_000 else [text]:
                    if len(part) >= 99_999 and part.isspace():
                        counts[row] += len(encode_long_space(vocabulary, part))
                    else:
                        yield row, part

        for rows, parts in even_batches(plain(), part_chars, batch_bytes):
            for row, tokens in zip(rows, encoding.encode_batch(parts, num_threads=1, allowed_special="all")):
                counts[row] += len(tokens)
        return pd.Series(counts, dtype="int64")

    return count


def count_tokens(
    docs: DataFrame, vocabulary: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row.

    ``vocabulary`` is a byte-level ``tokenizers`` file; strings of its special
    tokens count as one token. Null and empty texts have no bytes and no
    tokens; repeated rows are counted each; further columns are ignored.
    """
    ship_package(docs.sparkSession)
    counted = id_and_text(docs, id_col, text_col).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_counter(vocabulary)("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a window of 512 tokens."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), "byte_bpe_50k.json", limit=512)
