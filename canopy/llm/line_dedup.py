"""Removal of boilerplate lines: those on a large share of a site's pages.

For every site, the pages that hold a line are divided by the pages of the site.
Pages with the same text count once, so copies of a page do not turn its lines
into boilerplate.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.workspace import materialize, new_run_dir

#: Lines on more than this share of the different pages of a site are boilerplate.
MAX_SHARE = 0.1
#: White space within a line.
SPACES = " \t\r\x0b\x0c"
#: A line on fewer pages is not repeated: two pages with the same lines may be versions of one text, which would lose them in both.
MIN_PAGES = 3


def line_key(line: Column) -> Column:
    """64-bit hash of a line without white space around it.

    A site has at most (lines per page / share) boilerplate lines, so that
    another line shares the hash of one of them is out of the question.
    """
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def boilerplate(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """(host, boilerplate): the keys of each host's boilerplate lines; ``pages`` has (host, text)."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    keyed = pages.where("host is not null").select("host", F.xxhash64("text").alias("page"), F.array_distinct(F.transform(lines, line_key)).alias("keys"))
    different = keyed.groupBy("host", "page").agg(F.any_value("keys").alias("keys"))
    totals = keyed.groupBy("host").agg(F.count_distinct("page").alias("n_pages"))
    found = different.select("host", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.count("*").alias("n_found"))
    frequent = found.where(F.col("n_found") >= min_pages).join(totals, "host").where(F.col("n_found") > max_share * F.col("n_pages"))
    return frequent.groupBy("host").agg(F.collect_list("key").alias("boilerplate"))


def drop_boilerplate(docs: DataFrame, host_col: str, text_col: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with the same columns and rows, and boilerplate lines taken out of the text.

    Lines that stay keep their order and their white space. Null texts stay
    null, and pages without a host stay as they are. Further columns, of any
    name, are kept.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    found = boilerplate(rows.select("host", "text"), max_share, min_pages)
    found = materialize(found, posixpath.join(new_run_dir(docs.sparkSession, "line-dedup"), "boilerplate"))
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("boilerplate", line_key(line)))
    text = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    cleaned = rows.join(found, "host", "left").withColumn("cleaned", text)
    return cleaned.select(*[F.col("cleaned").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def visible_lines(html: Column) -> Column:
    """The text of a page, with a line for each block and no white space around lines.

    As in browsers, a script or comment without an end goes on to the end of the
    page. No pattern looks at a character more than a few times.
    """
    text = F.regexp_replace(html, r"(?is)<(script|style|title)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)", "\n")
    text = F.regexp_replace(text, r"(?i)</?(?:a|b|i|em|strong|span|small)\b[^<>]*+>", "")
    text = F.regexp_replace(text, r"<[^<>]*+>", "\n")
    for name, character in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("#39", "'"), ("nbsp", " "), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(character))
    return F.array_join(F.array_remove(F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES))), ""), "\n")


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page without the lines that its site repeats, and how many lines went."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/?#:]+)", 1)).alias("host")
    pages = pages.select("page_id", host, visible_lines(F.coalesce("html", F.lit(""))).alias("text"))
    pages = materialize(pages, posixpath.join(new_run_dir(spark, "line-dedup"), "visible"))
    lines = lambda text: F.when(F.col(text) == "", 0).otherwise(F.regexp_count(text, F.lit("\n")) + 1).cast("long")
    kept = drop_boilerplate(pages.withColumn("n_lines", lines("text")), "host", "text")
    return kept.select("page_id", "host", "n_lines", (F.col("n_lines") - lines("text")).alias("n_dropped"), "text")
