"""Licence names and licence notices in documents.

Names are found as phrases. Notices are found by an exact set-similarity join:
a block of text matches a template when it holds at least a given share of the
template's distinct words. Template words have one global order, from those in
fewest documents on, and both sides of the join keep it. A block that holds
enough of a template must then hold one of the template's first few words
(prefix filter) and enough template words in all (length filter). The first word
that both have is followed, on either side, only by later words of the order, so
enough of them must still come on both sides (positional filter). Only what
passes is compared in full.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.columns import id_and_text
from canopy.workspace import materialize, new_run_dir

#: Licence names and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common licence notices, by label.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with"
    " the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
    " License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the Software), to deal in the Software without restriction",
}
#: Share of a template's distinct words that a block has to hold.
CONTAINMENT = 0.8
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def phrase_starts(words: Column, phrase: list[str]) -> Column:
    """Positions where the words of ``phrase`` stand one after another."""
    last = F.size(words) - len(phrase)

    def starts(i: Column) -> Column:
        found = F.get(words, i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            found &= F.get(words, i + k) == word
        return found

    possible = F.array_contains(words, phrase[0]) & (last >= 0)
    return F.when(possible, F.filter(F.sequence(F.lit(0), last), starts)).otherwise(F.array().cast("array<int>"))


def template_index(spark: SparkSession, worded: DataFrame, templates: dict[str, str]) -> DataFrame:
    """(label, ordered): each template's distinct words with how many documents have them, rarest first."""
    texts = spark.createDataFrame([(label, text) for label, text in templates.items()], "label string, template string")
    tokens = texts.select("label", F.explode(F.array_distinct(plain_words(F.col("template")))).alias("token"))
    vocabulary = sorted({row.token for row in tokens.select("token").collect()})
    found = worded.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("token"))
    counted = tokens.join(found.groupBy("token").count(), "token", "left")
    word = F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token")
    return counted.groupBy("label").agg(F.array_sort(F.collect_list(word)).alias("ordered"))


def text_blocks(worded: DataFrame, longest: int) -> DataFrame:
    """(doc_id, block): the distinct words of blocks that overlap by half, so any passage of ``longest`` words lies within one."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - longest - 1, F.lit(0)), F.lit(longest))
    block = lambda start: F.array_distinct(F.slice("words", start + 1, 2 * longest))
    return worded.select("doc_id", F.explode(F.transform(starts, block)).alias("block"))


def candidates(worded: DataFrame, longest: int, index: DataFrame, containment: float) -> DataFrame:
    """(doc_id, label, tokens, known) of text blocks that may hold enough words of a template.

    ``known`` are the template words of the block, in the global order. A pair
    can come more than once.
    """
    order = index.select(F.explode("ordered").alias("w")).select("w.*").distinct().orderBy("n", "token").collect()
    tokens = F.transform("ordered", lambda w: w["token"])
    needed = F.ceil(F.size("ordered") * F.lit(containment) - F.lit(1e-9))
    prefix = index.select("label", tokens.alias("tokens"), needed.alias("needed"), F.posexplode(tokens).alias("place", "token"))
    prefix = prefix.where(F.size("tokens") - F.col("place") >= F.col("needed"))
    first_words = F.array(*[F.lit(row.token) for row in prefix.select("token").distinct().orderBy("token").collect()])

    known = F.array_intersect(F.array(*[F.lit(row.token) for row in order]), "block")
    blocks = text_blocks(worded.where(F.arrays_overlap("words", first_words)), longest).select("doc_id", known.alias("known"))
    places = F.transform("known", lambda token, i: F.struct(token.alias("token"), (F.size("known") - i).alias("to_come")))
    shared = F.filter(places, lambda place: F.array_contains(first_words, place["token"]))
    pairs = blocks.select("doc_id", "known", F.inline(shared)).join(prefix, "token")
    return pairs.where(F.col("to_come") >= F.col("needed")).select("doc_id", "label", "tokens", "known")


def notices(worded: DataFrame, templates: dict[str, str], containment: float) -> DataFrame:
    """(doc_id, label, share) for each template that a block of a document holds; the best block counts."""
    spark = worded.sparkSession
    index = materialize(template_index(spark, worded, templates), posixpath.join(new_run_dir(spark, "licenses"), "templates"))
    longest = max(len(text.split()) for text in templates.values()) * 2
    share = F.size(F.array_intersect("tokens", "known")) / F.size("tokens")
    compared = candidates(worded, longest, index, containment).select("doc_id", "label", share.alias("share"))
    return compared.where(F.col("share") >= containment - 1e-9).groupBy("doc_id", "label").agg(F.max("share").alias("share"))


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    containment: float = CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence names and notices of every row.

    Returns doc_id, n_words, n_base (places of names), first_word and last_word
    (their smallest and largest start), base_labels and labels (of names, and of
    notices too; distinct, sorted, joined by commas) and score: 1 for a name,
    else the largest share of a template found, else 0. Null and empty texts
    have no words and no labels. Rows that repeat an id share the labels of
    notices; further columns are ignored.
    """
    worded = id_and_text(docs, id_col, text_col).select("doc_id", plain_words(F.col("text")).alias("words"))
    found = {phrase: phrase_starts(F.col("words"), phrase.split()) for phrase in phrases}
    named = worded.select("doc_id", F.size("words").cast("long").alias("n_words"), F.array(*found.values()).alias("starts"))
    labels = F.array(*map(F.lit, phrases.values()))
    named = named.select(
        "doc_id",
        "n_words",
        F.flatten("starts").alias("places"),
        F.filter(labels, lambda _, i: F.size(F.get("starts", i)) > 0).alias("names"),
    )
    noticed = notices(worded, templates, containment).groupBy("doc_id").agg(F.collect_set("label").alias("noticed"), F.max("share").alias("share"))
    noticed = noticed.withColumnRenamed("doc_id", "found_in")
    joined = named.join(noticed, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return joined.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        listed(F.col("names")).alias("base_labels"),
        listed(F.concat("names", F.coalesce("noticed", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
