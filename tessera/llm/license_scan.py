"""Licence notices found by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined to the places
where licence templates hold the same pair. A copied notice puts its hits on one
diagonal (text position minus template position); an inserted or missing word
moves the rest to a neighbouring one. Votes are counted per diagonal, diagonals
close to each other are merged, and a merged span is verified by the share of
the template that it covers and by its length. Where a merged span is too long for
one copy, as scattered hits of common pairs can make it, its best diagonal counts.

Phrases and licence lines are short templates that must match in full: all of their
pairs on one diagonal, next to each other. Notices are longer and count from a given
share. More notices, such as whole licence texts of any length, can be given as a table.

Defined results for odd input: a null or empty text has no words and no labels;
repeated rows each get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.landed import read_landed

# What stands between words once A-Z are lower-cased.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases and their labels.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Passages of well-known licences and licence lines, with their labels.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files the software to deal in the software without restriction"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
            "gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
)

# Names of licences that must stand in full, as one of them may be part of another.
CREATIVE_COMMONS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
LINES = (
    *((f"cc-{terms.replace(' ', '-')}", f"cc {terms} {version} 0") for terms in CREATIVE_COMMONS for version in (3, 4)),
    ("cc0", "cc0 1 0"),
    ("mpl", "mozilla public license"),
    ("lgpl", "lesser general public license"),
    ("bsd", "bsd license"),
    ("isc", "isc license"),
)

MIN_SHARE = 0.8
MERGE_WITHIN = 3
K = 2

# Template places that share one bit mask.
BITS = 64

# Hashes of all word pairs. The first element stands for the document itself, so
# that one pass over the texts brings both the documents and their hits. Its hash
# differs between documents, which spreads them if the join shuffles.
PAIR_HASHES = f"""
array_prepend(
  CASE WHEN size(words) < {K} THEN array()
       ELSE transform(sequence(1, size(words) - {K - 1}), i -> xxhash64(slice(words, i, {K}))) END,
  xxhash64(key, 'document'))
"""


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased."""
    body = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(body, BETWEEN), "")


def template_pairs(templates: DataFrame) -> DataFrame:
    """One row per word pair of every template ``(template, kind, label, text)``: its hash and place.

    ``anchor`` marks the pairs that recur least in their template, usually those that
    stand there once. Others, such as "of the", also meet by chance.
    """
    words = templates.select("template", "kind", "label", words_of(F.col("text")).alias("words")).where(F.size("words") >= K)
    places = F.explode(F.sequence(F.lit(0), F.size("words") - K)).alias("place")
    pairs = words.select("template", "kind", "label", (F.size("words") - K + 1).alias("n_pairs"), places, "words").select(
        "template", "kind", "label", "n_pairs", "place", F.xxhash64(F.slice("words", F.col("place") + 1, K)).alias("hash")
    )
    template = Window.partitionBy("template")
    held = pairs.withColumn("held", F.count("*").over(Window.partitionBy("template", "hash")))
    return held.withColumn("anchor", F.col("held") == F.min("held").over(template)).drop("held")


def known_templates(spark: SparkSession) -> DataFrame:
    """``(template, kind, label, text)`` of the phrases, lines and notices in this module."""
    kinds = {"phrase": PHRASES, "line": LINES, "notice": NOTICES}
    rows = [(f"{kind} {i}", kind, *template) for kind, templates in kinds.items() for i, template in enumerate(templates)]
    return spark.createDataFrame(rows, "template string, kind string, label string, text string")


def diagonal_votes(docs: DataFrame, pairs_of_templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Template places hit per document, template and diagonal.

    ``covered`` has a bit per template pair found on the diagonal, for one ``block`` of
    places a row; ``first_at`` and ``last_at`` are where in the text. Rows without a
    template stand for the documents and count how often each occurs; equal rows
    share their diagonals.
    """
    pairs = (
        docs.select(
            F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
            words_of(F.col(text)).alias("words"),
        )
        .select("key", "text_hash", F.size("words").cast("long").alias("n_words"), F.posexplode(F.expr(PAIR_HASHES)).alias("at", "hash"))
    )
    return (
        pairs.join(pairs_of_templates, "hash", "left")
        .where("at = 0 OR template IS NOT NULL")
        .groupBy("key", "text_hash", "n_words", "template", "kind", "label", "n_pairs",
                 (F.col("at") - 1 - F.col("place")).alias("diagonal"), F.floor(F.col("place") / BITS).alias("block"))
        .agg(F.expr(f"bit_or(shiftleft(1L, place % {BITS}))").alias("covered"), F.count("*").alias("n"),
             F.max("anchor").alias("anchor"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )


def license_spans(votes: DataFrame) -> DataFrame:
    """Votes with neighbouring diagonals of a notice merged, and ``share``, the part of the template found.

    Diagonals without an anchor are left out, so that chance hits link nothing.
    A merged span starts at its first diagonal. Phrases and lines are not merged: each of
    their diagonals is one place.
    """
    template = ["key", "text_hash", "n_words", "template", "kind", "label", "n_pairs"]
    along = Window.partitionBy("key", "text_hash", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along)
    starts = F.when((gap == 0) | (F.col("kind") == "notice") & (gap <= MERGE_WITHIN), 0).otherwise(1)
    diagonal = Window.partitionBy("key", "text_hash", "template", "diagonal")
    fits = F.max("last_at") - F.min("first_at") < F.col("n_pairs") / MIN_SHARE + MERGE_WITHIN
    return (
        votes.withColumn("_best", F.sum(F.bit_count("covered")).over(diagonal))
        .withColumn("_anchored", F.max("anchor").over(diagonal))
        .where("template IS NULL OR _anchored")
        .withColumn("_starts", starts)
        .withColumn("_span", F.sum("_starts").over(along))
        .groupBy(*template, "_span", "block")
        .agg(F.min("diagonal").alias("first_word"), F.bit_count(F.bit_or("covered")).alias("found"), F.max("_best").alias("best"),
             F.max("n").alias("n"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .groupBy(*template, "_span")
        .agg(F.min("first_word").alias("first_word"), F.max("n").alias("n"),
             (F.when(fits, F.sum("found")).otherwise(F.max("best")) / F.col("n_pairs")).alias("share"))
    )


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", notices: DataFrame | None = None) -> DataFrame:
    """One row per document: places of licence phrases, labels and the best share of a template found.

    ``notices`` adds passages or whole licence texts ``(label, text)`` to the known ones.
    Those without two words are never found.
    """
    # The known templates have some hundred pairs. Given ones are broadcast only if Spark finds them small.
    pairs = F.broadcast(template_pairs(known_templates(docs.sparkSession)))
    if notices is not None:
        given = notices.select(F.concat(F.lit("given "), F.sha2(F.concat_ws(" ", "label", "text"), 256)).alias("template"), F.lit("notice").alias("kind"), "label", "text")
        pairs = template_pairs(known_templates(docs.sparkSession).union(given.dropDuplicates(["template"])))
    spans = license_spans(diagonal_votes(docs, pairs, key, text))
    phrase = (F.col("kind") == "phrase") & (F.col("share") == 1)
    line = (F.col("kind") == "line") & (F.col("share") == 1)
    notice = line | (F.col("kind") == "notice") & (F.col("share") >= MIN_SHARE)

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")

    return (
        spans.groupBy("key", "text_hash", "n_words")
        .agg(
            F.count_if(phrase).alias("n_base"),
            F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
            labels(phrase).alias("base_labels"),
            labels(phrase | notice).alias("labels"),
            F.coalesce(F.max(F.when(phrase | notice, F.col("share"))), F.lit(0.0)).alias("score"),
            F.max(F.when(F.col("template").isNull(), F.col("n"))).alias("n"),
        )
        # Equal rows were counted together and come out as often as they went in.
        .select(F.col("key").alias(key), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score",
                F.explode(F.expr("array_repeat(0, cast(n as int))")))
        .drop("col")
    )


def scan_document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return scan_licenses(read_landed(spark, source_dir, "documents"))
