"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Its result is written
to the shared folder and read back, so a lost executor costs part of one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, language_id, ngram_join, packing, quality_rules
from tessera.llm.storage import stored
from tessera.sources.landed import read_landed

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


# Below this score a text is in no known language.
LEAST_LANGUAGE_SCORE = 0.3


def pass_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps documents that are written in one of the labelled languages.

    Without any label, no language is known that a document could fail to be in, and all stay.
    """
    net = language_id.fit_languages(docs)
    if not net.languages:
        return docs
    language, score = unused_name(docs, "language"), unused_name(docs, "language_score")
    judged = language_id.identify(docs, net, language=language, score=score)
    known = (F.col(language) != language_id.UNKNOWN) & (F.col(score) >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select(*docs.columns)


def pass_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps documents that no rule of the current policy rejects."""
    # Inside a struct, the documents' columns cannot clash with measurements.
    ledger = quality_rules.rule_ledger(docs.select(F.struct("*").alias("document"), "text"), keep=("document",))
    return ledger.where(~quality_rules.fails(quality_rules.POLICIES["v2"])).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate component.

    Rows that repeat an id are one document and stay or go together.
    """
    copies = ngram_join.near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_landed(spark, source_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in a training sequence."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES: list[tuple[str, Stage]] = [
    ("language", pass_language),
    ("quality rules", pass_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in order over the documents of a source folder."""
    docs = read_landed(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
