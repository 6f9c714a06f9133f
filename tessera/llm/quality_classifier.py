"""A quality score from a sparse ensemble of rules.

Statistics of each text are taken once and stored. Shallow trees are grown on the
labelled rows; every path from a root to a node is a rule, a conjunction of
comparisons. A logistic regression with an L1 penalty keeps the few rules that
matter. The result is compiled into one column expression over the statistics, so
scoring needs no model object and no Python in tasks.

Defined results for odd input: an empty or null text has zero statistics and is
scored like any other; rows without a label are not learned from; if the labels
hold one class only, or none, every score is the share of good labels, or one half.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.sources.landed import read_landed

# Statistics of a text; ``words`` and ``lines`` are arrays made from ``body``.
STATISTICS = {
    "n_words": "double(size(words))",
    "word_length": r"length(regexp_replace(body, '\\s+', '')) / greatest(size(words), 1)",
    "symbol_share": "(length(body) - length(regexp_replace(body, '[#*$%&|<>]+', ''))) / greatest(size(words), 1)",
    "mark_share": "(length(body) - length(regexp_replace(body, '[!?;:=_~^@/]+', ''))) / greatest(size(words), 1)",
    "capital_share": r"(length(body) - length(regexp_replace(body, '\\p{Lu}+', ''))) / greatest(length(body), 1)",
    "digit_share": "(length(body) - length(regexp_replace(body, '[0-9]+', ''))) / greatest(length(body), 1)",
    "distinct_word_share": "size(array_distinct(words)) / greatest(size(words), 1)",
    "distinct_line_share": "size(array_distinct(lines)) / greatest(size(lines), 1)",
    "stutter_share": "size(filter(words, (w, i) -> w = get(words, i - 1))) / greatest(size(words), 1)",
}

TREES = 20
DEPTH = 3
PENALTY = 0.002
GOOD_FROM = 0.7

SPLIT = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


@dataclass
class RuleEnsemble:
    """Weighted conditions over the statistics, and the intercept."""

    rules: dict[str, float]
    intercept: float

    def score(self) -> Column:
        """The chance that a text is good, as a column expression."""
        terms = " ".join(f"+ IF({rule}, {weight!r}D, 0D)" for rule, weight in self.rules.items())
        return F.expr(f"1 / (1 + exp(-({self.intercept!r}D {terms})))")


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the statistics of each text."""
    return (
        docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("body"))
        .withColumn("words", F.expr(r"array_remove(split(body, '\\s+'), '')"))
        .withColumn("lines", F.expr(r"array_remove(split(body, '\\n+'), '')"))
        .select(key, *[F.expr(e).alias(name) for name, e in STATISTICS.items()])
    )


def tree_rules(tree: str, names: list[str]) -> set[str]:
    """The conjunction that leads to each node, read from a tree's printed form."""
    path: list[str] = []
    rules = set()
    for line in tree.splitlines():
        if found := SPLIT.match(line):
            depth = len(found[1]) // 1
            while path and path[-1][0] >= depth:
                path.pop()
            path.append((depth, f"{names[int(found[3])]} {found[4]} {float(found[5])!r}D"))
            rules.add(" AND ".join(sorted({condition for _, condition in path})))
    return rules


def fit_rules(labelled: DataFrame, label: str) -> RuleEnsemble:
    """Rules and weights learned from statistics with a 0/1 label."""
    names = list(STATISTICS)
    labelled = labelled.select(*names, F.col(label).cast("double").alias("label")).dropna()
    n, good = labelled.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        share = min(max(good / n if n else 0.5, 1e-6), 1 - 1e-6)
        from math import log

        return RuleEnsemble({}, log(share / (1 - share)))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11).fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString, names) for tree in forest.trees)))
    flags = labelled.select("label", *[F.expr(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    flags = VectorAssembler(inputCols=flags.columns[1:], outputCol="features").transform(flags).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(flags)
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}
    return RuleEnsemble(weights, float(lasso.intercept))


def held_out(key: str = "doc_id") -> Column:
    """The quarter of all documents whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def score_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled part."""
    statistics = stored(text_statistics(read_landed(spark, source_dir, "documents")), "statistics")
    labels = read_landed(spark, source_dir, "labels").select("doc_id", "quality")
    model = fit_rules(statistics.where(~held_out()).join(labels, "doc_id"), "quality")
    return statistics.select("doc_id", held_out().alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int")
    )
