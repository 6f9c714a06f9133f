"""URL filter: host rules first, a weighted vocabulary for the rest.

A rule names a host and the beginning of a path, fits the host and all its
subdomains, and the longest fitting rule decides. Urls without a rule are searched
for the terms of a vocabulary in one pass of an Aho-Corasick automaton. A term
counts only between boundaries, so ``bet`` is not found in ``alphabet``. Strict
terms weigh enough to block a url alone, soft ones only with others: the weights
of the distinct terms found are added up.

Defined results for odd input: a null url or one without ``://`` has an empty host
and path and fits no rule; null urls are allowed; repeated rows are judged one by
one. Columns of ``pages`` that are named like a result give way to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.landed import read_landed

# (verdict, host and beginning of the path).
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

STRICT = ("casino", "escort", "hentai", "porn", "porno", "viagra", "warez", "xxx")
SOFT = (
    "ad", "ads", "adult", "bet", "bets", "cheap", "click", "deal", "deals", "farm", "free", "loan", "loans",
    "pharma", "pills", "poker", "popup", "promo", "sex", "slots", "spam", "track", "tracker", "win", "winner",
)
WEIGHTS = {term: 1.0 for term in STRICT} | {term: 0.5 for term in SOFT}
BLOCK_FROM = 1.0

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What stands after the first ``://``, up to the path, query or fragment."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The (rule, verdict) of the longest rule that fits ``host`` and ``path``, or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        host, slash, rest = rule.partition("/")
        on_host = (F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(on_host & F.startswith(F.col("path"), F.lit(slash + rest)), found))
    return F.coalesce(*fits)


def score_urls(pages: DataFrame, url: str, weights: dict[str, float]) -> DataFrame:
    """``pages`` with ``url_score``, the summed weight of the distinct terms in each url."""
    from pyspark.sql import types as T

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        terms = ahocorasick.Automaton()
        for term in weights:
            terms.add_word(term, term)
        terms.make_automaton()

        def score(text: str | None) -> float:
            text = (text or "").lower()
            found = {
                term
                for end, term in terms.iter(text)
                if not text[max(end - len(term), 0) : end - len(term) + 1].isalnum()
                if not text[end + 1 : end + 2].isalnum()
            }
            return sum(weights[term] for term in found)

        for batch in batches:
            scores = pa.array([score(u) for u in batch.column(url).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "url_score"])

    return pages.mapInArrow(search, T.StructType([*pages.schema.fields, T.StructField("url_score", T.DoubleType())]))


def filter_urls(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str], ...] = RULES,
                weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``url_score`` and ``verdict``."""
    by_terms = F.when(F.col("url_score") >= BLOCK_FROM, "block").otherwise("allow")
    return (
        score_urls(pages.drop("host", "path", "rule", "url_score", "verdict"), url, weights)
        .withColumn("host", host_of(url))
        .withColumn("path", path_of(url))
        .withColumn("_fit", fitting_rule(rules))
        .withColumn("rule", F.col("_fit.rule"))
        .withColumn("verdict", F.coalesce("_fit.verdict", by_terms))
        .drop("_fit")
    )


def judge_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on the url of every page."""
    pages = read_landed(spark, source_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "url_score")
