"""Ranked lexical search: the best documents for each query, exactly.

A document is a vector of impacts, one per term, that grow with the term's frequency
and shrink with the document's length. Its score for a query is the inner product with
the weights of the query's terms. As in maximum inner product search by norm buckets:

1. One pass counts documents, terms, and the documents that hold each query term.
2. A second pass orders the vectors of many documents by length and takes them in
   buckets, longest first. The length of a bucket's first vector, times that of the
   query (Cauchy-Schwarz), bounds all its scores. Queries that this bound keeps below
   their lowest ranked score skip the bucket.
3. Inside a bucket, the product over a query's heaviest terms plus a bound for its other
   terms rules out most documents. The rest are scored exactly, in integers.
4. Every task returns its best documents per query. Spark ranks them, first in groups, so
   that no task ranks all of them.

Queries are taken in blocks, so nothing that travels to the tasks outgrows a block.

Defined results for odd input: null and empty texts have no terms and are never found;
queries that share an id are one query with the terms of all; queries without terms and
empty tables give no rows; repeated documents are ranked each; a document without a key
ranks after others of equal score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.decontamination import BREAK, FOLD, words_of
from tessera.llm.token_counts import by_bytes
from tessera.sources.landed import read_landed

BEST = 50
QUERIES_AT_ONCE = 2000
TEXT_BYTES = 4 << 20
BUCKET = 128
# Terms of a query whose product is taken before the rest is bounded.
HEAVIEST = 4
# Groups that the best documents of a query are ranked in first.
GROUPS = 64
# Bounds are computed in floating point; this much more leaves room for its errors.
MARGIN = 1 + 1e-9


@dataclass
class Texts:
    """Query terms of many documents, as (document, term, frequency), and all their terms' number."""

    document: np.ndarray
    term: np.ndarray
    frequency: np.ndarray
    lengths: np.ndarray


def read_texts(texts: list[bytes | None], terms: dict[bytes, int]) -> Texts:
    words = b" ".join(BREAK + b" " + (t or b"").translate(FOLD) for t in texts).split()
    ids = np.fromiter(map({**terms, BREAK: len(terms)}.get, words, repeat(-1)), np.int64, len(words))
    starts = np.flatnonzero(ids == len(terms))
    held = np.flatnonzero((ids >= 0) & (ids < len(terms)))
    document = np.searchsorted(starts, held, side="right") - 1
    entries, frequency = np.unique(document * max(len(terms), 1) + ids[held], return_counts=True)
    document, term = np.divmod(entries, max(len(terms), 1))
    return Texts(document, term, frequency, np.diff([*starts, len(words)]) - 1)


def term_numbers(queries: list[set[bytes]]) -> dict[bytes, int]:
    return {word: i for i, word in enumerate(sorted(set().union(*queries)))}


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and the documents that hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for part in by_bytes(batch, "text", TEXT_BYTES):
                found = read_texts(part.column("text").to_pylist(), terms)
                total[:-2] += np.bincount(found.term, minlength=len(terms))
                total[-2:] += np.count_nonzero(found.lengths), found.lengths.sum()
        held = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(held, pa.int64()), "n": pa.array(total[held], pa.int64())})

    total = np.zeros(len(terms) + 2, np.int64)
    for term, n in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


@dataclass
class Queries:
    """Terms and weights of a block of queries, end to end, with what bounds their scores."""

    terms: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    norms: np.ndarray
    heavy: np.ndarray
    heavy_weights: np.ndarray
    other_norms: np.ndarray

    @classmethod
    def weigh(cls, queries: list[set[bytes]], numbers: dict[bytes, int], weight: np.ndarray) -> Queries:
        terms = [np.array(sorted(map(numbers.__getitem__, q)), np.int64) for q in queries]
        sizes = np.array([len(t) for t in terms])
        heavy = np.zeros((len(terms), HEAVIEST), np.int64)
        heavy_weights = np.zeros((len(terms), HEAVIEST))
        for i, t in enumerate(terms):
            top = t[np.argsort(-weight[t], kind="stable")[:HEAVIEST]]
            heavy[i, : len(top)], heavy_weights[i, : len(top)] = top, weight[top]
        squares = np.array([(weight[t].astype(float) ** 2).sum() for t in terms])
        others = np.maximum(squares - (heavy_weights**2).sum(axis=1), 0)
        flat = np.concatenate(terms)
        return cls(
            flat, weight[flat], np.cumsum(sizes) - sizes, sizes, np.sqrt(squares), heavy, heavy_weights, np.sqrt(others)
        )

    def score(self, impacts: np.ndarray, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a row of ``impacts`` and a query."""
        sizes = self.sizes[queries]
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[queries] - begins, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(impacts[np.repeat(rows, sizes), self.terms[at]] * self.weights[at], begins)


class BestFound:
    """The best documents of each query so far."""

    def __init__(self, queries: int, best: int, key_type: pa.DataType):
        self.best = best
        self.least = np.ones(queries, np.int64)
        schema = pa.schema([("query", pa.int64()), ("score", pa.int64()), ("key", key_type)])
        self.rows = schema.empty_table()

    def add(self, queries: np.ndarray, scores: np.ndarray, keys: pa.Array) -> None:
        found = pa.table({"query": queries, "score": scores, "key": keys}, schema=self.rows.schema)
        rows = pa.concat_tables([self.rows, found]).sort_by([("query", "ascending"), ("score", "descending"), ("key", "ascending")])
        query = rows["query"].to_numpy()
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.rows = rows.filter(pa.array(rank < self.best)).combine_chunks()
        full = np.flatnonzero(rank == self.best - 1)
        self.least[query[full]] = rows["score"].to_numpy()[full]


def search_texts(found: Texts, keys: pa.Array, queries: Queries, ranked: BestFound, terms: int, documents: int, length: int) -> None:
    """Adds the documents of ``found`` that are among the best of a query."""
    middle = 50 + 50 * found.lengths * documents // length
    impact = 1_000_000_000 * found.frequency // (1000 * found.frequency + 20 * middle[found.document])
    squares = np.bincount(found.document, impact.astype(float) ** 2, len(middle))
    order = np.argsort(-squares, kind="stable")[: np.count_nonzero(squares)]
    begins = np.searchsorted(found.document, np.arange(len(middle) + 1))
    for first in range(0, len(order), BUCKET):
        bucket = order[first : first + BUCKET]
        live = np.flatnonzero(queries.norms * np.sqrt(squares[bucket[0]]) * MARGIN >= ranked.least)
        if not len(live):
            return
        sizes = begins[bucket + 1] - begins[bucket]
        at = np.repeat(begins[bucket] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        impacts = np.zeros((len(bucket), terms), np.int64)
        impacts[np.repeat(np.arange(len(bucket)), sizes), found.term[at]] = impact[at]
        heavy = impacts[:, queries.heavy[live]].astype(float)
        product = np.einsum("dqh,qh->dq", heavy, queries.heavy_weights[live])
        used = queries.heavy_weights[live] > 0
        others = np.maximum(squares[bucket][:, None] - np.einsum("dqh,qh->dq", heavy**2, used), 0)
        bound = product + np.sqrt(others) * queries.other_norms[live]
        rows, columns = np.nonzero(bound * MARGIN + 1 >= ranked.least[live])
        if len(rows):
            scores = queries.score(impacts, rows, live[columns])
            good = scores >= ranked.least[live[columns]]
            ranked.add(live[columns][good], scores[good], keys.take(pa.array(bucket[rows[good]])))


def blocks_of(queries: DataFrame, item: str, text: str) -> Iterator[list[tuple[object, set[bytes]]]]:
    """Ids and terms of queries that have terms, a bounded number at a time."""
    merged = queries.groupBy(F.col(item).alias("item")).agg(F.concat_ws(" ", F.collect_set(text)).alias("text"))
    rows = ((r["item"], set(words_of(r["text"]))) for r in merged.toLocalIterator())
    with_terms = (r for r in rows if r[1])
    while block := list(islice(with_terms, QUERIES_AT_ONCE)):
        yield block


def keep_best(found: DataFrame, best: int, *groups) -> DataFrame:
    """The ``best`` rows of each group, with their ``rank``."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    best: int = BEST,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``(item, rank, key, score)``: the ``best`` documents with the highest scores above 0 for each query."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    key_kind, item_kind = rows.schema["key"].dataType, queries.schema[item].dataType

    def ranked(block: list[tuple[object, set[bytes]]]) -> DataFrame:
        words = [terms for _, terms in block]
        numbers = term_numbers(words)
        documents, length, held = count_terms(rows, numbers)
        weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)
        weighed = Queries.weigh(words, numbers, weight)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                found = found or BestFound(len(words), best, batch.schema.field("key").type)
                for part in by_bytes(batch, "text", TEXT_BYTES):
                    texts = read_texts(part.column("text").to_pylist(), numbers)
                    if len(texts.term):
                        search_texts(texts, part.column("key"), weighed, found, len(numbers), documents, length)
            if found:
                yield from found.rows.to_batches()

        found = rows.mapInArrow(search, f"query long, score long, key {key_kind.simpleString()}")
        ids = docs.sparkSession.createDataFrame(
            [(i, name) for i, (name, _) in enumerate(block)], f"query long, item {item_kind.simpleString()}"
        )
        grouped = keep_best(found, best, "query", F.pmod(F.hash("key"), F.lit(GROUPS)))
        return keep_best(grouped, best, "query").join(F.broadcast(ids), "query").select("item", "rank", "key", "score")

    empty = docs.sparkSession.createDataFrame(
        [], f"item {item_kind.simpleString()}, rank int, key {key_kind.simpleString()}, score long"
    )
    found = reduce(DataFrame.union, map(ranked, blocks_of(queries, item, item_text)), empty)
    return found.withColumnsRenamed({"item": item, "key": key})


def search_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return rank_documents(read_landed(spark, source_dir, "documents"), read_landed(spark, source_dir, "benchmark"))
