"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are searched for in all passages of all documents:

1. The benchmark's words are weighted by how rare they are in the corpus' passages,
   counted over all documents.
2. A randomised singular value decomposition of all weighted passages gives the latent
   space. Tasks multiply their passages with a random matrix and add up the products per
   word. The driver receives the sums, whose size depends on the benchmark only.
3. Every passage that holds enough rare benchmark words is mapped into that space.
   Items with a near direction are its candidates.
4. A candidate counts if the longest common subsequence of words covers nearly all of
   the item, or most of it and the item's last words, its answer, are there too. The
   second case catches paraphrases.

Counts, decomposition and search each cover every passage. A benchmark is taken in blocks
of items, so no table that travels to the tasks outgrows a block.

Defined results for odd input: null and empty texts leak nothing; items without text
or with fewer than ``MIN_WORDS`` words are not searched for; repeated documents are
reported each; an empty table on either side gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.token_counts import by_bytes
from tessera.sources.landed import read_landed

PASSAGE = 32
STEP = 8
ITEMS_AT_ONCE = 1000
MIN_WORDS = 6
# Dimensions of the latent space.
DIMENSIONS = 256
# Words that occur more often than this per passage are not searched by, unless an item has
# fewer than RAREST others.
COMMON, RAREST = 0.002, 6
# Candidates: the least share of an item's weight in a passage, and the least cosine.
MIN_WEIGHT = 0.4
MIN_COSINE = 0.5
# Verification: covered share that is enough alone, and with the answer.
COPIED, PARAPHRASED = 0.9, 0.7
ANSWER_WORDS = 5

# Lower-cases A-Z and turns all other ASCII but digits into spaces.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
# Stands between documents; folding leaves no such byte in a text.
BREAK = b"\0"


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(FOLD).split()


@dataclass
class Benchmark:
    """A block of items: their words, and ids for all words in them."""

    ids: list
    items: list[list[bytes]]
    terms: dict[bytes, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for word in (w for item in self.items for w in item):
            self.terms.setdefault(word, len(self.terms))

    def chunks(self) -> list[tuple[int, np.ndarray]]:
        """(item, word ids) of passages that together cover each item."""
        return [
            (i, np.array([self.terms[w] for w in item[at : at + PASSAGE]]))
            for i, item in enumerate(self.items)
            for at in range(0, max(len(item) - PASSAGE // 2, 1), PASSAGE // 2)
        ]


@dataclass
class Batch:
    """Words of many documents: where the benchmark's words stand.

    ``places`` leave a passage's length free between documents, so that no passage
    has words of two.
    """

    words: list[bytes]
    starts: np.ndarray
    places: np.ndarray
    terms: np.ndarray


def read_batch(texts: list[str | None], terms: dict[bytes, int]) -> Batch:
    words = (b" " + BREAK + b" ").join([b"", *((t or "").encode().translate(FOLD) for t in texts)]).split()
    ids = np.fromiter(map({**terms, BREAK: len(terms)}.get, words, repeat(-1)), np.int32, len(words))
    starts = np.flatnonzero(ids == len(terms)) + 1
    found = np.flatnonzero((ids >= 0) & (ids < len(terms)))
    document = np.searchsorted(starts, found, side="right")
    shift = -(-(PASSAGE + STEP) // STEP) * STEP
    return Batch(words, starts, found + document * shift, ids[found])


def word_counts(docs: DataFrame, block: Benchmark, text: str) -> tuple[np.ndarray, int]:
    """How often each benchmark word occurs, and how many passages there are."""
    terms = block.terms

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for part in by_bytes(batch, text):
                b = read_batch(part.column(text).to_pylist(), terms)
                total[:-1] += np.bincount(b.terms, minlength=len(terms))
                total[-1] += len(b.words) // PASSAGE + 1
        held = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(held, pa.int64()), "n": pa.array(total[held], pa.int64())})

    counts = np.zeros(len(terms) + 1, np.int64)
    for term, n in docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts[:-1], int(counts[-1])


def word_weights(counts: np.ndarray, passages: int, chunks: list[np.ndarray]) -> np.ndarray:
    """Inverse frequencies per passage; zero for common words that no item depends on."""
    weights = np.log((passages + 1) / (counts + 1)).clip(1e-3).astype(np.float32)
    needed = np.unique(np.concatenate([ids[np.argsort(-weights[ids], kind="stable")[:RAREST]] for ids in chunks]))
    common = counts > COMMON * passages
    common[needed] = False
    return np.where(common, np.float32(0), weights)


def random_matrix(rows: int, columns: int) -> np.ndarray:
    return np.random.default_rng(3).standard_normal((rows, columns)).astype(np.float32)


def sums_by(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names, and the sum of the rows of each."""
    order = np.argsort(names, kind="stable")
    found, firsts = np.unique(names[order], return_index=True)
    return found, np.add.reduceat(rows[order], firsts)


def gram_product(passages: np.ndarray, terms: np.ndarray, weights: np.ndarray, omega: np.ndarray) -> np.ndarray:
    """``A.T @ (A @ omega)`` for the weighted word counts ``A`` of passages, given in ascending order."""
    total = np.zeros_like(omega)
    telling = weights[terms] > 0
    passages, terms = passages[telling], terms[telling]
    weighted = weights[:, None] * omega
    firsts = np.flatnonzero(np.diff(passages, prepend=-1))
    ends = np.append(firsts[1:], len(terms))
    for at in range(0, len(firsts), 1024):
        first, end = firsts[at : at + 1024], ends[at : at + 1024]
        words = terms[first[0] : end[-1]]
        products = np.add.reduceat(weighted[words], first - first[0])
        held, sums = sums_by(words, np.repeat(products, end - first, axis=0))
        total[held] += weights[held, None] * sums
    return total


def latent_basis(docs: DataFrame, block: Benchmark, weights: np.ndarray, text: str) -> np.ndarray:
    """Leading right singular vectors of all weighted passages, as words x dimensions.

    One pass: from ``Y = A'A R`` with a random ``R`` follows ``A'A`` approximately as
    ``Y (R'Y)^-1 Y'``, whose eigenvectors are the singular vectors.
    """
    terms, columns = block.terms, min(DIMENSIONS + 8, len(block.terms))
    schema = "term int, product binary"

    def rows_of(total: np.ndarray) -> pa.RecordBatch:
        held = np.flatnonzero(total.any(axis=1))
        return pa.record_batch({"term": pa.array(held, pa.int32()), "product": pa.array([total[t].tobytes() for t in held], pa.binary())})

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        omega = random_matrix(len(terms), columns)
        total = np.zeros_like(omega)
        for batch in batches:
            for part in by_bytes(batch, text):
                b = read_batch(part.column(text).to_pylist(), terms)
                total += gram_product(b.places // PASSAGE, b.terms, weights, omega)
        yield rows_of(total)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(terms), columns))
        for batch in batches:
            if batch.num_rows:
                products = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, columns)
                held, sums = sums_by(batch.column(0).to_numpy(), products.astype(np.float64))
                total[held] += sums
        yield rows_of(total.astype(np.float32))

    omega = random_matrix(len(terms), columns)
    chunks = [ids for _, ids in block.chunks()]
    own = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
    product = gram_product(own, np.concatenate(chunks), weights, omega)
    products = docs.select(text).mapInArrow(multiply, schema).repartition("term").mapInArrow(add_up, schema)
    for term, row in products.toLocalIterator():
        product[term] += np.frombuffer(row, np.float32)
    values, vectors = np.linalg.eigh((omega.T @ product).astype(np.float64))
    kept = values > values.max() * 1e-7
    half = product @ (vectors[:, kept] / np.sqrt(values[kept]))
    return np.linalg.svd(half, full_matrices=False)[0][:, :DIMENSIONS].astype(np.float32)


def common_words(item: list[bytes], passage: list[bytes]) -> int:
    """Length of the longest common subsequence, one machine operation per row of its table."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    rows = full
    for word in passage:
        if at := places.get(word):
            same = rows & at
            rows = ((rows + same) | (rows - same)) & full
    return len(item) - rows.bit_count()


def verify(item: list[bytes], passage: list[bytes]) -> tuple[float, bool, bool]:
    """Covered share of the item, whether its last words are there, and whether that makes a leak."""
    share = common_words(item, passage) / len(item)
    answer = item[-ANSWER_WORDS:]
    answered = share >= PARAPHRASED and common_words(answer, passage) == len(answer)
    return share, answered, share >= COPIED or answered


@dataclass
class LatentSearch:
    """What tasks need to search one block of items."""

    block: Benchmark
    weights: np.ndarray
    vectors: np.ndarray
    owners: np.ndarray
    queries: np.ndarray
    least: float

    def near(self, batch: Batch) -> Iterator[tuple[int, int, float]]:
        """(first place, item, cosine) of passages and the items they may hold."""
        telling = self.weights[batch.terms] > 0
        places, terms = batch.places[telling], batch.terms[telling]
        if not len(places):
            return
        steps, span = places // STEP, PASSAGE // STEP
        n = int(steps[-1]) + 1
        weight = np.bincount(steps, self.weights[terms] ** 2, n + span)
        held = np.cumsum(np.concatenate([[0.0], weight]))
        heavy = np.flatnonzero(held[span : n + span] - held[:n] >= self.least)
        for first in range(0, len(heavy), 1024):
            chosen = heavy[first : first + 1024]
            used = np.unique(chosen[:, None] + np.arange(span))
            a, b = np.searchsorted(steps, used), np.searchsorted(steps, used, side="right")
            sums = np.zeros((len(used) + 1, self.vectors.shape[1]), np.float32)
            full = np.flatnonzero(b > a)
            sizes = (b - a)[full]
            firsts = np.cumsum(sizes) - sizes
            at = np.repeat(a[full] - firsts, sizes) + np.arange(sizes.sum())
            sums[full] = np.add.reduceat(self.vectors[terms[at]], firsts)
            z = sums[np.searchsorted(used, chosen[:, None] + np.arange(span))].sum(axis=1)
            cosine = (z @ self.queries.T) / np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-9)
            for row, query in zip(*np.nonzero(cosine >= MIN_COSINE)):
                yield int(chosen[row]) * STEP, int(self.owners[query]), float(cosine[row, query])

    def leaks(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, float, bool]]:
        """(text, item, cosine, covered share, answered) for each item that a text holds."""
        batch = read_batch(texts, self.block.terms)
        shift = -(-(PASSAGE + STEP) // STEP) * STEP
        # The first place of every document, to tell which one a passage lies in.
        firsts = batch.starts + np.arange(1, len(batch.starts) + 1) * shift
        ends = [*(batch.starts[1:] - 1).tolist(), len(batch.words)]
        best: dict[tuple[int, int], tuple[float, float, bool]] = {}
        done: set[tuple[int, int, int]] = set()
        for place, item, cosine in self.near(batch):
            document = int(np.searchsorted(firsts, place + PASSAGE - 1, side="right")) - 1
            words = self.block.items[item]
            reach = max(len(words), PASSAGE)
            at = place - (document + 1) * shift
            # Passages next to each other are verified together.
            if (document, item, at // reach) in done:
                continue
            done.add((document, item, at // reach))
            first = max(at // reach * reach - reach, int(batch.starts[document]))
            passage = batch.words[first : min(first + 4 * reach, ends[document])]
            share, answered, leaked = verify(words, passage)
            if leaked and share > best.get((document, item), (0, 0, False))[1]:
                best[document, item] = cosine, share, answered
        for (document, item), found in best.items():
            yield document, self.block.ids[item], *found


def fit_search(docs: DataFrame, block: Benchmark, text: str) -> LatentSearch:
    """Word weights, latent space and the items' places in it."""
    counts, passages = word_counts(docs, block, text)
    chunks = block.chunks()
    weights = word_weights(counts, passages, [ids for _, ids in chunks])
    vectors = latent_basis(docs, block, weights, text) * weights[:, None]
    queries = np.stack([vectors[ids].sum(axis=0) for _, ids in chunks])
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    least = MIN_WEIGHT * min(float((weights[ids] ** 2).sum()) for _, ids in chunks)
    return LatentSearch(block, weights, vectors, np.array([i for i, _ in chunks]), queries, least)


def short_items_in(text: str, short: dict[bytes, dict[tuple[bytes, ...], list]]) -> Iterator:
    """The ids of short items that a text holds word for word; ``short`` has them by first word."""
    words, found = words_of(text), set()
    for at, word in enumerate(words):
        for item in short.get(word, ()):
            if item not in found and tuple(words[at : at + len(item)]) == item:
                found.add(item)
                yield from short[word][item]


def blocks_of(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Ids and words of the benchmark's items, a bounded number at a time."""
    rows = ((r[0], words_of(r[1] or "")) for r in benchmark.select(item, text).toLocalIterator())
    with_words = (r for r in rows if r[1])
    while block := list(islice(with_words, ITEMS_AT_ONCE)):
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per document and benchmark item that it holds."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = rows.schema["key"].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = f"key {kinds[0]}, item {kinds[1]}, cosine double, covered double, answered boolean"
    item_type = to_arrow_type(benchmark.schema[item].dataType)

    def search(leaks: Callable[[list[str | None]], Iterator[tuple]]) -> DataFrame:
        """The rows that ``leaks`` gives for a list of texts, each with its text's key."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in by_bytes(batch, "text"):
                    found = [*zip(*leaks(part.column("text").to_pylist()))] or [()] * 5
                    yield pa.record_batch({
                        "key": part.column("key").take(pa.array(found[0], pa.int64())),
                        "item": pa.array(found[1], item_type),
                        "cosine": pa.array(found[2], pa.float64()),
                        "covered": pa.array(found[3], pa.float64()),
                        "answered": pa.array(found[4], pa.bool_()),
                    })

        return rows.mapInArrow(run, schema)

    def searched(block: list[tuple[object, list[bytes]]]) -> Iterator[DataFrame]:
        long = [r for r in block if len(r[1]) >= MIN_WORDS]
        if long:
            yield search(fit_search(rows, Benchmark(*map(list, zip(*long))), "text").leaks)
        short: dict[bytes, dict[tuple[bytes, ...], list]] = {}
        for name, words in block:
            if len(words) < MIN_WORDS:
                short.setdefault(words[0], {}).setdefault(tuple(words), []).append(name)
        if short:
            yield search(lambda texts: ((i, name, 1.0, 1.0, True) for i, t in enumerate(texts) for name in short_items_in(t or "", short)))

    empty = docs.sparkSession.createDataFrame([], schema)
    found = (df for block in blocks_of(benchmark, item, text) for df in searched(block))
    return reduce(DataFrame.union, found, empty).withColumnsRenamed({"item": item, "key": key})


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items held by any document."""
    return find_leaks(read_landed(spark, source_dir, "documents"), read_landed(spark, source_dir, "benchmark"))
