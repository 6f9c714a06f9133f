"""Language identification by a convolutional network over bytes.

Texts are lower-cased, everything but letters becomes a space, and the UTF-8 bytes
are cut into windows of fixed length that together cover the whole text. Filters
of several widths slide over each window, the highest response of every filter is
kept, and a softmax over these gives the languages. A text's score for a language
is the mean of its windows', weighted by their letters.

The network is trained in NumPy on the driver, on a sample of windows whose number
per language is a parameter. They are drawn from all places of all labelled texts. The
network is small enough (about a hundred kilobytes) to travel with every task.

Defined results for odd input: a text that is null or has no letter gets the
language ``und`` with score 0; rows without a label are not learned from; repeated
rows are judged one by one; with no labelled text at all, every text is ``und``; columns
that already have the names of the results are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.token_counts import by_bytes
from tessera.sources.landed import read_landed

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
TRAIN_PER_LANGUAGE = 3000
EPOCHS = 6
BATCH = 64
UNKNOWN = "und"

NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass
class ByteNetwork:
    """Weights: byte embeddings, a filter bank per width, and the softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray


def letters_of(text: str) -> bytes:
    """The text's lower-case letters as UTF-8, with one space for whatever stands between.

    Signs such as fractions count as letters for the pattern, but a text of them alone has none.
    """
    words = NOT_LETTERS.sub(" ", text.lower()).strip()
    return words.encode() if any(map(str.isalpha, words)) else b""


def windows_of(data: bytes, length: int = WINDOW) -> np.ndarray:
    """Fixed-length windows that cover all bytes; the last is padded with zeros."""
    rows = max(1, -(-len(data) // length))
    return np.frombuffer(data.ljust(rows * length, b"\0"), np.uint8).reshape(rows, length)


def new_network(languages: list[str], seed: int = 7) -> ByteNetwork:
    """Small random weights."""
    rng = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(np.prod(shape[:-1]))).astype(np.float32)

    return ByteNetwork(
        languages,
        rng.standard_normal((256, EMBEDDING)).astype(np.float32) / 2,
        [draw(w, EMBEDDING, FILTERS) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        draw(len(WIDTHS) * FILTERS, len(languages)),
        np.zeros(len(languages), np.float32),
    )


def responses(embedding: np.ndarray, bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Responses of a filter bank at every place: one table look-up per byte under a filter, summed."""
    span = windows.shape[1] - len(bank) + 1
    total = (embedding @ bank[0])[windows[:, :span]]
    for k in range(1, len(bank)):
        total += (embedding @ bank[k])[windows[:, k : k + span]]
    return total


def class_shares(net: ByteNetwork, windows: np.ndarray) -> np.ndarray:
    """The softmax output for each window."""
    best = [responses(net.embedding, bank, windows).max(axis=1) + bias for bank, bias in zip(net.filters, net.biases)]
    return softmax(np.maximum(np.concatenate(best, axis=1), 0) @ net.out + net.out_bias)


def pooled(net: ByteNetwork, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Highest response of every filter per window, and where it was."""
    best, places = [], []
    for bank, bias in zip(net.filters, net.biases):
        response = responses(net.embedding, bank, windows)
        place = response.argmax(axis=1)
        best.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0] + bias)
        places.append(place)
    return np.concatenate(best, axis=1), places


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = EPOCHS, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """A network fitted by Adam on windows of the texts, each with its text's label."""
    languages = sorted(set(labels))
    net = new_network(languages, seed)
    parts = [windows_of(letters_of(t)) for t in texts]
    x = np.concatenate(parts)
    y = np.repeat([languages.index(label) for label in labels], [len(p) for p in parts])
    weights = [net.embedding, *net.filters, *net.biases, net.out, net.out_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rng, step = np.random.default_rng(seed), 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), BATCH):
            rows = order[at : at + BATCH]
            step += 1
            for w, g, m, v in zip(weights, gradients(net, x[rows], y[rows]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return net


def gradients(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the cross-entropy, in the order embedding, filters, biases, out, out_bias."""
    features, places = pooled(net, windows)
    hidden = np.maximum(features, 0)
    error = softmax(hidden @ net.out + net.out_bias)
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    back = (error @ net.out.T) * (features > 0)
    embedding = np.zeros_like(net.embedding)
    filters, biases = [], []
    for i, (bank, place) in enumerate(zip(net.filters, places)):
        g = back[:, i * FILTERS : (i + 1) * FILTERS]
        biases.append(g.sum(axis=0))
        # Only the bytes under a filter's highest response carry its gradient.
        own = np.zeros_like(bank)
        for k in range(len(bank)):
            under = np.take_along_axis(windows, place + k, axis=1)
            own[k] = np.einsum("bfe,bf->ef", net.embedding[under], g)
            np.add.at(embedding, under, g[:, :, None] * bank[k].T[None])
        filters.append(own)
    return [embedding, *filters, *biases, hidden.T @ error, error.sum(axis=0)]


def predict(net: ByteNetwork, texts: list[str | None], rows_at_once: int = 64) -> tuple[list[str], list[float]]:
    """Language and score of each text, from all of its windows."""
    data = [letters_of(t or "") for t in texts]
    known = [i for i, d in enumerate(data) if d]
    languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    if not known or not net.languages:
        return languages, scores
    parts = [windows_of(data[i]) for i in known]
    x = np.concatenate(parts)
    shares = np.concatenate([
        class_shares(net, x[a : a + rows_at_once]) for a in range(0, len(x), rows_at_once)
    ])
    starts = np.cumsum([0, *(len(p) for p in parts[:-1])])
    weight = (x > 32).sum(axis=1, keepdims=True).astype(np.float64)
    share = np.add.reduceat(shares * weight, starts) / np.add.reduceat(weight, starts)
    for i, row in zip(known, share):
        languages[i], scores[i] = net.languages[int(row.argmax())], float(row.max())
    return languages, scores


def training_sample(labelled: DataFrame, key: str, text: str, language: str, per_language: int) -> DataFrame:
    """About ``per_language`` windows of each language, drawn by hashes from all windows of all texts."""
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"),
        F.ceil(F.length(text) / WINDOW).alias("windows"),
    )
    sizes = rows.groupBy("language").agg(F.sum("windows").alias("all_windows"))

    def drawn(window: Column) -> Column:
        place = F.pmod(F.xxhash64("key", window), F.lit(1 << 30)) / float(1 << 30)
        return place * F.col("all_windows") < per_language

    numbers = F.filter(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("windows") - 1, F.lit(0))), drawn)
    # One row per language.
    chosen = rows.join(F.broadcast(sizes), "language").select("language", "text", F.explode(numbers).alias("window"))
    start = (F.col("window") * WINDOW + 1).cast("int")
    return chosen.select(F.substring("text", start, F.lit(WINDOW)).alias("text"), "language")


def fit_languages(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", per_language: int = TRAIN_PER_LANGUAGE
) -> ByteNetwork:
    """A network trained on a bounded sample of the windows of labelled texts."""
    rows = sorted(training_sample(labelled, key, text, language, per_language).collect())
    rows = [r for r in rows if letters_of(r[0])]
    if not rows:
        return new_network([])
    return train([r[0] for r in rows], [r[1] for r in rows])


def identify(docs: DataFrame, net: ByteNetwork, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the language of each text and its score."""
    docs = docs.drop(language, score)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, text):
                languages, scores = predict(net, part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    [*part.schema.names, language, score],
                )

    fields = [*docs.schema.fields, T.StructField(language, T.StringType()), T.StructField(score, T.DoubleType())]
    return docs.mapInArrow(judge, T.StructType(fields))


def held_out(key: str = "doc_id") -> Column:
    """The fifth of all documents that is never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def identify_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_landed(spark, source_dir, "documents")
    net = fit_languages(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), net).drop("text")
