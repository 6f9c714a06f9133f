"""A hidden Markov language model of whole texts.

Texts are sequences of words, each ended by one end token. The model walks through a
few latent states and draws a word in each:

1. Words are counted over all training texts, in a table that grows with them.
2. The most frequent words have emission weights of their own. All others share those
   of one of ``SHARED`` spelling classes, and inside its class a word is as likely as
   its count says. The model's size is therefore fixed, and no word is left out.
3. Baum-Welch: in every iteration, tasks add up the expected uses of states for all
   training texts, Spark sums them by word, and the driver takes the new weights.
   Training reads texts in windows; how a text begins and how a window begins are
   weighted apart.
4. Scoring is the exact likelihood of the whole text. The scaled forward recursion
   runs over blocks of a long text at once, from every state, and then links them.

Counts of words outside the model come from a join with the count table, so nothing
that grows with the corpus is sent to the tasks.

Defined results for odd input: null and empty texts consist of the end token alone;
repeated rows are scored one by one; without training texts all words are unknown and
the model's states are alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.token_counts import by_bytes
from tessera.sources.landed import read_landed

STATES = 8
ITERATIONS = 6
SHARED = 1 << 12
SYMBOLS = 1 << 16
# Longer words never have emission weights of their own.
LONGEST_OWN = 64
# How many words of the whole corpus' distribution each state is taken to have drawn.
PRIOR_WORDS = 2000.0
WINDOW = 256
BLOCK = 1024
# The forward recursion rescales after so many words.
RESCALE = 8
TEXT_BYTES = 4 << 20
WORDS_AT_ONCE = 1 << 19
WORDS_PER_TASK = 1 << 22
DISTINCT_AT_ONCE = 1 << 20

# The token after the last word; no word is empty.
END = b""
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def tokens_of(texts: list[bytes | None]) -> list[bytes]:
    """The tokens of all texts end to end."""
    tokens: list[bytes] = []
    for text in texts:
        tokens += (text or b"").translate(LOWER).split()
        tokens.append(END)
    return tokens


def spelling_class(word: bytes) -> int:
    """Words with the same last letters and about the same length share a class."""
    return crc32(word[-3:], len(word) // 4) % SHARED


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``(word, shared, n)``: how often each token occurs in all texts, and its class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch({
                "word": pa.array(seen.keys(), pa.binary()),
                "shared": pa.array(map(spelling_class, seen), pa.int32()),
                "n": pa.array(seen.values(), pa.int64()),
            })

        for batch in batches:
            for part in by_bytes(batch, "text", TEXT_BYTES):
                seen.update(tokens_of(part.column("text").to_pylist()))
                if len(seen) > DISTINCT_AT_ONCE:
                    yield rows()
                    seen.clear()
        yield rows()

    texts = docs.select(F.col(text).cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "word binary, shared int, n long")
    return counted.groupBy("word", "shared").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Symbols of the model. Classes come first, then the end token and frequent words."""

    symbols: dict[bytes, int]
    counts: np.ndarray
    # For a class, log10 of what counts inside it are divided by; 0 for other symbols.
    spread: np.ndarray
    prior: np.ndarray
    tokens: int
    distinct: int

    def encode(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of each token, and the places of tokens that share theirs."""
        ids = np.fromiter(map(self.symbols.get, tokens, repeat(-1)), np.int32, len(tokens))
        rare = np.flatnonzero(ids < 0)
        ids[rare] = [spelling_class(tokens[i]) for i in rare.tolist()]
        return ids.astype(np.uint16), rare


def read_vocabulary(words: DataFrame) -> Vocabulary:
    """The model's symbols from the count table."""
    frequent = (
        words.where((F.col("word") != F.lit(bytearray(END))) & (F.length("word") <= LONGEST_OWN))
        .orderBy(F.desc("n"), "word")
        .limit(SYMBOLS - SHARED - 1)
        .collect()
    )
    mass, kinds = np.zeros(SYMBOLS, np.int64), np.zeros(SYMBOLS, np.int64)
    for shared, n, distinct in words.groupBy("shared").agg(F.sum("n"), F.count("*")).collect():
        mass[shared], kinds[shared] = n, distinct
    tokens, distinct = int(mass.sum()), int(kinds.sum())
    ends = words.where(F.col("word") == F.lit(bytearray(END))).collect()
    symbols = {END: SHARED}
    for word, shared, n in [*((bytes(r.word), r.shared, r.n) for r in frequent), *((END, r.shared, r.n) for r in ends)]:
        at = symbols.setdefault(word, len(symbols) + SHARED)
        mass[at], kinds[at] = n, 0
        mass[shared] -= n
        kinds[shared] -= 1
    weights = mass + kinds + 1.0
    weights[len(symbols) + SHARED :] = 0
    spread = np.where(np.arange(SYMBOLS) < SHARED, np.log10(np.maximum(weights, 1)), 0)
    return Vocabulary(symbols, mass, spread, weights / weights.sum(), tokens, distinct)


@dataclass
class MarkovModel:
    """Weights of the states: at a text's and at a window's begin, between words, and per symbol."""

    vocabulary: Vocabulary
    words: DataFrame
    starts: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def first_weights(prior: np.ndarray, states: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States that tend to stay and differ at random in the words that they prefer."""
    draw = np.random.default_rng(7)
    emits = prior[:, None] * draw.gamma(0.7, size=(len(prior), states))
    moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return np.full((2, states), 1 / states), moves, emits / emits.sum(axis=0)


def windows_of(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First token, length and kind (0: begin of a text) of windows, longest first."""
    begins = np.concatenate([[0], ends[:-1]])
    parts = -(-(ends - begins) // WINDOW)
    text = np.repeat(np.arange(len(ends)), parts)
    part = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    first = begins[text] + part * WINDOW
    length = np.minimum(WINDOW, ends[text] - first)
    order = np.argsort(-length, kind="stable")
    return first[order], length[order], (part[order] > 0).astype(int)


def expected_uses(
    symbols: np.ndarray, ends: np.ndarray, starts: np.ndarray, moves: np.ndarray, emits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected uses of begins, moves and symbols by state, over texts end to end."""
    starts, moves, emits = (w.astype(np.float32) for w in (starts, moves, emits))
    states = len(moves)
    first, length, kind = windows_of(ends)
    active = np.searchsorted(-length, -np.arange(length.max()), side="left")
    begin = starts[kind]
    seen, drawn, state = [], [], begin
    for t, n in enumerate(active):
        draw = emits.take(symbols.take(first[:n] + t), axis=0)
        state = (state[:n] @ moves) * draw
        scale = 1 / (state @ np.ones((states, 1), np.float32))
        state *= scale
        draw *= scale
        seen.append(state)
        drawn.append(draw)
    used_moves, used_starts = np.zeros((states, states)), np.zeros((2, states))
    uses = np.empty((len(symbols), states), np.float32)
    after = np.ones((len(first), states), np.float32)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        uses[first[:n] + t] = seen[t] * after[:n]
        onward = drawn[t] * after[:n]
        before = seen[t - 1][:n] if t else begin
        used_moves += before.T @ onward
        after[:n] = onward @ moves.T
    begun = begin * after
    for k in (0, 1):
        used_starts[k] = begun[kind == k].sum(axis=0)
    used = np.stack([np.bincount(symbols, uses[:, s], SYMBOLS) for s in range(states)], axis=1)
    return used_starts, used_moves * moves, used


def train_step(coded: DataFrame, vocabulary: Vocabulary, weights: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """One iteration of Baum-Welch over all coded texts."""
    states = len(weights[1])
    names = [f"s{i}" for i in range(states)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows after the symbols' hold the moves and the begins.
        total = np.zeros((SYMBOLS + states + 2, states))

        def add(held: list[np.ndarray]) -> None:
            ends = np.cumsum([len(h) for h in held])
            begun, moved, used = expected_uses(np.concatenate(held), ends, *weights)
            total[:SYMBOLS] += used
            total[SYMBOLS:] += np.concatenate([moved, begun])

        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for coded_text in batch.column("symbols"):
                held.append(np.frombuffer(coded_text.as_buffer(), np.uint16))
                size += len(held[-1])
                if size >= WORDS_AT_ONCE:
                    add(held)
                    held, size = [], 0
        if held:
            add(held)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch({"symbol": pa.array(used, pa.int32())} | {c: total[used, i] for i, c in enumerate(names)})

    schema = ", ".join(["symbol int", *(f"{c} double" for c in names)])
    sums = coded.mapInArrow(expect, schema).groupBy("symbol").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
    total = np.zeros((SYMBOLS + states + 2, states))
    total[sums["symbol"].to_numpy()] = np.stack([sums[c].to_numpy() for c in names], axis=1)
    emits = total[:SYMBOLS] + PRIOR_WORDS * vocabulary.prior[:, None]
    moves, starts = total[SYMBOLS:-2] + 1, total[-2:] + 1
    return starts / starts.sum(axis=1, keepdims=True), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0)


def fit_model(docs: DataFrame, text: str = "text", states: int = STATES, iterations: int = ITERATIONS) -> MarkovModel:
    """Trains a model on all texts of ``docs``."""
    words = stored(count_words(docs, text), "word-counts")
    vocabulary = read_vocabulary(words)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", TEXT_BYTES):
                symbols, _ = vocabulary.encode(tokens_of(part.column("text").to_pylist()))
                ends = np.flatnonzero(symbols == SHARED) + 1
                yield pa.record_batch({"symbols": pa.array([s.tobytes() for s in np.split(symbols, ends[:-1])], pa.binary())})

    weights = first_weights(vocabulary.prior, states)
    if vocabulary.tokens:
        texts = docs.select(F.col(text).cast("binary").alias("text"))
        coded = stored(texts.mapInArrow(code, "symbols binary"), "coded-texts")
        # Each task returns weights for the whole model, so it has to be worth that.
        coded = coded.coalesce(max(vocabulary.tokens // WORDS_PER_TASK, docs.sparkSession.sparkContext.defaultParallelism))
        for _ in range(iterations):
            weights = train_step(coded, vocabulary, weights)
    return MarkovModel(vocabulary, words, *weights)


def log_likelihoods(
    symbols: np.ndarray, ends: np.ndarray, starts: np.ndarray, moves: np.ndarray, emits: np.ndarray
) -> np.ndarray:
    """Natural logarithm of the probability of each of the texts that lie end to end.

    The first block of a text is read from its begin. Later blocks are read from every
    state, and then weighted by how likely the block before ends there.
    """
    states = len(moves)
    begins = np.concatenate([[0], ends[:-1]])
    blocks = -(-(ends - begins) // BLOCK)
    # Rows of the recursion: one for a first block, one per state for each later one.
    rows = 1 + (blocks - 1) * states
    text = np.repeat(np.arange(len(ends)), rows)
    row = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
    first = begins[text] + -(-row // states) * BLOCK
    length = np.minimum(BLOCK, ends[text] - first)
    state = np.where(row[:, None] == 0, starts[0], np.eye(states)[(row - 1) % states])
    logs = np.zeros(len(text))
    order = np.argsort(-length, kind="stable")
    state, at = state[order], first[order]
    active = np.searchsorted(-length[order], -np.arange(length.max()), side="left")
    for t, n in enumerate(active):
        state[:n] = (state[:n] @ moves) * emits[symbols[at[:n] + t]]
        if t % RESCALE == RESCALE - 1:
            scale = state[:n].sum(axis=1)
            logs[order[:n]] += np.log(scale)
            state[:n] /= scale[:, None]
    last = np.empty_like(state)
    last[order] = state
    heads = np.cumsum(rows) - rows
    result, ended = logs[heads].copy(), last[heads]
    for block in range(1, int(blocks.max())):
        longer = np.flatnonzero(blocks > block)
        reads = heads[longer, None] + 1 + (block - 1) * states + np.arange(states)
        top = logs[reads].max(axis=1, keepdims=True)
        total = ended[longer].sum(axis=1, keepdims=True)
        share = ended[longer] / total * np.exp(logs[reads] - top)
        ended[longer] = np.einsum("ts,tsk->tk", share, last[reads])
        result[longer] += (np.log(total) + top)[:, 0]
    return result + np.log(ended.sum(axis=1))


READ_SCHEMA = (
    "n_tokens long, n_frequent long, counts double, score double, rare array<struct<word:binary,tf:int>>"
)


def score_texts(docs: DataFrame, model: MarkovModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` and the probability of each whole text.

    ``n_known`` tokens occur in the training texts. ``base_score`` is what the words'
    counts alone say, ``score`` what the model says, both as log10 of a probability.
    """
    vocabulary, weights = model.vocabulary, (model.starts, model.moves, model.emits)
    logs = np.log10(vocabulary.counts + 1.0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", TEXT_BYTES):
                tokens = tokens_of(part.column("text").to_pylist())
                symbols, rare = vocabulary.encode(tokens)
                ends = np.flatnonzero(symbols == SHARED) + 1
                begins = np.concatenate([[0], ends[:-1]])
                own = symbols >= SHARED
                owner = np.searchsorted(ends, rare, side="right")
                found = Counter(zip(owner.tolist(), map(tokens.__getitem__, rare.tolist())))
                held = sorted(found.items(), key=lambda item: item[0][0])
                sizes = np.bincount([i for (i, _), _ in held], minlength=len(ends)) if held else np.zeros(len(ends), int)
                entries = pa.StructArray.from_arrays(
                    [pa.array([w for (_, w), _ in held], pa.binary()), pa.array([n for _, n in held], pa.int32())],
                    ["word", "tf"],
                )
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                score = log_likelihoods(symbols, ends, *weights) / np.log(10)
                yield pa.record_batch({
                    "kept": part.column("kept"),
                    "n_tokens": pa.array(ends - begins, pa.int64()),
                    "n_frequent": pa.array(np.add.reduceat((own & (vocabulary.counts[symbols] > 0)).astype(np.int64), begins)),
                    "counts": np.add.reduceat(np.where(own, logs[symbols], 0), begins),
                    "score": score - np.add.reduceat(vocabulary.spread[symbols], begins),
                    "rare": pa.ListArray.from_arrays(offsets, entries),
                })

    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["kept"].dataType.simpleString()
    # Once written, a row keeps its number, also when a task is repeated.
    scored = stored(
        rows.mapInArrow(read, f"kept {kind}, {READ_SCHEMA}").withColumn("row", F.monotonically_increasing_id()),
        "scored-texts",
    )
    rare = (
        scored.select("row", F.explode("rare").alias("r"))
        .select("row", "r.word", "r.tf")
        .join(model.words.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.sum("tf").alias("n_rare"), F.sum(F.col("tf") * F.log10(F.col("n") + 1)).alias("rare_counts"))
    )
    rare_counts = F.coalesce("rare_counts", F.lit(0.0))
    whole = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return scored.join(rare, "row", "left").select(
        "kept.*",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("counts") + rare_counts - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + rare_counts).alias("score"),
    )


# Texts whose id leaves this remainder are held out of training.
FOLDS, HELD_OUT = 7, 2


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likelihood of all documents under a model trained on those that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT
    docs = read_landed(spark, source_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, fit_model(docs.where(~F.col("held_out"))), ("doc_id", "held_out"))
