"""Best-fit packing of documents into training sequences by linear grouping.

Texts become runs of token ids; only runs longer than a sequence are cut. How
many pieces there are of each length is a table of at most ``size`` rows,
whatever the data. The packing is solved on that table:

1. Large lengths are split into groups of equal cardinality and rounded up to the
   largest of their group, which leaves few sizes.
2. Configurations of these sizes are chosen, the fullest first, each used as often
   as pieces last.
3. The actual pieces take the places of the rounded ones.
4. Small pieces go to the sequence with the least room that still fits them.

The solution says, for ranges of the n-th piece of a length, where they go. Pieces
are numbered within their length in many cells, so a length that a third of all
pieces have is still numbered in parallel.

Defined results for odd input: a null or empty text is a document of the end token
only; repeated rows are packed each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.token_counts import TOKENIZER, by_bytes
from tessera.llm.tokenizer_files import load_encoder
from tessera.sources.landed import read_landed

SEQUENCE = 1024
END_TOKEN = 2
GROUPS = 1024
# Pieces up to this part of a sequence are small.
SMALL = 1 / 4
CELLS = 32

Span = tuple[int, int, int, int, int]
SPANS = "length long, first long, last long, sequence_base long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's ids and end token as pieces of at most ``size`` ids.

    When a text is cut, its first piece takes what does not fill a sequence.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                rows, numbers, starts, lengths, sums = [], [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = np.append(encode(text), END_TOKEN).astype("<u4")
                    ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                    for piece, end in enumerate(ends):
                        start = max(end - size, 0) if piece else 0
                        rows.append(row)
                        numbers.append(piece)
                        starts.append(start)
                        lengths.append(end - start)
                        sums.append(zlib.crc32(ids[start:end].tobytes()))
                yield pa.record_batch({
                    "key": part.column("key").take(pa.array(rows, pa.int64())),
                    "piece": pa.array(numbers, pa.int32()),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array(lengths, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                })

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("key", key)


def equal_groups(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Lengths from large to small in groups of equal cardinality: runs ``[length, first, last]``."""
    total = sum(counts.values())
    each = max(1, -(-total // groups))
    out: list[list[list[int]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        first = 0
        while first < counts[length]:
            if not room:
                out.append([])
                room = each
            n = min(room, counts[length] - first)
            out[-1].append([length, first, first + n])
            first += n
            room -= n
    return out


def fullest(sizes: list[int], left: list[int], size: int) -> Counter[int]:
    """The fullest configuration with the largest size left: how many of each group.

    ``best[room]`` is the last group added to reach exactly ``room``.
    """
    lead = next(g for g, n in enumerate(left) if n)
    room = size - sizes[lead]
    best: list[int | None] = [None] * (room + 1)
    reached = [True] + [False] * room
    for g in range(lead, len(sizes)):
        copies = min(left[g] - (g == lead), room // sizes[g])
        uses = [0] * (room + 1)
        for total in range(sizes[g], room + 1):
            before = total - sizes[g]
            if not reached[total] and reached[before] and uses[before] < copies:
                reached[total], best[total], uses[total] = True, g, uses[before] + 1
    total = max(t for t in range(room + 1) if reached[t])
    chosen = Counter([lead])
    while total:
        chosen[best[total]] += 1
        total -= sizes[best[total]]
    return chosen


class Sequences:
    """Runs of sequences with equal room, and where pieces were put."""

    def __init__(self, size: int):
        self.size, self.count = size, 0
        self.spans: list[Span] = []
        self.by_room: dict[int, list[tuple[int, int]]] = {}

    def keep(self, first: int, last: int, room: int) -> None:
        if last > first:
            self.by_room.setdefault(room, []).append((first, last))

    def put(self, length: int, piece: int, first: int, last: int, room: int) -> None:
        """One piece of ``length`` into each sequence of a run, from the piece-th on."""
        self.spans.append((length, piece, piece + last - first, first, self.size - room))

    def open(self, n: int) -> tuple[int, int]:
        self.count += n
        return self.count - n, self.count


def pack_large(counts: dict[int, int], sequences: Sequences, groups: int) -> None:
    """Steps 1 to 3: configurations of rounded sizes, filled with the actual pieces."""
    runs = equal_groups(counts, groups)
    sizes, left = [g[0][0] for g in runs], [sum(b - a for _, a, b in g) for g in runs]
    while any(left):
        chosen = fullest(sizes, left, sequences.size)
        times = min(left[g] // n for g, n in chosen.items())
        first, last = sequences.open(times)
        segments = [(first, last, sequences.size)]
        for g in chosen.elements():
            left[g] -= times
            filled = []
            for a, b, room in segments:
                while a < b:
                    run = runs[g][0]
                    n = min(b - a, run[2] - run[1])
                    sequences.put(run[0], run[1], a, a + n, room)
                    filled.append((a, a + n, room - run[0]))
                    a, run[1] = a + n, run[1] + n
                    if run[1] == run[2]:
                        runs[g].pop(0)
            segments = filled
        for a, b, room in segments:
            sequences.keep(a, b, room)


def pack_small(counts: dict[int, int], sequences: Sequences) -> None:
    """Step 4: small pieces, large to small, each to the least room that fits it."""
    for length in sorted(counts, reverse=True):
        piece, total = 0, counts[length]
        while piece < total:
            room = min((r for r, runs in sequences.by_room.items() if r >= length and runs), default=None)
            if room is None:
                room = sequences.size
                sequences.keep(*sequences.open(-(-(total - piece) // (room // length))), room)
            a, b = sequences.by_room[room].pop()
            fit = room // length
            full = min(b - a, (total - piece) // fit)
            if full:
                for k in range(fit):
                    sequences.put(length, piece, a, a + full, room - k * length)
                    piece += full
                sequences.keep(a, a + full, room - fit * length)
                sequences.keep(a + full, b, room)
            else:
                rest = total - piece
                for k in range(rest):
                    sequences.put(length, piece + k, a, a + 1, room - k * length)
                piece = total
                sequences.keep(a, a + 1, room - rest * length)
                sequences.keep(a + 1, b, room)


def plan_packing(counts: dict[int, int], size: int = SEQUENCE, groups: int = GROUPS) -> list[Span]:
    """Where pieces go: ``(length, first, last, sequence_base, offset)`` per range of the n-th piece of a length."""
    sequences = Sequences(size)
    pack_large({k: n for k, n in counts.items() if k > size * SMALL}, sequences, groups)
    pack_small({k: n for k, n in counts.items() if k <= size * SMALL}, sequences)
    return sequences.spans


def pack(pieces: DataFrame, key: str = "doc_id", size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. They are read three times, so pass a stored table."""
    cell = F.pmod(F.xxhash64(key, "piece"), F.lit(CELLS))
    cells = pieces.groupBy("length", cell.alias("_cell")).agg(F.count("*").alias("_n"))
    counts = {r[0]: r[1] for r in cells.groupBy("length").agg(F.sum("_n")).collect()}
    before = Window.partitionBy("length").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("length", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    spans = pieces.sparkSession.createDataFrame(plan_packing(counts, size), SPANS)
    in_cell = Window.partitionBy("length", "_cell").orderBy(key, "piece", "start", "ids_crc32")
    # Both tables are bounded by the sequence length, not by the data.
    numbered = (
        pieces.withColumn("_cell", cell)
        .withColumn("_nth", F.row_number().over(in_cell) - 1)
        .join(F.broadcast(starts), ["length", "_cell"])
        .withColumn("_nth", F.col("_nth") + F.col("_start"))
    )
    return (
        numbered.join(F.broadcast(spans), "length")
        .where("_nth >= first AND _nth < last")
        .select(*pieces.columns, (F.col("sequence_base") + F.col("_nth") - F.col("first")).alias("sequence_id"), "offset")
    )


def pack_texts(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """All texts as pieces with their place in a sequence."""
    return pack(stored(token_pieces(docs, tokenizer, size), "pieces"), size=size)


def pack_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_texts(read_landed(spark, source_dir, "documents"), tokenizer)
