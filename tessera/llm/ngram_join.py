"""Near-duplicate documents by a Jaccard join of word n-grams with adaptive prefixes.

Two documents link when their sets of five-word shingles overlap by three quarters or
more. All shingles stand in one global order, rare ones first. Documents that link
must then share a shingle among the first few of each, their prefixes; and if the
prefixes are longer by some number of shingles, they must share that many more. Each
document picks its own length by the candidates it expects: one with common shingles
in its prefix takes a longer one and demands more matches.

The steps, none of which lists the pairs of a group of copies:

1. Documents with equal sets become one node.
2. Prefixes are indexed by shingle, and shingles of one node alone are dropped.
3. Every node is compared with one other that it shares much with. This joins most
   groups of near copies into components, by one link per copy. It is done twice,
   with different partners, and again while many pairs remain and it settles them.
   Nodes that share too little with all others together to link with any are done.
4. Nodes that share enough of their prefixes and are still apart are compared. All
   links missed by step 3 either lie inside a component or are found here.

A shingle that very many documents hold is never gathered in one task: counts and
minima are combined before the shuffle, and its pairs are listed in cells of bounded
size.

How common a shingle is only decides the order, so an estimate is enough: tasks
report shingles that repeat within a block of documents. A bounded number of the most
common ones travels to the tasks; the result does not depend on it.

Defined results for odd input: texts without words, or null, have no shingles and
link with nothing; a text of fewer than five words is one shingle; repeated rows are
copies of each other and come out as often as they went in. A document without a key
belongs to the component of those with an equal set that have one, and is in none if
there are none; it is not compared with others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connect
from tessera.llm.storage import stored
from tessera.llm.token_counts import by_bytes
from tessera.sources.landed import read_landed

SHINGLE = 5
# Least similarity, as a fraction.
SHARED, OF = 3, 4
# Shingles counted together, and how many common ones the order knows.
BLOCK = 1 << 20
COMMON = 1 << 19
# Longest extension of a prefix, and the cost of a comparison in index entries read.
EXTENSION = 12
COMPARISON = 30
# Least turns of single comparisons before all remaining candidates are compared. More
# follow while there are over FEW pairs to list per index entry and a turn settles a
# tenth of them.
TURNS, FEW = 2, 20
# Documents that hold a shingle surely shared, whose entries need not meet to be counted.
HOT = 1000
# Nodes on each side of a cell of pairs.
CELL = 1000
# Bits of the sketch that tells which texts a comparison needs.
SKETCH = 1 << 22

MULTIPLIER = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
WORDS_AT_ONCE = 1 << 17


class Hasher:
    """Hashes of all runs of ``SHINGLE`` words, from one running sum over the bytes."""

    def __init__(self) -> None:
        self.bytes = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        """Powers of the multiplier and of its inverse for ``n`` bytes."""
        if len(self.up) < n:
            for name, factor in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 1 << 64))):
                powers = np.full(n, factor, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers))

    def runs(self, words: list[bytes], width: int = SHINGLE) -> np.ndarray:
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self.grow(len(data) + 1)
        ends = np.flatnonzero(data == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.bytes[data] * self.up[: len(data)])])
        last = len(words) - width + 1
        h = (sums[ends[width - 1 :]] - sums[starts[:last]]) * self.down[starts[:last]]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        """The sorted distinct shingles of each text."""
        split = [(t or "").encode().lower().split() for t in texts]
        out: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(texts)
        first = 0
        while first < len(split):
            # Short texts are hashed together, a long one in overlapping parts.
            last, n = first, 0
            while last < len(split) and (not n or n + len(split[last]) <= WORDS_AT_ONCE):
                n += len(split[last])
                last += 1
            if n > WORDS_AT_ONCE:
                words = split[last - 1]
                parts = range(0, len(words) - SHINGLE + 1, WORDS_AT_ONCE)
                out[last - 1] = np.unique(np.concatenate([self.runs(words[p : p + WORDS_AT_ONCE + SHINGLE - 1]) for p in parts]))
            elif n:
                together = [w for words in split[first:last] for w in words]
                hashes = self.runs(together) if n >= SHINGLE else None
                at = 0
                for i in range(first, last):
                    k = len(split[i])
                    if k >= SHINGLE:
                        out[i] = np.unique(hashes[at : at + k - SHINGLE + 1])
                    elif k:
                        out[i] = self.runs(split[i], k)
                    at += k
            first = last
        return out


def set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """(ids, shingle sets) of parts of about equal bytes."""
    hasher = Hasher()
    for batch in batches:
        for part in by_bytes(batch, "text"):
            yield part.column("id"), hasher.sets(part.column("text").to_pylist())


def digests(docs: DataFrame) -> DataFrame:
    """``id``, ``n_shingles`` and a digest of each document's set; null without shingles."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in set_batches(batches):
            sums = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.record_batch({
                "id": ids, "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "digest": pa.array(sums, pa.binary())
            })

    return docs.mapInArrow(digest, "id long, n_shingles long, digest binary")


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles in ascending order, and about how many documents hold each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        seen: set[bytes] = set()

        def repeated() -> pa.RecordBatch:
            shingles, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            held.clear()
            seen.clear()
            return pa.record_batch({"shingle": pa.array(shingles[n > 1].view(np.int64)), "n": pa.array(n[n > 1].astype(np.int64))})

        size = 0
        for _, sets in set_batches(batches):
            for s in sets:
                # Copies are one node, so they count once.
                if len(s) and (key := s[:8].tobytes() + s[-8:].tobytes()) not in seen:
                    seen.add(key)
                    held.append(s)
                    size += len(s)
            if size > BLOCK:
                yield repeated()
                size = 0
        yield repeated()

    found = (
        docs.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
        .where("n > 3").orderBy(F.desc("n"), "shingle").limit(COMMON).toPandas()
    )
    shingles = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["n"].to_numpy(np.int64)[order]


def prefix(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """A set's prefix, the number of its shingles that a similar document shares at least, and which are hot."""
    n = len(shingles)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        others = np.where(common[at] == shingles, counts[at], 0)
        order = np.argsort(others, kind="stable")
        shingles, others = shingles[order], others[order]
    else:
        others = np.zeros(n, np.int64)
    least = -(-SHARED * n // OF)
    longer = np.arange(1, min(EXTENSION, least) + 1)
    # Most partners have about the same size, which demands a larger overlap.
    overlap = -(-2 * SHARED * n // (SHARED + OF))
    entries = np.cumsum(others)[n - overlap + longer - 1]
    need = int(longer[np.argmin(entries * (1 + COMPARISON / longer))])
    size = n - least + need
    return shingles[:size], need, others[:size] >= HOT


def prefix_index(docs: DataFrame, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``(shingle, hot, id, need, place)`` for the prefix of every distinct set that a task meets."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for ids, sets in set_batches(batches):
            rows, parts, needs, hot = [], [np.zeros(0, np.uint64)], [], [np.zeros(0, bool)]
            for row, s in enumerate(sets):
                if len(s) and (key := hashlib.blake2b(s.tobytes(), digest_size=16).digest()) not in seen:
                    seen.add(key)
                    part, need, often = prefix(s, common, counts)
                    rows.append(row)
                    parts.append(part)
                    needs.append(need)
                    hot.append(often)
            sizes = [len(p) for p in parts[1:]]
            yield pa.record_batch({
                "shingle": pa.array(np.concatenate(parts).view(np.int64)),
                "hot": pa.array(np.concatenate(hot)),
                "id": ids.take(pa.array(np.repeat(np.array(rows, np.int64), sizes))),
                "need": pa.array(np.repeat(np.array(needs, np.int32), sizes)),
                "place": pa.array(np.concatenate([np.zeros(0, np.int32), *(np.arange(n, dtype=np.int32) for n in sizes)])),
            })

    return docs.mapInArrow(index, "shingle long, hot boolean, id long, need int, place int")


def needed_texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The documents in ``pairs``, and few others, without a shuffle of all texts.

    A sketch of fixed size holds a bit for every id; the joins that follow drop the
    few documents that share a bit by chance.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(SKETCH))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    words = ids.select(bit.alias("bit")).groupBy((F.col("bit") / 64).cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")
    )
    return (
        # At most SKETCH / 64 rows.
        docs.withColumn("bit", bit).withColumn("word", (F.col("bit") / 64).cast("int")).join(F.broadcast(words), "word")
        .where(F.expr("getbit(bits, cast(bit % 64 as int)) = 1")).select("id", "text")
    )


def similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose texts link, by their whole sets."""
    texts = needed_texts(docs, pairs)
    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for part in by_bytes(batch, "text_a"):
                keep = []
                sets = zip(hasher.sets(part.column("text_a").to_pylist()), hasher.sets(part.column("text_b").to_pylist()))
                for x, y in sets:
                    both = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(OF * both >= SHARED * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return joined.mapInArrow(compare, "a long, b long")


def overlap() -> Column:
    """How many shingles two nodes ``x`` and ``y`` share at least if they link; null if their sizes rule it out."""
    fits = F.least("x.size", "y.size") * OF >= F.greatest("x.size", "y.size") * SHARED
    return F.when(fits, F.ceil((F.col("x.size") + F.col("y.size")) * SHARED / (SHARED + OF)))


def demanded() -> Column:
    """How many shingles of their whole prefixes ``x`` and ``y`` share at least if they link.

    Of two prefixes, one ends first in the global order. What the nodes share beyond
    that place lies in the rest of its set, so the prefixes must hold what is then
    still missing.
    """
    rest = [F.ceil(F.col(f"{i}.size") * SHARED / OF) - F.col(f"{i}.need") for i in "xy"]
    return F.greatest(F.least("x.need", "y.need"), overlap() - F.greatest(*rest)) + overlap() * 0


def shared_only(index: DataFrame, holder: str) -> DataFrame:
    """``index`` without shingles that stand in it once. Hot ones are shared anyway and stay spread by ``holder``."""
    together = Window.partitionBy("shingle", F.when(F.col("hot"), F.col(holder)))
    return index.withColumn("n", F.count("*").over(together)).where("hot OR n > 1").drop("n")


def open_prefixes(index: DataFrame, components: DataFrame | None) -> DataFrame:
    """``(shingle, place, x)`` for shingles that nodes of several components have in their prefixes."""
    component = F.col("node")
    if components is not None:
        index = index.join(components, "node", "left")
        component = F.coalesce("component", "node")
    placed = index.select("shingle", "place", F.struct("node", "size", "need", component.alias("component")).alias("x"))
    ends = placed.groupBy("shingle").agg(F.min("x.component").alias("lo"), F.max("x.component").alias("hi"))
    return stored(placed.join(ends.where("lo != hi").select("shingle"), "shingle", "left_semi"), "open-prefixes")


def one_candidate_each(prefixes: DataFrame, turn: int) -> DataFrame:
    """For each node, the one it shares most with among the first node of each shingle.

    Which node is first changes by turn. Every second turn after the usual ones prefers
    nodes with few shingles of their own: in a group of edited copies, these are nearest
    to the original. As not every shared shingle has the same first node, half of the
    demanded shingles are enough here.
    """
    order, placed = F.xxhash64("x.node", F.lit(turn)) if turn else F.col("x.node"), prefixes
    if turn >= TURNS and (turn - TURNS) % 2 == 0:
        held = prefixes.groupBy(F.col("x.node").alias("node")).agg(F.count("*").alias("held"))
        placed = prefixes.join(held, F.col("x.node") == F.col("node"))
        own = F.ceil(F.col("x.size") * (OF - SHARED) / OF) + F.col("x.need") - F.col("held")
        order = F.struct(own.alias("own"), order.alias("drawn"))
    firsts = placed.groupBy("shingle").agg(F.min(F.struct(order.alias("order"), "x")).alias("first"))
    return (
        prefixes.join(firsts.select("shingle", F.col("first.x").alias("y")), "shingle").where("x.component != y.component")
        .groupBy("x", "y").agg(F.count("*").alias("n")).where(2 * F.col("n") >= demanded())
        .groupBy(F.col("x.node").alias("a")).agg(F.max(F.struct("n", F.col("y.node").alias("b"))).alias("best"))
        .select("a", "best.b")
    )


def early() -> Column:
    """Whether a shingle stands in the parts of both prefixes that are enough for the sizes of ``x`` and ``y``."""
    need = F.least("x.need", "y.need")
    return (F.col("place") < F.col("x.size") - overlap() + need) & (F.col("place_y") < F.col("y.size") - overlap() + need)


def able_to_link(prefixes: DataFrame) -> DataFrame:
    """``(node)`` for nodes that may link with one of another component.

    All nodes of one size and need are taken together, as if a single one held the
    shingles of all. Who shares too little even with that one links with none of them.
    """
    kinds = prefixes.groupBy("shingle", F.struct("x.size", "x.need").alias("y")).agg(
        F.min("place").alias("place_y"), F.min("x.component").alias("lo"), F.max("x.component").alias("hi")
    )
    return (
        prefixes.join(kinds, "shingle").where("lo != x.component OR hi != x.component")
        .groupBy("x", "y").agg(F.count("*").alias("n"), F.count_if(early()).alias("n_early"))
        .where((F.col("n") >= demanded()) & (F.col("n_early") >= F.least("x.need", "y.need")))
        .select("x.node").distinct()
    )


def shingle_groups(prefixes: DataFrame) -> DataFrame:
    """Per shingle, how many nodes hold it (``n``), and the component with most of them (``most.n``, ``most.component``)."""
    held = prefixes.groupBy("shingle", "x.component").agg(F.count("*").alias("n"))
    return held.groupBy("shingle").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("most"))


def pairs_to_list(prefixes: DataFrame) -> tuple[float, int]:
    """How many pairs ``all_candidates`` has to list, and the entries of the index."""
    # As doubles, which cannot overflow.
    pairs = F.sum((F.col("n") - F.col("most.n")).cast("double") * F.col("n"))
    return tuple(shingle_groups(prefixes).agg(F.coalesce(pairs, F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))).first())


def all_candidates(prefixes: DataFrame) -> DataFrame:
    """Pairs of nodes in different components that share as many prefix shingles as demanded.

    Of each pair, one node at least is outside the shingle's largest component, so that
    one is left out on one side. For two given sizes, a part of both prefixes is enough
    to find the pair. Whole prefixes are compared only for the pairs found.
    """
    parts = {"left": F.ceil((F.col("n") - F.col("most.n")) / CELL), "right": F.ceil(F.col("n") / CELL)}
    grouped = prefixes.join(shingle_groups(prefixes), "shingle").where("n > most.n")

    def dealt(own: str, other: str) -> list[Column]:
        """A row's own part of its side, and all parts of the other side."""
        return [F.pmod(F.xxhash64("x.node"), parts[own]).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), parts[other] - 1)).alias(other)]

    outside = grouped.where("x.component != most.component").select("shingle", "place", "x", *dealt("left", "right"))
    everyone = grouped.select(
        "shingle", F.col("place").alias("place_y"), F.col("x").alias("y"),
        (F.col("x.component") == F.col("most.component")).alias("in_most"), *dealt("right", "left"),
    )
    found = (
        outside.join(everyone, ["shingle", "left", "right"])
        .where((F.col("in_most") | (F.col("x.node") < F.col("y.node"))) & (F.col("x.component") != F.col("y.component")))
        .where(early()).select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
        .groupBy("x", "y").agg(F.count("*").alias("n")).where(F.col("n") >= F.least("x.need", "y.need"))
    )
    lists = prefixes.groupBy(F.col("x.node").alias("node")).agg(F.collect_list("shingle").alias("shingles"))
    return (
        found.join(lists.toDF("a", "in_x"), F.col("x.node") == F.col("a")).join(lists.toDF("b", "in_y"), F.col("y.node") == F.col("b"))
        .where(F.size(F.array_intersect("in_x", "in_y")) >= demanded()).select("a", "b")
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key it is linked with.

    ``key`` is an integer that tells documents apart.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = stored(digests(texts), "shingle-sets")
    nodes = sets.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("node"))
    of_node = stored(sets.join(nodes, "digest", "left").select("id", "n_shingles", F.coalesce("node", "id").alias("node")), "nodes")

    # A task indexes one document of each set, which must have a key.
    texts = texts.where("id IS NOT NULL")
    index = shared_only(prefix_index(texts, *common_shingles(texts)), "id")
    index = (
        index.join(of_node.select("id", "node", F.col("n_shingles").alias("size")).distinct(), "id")
        .select("shingle", "hot", "node", "size", "need", "place").distinct()
    )
    index = stored(shared_only(index, "node").drop("hot"), "prefixes")
    components, prefixes = None, open_prefixes(index, None)
    turn, before = 0, float("inf")
    while True:
        found = similar(stored(one_candidate_each(prefixes, turn), "candidates"), texts)
        components = connect(found, components)
        prefixes = open_prefixes(index, components)
        turn += 1
        if turn < TURNS:
            continue
        pairs, entries = pairs_to_list(prefixes)
        if pairs > FEW * entries:
            index = stored(index.join(able_to_link(prefixes), "node", "left_semi"), "prefixes")
            prefixes = open_prefixes(index, components)
            pairs, entries = pairs_to_list(prefixes)
        if pairs <= FEW * entries or pairs > 0.9 * before:
            break
        before = pairs
    components = connect(similar(stored(all_candidates(prefixes), "candidates"), texts), components)
    return (
        of_node.join(components, "node", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )


def link_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_landed(spark, source_dir, "documents"))
