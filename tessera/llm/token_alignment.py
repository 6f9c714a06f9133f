"""How the tokens of two tokenizers line up in the same texts.

Token ends that both tokenizers have in common cut a text into groups, and the two
tokens that end there are linked. Links counted over the whole corpus tell which
tokens of the two vocabularies stand for each other.

1. Texts are shuffled by their full content, and each distinct text is tokenised and
   aligned once, however many documents hold it.
2. Its links count once for every document with that text.
3. The most frequent pairs of ids travel to the tasks, a bounded number of them. All
   other pairs get their counts from a join.
4. A digest of the text joins the measures back to the documents.

Defined results for odd input: texts that are null or empty, or that one of the
tokenizers cannot spell exactly, have no tokens, and all their measures are zero;
repeated rows each get their own result and count each; an empty table gives an
empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.token_counts import by_bytes
from tessera.llm.tokenizer_files import load_encoder, load_token_bytes
from tessera.sources.landed import read_landed

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Pairs of ids whose counts travel to the tasks.
FREQUENT_PAIRS = 1 << 18


@dataclass
class Side:
    """One of the two tokenizers: its encoder and the bytes of its tokens."""

    encode: Callable[[str], np.ndarray]
    tokens: list[bytes]
    sizes: np.ndarray

    @classmethod
    def load(cls, path: str) -> Side:
        encode, tokens = load_encoder(path, plain=True), load_token_bytes(path)
        # Sentencepiece puts a space before the text itself.
        spaced = encode if path.endswith(".model") else lambda text: encode(" " + text)
        return cls(spaced, tokens, np.array([len(t) for t in tokens]))

    def read(self, text: str, whole: bytes) -> np.ndarray | None:
        """The token ids of a text, or None if their bytes are not the text's."""
        ids = self.encode(text)
        return ids.astype(np.int64) if b"".join(map(self.tokens.__getitem__, ids.tolist())) == whole else None


@dataclass
class Aligned:
    """The tokens of one text, and which of them end a group."""

    a: np.ndarray
    b: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray

    def pairs(self) -> np.ndarray:
        """The links as numbers: the first id in the upper half, the second in the lower."""
        return self.a[self.a_last] << 32 | self.b[self.b_last]

    def spelled(self, names: np.ndarray) -> bytes:
        """All groups as text, like ``5,17|9;2|4,8``. ``names`` holds each id with ``,``, ``|`` and ``;``."""
        a_ends, b_ends = np.flatnonzero(self.a_last) + 1, np.flatnonzero(self.b_last) + 1
        a_group, b_group = np.cumsum(self.a_last) - self.a_last, np.cumsum(self.b_last) - self.b_last
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + np.concatenate([[0], b_ends])[a_group]] = self.a * 3 + self.a_last
        order[np.arange(len(self.b)) + a_ends[b_group]] = self.b * 3 + self.b_last * 2
        return b"".join(names[order].tolist())[:-1]


def align(text: str, first: Side, second: Side) -> Aligned | None:
    """The aligned tokens of a text; None if it is empty or not spelled exactly."""
    whole = b" " + text.encode()
    if not text or (a := first.read(text, whole)) is None or (b := second.read(text, whole)) is None:
        return None
    a_ends, b_ends = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
    in_a, in_b = np.zeros((2, len(whole) + 1), bool)
    in_a[a_ends] = in_b[b_ends] = True
    return Aligned(a, b, in_b[a_ends], in_a[b_ends])


ALIGNED_SCHEMA = (
    "digest binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "pairs array<struct<pair:long,times:int>>"
)


def align_distinct(texts: DataFrame, first: str, second: str) -> DataFrame:
    """Each distinct text of the column ``text``, tokenised and aligned once."""
    distinct = texts.groupBy("text").agg(F.count("*").alias("copies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = Side.load(first), Side.load(second)
        names = np.array([b"%d%c" % (i, c) for i in range(max(len(a.tokens), len(b.tokens))) for c in b",|;"], object)
        none = np.empty(0, np.int64)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                rows, pairs, times = [], [], []
                for text in part.column("text").to_pylist():
                    found = align(text, a, b)
                    pair, n = np.unique(found.pairs(), return_counts=True) if found else (none, none)
                    pairs.append(pair)
                    times.append(n)
                    spelled = sha256(found.spelled(names)).hexdigest() if found else ""
                    sizes = (len(found.a), len(found.b), int(found.a_last.sum())) if found else (0, 0, 0)
                    rows.append((sha256(text.encode()).digest(), *sizes, spelled))
                digests, n_a, n_b, n_groups, spelled = zip(*rows)
                links = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(pairs), pa.int64()), pa.array(np.concatenate(times), pa.int32())],
                    ["pair", "times"],
                )
                offsets = np.cumsum([0, *map(len, pairs)])
                yield pa.record_batch({
                    "digest": pa.array(digests, pa.binary()),
                    "copies": part.column("copies"),
                    "n_a": pa.array(n_a, pa.int64()),
                    "n_b": pa.array(n_b, pa.int64()),
                    "n_groups": pa.array(n_groups, pa.int64()),
                    "groups_sha256": pa.array(spelled),
                    "pairs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links),
                })

    return distinct.mapInArrow(run, ALIGNED_SCHEMA)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)``: links of each pair of ids in all documents, and whether no pair with that second id has more."""
    links = aligned.select("copies", F.inline("pairs"))
    counts = links.groupBy("pair").agg(F.sum(F.col("copies") * F.col("times")).alias("n"))
    counts = stored(counts.withColumn("second", F.col("pair").bitwiseAND((1 << 32) - 1)), "pair-counts")
    most = counts.groupBy("second").agg(F.max("n").alias("most"))
    return counts.join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``(digest, n_best, count_sum)`` of each distinct text that has links."""
    frequent = counts.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toArrow().sort_by("pair")
    known, n, best = (frequent[c].to_numpy() for c in ("pair", "n", "best"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column("pairs")
            links = pairs.flatten()
            pair, times = links.field("pair").to_numpy(), links.field("times").to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(pairs)), np.diff(pairs.offsets.to_numpy()))
            at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
            found = known[at] == pair
            sums = np.zeros((2, len(pairs)), np.int64)
            np.add.at(sums[0], owner, np.where(found & best[at], times, 0))
            np.add.at(sums[1], owner, np.where(found, times * n[at], 0))
            rare = np.flatnonzero(~found)
            entries = pa.StructArray.from_arrays([pa.array(pair[rare]), pa.array(times[rare])], ["pair", "times"])
            offsets = np.searchsorted(owner[rare], np.arange(len(pairs) + 1))
            yield pa.record_batch({
                "digest": batch.column("digest"),
                "n_best": sums[0],
                "count_sum": sums[1],
                "rare": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries),
            })

    schema = "digest binary, n_best long, count_sum long, rare array<struct<pair:long,times:long>>"
    weighed = aligned.where("n_groups > 0").select("digest", "pairs").mapInArrow(weigh, schema)
    others = (
        weighed.select("digest", F.inline("rare"))
        .join(counts, "pair")
        .select("digest", F.when(F.col("best"), F.col("times")).otherwise(0), F.col("times") * F.col("n"))
    )
    sums = weighed.select("digest", "n_best", "count_sum").union(others)
    return sums.groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, how the tokens of two tokenizer files align in its text.

    ``n_best`` links join an id of the second tokenizer to the id that it is linked
    with most often in all documents; ``count_sum`` adds up how often the pairs of all
    its links are linked there.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    aligned = stored(align_distinct(texts, first, second), "aligned-texts")
    weighed = weigh_links(aligned, count_pairs(aligned))
    measures = aligned.drop("pairs", "copies").join(weighed, "digest", "left")
    owners = texts.select("key", F.unhex(F.sha2("text", 256)).alias("digest"))
    zero = F.lit(0).cast("long")
    return owners.join(measures, "digest").select(
        F.col("key").alias(key),
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256",
    )


def align_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a sentencepiece tokenizer over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER)
    return align_tokenizers(read_landed(spark, source_dir, "documents"), *files)
