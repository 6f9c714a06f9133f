"""Token counts of whole texts.

Arrow batches of texts go to the encoder and only lengths come back. Inside a
task, texts are regrouped into batches of about equal bytes, and the encoder
takes a long text in parts, cut where a token ends anyway. Memory therefore
depends on the size of a batch and of the longest text, not on how many there are.

Defined results for odd input: a null or empty text has no tokens; repeated rows
are counted one by one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokenizer_files import load_encoder
from tessera.sources.landed import read_landed

TOKENIZER = "byte_bpe_50k.json"
BATCH_BYTES = 1 << 20
MAX_TOKENS = 1024


def by_bytes(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``most`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, UTF-8 bytes and tokens of each text; ``tokenizer`` is a file every executor can read."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                texts = part.column("text")
                yield pa.record_batch({
                    "key": part.column("key"),
                    "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                    "n_tokens": pa.array([len(encode(t)) for t in texts.to_pylist()], pa.int64()),
                })

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(lengths, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def count_document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, and which of them exceed a training sequence."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return count_tokens(read_landed(spark, source_dir, "documents"), tokenizer).withColumn(
        "over_limit", F.col("n_tokens") > MAX_TOKENS
    )
