"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Keys hash to the positions of a ring, on which every shard owns many points. A
position belongs to the shard of the next point clockwise. No shard takes more
rows than its load bound: rows that no longer fit go on clockwise to the next
shard with room. With ``slack=0`` the bounds add up to the number of rows, so
shard sizes differ by one row at most. A larger slack moves fewer rows when a
shard is added, at the price of less even shards.

Rows are only counted per position and numbered inside their position. The walk
round the ring reads one count per position, a number fixed by the parameters
and not by the data. A hot source or text does not matter, as rows spread by
their own key.

Defined results for odd input: rows with a null key share one position and are
told apart by the other columns; rows equal in all of those are interchangeable;
a null text has size 1 and the checksum of no bytes; an empty table gives an
empty result.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.landed import read_landed

POSITIONS = 4096
POINTS_PER_SHARD = 64
SPANS = "position int, first long, last long, shard int, slot_base long"


def ring_points(shards: int, per_shard: int, positions: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, in ring order.

    A shard's points depend on its own number only, so a further shard adds
    points and leaves the others where they are.
    """
    points = []
    for shard in range(shards):
        state = shard + 1
        for _ in range(per_shard):
            state = (state * 6364136223846793005 + 1442695040888963407) % (1 << 64)
            points.append(((state >> 33) % positions, shard))
    return sorted(points)


def load_bounds(rows: int, shards: int, slack: float) -> list[int]:
    """The most rows each shard takes; without slack they add up to ``rows``."""
    even = [rows // shards + (s < rows % shards) for s in range(shards)]
    return [int(n * (1 + slack)) + 1 for n in even] if slack else even


def walk_ring(
    counts: dict[int, int], points: list[tuple[int, int]], bounds: list[int]
) -> list[tuple[int, int, int, int, int]]:
    """Spans ``(position, first, last, shard, slot_base)`` of row numbers inside positions.

    Every position first fills its own shard, in ring order; what does not fit
    then goes clockwise to the next shard with room.
    """
    used = [0] * len(bounds)
    spans, over = [], []

    def place(position: int, first: int, shard: int) -> int:
        n = min(counts[position] - first, bounds[shard] - used[shard])
        if n > 0:
            spans.append((position, first, first + n, shard, used[shard]))
            used[shard] += n
            first += n
        return first

    for position in sorted(counts):
        owner = bisect_left(points, (position, 0)) % len(points)
        first = place(position, 0, points[owner][1])
        if first < counts[position]:
            over.append((position, first, owner))
    for position, first, point in over:
        while first < counts[position]:
            point = (point + 1) % len(points)
            first = place(position, first, points[point][1])
    return spans


def assign_shards(
    rows: DataFrame,
    key: str,
    shards: int,
    ties: tuple[str, ...] = (),
    slack: float = 0.0,
    positions: int = POSITIONS,
    points_per_shard: int = POINTS_PER_SHARD,
) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's gapless place in its shard.

    ``ties`` are columns that tell rows with equal keys apart. Pass narrow rows:
    they are shuffled once, by ring position.
    """
    spark = rows.sparkSession
    position = F.pmod(F.xxhash64(key), F.lit(positions)).cast("int")
    counts = {r[0]: r[1] for r in rows.groupBy(position).count().collect()}
    points = ring_points(shards, points_per_shard, positions)
    spans = walk_ring(counts, points, load_bounds(sum(counts.values()), shards, slack))
    spans = spark.createDataFrame(spans, SPANS)
    in_position = Window.partitionBy("_position").orderBy(key, *ties)
    placed = rows.withColumn("_position", position).withColumn("_n", F.row_number().over(in_position) - 1)
    return (
        # At most one span per position and shard boundary, whatever the data.
        placed.join(
            F.broadcast(spans),
            (F.col("_position") == spans.position) & (F.col("_n") >= spans["first"]) & (F.col("_n") < spans["last"]),
        )
        .withColumn("slot", F.col("slot_base") + F.col("_n") - spans["first"])
        .select(*rows.columns, "shard", "slot")
    )


def shard_documents(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """All documents dealt to shards of equal row counts, with size and checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = read_landed(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(rows, "doc_id", shards, ties=("text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
