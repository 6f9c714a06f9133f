"""Connected components of an undirected graph held in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def distinct_links(a: Column, b: Column, links: DataFrame) -> DataFrame:
    """Links between different nodes, each once."""
    return links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()


def first_neighbours(links: DataFrame, turn: int) -> DataFrame:
    """``(node, first)``: the first of each node and its neighbours, in an order that changes by turn."""

    def placed(node: str) -> Column:
        order = F.xxhash64(node, F.lit(turn)) if turn % 2 else F.col(node)
        return F.struct(order.alias("order"), F.col(node).alias("node"))

    both = links.select("a", "b").union(links.select("b", "a"))
    nodes = both.groupBy("a").agg(F.min(placed("b")).alias("least"))
    return nodes.select(F.col("a").alias("node"), F.least(placed("a"), "least")["node"].alias("first"))


def connect(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; a component is named by its smallest node.

    ``known`` is an earlier result that the links add to. In each turn all nodes merge
    into the first of their neighbours, and only links between merged nodes remain.
    Stars, the usual form of a group of copies, vanish in the first turn. Every second
    turn draws a random order, which also shortens long chains by a constant factor.
    A node with very many links is never gathered in one task: minima are combined
    before the shuffle, and the rest are plain joins.
    """
    if known is not None:
        links = links.select("a", "b").union(known.select("node", "component"))
    links = stored(distinct_links(F.col("a"), F.col("b"), links), "links")
    merged, turn = None, 0
    while not links.isEmpty():
        into = stored(first_neighbours(links, turn), "merged")
        if merged is None:
            merged = into
        else:
            later = merged.join(into.toDF("first", "next"), "first", "left")
            merged = later.select("node", F.coalesce("next", "first").alias("first"))
        moved = links.join(into.toDF("a", "to_a"), "a").join(into.toDF("b", "to_b"), "b")
        links = stored(distinct_links(F.col("to_a"), F.col("to_b"), moved), "links")
        turn += 1
    if merged is None:
        return links.toDF("node", "component")
    merged = stored(merged, "merged")
    names = merged.groupBy("first").agg(F.min("node").alias("component"))
    return merged.join(names, "first").select("node", "component")
