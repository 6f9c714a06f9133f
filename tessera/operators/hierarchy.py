"""Search for broad ontology terms: variables mapped to a term or to any narrower one.

A hierarchy is a table of edges ``(Subject, Object, Ontology)``: the subject lies directly
under the object. A term may lie under several others, and a cycle does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import norm_name
from tessera.warehouse import Warehouse

EDGE = ("Subject", "Object", "Ontology")
TERM = ("MappedTermCURIE", "Ontology")
STEPS_LAYER = "_hierarchy"


def entailed_edges(edges: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Every pair of a term and one above it, however many steps apart, each once.

    Each turn doubles the number of steps that the pairs span, so even a very deep
    hierarchy takes few turns. Only pairs found in the last turn are extended. Turns are
    stored, which keeps plans short and lets lost tasks start from the last turn.
    """
    reached = warehouse.write(edges.select(*EDGE).where("Subject != Object").distinct(), STEPS_LAYER, "reached")
    found = reached
    while not found.isEmpty():
        further = found.toDF("Subject", "between", "Ontology").join(
            reached.select(F.col("Subject").alias("between"), "Object", "Ontology"), ["between", "Ontology"]
        )
        new = further.select(*EDGE).where("Subject != Object").distinct().join(reached, list(EDGE), "left_anti")
        found = warehouse.write(new, STEPS_LAYER, "found")
        reached = warehouse.write(reached.union(found), STEPS_LAYER, "reached")
    return reached


def term_rollup(mappings: DataFrame, entailed: DataFrame) -> DataFrame:
    """Per term: narrower terms, variables mapped to it, to narrower terms, and to either.

    Terms come from both tables, so a broad term without variables of its own is listed.
    """
    mapped = mappings.select(*TERM, norm_name("Table").alias("table"), norm_name("Variable").alias("variable")).distinct()
    upward = entailed.select(F.col("Subject").alias("MappedTermCURIE"), "Ontology", F.col("Object").alias("above"))
    inherited = mapped.join(upward, list(TERM)).select(F.col("above").alias("MappedTermCURIE"), "Ontology", "table", "variable")
    ways = mapped.withColumn("own", F.lit(1)).union(inherited.withColumn("own", F.lit(0)))
    variables = (
        ways.groupBy(*TERM, "table", "variable")
        .agg(F.max("own").alias("direct"), F.max(1 - F.col("own")).alias("inherited"))
        .groupBy(*TERM)
        .agg(F.sum("direct").alias("direct"), F.sum("inherited").alias("inherited"), F.count("*").alias("variables"))
    )
    ends = [entailed.select(F.col(end).alias("MappedTermCURIE"), "Ontology", F.lit(n).alias("below")) for end, n in (("Subject", 0), ("Object", 1))]
    narrower = ends[0].union(ends[1]).groupBy(*TERM).agg(F.sum("below").alias("narrower_terms"))
    counts = ("narrower_terms", "direct", "inherited", "variables")
    return narrower.join(variables, list(TERM), "full").select(*TERM, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))


def roll_up_terms(mappings: DataFrame, edges: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the hierarchy and all it entails in the ontology layer, and count variables per term."""
    stored = warehouse.write(edges.select(*EDGE).distinct(), "Ontology", "edges")
    entailed = warehouse.write(entailed_edges(stored, warehouse), "Ontology", "entailed_edges")
    return term_rollup(mappings, entailed)
