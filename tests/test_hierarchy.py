"""Counts per term on small made-up hierarchies, against a walk through the edges."""

import random

from tessera.operators.hierarchy import entailed_edges, roll_up_terms

EDGES = "Subject string, Object string, Ontology string"
MAPPINGS = "Table string, Variable string, MappedTermCURIE string, Ontology string"


def above(edges, term):
    found, open_terms = set(), [term]
    while open_terms:
        t = open_terms.pop()
        new = {o for s, o in edges if s == t} - found
        found |= new
        open_terms += new
    return found - {term}


def test_entailed_edges_of_chains_cycles_and_diamonds(spark, warehouse):
    draw = random.Random(3)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(21)]
    mesh = [(f"m{i}", f"m{draw.randrange(i)}") for i in range(1, 25) for _ in range(2)]
    cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("z", "w"), ("w", "w")]
    edges = chain + mesh + cycle
    frame = spark.createDataFrame([(*e, "O") for e in edges + chain[:3]] + [("c0", "q", "P")], EDGES)
    got = [tuple(r) for r in entailed_edges(frame, warehouse).collect()]
    want = {(t, o, "O") for t in {s for s, _ in edges} for o in above(edges, t)} | {("c0", "q", "P")}
    assert len(got) == len(set(got)) and set(got) == want


def test_variables_count_once(spark, warehouse):
    edges = spark.createDataFrame(
        [("apple", "fruit", "O"), ("apple", "red", "O"), ("fruit", "food", "O"), ("red", "food", "O"), ("apple", "food", "P")], EDGES
    )
    mappings = spark.createDataFrame(
        [("AX", "V1", "apple", "O"), ("ax ", "v1", "apple", "O"), ("AX", "V1", "fruit", "O"), ("AX", "V2", "red", "O"), ("BX", "V1", "lone", "O")],
        MAPPINGS,
    )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in roll_up_terms(mappings, edges, warehouse).collect()}
    assert got == {
        ("apple", "O"): (0, 1, 0, 1), ("fruit", "O"): (1, 1, 1, 1), ("red", "O"): (1, 1, 1, 2), ("food", "O"): (3, 0, 2, 2),
        ("lone", "O"): (0, 1, 0, 1), ("apple", "P"): (0, 0, 0, 0), ("food", "P"): (1, 0, 0, 0),
    }
    assert warehouse.read("Ontology", "edges").count() == 5
    assert warehouse.read("Ontology", "entailed_edges").count() == 6


def test_without_edges(spark, warehouse):
    mappings = spark.createDataFrame([("AX", "V1", "t", "O")], MAPPINGS)
    got = roll_up_terms(mappings, spark.createDataFrame([], EDGES), warehouse).collect()
    assert [tuple(r) for r in got] == [("t", "O", 0, 1, 0, 1)]
