"""Coverage, cycles, links and releases on small made-up tables with a known answer."""

from tessera.operators import coverage
from tessera.sources import xpt
from xpt_writer import write_xpt


def test_term_coverage_counts_respondents_once(spark):
    tables = {
        "AX": spark.createDataFrame([(1, 5.0, None), (1, 5.0, None), (70000, None, 2.0), (None, 1.0, 1.0)], "SEQN long, v1 double, V2 double"),
        "BX": spark.createDataFrame([(1, "x"), (3, "y"), (4, None)], "SEQN long, W string"),
        "CODES": spark.createDataFrame([(7, "apple")], "CODE long, NAME string"),
    }
    mappings = spark.createDataFrame(
        [("V1 ", "ax", "T:1", "O"), ("V1", "AX", "T:1", "O"), ("V2", "AX", "T:1", "O"), ("W", "BX", "T:1", "O"), ("GONE", "BX", "T:1", "O"),
         ("NAME", "CODES", "T:2", "O"), ("GONE", "ZX", "T:3", "O"), ("W", "BX", "T:1", "P")],
        "Variable string, Table string, MappedTermCURIE string, Ontology string",
    )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in coverage.term_data_coverage(mappings, tables).collect()}
    assert got == {("T:1", "O"): (4, 3, 7, 3), ("T:1", "P"): (1, 1, 2, 2), ("T:2", "O"): (1, 1, 1, 0), ("T:3", "O"): (1, 0, 0, 0)}


def test_variable_cycles(spark):
    seqn = ("SEQN", "num", 8)
    files = [
        ("AX", "u/1", write_xpt("AX", [seqn, ("Q1", "num", 8)], [(1.0, 777.0), (2.0, None)])),
        ("AX", "u/2", write_xpt("AX", [seqn, ("q1", "char", 4)], [(3.0, "\r\n"), (4.0, "b"), (5.0, " ")])),
        ("AX", "u/3", write_xpt("AX", [seqn], [(6.0,)])),
        ("AX", "u/4", write_xpt("AX", [seqn, ("Q2", "char", 2)], [])),
        ("AX", "u/5", b"<html>"),
    ]
    contents = spark.createDataFrame([(t, u, bytearray(c)) for t, u, c in files], "TableName string, DataURL string, content binary")
    years = {"u/1": "2001", "u/2": "2001", "u/3": "2003", "u/4": "2005", "u/5": "2007"}
    cycles = spark.createDataFrame([("AX", u, y) for u, y in years.items()], "TableName string, DataURL string, Years string")
    got = sorted(tuple(r)[1:] for r in coverage.variable_cycles(xpt.file_statistics(contents), cycles).collect())
    assert got == [
        ("Q1", "2001", 2, 2, 5, 2, "mixed"), ("Q1", "2003", 1, 0, 1, 0, None), ("Q1", "2005", 1, 0, 0, 0, None),
        ("Q2", "2001", 2, 0, 5, 0, None), ("Q2", "2003", 1, 0, 1, 0, None), ("Q2", "2005", 1, 1, 0, 0, "text"),
        ("SEQN", "2001", 2, 2, 5, 5, "number"), ("SEQN", "2003", 1, 1, 1, 1, "number"), ("SEQN", "2005", 1, 1, 0, 0, "number"),
    ]


def test_respondent_links(spark):
    rows = [
        (1, 1, 2.0, None), (2, 1, 2.0, None),  # a copy
        (3, 2, 0.0, "a"), (4, 2, -0.0, "a"), (5, 2, 0.0, None),  # a copy and a row that differs
        (6, 9, 1.0, "a"),  # unknown
        (7, None, 1.0, "a"), (8, None, 1.0, "a"), (9, None, 2.0, "a"),  # no respondent
        (10, 3, None, "a"), (11, 3, 1.0, None),
    ]
    table = spark.createDataFrame(rows, "RowId long, SEQN long, x double, y string")
    demo = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "SEQN long")
    got = {r.TableName: tuple(r)[1:] for r in coverage.respondent_links({"AX": table, "DEMO": demo, "CODES": demo.toDF("CODE")}, demo).collect()}
    assert got == {"AX": (11, 4, 1, 3, 2), "DEMO": (5, 3, 0, 1, 0)}


def test_releases(spark):
    frame = lambda schema, n: spark.range(n).selectExpr(*(f"CAST(NULL AS {c.split()[1]}) AS {c.split()[0]}" for c in schema.split(", ")))
    before = {"SAME": frame("SEQN long, a double", 2), "GONE": frame("SEQN long", 3), "MIXED": frame("RowId long, SEQN long, a double, b double", 1)}
    after = {"SAME": frame("SEQN long, A double", 2), "NEW": frame("SEQN long", 1), "MIXED": frame("SEQN long, a string, c string", 4)}
    got = {tuple(r) for r in coverage.compare_releases(spark, before, after).collect()}
    assert got == {
        ("GONE", None, "table removed", "3", None), ("NEW", None, "table added", None, "1"), ("MIXED", None, "rows", "1", "4"),
        ("MIXED", "A", "type", "number", "text"), ("MIXED", "B", "column removed", "number", None), ("MIXED", "C", "column added", None, "text"),
    }
    swap = {"table removed": "table added", "table added": "table removed", "column removed": "column added", "column added": "column removed"}
    mirrored = {tuple(r) for r in coverage.compare_releases(spark, after, before).collect()}
    assert mirrored == {(t, v, swap.get(c, c), b, a) for t, v, c, a, b in got}
    assert coverage.compare_releases(spark, before, before).isEmpty()
    assert coverage.compare_releases(spark, {}, after).where("change != 'table added'").isEmpty()
