"""Text exports read back as what was written; rows with made-up tabs and line breaks are set aside."""

import json

from tessera.plans.export import QUARANTINE, export_text_files
from tessera.sources.tsv import scan_tsv


def test_export_round_trip(spark, warehouse):
    schema = "SEQN long, x double, note string"
    good = [(1, 0.000012, "a"), (1, 0.000012, "a"), (2, 3.0, 'say "ü"'), (None, None, None), (4, 1e10, " b ")]
    bad = [(5, 1.5, "a\tb"), (6, None, "a\rb"), (7, 2.0, "a\r\nb")]
    notes = spark.createDataFrame([(i, *r) for i, r in enumerate(good + bad)], "RowId long, " + schema)
    single = spark.createDataFrame([(None,), (2.5,)], "v double")
    tables = {"NOTES": notes, "SINGLE": single, "EMPTY": single.where("false")}
    got = {r.TableName: tuple(r)[1:] for r in export_text_files(spark, tables, warehouse).collect()}
    text = b"".join(
        "\t".join("" if v is None else v for v in r).encode() + b"\n"
        for r in [("1", "0.000012", "a")] * 2 + [("2", "3", 'say "ü"'), ("", "", ""), ("4", "10000000000", " b ")]
    )
    assert got == {"NOTES": (8, 5, 3, len(text)), "SINGLE": (2, 2, 0, 5), "EMPTY": (0, 0, 0, 0)}
    back = scan_tsv(spark, warehouse.location("Text", "NOTES"), schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(good, key=str)
    aside = warehouse.read("Metadata", QUARANTINE).collect()
    assert {r.TableName for r in aside} == {"NOTES"}
    assert sorted(tuple(json.loads(r.row).values()) for r in aside) == bad


def test_exporting_again_replaces_the_text(spark, warehouse):
    first = spark.createDataFrame([("a",), ("b\n",)], "v string")
    export_text_files(spark, {"A": first, "B": first}, warehouse)
    got = export_text_files(spark, {"A": spark.createDataFrame([("c",)], "v string")}, warehouse).collect()
    assert [tuple(r) for r in got] == [("A", 1, 1, 0, 2)]
    assert warehouse.tables("Text") == ["A"] and warehouse.read("Metadata", QUARANTINE).isEmpty()
    assert [r.value for r in spark.read.text(warehouse.location("Text", "A")).collect()] == ["c"]
    assert export_text_files(spark, {}, warehouse).isEmpty() and warehouse.tables("Text") == []
