"""The whole build, and what it does about fatal audit violations."""

import pytest
from pyspark.sql import functions as F
from tessera.plans import build
from tessera.warehouse import Warehouse
from test_ingest import _inputs


def _build(spark, described, strict):
    """A build of small made-up files, of which only ``described`` tables have a description."""
    manifest, fetches, exclusions = _inputs(spark)
    tables = spark.createDataFrame(
        [(t, t, 2001, 2002) for t in described], "Table string, TableName string, BeginYear int, EndYear int"
    )
    rest = ("DataGroup", "UseConstraints", "DocFile", "DataFile", "DatePublished")
    tables = tables.withColumns({c: F.lit(None).cast("string") for c in rest})
    codebook = spark.createDataFrame(
        [("BPQ020", "BPQX", "1", "Yes", 1, 1, None)],
        "Variable string, TableName string, CodeOrValue string, ValueDescription string, Count int, Cumulative int, SkipToItem string",
    )
    texts = ("Variable", "Table", "SASLabel", "EnglishText", "UseConstraints", "Target", "Tags", "ProcessedText",
             "VariableID", "IsPhenotype", "OntologyMapped")
    terms = ("Variable", "Table", "SourceTermID", "SourceTerm", "MappedTermLabel", "MappedTermCURIE", "MappedTermIRI",
             "MappingScore", "Tags", "Ontology")
    empty = [spark.createDataFrame([], ", ".join(f"{c} string" for c in columns)) for columns in (texts, terms)]
    wh = Warehouse.fresh(spark, "build")
    return wh, lambda: build.build_warehouse(spark, wh, manifest, fetches, exclusions, codebook, tables, *empty, strict=strict)


def test_complete_build_passes_when_strict(spark):
    _, run = _build(spark, ["BPQX", "PSAX", "SLQX"], strict=True)
    rows = {(r.layer, r.table_name): (r.rows, r.build_status) for r in run().collect()}
    for table, n in (("BPQX", 4), ("PSAX", 4), ("SLQX", 1)):
        assert rows["Raw", table] == rows["Translated", table] == (n, "passed")
