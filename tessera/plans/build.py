"""Metadata load, warehouse audits and the whole warehouse build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import audit as A
from tessera.operators.metadata import (
    DESCRIBE_TABLES_SQL,
    ENRICH_VARIABLES_SQL,
    describe_tables,
    enrich_variables,
    load_ontology_mappings,
    override_variable_labels,
)
from tessera.operators.profile import catalog_snapshot, row_counts
from tessera.plans.ingest import ingest_survey_files
from tessera.plans.translation import raw_tables, stage_raw, translate_all, translated_tables
from tessera.plans.concurrent import run_each
from tessera.warehouse import Warehouse

# Column contract of the metadata and ontology tables.
EXPECTED_COLUMNS = {
    "DownloadErrors": ["DataType", "FileUrl", "Error"],
    "QuestionnaireDescriptions": [
        "Description", "TableName", "BeginYear", "EndYear", "DataGroup",
        "UseConstraints", "DocFile", "DataFile", "DatePublished",
    ],
    "QuestionnaireVariables": [
        "Variable", "TableName", "Description", "Target", "SasLabel", "UseConstraints",
        "ProcessedText", "Tags", "VariableID", "IsPhenotype", "OntologyMapped",
    ],
    "VariableCodebook": [
        "Variable", "TableName", "CodeOrValue", "ValueDescription", "Count", "Cumulative", "SkipToItem",
    ],
    "VariableMappings": [
        "Variable", "TableName", "SourceTermID", "SourceTerm", "MappedTermLabel",
        "MappedTermCURIE", "MappedTermIRI", "MappingScore", "Tags", "Ontology",
    ],
    "dbxrefs": ["Subject", "Object", "Ontology"],
    "edges": ["Subject", "Object", "Ontology"],
    "entailed_edges": ["Subject", "Object", "Ontology"],
    "labels": ["Subject", "Object", "IRI", "DiseaseLocation", "Ontology", "Direct", "Inherited"],
}


def inventory_of(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """``(Variable, TableName)`` for every column of the raw tables, names as stored."""
    rows = [(c, t) for t, df in raw.items() for c in df.columns if c != "RowId"]
    return spark.createDataFrame(rows, "Variable string, TableName string")


def load_metadata(
    spark: SparkSession,
    wh: Warehouse,
    raw: dict[str, DataFrame],
    codebook: DataFrame,
    table_descriptions: DataFrame,
    variable_descriptions: DataFrame,
) -> DataFrame:
    """Write VariableCodebook, QuestionnaireDescriptions and QuestionnaireVariables.

    Returns ``(table, rows)`` per written table.
    """
    inv = inventory_of(spark, raw)
    loaded = inv.select("TableName").distinct()
    frames = {
        "VariableCodebook": codebook,
        "QuestionnaireDescriptions": describe_tables(table_descriptions, loaded),
        "QuestionnaireVariables": override_variable_labels(enrich_variables(inv, variable_descriptions)),
    }
    out = dict(run_each(lambda kv: (kv[0], wh.write(kv[1], "Metadata", kv[0])), list(frames.items())))
    return row_counts(out).select(F.col("TableName").alias("table"), "rows")


def audit_warehouse(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    translated: dict[str, DataFrame],
    codebook: DataFrame,
    table_descriptions: DataFrame,
    exclusions: DataFrame,
    wh: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """All build-time audits as one violation list ``(check, TableName, Variable, Error, fatal)``.

    The non-fatal NULL-parity log is stored as ``Metadata.TranslationErrors``
    when a warehouse is given; with ``strict`` a fatal violation raises
    :class:`~tessera.operators.audit.AuditFailure`.
    """
    raw_counts = row_counts(raw).cache()
    raw_names = raw_counts.select("TableName", "rows")
    tr_names = A.names_frame(spark, sorted(translated))
    cat = catalog_snapshot(spark, {"Raw": raw, "Translated": translated}).cache()
    parts = [
        A.violations(
            "audit_undescribed_tables",
            A.audit_undescribed_tables(raw_names, table_descriptions, exclusions),
            True,
            error=F.lit("table is not described"),
        ),
        A.violations(
            "audit_unloaded_tables",
            A.audit_unloaded_tables(raw_names, table_descriptions, exclusions),
            True,
            error=F.lit("described table is not loaded"),
        ),
        A.violations(
            "pending_tables",
            A.pending_tables(raw_names, tr_names),
            True,
            error=F.lit("table is not translated"),
        ),
    ]
    if translated:
        tr_counts = row_counts(translated)
        parts.append(
            A.violations(
                "audit_row_counts",
                A.audit_row_counts(raw_counts, tr_counts),
                True,
                error=F.format_string("raw rows %d, translated rows %d", "raw_rows", "translated_rows"),
            )
        )
        parts.append(
            A.violations(
                "audit_missing_columns",
                A.audit_missing_columns(
                    cat.where(F.col("layer") == "Raw"), cat.where(F.col("layer") == "Translated")
                ),
                True,
                variable="column_name",
                error=F.lit("column missing from translated table"),
            )
        )
    parity = A.audit_null_parity(spark, raw, translated, codebook, exclusions)
    if wh is not None:
        parity = wh.write(parity, "Metadata", "TranslationErrors")
    parts.append(A.violations("audit_null_parity", parity, False, variable="Variable", error=F.col("Error")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if strict:
        A.raise_on_fatal(out)
    return out


def build_warehouse(
    spark: SparkSession,
    wh: Warehouse,
    manifest: DataFrame,
    fetches: DataFrame,
    exclusions: DataFrame,
    codebook: DataFrame,
    table_descriptions: DataFrame,
    variable_descriptions: DataFrame,
    term_mappings: DataFrame,
    landed: dict[str, DataFrame] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest, load metadata and mappings, translate every raw table, then audit.

    ``landed`` are survey tables already landed (stored in the raw layer
    with a RowId first). Returns ``(layer, table_name, rows, build_status)``
    for every stored table; ``build_status`` is ``failed`` when any fatal
    audit violation exists. Tables are written either way; with ``strict`` such a
    violation then raises :class:`~tessera.operators.audit.AuditFailure`.
    """
    if landed:
        stage_raw(wh, landed)
    ingest_survey_files(spark, manifest, fetches, exclusions, wh)
    raw = raw_tables(wh)
    load_metadata(spark, wh, raw, codebook, table_descriptions, variable_descriptions)
    wh.write(load_ontology_mappings(term_mappings), "Ontology", "VariableMappings")
    translate_all(spark, wh, raw, codebook)
    translated = translated_tables(wh)
    found = audit_warehouse(spark, raw, translated, codebook, table_descriptions, exclusions, wh, strict)
    failed = found.where(F.col("fatal")).limit(1).count() > 0
    status = "failed" if failed else "passed"
    stored = {}
    for layer in ("Raw", "Translated", "Metadata", "Ontology"):
        for t in wh.tables(layer):
            if layer == "Metadata" and t == "VariableInventory":
                continue
            stored[(layer, t)] = wh.read(layer, t)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "rows"
        )
        for (layer, t), df in stored.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("build_status", F.lit(status))


# Reference SQL (DuckDB) over the landed tables, used by the tests.

LOAD_METADATA_SQL = f"""
SELECT 'VariableCodebook' AS "table", (SELECT count(*) FROM codebook) AS rows
UNION ALL SELECT 'QuestionnaireDescriptions', (SELECT count(*) FROM ({DESCRIBE_TABLES_SQL}) d)
UNION ALL SELECT 'QuestionnaireVariables', (SELECT count(*) FROM ({ENRICH_VARIABLES_SQL}) v)
"""
