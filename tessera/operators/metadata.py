"""Codebook, data dictionary and ontology operators.

These shape the Metadata and Ontology layers: the table and variable
dictionaries joined to what was actually loaded, codebook coverage and
conflicts, and the term-to-variable index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import RANGE_LABEL, SEQN_LABEL, norm_name, strip_quote_chars

# Columns of the variable dictionary as stored in QuestionnaireVariables.
VARIABLE_COLUMNS = (
    "Variable",
    "TableName",
    "Description",
    "Target",
    "SasLabel",
    "UseConstraints",
    "ProcessedText",
    "Tags",
    "VariableID",
    "IsPhenotype",
    "OntologyMapped",
)

# Columns of QuestionnaireDescriptions.
DESCRIPTION_COLUMNS = (
    "Description",
    "TableName",
    "BeginYear",
    "EndYear",
    "DataGroup",
    "UseConstraints",
    "DocFile",
    "DataFile",
    "DatePublished",
)


def strip_quotes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Delete every ``"`` from the given text columns (all text columns by default)."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = set(text if columns is None else columns)
    return df.select(
        *[strip_quote_chars(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def override_labels(
    variables: DataFrame,
    variable: str = "SEQN",
    text: str = SEQN_LABEL,
    label_columns=("SASLabel", "EnglishText"),
) -> DataFrame:
    """Give the key variable one fixed label and description wherever it appears."""
    hit = F.col("Variable") == F.lit(variable)
    return variables.select(
        *[
            F.when(hit, F.lit(text)).otherwise(F.col(c)).alias(c) if c in label_columns else F.col(c)
            for c in variables.columns
        ]
    )


def describe_tables(descriptions: DataFrame, loaded: DataFrame) -> DataFrame:
    """Distinct dictionary rows of the tables that were loaded.

    ``loaded`` has a ``TableName`` column of survey names as spelled in the
    warehouse. The source's descriptive ``TableName`` becomes ``Description``
    and the loaded spelling becomes ``TableName``.
    """
    d = strip_quotes(descriptions)
    names = loaded.select(F.col("TableName").alias("_loaded")).distinct()
    j = d.join(names, norm_name(d["Table"]) == norm_name(names["_loaded"]), "inner")
    return j.select(
        F.col("TableName").alias("Description"),
        F.col("_loaded").alias("TableName"),
        F.col("BeginYear").cast("int").alias("BeginYear"),
        F.col("EndYear").cast("int").alias("EndYear"),
        "DataGroup",
        "UseConstraints",
        "DocFile",
        "DataFile",
        "DatePublished",
    ).distinct()


def enrich_variables(inventory: DataFrame, variables: DataFrame) -> DataFrame:
    """Attach dictionary attributes to every loaded ``(Variable, TableName)`` pair.

    The dictionary is matched on normalised names after removing ``"``; when
    a pair has several dictionary rows, the row with the greatest
    ``EnglishText`` supplies every attribute. Unmatched pairs keep NULLs.
    """
    v = strip_quotes(variables)
    attrs = [
        ("EnglishText", "Description"),
        ("Target", "Target"),
        ("SASLabel", "SasLabel"),
        ("UseConstraints", "UseConstraints"),
        ("ProcessedText", "ProcessedText"),
        ("Tags", "Tags"),
        ("VariableID", "VariableID"),
        ("IsPhenotype", "IsPhenotype"),
        ("OntologyMapped", "OntologyMapped"),
    ]
    best = (
        v.groupBy(norm_name("Table").alias("_t"), norm_name("Variable").alias("_v"))
        .agg(F.max(F.struct(*[F.col(s).alias(o) for s, o in attrs])).alias("a"))
        .select("_t", "_v", "a.*")
    )
    inv = inventory.select("Variable", "TableName")
    j = inv.join(
        best,
        (norm_name(inv["TableName"]) == best["_t"]) & (norm_name(inv["Variable"]) == best["_v"]),
        "left",
    )
    return j.select(*[inv[c] if c in ("Variable", "TableName") else best[c] for c in VARIABLE_COLUMNS])


def override_variable_labels(enriched: DataFrame, variable: str = "SEQN", text: str = SEQN_LABEL):
    """SEQN's Description and SasLabel become the fixed respondent-key text."""
    return override_labels(enriched, variable, text, label_columns=("Description", "SasLabel"))


def codebook_coverage(codebook: DataFrame, catalog: DataFrame) -> DataFrame:
    """Codebook rows, distinct variables and matched columns per raw table.

    ``catalog`` has ``table_name`` and ``column_name`` for every raw column.
    Tables without codebook rows show zeros.
    """
    cb = codebook.select(norm_name("TableName").alias("_t"), norm_name("Variable").alias("_v"))
    per_table = cb.groupBy("_t").agg(
        F.count(F.lit(1)).alias("codebook_rows"), F.count_distinct("_v").alias("variables")
    )
    tables = catalog.select("table_name").distinct()
    cols = catalog.select("table_name", "column_name")
    matched = (
        cols.join(
            cb.distinct(),
            (norm_name(cols["table_name"]) == F.col("_t")) & (norm_name(cols["column_name"]) == F.col("_v")),
            "left_semi",
        )
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).cast("int").alias("matched_columns"))
    )
    j = tables.join(per_table, norm_name(tables["table_name"]) == per_table["_t"], "left").join(
        matched, "table_name", "left"
    )
    return j.select(
        F.col("table_name").alias("TableName"),
        F.coalesce("codebook_rows", F.lit(0)).cast("long").alias("codebook_rows"),
        F.coalesce("variables", F.lit(0)).cast("long").alias("variables"),
        F.coalesce("matched_columns", F.lit(0)).cast("int").alias("matched_columns"),
    )


def codebook_conflicts(codebook: DataFrame) -> DataFrame:
    """Codes listed with two or more distinct labels within one table and variable.

    ``chosen`` is the label translation uses: the greatest by binary comparison.
    """
    return (
        codebook.where(F.col("ValueDescription") != F.lit(RANGE_LABEL))
        .groupBy(
            norm_name("TableName").alias("TableName"),
            norm_name("Variable").alias("Variable"),
            F.rtrim("CodeOrValue").alias("CodeOrValue"),
        )
        .agg(
            F.count_distinct("ValueDescription").cast("int").alias("labels"),
            F.max("ValueDescription").alias("chosen"),
        )
        .where(F.col("labels") >= 2)
    )


def term_variable_index(mappings: DataFrame) -> DataFrame:
    """One row per ontology term with the survey variables and tables mapped to it."""
    t = norm_name("Table")
    return mappings.groupBy("MappedTermCURIE", "Ontology").agg(
        F.max("MappedTermLabel").alias("label"),
        F.count_distinct(t, norm_name("Variable")).alias("variables"),
        F.count_distinct(t).alias("tables"),
        F.max(F.col("MappingScore").try_cast("double")).alias("best_score"),
    )


def load_ontology_mappings(mappings: DataFrame) -> DataFrame:
    """The variable-to-term mappings as text, ``Table`` renamed ``TableName``."""
    return mappings.select(
        *[
            F.col(c).cast("string").alias("TableName" if c == "Table" else c)
            for c in mappings.columns
        ]
    )


# Reference SQL (DuckDB) over the landed tables, used by the tests.

CODEBOOK_CONFLICTS_SQL = """
SELECT upper(rtrim(TableName)) AS TableName, upper(rtrim(Variable)) AS Variable,
       rtrim(CodeOrValue) AS CodeOrValue,
       CAST(count(DISTINCT ValueDescription) AS INTEGER) AS labels,
       max(ValueDescription) AS chosen
FROM codebook WHERE ValueDescription <> 'Range of Values'
GROUP BY 1, 2, 3 HAVING count(DISTINCT ValueDescription) >= 2
"""

TERM_VARIABLE_INDEX_SQL = """
SELECT MappedTermCURIE, Ontology, max(MappedTermLabel) AS label,
       count(DISTINCT upper(rtrim("Table")) || chr(1) || upper(rtrim(Variable))) AS variables,
       count(DISTINCT upper(rtrim("Table"))) AS tables,
       max(TRY_CAST(MappingScore AS DOUBLE)) AS best_score
FROM term_mappings GROUP BY 1, 2
"""

STRIP_QUOTES_SQL = """
SELECT replace(Variable, '"', '') AS Variable, replace("Table", '"', '') AS "Table",
       replace(SASLabel, '"', '') AS SASLabel, replace(EnglishText, '"', '') AS EnglishText,
       replace(UseConstraints, '"', '') AS UseConstraints, replace(Target, '"', '') AS Target,
       replace(Tags, '"', '') AS Tags, replace(ProcessedText, '"', '') AS ProcessedText,
       replace(VariableID, '"', '') AS VariableID, replace(IsPhenotype, '"', '') AS IsPhenotype,
       replace(OntologyMapped, '"', '') AS OntologyMapped
FROM variable_descriptions
"""

OVERRIDE_LABELS_SQL = """
SELECT Variable, "Table",
       CASE WHEN Variable = 'SEQN' THEN 'Respondent sequence number' ELSE SASLabel END AS SASLabel,
       CASE WHEN Variable = 'SEQN' THEN 'Respondent sequence number' ELSE EnglishText END AS EnglishText,
       UseConstraints, Target, Tags, ProcessedText, VariableID, IsPhenotype, OntologyMapped
FROM variable_descriptions
"""

LOAD_ONTOLOGY_MAPPINGS_SQL = """
SELECT Variable, "Table" AS TableName, SourceTermID, SourceTerm, MappedTermLabel, MappedTermCURIE,
       MappedTermIRI, MappingScore, Tags, Ontology
FROM term_mappings
"""

DESCRIBE_TABLES_SQL = """
SELECT DISTINCT replace(t.TableName, '"', '') AS Description, l.name AS TableName,
       t.BeginYear, t.EndYear, replace(t.DataGroup, '"', '') AS DataGroup,
       replace(t.UseConstraints, '"', '') AS UseConstraints, replace(t.DocFile, '"', '') AS DocFile,
       replace(t.DataFile, '"', '') AS DataFile, replace(t.DatePublished, '"', '') AS DatePublished
FROM table_descriptions t
JOIN (VALUES ('DEMO'), ('DIQ'), ('LABPNL'), ('DRXIFF'), ('DRXFCD')) AS l(name)
  ON upper(rtrim(replace(t."Table", '"', ''))) = l.name
"""

CODEBOOK_COVERAGE_SQL = """
WITH landed(file, name) AS (VALUES ('demographics', 'DEMO'), ('diabetes_survey', 'DIQ'),
       ('lab_panel', 'LABPNL'), ('dietary_foods', 'DRXIFF'), ('food_codes', 'DRXFCD')),
cb AS (SELECT upper(rtrim(TableName)) AS t, upper(rtrim(Variable)) AS v FROM codebook)
SELECT landed.name AS TableName,
       (SELECT count(*) FROM cb WHERE cb.t = landed.name) AS codebook_rows,
       (SELECT count(DISTINCT v) FROM cb WHERE cb.t = landed.name) AS variables,
       CAST((SELECT count(*) FROM information_schema.columns c
             WHERE c.table_name = landed.file
               AND EXISTS (SELECT 1 FROM cb WHERE cb.t = landed.name AND cb.v = upper(rtrim(c.column_name))))
            AS INTEGER) AS matched_columns
FROM landed
"""

ENRICH_VARIABLES_SQL = """
WITH landed(file, name) AS (VALUES ('demographics', 'DEMO'), ('diabetes_survey', 'DIQ'),
       ('lab_panel', 'LABPNL'), ('dietary_foods', 'DRXIFF'), ('food_codes', 'DRXFCD')),
inv AS (
  SELECT c.column_name AS Variable, landed.name AS TableName
  FROM information_schema.columns c JOIN landed ON c.table_name = landed.file),
d AS (
  SELECT upper(rtrim(replace("Table", '"', ''))) AS t, upper(rtrim(replace(Variable, '"', ''))) AS v,
         replace(EnglishText, '"', '') AS Description, replace(Target, '"', '') AS Target,
         replace(SASLabel, '"', '') AS SasLabel, replace(UseConstraints, '"', '') AS UseConstraints,
         replace(ProcessedText, '"', '') AS ProcessedText, replace(Tags, '"', '') AS Tags,
         replace(VariableID, '"', '') AS VariableID, replace(IsPhenotype, '"', '') AS IsPhenotype,
         replace(OntologyMapped, '"', '') AS OntologyMapped
  FROM variable_descriptions),
best AS (
  SELECT t, v, arg_max(d, (Description IS NOT NULL, coalesce(Description, ''))) AS a FROM d GROUP BY t, v)
SELECT inv.Variable, inv.TableName, best.a.Description, best.a.Target, best.a.SasLabel,
       best.a.UseConstraints, best.a.ProcessedText, best.a.Tags, best.a.VariableID,
       best.a.IsPhenotype, best.a.OntologyMapped
FROM inv LEFT JOIN best ON best.t = upper(rtrim(inv.TableName)) AND best.v = upper(rtrim(inv.Variable))
"""
