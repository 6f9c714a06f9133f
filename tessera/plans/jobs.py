"""Jobs over a source folder of landed tables.

Each job takes a ``SparkSession`` and the folder that holds the landed tables
(``<name>.parquet``), runs one piece of warehouse work as Spark operations and
returns the result as a DataFrame. Jobs that store tables write them into a
fresh :class:`~tessera.warehouse.Warehouse` under the cluster's shared folder
unless one is passed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import analysis, audit, coverage, metadata, population, profile, reshape
from tessera.operators import manifest as manifest_ops
from tessera.operators.profile import catalog_snapshot, detect_keys, row_counts, tables_null_profile
from tessera.operators.translate import ROW_ID, label_coverage, plan_translation, translate_table, with_row_id
from tessera.plans import build, export, ingest, translation
from tessera.sources import fetches, tsv, xpt
from tessera.sources.landed import RAW_TABLE_FILES, landed_raw_tables, read_landed
from tessera.streaming import ingest_stream
from tessera.warehouse import Warehouse


def _wh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse if warehouse is not None else Warehouse.fresh(spark)


def _codebook(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "codebook")


def _raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_landed(spark, source_dir, RAW_TABLE_FILES[table])


# ---------------------------------------------------------------- translation


def translate_landed(
    spark: SparkSession, source_dir: str, table: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Translate one landed survey table and store it as its translated twin."""
    wh = _wh(spark, warehouse)
    out = translate_table(_raw(spark, source_dir, table), _codebook(spark, source_dir), table)
    return wh.write(out, "Translated", table)


def translate_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the demographics table (DEMO); continuous columns and NULLs stay."""
    return translate_landed(spark, source_dir, "DEMO")


def translate_diabetes_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the diabetes questionnaire (DIQ); ages at diagnosis stay numbers."""
    return translate_landed(spark, source_dir, "DIQ")


def translate_dietary_foods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the individual-foods table (DRXIFF), the largest and most skewed."""
    return translate_landed(spark, source_dir, "DRXIFF")


def translate_food_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the food-code descriptions (DRXFCD), keyed by food code."""
    return translate_landed(spark, source_dir, "DRXFCD")


def decoded_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographic rows per decoded (gender, race) pair, NULL as its own group."""
    t = translate_table(_raw(spark, source_dir, "DEMO"), _codebook(spark, source_dir), "DEMO")
    return t.groupBy("RIAGENDR", "RIDRETH1").agg(F.count(F.lit(1)).alias("rows"))


def translation_label_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed table and categorical column, cells labelled by the codebook and cells left as codes.

    A high share of unlabelled cells points at codes the codebook does not
    list (or at a column that should have been marked continuous).
    """
    cb = _codebook(spark, source_dir)
    parts = []
    for t, df in _landed(spark, source_dir).items():
        parts.append(label_coverage(df, plan_translation(df, cb, t)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` translated demographic rows by SEQN, ties broken by RowId."""
    t = translate_table(_raw(spark, source_dir, "DEMO"), _codebook(spark, source_dir), "DEMO")
    cols = [c for c in t.columns if c != ROW_ID]
    return t.orderBy("SEQN", ROW_ID).limit(n).select(*cols)


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_landed(spark, source_dir, name)


def _landed(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return landed_raw_tables(spark, source_dir)


# ------------------------------------------------------------ analysis


def cohort_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab, demographic and diabetes rows joined on SEQN for the albumin analysis."""
    return analysis.cohort_join(
        _raw(spark, source_dir, "LABPNL"), _raw(spark, source_dir, "DEMO"), _raw(spark, source_dir, "DIQ")
    )


def complete_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort rows with all five inputs present and a yes/no diabetes answer."""
    return analysis.complete_cases(cohort_join(spark, source_dir))


def derive_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analysis measures of the complete cohort rows, keyed by SEQN."""
    return analysis.derive_measures(complete_cases(spark, source_dir))


def cohort_ratio(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The albumin-to-creatinine analysis table, stored as ``Analysis.AlbuminCreatinineRatio``."""
    wh = _wh(spark, warehouse)
    c = analysis.cohort_ratio(
        _raw(spark, source_dir, "LABPNL"), _raw(spark, source_dir, "DEMO"), _raw(spark, source_dir, "DIQ")
    )
    return wh.write(c, "Analysis", "AlbuminCreatinineRatio")


def cohort_by_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort rows and mean albumin-creatinine ratio per survey cycle and diabetes status."""
    return analysis.cohort_by_cycle(
        _raw(spark, source_dir, "LABPNL"), _raw(spark, source_dir, "DEMO"), _raw(spark, source_dir, "DIQ")
    )


def analyte_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank correlation of every pair of laboratory analytes."""
    return analysis.analyte_correlations(_raw(spark, source_dir, "LABPNL"), Warehouse.fresh(spark))


def diabetes_odds_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The population's odds of diabetes, with errors that respect the survey design."""
    lab, demo, diabetes = (_raw(spark, source_dir, t) for t in ("LABPNL", "DEMO", "DIQ"))
    return analysis.diabetes_odds(lab, demo, diabetes, Warehouse.fresh(spark))


def analyte_wide_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each analyte's association with the albumin-creatinine ratio, adjusted for the model's covariates."""
    return analysis.analyte_wide_association(
        _raw(spark, source_dir, "LABPNL"), _raw(spark, source_dir, "DEMO"), _raw(spark, source_dir, "DIQ")
    )


def exposure_reference_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population reference ranges of every laboratory analyte per survey cycle."""
    lab = _raw(spark, source_dir, "LABPNL")
    analytes = [c for c in lab.columns if c in ("URXUMS", "URXUCR") or c.startswith("LBX")]
    return population.reference_ranges(lab, _raw(spark, source_dir, "DEMO"), analytes)


def population_answer_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the population giving each answer of the diabetes questionnaire, with design-based errors."""
    raw, codebook = with_row_id(_raw(spark, source_dir, "DIQ")), _codebook(spark, source_dir)
    plan = plan_translation(raw, codebook, "DIQ")
    answers = reshape.unpivot_responses(translate_table(raw, codebook, "DIQ"), plan.categorical, plan.key)
    return population.answer_shares(
        answers.select(plan.key, "Variable", F.col("Response").alias("answer")), _raw(spark, source_dir, "DEMO")
    )


def dietary_intake_by_respondent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each respondent's energy, protein, carbohydrate and sugar on recall day one, with demographics."""
    return population.dietary_intake(_raw(spark, source_dir, "DRXIFF"), _raw(spark, source_dir, "DEMO"))


def nutrient_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which foods supply the population's energy, protein, carbohydrate and sugar, per survey cycle."""
    return population.nutrient_sources(*(_raw(spark, source_dir, t) for t in ("DRXIFF", "DEMO", "DRXFCD")))


def glm_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-term and per-model statistics of the Gaussian model of the ratio."""
    model, names = analysis.fit_glm(cohort_ratio(spark, source_dir))
    return analysis.glm_summary(spark, model, names)


def fit_glm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients of the ratio on gender, age, ethnicity and diabetes."""
    return glm_summary(spark, source_dir).select("term", "estimate")


def cohort_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the cohort, drop NULL ratios, fit the model and report each term."""
    return glm_summary(spark, source_dir).select(
        "term", "estimate", "std_error", "t_value", "p_value", "exp_estimate", "n"
    )


# ------------------------------------------------------------ manifest and files


def filter_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest rows of tables that no exclusion pattern matches."""
    return manifest_ops.filter_manifest(_t(spark, source_dir, "manifest"), _t(spark, source_dir, "excluded_tables"))


def filter_manifest_inverted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest rows of excluded tables only, for loading them on request."""
    return manifest_ops.filter_manifest(
        _t(spark, source_dir, "manifest"), _t(spark, source_dir, "excluded_tables"), invert=True
    )


def canonical_table_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest table names merged by case into canonical upper-case names."""
    return manifest_ops.canonical_table_names(_t(spark, source_dir, "manifest"))


def build_exclusions(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The exclusion list (static rows, then Limited Access ones), stored as ExcludedTables."""
    wh = _wh(spark, warehouse)
    ex = _t(spark, source_dir, "excluded_tables")
    static = ex.where(F.col("Reason") != F.lit(manifest_ops.LIMITED_ACCESS))
    limited = ex.where(F.col("Reason") == F.lit(manifest_ops.LIMITED_ACCESS)).select("TableName")
    return wh.write(manifest_ops.build_exclusions(static, limited), "Metadata", "ExcludedTables")


def latest_file_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current version per fetched file: latest fetch, fetch count, completeness."""
    return fetches.latest_file_versions(_t(spark, source_dir, "xpt_files"))


def manifest_load_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files each canonical table reads after exclusions, and whether each is readable."""
    return manifest_ops.manifest_load_plan(
        _t(spark, source_dir, "manifest"),
        _t(spark, source_dir, "excluded_tables"),
        fetches.latest_file_versions(_t(spark, source_dir, "xpt_files")),
    )


def load_errors(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Kept files without a complete fetch, stored as the DownloadErrors log."""
    wh = _wh(spark, warehouse)
    errs = manifest_ops.load_errors(
        _t(spark, source_dir, "manifest"),
        _t(spark, source_dir, "excluded_tables"),
        fetches.latest_file_versions(_t(spark, source_dir, "xpt_files")),
    )
    return wh.write(errs, "Metadata", "DownloadErrors")


def scan_xpt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fetched transport file decoded into long form."""
    return xpt.scan_xpt(_t(spark, source_dir, "xpt_files"))


def _ingest_inputs(spark: SparkSession, source_dir: str):
    return (
        _t(spark, source_dir, "manifest"),
        _t(spark, source_dir, "xpt_files"),
        _t(spark, source_dir, "excluded_tables"),
    )


def _one_ingested(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    m, x, e = _ingest_inputs(spark, source_dir)
    return ingest.ingested_table(spark, m, x, e, table, Warehouse.fresh(spark))


def union_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """All files of BPQX unioned by column name; a column absent from a file is NULL."""
    return _one_ingested(spark, source_dir, "BPQX")


def harmonize_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files of PSAX unioned although KID221 is numeric in some and text in others."""
    return _one_ingested(spark, source_dir, "PSAX")


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """ALQX loaded with its stored types: key as a long, numbers as doubles."""
    return _one_ingested(spark, source_dir, "ALQX")


def strip_line_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """PAQX's free text with every CR LF pair deleted."""
    return _one_ingested(spark, source_dir, "PAQX").select("SEQN", "PAQ_TXT")


def ingest_survey_files(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, excluded: bool = False
) -> DataFrame:
    """Load every kept manifest table from its transport files into the raw layer."""
    m, x, e = _ingest_inputs(spark, source_dir)
    return ingest.ingest_survey_files(spark, m, x, e, _wh(spark, warehouse), excluded=excluded)


def variable_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each variable of each ingested table once, upper-cased, from the files read."""
    wh = Warehouse.fresh(spark)
    ingest_survey_files(spark, source_dir, wh)
    return wh.read("Metadata", "VariableInventory")


def translate_loaded_surveys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the transport files, then translate every ingested table."""
    wh = Warehouse.fresh(spark)
    ingest_survey_files(spark, source_dir, wh)
    return translation.translate_all(spark, wh, translation.raw_tables(wh), _codebook(spark, source_dir))


def stream_ingest_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the fetch log read as a stream; report rows per table once drained."""
    wh = Warehouse.fresh(spark)
    m, _, e = _ingest_inputs(spark, source_dir)
    # As a pattern, the path may name a single file as well as a folder of files.
    src = ingest_stream.read_fetch_stream(spark, f"{source_dir.rstrip('/')}/xpt_files[.]parquet")
    q = ingest_stream.start_stream_ingest(spark, src, m, e, wh)
    q.awaitTermination()
    return ingest_stream.stream_tables_report(wh)


# ------------------------------------------------------------ translation and layers


def translate_all(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Translate every landed raw table in name order into the translated layer."""
    wh = _wh(spark, warehouse)
    return translation.translate_all(spark, wh, _landed(spark, source_dir), _codebook(spark, source_dir))


def _translated_wh(spark: SparkSession, source_dir: str) -> Warehouse:
    wh = Warehouse.fresh(spark)
    translate_all(spark, source_dir, wh)
    return wh


def translate_long_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Translate DIQ by unpivot, decode, pivot and reattach, as a cross-check."""
    wh = Warehouse.fresh(spark)
    raw = translation.stage_raw(wh, {"DIQ": _raw(spark, source_dir, "DIQ")})["DIQ"]
    cb = _codebook(spark, source_dir)
    plan = plan_translation(raw, cb, "DIQ")
    return reshape.translate_long(raw, cb, "DIQ", plan.key, plan.categorical, plan.numeric)


def _diq_long(spark: SparkSession, source_dir: str):
    raw = with_row_id(_raw(spark, source_dir, "DIQ"))
    cb = _codebook(spark, source_dir)
    plan = plan_translation(raw, cb, "DIQ")
    return raw, cb, plan


def unpivot_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """DIQ's non-null categorical cells as (RowId, SEQN, Variable, Response)."""
    raw, _, plan = _diq_long(spark, source_dir)
    return reshape.unpivot_responses(raw, plan.categorical, plan.key)


def decode_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """DIQ's long-form responses with codes replaced by their labels."""
    raw, cb, plan = _diq_long(spark, source_dir)
    return reshape.decode_responses(reshape.unpivot_responses(raw, plan.categorical, plan.key), cb, "DIQ")


def pivot_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded DIQ responses pivoted back to one wide row per RowId."""
    raw, cb, plan = _diq_long(spark, source_dir)
    long = reshape.decode_responses(reshape.unpivot_responses(raw, plan.categorical, plan.key), cb, "DIQ")
    return reshape.pivot_responses(long, plan.categorical, plan.key)


def reattach_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivoted DIQ rows with the continuous columns joined back by RowId."""
    wh = Warehouse.fresh(spark)
    raw = translation.stage_raw(wh, {"DIQ": _raw(spark, source_dir, "DIQ")})["DIQ"]
    cb = _codebook(spark, source_dir)
    plan = plan_translation(raw, cb, "DIQ")
    long = reshape.decode_responses(reshape.unpivot_responses(raw, plan.categorical, plan.key), cb, "DIQ")
    pivoted = reshape.pivot_responses(long, plan.categorical, plan.key)
    return reshape.reattach_numeric(pivoted, raw, plan.key, plan.categorical, plan.numeric)


def audit_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables whose translated twin has a different row count (fatal)."""
    wh = _translated_wh(spark, source_dir)
    raw = _landed(spark, source_dir)
    return audit.audit_row_counts(row_counts(raw), row_counts(translation.translated_tables(wh)))


def audit_missing_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw columns missing from their translated twin (fatal)."""
    wh = _translated_wh(spark, source_dir)
    cat = catalog_snapshot(spark, {"Raw": _landed(spark, source_dir), "Translated": translation.translated_tables(wh)})
    return audit.audit_missing_columns(cat.where(F.col("layer") == "Raw"), cat.where(F.col("layer") == "Translated"))


def audit_null_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL-count differences of codebook variables, stored as TranslationErrors."""
    wh = _translated_wh(spark, source_dir)
    found = audit.audit_null_parity(
        spark,
        _landed(spark, source_dir),
        translation.translated_tables(wh),
        _codebook(spark, source_dir),
        _t(spark, source_dir, "excluded_tables"),
    )
    return wh.write(found, "Metadata", "TranslationErrors")


def audit_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every build-time audit over the landed raw tables and their translated twins."""
    wh = _translated_wh(spark, source_dir)
    return build.audit_warehouse(
        spark,
        _landed(spark, source_dir),
        translation.translated_tables(wh),
        _codebook(spark, source_dir),
        _t(spark, source_dir, "table_descriptions"),
        _t(spark, source_dir, "excluded_tables"),
        wh,
    )


def _landed_and_ingested(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    wh = Warehouse.fresh(spark)
    ingest_survey_files(spark, source_dir, wh)
    return _landed(spark, source_dir) | translation.raw_tables(wh)


def _raw_names_with_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_counts(_landed_and_ingested(spark, source_dir))


def audit_respondent_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown respondents, copied rows and respondents with differing rows, per raw table."""
    return coverage.respondent_links(_landed_and_ingested(spark, source_dir), _raw(spark, source_dir, "DEMO"))


def term_data_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ontology term, how much loaded data measures it."""
    return coverage.term_data_coverage(_t(spark, source_dir, "term_mappings"), _landed_and_ingested(spark, source_dir))


def audit_numeric_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of numeric columns in range, equal to a special code, or not explained by the codebook."""
    return audit.audit_numeric_values(_landed_and_ingested(spark, source_dir), _codebook(spark, source_dir))


def export_text_files(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every raw table written as tab-separated text, with rows that text cannot hold set aside."""
    return export.export_text_files(spark, _landed_and_ingested(spark, source_dir), _wh(spark, warehouse))


def variable_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """In which survey cycles each variable was collected, as what type and how completely."""
    m, x, e = _ingest_inputs(spark, source_dir)
    files = manifest_ops.manifest_load_plan(m, e, fetches.latest_file_versions(x)).select("TableName", "DataURL", "Years")
    chosen = fetches.latest_complete_fetches(x).join(files.drop("Years"), "DataURL")
    return coverage.variable_cycles(xpt.file_statistics(chosen), files)


def compare_releases(spark: SparkSession, source_dir: str, cut: str = "2026-07-01T00:00:00Z") -> DataFrame:
    """Differences between the raw layer loaded from the fetches before ``cut`` and from all fetches."""
    m, x, e = _ingest_inputs(spark, source_dir)
    earlier, later = Warehouse.fresh(spark, "earlier"), Warehouse.fresh(spark, "later")
    ingest.ingest_survey_files(spark, m, x.where(F.col("fetched_at") < F.lit(cut).cast("timestamp")), e, earlier)
    ingest.ingest_survey_files(spark, m, x, e, later)
    return coverage.compare_releases(spark, translation.raw_tables(earlier), translation.raw_tables(later))


def ingest_excluded_tables(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the excluded tables after the normal ingest; files, rows and errors per table of the manifest."""
    wh = _wh(spark, warehouse)
    m, x, e = _ingest_inputs(spark, source_dir)
    ingest.ingest_survey_files(spark, m, x, e, wh)
    first = wh.write(ingest.stored_files(wh), ingest.STORE_LAYER, "first-run").select("TableName", "DataURL", F.lit(True).alias("first"))
    ingest.ingest_survey_files(spark, m, x, e, wh, excluded=True)
    return ingest.excluded_run_report(wh, m, first)


def audit_undescribed_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw tables (landed and ingested) that are not described, excluded or exempt."""
    return audit.audit_undescribed_tables(
        _raw_names_with_ingest(spark, source_dir),
        _t(spark, source_dir, "table_descriptions"),
        _t(spark, source_dir, "excluded_tables"),
    )


def audit_unloaded_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Described tables missing from the raw layer, with the same exemptions."""
    return audit.audit_unloaded_tables(
        _raw_names_with_ingest(spark, source_dir),
        _t(spark, source_dir, "table_descriptions"),
        _t(spark, source_dir, "excluded_tables"),
    )


def audit_code_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed code frequencies of categorical columns against published counts."""
    return audit.audit_code_frequencies(_landed(spark, source_dir), _codebook(spark, source_dir))


def audit_schema_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column-name contract of the metadata and ontology tables written by the loaders."""
    wh = Warehouse.fresh(spark)
    load_errors(spark, source_dir, wh)
    load_metadata(spark, source_dir, wh)
    load_ontology_mappings(spark, source_dir, wh)
    tables = {t: wh.read("Metadata", t) for t in wh.tables("Metadata")}
    tables.update({t: wh.read("Ontology", t) for t in wh.tables("Ontology")})
    cat = catalog_snapshot(spark, {"Stored": tables})
    return audit.audit_schema_contract(spark, cat, build.EXPECTED_COLUMNS)


def build_warehouse(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """The whole build: ingest, metadata, mappings, translation, audits.

    With ``strict``, a fatal audit violation raises an error after all tables are written.
    """
    wh = Warehouse.fresh(spark)
    m, x, e = _ingest_inputs(spark, source_dir)
    return build.build_warehouse(
        spark,
        wh,
        m,
        x,
        e,
        _codebook(spark, source_dir),
        _t(spark, source_dir, "table_descriptions"),
        _t(spark, source_dir, "variable_descriptions"),
        _t(spark, source_dir, "term_mappings"),
        landed=_landed(spark, source_dir),
        strict=strict,
    )


# ------------------------------------------------------------ catalog and profiles


def catalog_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of every landed raw table with its position and type."""
    return catalog_snapshot(spark, {"Raw": _landed(spark, source_dir)})


def detect_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw table's entity key column."""
    return detect_keys(spark, catalog_snapshot_job(spark, source_dir))


def classify_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-key raw column classified numeric or categorical from the codebook."""
    return profile.classify_columns(spark, catalog_snapshot_job(spark, source_dir), _codebook(spark, source_dir))


def codebook_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codebook rows, variables and matched columns per raw table."""
    return metadata.codebook_coverage(_codebook(spark, source_dir), catalog_snapshot_job(spark, source_dir))


def codebook_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes with more than one label and the label translation uses."""
    return metadata.codebook_conflicts(_codebook(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL cells per column of the lab panel."""
    return profile.null_profile(_raw(spark, source_dir, "LABPNL"))


def warehouse_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and NULLs of every column of every landed raw table."""
    return tables_null_profile(_landed(spark, source_dir))


# ------------------------------------------------------------ dictionaries and ontology


def strip_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The variable dictionary with every double quote removed."""
    return metadata.strip_quotes(_t(spark, source_dir, "variable_descriptions"))


def override_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The variable dictionary with SEQN's label and description fixed."""
    return metadata.override_labels(_t(spark, source_dir, "variable_descriptions"))


def _inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return build.inventory_of(spark, _landed(spark, source_dir))


def describe_tables(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Dictionary rows of the loaded tables, stored as QuestionnaireDescriptions."""
    wh = _wh(spark, warehouse)
    inv = _inventory(spark, source_dir).select("TableName").distinct()
    d = metadata.describe_tables(_t(spark, source_dir, "table_descriptions"), inv)
    return wh.write(d, "Metadata", "QuestionnaireDescriptions")


def enrich_variables(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Dictionary attributes of every loaded variable, stored as QuestionnaireVariables."""
    wh = _wh(spark, warehouse)
    v = metadata.enrich_variables(_inventory(spark, source_dir), _t(spark, source_dir, "variable_descriptions"))
    return wh.write(v, "Metadata", "QuestionnaireVariables")


def load_metadata(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Codebook and dictionaries written to the Metadata layer; rows per table."""
    return build.load_metadata(
        spark,
        _wh(spark, warehouse),
        _landed(spark, source_dir),
        _codebook(spark, source_dir),
        _t(spark, source_dir, "table_descriptions"),
        _t(spark, source_dir, "variable_descriptions"),
    )


def load_ontology_mappings(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Variable-to-term mappings as text, stored as Ontology.VariableMappings."""
    wh = _wh(spark, warehouse)
    return wh.write(metadata.load_ontology_mappings(_t(spark, source_dir, "term_mappings")), "Ontology", "VariableMappings")


def term_variable_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ontology terms with the survey variables and tables mapped to them."""
    return metadata.term_variable_index(_t(spark, source_dir, "term_mappings"))


# ------------------------------------------------------------ text files


def sink_tsv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the individual-foods table as TSV and read its lines back."""
    wh = Warehouse.fresh(spark)
    path = wh.path("_export", "dietary_foods.tsv")
    tsv.sink_tsv(_raw(spark, source_dir, "DRXIFF"), path)
    return tsv.read_lines(spark, path)


# Reference SQL (DuckDB) over the landed tables, used by the tests.

DECODED_LABEL_COUNTS_SQL = """
WITH labels AS (
  SELECT upper(rtrim(Variable)) AS v, rtrim(CodeOrValue) AS code, max(ValueDescription) AS label
  FROM codebook
  WHERE upper(rtrim(TableName)) = 'DEMO' AND ValueDescription <> 'Range of Values'
    AND rtrim(CodeOrValue) <> '.'
  GROUP BY 1, 2),
codes AS (
  SELECT CAST(CAST(RIAGENDR AS BIGINT) AS VARCHAR) AS g, CAST(CAST(RIDRETH1 AS BIGINT) AS VARCHAR) AS r
  FROM demographics)
SELECT coalesce(lg.label, c.g) AS RIAGENDR, coalesce(lr.label, c.r) AS RIDRETH1, count(*) AS rows
FROM codes c
LEFT JOIN labels lg ON lg.v = 'RIAGENDR' AND lg.code = c.g
LEFT JOIN labels lr ON lr.v = 'RIDRETH1' AND lr.code = c.r
GROUP BY 1, 2
"""
