"""Ingest: manifest and fetched transport files into raw survey tables.

The flow is one distributed decode and one write per table:

1. Filter the manifest by the exclusion patterns and group files under
   canonical table names.
2. Pick each file's latest complete fetch (contents are joined back by key,
   never shuffled).
3. Decode every file once into the *file store*: a Parquet dataset
   partitioned by table and source file, holding one header row per file
   and one row per observation with values in two maps.
4. Project each table's partition into its wide raw table (union by name,
   types harmonised, text cleaned, key as a long) and write it.

Because the store is partitioned by source file, a refetched file replaces
exactly its own rows (dynamic partition overwrite), which is what the refresh,
upsert and streaming ingests build on.

A file gets a number when it is first loaded and keeps it. A row's ``RowId`` is made
of that number and the record's place in the file, so it stays the same however often
the table is rebuilt, and raw and translated rows go on matching.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import number_text_sql
from tessera.operators.clean import add_cycle, conform_schema, strip_line_breaks
from tessera.operators.manifest import build_exclusions, canonical_name, filter_manifest, load_errors
from tessera.operators.translate import ROW_ID, detect_key
from tessera.sources.fetches import latest_complete_fetches, latest_file_versions
from tessera.sources.xpt import STAGED_SCHEMA, decode_to_maps
from tessera.plans.concurrent import run_each
from tessera.plans.translation import raw_tables, translate_missing
from tessera.warehouse import Warehouse

STORE_LAYER = "_files"
STORE_TABLE = "store"
# The column of a raw table that names each row's source file.
SOURCE = "DataURL"


def kept_files(manifest: DataFrame, exclusions: DataFrame, invert: bool = False) -> DataFrame:
    """Distinct ``(TableName, DataURL)`` of manifest rows that survive the exclusions, or inverted, that do not."""
    return (
        filter_manifest(manifest, exclusions, invert)
        .select(canonical_name("Table").alias("TableName"), "DataURL")
        .distinct()
    )


def number_files(wh: Warehouse, files: DataFrame) -> DataFrame:
    """``(DataURL, SourceKey)`` of all files seen so far; new ones get the next free numbers."""
    urls = files.select("DataURL").distinct()
    last = 0
    if wh.exists(STORE_LAYER, "numbers"):
        known = wh.read(STORE_LAYER, "numbers")
        last = known.agg(F.max("SourceKey")).first()[0] or 0
        urls = urls.join(known, "DataURL", "left_anti")
    order = F.row_number().over(Window.orderBy("DataURL"))
    return wh.write(urls.select("DataURL", (order + F.lit(last)).cast("long").alias("SourceKey")), STORE_LAYER, "numbers", "append")


def stage_files(
    wh: Warehouse, fetches: DataFrame, files: DataFrame, mode: str = "overwrite"
) -> None:
    """Decode the chosen fetches of ``files`` into the file store.

    Only partitions of the files written are replaced.
    """
    chosen = fetches.join(files.join(number_files(wh, files), "DataURL"), "DataURL")
    (
        decode_to_maps(chosen)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("TableName", "SourceKey")
        .parquet(wh.path(STORE_LAYER, STORE_TABLE))
    )


def stored_files(wh: Warehouse) -> DataFrame:
    """``(TableName, DataURL, fetched_at)`` of each decoded file, those without records included."""
    return read_store(wh).where("record = 0").select("TableName", "DataURL", "fetched_at")


def read_store(wh: Warehouse) -> DataFrame:
    # With its schema given, a store without any file reads as empty.
    path = wh.path(STORE_LAYER, STORE_TABLE)
    fs, p = wh._fs(path)
    if not fs.exists(p):
        return wh.spark.createDataFrame([], STAGED_SCHEMA)
    return wh.spark.read.schema(STAGED_SCHEMA).parquet(path)


@dataclass
class TableShape:
    """The union schema of one table over its files: each variable with its spellings."""

    table: str
    variables: dict[str, list[str]]
    text: set[str]
    key: str | None
    files: int


def table_shapes(store: DataFrame, tables: list[str] | None = None) -> dict[str, TableShape]:
    """Union schemas from the header rows of the store (metadata only).

    Variables keep the order of their first position across files; a
    variable that is text in any file is text. Names that differ only in case
    are one variable.
    """
    h = store.where(F.col("record") == 0)
    if tables is not None:
        h = h.where(F.col("TableName").isin(tables))
    rows = (
        h.select("TableName", "DataURL", F.explode("header").alias("v"))
        .groupBy("TableName", F.upper("v.variable").alias("name"))
        .agg(
            F.min("v.variable").alias("variable"),
            F.sort_array(F.collect_set("v.variable")).alias("spellings"),
            F.min("v.ordinal").alias("ordinal"),
            F.bool_or("v.is_text").alias("is_text"),
        )
        .collect()
    )
    files = {
        r["TableName"]: r["n"]
        for r in h.groupBy("TableName").agg(F.count_distinct("DataURL").alias("n")).collect()
    }
    shapes: dict[str, TableShape] = {}
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r["TableName"], []).append(r)
    for t, n in files.items():
        vs = sorted(by_table.get(t, []), key=lambda r: (r["ordinal"], r["variable"]))
        names = {r["variable"]: r["spellings"] for r in vs}
        shapes[t] = TableShape(t, names, {r["variable"] for r in vs if r["is_text"]}, detect_key(list(names)), n)
    return shapes


def project_table(store: DataFrame, shape: TableShape, manifest: DataFrame | None = None) -> DataFrame:
    """The wide raw table of one canonical table, with ``RowId`` and the source file's ``DataURL``.

    Files are unioned by variable name. A variable that is text in any file
    is text, its numeric values written as whole numbers or shortest exact
    decimals; then line breaks are stripped and types conformed (numbers as
    doubles, the key as a long, empty text as NULL). A table named in
    :data:`~tessera.operators.clean.CYCLE_TABLES` gains its file's cycle.
    """
    rows = store.where((F.col("TableName") == F.lit(shape.table)) & (F.col("record") > 0))
    cols = []
    for v, spellings in shape.variables.items():
        keys = [name.replace("\\", "\\\\").replace("'", "\\'") for name in spellings]
        number, text = ("coalesce(" + ", ".join(f"{held}['{k}']" for k in keys) + ")" for held in ("num", "txt"))
        e = F.coalesce(F.expr(text), number_text_sql(number)) if v in shape.text else F.expr(number)
        cols.append(e.alias(v))
    row_id = F.shiftleft("SourceKey", 32) + F.col("record")
    df = conform_schema(strip_line_breaks(rows.select(row_id.alias(ROW_ID), SOURCE, *cols)))
    return df if manifest is None else add_cycle(df, manifest, shape.table, SOURCE)


def variable_inventory(store: DataFrame) -> DataFrame:
    """One ``(Variable, TableName)`` per variable of each table's files, upper-cased."""
    return (
        store.where(F.col("record") == 0)
        .select(F.explode("header.variable").alias("v"), "TableName")
        .select(F.upper(F.rtrim("v")).alias("Variable"), "TableName")
        .distinct()
    )


def add_or_replace(wh: Warehouse, rows: DataFrame, table: str, add: bool) -> None:
    """Store a metadata table, or add the rows that it does not hold yet."""
    if add and table in wh.tables("Metadata"):
        wh.write(rows.subtract(wh.read("Metadata", table)), "Metadata", table, mode="append")
    else:
        wh.write(rows, "Metadata", table)


def ingest_survey_files(
    spark: SparkSession,
    manifest: DataFrame,
    fetches: DataFrame,
    exclusions: DataFrame,
    wh: Warehouse,
    skip_existing: bool = False,
    only: list[str] | None = None,
    excluded: bool = False,
) -> DataFrame:
    """Load every non-excluded manifest table into one raw table per canonical name.

    Writes ``Raw.<TableName>`` for tables with rows, the download-error log
    ``Metadata.DownloadErrors``, the inventory ``Metadata.VariableInventory``
    and the exclusion list ``Metadata.ExcludedTables``. With
    ``skip_existing`` a table whose raw table is already committed is neither
    read nor rewritten, so an interrupted ingest can resume. ``only``
    restricts the run to the named canonical tables. With ``excluded`` the run
    loads the tables that the exclusions leave out, and adds to the warehouse
    and logs of an earlier run.

    Returns ``(TableName, files_read, rows, columns)`` for the tables written
    in this run.
    """
    files = kept_files(manifest, exclusions, invert=excluded)
    if excluded and wh.exists(STORE_LAYER, "numbers"):
        # Files that the earlier run loaded under the same table stay as they are.
        files = files.join(stored_files(wh), ["TableName", "DataURL"], "left_anti")
    if only is not None:
        files = files.where(F.col("TableName").isin(list(only)))
    if skip_existing:
        done = wh.tables("Raw")
        if done:
            files = files.where(~F.col("TableName").isin(done))
    add = skip_existing or excluded
    files = files.cache()
    try:
        versions = latest_file_versions(fetches)
        errors = load_errors(manifest, exclusions, versions, invert=excluded).join(
            files.select(F.col("TableName").alias("DataType"), F.col("DataURL").alias("FileUrl")),
            ["DataType", "FileUrl"],
            "left_semi",
        )
        add_or_replace(wh, errors, "DownloadErrors", add=add)
        static = exclusions.where(F.col("Reason") != F.lit("Limited Access"))
        limited = exclusions.where(F.col("Reason") == F.lit("Limited Access")).select("TableName")
        wh.write(build_exclusions(static, limited), "Metadata", "ExcludedTables")
        tables = [r["TableName"] for r in files.select("TableName").distinct().collect()]
        if not tables:
            return spark.createDataFrame([], "TableName string, files_read int, rows long, columns int")
        stage_files(wh, latest_complete_fetches(fetches), files)
        store = read_store(wh).where(F.col("TableName").isin(tables))
        add_or_replace(wh, variable_inventory(store), "VariableInventory", add=add)
        return write_raw_tables(spark, wh, store, sorted(tables), manifest)
    finally:
        files.unpersist()


def write_raw_tables(
    spark: SparkSession,
    wh: Warehouse,
    store: DataFrame,
    tables: list[str],
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Project and write the raw tables of ``tables`` from the store.

    Tables whose files have no rows any more are removed. A rewritten table loses its
    translated twin, so translating what is missing brings the twin up to date.
    """
    shapes = table_shapes(store, tables)
    counts = {
        r["TableName"]: r["n"]
        for r in store.where(F.col("record") > 0).groupBy("TableName").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    todo = [t for t in tables if t in shapes and counts.get(t, 0) > 0]
    for t in set(shapes) - set(todo):
        # All files of the table are empty now; a landed table of that name stays.
        if wh.exists("Raw", t) and SOURCE in wh.read("Raw", t).columns:
            wh.remove("Raw", t)
            wh.remove("Translated", t)

    def one(t: str) -> tuple:
        shape = shapes[t]
        wh.write(project_table(store, shape, manifest), "Raw", t)
        wh.remove("Translated", t)
        return (t, shape.files, int(counts[t]), len(shape.variables))

    report = run_each(one, todo)
    return spark.createDataFrame(report, "TableName string, files_read int, rows long, columns int")


def ingested_table(
    spark: SparkSession,
    manifest: DataFrame,
    fetches: DataFrame,
    exclusions: DataFrame,
    table: str,
    wh: Warehouse,
) -> DataFrame:
    """Decode and union the files of one canonical table (without storing a raw table)."""
    files = kept_files(manifest, exclusions).where(F.col("TableName") == F.lit(table))
    stage_files(wh, latest_complete_fetches(fetches), files)
    store = read_store(wh).where(F.col("TableName") == F.lit(table))
    shape = table_shapes(store, [table]).get(table)
    if shape is None:
        return spark.createDataFrame([], "SEQN long")
    return project_table(store, shape, manifest).drop(ROW_ID, SOURCE)


def apply_fetches(
    spark: SparkSession, manifest: DataFrame, batch: DataFrame, exclusions: DataFrame, wh: Warehouse
) -> list[str]:
    """Bring the raw tables up to date with a batch of fetches; returns the tables rewritten.

    For each kept file in ``batch``, its latest complete fetch replaces every row stored
    from that file, unless the stored one is as new. Names of the affected tables are
    stored first, so that a run after a stopped one rewrites them as well.
    """
    newest = latest_complete_fetches(batch)
    files = kept_files(manifest, exclusions).join(newest.select("DataURL", "fetched_at"), "DataURL")
    tables: set[str] = set()
    if wh.exists(STORE_LAYER, "numbers"):
        stored = stored_files(wh).withColumnRenamed("fetched_at", "stored_at")
        files = files.join(stored, ["TableName", "DataURL"], "left").where("stored_at IS NULL OR fetched_at > stored_at")
        if wh.exists(STORE_LAYER, "unfinished"):
            tables |= {r.TableName for r in wh.read(STORE_LAYER, "unfinished").collect()}
    touched = files.select("TableName", "DataURL").distinct().cache()
    try:
        tables |= {r.TableName for r in touched.select("TableName").distinct().collect()}
        if tables:
            names = spark.createDataFrame([(t,) for t in sorted(tables)], "TableName string")
            wh.write(names, STORE_LAYER, "unfinished")
            stage_files(wh, newest, touched)
            store = read_store(wh).where(F.col("TableName").isin(list(tables)))
            write_raw_tables(spark, wh, store, sorted(tables), manifest)
            wh.write(names.limit(0), STORE_LAYER, "unfinished")
    finally:
        touched.unpersist()
    return sorted(tables)


def upsert_refetched_files(
    spark: SparkSession,
    manifest: DataFrame,
    batch: DataFrame,
    exclusions: DataFrame,
    wh: Warehouse,
) -> DataFrame:
    """Merge a later batch of fetches into the loaded raw tables.

    Rows of refetched files are replaced, rows of other files stay, and incomplete
    fetches change nothing. Returns ``(TableName, DataURL, rows, fetched_at)`` per file
    present after the merge.
    """
    apply_fetches(spark, manifest, batch, exclusions, wh)
    return store_files_report(read_store(wh))


def refresh_warehouse(
    spark: SparkSession,
    manifest: DataFrame,
    batch: DataFrame,
    exclusions: DataFrame,
    codebook: DataFrame,
    wh: Warehouse,
) -> DataFrame:
    """Bring raw and translated tables, inventory and error log up to date with later fetches.

    Only tables with new or changed files are rewritten and translated again. Rows of
    unchanged files keep their ``RowId``. Returns one row per table with a readable file:
    how many of its files are unchanged, replaced and added, its raw rows before and after,
    and how many of them come from unchanged files.
    """
    columns = ("TableName", "DataURL", "fetched_at")
    sizes = lambda: read_store(wh).groupBy(*columns).agg(F.count_if(F.col("record") > 0).alias("rows"))
    before = wh.write(sizes(), STORE_LAYER, "before-refresh") if wh.exists(STORE_LAYER, "numbers") else None
    rewritten = apply_fetches(spark, manifest, batch, exclusions, wh)
    tables = {t: df for t, df in raw_tables(wh).items() if t in rewritten}
    translate_missing(spark, wh, tables, codebook)
    store = read_store(wh)
    wh.write(variable_inventory(store), "Metadata", "VariableInventory")
    missing = kept_files(manifest, exclusions).select(F.col("TableName").alias("DataType"), F.col("DataURL").alias("FileUrl"))
    if wh.exists("Metadata", "DownloadErrors"):
        missing = missing.union(wh.read("Metadata", "DownloadErrors").select("DataType", "FileUrl")).distinct()
    loaded = stored_files(wh).select(F.col("TableName").alias("DataType"), F.col("DataURL").alias("FileUrl"))
    wh.write(missing.join(loaded, ["DataType", "FileUrl"], "left_anti").withColumn("Error", F.lit("error")), "Metadata", "DownloadErrors")
    after = sizes()
    old = (after.limit(0) if before is None else before).withColumnsRenamed({"rows": "old_rows", "fetched_at": "old_at"})
    both = after.join(old, ["TableName", "DataURL"], "left")
    same = F.col("old_at") == F.col("fetched_at")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return both.groupBy("TableName").agg(
        F.count_if(same).cast("int").alias("files_unchanged"),
        F.count_if(~same).cast("int").alias("files_replaced"),
        F.count_if(F.col("old_at").isNull()).cast("int").alias("files_added"),
        total("old_rows").alias("rows_before"),
        total("rows").alias("rows"),
        total(F.when(same, F.col("rows"))).alias("rows_kept"),
    )


def store_files_report(store: DataFrame, empty: bool = False) -> DataFrame:
    """``(TableName, DataURL, rows, fetched_at)`` per file held in the store, ``empty`` ones only if asked for."""
    return (
        store.groupBy("TableName", "DataURL")
        .agg(F.count_if(F.col("record") > 0).alias("rows"), F.max("fetched_at").alias("fetched_at"))
        .where((F.col("rows") > 0) | F.lit(empty))
    )


def excluded_run_report(wh: Warehouse, manifest: DataFrame, first: DataFrame) -> DataFrame:
    """Per table of the manifest: files read and added, rows, variables and errors after both runs.

    ``first`` holds the files of the first run, with a column ``first``.
    """
    tables = manifest.select(canonical_name("Table").alias("TableName")).distinct()
    files = (
        store_files_report(read_store(wh), empty=True)
        .join(first, ["TableName", "DataURL"], "left")
        .groupBy("TableName")
        .agg(F.count("*").alias("files_read"), F.count_if(F.col("first").isNull()).alias("files_added"), F.sum("rows").alias("rows"))
    )
    variables = wh.read("Metadata", "VariableInventory").groupBy("TableName").agg(F.count("*").alias("variables"))
    errors = wh.read("Metadata", "DownloadErrors").groupBy(F.col("DataType").alias("TableName"))
    found = reduce(
        lambda a, b: a.join(b, "TableName", "left"), [tables, files, variables, errors.agg(F.count_distinct("FileUrl").alias("errors"))]
    )
    number = lambda c, kind="int": F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return found.select(
        "TableName", number("files_read"), number("files_added"), number("rows", "long"), number("variables"), number("errors")
    )
