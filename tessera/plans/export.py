"""Export of the raw layer as plain text, for users without a database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import quote_ident
from tessera.operators.profile import row_counts
from tessera.operators.translate import ROW_ID
from tessera.plans.concurrent import run_each
from tessera.sources.tsv import breaks_lines, read_lines, tsv_lines
from tessera.warehouse import Warehouse

QUARANTINE = "ExportQuarantine"


def export_text_files(spark: SparkSession, tables: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Write each table as tab-separated lines to the Text layer; rows, lines and bytes per table.

    Rows with a tab or line break in a text value could not be read back. They are stored
    as JSON, with the name of their table, in ``Metadata.ExportQuarantine``. An export
    replaces the earlier one, including text of tables that are gone.
    """
    fields = {t: df.select(*(quote_ident(c) for c in df.columns if c != ROW_ID)) for t, df in sorted(tables.items())}

    def write(table: str) -> DataFrame:
        df = fields[table]
        path = warehouse.write_text(tsv_lines(df.where(~breaks_lines(df))), table)
        # Counted in what was written, so a report never claims more than there is.
        size = F.coalesce(F.sum(F.octet_length("line") + 1), F.lit(0)).cast("long")
        return read_lines(spark, path).agg(F.count("*").alias("lines"), size.alias("bytes")).select(F.lit(table).alias("TableName"), "lines", "bytes")

    for gone in set(warehouse.tables("Text")) - set(fields):
        warehouse.remove("Text", gone)
    written = run_each(write, fields)
    empty = spark.createDataFrame([], "TableName string, row string")
    as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")
    aside = [df.where(breaks_lines(df)).select(F.lit(t).alias("TableName"), as_json) for t, df in fields.items()]
    quarantined = warehouse.write(reduce(DataFrame.union, aside, empty), "Metadata", QUARANTINE)
    counts = quarantined.groupBy("TableName").agg(F.count("*").alias("quarantined"))
    report = reduce(DataFrame.union, written, spark.createDataFrame([], "TableName string, lines long, bytes long"))
    if not fields:
        return report.select("TableName", F.lit(0).cast("long").alias("rows"), "lines", F.lit(0).cast("long").alias("quarantined"), "bytes")
    return row_counts(fields).join(report, "TableName").join(counts, "TableName", "left").select(
        "TableName", "rows", "lines", F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"), "bytes"
    )
