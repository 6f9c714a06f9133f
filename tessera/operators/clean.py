"""Cleaning of decoded survey files: line breaks, types and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import KEY_PRIORITY, blank_to_null, strip_crlf
from tessera.operators.translate import ROW_ID

# Tables that carry the survey cycle of their source file as column ``years``.
CYCLE_TABLES = ("DEMO",)


def strip_line_breaks(df: DataFrame) -> DataFrame:
    """Delete every CR LF pair from all text columns; lone CR, LF and tabs stay."""
    return df.select(
        *[
            strip_crlf(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def conform_schema(df: DataFrame, keys=KEY_PRIORITY) -> DataFrame:
    """Give a loaded table its stored types.

    Key columns become 64-bit integers, other numbers doubles (NaN as NULL),
    text stays text with empty strings as NULL. ``RowId`` stays as it is.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name == ROW_ID:
            e = c
        elif f.name in keys:
            e = c.cast("double").cast("long") if not isinstance(f.dataType, T.StringType) else c.try_cast("double").cast("long")
        elif isinstance(f.dataType, T.StringType):
            e = blank_to_null(c)
        elif isinstance(f.dataType, T.NumericType):
            d = c.cast("double")
            e = F.nanvl(d, F.lit(None).cast("double"))
        else:
            e = c
        out.append(e.alias(f.name))
    return df.select(*out)


def add_cycle(
    rows: DataFrame,
    manifest: DataFrame,
    table: str,
    url_col: str = "DataURL",
    cycle_tables=CYCLE_TABLES,
) -> DataFrame:
    """Add the source file's survey cycle as ``years`` to a table named in ``cycle_tables``.

    ``rows`` carries the source file of each row in ``url_col``; the cycle is
    the manifest ``Years`` of that file under this table. Other tables are
    returned unchanged.
    """
    if table not in cycle_tables:
        return rows
    cycles = (
        manifest.where(F.upper("Table") == F.lit(table.upper()))
        .groupBy(F.col("DataURL").alias("_url"))
        .agg(F.max("Years").alias("years"))
    )
    return rows.join(cycles, rows[url_col] == cycles["_url"], "left").drop("_url")
