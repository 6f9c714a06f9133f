"""Long-form translation: wide to long, decode by join, long to wide.

This is the join-based way to translate a table. It is the path for code
lists too long to embed in a projection, and it cross-checks the direct
projection of :mod:`tessera.operators.translate`: per ``RowId`` both give the
same row.

Every step keys on ``RowId``, never on the entity key, which repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import MISSING_CODE, code_texts, norm_name
from tessera.operators.translate import ROW_ID, codebook_slice

def _ids(key: str | None) -> list[str]:
    return [ROW_ID] + ([key] if key else [])


def unpivot_responses(df: DataFrame, categorical: list[str], key: str | None) -> DataFrame:
    """One ``(RowId, key, Variable, Response)`` row per non-null categorical cell.

    ``Response`` is the code as text (2.0 reads ``2``). NULL cells give no row.
    """
    ids = _ids(key)
    wide = code_texts(df.select(*ids, *categorical), categorical)
    return wide.unpivot(ids, categorical, "Variable", "Response").where(
        F.col("Response").isNotNull()
    )


def decode_responses(long: DataFrame, codebook: DataFrame, table: str) -> DataFrame:
    """Replace each code with the greatest label of the same table and variable.

    Unlisted codes keep their text; the result has exactly one row per input row.
    """
    labels = (
        codebook_slice(codebook, table)
        .where(F.col("label").isNotNull() & (F.col("code") != F.lit(MISSING_CODE)))
        .select("variable", "code", "label")
    )
    cols = [c for c in long.columns if c != "Response"]
    j = long.join(
        labels,
        (norm_name(long["Variable"]) == labels["variable"])
        & (F.rtrim(long["Response"]) == labels["code"]),
        "left",
    )
    return j.select(
        *[long[c] for c in cols], F.coalesce(labels["label"], long["Response"]).alias("Response")
    )


def pivot_responses(long: DataFrame, categorical: list[str], key: str | None) -> DataFrame:
    """One wide row per ``RowId`` present, one text column per categorical variable.

    A cell holds the greatest response for that row and variable, NULL if none.
    """
    ids = _ids(key)
    return long.groupBy(*ids).pivot("Variable", categorical).agg(F.max("Response")).select(
        *ids, *categorical
    )


def reattach_numeric(
    pivoted: DataFrame,
    raw: DataFrame,
    key: str | None,
    categorical: list[str],
    numeric: list[str],
) -> DataFrame:
    """Full outer join on ``RowId`` that brings the continuous columns back.

    Every source row appears once; the key comes from whichever side has it.
    """
    p = pivoted.alias("p")
    r = raw.select(*_ids(key), *numeric).alias("r")
    j = p.join(r, F.col(f"p.{ROW_ID}") == F.col(f"r.{ROW_ID}"), "full")
    out = [F.coalesce(F.col(f"p.{ROW_ID}"), F.col(f"r.{ROW_ID}")).alias(ROW_ID)]
    if key:
        out.append(F.coalesce(F.col(f"p.{key}"), F.col(f"r.{key}")).alias(key))
    out += [F.col(f"p.{c}").alias(c) for c in categorical]
    out += [F.col(f"r.{c}").alias(c) for c in numeric]
    return j.select(*out)


def restore_empty_rows(
    translated: DataFrame, raw: DataFrame, key: str | None, categorical: list[str]
) -> DataFrame:
    """Add back source rows absent from ``translated`` (all answers NULL), by ``RowId``."""
    missing = raw.select(*_ids(key)).join(translated.select(ROW_ID), ROW_ID, "left_anti")
    filler = missing.select(
        *_ids(key), *[F.lit(None).cast("string").alias(c) for c in categorical]
    )
    return translated.unionByName(filler)


def translate_long(
    df: DataFrame,
    codebook: DataFrame,
    table: str,
    key: str | None,
    categorical: list[str],
    numeric: list[str],
) -> DataFrame:
    """Translate ``df`` (which carries ``RowId``) by unpivot, decode, pivot and reattach."""
    long = unpivot_responses(df, categorical, key)
    decoded = decode_responses(long, codebook, table)
    pivoted = pivot_responses(decoded, categorical, key)
    if numeric:
        return reattach_numeric(pivoted, df, key, categorical, numeric)
    return restore_empty_rows(pivoted, df, key, categorical)
