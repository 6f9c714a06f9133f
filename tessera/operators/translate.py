"""Codebook translation of wide survey tables.

A raw survey table holds one column per variable with answers as codes. Its
translated twin keeps every row and every NULL, passes continuous columns
through untouched and replaces categorical codes with their codebook labels.

The translation is a single projection: each categorical column becomes
``coalesce(label_map[code], code)`` with the column's code map folded into the
plan as a literal. There is no shuffle and no Python in the hot path. Such a map
is searched from its start, so a column with a long code list gets its labels by
a join with the codebook instead, and its cells cost the same however long the
list is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import (
    KEY_PRIORITY,
    MISSING_CODE,
    RANGE_LABEL,
    code_texts,
    norm_name,
    quote_ident,
)

ROW_ID = "RowId"

# Most labels of one column that are embedded in the projection.
MAX_LITERAL_CODES = 200


def _norm(name: str) -> str:
    return name.rstrip(" ").upper()


def detect_key(columns: list[str], priorities=KEY_PRIORITY) -> str | None:
    """The first key column of ``priorities`` present in ``columns`` (exact names)."""
    present = set(columns)
    for k in priorities:
        if k in present:
            return k
    return None


def codebook_slice(codebook: DataFrame, table: str) -> DataFrame:
    """Codebook rows of one table, names normalised, one row per (variable, code).

    ``label`` is the greatest label of the code (ignoring range rows), and
    ``is_range`` tells whether any row of the code marks a continuous variable.
    """
    return (
        codebook.where(norm_name("TableName") == F.lit(_norm(table)))
        .select(
            norm_name("Variable").alias("variable"),
            F.rtrim("CodeOrValue").alias("code"),
            F.col("ValueDescription").alias("label"),
        )
        .groupBy("variable", "code")
        .agg(
            F.max(F.when(F.col("label") != F.lit(RANGE_LABEL), F.col("label"))).alias("label"),
            F.bool_or(F.col("label") == F.lit(RANGE_LABEL)).alias("is_range"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


@dataclass
class TranslationPlan:
    """What translation will do to one table, decided from its codebook slice."""

    table: str
    key: str | None
    categorical: list[str]
    numeric: list[str]
    codebook_rows: int
    codes: dict[str, dict[str, str]] = field(default_factory=dict)
    joined: list[str] = field(default_factory=list)
    codebook: DataFrame | None = field(default=None, repr=False, compare=False)

    @property
    def copied(self) -> bool:
        return self.codebook_rows == 0 or self.key is None or not self.categorical


def plan_translation(
    df: DataFrame,
    codebook: DataFrame,
    table: str,
    key: str | None = None,
    priorities=KEY_PRIORITY,
    max_literal_codes: int = MAX_LITERAL_CODES,
) -> TranslationPlan:
    """Classify the columns of ``df`` and gather the code maps for ``table``.

    This collects one row per variable of the table's codebook slice, which is
    metadata, with its codes if there are at most ``max_literal_codes`` of them. The
    labels of longer lists are joined to the code texts.
    """
    columns = [c for c in df.columns if c != ROW_ID]
    key = key if key is not None else detect_key(columns, priorities)
    labelled = F.col("label").isNotNull() & (F.col("code") != F.lit(MISSING_CODE))
    short = F.count_if(labelled) <= max_literal_codes
    lists = (
        codebook_slice(codebook, table)
        .groupBy("variable")
        .agg(
            F.bool_or("is_range").alias("is_range"),
            F.sum("rows").alias("rows"),
            F.when(short, F.collect_list(F.when(labelled, F.struct("code", "label")))).alias("codes"),
        )
        .collect()
    )
    ranged = {r["variable"] for r in lists if r["is_range"]}
    numeric = [c for c in columns if c != key and _norm(c) in ranged]
    categorical = [c for c in columns if c != key and _norm(c) not in ranged]
    plan = TranslationPlan(table, key, categorical, numeric, int(sum(r["rows"] for r in lists)), codebook=codebook)
    if plan.copied:
        return plan
    by_var = {r["variable"]: r["codes"] for r in lists}
    plan.codes = {c: dict(by_var[_norm(c)]) for c in categorical if by_var.get(_norm(c))}
    plan.joined = [c for c in categorical if _norm(c) in by_var and by_var[_norm(c)] is None]
    return plan


def with_row_id(df: DataFrame) -> DataFrame:
    """Reuse ``RowId`` when present, else number the rows.

    The generated id is unique and non-null within one evaluation of a
    deterministic scan; store the result once so later reads agree.
    """
    if ROW_ID in df.columns:
        return df
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def _label_map(codes: dict[str, str]):
    kv = []
    for k in sorted(codes):
        kv += [F.lit(k), F.lit(codes[k])]
    return F.create_map(*kv)


def _join_labels(texts: DataFrame, plan: TranslationPlan, types: dict[str, T.DataType]) -> DataFrame:
    """Replace codes by their labels in columns with a long code list, by one left join each.

    A code has one label, so rows never multiply and need no identifier.
    """
    labels = codebook_slice(plan.codebook, plan.table).where(
        F.col("label").isNotNull() & (F.col("code") != F.lit(MISSING_CODE))
    )
    for c in plan.joined:
        own = labels.where(F.col("variable") == F.lit(_norm(c))).select(
            F.col("code").alias("_code"), F.col("label").alias("_label")
        )
        code = F.rtrim(F.col(c)) if isinstance(types[c], T.StringType) else F.col(c)
        texts = texts.join(own, code == F.col("_code"), "left")
        texts = texts.withColumn(c, F.coalesce("_label", F.col(c))).drop("_code", "_label")
    return texts


def apply_translation(df: DataFrame, plan: TranslationPlan) -> DataFrame:
    """Project ``df`` into its translated twin following ``plan``.

    Column order is RowId, key, categorical, numeric, each in source order. A
    copied table keeps its columns and gains RowId last when it had none.
    """
    df = with_row_id(df)
    if plan.copied:
        cols = [c for c in df.columns if c != ROW_ID] + [ROW_ID]
        return df.select(*cols)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    # Code texts are computed in their own projection, so the label lookup
    # and its fallback read one value instead of repeating the conversion.
    texts = code_texts(df.select(ROW_ID, plan.key, *plan.categorical, *plan.numeric), plan.categorical)
    if plan.joined:
        texts = _join_labels(texts, plan, types)
    out = [F.col(ROW_ID), F.col(plan.key)]
    for c in plan.categorical:
        text = F.col(c)
        codes = plan.codes.get(c)
        if codes:
            lookup = F.rtrim(text) if isinstance(types[c], T.StringType) else text
            text = F.coalesce(F.try_element_at(_label_map(codes), lookup), text)
        out.append(text.alias(c))
    out += [F.col(c) for c in plan.numeric]
    return texts.select(*out)


def translate_table(
    df: DataFrame,
    codebook: DataFrame,
    table: str,
    key: str | None = None,
    priorities=KEY_PRIORITY,
    max_literal_codes: int = MAX_LITERAL_CODES,
) -> DataFrame:
    """Decode one wide survey table against the codebook rows of ``table``.

    * Rows, repeats and NULLs are preserved; a NULL is never labelled.
    * A column with any ``Range of Values`` row is numeric and passes through.
    * Every other non-key column becomes text: the greatest label of its code,
      or the code's own text (``2.0`` reads ``2``) when the code is unlisted.
    * Only codebook rows of ``table`` apply; names compare upper-cased with
      trailing blanks removed, codes with trailing blanks removed.
    * With no codebook rows, no key or no categorical column the table is
      copied unchanged.
    """
    plan = plan_translation(df, codebook, table, key, priorities, max_literal_codes)
    return apply_translation(df, plan)


def label_coverage(df: DataFrame, plan: TranslationPlan) -> DataFrame:
    """Per categorical column: non-NULL cells, cells given a label, cells left as code text.

    One aggregate over the table when the code map is embedded; otherwise the
    cells are matched against the codebook by the long-form join.
    """
    spark = df.sparkSession
    schema = "TableName string, column_name string, cells long, labelled long, unlabelled long"
    cats = list(plan.categorical)
    if not cats:
        return spark.createDataFrame([], schema)
    if plan.joined:
        from tessera.operators.reshape import unpivot_responses

        long = unpivot_responses(with_row_id(df), cats, plan.key)
        labels = (
            codebook_slice(plan.codebook, plan.table)
            .where(F.col("label").isNotNull() & (F.col("code") != F.lit(MISSING_CODE)))
            .select(F.col("variable").alias("_v"), F.col("code").alias("_c"), F.lit(True).alias("_hit"))
        )
        marked = long.join(
            labels,
            (norm_name(long["Variable"]) == F.col("_v")) & (F.rtrim(long["Response"]) == F.col("_c")),
            "left",
        )
        return (
            marked.groupBy(F.col("Variable").alias("column_name"))
            .agg(F.count(F.lit(1)).alias("cells"), F.count_if(F.col("_hit")).alias("labelled"))
            .select(
                F.lit(plan.table).alias("TableName"),
                "column_name",
                "cells",
                "labelled",
                (F.col("cells") - F.col("labelled")).alias("unlabelled"),
            )
        )
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = code_texts(df.select(*cats), cats)
    aggs = []
    for i, c in enumerate(cats):
        t = texts[quote_ident(c)]
        codes = plan.codes.get(c)
        if codes:
            lookup = F.rtrim(t) if isinstance(types[c], T.StringType) else t
            hit = F.count_if(F.try_element_at(_label_map(codes), lookup).isNotNull())
        else:
            hit = F.lit(0).cast("long")
        aggs += [F.count(t).alias(f"n{i}"), hit.alias(f"l{i}")]
    one = texts.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").cast("long").alias("cells"),
                    F.col(f"l{i}").cast("long").alias("labelled"),
                )
                for i, c in enumerate(cats)
            ]
        )
    ).alias("s")
    return one.select(stacked).select(
        F.lit(plan.table).alias("TableName"),
        "s.column_name",
        "s.cells",
        "s.labelled",
        (F.col("s.cells") - F.col("s.labelled")).alias("unlabelled"),
    )
