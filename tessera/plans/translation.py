"""Translate the raw layer of a warehouse into its translated layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.translate import apply_translation, plan_translation
from tessera.plans.concurrent import run_each
from tessera.warehouse import Warehouse

REPORT_SCHEMA = "TableName string, rows long, categorical int, numeric int, copied boolean"


def translate_into(
    wh: Warehouse, raw: dict[str, DataFrame], codebook: DataFrame, names: list[str]
) -> list[tuple]:
    """Translate ``names`` (in name order) and write each as ``Translated.<name>``.

    Each write replaces any earlier translated table of that name; raw
    tables are only read. Independent tables are translated side by side.
    Returns report rows in name order.
    """

    def one(t: str) -> tuple:
        df = raw[t]
        plan = plan_translation(df, codebook, t)
        out = wh.write(apply_translation(df, plan), "Translated", t)
        rows = out.count()
        numeric = len(plan.numeric) if not plan.copied else _numeric_when_copied(df, plan)
        categorical = 0 if plan.copied else len(plan.categorical)
        return (t, int(rows), categorical, numeric, plan.copied)

    return run_each(one, sorted(names))


def _numeric_when_copied(df: DataFrame, plan) -> int:
    # A copied table turns nothing into text: every column but the key and
    # RowId passes through.
    return sum(1 for c in df.columns if c not in (plan.key, "RowId"))


def translate_all(spark: SparkSession, wh: Warehouse, raw: dict[str, DataFrame], codebook: DataFrame) -> DataFrame:
    """Translate every raw table, replacing earlier output; one report row per table."""
    return spark.createDataFrame(translate_into(wh, raw, codebook, list(raw)), REPORT_SCHEMA)


def translate_missing(
    spark: SparkSession, wh: Warehouse, raw: dict[str, DataFrame], codebook: DataFrame
) -> DataFrame:
    """Translate only raw tables without a committed translated twin (exact names).

    Tables already translated are neither read nor rewritten, so a stopped
    run can resume. Returns ``(TableName, rows)`` for this run's tables.
    """
    done = set(wh.tables("Translated"))
    todo = [t for t in raw if t not in done]
    rows = translate_into(wh, raw, codebook, todo)
    return spark.createDataFrame([(r[0], r[1]) for r in rows], "TableName string, rows long")


def translated_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read("Translated", t) for t in wh.tables("Translated")}


def raw_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The raw layer without the column that names each row's source file."""
    return {t: wh.read("Raw", t).drop("DataURL") for t in wh.tables("Raw")}


def stage_raw(wh: Warehouse, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Store landed survey tables in the raw layer with a ``RowId`` assigned once."""
    def one(item):
        t, df = item
        if "RowId" not in df.columns:
            df = df.withColumn("RowId", F.monotonically_increasing_id())
        return t, wh.write(df, "Raw", t)

    return dict(run_each(one, list(tables.items())))


# Reference SQL (DuckDB) over the landed tables, used by the tests.

TRANSLATE_ALL_SQL = """
WITH landed(file, name, key) AS (VALUES ('demographics', 'DEMO', 'SEQN'), ('diabetes_survey', 'DIQ', 'SEQN'),
       ('lab_panel', 'LABPNL', 'SEQN'), ('dietary_foods', 'DRXIFF', 'SEQN'), ('food_codes', 'DRXFCD', 'DRXFDCD')),
ranged AS (
  SELECT DISTINCT upper(rtrim(TableName)) AS t, upper(rtrim(Variable)) AS v
  FROM codebook WHERE ValueDescription = 'Range of Values'),
kinds AS (
  SELECT landed.name AS TableName,
         count(*) FILTER (WHERE r.v IS NULL) AS categorical, count(*) FILTER (WHERE r.v IS NOT NULL) AS numeric
  FROM information_schema.columns c JOIN landed ON c.table_name = landed.file
  LEFT JOIN ranged r ON r.t = landed.name AND r.v = upper(rtrim(c.column_name))
  WHERE c.column_name <> landed.key GROUP BY 1),
counts AS (
  SELECT 'DEMO' AS TableName, count(*) AS rows FROM demographics
  UNION ALL SELECT 'DIQ', count(*) FROM diabetes_survey
  UNION ALL SELECT 'LABPNL', count(*) FROM lab_panel
  UNION ALL SELECT 'DRXIFF', count(*) FROM dietary_foods
  UNION ALL SELECT 'DRXFCD', count(*) FROM food_codes),
coded AS (SELECT DISTINCT upper(rtrim(TableName)) AS t FROM codebook)
SELECT k.TableName, c.rows, CAST(k.categorical AS INTEGER) AS categorical, CAST(k.numeric AS INTEGER) AS numeric,
       (k.TableName NOT IN (SELECT t FROM coded) OR k.categorical = 0) AS copied
FROM kinds k JOIN counts c USING (TableName)
"""
