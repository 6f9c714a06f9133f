"""Schema catalog, key detection, column classes and NULL profiles.

The catalog is built from table schemas (metadata, never rows). Profiles are
one aggregate per table, so each table is scanned once however wide it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import KEY_PRIORITY, RANGE_LABEL, norm_name
from tessera.operators.translate import ROW_ID

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
    ]
)


def catalog_snapshot(spark: SparkSession, layers: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """``(layer, table_name, column_name, ordinal, data_type)`` for every stored column.

    ``layers`` maps a layer name to its tables. Only schemas are read.
    """
    rows = []
    for layer, tables in layers.items():
        for name, df in tables.items():
            for i, f in enumerate(df.schema.fields, start=1):
                rows.append((layer, name, f.name, i, f.dataType.simpleString()))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def detect_keys(spark: SparkSession, catalog: DataFrame, priorities=KEY_PRIORITY) -> DataFrame:
    """Per table, the highest-priority key column present (exact name), else NULL."""
    pr = spark.createDataFrame(
        [(k, i) for i, k in enumerate(priorities)], "column_name string, priority int"
    )
    found = (
        catalog.join(F.broadcast(pr), "column_name")
        .groupBy("table_name")
        .agg(F.min_by("column_name", "priority").alias("key_column"))
    )
    tables = catalog.select("table_name").distinct()
    return tables.join(found, "table_name", "left").select(
        F.col("table_name").alias("TableName"), "key_column"
    )


def classify_columns(
    spark: SparkSession, catalog: DataFrame, codebook: DataFrame, priorities=KEY_PRIORITY
) -> DataFrame:
    """Every non-key column of each table as ``numeric`` or ``categorical``.

    A column is numeric when any codebook row of its table and variable reads
    ``Range of Values``; every other column is categorical, with or without
    codebook rows. ``RowId`` is left out.
    """
    keys = detect_keys(spark, catalog, priorities).withColumnRenamed("TableName", "table_name")
    ranged = (
        codebook.where(F.col("ValueDescription") == F.lit(RANGE_LABEL))
        .select(norm_name("TableName").alias("_t"), norm_name("Variable").alias("_v"))
        .distinct()
        .withColumn("_numeric", F.lit(True))
    )
    c = catalog.join(keys, "table_name", "left").where(
        (F.col("column_name") != F.lit(ROW_ID))
        & (F.col("key_column").isNull() | (F.col("column_name") != F.col("key_column")))
    )
    j = c.join(
        ranged,
        (norm_name(c["table_name"]) == ranged["_t"]) & (norm_name(c["column_name"]) == ranged["_v"]),
        "left",
    )
    return j.select(
        F.col("table_name").alias("TableName"),
        "column_name",
        "ordinal",
        F.when(F.col("_numeric"), F.lit("numeric")).otherwise(F.lit("categorical")).alias("kind"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """``(column_name, rows, nulls)`` for every column, from one aggregate.

    NaN is a value, not a NULL.
    """
    cols = df.columns
    # count(c) counts non-NULL cells (NaN included), so NULLs are rows - count(c).
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("filled")) for i, c in enumerate(cols)]
        )
    ).alias("s")
    return one.select(F.col("__rows").alias("rows"), stacked).select(
        "s.column_name", "rows", (F.col("rows") - F.col("s.filled")).cast("long").alias("nulls")
    )


def tables_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`null_profile` of several tables as one result with ``TableName``."""
    parts = [
        null_profile(df).select(F.lit(name).alias("TableName"), "column_name", "rows", "nulls")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(TableName, rows)`` for several tables, as one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("TableName"), "rows") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) over the landed tables, used by the tests.

_LANDED_SQL = (
    "(VALUES ('demographics', 'DEMO'), ('diabetes_survey', 'DIQ'), ('lab_panel', 'LABPNL'), "
    "('dietary_foods', 'DRXIFF'), ('food_codes', 'DRXFCD')) AS landed(file, name)"
)

CATALOG_SNAPSHOT_SQL = f"""
SELECT 'Raw' AS layer, landed.name AS table_name, c.column_name,
       CAST(c.ordinal_position AS INTEGER) AS ordinal,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
            WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(c.data_type) END AS data_type
FROM information_schema.columns c JOIN {_LANDED_SQL} ON c.table_name = landed.file
"""

DETECT_KEY_SQL = f"""
SELECT landed.name AS TableName,
       (SELECT c.column_name FROM information_schema.columns c
        JOIN (VALUES ('SEQN', 0), ('SAMPLEID', 1), ('DRXFDCD', 2), ('DRXMC', 3), ('POOLID', 4)) AS k(col, pr)
          ON c.column_name = k.col
        WHERE c.table_name = landed.file ORDER BY k.pr LIMIT 1) AS key_column
FROM {_LANDED_SQL}
"""

CLASSIFY_COLUMNS_SQL = f"""
WITH cols AS (
  SELECT landed.name AS TableName, c.column_name, CAST(c.ordinal_position AS INTEGER) AS ordinal
  FROM information_schema.columns c JOIN {_LANDED_SQL} ON c.table_name = landed.file),
keys AS ({DETECT_KEY_SQL}),
ranged AS (
  SELECT DISTINCT upper(rtrim(TableName)) AS t, upper(rtrim(Variable)) AS v
  FROM codebook WHERE ValueDescription = 'Range of Values')
SELECT cols.TableName, cols.column_name, cols.ordinal,
       CASE WHEN EXISTS (SELECT 1 FROM ranged r WHERE r.t = upper(rtrim(cols.TableName))
                         AND r.v = upper(rtrim(cols.column_name))) THEN 'numeric' ELSE 'categorical' END AS kind
FROM cols JOIN keys ON cols.TableName = keys.TableName
WHERE cols.column_name <> 'RowId' AND (keys.key_column IS NULL OR cols.column_name <> keys.key_column)
"""


def _null_profile_sql(table: str, name: str | None = None) -> str:
    label = "" if name is None else f"'{name}' AS TableName, "
    return (
        f"SELECT {label}name AS column_name, count(*) AS rows, count(*) - count(value) AS nulls "
        f"FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) "
        f"UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name"
    )


NULL_PROFILE_SQL = _null_profile_sql("lab_panel")

WAREHOUSE_NULL_PROFILE_SQL = " UNION ALL ".join(
    _null_profile_sql(f, n)
    for f, n in [
        ("demographics", "DEMO"),
        ("diabetes_survey", "DIQ"),
        ("lab_panel", "LABPNL"),
        ("dietary_foods", "DRXIFF"),
        ("food_codes", "DRXFCD"),
    ]
)
