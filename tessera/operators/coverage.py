"""What the loaded tables hold: data per ontology term, variables per cycle, links, releases.

Every table is read once. What leaves a table is one small summary per column, so the
number of terms, cycles or releases that look at it does not matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import norm_name
from tessera.operators.profile import row_counts
from tessera.operators.translate import ROW_ID

KEY = "SEQN"
TERM = ("MappedTermCURIE", "Ontology")


def _name(text: str) -> str:
    return text.rstrip(" ").upper()


def filled_cells(table: str, df: DataFrame, variables: list[str]) -> DataFrame:
    """``(table, variable, bucket, cells, people)`` of the given columns of a table.

    ``people`` is a bitmap of the respondents with a value, in buckets of ids. Bitmaps of
    several columns or tables merge without counting anyone twice.
    """
    held = F.array_compact(F.array(*(F.when(F.col(f"`{v}`").isNotNull(), F.lit(_name(v))) for v in variables)))
    person = F.col(KEY).cast("long") if KEY in df.columns else F.lit(None).cast("long")
    cells = df.select(person.alias("person"), F.explode(held).alias("variable"))
    return (
        cells.groupBy(F.lit(_name(table)).alias("table"), "variable", F.bitmap_bucket_number("person").alias("bucket"))
        .agg(F.count("*").alias("cells"), F.bitmap_construct_agg(F.bitmap_bit_position("person")).alias("people"))
    )


def term_data_coverage(mappings: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per ontology term: variables mapped to it, those loaded, their filled cells and respondents."""
    spark = mappings.sparkSession
    mapped = mappings.select(*TERM, norm_name("Table").alias("table"), norm_name("Variable").alias("variable")).distinct()
    # Names only: which columns of which table any term needs.
    needed = {tuple(r) for r in mapped.select("table", "variable").distinct().collect()}
    used = {t: [c for c in df.columns if c != ROW_ID and (_name(t), _name(c)) in needed] for t, df in tables.items()}
    loaded = spark.createDataFrame(
        [(_name(t), v) for t, columns in used.items() for v in sorted(set(map(_name, columns)))], "table string, variable string"
    )
    found = mapped.groupBy(*TERM).agg(F.count("*").alias("mapped")).join(
        mapped.join(loaded, ["table", "variable"]).groupBy(*TERM).agg(F.count("*").alias("loaded")), list(TERM), "left"
    )
    parts = [filled_cells(t, tables[t], columns) for t, columns in used.items() if columns]
    if not parts:
        return found.select(*TERM, "mapped", *(F.lit(0).cast("long").alias(c) for c in ("loaded", "cells", "respondents")))
    held = (
        mapped.join(reduce(DataFrame.union, parts), ["table", "variable"])
        .groupBy(*TERM, "bucket")
        .agg(F.sum("cells").alias("cells"), F.bitmap_count(F.bitmap_or_agg("people")).alias("people"))
        .groupBy(*TERM)
        .agg(F.sum("cells").alias("cells"), F.sum(F.when(F.col("bucket").isNotNull(), F.col("people"))).alias("respondents"))
    )
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("loaded", "cells", "respondents")]
    return found.join(held, list(TERM), "left").select(*TERM, "mapped", *zero)


def variable_cycles(statistics: DataFrame, files: DataFrame) -> DataFrame:
    """Per variable and survey cycle: files, records, answers and stored type, also where it is absent.

    ``statistics`` comes from :func:`tessera.sources.xpt.file_statistics`; ``files`` holds
    ``(TableName, DataURL, Years)``.
    """
    read = statistics.join(files, ["TableName", "DataURL"])
    cycles = (
        read.where("variable IS NULL").groupBy("TableName", "Years").agg(F.count("*").cast("int").alias("files"), F.sum("records").alias("rows"))
    )
    kinds = F.collect_set(F.when(F.col("is_text"), "text").otherwise("number"))
    present = (
        read.where("variable IS NOT NULL")
        .groupBy("TableName", F.upper("variable").alias("Variable"), "Years")
        .agg(F.count_distinct("DataURL").cast("int").alias("files_with"), F.sum("answered").alias("answered"), kinds.alias("kinds"))
    )
    variables = present.select("TableName", "Variable").distinct()
    return variables.join(cycles, "TableName").join(present, ["TableName", "Variable", "Years"], "left").select(
        "TableName",
        "Variable",
        "Years",
        "files",
        F.coalesce("files_with", F.lit(0)).alias("files_with"),
        "rows",
        F.coalesce("answered", F.lit(0)).cast("long").alias("answered"),
        F.when(F.size("kinds") > 1, "mixed").otherwise(F.get("kinds", F.lit(0))).alias("kind"),
    )


def row_digest(df: DataFrame) -> Column:
    """Equal for two rows if all columns but ``RowId`` are equal, null being equal to null."""

    def value(f: T.StructField) -> Column:
        # Adding zero makes the two zeros of a floating number one.
        return F.col(f"`{f.name}`") + 0.0 if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f"`{f.name}`")

    values = F.struct(*(value(f).alias(f"c{i}") for i, f in enumerate(df.schema) if f.name != ROW_ID))
    return F.unhex(F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256))


def respondent_links(tables: dict[str, DataFrame], demo: DataFrame) -> DataFrame:
    """How each table's rows link to the respondents in ``demo``.

    Counts rows, respondents, those unknown to ``demo``, rows that copy another one, and
    respondents with rows that differ. Rows without a respondent count as rows and copies only.
    """
    parts = [
        df.select(F.lit(t).alias("TableName"), F.col(KEY).cast("long").alias("person"), row_digest(df).alias("row"))
        for t, df in sorted(tables.items())
        if KEY in df.columns
    ]
    known = demo.select(F.col(KEY).cast("long").alias("person")).where("person IS NOT NULL").distinct().withColumn("known", F.lit(True))
    people = (
        reduce(DataFrame.union, parts)
        .groupBy("TableName", "person", "row")
        .agg(F.count("*").alias("rows"))
        .groupBy("TableName", "person")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("different"))
        .join(known, "person", "left")
    )
    is_person = F.col("person").isNotNull()
    return people.groupBy("TableName").agg(
        F.sum("rows").alias("rows"),
        F.count("person").alias("respondents"),
        F.count_if(is_person & F.col("known").isNull()).alias("unknown"),
        F.sum(F.col("rows") - F.col("different")).alias("copied_rows"),
        F.count_if(is_person & (F.col("different") > 1)).alias("multi_row"),
    )


def release_contents(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(TableName, Variable, value)``: row counts of tables, for which ``Variable`` is null, and types of columns."""
    kind = lambda f: "text" if isinstance(f.dataType, T.StringType) else "number"
    columns = spark.createDataFrame(
        [(t, _name(f.name), kind(f)) for t, df in tables.items() for f in df.schema if f.name != ROW_ID],
        "TableName string, Variable string, value string",
    )
    if not tables:
        return columns
    counts = row_counts(tables).select("TableName", F.lit(None).cast("string").alias("Variable"), F.col("rows").cast("string").alias("value"))
    return columns.union(counts)


def compare_releases(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every difference in tables, row counts, columns and types between two releases of a layer."""
    old, new = (release_contents(spark, tables) for tables in (before, after))
    place = F.coalesce("Variable", F.lit(""))
    sides = old.select("TableName", place.alias("at"), F.col("value").alias("before")).join(
        new.select("TableName", place.alias("at"), F.col("value").alias("after")), ["TableName", "at"], "full"
    )
    whole = F.col("at") == ""
    table = Window.partitionBy("TableName")
    lost = F.max(whole & F.col("after").isNull()).over(table)
    gained = F.max(whole & F.col("before").isNull()).over(table)
    one_sided = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
    change = F.when(whole, F.coalesce(F.concat(F.lit("table "), one_sided), F.lit("rows"))).otherwise(
        F.coalesce(F.concat(F.lit("column "), one_sided), F.lit("type"))
    )
    different = sides.withColumns({"lost": lost, "gained": gained}).where(
        ~F.col("before").eqNullSafe(F.col("after")) & (whole | ~(F.col("lost") | F.col("gained")))
    )
    return different.select("TableName", F.nullif("at", F.lit("")).alias("Variable"), change.alias("change"), "before", "after")
