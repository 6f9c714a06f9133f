"""Tab-separated text: positional reads and safe writes.

Reads are unquoted and positional against a declared schema, with empty
fields as NULL and LF or CR LF line endings; files with quoted values have a
reader of their own. Writes are headerless and
unquoted, NULL as an empty field, numbers never in scientific notation; a
value holding a tab, CR or LF cannot be represented and fails the job
instead of corrupting the file.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import code_texts, quote_ident


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False) -> DataFrame:
    """Read tab-separated text into ``schema`` by position, one row per line.

    A line with another number of fields than the schema fails the job.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not header:
        # The CSV reader would drop lines whose fields are all empty.
        fields = F.split(F.regexp_replace("value", "\r$", ""), "\t", -1)
        wrong = F.raise_error(F.lit(f"a line does not have {len(schema)} fields")).cast("array<string>")
        lines = spark.read.option("lineSep", "\n").text(path).select(fields.alias("f"))
        lines = lines.select(F.when(F.size("f") == len(schema), F.col("f")).otherwise(wrong).alias("f"))
        return lines.select(
            *[F.nullif(F.col("f")[i], F.lit("")).cast(f.dataType).alias(f.name) for i, f in enumerate(schema)]
        )
    return (
        spark.read.option("sep", "\t")
        .option("header", header)
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def scan_metadata_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a quoted, headed TSV as text columns (dictionary and codebook files)."""
    return (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def breaks_lines(df: DataFrame) -> Column:
    """Whether a row has a text value with a tab, CR or LF, which unquoted text cannot hold."""
    texts = [F.col(quote_ident(f.name)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    return reduce(or_, (F.coalesce(t.rlike("[\t\r\n]"), F.lit(False)) for t in texts), F.lit(False))


def tsv_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: fields in column order, tab-joined, NULL as empty.

    A text value holding a tab, CR or LF raises an error when evaluated.
    """
    fields = []
    bad = None
    texts = code_texts(df, df.columns)
    for f in df.schema.fields:
        t = texts[quote_ident(f.name)]
        if isinstance(f.dataType, T.StringType):
            hit = F.col(f.name).rlike("[\t\r\n]")
            bad = hit if bad is None else (bad | hit)
        fields.append(F.coalesce(t, F.lit("")))
    line = F.concat_ws("\t", *fields)
    if bad is not None:
        line = F.when(
            F.coalesce(bad, F.lit(False)),
            F.raise_error(F.lit("value holds a tab, CR or LF and cannot be written as TSV")),
        ).otherwise(line)
    return texts.select(line.cast("string").alias("line"))


def scan_quoted_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read one tab-separated file with a header and quoted values; all columns are text.

    Quoted values may hold tabs, doubled quotes and line breaks of either kind, and come
    back as they are. Spark's own reader would make all line breaks in them alike. A quoted
    line break means that a file cannot be split, so each file is one task.
    """
    header = spark.read.option("lineSep", "\n").text(path).first()
    if header is None:
        raise ValueError(f"{path} has no header")
    names = next(csv.reader([header[0].removesuffix("\r")], delimiter="\t"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for text in batch.column(0):
                lines = csv.reader(io.StringIO(text.as_py(), newline=""), delimiter="\t", strict=True)
                next(lines)
                while rows := list(islice(lines, 10_000)):
                    columns = zip(*(line for line in rows if line), strict=True)
                    values = [pa.array([v or None for v in c], pa.string()) for c in columns]
                    yield pa.record_batch(values or [pa.array([], pa.string())] * len(names), names=names)

    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    return spark.read.text(path, wholetext=True).mapInArrow(parse, schema)


def sink_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headerless, unquoted TSV (``overwrite`` or ``append``)."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    tsv_lines(df).write.mode(mode).option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text back as one ``line`` per written line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


# Fixed schemas of the metadata files, by column name.
CODEBOOK_SCHEMA = (
    "Variable string, TableName string, CodeOrValue string, ValueDescription string, "
    "Count int, Cumulative int, SkipToItem string"
)
TABLES_SCHEMA = (
    "Table string, TableName string, BeginYear int, EndYear int, DataGroup string, "
    "UseConstraints string, DocFile string, DataFile string, DatePublished string"
)
VARIABLES_SCHEMA = (
    "Variable string, Table string, SASLabel string, EnglishText string, UseConstraints string, "
    "Target string, Tags string, ProcessedText string, VariableID string, IsPhenotype string, "
    "OntologyMapped string"
)


def _fixed(df: DataFrame, schema: str) -> DataFrame:
    cols = [c.strip().split(" ") for c in schema.split(",")]
    return df.select(*[F.col(quote_ident(n)).try_cast(t).alias(n) for n, t in cols])


def load_metadata_files(
    spark: SparkSession, codebook_path: str, tables_path: str, variables_path: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the codebook, table and variable dictionaries from quoted, headed TSV files.

    Columns bind by header name into fixed schemas; counts and years become
    integers (text that is not a number becomes NULL).
    """
    return (
        _fixed(scan_metadata_tsv(spark, codebook_path), CODEBOOK_SCHEMA),
        _fixed(scan_metadata_tsv(spark, tables_path), TABLES_SCHEMA),
        _fixed(scan_metadata_tsv(spark, variables_path), VARIABLES_SCHEMA),
    )
