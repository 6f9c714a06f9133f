"""Ontology files: edge lists, labels, cross-references and variable mappings."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tsv import scan_quoted_tsv
from tessera.warehouse import Warehouse

ONTOLOGY_PREFIX = "ontology_"
# Entries beside the data files: a description, and variables without a mapping.
SKIPPED_FILES = ("README.md", "non-mappings")


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """File names directly under ``folder`` (through the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())


def ontology_table_name(file_name: str) -> str:
    stem = file_name.rsplit(".", 1)[0]
    return stem[len(ONTOLOGY_PREFIX) :] if stem.startswith(ONTOLOGY_PREFIX) else stem


def load_ontology_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """One table per TSV file of ``folder``, types inferred, named by file stem without ``ontology_``."""
    out = {}
    for name in list_files(spark, folder):
        if name in SKIPPED_FILES or not name.endswith(".tsv"):
            continue
        out[ontology_table_name(name)] = (
            spark.read.option("sep", "\t").option("header", True).option("inferSchema", True)
            .csv(f"{folder.rstrip('/')}/{name}")
        )
    return out


def load_mapping_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """One table per mapping file (TSV with a header) of ``folder``, named by file stem.

    All columns are text and ``Table`` is renamed ``TableName``. Quoted values may hold
    tabs, line breaks and doubled quotes. Lines may end in LF or CR LF. An empty field is
    NULL. Subfolders and the entries in ``SKIPPED_FILES`` are not read.
    """
    return {
        name.removesuffix(".tsv"): scan_quoted_tsv(spark, f"{folder.rstrip('/')}/{name}").withColumnRenamed("Table", "TableName")
        for name in list_files(spark, folder)
        if name not in SKIPPED_FILES and not name.startswith(("_", "."))
    }


def load_mapping_files(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Stores each mapping file of ``folder`` as a table of the ontology layer; returns all their rows."""
    stored = [wh.write(rows, "Ontology", name) for name, rows in load_mapping_tables(spark, folder).items()]
    if not stored:
        raise FileNotFoundError(f"no mapping files in {folder}")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stored)
