"""Tables as they land in a source folder: one Parquet dataset per table.

A source folder holds ``<name>.parquet`` for the file manifest, the fetch log
of transport files, the already-landed survey tables, the codebook and the
dictionaries. The survey tables are stored under descriptive file names; the
warehouse knows them by their survey names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed survey tables: survey name -> file name in the source folder.
RAW_TABLE_FILES = {
    "DEMO": "demographics",
    "DIQ": "diabetes_survey",
    "LABPNL": "lab_panel",
    "DRXIFF": "dietary_foods",
    "DRXFCD": "food_codes",
}


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def landed_raw_tables(
    spark: SparkSession, source_dir: str, files: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """The landed survey tables, keyed by survey name, in name order."""
    files = RAW_TABLE_FILES if files is None else files
    return {t: read_landed(spark, source_dir, files[t]) for t in sorted(files)}
