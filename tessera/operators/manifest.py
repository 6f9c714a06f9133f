"""The file manifest: exclusions, canonical table names and the load plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMITED_ACCESS = "Limited Access"
NAME_LIMIT = 128

# Exclusion patterns, which are configuration, are folded into regular-expression
# literals of at most this many alternatives each.
PATTERNS_PER_LITERAL = 500


def canonical_name(c) -> F.Column:
    """The name a table loads under: its first 128 characters, upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.substring(c, 1, NAME_LIMIT))


def _exclusion_hit(manifest: DataFrame, exclusions: DataFrame, invert: bool) -> DataFrame:
    pats = exclusions.where(F.col("TableName").isNotNull()).select("TableName").distinct()
    rows = [r["TableName"] for r in pats.collect()]
    if not rows:
        return manifest.limit(0) if invert else manifest
    rows.sort()
    hit = None
    for i in range(0, len(rows), PATTERNS_PER_LITERAL):
        combined = "|".join(f"(?:{p})" for p in rows[i : i + PATTERNS_PER_LITERAL])
        part = F.col("Table").rlike(combined)
        hit = part if hit is None else (hit | part)
    return manifest.where(hit if invert else ~hit)


def filter_manifest(manifest: DataFrame, exclusions: DataFrame, invert: bool = False) -> DataFrame:
    """Drop (or, inverted, keep only) rows whose ``Table`` matches an exclusion.

    Each exclusion ``TableName`` is an unanchored, case-sensitive regular
    expression, so ``PAXM`` also drops ``PAXMQ``. Rows stay unchanged.
    """
    return _exclusion_hit(manifest, exclusions, invert)


def canonical_table_names(manifest: DataFrame) -> DataFrame:
    """Merge names that differ only in case under one upper-case name."""
    cut = F.substring("Table", 1, NAME_LIMIT)
    return (
        manifest.select(cut.alias("_cut"), "DataURL")
        .groupBy(F.upper("_cut").alias("TableName"))
        .agg(
            F.max("_cut").alias("representative"),
            F.count_distinct("_cut").cast("int").alias("spellings"),
            F.count_distinct("DataURL").cast("int").alias("files"),
            F.count(F.lit(1)).alias("manifest_rows"),
        )
    )


def build_exclusions(static: DataFrame, limited: DataFrame) -> DataFrame:
    """The static exclusion list followed by restricted tables tagged Limited Access.

    Nothing is deduplicated and no row is dropped.
    """
    return static.select("TableName", "Reason").unionByName(
        limited.select("TableName", F.lit(LIMITED_ACCESS).alias("Reason"))
    )


def manifest_load_plan(
    manifest: DataFrame, exclusions: DataFrame, fetches: DataFrame, invert: bool = False
) -> DataFrame:
    """Which files each canonical table reads after exclusions, and whether each is readable.

    Inverted, the plan covers the excluded tables instead.

    ``fetches`` is the per-file summary of :func:`tessera.sources.fetches.latest_file_versions`.
    """
    kept = filter_manifest(manifest, exclusions, invert)
    plan = kept.groupBy(canonical_name("Table").alias("TableName"), "DataURL").agg(
        F.count_distinct("Table").cast("int").alias("spellings"), F.max("Years").alias("Years")
    )
    ok = fetches.where(F.col("complete_at").isNotNull()).select("DataURL", F.lit(True).alias("_ok"))
    return plan.join(ok, "DataURL", "left").select(
        "TableName", "DataURL", "spellings", "Years", F.coalesce("_ok", F.lit(False)).alias("readable")
    )


def load_errors(
    manifest: DataFrame, exclusions: DataFrame, fetches: DataFrame, invert: bool = False
) -> DataFrame:
    """The download-error log: kept files with no complete fetch, as (DataType, FileUrl, Error)."""
    return (
        manifest_load_plan(manifest, exclusions, fetches, invert)
        .where(~F.col("readable"))
        .select(
            F.col("TableName").alias("DataType"),
            F.col("DataURL").alias("FileUrl"),
            F.lit("error").alias("Error"),
        )
    )


# Reference SQL (DuckDB) over the landed tables, used by the tests.

FILTER_MANIFEST_SQL = """
SELECT m.* FROM manifest m
WHERE NOT EXISTS (
  SELECT 1 FROM excluded_tables e
  WHERE e.TableName IS NOT NULL AND regexp_matches(m."Table", e.TableName))
"""

FILTER_MANIFEST_INVERTED_SQL = """
SELECT m.* FROM manifest m
WHERE EXISTS (
  SELECT 1 FROM excluded_tables e
  WHERE e.TableName IS NOT NULL AND regexp_matches(m."Table", e.TableName))
"""

CANONICAL_TABLE_NAMES_SQL = """
SELECT upper(substr("Table", 1, 128)) AS TableName,
       max(substr("Table", 1, 128)) AS representative,
       CAST(count(DISTINCT substr("Table", 1, 128)) AS INTEGER) AS spellings,
       CAST(count(DISTINCT DataURL) AS INTEGER) AS files,
       count(*) AS manifest_rows
FROM manifest GROUP BY 1
"""

BUILD_EXCLUSIONS_SQL = """
SELECT TableName, Reason FROM excluded_tables WHERE Reason <> 'Limited Access'
UNION ALL
SELECT TableName, 'Limited Access' AS Reason FROM excluded_tables WHERE Reason = 'Limited Access'
"""

# A fetch is complete when it is a whole number of 80-byte records with its
# library, member, descriptor, namestr and observation headers in place.
_HEADER_HEX = {
    "lib": "HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!",
    "mem": "HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!",
    "dsc": "HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!",
    "nam": "HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!",
    "obs": "HEADER RECORD*******OBS     HEADER RECORD!!!!!!!",
}


def _at(offset: str, key: str) -> str:
    return f"substr(h, 2 * ({offset}) + 1, 96) = '{_HEADER_HEX[key].encode().hex().upper()}'"


COMPLETE_FETCHES_SQL = f"""
SELECT DataURL FROM (
  SELECT DataURL, h, n, TRY_CAST(decode(unhex(substr(h, 2 * 614 + 1, 8))) AS INTEGER) AS nvars
  FROM (SELECT DataURL, hex(content) AS h, octet_length(content) AS n FROM xpt_files))
WHERE n > 0 AND n % 80 = 0 AND n >= 720 AND {_at("0", "lib")} AND {_at("240", "mem")}
  AND {_at("320", "dsc")} AND {_at("560", "nam")} AND nvars IS NOT NULL
  AND 640 + CAST(ceil(nvars * 140 / 80.0) AS INTEGER) * 80 + 80 <= n
  AND {_at("640 + CAST(ceil(nvars * 140 / 80.0) AS INTEGER) * 80", "obs")}
"""

MANIFEST_LOAD_PLAN_SQL = f"""
WITH kept AS ({FILTER_MANIFEST_SQL}),
ok AS (SELECT DISTINCT DataURL FROM ({COMPLETE_FETCHES_SQL}) c)
SELECT upper(substr(k."Table", 1, 128)) AS TableName, k.DataURL,
       CAST(count(DISTINCT k."Table") AS INTEGER) AS spellings, max(k.Years) AS Years,
       bool_or(ok.DataURL IS NOT NULL) AS readable
FROM kept k LEFT JOIN ok ON k.DataURL = ok.DataURL
GROUP BY 1, 2
"""

LOAD_ERRORS_SQL = f"""
SELECT TableName AS DataType, DataURL AS FileUrl, 'error' AS Error
FROM ({MANIFEST_LOAD_PLAN_SQL}) p WHERE NOT readable
"""
