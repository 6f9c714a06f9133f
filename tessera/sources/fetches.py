"""The fetch log of transport files: one row per fetch of a ``DataURL``.

Files may be fetched more than once, out of time order, and a fetch may be
truncated. These functions reduce the log to the version of each file that
loading should use. Only small columns are aggregated; file contents are
joined back by key, so they are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.xpt import complete_expr


def fetch_status(fetches: DataFrame) -> DataFrame:
    """``(DataURL, fetched_at, bytes, complete)`` per fetch, without the contents."""
    return fetches.select(
        "DataURL",
        "fetched_at",
        F.octet_length("content").cast("long").alias("bytes"),
        complete_expr("content").alias("complete"),
    )


def latest_file_versions(fetches: DataFrame) -> DataFrame:
    """One row per file: fetch count, latest fetch, its size and completeness, latest complete fetch."""
    s = fetch_status(fetches)
    return s.groupBy("DataURL").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("bytes", "fetched_at").alias("bytes"),
        F.max_by("complete", "fetched_at").alias("complete"),
        F.max(F.when(F.col("complete"), F.col("fetched_at"))).alias("complete_at"),
    )


def latest_complete_fetches(fetches: DataFrame) -> DataFrame:
    """The fetch rows (contents included) that are each file's latest complete version."""
    latest = (
        fetch_status(fetches)
        .where(F.col("complete"))
        .groupBy("DataURL")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    return fetches.join(latest, ["DataURL", "fetched_at"], "left_semi")
