"""Streaming ingest of fetched transport files.

Fetches arrive as a stream, possibly out of ``fetched_at`` order. Each
micro-batch (``foreachBatch``) keeps, per file, its latest complete fetch,
drops fetches older than the version already applied, decodes the rest into
the file store (replacing the file's partition) and rebuilds the affected raw
tables. Every write of a batch is idempotent, so replaying a batch after a
failure gives the same warehouse, and the stream checkpoint makes a restart
resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.ingest import kept_files, read_store, stage_files, write_raw_tables
from tessera.sources.fetches import fetch_status
from tessera.warehouse import Warehouse

FETCH_SCHEMA = "DataURL string, fetched_at timestamp, content binary"


def _applied(wh: Warehouse, batch_id: int) -> DataFrame | None:
    """The latest fetch applied per file by other batches; a replayed batch must not find itself."""
    path = wh.path("_files", "applied")
    fs, p = wh._fs(path)
    if not fs.exists(p):
        return None
    return (
        wh.spark.read.parquet(path)
        .where(F.col("batch") != batch_id)
        .groupBy("DataURL")
        .agg(F.max("fetched_at").alias("applied_at"))
    )


def apply_fetch_batch(
    spark: SparkSession,
    wh: Warehouse,
    batch: DataFrame,
    batch_id: int,
    manifest: DataFrame,
    exclusions: DataFrame,
) -> None:
    """Apply one batch of fetches to the file store and the raw tables."""
    batch = batch.persist()
    try:
        status = fetch_status(batch).persist()
        files = kept_files(manifest, exclusions)
        latest = (
            status.where(F.col("complete"))
            .groupBy("DataURL")
            .agg(F.max("fetched_at").alias("fetched_at"))
            .join(files.select("DataURL").distinct(), "DataURL", "left_semi")
        )
        applied = _applied(wh, batch_id)
        if applied is not None:
            latest = latest.join(applied, "DataURL", "left").where(
                F.col("applied_at").isNull() | (F.col("fetched_at") > F.col("applied_at"))
            ).drop("applied_at")
        latest = latest.persist()
        incomplete = status.where(~F.col("complete")).select("DataURL", "fetched_at", "bytes")
        incomplete.write.mode("overwrite").parquet(f"{wh.path('_files', 'incomplete')}/batch={batch_id}")
        if not latest.isEmpty():
            chosen = batch.join(latest, ["DataURL", "fetched_at"], "left_semi")
            touched = files.join(latest.select("DataURL"), "DataURL", "left_semi")
            stage_files(wh, chosen, touched)
            tables = sorted({r["TableName"] for r in touched.select("TableName").distinct().collect()})
            store = read_store(wh).where(F.col("TableName").isin(tables))
            write_raw_tables(spark, wh, store, tables, manifest)
        latest.write.mode("overwrite").parquet(f"{wh.path('_files', 'applied')}/batch={batch_id}")
        latest.unpersist()
        status.unpersist()
    finally:
        batch.unpersist()


def start_stream_ingest(
    spark: SparkSession,
    fetch_stream: DataFrame,
    manifest: DataFrame,
    exclusions: DataFrame,
    wh: Warehouse,
    checkpoint: str | None = None,
    available_now: bool = True,
):
    """Start the streaming ingest; returns the ``StreamingQuery``."""
    manifest = manifest.cache()
    exclusions = exclusions.cache()
    checkpoint = checkpoint or wh.path("_stream", "ingest-checkpoint")
    writer = fetch_stream.writeStream.foreachBatch(
        lambda df, bid: apply_fetch_batch(spark, wh, df, bid, manifest, exclusions)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_tables_report(wh: Warehouse) -> DataFrame:
    """``(TableName, files, rows)`` per table holding rows in the file store."""
    return (
        read_store(wh)
        .groupBy("TableName")
        .agg(
            F.count_distinct("DataURL").cast("int").alias("files"),
            F.count_if(F.col("record") > 0).alias("rows"),
        )
        .where(F.col("rows") > 0)
    )


def read_fetch_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the fetch-log Parquet files of ``folder``, which may be a pattern, as a stream."""
    r = spark.readStream.schema(FETCH_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)
