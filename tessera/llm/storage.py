"""Intermediate tables that must outlive the executors which made them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.warehouse import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the cluster's shared folder and read back."""
    path = f"{shared_dir(df.sparkSession)}/tessera/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
