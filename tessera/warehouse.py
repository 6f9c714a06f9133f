"""A layered store of tables: Raw, Translated, Metadata, Ontology, Analysis, and Text for exports.

Each table is a folder ``<root>/<layer>/<table>`` with one folder per version, in Parquet
or, in the Text layer, as lines of text.
Writing a table adds a version, which counts from the moment its job has committed. A
stopped write therefore leaves the table as it was, readers keep the version that they
began with, and a table can be written from its own rows. Earlier versions stay until
their folders are deleted.

The root must be a folder every executor can reach (HDFS, S3, a shared mount). By
default it is taken under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("Raw", "Translated", "Metadata", "Ontology", "Analysis", "Text")

# Files that mark a version as written, or as the removal of its table.
COMMITTED, REMOVED = "_SUCCESS", "_REMOVED"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When no checkpoint folder is set, ``spark.sql.warehouse.dir`` is used.
    """
    d = None
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        # Without a checkpoint folder, fall back to the session's own table
        # location, which a cluster configures on shared storage too.
        d = spark.conf.get("spark.sql.warehouse.dir", None)
    if not d:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location all executors can reach, or pass a warehouse root explicitly."
        )
    return d.rstrip("/")


class Warehouse:
    """Reads and writes tables of the survey warehouse under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the shared folder, unique to this call."""
        return cls(spark, f"{shared_dir(spark)}/tessera/{prefix}-{uuid.uuid4().hex[:12]}")

    def path(self, layer: str, table: str) -> str:
        if layer not in LAYERS and not layer.startswith("_"):
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{table}"

    def write(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite") -> DataFrame:
        """Store ``df`` as ``layer.table`` (overwrite or append) and return the stored table."""
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown mode {mode!r}")
        current = self._current(layer, table) if mode == "append" else None
        df.write.mode("append").parquet(current or self._next(layer, table))
        return self.read(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.location(layer, table))

    def write_text(self, lines: DataFrame, table: str) -> str:
        """Store a single text column as lines that end in LF, and return the folder of the text."""
        lines.write.mode("append").option("lineSep", "\n").text(self._next("Text", table))
        return self.location("Text", table)

    def location(self, layer: str, table: str) -> str:
        """The folder that holds the current version of a table."""
        current = self._current(layer, table)
        if current is None:
            raise LookupError(f"{layer} has no table {table}")
        return current

    def remove(self, layer: str, table: str) -> None:
        """Take a table out of its layer. Like a write, this adds a version and deletes nothing."""
        if self.exists(layer, table):
            fs, p = self._fs(f"{self._next(layer, table)}/{REMOVED}")
            fs.create(p).close()

    # Listing goes through the Hadoop file system so any shared store works.
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _folders(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _versions(self, layer: str, table: str) -> list[str]:
        return [v for v in self._folders(self.path(layer, table)) if v.startswith("version-")]

    def _next(self, layer: str, table: str) -> str:
        last = self._versions(layer, table)[-1:]
        number = int(last[0].split("-")[1]) + 1 if last else 1
        return f"{self.path(layer, table)}/version-{number:08d}-{uuid.uuid4().hex[:8]}"

    def _current(self, layer: str, table: str) -> str | None:
        """The folder of the latest committed version, if it holds a table."""
        for version in reversed(self._versions(layer, table)):
            path = f"{self.path(layer, table)}/{version}"
            for mark in (COMMITTED, REMOVED):
                fs, p = self._fs(f"{path}/{mark}")
                if fs.exists(p):
                    return path if mark == COMMITTED else None
        return None

    def exists(self, layer: str, table: str) -> bool:
        """A table exists once a write of it has committed."""
        return self._current(layer, table) is not None

    def tables(self, layer: str) -> list[str]:
        """Committed tables of a layer, in name order."""
        return [t for t in self._folders(f"{self.root}/{layer}") if self.exists(layer, t)]
