"""SAS transport files on a shared file system, read as a Spark data source.

A file is split into byte ranges. Each task reads the headers and the records that
begin in its range, some at a time, so one large file keeps many tasks busy and no
task holds more than a part of it::

    register(spark)
    spark.read.format("xpt").load("/landing/2017")

Paths may be anything that Arrow's file systems open: folders that all machines
mount, or ``hdfs://``, ``s3://`` and ``gs://`` addresses. The result has one row per
file, record and variable. Files that are incomplete, and those without records,
give no rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tessera.sources.xpt import FIRST_NAMESTR_AT, REC, decode_columns, header_length, long_columns, parse_header, record_ranges

# As for the decoder, tasks receive this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 32 << 20


@dataclass
class FileRange(InputPartition):
    """The records of a file that begin in a range of its bytes."""

    path: str
    size: int
    first: int
    end: int


def part_of(file: pa.NativeFile, at: int, n: int) -> bytes:
    file.seek(at)
    return file.read(n)


class XptReader(DataSourceReader):
    def __init__(self, uri: str, range_bytes: int):
        self.uri, self.range_bytes = uri, range_bytes

    def partitions(self) -> list[FileRange]:
        system, path = fs.FileSystem.from_uri(self.uri)
        found = system.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.uri)
        files = [found] if found.is_file else system.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            FileRange(f.path, f.size, first, min(first + self.range_bytes, f.size))
            for f in sorted(files, key=lambda f: f.path)
            if f.is_file and not f.base_name.startswith((".", "_"))
            for first in range(0, f.size, self.range_bytes)
        ]

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.uri)
        with system.open_input_file(partition.path) as file:
            head = part_of(file, 0, FIRST_NAMESTR_AT + REC)
            length = header_length(head)
            if length is None:
                return
            t = parse_header(part_of(file, 0, length), partition.size, part_of(file, max(partition.size - REC, 0), REC))
            if t is None or not t.records:
                return
            # The first records that begin at or after the two ends of the range.
            first, end = (
                min(max(-(-(at - t.data_at) // t.obs_len), 0), t.records) for at in (partition.first, partition.end)
            )
            for start, n in record_ranges(t, first, end):
                data = part_of(file, t.data_at + start * t.obs_len, n * t.obs_len)
                cells = long_columns(decode_columns(data, t, 0, n), start, n)
                yield pa.record_batch({"path": pa.array([partition.path] * len(cells["record"]), pa.string())} | cells)


class XptSource(DataSource):
    """``spark.read.format("xpt")``; the option ``rangeBytes`` sets the size of a task's part."""

    @classmethod
    def name(cls) -> str:
        return "xpt"

    def schema(self) -> str:
        return "path string, record long, variable string, num_value double, text_value string"

    def reader(self, schema) -> XptReader:
        return XptReader(self.options["path"], int(self.options.get("rangeBytes", RANGE_BYTES)))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(XptSource)
