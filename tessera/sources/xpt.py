"""SAS transport (version 5) files held in a table of fetched contents.

A transport file is a sequence of 80-byte records: a library header, a
member header, a descriptor header, one 140-byte *namestr* per variable, an
observation header, then the observations packed back to back and padded
with blanks to a whole record. Numbers are IBM hexadecimal floats of 2 to 8
bytes; text is blank-padded Latin-1.

Decoding runs inside ``mapInArrow``: Spark partitions the fetched files and
each task decodes its files with NumPy into Arrow columns, some records at a
time, so no file passes through the driver. Files on a shared file system are
read by :mod:`tessera.sources.xpt_files`, which splits one file over many tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tasks receive the decoder by value, so executors need NumPy and PyArrow
# but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REC = 80
NAMESTR_LEN = 140
# Cells decoded at once; a file's records are taken in ranges of about so many.
CELLS_AT_ONCE = 1 << 20

# Header record prefixes of a version 5 transport file, in file order.
LIBRARY_HEADER = b"HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!"
MEMBER_HEADER = b"HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!"
DESCRIPTOR_HEADER = b"HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!"
NAMESTR_HEADER = b"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!"
OBS_HEADER = b"HEADER RECORD*******OBS     HEADER RECORD!!!!!!!"

# Byte offsets of the fixed headers: library header and its two records,
# then the member header, the descriptor header and its two records.
MEMBER_AT = 3 * REC
DESCRIPTOR_AT = 4 * REC
NAMESTR_AT = 7 * REC
FIRST_NAMESTR_AT = 8 * REC

# First byte of a missing numeric value: '.', '_' or a letter A to Z.
MISSING_FIRST_BYTES = frozenset([0x2E, 0x5F] + list(range(0x41, 0x5B)))


@dataclass
class Variable:
    name: str
    is_text: bool
    length: int
    position: int
    ordinal: int


@dataclass
class Transport:
    dataset: str
    variables: list[Variable]
    obs_len: int
    data_at: int
    records: int


def header_length(buf: bytes) -> int | None:
    """Bytes before the first observation, told from a file's first nine records."""
    try:
        nvars = int(buf[NAMESTR_AT + 54 : NAMESTR_AT + 58])
        nlen = int(buf[MEMBER_AT + 74 : MEMBER_AT + 78]) or NAMESTR_LEN
    except ValueError:
        return None
    return FIRST_NAMESTR_AT + -(-nvars * nlen // REC) * REC + REC


def parse_header(buf: bytes, size: int | None = None, last: bytes | None = None) -> Transport | None:
    """Parse the headers of a complete transport file; ``None`` when incomplete.

    ``buf`` is the whole file, or its headers only, along with the file's ``size``
    and its ``last`` 80 bytes.
    """
    n = len(buf) if size is None else size
    last = buf if last is None else last
    if n == 0 or n % REC != 0 or n < FIRST_NAMESTR_AT + REC:
        return None
    if not (
        buf.startswith(LIBRARY_HEADER)
        and buf[MEMBER_AT : MEMBER_AT + 48] == MEMBER_HEADER
        and buf[DESCRIPTOR_AT : DESCRIPTOR_AT + 48] == DESCRIPTOR_HEADER
        and buf[NAMESTR_AT : NAMESTR_AT + 48] == NAMESTR_HEADER
    ):
        return None
    data_at = header_length(buf)
    if data_at is None:
        return None
    obs_at = data_at - REC
    nvars = int(buf[NAMESTR_AT + 54 : NAMESTR_AT + 58])
    nlen = int(buf[MEMBER_AT + 74 : MEMBER_AT + 78]) or NAMESTR_LEN
    if data_at > n or buf[obs_at : obs_at + 48] != OBS_HEADER:
        return None
    dataset = buf[DESCRIPTOR_AT + REC + 8 : DESCRIPTOR_AT + REC + 16].decode("latin-1").rstrip(" ")
    variables = []
    for i in range(nvars):
        ns = buf[FIRST_NAMESTR_AT + i * nlen : FIRST_NAMESTR_AT + (i + 1) * nlen]
        ntype = int.from_bytes(ns[0:2], "big")
        length = int.from_bytes(ns[4:6], "big")
        name = ns[8:16].decode("latin-1").rstrip(" ")
        pos = int.from_bytes(ns[84:88], "big")
        variables.append(Variable(name, ntype == 2, length, pos, i + 1))
    obs_len = max((v.position + v.length for v in variables), default=0)
    data_len = n - data_at
    records = 0
    if obs_len > 0:
        records = data_len // obs_len
        # Blank padding after the last observation is not a record.
        while records > 0 and data_len - (records - 1) * obs_len < REC:
            from_end = data_len - (records - 1) * obs_len
            if last[len(last) - from_end :][:obs_len].strip(b" "):
                break
            records -= 1
    return Transport(dataset, variables, obs_len, data_at, records)


def is_complete(buf: bytes) -> bool:
    return parse_header(buf) is not None


def ibm_to_double(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode IBM hexadecimal floats (an ``(n, width)`` uint8 array).

    Returns ``(values, missing)``. Short fields are zero-extended; zero is
    exactly 0.0; a missing value is a marker byte followed by zero bytes.
    """
    n, w = raw.shape
    full = np.zeros((n, 8), dtype=np.uint8)
    full[:, :w] = raw
    u = full.view(">u8").ravel().astype(np.uint64)
    sign = (u >> np.uint64(63)).astype(bool)
    expo = ((u >> np.uint64(56)) & np.uint64(0x7F)).astype(np.int64) - 64
    mant = (u & np.uint64(0x00FFFFFFFFFFFFFF)).astype(np.float64)
    vals = np.ldexp(mant, (4 * expo - 56).astype(np.int32))
    vals = np.where(sign, -vals, vals)
    first = raw[:, 0]
    rest_zero = ~raw[:, 1:].any(axis=1) if w > 1 else np.ones(n, dtype=bool)
    marker = np.isin(first, np.fromiter(MISSING_FIRST_BYTES, dtype=np.uint8))
    return vals, marker & rest_zero


def _text_column(raw: np.ndarray) -> pa.Array:
    """Latin-1 text, trailing blanks removed, all-blank as NULL."""
    n, w = raw.shape
    if n == 0:
        return pa.array([], type=pa.string())
    if not (raw >= 0x80).any():
        fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(w), n, [None, pa.py_buffer(raw.tobytes())])
        text = fixed.cast(pa.binary()).cast(pa.string())
    else:
        text = pa.array([bytes(r).decode("latin-1") for r in raw], type=pa.string())
    text = pc.utf8_rtrim(text, characters=" ")
    return pc.if_else(pc.equal(text, ""), pa.scalar(None, pa.string()), text)


def record_ranges(t: Transport, first: int = 0, end: int | None = None) -> Iterator[tuple[int, int]]:
    """The records from ``first`` to ``end`` in ranges of about ``CELLS_AT_ONCE`` cells."""
    end = t.records if end is None else end
    step = max(1, CELLS_AT_ONCE // max(len(t.variables), 1))
    for start in range(first, end, step):
        yield start, min(step, end - start)


def decode_columns(
    buf: bytes, t: Transport, at: int | None = None, n: int | None = None
) -> list[tuple[Variable, pa.Array]]:
    """Decode every variable of ``n`` records, from byte ``at`` on, into one Arrow column each.

    By default, these are all records of a file's content.
    """
    at, n = t.data_at if at is None else at, t.records if n is None else n
    data = np.frombuffer(buf, dtype=np.uint8, count=n * t.obs_len, offset=at).reshape(n, t.obs_len)
    out = []
    for v in t.variables:
        raw = data[:, v.position : v.position + v.length]
        if v.is_text:
            out.append((v, _text_column(raw)))
        else:
            if 2 <= v.length <= 8:
                vals, missing = ibm_to_double(raw)
            else:
                vals, missing = np.zeros(n), np.ones(n, dtype=bool)
            out.append((v, pa.array(vals, type=pa.float64(), mask=missing)))
    return out


# ------------------------------------------------------------ Spark side


def _header_at(content: Column, offset: int, prefix: bytes) -> Column:
    return F.decode(F.substring(content, offset + 1, len(prefix)), "ISO-8859-1") == F.lit(
        prefix.decode("latin-1")
    )


def complete_expr(content: Column | str = "content") -> Column:
    """JVM-side test that a fetched file is complete.

    A complete file is a whole number of 80-byte records and has its library,
    member, descriptor, namestr and observation header records in place.
    """
    c = F.col(content) if isinstance(content, str) else content
    n = F.octet_length(c)
    nvars = F.decode(F.substring(c, NAMESTR_AT + 55, 4), "ISO-8859-1").try_cast("int")
    nlen = F.decode(F.substring(c, MEMBER_AT + 75, 4), "ISO-8859-1").try_cast("int")
    nlen = F.when(nlen > 0, nlen).otherwise(F.lit(NAMESTR_LEN))
    obs_at = F.lit(FIRST_NAMESTR_AT) + F.ceil(nvars * nlen / F.lit(REC)).cast("int") * F.lit(REC)
    obs_ok = F.decode(F.substring(c, obs_at + 1, len(OBS_HEADER)), "ISO-8859-1") == F.lit(
        OBS_HEADER.decode("latin-1")
    )
    return F.coalesce(
        (n > 0)
        & (n % REC == 0)
        & (n >= FIRST_NAMESTR_AT + REC)
        & _header_at(c, 0, LIBRARY_HEADER)
        & _header_at(c, MEMBER_AT, MEMBER_HEADER)
        & _header_at(c, DESCRIPTOR_AT, DESCRIPTOR_HEADER)
        & _header_at(c, NAMESTR_AT, NAMESTR_HEADER)
        & nvars.isNotNull()
        & (obs_at + REC <= n)
        & obs_ok,
        F.lit(False),
    )


LONG_SCHEMA = (
    "DataURL string, fetched_at timestamp, record long, variable string, "
    "num_value double, text_value string"
)


def long_columns(cols: list[tuple[Variable, pa.Array]], first: int, n: int) -> dict[str, pa.Array]:
    """Decoded columns of ``n`` records after the ``first`` ones, as one row per cell."""
    nums, texts = [], []
    for v, arr in cols:
        nums.append(pa.nulls(n, pa.float64()) if v.is_text else arr)
        texts.append(arr if v.is_text else pa.nulls(n, pa.string()))
    names = np.repeat(np.array([v.name for v, _ in cols], dtype=object), n)
    return {
        "record": pa.array(np.tile(np.arange(first + 1, first + n + 1, dtype=np.int64), len(cols))),
        "variable": pa.array(names, type=pa.string()),
        "num_value": pa.concat_arrays(nums),
        "text_value": pa.concat_arrays(texts),
    }


def _long_batches(batches):
    for b in batches:
        urls = b.column("DataURL").to_pylist()
        times = b.column("fetched_at")
        contents = b.column("content")
        for i in range(b.num_rows):
            buf = contents[i].as_py()
            t = parse_header(buf) if buf is not None else None
            if t is None or not t.variables:
                continue
            for first, n in record_ranges(t):
                cells = long_columns(decode_columns(buf, t, t.data_at + first * t.obs_len, n), first, n)
                k = len(cells["record"])
                source = {"DataURL": pa.array([urls[i]] * k, pa.string()), "fetched_at": pa.array([times[i].value] * k, times.type)}
                yield pa.record_batch(source | cells)


def scan_xpt(fetches):
    """Decode fetched transport files into long form.

    One row per (file, record, variable): ``DataURL``, ``fetched_at``,
    ``record`` (1-based), ``variable``, ``num_value`` for numeric variables
    and ``text_value`` for text ones. Incomplete files and zero-record files
    give no rows.
    """
    return fetches.select("DataURL", "fetched_at", "content").mapInArrow(_long_batches, LONG_SCHEMA)


STAGED_SCHEMA = (
    "TableName string, DataURL string, fetched_at timestamp, record long, "
    "header array<struct<variable:string,ordinal:int,is_text:boolean>>, "
    "num map<string,double>, txt map<string,string>, SourceKey long"
)

STATISTICS_SCHEMA = "TableName string, DataURL string, variable string, is_text boolean, records long, answered long"


def _statistics_batches(batches):
    for b in batches:
        rows = []
        for table, url, content in zip(*(b.column(c) for c in ("TableName", "DataURL", "content"))):
            buf = content.as_py()
            t = parse_header(buf) if buf is not None else None
            if t is None:
                continue
            answered = [0] * len(t.variables)
            for first, n in record_ranges(t):
                for i, (v, values) in enumerate(decode_columns(buf, t, t.data_at + first * t.obs_len, n)):
                    if v.is_text:
                        # Text of line breaks alone is empty once they are stripped.
                        values = values.filter(pc.not_equal(pc.replace_substring(values, "\r\n", ""), ""))
                    answered[i] += len(values) - values.null_count
            source = table.as_py(), url.as_py()
            rows.append((*source, None, None, t.records, t.records))
            rows += ((*source, v.name, v.is_text, t.records, n) for v, n in zip(t.variables, answered))
        names = [field.split()[0] for field in STATISTICS_SCHEMA.split(", ")]
        types = [pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [()] * len(names)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def file_statistics(fetches):
    """Records and answers of each variable of ``(TableName, DataURL, content)`` files, counted while decoding.

    One more row per file, without a variable, holds its records.
    """
    return fetches.select("TableName", "DataURL", "content").mapInArrow(_statistics_batches, STATISTICS_SCHEMA)


_HEADER_TYPE = pa.list_(
    pa.struct([("variable", pa.string()), ("ordinal", pa.int32()), ("is_text", pa.bool_())])
)


def _map_array(names: list[str], columns: list[pa.Array], n: int, item_type) -> pa.Array:
    k = len(names)
    offsets = pa.array((np.arange(n + 1, dtype=np.int64) * k).astype(np.int32))
    keys = pa.array(np.tile(np.array(names, dtype=object), n) if k else [], type=pa.string())
    if k and n:
        # Interleave column values row by row: take index r * k + j from column j.
        stacked = pa.concat_arrays([c.cast(item_type) for c in columns])
        idx = (np.arange(k)[None, :] * n + np.arange(n)[:, None]).ravel()
        items = stacked.take(pa.array(idx))
    else:
        items = pa.array([], type=item_type)
    return pa.MapArray.from_arrays(offsets, keys, items)


def _staged_batches(batches):
    for b in batches:
        tables = b.column("TableName").to_pylist()
        urls = b.column("DataURL").to_pylist()
        keys = b.column("SourceKey").to_pylist()
        times = b.column("fetched_at")
        contents = b.column("content")
        for i in range(b.num_rows):
            buf = contents[i].as_py()
            t = parse_header(buf) if buf is not None else None
            if t is None:
                continue

            def rows(record, header, num, txt):
                m = len(record)
                return pa.record_batch(
                    {
                        "TableName": pa.array([tables[i]] * m, type=pa.string()),
                        "DataURL": pa.array([urls[i]] * m, type=pa.string()),
                        "fetched_at": pa.array([times[i].value] * m, type=times.type),
                        "record": pa.array(record, type=pa.int64()),
                        "header": pa.array(header, type=_HEADER_TYPE),
                        "num": num,
                        "txt": txt,
                        "SourceKey": pa.array([keys[i]] * m, type=pa.int64()),
                    }
                )

            header = [{"variable": v.name, "ordinal": v.ordinal, "is_text": v.is_text} for v in t.variables]
            yield rows([0], [header], _map_array([], [], 1, pa.float64()), _map_array([], [], 1, pa.string()))
            for first, n in record_ranges(t):
                cols = decode_columns(buf, t, t.data_at + first * t.obs_len, n)
                num = [(v.name, a) for v, a in cols if not v.is_text]
                txt = [(v.name, a) for v, a in cols if v.is_text]
                yield rows(
                    np.arange(first + 1, first + n + 1),
                    [None] * n,
                    _map_array([x for x, _ in num], [a for _, a in num], n, pa.float64()),
                    _map_array([x for x, _ in txt], [a for _, a in txt], n, pa.string()),
                )


def decode_to_maps(fetches):
    """Decode ``(TableName, DataURL, SourceKey, fetched_at, content)`` rows into map rows.

    Each file yields one header row (``record`` 0, carrying its variables)
    and one row per observation with numeric and text values in two maps, so
    files of any shape share one schema.
    """
    return fetches.select("TableName", "DataURL", "SourceKey", "fetched_at", "content").mapInArrow(
        _staged_batches, STAGED_SCHEMA
    )
