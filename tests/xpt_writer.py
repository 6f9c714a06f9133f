"""A minimal SAS transport (version 5) writer for building test files."""

from __future__ import annotations

import math
import struct


def ibm_bytes(v, width: int = 8) -> bytes:
    """IBM hexadecimal float of ``v`` in ``width`` bytes; ``None`` is the '.' missing value."""
    if v is None:
        return b"." + bytes(width - 1)
    if v == 0:
        return bytes(width)
    sign = 0x80 if v < 0 else 0
    a = abs(v)
    e = math.floor(math.log(a, 16)) + 1
    while 16.0 ** (e - 1) > a:
        e -= 1
    while a >= 16.0**e:
        e += 1
    mant = round(a / 16.0**e * (1 << 56))
    if mant >= 1 << 56:
        mant >>= 4
        e += 1
    full = bytes([sign | (e + 64)]) + mant.to_bytes(7, "big")
    return full[:width]


def _rec(text: bytes) -> bytes:
    return text.ljust(80, b" ")


def _header(kind: bytes, tail: bytes = b"000000000000000000000000000000") -> bytes:
    return _rec(b"HEADER RECORD*******" + kind.ljust(8, b" ") + b"HEADER RECORD!!!!!!!" + tail)


def write_xpt(dataset: str, variables: list[tuple[str, str, int]], rows: list[tuple]) -> bytes:
    """``variables`` are ``(name, 'num' | 'char', length)``; ``rows`` hold one value per variable."""
    out = bytearray()
    out += _header(b"LIBRARY")
    out += _rec(b"SAS     SAS     SASLIB  9.4     X64_10PR" + b" " * 24 + b"01JAN10:10:02:00")
    out += _rec(b"01JAN10:10:02:00")
    out += _header(b"MEMBER", b"000000000000000001600000000140")
    out += _header(b"DSCRPTR")
    out += _rec(b"SAS     " + dataset.encode().ljust(8) + b"SASDATA 9.4     X64_10PR" + b" " * 24 + b"01JAN10:10:02:00")
    out += _rec(b"01JAN10:10:02:00")
    out += _header(b"NAMESTR", b"000000" + str(len(variables)).zfill(4).encode() + b"00000000000000000000")
    names = bytearray()
    pos = 0
    for i, (name, kind, length) in enumerate(variables):
        ns = struct.pack(">hhhh", 1 if kind == "num" else 2, 0, length, i + 1)
        ns += name.encode().ljust(8) + b"label".ljust(40) + b" " * 8 + struct.pack(">hhh", 0, 0, 0) + b"\0\0"
        ns += b" " * 8 + struct.pack(">hh", 0, 0) + struct.pack(">i", pos) + b"\0" * 52
        assert len(ns) == 140
        names += ns
        pos += length
    names += b" " * ((-len(names)) % 80)
    out += names
    out += _header(b"OBS")
    data = bytearray()
    for row in rows:
        for (name, kind, length), v in zip(variables, row):
            if kind == "num":
                data += ibm_bytes(v, length)
            else:
                data += ("" if v is None else v).encode("latin-1").ljust(length, b" ")[:length]
    data += b" " * ((-len(data)) % 80)
    return bytes(out + data)
