import datetime as dt

import numpy as np
import pytest

from tessera.sources import fetches, xpt
from tessera.sources.xpt_files import register
from xpt_writer import write_xpt

VARS = [("SEQN", "num", 8), ("SCORE", "num", 8), ("SHORT", "num", 3), ("NOTE", "char", 12)]
ROWS = [
    (101.0, 0.0, 2.0, "walking \r\n"),
    (102.0, -7.25, 999.0, "   "),
    (103.0, None, None, "café"),
    (104.0, 1e-5, 77.0, None),
]


def _frame(spark, blobs):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(url, t0 + dt.timedelta(days=i), bytearray(b)) for i, (url, b) in enumerate(blobs)]
    return spark.createDataFrame(rows, "DataURL string, fetched_at timestamp, content binary")


def test_ibm_decoding_exact():
    vals = np.array([0.0, 1.0, -2.5, 100.0, 1e-5, 123456.789])
    from xpt_writer import ibm_bytes

    raw = np.frombuffer(b"".join(ibm_bytes(v) for v in vals), dtype=np.uint8).reshape(-1, 8)
    got, missing = xpt.ibm_to_double(raw)
    assert not missing.any()
    assert got[0] == 0.0
    np.testing.assert_allclose(got, vals, rtol=1e-15)


def test_parse_and_decode():
    buf = write_xpt("TST", VARS, ROWS)
    t = xpt.parse_header(buf)
    assert t.dataset == "TST" and t.records == 4 and [v.name for v in t.variables] == ["SEQN", "SCORE", "SHORT", "NOTE"]
    cols = dict((v.name, a.to_pylist()) for v, a in xpt.decode_columns(buf, t))
    assert cols["SCORE"][:3] == [0.0, -7.25, None]
    assert cols["SHORT"] == [2.0, 999.0, None, 77.0]
    assert cols["NOTE"] == ["walking \r\n", None, "café", None]


def test_incomplete_files_are_rejected(spark):
    good = write_xpt("TST", VARS, ROWS)
    empty = write_xpt("TST", VARS, [])
    blobs = [("u/good", good), ("u/trunc", good[:-80 * 2 - 7]), ("u/html", b"<html>not found</html>"), ("u/empty", empty)]
    df = _frame(spark, blobs)
    status = {r.DataURL: r.complete for r in fetches.fetch_status(df).collect()}
    assert status == {u: xpt.is_complete(b) for u, b in blobs}
    assert status["u/good"] and status["u/empty"] and not status["u/html"] and not status["u/trunc"]
    long = xpt.scan_xpt(df).collect()
    assert {r.DataURL for r in long} == {"u/good"}
    assert len(long) == 4 * len(VARS)
    assert all((r.num_value is None) or (r.text_value is None) for r in long)


def test_latest_file_versions(spark):
    good = write_xpt("TST", VARS, ROWS)
    df = _frame(spark, [("u/a", good), ("u/a", good[:100]), ("u/b", b"x" * 160)])
    v = {r.DataURL: r for r in fetches.latest_file_versions(df).collect()}
    assert v["u/a"].fetches == 2 and v["u/a"].complete is False and v["u/a"].bytes == 100
    assert v["u/a"].complete_at is not None
    assert v["u/b"].complete is False and v["u/b"].complete_at is None
    chosen = fetches.latest_complete_fetches(df).collect()
    assert [len(r.content) for r in chosen] == [len(good)]


@pytest.mark.parametrize("n", [1, 7, 40])
def test_blank_padding_is_not_a_record(n):
    vars_ = [("SEQN", "num", 8), ("C", "char", 2)]
    buf = write_xpt("PAD", vars_, [(float(i), "x") for i in range(n)])
    assert xpt.parse_header(buf).records == n


def test_file_source_splits_a_file_and_equals_the_decoder(spark, tmp_path, monkeypatch):
    rows = [(float(i), i / 4, None, f"n{i}") for i in range(900)]
    blobs = {"a.xpt": write_xpt("A", VARS, rows), "b.xpt": write_xpt("B", VARS, []), "c.xpt": b"<html>", "d.xpt": write_xpt("D", VARS, ROWS)}
    blobs["cut.xpt"] = blobs["a.xpt"][:700]
    for name, content in blobs.items():
        (tmp_path / name).write_bytes(content)
    register(spark)
    read = spark.read.format("xpt").option("rangeBytes", 1000).load(str(tmp_path))
    assert read.rdd.getNumPartitions() > len(blobs["a.xpt"]) // 1000
    fetches = [(str(tmp_path / name), None, bytearray(content)) for name, content in blobs.items()]
    table = spark.createDataFrame(fetches, "DataURL string, fetched_at timestamp, content binary")
    want = xpt.scan_xpt(table).drop("fetched_at")
    assert read.count() == want.count() == 904 * len(VARS)
    assert read.exceptAll(want).isEmpty()
