"""Ingest from fetched transport files, resume, upsert and streaming all agree."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import ingest, jobs
from tessera.streaming import ingest_stream
from tessera.warehouse import Warehouse
from xpt_writer import write_xpt

MANIFEST = "Table string, Years string, DocURL string, DataURL string, DatePublished string"


def _inputs(spark):
    a1 = write_xpt("BPQX", [("SEQN", "num", 8), ("BPQ020", "num", 8), ("BPQ090D", "num", 8)], [(1.0, 1.0, 2.0), (2.0, 9.0, None)])
    a2 = write_xpt("BPQX", [("SEQN", "num", 8), ("BPQ020", "num", 8)], [(3.0, 2.0), (3.0, 2.0)])
    p1 = write_xpt("PSAX", [("SEQN", "num", 8), ("KID221", "num", 8)], [(4.0, 55.0), (5.0, 40.5)])
    p2 = write_xpt("PSAX", [("SEQN", "num", 8), ("KID221", "char", 4)], [(6.0, "70  "), (7.0, "  ")])
    s1 = write_xpt("SLQX", [("SEQN", "num", 8), ("TXT", "char", 12)], [(8.0, "a \r\nb   ")])
    z = write_xpt("ZERO", [("SEQN", "num", 8)], [])
    def t(d):
        return dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc)

    fetch_rows = [
        ("u/a1", t(1), a1[:400]),
        ("u/a1", t(3), a1),
        ("u/a2", t(2), a2),
        ("u/p1", t(5), p1),
        ("u/p2", t(4), p2),
        ("u/s1", t(6), s1),
        ("u/z", t(7), z),
        ("u/x", t(8), b"<html>"),
    ]
    fetches = spark.createDataFrame([(u, ts, bytearray(b)) for u, ts, b in fetch_rows], "DataURL string, fetched_at timestamp, content binary")
    manifest = spark.createDataFrame(
        [("BPQX", "2001", None, "u/a1", None), ("bpqx", "2003", None, "u/a2", None), ("PSAX", "2001", None, "u/p1", None),
         ("PSAX", "2003", None, "u/p2", None), ("SLQX", "2001", None, "u/s1", None), ("ZERO", "2001", None, "u/z", None),
         ("BROKEN", "2001", None, "u/x", None), ("BROKEN", "2001", None, "u/never", None), ("PAXMQ", "2001", None, "u/p1", None)],
        MANIFEST,
    )
    ex = spark.createDataFrame([("PAXM", "Large File")], "TableName string, Reason string")
    return manifest, fetches, ex


def _tables(wh):
    out = {}
    for t in wh.tables("Raw"):
        df = wh.read("Raw", t)
        out[t] = sorted(map(tuple, df.drop("RowId", "DataURL").collect()), key=repr)
    return out


def test_full_ingest(spark):
    m, x, e = _inputs(spark)
    wh = Warehouse.fresh(spark, "ingest")
    report = {r.TableName: tuple(r) for r in ingest.ingest_survey_files(spark, m, x, e, wh).collect()}
    assert report == {"BPQX": ("BPQX", 2, 4, 3), "PSAX": ("PSAX", 2, 4, 2), "SLQX": ("SLQX", 1, 1, 2)}
    assert wh.tables("Raw") == ["BPQX", "PSAX", "SLQX"]
    psax = {r.SEQN: r.KID221 for r in wh.read("Raw", "PSAX").collect()}
    assert psax == {4: "55", 5: "40.5", 6: "70", 7: None}
    assert wh.read("Raw", "SLQX").first().TXT == "a b"
    bp = wh.read("Raw", "BPQX")
    assert bp.schema["SEQN"].dataType.simpleString() == "bigint"
    assert bp.select("RowId").distinct().count() == 4
    errors = sorted(tuple(r) for r in wh.read("Metadata", "DownloadErrors").collect())
    assert errors == [("BROKEN", "u/never", "error"), ("BROKEN", "u/x", "error")]
    inv = {tuple(r) for r in wh.read("Metadata", "VariableInventory").collect()}
    assert ("SEQN", "ZERO") in inv and ("BPQ090D", "BPQX") in inv


def test_resume_equals_full(spark):
    m, x, e = _inputs(spark)
    full = Warehouse.fresh(spark, "full")
    ingest.ingest_survey_files(spark, m, x, e, full)
    wh = Warehouse.fresh(spark, "resume")
    ingest.ingest_survey_files(spark, m, x, e, wh, only=["BPQX"])
    second = [r.TableName for r in ingest.ingest_survey_files(spark, m, x, e, wh, skip_existing=True).collect()]
    assert sorted(second) == ["PSAX", "SLQX"]
    assert _tables(wh) == _tables(full)


@pytest.mark.parametrize("cut", [2, 4, 6])
def test_upsert_equals_full(spark, cut):
    m, x, e = _inputs(spark)
    full = Warehouse.fresh(spark, "full")
    ingest.ingest_survey_files(spark, m, x, e, full)
    ts = F.lit(dt.datetime(2026, 1, cut, 12, tzinfo=dt.timezone.utc))
    wh = Warehouse.fresh(spark, "upsert")
    ingest.ingest_survey_files(spark, m, x.where(F.col("fetched_at") < ts), e, wh)
    ingest.upsert_refetched_files(spark, m, x.where(F.col("fetched_at") >= ts), e, wh)
    assert _tables(wh) == _tables(full)


def test_stream_equals_batch(spark):
    m, x, e = _inputs(spark)
    full = Warehouse.fresh(spark, "full")
    ingest.ingest_survey_files(spark, m, x, e, full)
    wh = Warehouse.fresh(spark, "stream")
    folder = wh.path("_export", "fetches")
    # Arrive in three files, newest first.
    for i, part in enumerate([x.where("DataURL IN ('u/a1', 'u/p1')"), x.where("DataURL IN ('u/a2', 'u/p2')"), x.where("DataURL NOT IN ('u/a1', 'u/p1', 'u/a2', 'u/p2')")]):
        part.orderBy(F.col("fetched_at").desc()).coalesce(1).write.parquet(f"{folder}/part{i}")
    src = ingest_stream.read_fetch_stream(spark, folder + "/*", max_files_per_trigger=1)
    q = ingest_stream.start_stream_ingest(spark, src, m, e, wh)
    q.awaitTermination()
    assert _tables(wh) == _tables(full)
    rep = {r.TableName: (r.files, r.rows) for r in ingest_stream.stream_tables_report(wh).collect()}
    assert rep == {"BPQX": (2, 4), "PSAX": (2, 4), "SLQX": (1, 1)}


def test_stream_reads_a_fetch_log_of_many_files(spark):
    m, x, e = _inputs(spark)
    folder = Warehouse.fresh(spark, "landed").path("_export", "tables")
    for name, df in {"manifest": m, "xpt_files": x.repartition(3), "excluded_tables": e}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    report = {tuple(r) for r in jobs.stream_ingest_files(spark, folder).collect()}
    assert report == {("BPQX", 2, 4), ("PSAX", 2, 4), ("SLQX", 1, 1)}


def test_stream_without_a_readable_file_reports_no_table(spark, warehouse):
    m, x, e = _inputs(spark)
    ingest_stream.apply_fetch_batch(spark, warehouse, x.where("DataURL = 'u/x'"), 0, m, e)
    assert ingest_stream.stream_tables_report(warehouse).collect() == []


def test_stream_restart_resumes_from_saved_progress(spark):
    m, x, e = _inputs(spark)
    full = Warehouse.fresh(spark, "full")
    ingest.ingest_survey_files(spark, m, x, e, full)
    wh = Warehouse.fresh(spark, "restart")
    folder = wh.path("_export", "fetches")
    checkpoint = wh.path("_stream", "cp")
    first = x.where("DataURL IN ('u/a1', 'u/p2', 'u/s1')")
    later = x.where("DataURL NOT IN ('u/a1', 'u/p2', 'u/s1')")
    first.coalesce(1).write.parquet(f"{folder}/part0")
    q = ingest_stream.start_stream_ingest(spark, ingest_stream.read_fetch_stream(spark, folder + "/*"), m, e, wh, checkpoint)
    q.awaitTermination()
    later.coalesce(1).write.parquet(f"{folder}/part1")
    q = ingest_stream.start_stream_ingest(spark, ingest_stream.read_fetch_stream(spark, folder + "/*"), m, e, wh, checkpoint)
    q.awaitTermination()
    assert _tables(wh) == _tables(full)
    applied = spark.read.parquet(wh.path("_files", "applied"))
    assert applied.count() == applied.select("DataURL").distinct().count()


def test_replayed_batch_and_older_fetch_change_nothing(spark):
    m, x, e = _inputs(spark)
    wh = Warehouse.fresh(spark, "replay")
    newer = x.where("DataURL = 'u/a1' AND fetched_at > '2026-01-02'")
    content = write_xpt("BPQX", [("SEQN", "num", 8), ("BPQ020", "num", 8)], [(99.0, 1.0)])
    older = spark.createDataFrame([("u/a1", dt.datetime(2025, 12, 1), bytearray(content))], x.schema)
    ingest_stream.apply_fetch_batch(spark, wh, newer, 0, m, e)
    before = _tables(wh)
    assert len(before["BPQX"]) == 2
    ingest_stream.apply_fetch_batch(spark, wh, newer, 0, m, e)
    ingest_stream.apply_fetch_batch(spark, wh, older, 1, m, e)
    assert _tables(wh) == before


def _fetch(url, day, variables, rows):
    content = write_xpt("T", variables, rows)
    return (url, dt.datetime(2026, 2, day, tzinfo=dt.timezone.utc), bytearray(content))


def test_names_that_differ_in_case_are_one_variable(spark, warehouse):
    m = spark.createDataFrame([("CASX", "2001", None, "u/c1", None), ("CASX", "2003", None, "u/c2", None)], MANIFEST)
    fetches = [
        _fetch("u/c1", 1, [("SEQN", "num", 8), ("Abc", "num", 8)], [(1.0, 5.0)]),
        _fetch("u/c2", 1, [("SEQN", "num", 8), ("ABC", "char", 3)], [(2.0, "x"), (3.0, " ")]),
    ]
    x = spark.createDataFrame(fetches, "DataURL string, fetched_at timestamp, content binary")
    none = spark.createDataFrame([], "TableName string, Reason string")
    assert [tuple(r) for r in ingest.ingest_survey_files(spark, m, x, none, warehouse).collect()] == [("CASX", 2, 3, 2)]
    table = warehouse.read("Raw", "CASX")
    assert table.columns == ["RowId", "DataURL", "SEQN", "ABC"]
    assert sorted((r.SEQN, r.ABC, r.DataURL) for r in table.collect()) == [(1, "5", "u/c1"), (2, "x", "u/c2"), (3, None, "u/c2")]


def _ids(df):
    return {(r.DataURL, r.SEQN): r.RowId for r in df.collect()}


def test_refresh_keeps_row_ids_and_removes_emptied_tables(spark, warehouse):
    m, x, e = _inputs(spark)
    codebook = spark.createDataFrame(
        [("BPQ020", "BPQX", "1", "Yes", 1, 1, None), ("BPQ020", "BPQX", "2", "No", 1, 1, None)],
        "Variable string, TableName string, CodeOrValue string, ValueDescription string, Count int, Cumulative int, SkipToItem string",
    )
    ingest.refresh_warehouse(spark, m, x.where("DataURL != 'u/p2'"), e, codebook, warehouse)
    before = _ids(warehouse.read("Raw", "BPQX"))
    assert warehouse.tables("Translated") == ["BPQX", "PSAX", "SLQX"]
    seqn = ("SEQN", "num", 8)
    later = spark.createDataFrame(
        [_fetch("u/a2", 1, [seqn, ("BPQ020", "num", 8)], [(31.0, 1.0)]), _fetch("u/s1", 1, [seqn], [])], x.schema
    ).union(x.where("DataURL = 'u/p2'"))
    report = {r.TableName: tuple(r)[1:] for r in ingest.refresh_warehouse(spark, m, later, e, codebook, warehouse).collect()}
    assert report == {"BPQX": (1, 1, 0, 4, 3, 2), "PSAX": (1, 0, 1, 2, 4, 2), "SLQX": (0, 1, 0, 1, 0, 0), "ZERO": (1, 0, 0, 0, 0, 0)}
    assert warehouse.tables("Raw") == warehouse.tables("Translated") == ["BPQX", "PSAX"]
    raw, translated = warehouse.read("Raw", "BPQX"), warehouse.read("Translated", "BPQX")
    assert {k: v for k, v in _ids(raw).items() if k[0] == "u/a1"} == {k: v for k, v in before.items() if k[0] == "u/a1"}
    assert sorted((r.RowId, r.SEQN) for r in raw.collect()) == sorted((r.RowId, r.SEQN) for r in translated.collect())
    full = Warehouse.fresh(spark, "full")
    ingest.ingest_survey_files(spark, m, x.where("DataURL NOT IN ('u/a2', 'u/s1')").union(later).distinct(), e, full)
    assert _tables(warehouse) == _tables(full)
    for log in ("VariableInventory", "DownloadErrors"):
        assert sorted(map(tuple, warehouse.read("Metadata", log).collect())) == sorted(map(tuple, full.read("Metadata", log).collect()))
    again = ingest.refresh_warehouse(spark, m, later, e, codebook, warehouse).agg(F.sum("files_replaced"), F.sum("files_added")).first()
    assert tuple(again) == (0, 0)


def test_a_stopped_merge_is_finished_by_the_next(spark, warehouse, monkeypatch):
    m, x, e = _inputs(spark)
    ingest.ingest_survey_files(spark, m, x.where("DataURL != 'u/a2'"), e, warehouse)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "write_raw_tables", stop)
        with pytest.raises(RuntimeError):
            ingest.upsert_refetched_files(spark, m, x, e, warehouse)
    assert len(_tables(warehouse)["BPQX"]) == 2
    ingest.upsert_refetched_files(spark, m, x, e, warehouse)
    assert len(_tables(warehouse)["BPQX"]) == 4


def test_no_readable_file_gives_an_empty_report(spark):
    m, x, e = _inputs(spark)
    wh = Warehouse.fresh(spark, "unreadable")
    assert ingest.ingest_survey_files(spark, m, x.where("DataURL = 'u/x'"), e, wh).count() == 0
    assert ("BROKEN", "u/x", "error") in {tuple(r) for r in wh.read("Metadata", "DownloadErrors").collect()}


def test_excluded_tables_are_added_on_request(spark):
    m, x, e = _inputs(spark)
    m = m.union(spark.createDataFrame([("PAXMZ", "2001", None, "u/lost", None)], MANIFEST))
    wh = Warehouse.fresh(spark, "excluded")
    ingest.ingest_survey_files(spark, m, x, e, wh)
    before = _tables(wh)
    report = [tuple(r) for r in ingest.ingest_survey_files(spark, m, x, e, wh, excluded=True).collect()]
    assert report == [("PAXMQ", 1, 2, 2)]
    after = _tables(wh)
    assert after.pop("PAXMQ") == [(4, 55.0), (5, 40.5)]
    assert after == before
    errors = sorted(tuple(r) for r in wh.read("Metadata", "DownloadErrors").collect())
    assert errors == [("BROKEN", "u/never", "error"), ("BROKEN", "u/x", "error"), ("PAXMZ", "u/lost", "error")]
    inventory = [tuple(r) for r in wh.read("Metadata", "VariableInventory").collect()]
    assert len(inventory) == len(set(inventory)) and {("SEQN", "PAXMQ"), ("SEQN", "BPQX")} <= set(inventory)
