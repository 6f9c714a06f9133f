import datetime as dt
from decimal import Decimal

import pytest

from tessera.sources import tsv


def test_round_trip(spark, warehouse):
    df = spark.createDataFrame(
        [(1, 2.0, 0.000123, "a b"), (2, None, 123456789.0, None), (3, -1.5, 1e20, 'q"uote')],
        "SEQN long, X double, Y double, T string",
    )
    path = warehouse.path("_export", "t.tsv")
    tsv.sink_tsv(df, path)
    lines = sorted(r.line for r in tsv.read_lines(spark, path).collect())
    assert lines == ["1\t2\t0.000123\ta b", "2\t\t123456789\t", '3\t-1.5\t100000000000000000000\tq"uote']
    back = tsv.scan_tsv(spark, path, "SEQN long, X double, Y double, T string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    tsv.sink_tsv(df, path, mode="append")
    assert tsv.read_lines(spark, path).count() == 6


def test_every_type_and_empty_rows_read_back(spark, warehouse):
    schema = "D decimal(30,10), W decimal(20,0), T timestamp, A date, B boolean, F float, S string"
    row = (Decimal("12345678901234567.89"), Decimal(100), dt.datetime(2026, 1, 2, 3, 4, 5, 678900), dt.date(2026, 1, 2), True, 0.5, "x")
    small = (Decimal("-0.0000000001"), Decimal(0), dt.datetime(1969, 12, 31), dt.date(1900, 3, 1), False, -2.0, " ")
    df = spark.createDataFrame([row, small, (Decimal("0"), *row[1:]), (None,) * 7], schema)
    path = warehouse.path("_export", "types.tsv")
    tsv.sink_tsv(df, path)
    lines = {r.line.split("\t")[0] for r in tsv.read_lines(spark, path).collect()}
    assert lines == {"12345678901234567.89", "-0.0000000001", "0", ""}
    back = tsv.scan_tsv(spark, path, schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_unrepresentable_value_fails(spark, warehouse):
    df = spark.createDataFrame([(1, "tab\there")], "SEQN long, T string")
    with pytest.raises(Exception):
        tsv.sink_tsv(df, warehouse.path("_export", "bad.tsv"))


def test_crlf_and_lf_lines(spark, warehouse):
    path = warehouse.path("_export", "mixed.tsv")
    spark.createDataFrame([("a\t1\r",), ("b\t\r",), ("c\t3",)], "value string").coalesce(1).write.text(path)
    rows = sorted(map(tuple, tsv.scan_tsv(spark, path, "k string, n int").collect()))
    assert rows == [("a", 1), ("b", None), ("c", 3)]


def test_metadata_files_round_trip(spark, small, warehouse):
    names = ["codebook", "table_descriptions", "variable_descriptions"]
    frames = [spark.read.parquet(f"{small}/{n}.parquet") for n in names]
    paths = []
    for n, df in zip(names, frames):
        p = warehouse.path("_export", f"{n}.tsv")
        (
            df.write.option("sep", "\t").option("header", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(p)
        )
        paths.append(p)
    loaded = tsv.load_metadata_files(spark, *paths)
    for got, want in zip(loaded, frames):
        assert got.schema == want.schema
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
