import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import code_texts, norm_name, number_text


def expected(x):
    if x is None:
        return None
    if x == int(x) and abs(x) < 9.2e18:
        return str(int(x))
    return np.format_float_positional(x, unique=True, trim="-")


def test_number_text_examples(spark):
    vals = [2.0, 0.000123, 123456789.0, 123456789.5, 0.1, 1 / 3, 1e20, -1e-7, 5.397605e-79, 12.38, -3.25, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.t for r in df.select(number_text("x").alias("t")).collect()]
    assert got == [expected(v) for v in vals]
    assert got[0] == "2" and got[1] == "0.000123" and got[2] == "123456789"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
def test_number_text_reads_back(spark, xs):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    rows = code_texts(df.withColumn("orig", F.col("x")), ["x"]).collect()
    for r in rows:
        assert r.x == expected(r.orig)
        assert "e" not in r.x.lower()
        assert float(r.x) == r.orig


def test_column_and_name_forms_agree(spark):
    df = spark.createDataFrame([(0.5,), (7.0,), (None,), (1e-9,), (5e-324,), (1.5e-310,)], "x double")
    a = [r[0] for r in df.select(number_text("x")).collect()]
    b = [r[0] for r in df.select(number_text(F.col("x") + 0)).collect()]
    assert a == b
    assert a[:4] == ["0.5", "7", None, "0.000000001"]
    assert a[4] == expected(5e-324) and a[5] == expected(1.5e-310)


def test_norm_name(spark):
    df = spark.createDataFrame([("diq ",), ("DIQ",), (" DIQ",)], "n string")
    assert [r[0] for r in df.select(norm_name("n")).collect()] == ["DIQ", "DIQ", " DIQ"]


def test_wide_tables_convert_like_narrow_ones(spark):
    import random

    random.seed(5)
    cols = [f"C{i}" for i in range(20)]
    rows = [tuple(random.choice([None, 2.0, 0.5, 1e-7, 123456.75, -3.0, 5e-324]) for _ in cols) for _ in range(30)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    wide = code_texts(df, cols).collect()
    narrow = df.select(*[number_text(c).alias(c) for c in cols]).collect()
    assert wide == narrow
    assert all(v == expected(x) for r, src in zip(wide, rows) for v, x in zip(r, src))
