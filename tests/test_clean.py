from tessera.operators import clean


def test_conform_schema(spark):
    df = spark.createDataFrame(
        [(101.0, float("nan"), "", "a"), (102.0, 3.0, "x", None)], "SEQN double, X double, T string, U string"
    )
    out = clean.conform_schema(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "string", "string"]
    assert sorted(map(tuple, out.collect()), key=repr) == [(101, None, None, "a"), (102, 3.0, "x", None)]


def test_strip_line_breaks_keeps_lone_breaks(spark):
    df = spark.createDataFrame([("walking \r\n",), ("a\rb\nc\td",), (None,)], "T string")
    assert [r.T for r in clean.strip_line_breaks(df).collect()] == ["walking ", "a\rb\nc\td", None]


def test_add_cycle_only_for_demo(spark):
    rows = spark.createDataFrame([(1, "u1"), (2, "u2")], "SEQN long, DataURL string")
    manifest = spark.createDataFrame(
        [("DEMO", "2001-2002", "u1"), ("DEMO", "2003-2004", "u2"), ("DEMOX", "2001-2002", "u1")],
        "Table string, Years string, DataURL string",
    )
    out = clean.add_cycle(rows, manifest, "DEMO")
    assert sorted((r.SEQN, r.years) for r in out.collect()) == [(1, "2001-2002"), (2, "2003-2004")]
    assert clean.add_cycle(rows, manifest, "DEMOX").columns == ["SEQN", "DataURL"]
