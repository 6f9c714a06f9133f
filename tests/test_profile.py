from tessera.operators import metadata, profile

CB = "TableName string, Variable string, CodeOrValue string, ValueDescription string, Count int, Cumulative int, SkipToItem string"


def _catalog(spark):
    tables = {
        "A": spark.createDataFrame([], "SAMPLEID long, SEQN long, X double, y double, RowId long"),
        "B": spark.createDataFrame([], "DRXMC long, POOLID long, Z string"),
        "C": spark.createDataFrame([], "V double"),
    }
    return profile.catalog_snapshot(spark, {"Raw": tables})


def test_keys_follow_priority(spark):
    got = {r.TableName: r.key_column for r in profile.detect_keys(spark, _catalog(spark)).collect()}
    assert got == {"A": "SEQN", "B": "DRXMC", "C": None}


def test_classification_and_coverage(spark):
    cb = spark.createDataFrame(
        [("a ", "Y", "0 to 9", "Range of Values", None, None, None), ("A", "x", "1", "One", None, None, None), ("Z", "V", "1", "x", None, None, None)],
        CB,
    )
    cat = _catalog(spark)
    kinds = {(r.TableName, r.column_name): (r.ordinal, r.kind) for r in profile.classify_columns(spark, cat, cb).collect()}
    assert kinds == {
        ("A", "SAMPLEID"): (1, "categorical"),
        ("A", "X"): (3, "categorical"),
        ("A", "y"): (4, "numeric"),
        ("B", "POOLID"): (2, "categorical"),
        ("B", "Z"): (3, "categorical"),
        ("C", "V"): (1, "categorical"),
    }
    cov = {r.TableName: (r.codebook_rows, r.variables, r.matched_columns) for r in metadata.codebook_coverage(cb, cat).collect()}
    assert cov == {"A": (2, 2, 2), "B": (0, 0, 0), "C": (0, 0, 0)}
