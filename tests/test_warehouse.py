import os


def test_only_committed_tables_are_listed(spark, warehouse):
    df = spark.createDataFrame([(1, "a")], "SEQN long, T string")
    warehouse.write(df, "Raw", "DONE")
    half = warehouse.path("Raw", "HALF").replace("file:", "")
    os.makedirs(half)
    with open(os.path.join(half, "part-00000.parquet"), "wb") as f:
        f.write(b"incomplete")
    assert warehouse.tables("Raw") == ["DONE"]
    assert warehouse.exists("Raw", "DONE") and not warehouse.exists("Raw", "HALF")
    assert warehouse.tables("Translated") == []


def test_append_and_overwrite(spark, warehouse):
    df = spark.createDataFrame([(1,)], "x long")
    warehouse.write(df, "Metadata", "Log")
    warehouse.write(df, "Metadata", "Log", mode="append")
    assert warehouse.read("Metadata", "Log").count() == 2
    assert warehouse.write(df, "Metadata", "Log").count() == 1


def test_versions(spark, warehouse):
    df = spark.createDataFrame([(1,)], "x long")
    first = warehouse.write(df, "Raw", "T")
    warehouse.write(warehouse.read("Raw", "T").union(df), "Raw", "T")
    assert warehouse.read("Raw", "T").count() == 2 and first.count() == 1
    # A write that stopped before its job committed.
    os.makedirs(warehouse.path("Raw", "T").replace("file:", "") + "/version-00000003-stopped")
    assert warehouse.read("Raw", "T").count() == 2
    warehouse.remove("Raw", "T")
    assert not warehouse.exists("Raw", "T") and warehouse.tables("Raw") == []
    assert warehouse.write(df, "Raw", "T", mode="append").count() == 1
