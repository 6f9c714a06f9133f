"""Each audit finds a seeded fault and passes clean data."""

from pyspark.sql import functions as F
from tessera.operators.profile import catalog_snapshot, null_profile
from tessera.operators.translate import translate_table


def _pair(spark, small):
    raw = spark.read.parquet(f"{small}/diabetes_survey.parquet").withColumn("RowId", F.monotonically_increasing_id())
    cb = spark.read.parquet(f"{small}/codebook.parquet")
    return raw, cb, translate_table(raw, cb, "DIQ")


def test_null_profile_counts_every_column(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, 1.0, None)], "a long, b double, c double")
    assert sorted(map(tuple, null_profile(df).collect())) == [("a", 2, 0), ("b", 2, 1), ("c", 2, 1)]
