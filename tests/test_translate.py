"""The translation rules on a hand-worked case and on the landed tables."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import reshape
from tessera.operators.translate import plan_translation, translate_table, with_row_id

RAW_SCHEMA = "SEQN long, SEX double, AGE double, DIAB double, WAVE double, RowId long"
RAW_ROWS = [
    (1, 1.0, 34.0, 2.0, 10.0, 1),
    (2, 2.0, 999.0, 4.0, 10.0, 2),
    (3, None, 51.0, None, None, 3),
    (3, 2.0, None, 9.0, 0.0, 4),
]
CB_SCHEMA = (
    "TableName string, Variable string, CodeOrValue string, ValueDescription string, "
    "Count int, Cumulative int, SkipToItem string"
)
CB_ROWS = [
    ("T", "SEX", "1", "Male"),
    ("T", "SEX", "2", "Female"),
    ("T", "SEX", ".", "Missing"),
    ("T", "AGE", "0 to 79", "Range of Values"),
    ("T", "AGE", "999", "Don't know"),
    ("T", "DIAB", "2", "No"),
    ("T", "DIAB", "9", "Don't know"),
    ("T", "DIAB", "9", "Unknown"),
    ("U", "DIAB", "4", "Other"),
]
EXPECTED = [
    (1, 1, "Male", "No", "10", 34.0),
    (2, 2, "Female", "4", "10", 999.0),
    (3, 3, None, None, None, 51.0),
    (4, 3, "Female", "Unknown", "0", None),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(RAW_ROWS, RAW_SCHEMA)


@pytest.fixture()
def codebook(spark):
    return spark.createDataFrame([r + (None, None, None) for r in CB_ROWS], CB_SCHEMA)


def test_golden_case(raw, codebook):
    out = translate_table(raw, codebook, "T")
    assert out.columns == ["RowId", "SEQN", "SEX", "DIAB", "WAVE", "AGE"]
    assert sorted((tuple(r) for r in out.collect()), key=lambda r: r[0]) == EXPECTED


def test_names_and_codes_are_normalised(spark, raw):
    cb = spark.createDataFrame(
        [("t ", "sex", "1 ", "Male", None, None, None), ("T", "SEX ", "2", "Female", None, None, None)], CB_SCHEMA
    )
    out = translate_table(raw.drop("AGE"), cb, "T")
    assert [r.SEX for r in out.orderBy("RowId").collect()] == ["Male", "Female", None, "Female"]


def test_empty_rows_survive_without_numeric_columns(raw, codebook):
    out = translate_table(raw.drop("AGE"), codebook, "T")
    rows = {r.RowId: r for r in out.collect()}
    assert len(rows) == 4 and rows[3].SEX is None and rows[3].DIAB is None


@pytest.mark.parametrize("variant", ["empty", "only_age", "no_key"])
def test_copied_tables(spark, raw, codebook, variant):
    df, cb = raw, codebook
    if variant == "empty":
        cb = codebook.limit(0)
    elif variant == "only_age":
        df = raw.select("SEQN", "AGE", "RowId")
    else:
        df = raw.drop("SEQN")
    plan = plan_translation(df, cb, "T")
    assert plan.copied
    out = translate_table(df, cb, "T")
    assert out.schema == df.select(*[c for c in df.columns if c != "RowId"], "RowId").schema
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, df.select(*out.columns).collect()), key=repr)


def test_long_form_equals_projection(raw, codebook):
    plan = plan_translation(raw, codebook, "T")
    long = reshape.translate_long(raw, codebook, "T", plan.key, plan.categorical, plan.numeric)
    direct = translate_table(raw, codebook, "T")
    assert sorted(map(tuple, long.select(*direct.columns).collect()), key=repr) == sorted(
        map(tuple, direct.collect()), key=repr
    )


def test_long_form_fallback_when_codes_exceed_limit(raw, codebook):
    out = translate_table(raw, codebook, "T", max_literal_codes=2)
    rows = out.select("RowId", "SEQN", "SEX", "DIAB", "WAVE", "AGE").collect()
    assert sorted((tuple(r) for r in rows), key=lambda r: r[0]) == EXPECTED


def test_joined_labels_equal_projection_on_shuffled_rows(spark, medium):
    df = spark.read.parquet(f"{medium}/diabetes_survey.parquet").repartition(4)
    cb = spark.read.parquet(f"{medium}/codebook.parquet")
    joined, direct = (
        translate_table(df, cb, "DIQ", max_literal_codes=n).drop("RowId") for n in (2, 20000)
    )
    assert joined.columns == direct.columns
    assert joined.exceptAll(direct).isEmpty() and direct.exceptAll(joined).isEmpty()


def test_projection_plan_has_no_shuffle_or_python(spark, small):
    df = spark.read.parquet(f"{small}/dietary_foods.parquet")
    cb = spark.read.parquet(f"{small}/codebook.parquet")
    plan = translate_table(df, cb, "DRXIFF")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def _brute_force(raw: pd.DataFrame, cb: pd.DataFrame, table: str) -> pd.DataFrame:
    """Row-by-row reading of the contract, for comparison."""
    import numpy as np

    cb = cb[cb.TableName.str.rstrip(" ").str.upper() == table]
    cb = cb.assign(v=cb.Variable.str.rstrip(" ").str.upper(), code=cb.CodeOrValue.str.rstrip(" "))
    ranged = set(cb[cb.ValueDescription == "Range of Values"].v)
    labels = cb[(cb.ValueDescription != "Range of Values") & (cb.code != ".")].groupby(["v", "code"]).ValueDescription.max()
    keys = ["SEQN", "SAMPLEID", "DRXFDCD", "DRXMC", "POOLID"]
    key = next(k for k in keys if k in raw.columns)
    out = {key: raw[key]}
    for c in raw.columns:
        if c == key or c.upper() in ranged:
            continue

        def text(x):
            if x is None or (isinstance(x, float) and np.isnan(x)):
                return None
            if isinstance(x, str):
                return x
            return str(int(x)) if float(x).is_integer() else np.format_float_positional(x, unique=True, trim="-")

        def decode(x):
            t = text(x)
            if t is None:
                return None
            return labels.get((c.rstrip(" ").upper(), t.rstrip(" ")), t)

        out[c] = raw[c].astype(object).map(decode)
    for c in raw.columns:
        if c != key and c.upper() in ranged:
            out[c] = raw[c]
    return pd.DataFrame(out)


@pytest.mark.parametrize("name,table", [("demographics", "DEMO"), ("diabetes_survey", "DIQ"), ("food_codes", "DRXFCD")])
def test_landed_tables_match_brute_force(spark, small, name, table):
    raw = spark.read.parquet(f"{small}/{name}.parquet")
    cb = spark.read.parquet(f"{small}/codebook.parquet")
    out = translate_table(raw, cb, table).drop("RowId")
    want = _brute_force(raw.toPandas().astype(object).where(raw.toPandas().notna(), None), cb.toPandas(), table)
    assert out.columns == list(want.columns)
    got = sorted(map(lambda r: tuple("<null>" if v is None else v for v in r), out.collect()), key=repr)
    exp = sorted(
        (tuple("<null>" if (v is None or v != v) else v for v in r) for r in want.itertuples(index=False)), key=repr
    )
    assert got == exp


def test_row_ids_are_unique(spark, small):
    df = with_row_id(spark.read.parquet(f"{small}/dietary_foods.parquet"))
    assert df.select("RowId").distinct().count() == df.count()
    assert df.where(F.col("RowId").isNull()).count() == 0


def test_label_coverage_counts_labelled_cells(raw, codebook):
    from tessera.operators.translate import label_coverage

    plan = plan_translation(raw, codebook, "T")
    got = {r.column_name: (r.cells, r.labelled, r.unlabelled) for r in label_coverage(raw, plan).collect()}
    out = translate_table(raw, codebook, "T").collect()
    src = {r.RowId: r for r in raw.collect()}
    for c in ("SEX", "DIAB", "WAVE"):
        cells = sum(1 for r in out if r[c] is not None)
        changed = sum(1 for r in out if r[c] is not None and r[c] != str(int(src[r.RowId][c])))
        assert got[c] == (cells, changed, cells - changed)
    long_plan = plan_translation(raw, codebook, "T", max_literal_codes=2)
    assert {r.column_name: (r.cells, r.labelled, r.unlabelled) for r in label_coverage(raw, long_plan).collect()} == got
