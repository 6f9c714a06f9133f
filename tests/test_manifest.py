from collections import Counter

from tessera.operators import manifest as m

MANIFEST = "Table string, Years string, DocURL string, DataURL string, DatePublished string"


def _manifest(spark):
    rows = [
        ("PAXMIN_G", "2011", None, "u1", None),
        ("PAXMIN", "2011", None, "u2", None),
        ("paxmin", "2011", None, "u3", None),
        ("DEMO", "2001", None, "u4", None),
        ("DEMO", "2001", None, "u4", None),
        ("Demo", "2003", None, "u5", None),
        ("LABXGENE", "2003", None, "u6", None),
    ]
    return spark.createDataFrame(rows, MANIFEST)


def test_filter_is_unanchored_case_sensitive_regex(spark):
    ex = spark.createDataFrame([("PAXMIN", "Large File"), ("LAB.GENE", "Limited Access"), ("PAXMIN", "Large File")], "TableName string, Reason string")
    mf = _manifest(spark)
    kept = [r.Table for r in m.filter_manifest(mf, ex).collect()]
    dropped = [r.Table for r in m.filter_manifest(mf, ex, invert=True).collect()]
    assert sorted(dropped) == ["LABXGENE", "PAXMIN", "PAXMIN_G"]
    assert sorted(kept) == ["DEMO", "DEMO", "Demo", "paxmin"]
    assert Counter(kept + dropped) == Counter(r.Table for r in mf.collect())


def test_canonical_names_merge_case(spark):
    rows = {r.TableName: r for r in m.canonical_table_names(_manifest(spark)).collect()}
    assert rows["DEMO"].representative == "Demo" and rows["DEMO"].spellings == 2
    assert rows["DEMO"].files == 2 and rows["DEMO"].manifest_rows == 3


def test_build_exclusions_keeps_every_row(spark):
    ex = spark.createDataFrame([("A", "Broken"), ("A", "Broken"), ("B", "Limited Access")], "TableName string, Reason string")
    static = ex.where("Reason <> 'Limited Access'")
    limited = ex.where("Reason = 'Limited Access'").select("TableName")
    out = m.build_exclusions(static, limited).collect()
    assert Counter(map(tuple, out)) == Counter(map(tuple, ex.collect()))
