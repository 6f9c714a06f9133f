"""Ontology and mapping files are read from a folder, one table per file."""

from tessera.sources.ontology import load_mapping_files, load_mapping_tables, load_ontology_tables


def test_mapping_files_of_a_folder(spark, tmp_path):
    (tmp_path / "oral_mappings.tsv").write_bytes(b"Variable\tTable\tMappingScore\r\nOHX1\tOHXX\t0.50\r\nOHX2\tOHXX\t\r\n")
    (tmp_path / "diet_mappings.tsv").write_bytes(b"Variable\tTable\tMappingScore\nDR1\tDRXX\t1\n")
    (tmp_path / "README.md").write_text("About these files\n")
    (tmp_path / "non-mappings").mkdir()
    (tmp_path / "non-mappings" / "rest.tsv").write_text("Variable\tTable\nX\tY\n")
    found = load_mapping_tables(spark, str(tmp_path))
    assert sorted(found) == ["diet_mappings", "oral_mappings"]
    assert found["oral_mappings"].columns == ["Variable", "TableName", "MappingScore"]
    assert sorted(map(tuple, found["oral_mappings"].collect())) == [("OHX1", "OHXX", "0.50"), ("OHX2", "OHXX", None)]
    assert [tuple(r) for r in found["diet_mappings"].collect()] == [("DR1", "DRXX", "1")]


def test_ontology_tables_infer_types(spark, tmp_path):
    (tmp_path / "ontology_edges.tsv").write_text("Subject\tDepth\nXPO:1\t2\n")
    (tmp_path / "README.md").write_text("About these files\n")
    found = load_ontology_tables(spark, str(tmp_path))
    assert list(found) == ["edges"]
    assert [tuple(r) for r in found["edges"].collect()] == [("XPO:1", 2)]


def test_quoted_values_come_back_whole(spark, tmp_path, warehouse):
    # Made-up labels with everything that separates fields and lines elsewhere.
    rows = [("A1", "AX", 'said "so"\tand\nmore\r\nlines', "0.870"), (" b ", "BX", "", "end")]
    for name, end in (("one.tsv", "\n"), ("two.tsv", "\r\n")):
        lines = ["\t".join(["Variable", "Table", "Label", "Score"])]
        lines += ["\t".join('"' + v.replace('"', '""') + '"' if v else "" for v in row) for row in rows]
        (tmp_path / name).write_bytes((end.join(lines) + end).encode())
    (tmp_path / "README.md").write_text("About these files\n")
    (tmp_path / "non-mappings").write_text("X\n")
    got = load_mapping_files(spark, str(tmp_path), warehouse)
    assert warehouse.tables("Ontology") == ["one", "two"]
    assert sorted(map(tuple, got.collect())) == sorted(tuple(v or None for v in row) for row in rows * 2)
