"""The pipeline's stages on made-up documents with a known fate."""

import numpy as np
import pytest

import corpus_pipeline

# Words of two made-up languages.
WORDS = {"xa": [f"{a}{b}ka" for a in "bdfglmn" for b in "aeiou"], "xb": [f"{a}{b}sch" for a in "prstvwz" for b in "äöüy"]}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    draw = np.random.default_rng(9)

    def text(lang, n=120):
        return " ".join(draw.choice(WORDS[lang], n)) + " " + " ".join(f"{w}{draw.integers(10**6)}" for w in draw.choice(WORDS[lang], n))

    rows = [(i, text("xa" if i % 2 else "xb"), "xa" if i % 2 else "xb") for i in range(60)]
    item = text("xa", 20)
    rows += [(100, rows[7][1] + " end", "xa"), (101, rows[1][1], None), (102, text("xb") + " " + item + " " + text("xb"), "xb")]
    rows += [(103, None, "xa"), (104, "", None), (105, "½ ② 12", "xb"), (106, "too short", "xa"), (107, text("xa") + " short and sweet", "xa")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'s' AS source", "length(text) AS n_chars", "1 AS score")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "Short and, sweet"), (3, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_is_for(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    gone = {"language": {103, 104, 105}, "quality rules": {106}, "near duplicates": {100, 101}, "benchmark leaks": {102, 107}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns
        before, after = ({r.doc_id for r in df.select("doc_id").collect()} for df in (docs, kept))
        assert before - after == gone[name], name
        docs = docs.where(~docs.doc_id.isin(list(gone[name])))
    packed = corpus_pipeline.run(spark, source)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(range(60))


def test_documents_without_labels_and_empty_tables(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    unlabelled = docs.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang", "source", "n_chars")
    stage = dict(corpus_pipeline.STAGES)["language"]
    assert stage(spark, unlabelled, source).count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), source).isEmpty()
