"""The corpus operators on small made-up tables, against brute force or exact round trips."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (
    components,
    decontamination,
    language_id,
    license_scan,
    ngram_join,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
    url_filter,
)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (4, "one two"), (5, "Ünï 漢字 <|endoftext|> x"), (6, "word " * 30000)]


def table(spark, rows):
    """Rows as documents, with extra columns whose names the operators use themselves."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({"words": F.lit(1), "label": F.lit("x"), "n_words": F.lit(-1)})


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: near copies, repeated phrases and lines of random words."""
    rng = np.random.default_rng(1)
    vocabulary = np.array([f"w{i}" for i in range(3000)])
    rows = []
    for i in range(60):
        words = list(rng.choice(vocabulary, rng.integers(3, 150)))
        rows.append((i, " ".join(words)))
        for copy in range(i % 4):
            edited = list(words)
            for at in rng.integers(0, len(words), rng.integers(0, 5)):
                edited[at] = "edited"
            rows.append((100 + 4 * i + copy, " \n".join(edited).upper()))
    return rows + [(900 + i, t) for i, t in ODD[:3]]


def test_quality_measurements(spark, texts):
    rows = [*texts, (800, "a b c d e f g h a b c d e f g h a b\nz z\nz z\n#$")]
    got = {r.doc_id: r for r in quality_rules.rule_ledger(table(spark, rows)).collect()}
    for key, text in rows:
        words = (text or "").encode().split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        held = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        assert (got[key].n_words, got[key].n_repeat_words) == (len(words), len(held))
        assert got[key].n_dup_lines == len(lines) - len(set(lines))
        assert got[key].word_chars == sum(len(w.decode()) for w in words)


def test_ablations_count_what_only_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(1,), (3,), (2,), (2,), (0,)], "failed_rules long")
    got = {r.rule: (r.n_failed, r.n_only_this_rule) for r in quality_rules.ablations(ledger, quality_rules.BASE_POLICY).collect()}
    assert got == {"few_words": (2, 1), "repeated_windows": (3, 2)}


def test_components_of_chains_stars_and_loops(spark):
    chain, star = [(i, i + 1) for i in range(1, 40)], [(100 + i, 190) for i in range(60)]
    links = spark.createDataFrame([*chain, *star, (300, 300), (7, 7), (190, 100)], "a long, b long")
    got = {(r.node, r.component) for r in components.connect(links).collect()}
    assert got == {(i, 1) for i in range(1, 41)} | {(100 + i, 100) for i in range(60)} | {(190, 100)}
    joined = components.connect(spark.createDataFrame([(40, 150)], "a long, b long"), components.connect(links))
    assert {r.component for r in joined.collect()} == {1}
    assert components.connect(links.where("a = b")).isEmpty()


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = {}
    for key, text in texts:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    component = {k: k for k in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(table(spark, texts)).collect()}
    assert got == {k: (len(sets[k]), component[k]) for k in sets}
    assert len(set(component.values())) < len(sets)


def test_a_large_group_of_edited_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up copies of one text, some edited too much to link with any other.
    rng = np.random.default_rng(2)
    original, rows = [f"w{i}" for i in range(200)], []
    for key in range(1200):
        words = list(original)
        for at in rng.choice(200, rng.integers(1, 7), replace=False):
            words[at] = f"edit{rng.integers(1 << 40)}"
        rows.append((key, " ".join(words)))
    names: dict[tuple, int] = {}
    held = [[names.setdefault(tuple(w[i : i + 5]), len(names)) for i in range(196)] for w in (t.split() for _, t in rows)]
    matrix = np.zeros((len(rows), len(names)), np.float32)
    matrix[np.arange(len(rows))[:, None], held] = 1
    both = matrix @ matrix.T
    links = 4 * both >= 3 * (2 * 196 - both)
    component = np.arange(len(rows))
    while (lower := np.where(links, component, len(rows)).min(axis=1)).tolist() != component.tolist():
        component = lower

    listed = []
    list_pairs = ngram_join.all_candidates

    def counted(prefixes):
        held: dict[int, list[int]] = {}
        for r in prefixes.groupBy("shingle", "x.component").count().collect():
            held.setdefault(r.shingle, []).append(r["count"])
        # Pairs that have a node outside the shingle's largest component.
        listed.append(sum((sum(n) - max(n)) * sum(n) for n in held.values()))
        return list_pairs(prefixes)

    monkeypatch.setattr(ngram_join, "all_candidates", counted)
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(table(spark, rows)).collect()}
    assert got == dict(enumerate(component.tolist()))
    assert len(set(component.tolist())) > 50
    assert listed[0] < 1000 * len(rows)


def test_documents_without_a_key_hide_no_near_copies(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (5, " ".join(words)), (6, " ".join([*words, "more"])), (None, "of its own")]
    got = ngram_join.near_duplicates(table(spark, rows).coalesce(1)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (6, 5)]


def test_token_counts_equal_the_library(spark):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    got = sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table(spark, ODD), TOKENIZER).collect())
    assert got == sorted(
        (k, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in ODD
    )


def test_packing_is_an_exact_round_trip(spark, texts):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    rows = [*ODD, *((2000 + k, t) for k, t in texts)]
    pieces = packing.pack_texts(table(spark, rows), TOKENIZER).collect()
    ids = {k: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for k, t in rows}
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
    assert sum(p.length for p in pieces) == sum(len(ids[k]) for k, _ in rows)
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 1024
    assert len(ends) <= -(-sum(ends.values()) // 1024) + 1


def test_packing_plan_places_every_piece_once():
    counts = {1024: 7, 700: 9, 400: 20, 324: 5, 90: 40, 1: 300}
    placed = Counter()
    for length, first, last, _, _ in packing.plan_packing(counts):
        placed.update((length, n) for n in range(first, last))
    assert placed == Counter((k, i) for k, n in counts.items() for i in range(n))


@pytest.mark.parametrize("shards", [1, 7, 8])
def test_shards_are_even_and_slots_gapless(spark, shards):
    rows = spark.createDataFrame([(i % 900,) for i in range(1000)] + [(None,)] * 9, "doc_id long")
    by_shard = {}
    for r in sharding.assign_shards(rows, "doc_id", shards).collect():
        by_shard.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in by_shard.values()]
    assert len(sizes) == shards and sum(sizes) == 1009 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())


def test_licence_phrases_and_notices(spark):
    notice = license_scan.NOTICES[0][1].replace("free of charge", "free of any charge")
    rows = [(1, "The MIT-License; mit license. General Public License"), (2, notice), (3, "mit the license"), *ODD[3:5], (9, None)]
    got = sorted(tuple(r) for r in license_scan.scan_licenses(table(spark, rows)).drop("n_words", "score").collect())
    assert got == [
        (1, 3, 1, 5, "gpl,mit", "gpl,mit"), (2, 0, None, None, "", "mit"), (3, 0, None, None, "", ""),
        (4, 0, None, None, "", ""), (4, 0, None, None, "", ""), (9, 0, None, None, "", ""),
    ]


def test_urls(spark):
    rows = [(1, "http://A.com/x?q"), (2, "http://www.example.com/en/1"), (3, "https://m.example.com/en/"), (4, None),
            (5, "http://casino.org/"), (6, "http://alphabets.org/free"), (7, "http://free-bets.org"), (8, "no scheme")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).collect()}
    assert got == {
        1: ("a.com", "/x", "com/", "allow"), 2: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        3: ("m.example.com", "/en/", "example.com/en/", "block"), 4: ("", "", None, "allow"),
        5: ("casino.org", "/", None, "block"), 6: ("alphabets.org", "/free", None, "allow"),
        7: ("free-bets.org", "", None, "block"), 8: ("", "", None, "allow"),
    }


def test_leaks_are_copies_and_paraphrases(spark, texts):
    item = " ".join(f"q{i}" for i in range(20))
    changed = " ".join("other" if i in (3, 9, 12) else f"q{i}" for i in range(20))
    rows = [*texts, (1001, f"{texts[0][1]} {item}. {texts[1][1]}"), (1002, changed), (1003, item[:30])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1001, 7), (1002, 7)}
    assert decontamination.find_leaks(table(spark, rows), benchmark.limit(0)).isEmpty()


def test_held_out_language_and_quality(spark, medium):
    languages = language_id.identify_document_languages(spark, medium).where("held_out")
    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    assert languages.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scores = quality_classifier.score_document_quality(spark, medium).where("held_out")
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    assert scores.join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_languages_of_odd_texts(spark):
    net = language_id.train(["the cat and the dog " * 9, "der hund und die katze " * 9], ["en", "de"], epochs=20)
    languages, scores = language_id.predict(net, [None, "", "12 !?", "the dog", "DIE KATZE " * 5000])
    assert languages == ["und", "und", "und", "en", "de"] and scores[0] == 0
