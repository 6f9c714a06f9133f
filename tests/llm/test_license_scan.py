"""Licence phrases against a word-by-word search; lines, notices and long licence texts on made-up texts."""

import random
import re

import pytest

from tessera.llm import license_scan as scan


def places(text):
    words = [w for w in re.split(r"[^0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    found = [(i, label) for label, phrase in scan.PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found}))


def labels(spark, rows, notices=None):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: r.labels for r in scan.scan_licenses(docs, notices=notices).collect()}


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(6)
    parts = ["MIT", "mit", "license", "License", "apache", "general", "public", "é", "x1", "-", "_", "\n", "GNU"]
    rows = [(i, draw.choice([" ", "-", ", "]).join(draw.choices(parts, k=draw.randrange(80)))) for i in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in scan.scan_licenses(docs).collect()}
    assert got == {i: places(text) for i, text in rows}


@pytest.fixture(scope="module")
def long_text():
    # Common pairs of words recur all over the text, as in a real licence.
    draw = random.Random(1)
    return " ".join(f"{draw.choice(['of the', 'to the', 'in the'])} t{draw.randrange(400)}" for _ in range(300))


def test_lines_stand_in_full(spark):
    rows = [(1, "Licensed under CC BY 4.0."), (2, "CC BY-SA 4.0"), (3, "(CC-BY-NC-SA 3.0)"), (4, "cc by 5 0"), (5, "under the Mozilla Public License, 2.0"),
            (6, "licensed under cc by nc 4 0")]
    assert labels(spark, rows) == {1: "cc-by", 2: "cc-by-sa", 3: "cc-by-nc-sa", 4: "", 5: "mpl", 6: "cc-by-nc"}


def test_long_licence_texts(spark, long_text):
    words = long_text.split()
    edited = [w if i % 40 else f"{w} new" for i, w in enumerate(words)]
    draw = random.Random(2)
    shuffled = words[:]
    draw.shuffle(shuffled)
    around = " of the in the to the" * 200
    rows = [(1, f"intro {long_text} end"), (2, " ".join(edited)), (3, " ".join(words[:450])), (4, " ".join(shuffled)), (5, around),
            (6, around + " " + long_text + around), (8, around + " " + " ".join(edited) + around), (7, " ".join(words[450:] + words[:450]))]
    notices = spark.createDataFrame([("long", long_text), ("long", long_text), ("none", None), ("one", "word")], "label string, text string")
    assert labels(spark, rows, notices) == {1: "long", 2: "long", 3: "", 4: "", 5: "", 6: "long", 7: "", 8: "long"}
