"""Ranked search against scoring every document for every query, on made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def all_scores(docs, queries, best):
    counted = [(key, Counter(terms_of(text))) for key, text in docs]
    n = sum(1 for _, c in counted if c)
    length = sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    for item, text in queries:
        found = []
        for key, c in counted:
            middle = 50 + 50 * sum(c.values()) * n // length
            weigh = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
            score = sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 20 * middle)) for t in set(terms_of(text)) & set(c))
            if score > 0:
                found.append((-score, key))
        yield from ((item, rank, key, -s) for rank, (s, key) in enumerate(sorted(found)[:best], 1))


@pytest.mark.parametrize("best", [1, 7, 500])
def test_equals_scoring_every_pair(spark, best):
    draw = np.random.default_rng(2)
    words = np.array([f"W{i}" for i in range(400)])
    text = lambda most: "-".join(words[np.minimum(draw.zipf(1.4, draw.integers(1, most)), 400) - 1])
    docs = [(i, text(200)) for i in range(400)]
    # Ties: a third of all rows hold one text.
    docs += [(1000 + i, docs[3][1]) for i in range(200)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "W1 " * 30000)]
    queries = [(i, text(30)) for i in range(25)] + [(90, docs[3][1]), (91, "Ünï absent"), (92, None), (93, "")]
    got = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumns({"score": F.lit(1), "rank": F.lit("x")}),
        spark.createDataFrame(queries, "item_id int, text string"),
        best,
    )
    assert sorted(map(tuple, got.collect())) == sorted(all_scores(docs, queries, best))


def test_odd_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "x y"), (None, "x y"), ("a", "x y"), ("a", "x y"), ("c", "z")], "doc_id string, text string")
    queries = spark.createDataFrame([("q", "x"), ("q", "X y"), (None, "x")], "item_id string, text string")
    got = ranked_search.rank_documents(docs, queries).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in got] == [
        (item, rank, key) for item in (None, "q") for rank, key in enumerate(["a", "a", "b", None], 1)
    ]
    assert got[4].score == 2 * got[0].score
    assert ranked_search.rank_documents(docs.where("false"), queries).isEmpty()
    assert ranked_search.rank_documents(docs, queries.where("false")).columns == ["item_id", "rank", "doc_id", "score"]
