"""The language model against the plain recursion, on small made-up texts."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import markov_model as model


@pytest.fixture(scope="module")
def weights():
    draw = np.random.default_rng(3)
    shares = lambda *size: draw.dirichlet(np.ones(size[-1]), size[:-1])
    return shares(2, 3), shares(3, 3), shares(3, 40).T.copy()


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(model, "SYMBOLS", 40)
    monkeypatch.setattr(model, "WINDOW", 1000)
    monkeypatch.setattr(model, "BLOCK", 7)


def sequences():
    draw = np.random.default_rng(5)
    return [draw.integers(0, 40, n) for n in (1, 7, 8, 50, 2, 14, 15, 1)]


def test_blocks_give_the_likelihood_of_the_whole_text(small_blocks, weights):
    starts, moves, emits = weights
    texts = sequences()
    got = model.log_likelihoods(np.concatenate(texts), np.cumsum([len(t) for t in texts]), *weights)
    for text, log in zip(texts, got):
        state = starts[0]
        for symbol in text:
            state = (state @ moves) * emits[symbol]
        assert math.isclose(log, math.log(state.sum()), rel_tol=1e-9)


def test_expected_uses_equal_the_sum_over_all_paths(small_blocks, weights):
    starts, moves, emits = weights
    texts = [t[:5] for t in sequences()]
    begun, moved, used = np.zeros((2, 3)), np.zeros((3, 3)), np.zeros((40, 3))
    for text in texts:
        paths = np.stack(np.meshgrid(*[range(3)] * (len(text) + 1), indexing="ij"), -1).reshape(-1, len(text) + 1)
        share = starts[0][paths[:, 0]].copy()
        for t, symbol in enumerate(text):
            share *= moves[paths[:, t], paths[:, t + 1]] * emits[symbol, paths[:, t + 1]]
        share /= share.sum()
        np.add.at(begun[0], paths[:, 0], share)
        for t, symbol in enumerate(text):
            np.add.at(moved, (paths[:, t], paths[:, t + 1]), share)
            np.add.at(used[symbol], paths[:, t + 1], share)
    got = model.expected_uses(np.concatenate(texts).astype(np.uint16), np.cumsum([len(t) for t in texts]), *weights)
    for a, b in zip(got, (begun, moved, used)):
        assert np.allclose(a, b, atol=1e-4)


def test_training_raises_the_likelihood_of_new_texts(spark):
    draw = np.random.default_rng(1)
    vocabulary = {kind: np.array([f"{kind}{i}" for i in range(200)]) for kind in "ab"}
    # Made-up texts in two "languages" that share no word.
    text = lambda i: " ".join(draw.choice(vocabulary["ab"[i % 2]], draw.integers(100, 400)))
    docs = spark.createDataFrame([(i, text(i)) for i in range(300)], "doc_id long, text string")
    fitted = model.fit_model(docs.where("doc_id < 250"), states=2, iterations=12)
    total = model.score_texts(docs.where("doc_id >= 250"), fitted).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    # Knowing the language is worth close to a factor of two per word.
    assert (total[0] - total[1]) / total[2] > 0.8 * math.log10(2)


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "One two ONE"), (4, "One two ONE"), (5, "Ünï 漢字\x00 x"), (6, "unseen two"), (7, "word " * 9000)]


def test_counts_and_base_score_of_odd_texts(spark, monkeypatch):
    # So few symbols that most words share one and get their counts from the join.
    monkeypatch.setattr(model, "SYMBOLS", model.SHARED + 3)
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumns({"row": F.lit(1), "word": F.lit("x"), "score": F.lit("y")})
    tokens = {key: [*(text or "").encode().lower().split(), b""] for key, text in ODD}
    seen = Counter(w for key, text in ODD if key != 6 for w in tokens[key])
    fitted = model.fit_model(docs.where("doc_id != 6"), iterations=1)
    got = model.score_texts(docs, fitted, ("doc_id", "row")).collect()
    assert sorted(r.doc_id for r in got) == sorted(key for key, _ in ODD)
    whole = sum(seen.values()) + len(seen) + 1
    for r in got:
        want = sum(math.log10((seen[w] + 1) / whole) for w in tokens[r.doc_id])
        known = sum(seen[w] > 0 for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), known, sum(seen.values()))
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = docs.where("false")
    assert model.score_texts(nothing, model.fit_model(docs, iterations=1)).isEmpty()
    untrained = model.score_texts(docs, model.fit_model(nothing)).first()
    assert (untrained.n_known, untrained.train_tokens, untrained.base_score) == (0, 0, 0) and untrained.score < 0
