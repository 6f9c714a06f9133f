"""Short benchmark items and texts without letters, on made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import decontamination, language_id


def test_short_items_are_found_word_for_word(spark):
    docs = [(1, "He said: Forty-two, of course."), (2, "forty and two"), (3, None), (4, "two forty two forty two"), (5, "x")]
    items = [(7, "forty two"), (8, "FORTY TWO"), (9, "course"), (10, ""), (11, None)]
    for kind in ("int", "string", "long"):
        benchmark = spark.createDataFrame(items, "item_id int, text string").withColumn("item_id", F.col("item_id").cast(kind))
        found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
        assert dict(found.dtypes)["item_id"] == benchmark.dtypes[0][1]
        assert sorted((r.doc_id, int(r.item_id)) for r in found.collect()) == [(1, 7), (1, 8), (1, 9), (4, 7), (4, 8)]


def test_latent_space_is_fitted_on_all_passages(spark):
    draw = np.random.default_rng(5)
    words = [b"w%d" % i for i in range(12)]
    block = decontamination.Benchmark([1], [words])
    weights = draw.uniform(1, 2, 12).astype(np.float32)
    counts = draw.poisson(np.arange(12) / 12, (4000, 12))
    texts = [(" ".join(f"w{t}" for t in np.repeat(np.arange(12), row)),) for row in counts]
    basis = decontamination.latent_basis(spark.createDataFrame(texts, "text string").repartition(3), block, weights, "text")
    gram = np.outer(weights, weights).astype(np.float64)
    for part in spark.createDataFrame(texts, "text string").repartition(3).rdd.glom().collect():
        b = decontamination.read_batch([r.text for r in part], block.terms)
        rows = np.zeros((b.places.max() // decontamination.PASSAGE + 1, 12))
        np.add.at(rows, (b.places // decontamination.PASSAGE, b.terms), weights[b.terms])
        gram += rows.T @ rows
    turned = basis.T @ gram @ basis
    assert np.allclose(turned, np.diag(np.diag(turned)), atol=1e-3 * turned.max())


def test_network_equals_a_plain_convolution():
    net = language_id.new_network(["a", "b", "c"])
    text = "Some text, long enough for two windows. " * 8
    windows = language_id.windows_of(language_id.letters_of(text))
    for window, shares in zip(windows, language_id.class_shares(net, windows)):
        best = []
        for bank, bias in zip(net.filters, net.biases):
            for f in range(bank.shape[2]):
                at = range(len(window) - len(bank) + 1)
                best.append(max(sum(net.embedding[window[i + k]] @ bank[k, :, f] for k in range(len(bank))) for i in at) + bias[f])
        scores = np.exp(np.maximum(best, 0) @ net.out + net.out_bias)
        assert np.allclose(shares, scores / scores.sum(), atol=1e-4)


def test_windows_come_from_all_places_and_names_may_clash(spark):
    text = "".join(chr(97 + i) * language_id.WINDOW for i in range(20))
    docs = spark.createDataFrame([(i, text, "en") for i in range(30)], "doc_id long, text string, lang string")
    drawn = [r.text for r in language_id.training_sample(docs, "doc_id", "text", "lang", 300).collect()]
    assert 200 < len(drawn) < 400 and {t[0] for t in drawn} == set(text)
    judged = language_id.identify(docs.limit(1).withColumns({"lang_pred": F.lit(1), "score": F.lit("x")}), language_id.new_network([]))
    assert [(r.lang_pred, r.score) for r in judged.collect()] == [("und", 0.0)]
    assert language_id.letters_of("½ ② ²") == b""
