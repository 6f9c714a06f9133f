"""Term weights of made-up urls against a plain search for each term."""

import random
import re

import pytest

from tessera.llm.url_filter import WEIGHTS, filter_urls, score_urls


def test_weights_equal_a_search_per_term(spark):
    draw = random.Random(5)
    terms = sorted(WEIGHTS)
    parts = [*terms, *terms, "a", "7", "x", "shop", "ALPHA", "-", "/", ".", "_", "?q="]
    urls = ["http://" + "".join(draw.choices(parts, k=draw.randrange(1, 12))) for _ in range(500)] + [terms[0], "", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def plain(url):
        return sum(w for t, w in WEIGHTS.items() if re.search(rf"(?<![a-z0-9]){re.escape(t)}(?![a-z0-9])", (url or "").lower()))

    got = {r.page_id: r.url_score for r in score_urls(pages, "url", WEIGHTS).collect()}
    assert got == {i: pytest.approx(plain(u)) for i, u in enumerate(urls)}


def test_results_replace_columns_of_the_same_name(spark):
    pages = spark.createDataFrame([("http://a.com/x", 1, 2, 3, 4, 5)], "url string, host int, path int, rule int, url_score int, verdict int")
    assert [tuple(r) for r in filter_urls(pages).select("url", "host", "path", "rule", "verdict").collect()] == [("http://a.com/x", "a.com", "/x", "com/", "allow")]
