"""Vocabulary, weights and ranking on paragraphs small enough to work out by hand."""

from __future__ import annotations

import math

import pytest

from pagewise.operators import relevance as rv

# Paragraphs made up for the test; "the" is a stop word.
TEXTS = ["alpha the beta", "alpha gamma gamma", "alpha delta", "alpha delta"]


@pytest.fixture(scope="module")
def ranking(spark):
    paragraphs = spark.createDataFrame([(1, "a.pdf", 1, k, t) for k, t in enumerate(TEXTS)],
                                       "doc_id long, document string, page_number int, paragraph_id int, text string")
    valid = spark.createDataFrame([(5, ("delta",), ("delta",))], "request_id long, persona struct<role:string>, "
                                                                 "job_to_be_done struct<task:string>")
    documents = spark.createDataFrame([(5, 1, ["a.pdf"])], "request_id long, doc_id long, doc_set array<string>")
    return rv.Ranking(valid, documents, paragraphs)


def test_vocabulary(ranking):
    found = {r.term: (r.df, r.total_tf, round(r.idf, 12)) for r in ranking.vocabulary().collect()}
    idf = lambda df: round(math.log(5 / (1 + df)) + 1, 12)
    # alpha is in all four paragraphs, more than 85 %, and is dropped; pairs with it stay.
    assert found == {"beta": (1, 1, idf(1)), "alpha beta": (1, 1, idf(1)), "gamma": (1, 2, idf(1)),
                     "alpha gamma": (1, 1, idf(1)), "gamma gamma": (1, 1, idf(1)),
                     "alpha gamma gamma": (1, 1, idf(1)), "delta": (2, 2, idf(2)), "alpha delta": (2, 2, idf(2))}


def test_weights(ranking):
    found = {(r.paragraph_id, r.term): r.weight for r in ranking.paragraph_weights().collect()}
    # gamma occurs twice: 1 + ln 2 against 1 for its three n-grams, at equal idf.
    twice = 1 + math.log(2)
    assert found[1, "gamma"] == pytest.approx(twice / math.sqrt(twice ** 2 + 3))
    assert found[0, "beta"] == pytest.approx(math.sqrt(0.5)) and found[2, "delta"] == pytest.approx(math.sqrt(0.5))


def test_equal_paragraphs_are_ranked_by_place(ranking):
    # The request's text is "delta" five times: terms delta, "delta delta" and so on, of which the
    # vocabulary has the first only, so the query is that term alone.
    rows = ranking.top_k().orderBy("rank").collect()
    assert [r.paragraph_id for r in rows] == [3, 2, 1, 0]
    assert [r.tfidf_score for r in rows] == [round(math.sqrt(0.5), 12)] * 2 + [0.0, 0.0]
