"""Vocabularies and scores of long documents that many requests share."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagewise.operators import relevance as rv
from pagewise.operators import scoring as sg
from pagewise.operators import vocabulary as vb

WORDS = [f"word{k}" for k in range(60)]


def _terms(text: str) -> list[str]:
    words = text.split()
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def texts():
    # Paragraphs made up for the test: document 1 is long, the others are short.
    draw = random.Random(5)
    return {(d, k): " ".join(draw.choices(WORDS, range(60, 0, -1), k=12)) for d, n in ((1, 300), (2, 9), (3, 7)) for k in range(n)}


@pytest.fixture(scope="module")
def paragraphs(spark, texts):
    return spark.createDataFrame([(d, f"{d}.pdf", 1 + k // 5, k, t) for (d, k), t in texts.items()],
                                 "doc_id long, document string, page_number int, paragraph_id int, text string")


def test_long_documents_give_sets_their_first_terms_only(spark, texts, paragraphs):
    sets = spark.createDataFrame([(7, 1), (7, 2), (8, 1), (8, 3), (9, 2), (9, 3)], "doc_set_id long, doc_id long")
    terms, sizes = rv.document_terms(rv.paragraph_terms(paragraphs)), rv.document_sizes(paragraphs)
    found = rv.fit_vocabulary(sets, sizes, terms, max_df=0.3, max_features=40).collect()
    for s, docs in ((7, (1, 2)), (8, (1, 3)), (9, (2, 3))):
        own = [t for (d, _), t in texts.items() if d in docs]
        total, df = Counter(), Counter()
        for text in own:
            total.update(_terms(text))
            df.update(set(_terms(text)))
        kept = sorted((t for t in total if df[t] <= 0.3 * len(own)), key=lambda t: (-total[t], t))[:40]
        assert {(r.term, r.df, r.total_tf) for r in found if r.doc_set_id == s} == {(t, df[t], total[t]) for t in kept}
    counted = rv._set_terms(sets, sizes, terms, 0.3, 40).where("doc_set_id = 7").count()
    assert counted < 0.5 * terms.where("doc_id in (1, 2)").count()


def test_sets_get_the_terms_of_a_document_in_a_few_rows(spark, paragraphs, monkeypatch):
    sets = spark.createDataFrame([(7, 1), (7, 2), (8, 1), (8, 3)], "doc_set_id long, doc_id long")
    terms, sizes = rv.terms_by_pages(paragraphs), rv.document_sizes(paragraphs)
    fitted = lambda: {tuple(r) for r in rv.fit_vocabulary(sets, sizes, terms, 0.3, 40).collect()}
    whole = fitted()
    assert len(whole) == 80 and vb.packed_terms(terms, 1).count() == 3
    # Large sets are counted in parts.
    monkeypatch.setattr(sg, "PARAGRAPHS", 50)
    monkeypatch.setattr(vb, "BLOCKS", 2)
    assert fitted() == whole


def test_a_long_document_is_copied_for_few_blocks_of_sets(spark):
    sets = spark.range(200).selectExpr("id as doc_set_id", "explode(array(0, id + 1)) as doc_id")
    sizes = spark.range(201).selectExpr("id as doc_id", "if(id = 0, 100, 1) as n_paragraphs")
    copies = sg.blocks_of_sets(sets, sizes).where("doc_id = 0").select("longest", "chunk").distinct()
    assert copies.count() == 1


def test_terms_are_counted_where_the_texts_of_their_page_are(paragraphs):
    key = ["doc_id", "page_number"]
    counted = rv.counted_terms(paragraphs, key)
    wanted = rv.paragraph_terms(paragraphs).groupBy(*key, "term").agg(F.count("*").alias("df"), F.sum("tf").alias("total_tf"))
    assert {tuple(r) for r in counted.collect()} == {tuple(r) for r in wanted.collect()}
    by_page = counted.groupBy(*key).agg(F.collect_list("term"))
    assert by_page._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


@pytest.mark.parametrize("size", [16384, 50])
def test_scores_equal_those_of_the_weights(spark, paragraphs, monkeypatch, size):
    monkeypatch.setattr(sg, "PARAGRAPHS", size)
    task = lambda *words: (" ".join(words),)
    valid = spark.createDataFrame([(1, task("word3", "word9"), task("word50", "word3", "word4")), (2, task("word8"), task("other"))],
                                  "request_id long, persona struct<role:string>, job_to_be_done struct<task:string>")
    listed = spark.createDataFrame([(r, d, [f"{x}.pdf" for x in docs]) for r, docs in ((1, (1, 2)), (2, (1, 3))) for d in docs],
                                   "request_id long, doc_id long, doc_set array<string>")
    ranking = rv.Ranking(valid, listed, paragraphs, k=4)
    dots = (ranking.paragraph_weights().withColumnRenamed("weight", "w")
            .join(ranking.query_weights(), ["doc_set_id", "term"]).groupBy("request_id", *rv.PARA_KEY)
            .agg(F.sum(F.col("w") * F.col("weight")).alias("score")))
    wanted = {tuple(r)[:4]: r.score for r in dots.collect()}
    found = {(r.request_id, r.doc_id, r.page_number, r.paragraph_id): r.score for r in ranking.scores().collect()}
    assert len(found) == 309 + 307 > len(wanted) > 100
    assert all(math.isclose(s, wanted.get(key, 0.0), abs_tol=1e-12) for key, s in found.items())
    best = sorted(((-round(s, 12), -d, -p, -k) for (r, d, p, k), s in found.items() if r == 1))[:4]
    assert [(-r.tfidf_score, -r.doc_id, -r.page_number, -r.paragraph_id)
            for r in ranking.top_k().where("request_id = 1").orderBy("rank").collect()] == best


def test_keys_of_terms_are_those_of_their_words(spark):
    text = "red blue green blue red blue"
    df = spark.createDataFrame([(t,) for t in set(_terms(text))], "term string").select("term", sg.term_key(F.col("term")).alias("key"))
    keys = {r.key: r.term for r in df.collect()}
    words = spark.createDataFrame([(text,)], "text string").select(sg.word_keys(F.col("text")).alias("words")).toPandas()["words"]
    known = np.sort(np.array(list(keys)))
    term, _, counts = sg.term_counts(words, known)
    assert {keys[known[t]]: n for t, n in zip(term, counts)} == Counter(_terms(text))


@pytest.mark.parametrize("words_at_a_time, parts", [(1 << 20, 1), (50, 3)])
def test_terms_of_paragraphs_are_counted_from_their_words(spark, texts, paragraphs, monkeypatch, words_at_a_time, parts):
    monkeypatch.setattr(vb, "WORDS", words_at_a_time)
    total, df = Counter(), Counter()
    for row in vb.packed_terms(rv.terms_by_pages(paragraphs), parts).collect():
        for term, n, tf in zip(row.terms.split("\n"), row.df, row.total_tf, strict=True):
            total[row.doc_id, term] += tf
            df[row.doc_id, term] += n
    assert total == Counter((d, t) for (d, _), text in texts.items() for t in _terms(text))
    assert df == Counter((d, t) for (d, _), text in texts.items() for t in set(_terms(text)))


def test_only_terms_that_can_be_first_are_compared():
    # Counts made up for the test: the longest document has terms 0 to 4, of which 0 is too common.
    longest = np.array([0, 1, 2, 3, 4]), np.array([90, 8, 6, 4, 2])
    df = np.array([90, 8, 6, 4, 2, 1])
    assert vb._least_total(longest, df, most_df=50, most=2) == 6
    assert vb._least_total(longest, df, most_df=50, most=9) == 1
