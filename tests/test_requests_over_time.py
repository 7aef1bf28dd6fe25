"""Outdated answers and suggested documents."""

import os
from pagewise.operators import relevance as rv
from pagewise.sources import read_table

SECTION = ["request_id", "rank", "doc_id", "page_number", "text"]


def ranked_sections(corpus):
    return corpus.top_k.join(corpus.ranking.paragraphs.select(*rv.PARA_KEY, "text"), rv.PARA_KEY).select(*SECTION)


def test_suggestions_leave_out_listed_and_unrelated_documents(spark):
    valid = spark.createDataFrame(
        [(1, [("a.pdf", None)], ("baker",), ("bake bread",))],
        "request_id long, documents array<struct<filename:string,title:string>>, "
        "persona struct<role:string>, job_to_be_done struct<task:string>")
    paragraphs = spark.createDataFrame(
        [(1, 1, 0, "a.pdf", "bake bread"), (2, 3, 0, "b.pdf", "bake bread"), (2, 2, 0, "b.pdf", "bake bread"),
         (3, 1, 0, "c.pdf", "bread and many other words"), (4, 1, 0, "d.pdf", "steel bridges"),
         (5, 1, 0, "e.pdf", "iron ships")],
        "doc_id long, page_number int, paragraph_id int, document string, text string")
    found = rv.suggested_documents(valid, paragraphs).orderBy("rank").collect()
    assert [(r["rank"], r["doc_id"], r["page_number"]) for r in found] == [(1, 2, 2), (2, 3, 1)]
    assert 1 >= found[0]["score"] > found[1]["score"] > 0
