"""Summaries of bounded size keep their stated errors."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from layouts import block, line, page, pages_df, pdf_files_df, span
from pagewise.operators import relevance as rv
from pagewise.operators import trend
from pagewise.plans import queries
from pagewise.plans.corpus import Corpus


def test_frequent_terms_with_a_long_tail(spark):
    # 3,000 made-up paragraphs with 20 terms of their own each, and some that many share.
    common = [f"c{k}" for k in range(40)]
    texts = [" the ".join([c for j, c in enumerate(common) if (k * (j + 7)) % 100 < j] + [f"w{k}x{i}" for i in range(20)])
             for k in range(3000)]
    paragraphs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    sets = spark.range(3000).select(F.lit(1).alias("doc_set_id"), F.col("id").alias("doc_id"))
    found = {r.term: r.approx_df for r in rv.frequent_terms(sets, paragraphs, share=0.05).collect()}
    exact = Counter()
    for text in texts:
        words = text.replace(" the ", " ").split()
        exact.update({" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)})
    assert len(exact) > 150_000 > len(found)
    assert {t for t, n in exact.items() if n >= 150} <= set(found)
    assert all(abs(n - exact[t]) <= 75 for t, n in found.items())


def test_frequent_terms_for_a_very_small_share(spark):
    # Made-up paragraphs of 12 words; at this share every term counts, and exactly.
    texts = [" ".join(f"w{(k * j) % 50}" for j in range(12)) for k in range(40)]
    paragraphs = spark.createDataFrame([(k % 3, t) for k, t in enumerate(texts)], "doc_id long, text string")
    sets = spark.range(3).select(F.lit(1).alias("doc_set_id"), F.col("id").alias("doc_id"))
    found = {r.term: r.approx_df for r in rv.frequent_terms(sets, paragraphs, share=1e-5).collect()}
    words = [t.split() for t in texts]
    assert found == Counter(t for ws in words for t in {" ".join(ws[i:i + n]) for n in (1, 2, 3) for i in range(len(ws) - n + 1)})


def test_approximate_frequencies_of_requests(spark, small_dir):
    ranking = Corpus(spark, small_dir).ranking
    sizes = {r.doc_set_id: r.n for r in ranking.sets.join(ranking.sizes, "doc_id").groupBy("doc_set_id")
             .agg(F.sum("n_paragraphs").alias("n")).collect()}
    exact = {(r.doc_set_id, r.term): r.df for r in rv.fit_vocabulary(
        ranking.sets, ranking.sizes, ranking.doc_terms, max_df=1.0, max_features=10 ** 9).collect()}
    found = {(r.doc_set_id, r.term): r.approx_df for r in rv.frequent_terms(ranking.sets, ranking.paragraphs).collect()}
    assert {k for k, df in exact.items() if df >= 0.01 * sizes[k[0]]} <= set(found)
    assert all(abs(n - exact[k]) <= 0.01 * sizes[k[0]] for k, n in found.items())


def test_trend_covers_four_weeks(spark, tmp_path):
    files = pdf_files_df(spark, [(1, "a.pdf", "c", None)])
    rows = pages_df(spark, [page(k, d, 1, [block(0, line(span("x" * (k + 1), y0=100)))])
                            for k, d in ((1, 1), (1, 1), (2, 1), (3, 1), (4, 9))])
    day = F.array(*[F.lit(dt.datetime(2026, 3, d, 12)) for d in (1, 28, 29)])
    rows = rows.withColumn("extracted_at", F.get(day, F.least(F.col("page_id"), F.lit(3)).cast("int") - 1))
    found = {r.day.day: (r.n, r.p05, r.p50, r.p95) for r in
             trend.trend(trend.daily_summaries(rows, files)).where("measure = 'chars'").collect()}
    # The 28th still covers the 1st, the 29th doesn't; page 1 came twice.
    assert found == {1: (1, 2, 2, 2), 28: (2, 2, 2, 3), 29: (2, 3, 3, 4)}


def test_trend_of_a_table_is_close_to_exact_quantiles(spark, medium_dir):
    rows = queries.layout_trend(spark, medium_dir).where("measure = 'line_height'").collect()
    corpus = Corpus(spark, medium_dir)
    trees = corpus.page_layouts.dropDuplicates(["page_id"])
    values = defaultdict(list)
    from pagewise.operators import pages as pg

    heights = (pg.para_lines(trees.withColumn("doc_id", F.col("page_id"))).select(F.col("doc_id").alias("page_id"), "line_height")
               .join(trees.select("page_id", "doc_id", F.to_date("extracted_at").alias("day")), "page_id")
               .join(corpus.pdf_files.select("doc_id", "collection"), "doc_id"))
    for r in heights.where("line_height is not null").select("collection", "day", "line_height").collect():
        values[r.collection, r.day].append(r.line_height)
    assert len(rows) == len(values) > 0
    for r in rows:
        own = [v for (c, d), vs in values.items() if c == r.collection and 0 <= (r.day - d).days < 28 for v in vs]
        assert r.n == len(own)
        for q, x in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert sum(v < x for v in own) <= (q + 0.01) * r.n and sum(v <= x for v in own) >= (q - 0.01) * r.n
