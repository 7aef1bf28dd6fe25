"""Running headers and footers are found and kept out of paragraphs."""

from __future__ import annotations

import re
from collections import defaultdict

from layouts import block, line, page, pages_df, span
from pagewise.operators import pages as pg
from pagewise.operators import running
from pagewise.plans import queries
from pagewise.plans.corpus import Corpus


def test_running_lines_of_a_table(spark, small_dir):
    found = {(r.doc_id, r.place, r.pattern): (r.pages, r.first_page, r.last_page)
             for r in queries.running_lines(spark, small_dir).collect()}
    corpus = Corpus(spark, small_dir)
    listed = {r.doc_id for r in corpus.listing.collect()}
    pages = defaultdict(list)
    for r in queries.layout_lines(spark, small_dir).select("doc_id", "page_number", "line_no", "text").collect():
        if r.doc_id in listed:
            pages[r.doc_id, r.page_number].append((r.line_no, r.text))
    patterns = defaultdict(list)
    for (doc, number), lines in pages.items():
        for place, (_, text) in (("header", min(lines)), ("footer", max(lines))):
            patterns[doc, place, re.sub("[0-9]+", "#", text)].append(number)
    assert found == {k: (len(n), min(n), max(n)) for k, n in patterns.items() if len(n) >= 3}


def test_running_lines_leave_the_text(spark):
    # Made-up pages: a header, a text and a page number; the last page has its number only.
    texts = [["Report 2026", f"Text {k}a", f"{k} of 4"] for k in (1, 2, 3)] + [["4 of 4"]]
    rows = [page(k, 1, k, [block(n, line(span(t, y0=100 * n))) for n, t in enumerate(own)]) for k, own in enumerate(texts, 1)]
    current = pg.current_pages(pages_df(spark, rows))
    outer = running.outer_lines(pg.layout_lines(current))
    found = running.running_lines(outer)
    assert {(r.place, r.pattern, r.pages) for r in found.collect()} == {("header", "Report #", 3), ("footer", "# of #", 4)}
    kept = running.without_running_lines(pg.para_lines(current), outer, found)
    assert sorted(r.text for r in kept.collect()) == ["Text 1a", "Text 2a", "Text 3a"]
