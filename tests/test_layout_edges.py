"""Page, line, feature and paragraph rules on small hand-built layouts."""

from __future__ import annotations

from layouts import block, line, page, pages_df, pdf_files_df, span
from pagewise.operators import features as ft
from pagewise.operators import pages as pg
from pagewise.operators import paragraphs as pa
from pagewise.operators import stats as st


def test_latest_extraction_wins_and_duplicates_count_once(spark):
    b = [block(0, line(span("Old text")))]
    b2 = [block(0, line(span("New text")))]
    rows = [page(1, 10, 1, b, minute=1), page(1, 10, 1, b, minute=1),   # exact copy
            page(2, 10, 1, b2, minute=5), page(3, 10, 1, b, minute=5),    # tie: larger id wins
            page(4, 99, 1, b, minute=1)]                                  # uncatalogued document
    layouts = pages_df(spark, rows)
    files = pdf_files_df(spark, [(10, "a.pdf", "c", None)])
    cur = pg.current_pages(layouts, files).collect()
    assert [(r.doc_id, r.page_id, r.versions) for r in cur] == [(10, 3, 3)]
    quarantined = pg.quarantined_pages(layouts, files).collect()
    assert [r.page_id for r in quarantined] == [4]


def test_lines_strip_skip_empty_and_number_across_pages(spark):
    p1 = [block(0, kind=1),                                      # image block
          block(1, line(span("  ", y0=50)),                   # only NBSP: dropped
                line(span("​", y0=60)),                       # zero-width space: kept
                line(span("Title", font="Arial-Bold", size=18, y0=70), span(" part", y0=70)),
                line())]                                          # no spans
    p2 = [block(0, line(span("â€¢ item", y0=40)))]
    cur = pg.current_pages(pages_df(spark, [page(1, 1, 1, p1), page(2, 1, 2, p2)]))
    lines = {r.line_no: r for r in pg.layout_lines(cur).collect()}
    assert [lines[i].text for i in range(3)] == ["​", "Title part", "• item"]
    assert lines[1].bold == 1 and lines[0].bold == 0
    feats = {r.line_no: r for r in ft.line_features(pg.layout_lines(cur)).collect()}
    assert feats[0].distance_above == 0.0
    # not reset at the page start: page 2's first line compares with page 1's last line
    assert feats[2].distance_above == 40.0 - lines[1].y1


def test_page_limit_and_constant_column(spark):
    rows = [page(i, 5, i, [block(0, line(span(f"Line {i}", y0=100)))]) for i in (1, 100, 101)]
    feats = ft.features_table(pg.current_pages(pages_df(spark, rows)), max_pages=100).collect()
    assert sorted(r.page_number for r in feats) == [1, 100]
    assert all(r.font_size == 0.0 for r in feats)             # std 0 -> 0


def test_paragraph_hyphen_join_and_min_length(spark):
    text1 = "The quick brown fox jumps over the lazy do-"
    text2 = "g and keeps running."
    blocks = [block(0, line(span(text1, y0=100)), line(span(text2, y0=114))),
              block(1, line(span("Too short.", y0=300)))]
    cur = pg.current_pages(pages_df(spark, [page(1, 7, 1, blocks)]))
    groups = pa.paragraph_groups(pa.paragraph_breaks(pg.para_lines(cur)))
    listing = st.document_listing(pdf_files_df(spark, [(7, "x.PDF", "c", None)]))
    paras = pa.paragraphs(groups, pg.pages_of(cur, listing)).collect()
    assert [p.text for p in paras] == ["The quick brown fox jumps over the lazy dog and keeps running."]
    assert paras[0].document == "x.PDF" and paras[0].paragraph_id == 0


def test_document_listing_suffix_any_case(spark):
    files = pdf_files_df(spark, [(1, "a.pdf", "c", None), (2, "b.PDF", "c", None),
                                 (3, "c.Pdf", "c", "broken"), (4, "d.pdf.bak", "c", None),
                                 (5, "e.docx", "c", None)])
    got = {r.doc_id: r.failed for r in st.document_listing(files).collect()}
    assert got == {1: False, 2: False, 3: True}


def test_duplicate_pages_group_equal_texts_only(spark):
    same = [block(0, line(span("Shared boilerplate page", y0=40)))]
    other = [block(0, line(span("Something else", y0=40)))]
    blank = [block(0, kind=1)]                                          # image only: no text
    rows = [page(1, 10, 2, same), page(2, 11, 1, same), page(3, 10, 1, same),
            page(4, 12, 1, other), page(5, 12, 2, blank), page(6, 12, 3, blank)]
    texts = pg.page_texts(pg.para_lines(pg.current_pages(pages_df(spark, rows))))
    got = {(r.doc_id, r.page_number): (r.group_size, r.first_doc_id, r.first_page)
           for r in st.duplicate_pages(texts).collect()}
    assert got == {(10, 1): (3, 10, 1), (10, 2): (3, 10, 1), (11, 1): (3, 10, 1)}
