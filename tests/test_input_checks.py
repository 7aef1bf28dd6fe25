"""Missing columns, batches without usable rows, time zones and spread of large documents."""

from __future__ import annotations

import re

import pytest

from layouts import block, line, page, pages_df, pdf_files_df, span
from pagewise.operators import pages as pg
from pagewise.operators import report as rp
from pagewise.operators import stats as st
from pagewise.plans import queries as q
from pagewise.sources import tables as tb


def test_training_file_without_a_required_column_fails(spark, small_dir, tmp_path):
    rows = tb.read_table(spark, small_dir, "feature_rows").limit(5).drop("x0")
    rows.write.parquet(str(tmp_path / "feature_rows.parquet"))
    rows.write.option("header", "true").csv(str(tmp_path / "csv"))
    for read in (lambda: q.training_csv_validation(spark, str(tmp_path)),
                 lambda: tb.read_labelled_csv(spark, str(tmp_path / "csv"))):
        with pytest.raises(ValueError, match=r"\['x0'\].*found"):
            read()


def test_labelled_csv_is_read_by_column_name(spark, tmp_path):
    # Made up for the test: columns in another order than the schema's, and one more.
    (tmp_path / "rows.csv").write_text(
        "text,font_size,bold,note,x0,first_caps,all_caps,distance_above,line_height,line_len,"
        "is_ending_with_fullstop,page_number,label\n\"A, b\",1.5,1,n,0.25,1,0,-2.5,0.5,0.75,1,3,1\n")
    row = tb.read_labelled_csv(spark, str(tmp_path / "rows.csv")).first()
    assert (row.text, row.bold, row.x0, row.distance_above, row.label) == ("A, b", 1, 0.25, -2.5, 1)


def test_run_timestamp_is_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    stamp = lambda: spark.range(1).select(rp.run_timestamp()).first()[0][:13]
    utc = stamp()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        assert stamp() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def trees_dealt_by_document(df) -> list[str]:
    """Columns of exchanges that carry page content and deal it by doc_id alone."""
    found, open_nodes = [], [df._jdf.queryExecution().executedPlan()]
    while open_nodes:
        node = open_nodes.pop()
        open_nodes += [node.children().apply(k) for k in range(node.children().size())]
        if node.nodeName() == "Exchange":
            dealt, columns = node.outputPartitioning().toString(), node.output().toString()
            if re.match(r"hashpartitioning\(doc_id#\d+L?, \d+\)", dealt) and re.search(
                    r"\b(blocks|spans|lines|text|clean)#", columns):
                found.append(columns)
    return found


def test_page_trees_are_never_dealt_by_document_alone(spark, small_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pages, files = (tb.read_table(spark, small_dir, t) for t in ("page_layouts", "pdf_files"))
        assert trees_dealt_by_document(pages.join(files, "doc_id", "left_semi"))
        for query in (q.page_layout_upsert, q.paragraphs, q.labelled_features):
            assert not trees_dealt_by_document(query(spark, small_dir)), query.__name__
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_document_with_text_after_page_100_is_no_failure(spark):
    files = pdf_files_df(spark, [(1, "a.pdf", "c", None)])
    rows = [page(k, 1, k, [block(0, line(span(t, y0=100)))]) for k, t in ((1, " "), (101, "Late text"))]
    current = pg.current_pages(pages_df(spark, rows))
    none = current.select("doc_id").limit(0)
    stats = st.doc_stats(st.document_listing(files), files, current,
                         pg.kept_layout_lines(current).select("doc_id"), none, none).first()
    assert stats.status == "success"


def test_extraction_history_counts_and_compares(spark):
    first, second = ([block(0, line(span(t, y0=100)))] for t in ("One", "one"))
    rows = [page(1, 1, 1, first), page(1, 1, 1, first), page(2, 1, 1, second), page(3, 1, 2, first), page(4, 1, 2, first)]
    found = {r.page_number: (r.extractions, r.deliveries, r.content_changed)
             for r in pg.extraction_history(pages_df(spark, rows)).collect()}
    assert found == {1: (2, 3, True), 2: (2, 2, False)}
