"""Page trees stay where they are read; only what is made of them is shuffled."""

from __future__ import annotations

import datetime as dt

import pytest

from layouts import block, line, page, pages_df, pdf_files_df, span
from pagewise import schemas
from pagewise.plans.corpus import Corpus


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    text = "A line that is long enough for a paragraph of its own, as it has many words."
    rows = [page(d, d, 1, [block(0, line(span(text)))]) for d in (1, 2)]
    pages_df(spark, rows).write.parquet(f"{root}/page_layouts.parquet")
    pdf_files_df(spark, [(d, f"{d}.pdf", "c", None) for d in (1, 2)]).write.parquet(f"{root}/pdf_files.parquet")
    known = {"labeled_at": dt.datetime(2026, 1, 1), "block_number": 0, "line_index": 0, "page_number": 1, "is_heading": 1}
    labels = [{"doc_id": d, "page_id": d, "label_id": d} | known for d in (1, 2)]
    spark.createDataFrame(labels, schemas.LINE_LABELS).write.parquet(f"{root}/line_labels.parquet")
    return Corpus(spark, root)


def shuffles(df) -> list[str]:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    return [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]


@pytest.mark.parametrize("table", ["paragraphs", "para_lines", "features", "current_labels", "labelled"])
def test_no_page_tree_is_shuffled(corpus, table):
    rows = getattr(corpus, table)
    found = shuffles(rows)
    assert found and not any("blocks#" in part for part in found)
    assert rows.count() == 2


def test_trees_of_other_documents_are_dropped_where_they_are_read(spark, corpus):
    # Without this setting Spark would send such small tables to every task anyway.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        one = corpus.restricted_to(spark.createDataFrame([(1,)], "doc_id long"))
        assert not any("blocks#" in part for part in shuffles(one.page_layouts))
        assert [r.doc_id for r in one.paragraphs.collect()] == [1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
