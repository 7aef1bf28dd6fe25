"""Restricting a corpus to some documents changes no per-document result.

The ranking, the answers' titles and the training rows read only the
documents they need; these tests compare each restricted table with the
whole-corpus table filtered afterwards, on the odd table copy (repeated rows,
repeated keys, nulls).
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagewise.operators import labels as lb
from pagewise.plans.corpus import Corpus


@pytest.fixture(scope="module")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def _rows(df, cols):
    """Multiset of rows; doubles rounded, since sums over differently
    partitioned inputs may differ in the last bits."""
    def norm(v):
        return round(v, 9) + 0.0 if isinstance(v, float) else v
    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


def test_paragraphs_of_requested_documents_match_whole_corpus(spark, odd_dir):
    c = Corpus(spark, odd_dir)
    wanted = c.request_documents.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
    cols = ["doc_id", "page_number", "paragraph_id", "text", "y0"]
    restricted = c.restricted_to(wanted).paragraphs
    whole = c.paragraphs.join(wanted, "doc_id", "left_semi")
    assert _rows(restricted, cols) == _rows(whole, cols)
    assert restricted.count() > 0


def test_labelled_rows_match_features_of_all_documents(spark, odd_dir):
    c = Corpus(spark, odd_dir)
    cols = ["doc_id", "page_number", "block_number", "line_index", "text", "font_size",
            "x0", "distance_above", "line_height", "line_len", "label"]
    whole = lb.labelled_features(c.features, c.current_labels)
    assert _rows(c.labelled, cols) == _rows(whole, cols)
    assert c.labelled.count() > 0
