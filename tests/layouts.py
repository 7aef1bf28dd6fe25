"""Builders for small page-layout rows used by the tests."""

from __future__ import annotations

import datetime as dt

from pagewise import schemas


def span(text, size=11.0, font="Body", x0=72.0, y0=100.0, x1=None, y1=None):
    x1 = x0 + 6 * len(text or "") if x1 is None else x1
    y1 = y0 + size + 2 if y1 is None else y1
    return (text, float(size), font, [float(x0), float(y0), float(x1), float(y1)])


def line(*spans, bbox=None):
    if bbox is None and spans:
        bbox = [min(s[3][0] for s in spans), min(s[3][1] for s in spans),
                max(s[3][2] for s in spans), max(s[3][3] for s in spans)]
    return ([float(v) for v in bbox] if bbox else bbox, list(spans))


def block(number, *lines, kind=0):
    return (number, kind, [0.0, 0.0, 600.0, 800.0], list(lines) if kind == 0 else None)


def page(page_id, doc_id, page_number, blocks, minute=0):
    at = dt.datetime(2026, 1, 1, 0, minute)
    return (page_id, doc_id, page_number, 612.0, 792.0, at, blocks)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PAGE_LAYOUTS)


def pdf_files_df(spark, rows):
    """rows: (doc_id, file_name, collection, parse_error)."""
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(d, f"in/{f}", f, c, None, None, None, at, e) for d, f, c, e in rows], schemas.PDF_FILES)
