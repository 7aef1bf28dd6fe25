"""PDF files: text, fonts and boxes of made-up files, revisions and damage."""

from __future__ import annotations

import datetime as dt
import os
import re
import zlib

from pyspark.sql import functions as F

from pagewise.plans import jobs
from pagewise.plans import queries as q
from pagewise.sources import pdf_files, pdf_text
from pagewise.sources.tables import read_table, table_path

WIDTHS = " ".join(["500"] * 224)
FONTS = {
    3: f"<< /BaseFont /ABCDEF+Plain /FirstChar 32 /Widths [{WIDTHS}] /FontDescriptor 5 0 R >>",
    4: f"<< /BaseFont /Plain-Bold /FirstChar 0 /Widths [{WIDTHS}] /FontDescriptor 5 0 R /ToUnicode 6 0 R >>",
    5: "<< /Ascent 750 /Descent -250 >>",
}
CHARACTERS = b"1 beginbfchar <01> <00660069> endbfchar 1 beginbfrange <02> <04> <0041> endbfrange"


def stream(data: bytes, packed: bool = False) -> bytes:
    data = zlib.compress(data) if packed else data
    return (b"<< /Length %d %s>>\nstream\n" % (len(data), b"/Filter /FlateDecode " * packed)
            + data + b"\nendstream")


def revision(objects: dict, before: bytes = b"%PDF-1.4\n", trailer: str = "") -> bytes:
    """``before`` with further objects and a cross-reference table of them."""
    out, table = bytearray(before), b""
    for number, body in objects.items():
        table += b"%d 1\n%010d 00000 n \n" % (number, len(out))
        out += b"%d 0 obj\n" % number + (body if isinstance(body, bytes) else body.encode()) + b"\nendobj\n"
    place = len(out)
    previous = re.findall(rb"startxref\s+(\d+)", before)
    out += b"xref\n" + table + b"trailer\n<< /Root 1 0 R " + trailer.encode()
    out += b"/Prev %s " % previous[-1] if previous else b""
    return bytes(out + b">>\nstartxref\n%d\n%%%%EOF\n" % place)


def pdf(*pages: bytes, **more) -> bytes:
    """A file with nested page nodes; the first page comes last among its objects."""
    numbers = [20 + 2 * k for k in reversed(range(len(pages)))]
    objects = {1: "<< /Type /Catalog /Pages 2 0 R >>", **FONTS, 6: stream(CHARACTERS, packed=True),
               2: "<< /Kids [10 0 R] /MediaBox [0 0 200 100] /Resources "
                  "<< /Font << /F1 3 0 R /F2 4 0 R >> /XObject << /Im 7 0 R >> >> >>",
               7: "<< /Subtype /Image >>", 10: f"<< /Kids [{' '.join(f'{n} 0 R' for n in numbers)}] >>"}
    for n, page in sorted(zip(numbers, pages)):
        objects |= {n: f"<< /Type /Page /Contents {n + 1} 0 R >>", n + 1: stream(page, packed=n % 4 == 0)}
    return revision(objects, **more)


def decode(spark, *files: bytes | None):
    at = dt.datetime(2026, 1, 1)
    rows = [(k, f"{k}.PDF", at, data) for k, data in enumerate(files)]
    uploads = spark.createDataFrame(rows, "doc_id long, file_name string, received_at timestamp, content binary")
    return uploads, {(r.doc_id, r.page_number): r for r in pdf_files.decode_uploads(uploads).collect()}


def texts(page) -> list:
    return [[[s.text for s in line.spans] for line in block.lines or []] for block in page.blocks]


def test_text_fonts_and_boxes(spark):
    first = (rb"BT /F1 10 Tf 20 80 Td (a\(b\)\351 (c)) Tj /F2 10 Tf <0102> Tj 0 -12 Td [(\003) 40 (\004)] TJ ET "
             b"q 50 0 0 20 10 30 cm /Im Do Q BT /F1 1 Tf 8 0 0 8 20 10 Tm [(one) -400 (two)] TJ ET")
    second = b"BT /F1 10 Tf 10 50 Td (left) Tj 25 0 Td (near) Tj 100 0 Td (far) Tj ET"
    _, pages = decode(spark, pdf(first, second))
    page = pages[0, 1]
    assert (page.width, page.height) == (200, 100)
    assert texts(page) == [[["a(b)é (c)", "fiA"], ["BC"]], [], [["one two"]]]
    assert [(b.number, b.type) for b in page.blocks] == [(0, 0), (1, 1), (2, 0)]
    plain, bold = page.blocks[0].lines[0].spans
    assert (plain.font, plain.size, bold.font) == ("Plain", 10, "Plain-Bold")
    # Nine characters of half the font size; the box reaches from ascent to descent.
    assert plain.bbox == [20, 12.5, 65, 22.5] and bold.bbox[0] == 65
    assert page.blocks[1].bbox == [10, 50, 60, 70] and page.blocks[1].lines is None
    assert texts(pages[0, 2]) == [[["left near"], ["far"]]]


def test_later_revisions_and_damage(spark):
    whole = pdf(b"BT /F1 9 Tf 5 5 Td (old) Tj ET", b"")
    renewed = revision({23: stream(b"BT /F1 9 Tf 5 5 Td (new) Tj ET")}, whole)
    broken_page = revision({23: stream(b"BT /F1 9 Tf 5 5 Td (kept) Tj /F9 9 Tf (lost) Tj ET")}, whole)
    no_tree = b"%PDF-1.4\nstartxref\n99\n%%EOF"
    files = [whole, renewed, broken_page, no_tree, b"", None, b"<html>", whole[:-6], pdf(b"", trailer="/Encrypt 9 0 R ")]
    uploads, pages = decode(spark, *files)
    assert {key: texts(page) for key, page in pages.items()} == {
        (0, 1): [[["old"]]], (0, 2): [], (1, 1): [[["new"]]], (1, 2): [], (2, 1): [[["kept"]]], (2, 2): []}
    errors = {r.doc_id: (r.error, r.byte_size) for r in pdf_files.latest_uploads(uploads.union(uploads)).collect()}
    assert [errors[k][0] for k in range(9)] == [None] * 4 + ["not a PDF"] * 3 + ["truncated", "encrypted"]
    assert errors[5][1] == 0 and errors[6][1] == 6


def test_strings_and_comments_of_any_nesting():
    data = b"% a (comment\n(a(b\\\\)c) <4> [1 [2 << /K (v) >>]] true 7 0 R ) > op"
    (word, values, _), = pdf_text.operations(data)
    assert word == b"op"
    assert values == [b"a(b\\)c", b"@", [1, [2, {"K": b"v"}]], True, 7]


def test_uploads_become_a_corpus(spark, small_dir, tmp_path):
    """Page counts are those that the files state; other queries run on the decoded tables."""
    out = str(tmp_path)
    status = {r.doc_id: r for r in jobs.pdf_ingest_job(spark, small_dir, out).collect()}
    uploads = read_table(spark, small_dir, "pdf_uploads").collect()
    assert status.keys() == {r.doc_id for r in uploads}
    for row in uploads:
        found = status[row.doc_id]
        stated = [int(n) for n in re.findall(rb"/Count (\d+)", bytes(row.content or b""))]
        assert found.pages == (0 if found.error else max(stated))
        assert found.byte_size == len(row.content or b"")
    assert sum(r.paragraphs for r in status.values()) > 100
    assert os.path.exists(table_path(out, "page_layouts"))
    lines = q.layout_lines(spark, out)
    assert lines.where(F.col("text").startswith("Page ")).count() > 10
