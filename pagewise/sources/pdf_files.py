"""PDF files decoded into page trees.

Tasks read the files and return what each page draws, one row for each piece of
text.  Spark then puts the pieces together to spans, lines, blocks and pages,
dealt by page, so a file of very many pages is spread as well.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise import schemas
from pagewise.sources.pdf_text import DAMAGE, PdfFile, drawn, page_box

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES = ("doc_id long, received_at timestamp, page_number int, width double, height double, piece int, "
          "block int, type int, text string, font string, size double, baseline double, "
          "x0 double, y0 double, x1 double, y1 double")
ROWS_AT_ONCE = 20_000
#: Gaps on one line, in font sizes: from here on a space, and from here on another line.
SPACE_GAP, COLUMN_GAP = 0.2, 2.0


def upload_error(content: Column) -> Column:
    """Why a file can't be read, or null."""
    # Compared byte by byte; the file isn't text.
    data = F.coalesce(content, F.lit(b"")).cast("string")
    trailer = F.substring_index(data, "trailer", -1)
    return (F.when(~data.startswith("%PDF-"), "not a PDF")
            .when(~data.contains("%%EOF"), "truncated")
            .when(trailer.contains("/Encrypt"), "encrypted"))


def latest_uploads(uploads: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``file_name``, ``received_at``, ``byte_size``, ``error`` and
    ``columns`` of the last delivery of each document that is named as a PDF file.

    Of several deliveries at one time the one with the greatest digest counts.
    """
    kept = ["file_name", "received_at", "byte_size", "error", *columns]
    rows = (uploads.where(F.lower("file_name").endswith(".pdf") & F.col("doc_id").isNotNull())
            .withColumn("byte_size", F.coalesce(F.octet_length("content"), F.lit(0)).cast("long"))
            .withColumn("error", upload_error(F.col("content")))
            .withColumn("order", F.struct("received_at", F.sha2("content", 256), "file_name")))
    return (rows.groupBy("doc_id").agg(F.max_by(F.struct(*kept), "order").alias("latest"))
            .select("doc_id", "latest.*"))


def _file_pieces(content: bytes):
    """What the pages of a file draw; a page begins with a row of its own.

    A damaged page ends where the damage is, a damaged page tree at the last
    page before it.
    """
    try:
        file = PdfFile(content)
        for number, page in enumerate(file.pages(), 1):
            left, low, right, top = page_box(file, page)
            size = number, right - left, top - low
            yield *size, 0, *[None] * 10
            try:
                for k, (*piece, x0, y0, x1, y1) in enumerate(drawn(file, page), 1):
                    box = x0 - left, top - y1, x1 - left, top - y0
                    yield *size, k, *piece, *[round(edge, 3) for edge in box]
            except DAMAGE:
                continue
    except DAMAGE:
        return


def page_pieces(files: DataFrame) -> DataFrame:
    """One row for each text and image that the pages of ``files`` draw, y growing downward."""
    names = [column.split()[0] for column in PIECES.split(", ")]

    def run(batches):
        rows = []
        for batch in batches:
            for doc_id, received_at, content in zip(batch["doc_id"], batch["received_at"], batch["content"]):
                for piece in _file_pieces(content):
                    rows.append((doc_id, received_at, *piece))
                    if len(rows) == ROWS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
        yield pd.DataFrame(rows, columns=names)

    return files.select("doc_id", "received_at", "content").mapInPandas(run, PIECES)


def _box(boxes: str | None = None) -> Column:
    """The box around all boxes of a group."""
    edges = ["x0", "y0", "x1", "y1"] if boxes is None else [F.col(boxes)[k] for k in range(4)]
    return F.array(F.min(edges[0]), F.min(edges[1]), F.max(edges[2]), F.max(edges[3])).alias("bbox")


def _in_order(position: str, value: Column) -> Column:
    """The values of a group, sorted by their position."""
    return F.transform(F.array_sort(F.collect_list(F.struct(F.col(position), value.alias("value")))),
                       lambda item: item["value"])


def page_trees(pieces: DataFrame) -> DataFrame:
    """Pages with blocks, lines and spans, in the columns of ``page_layouts``.

    A line ends where the baseline changes or a wide gap follows, a span where the
    font or its size does.  A page's id follows from its document, number and
    delivery, so decoding a file again gives the same rows.
    """
    page = ["doc_id", "page_number"]
    before = lambda column: F.lag(column).over(Window.partitionBy(*page, "block").orderBy("piece"))
    so_far = Window.partitionBy(*page, "block").orderBy("piece").rowsBetween(Window.unboundedPreceding, 0)
    gap, size = F.col("x0") - before("x1"), F.abs("size")
    new_line = (F.abs(F.col("baseline") - before("baseline")) > 0.1 * size) | (F.abs(gap) > COLUMN_GAP * size)
    new_span = ~F.col("font").eqNullSafe(before("font")) | (F.abs(F.col("size") - before("size")) > 0.01)
    apart = (gap > SPACE_GAP * size) & ~before("text").rlike(r"\s$") & ~F.col("text").rlike(r"^\s")
    count = lambda flag: F.sum(F.when(F.col(flag), 1).otherwise(0)).over(so_far)
    marked = (pieces.repartition(*page)
              .select("*", new_line.alias("new_line"), new_span.alias("new_span"), apart.alias("apart"))
              .withColumn("new_span", F.col("new_line") | F.col("new_span"))
              .withColumn("text", F.when(F.col("apart") & ~F.col("new_line"), F.concat(F.lit(" "), "text"))
                          .otherwise(F.col("text")))
              .select("*", count("new_line").alias("line"), count("new_span").alias("span")))

    about = [*page, "received_at", "width", "height"]
    spans = marked.groupBy(*about, "block", "type", "line", "span").agg(
        F.array_join(_in_order("piece", F.col("text")), "").alias("text"),
        F.first("size").alias("size"), F.first("font").alias("font"), _box())
    lines = spans.groupBy(*about, "block", "type", "line").agg(
        _in_order("span", F.struct("text", "size", "font", "bbox")).alias("spans"), _box("bbox"))
    blocks = lines.groupBy(*about, "block", "type").agg(
        _in_order("line", F.struct("bbox", "spans")).alias("lines"), _box("bbox"))
    # The row that begins a page has no type.
    block = F.when(F.col("type").isNotNull(), F.struct(
        "type", "bbox", F.when(F.col("type") == 0, F.col("lines")).alias("lines")))
    numbered = lambda item, k: F.struct(k.cast("int").alias("number"), item["type"].alias("type"),
                                        item["bbox"].alias("bbox"), item["lines"].alias("lines"))
    return (blocks.groupBy(*about).agg(_in_order("block", block).alias("blocks"))
            .withColumn("blocks", F.transform(F.filter("blocks", F.isnotnull), numbered))
            .select(F.xxhash64(*page, "received_at").alias("page_id"), *page, "width", "height",
                    F.col("received_at").alias("extracted_at"), "blocks")
            .select(*schemas.PAGE_LAYOUTS.fieldNames()))


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """The pages of all uploaded files that can be read."""
    return page_trees(page_pieces(latest_uploads(uploads, "content").where("error is null")))
