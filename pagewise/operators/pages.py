"""Current pages and the span / line tables derived from them.

``current_pages`` is the only shuffle of the page trees: one exchange on
(doc_id, page_number).  Everything after it (flattening blocks, lines and
spans, assembling line texts, per-page windows) keeps that partitioning, so
lines are never shuffled again to be numbered or compared with neighbours.
Where only lines are needed, ``current_arrays`` makes them before that exchange,
which then moves no trees.  Document-wide numbering goes through small page
summaries (``pagewise.operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions import text as tx
from pagewise.operators import ordered

PAGE_KEY = ["doc_id", "page_number"]
CURRENT_COLUMNS = ["doc_id", "page_number", "page_id", "width", "height", "extracted_at", "blocks", "versions"]


# ---------------------------------------------------------------------------
# current pages
# ---------------------------------------------------------------------------

def usable_documents(pdf_files: DataFrame) -> DataFrame:
    """doc_ids that are catalogued and parsed without error."""
    return pdf_files.where(F.col("parse_error").isNull()).select("doc_id")


def pages_of(page_layouts: DataFrame, documents: DataFrame) -> DataFrame:
    """The pages (doc_id, page_number) of ``documents``, with its other columns;
    one row for each delivery of a page.

    Only these narrow rows are matched by document.  Lines are then joined by
    page, so a document with very many pages stays spread.
    """
    return page_layouts.select(*PAGE_KEY).join(documents, "doc_id")


def of_documents(page_layouts: DataFrame, documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` only.

    Document ids are few beside page trees.  They are sent to the trees, which
    stay where they are read: a join by page would shuffle the trees of all documents.
    """
    return page_layouts.join(F.broadcast(documents.select("doc_id").distinct()), "doc_id", "left_semi")


def current_pages(page_layouts: DataFrame, pdf_files: DataFrame | None = None,
                  columns: list[str] = CURRENT_COLUMNS) -> DataFrame:
    """One row per (doc_id, page_number): the latest extraction wins.

    Latest ``extracted_at`` wins, ties by larger ``page_id``; exact duplicate
    rows count once.  ``versions`` = distinct page_ids seen for the page.  The
    result depends only on the set of rows, not on their order.  With
    ``pdf_files`` given, only catalogued documents without a parse error stay.
    """
    # doc_id and page_number are never null; stating it keeps every branch
    # that reuses these pages identical, so Spark reuses one exchange.
    pages = page_layouts.where(F.col("doc_id").isNotNull() & F.col("page_number").isNotNull())
    if pdf_files is not None:
        pages = of_documents(pages, usable_documents(pdf_files))
    part = Window.partitionBy(*PAGE_KEY)
    latest = part.orderBy(F.col("extracted_at").desc(), F.col("page_id").desc())
    return (pages
            .withColumn("versions", F.size(F.collect_set("page_id").over(part)).cast("int"))
            .withColumn("__rn", F.row_number().over(latest))
            .where(F.col("__rn") == 1)
            .select(*columns))


def current_arrays(page_layouts: DataFrame, **arrays: F.Column) -> DataFrame:
    """Current pages with ``arrays`` made of their trees, and without the trees.

    The arrays are made before pages are dealt out, so no page tree is shuffled."""
    pages = page_layouts.select(*PAGE_KEY, "page_id", "extracted_at", *[a.alias(name) for name, a in arrays.items()])
    return current_pages(pages, columns=[*PAGE_KEY, *arrays])


def extraction_history(page_layouts: DataFrame) -> DataFrame:
    """One row per page: extractions (distinct page_id), deliveries (all rows),
    first and last extraction time, and whether any two extractions differ in
    their blocks.  Page trees are reduced to a digest before the shuffle."""
    digest = F.md5(F.to_json("blocks", {"ignoreNullFields": "false"}).cast("binary"))
    return (page_layouts
            .select(*PAGE_KEY, "page_id", "extracted_at", digest.alias("digest"))
            .groupBy(*PAGE_KEY)
            .agg(F.countDistinct("page_id").alias("extractions"), F.count(F.lit(1)).alias("deliveries"),
                 F.min("extracted_at").alias("first_extracted_at"),
                 F.max("extracted_at").alias("last_extracted_at"),
                 (F.min("digest") != F.max("digest")).alias("content_changed")))


def quarantined_pages(page_layouts: DataFrame, pdf_files: DataFrame) -> DataFrame:
    """Page rows of uncatalogued documents or documents with a parse error."""
    return (page_layouts.join(usable_documents(pdf_files), "doc_id", "left_anti")
            .join(pdf_files.select("doc_id", "parse_error"), "doc_id", "left")
            .withColumn("reason", F.when(F.col("parse_error").isNull(), F.lit("uncatalogued"))
                        .otherwise(F.lit("parse_error")))
            .drop("parse_error"))


# ---------------------------------------------------------------------------
# flattening
# ---------------------------------------------------------------------------

def text_blocks(pages: DataFrame, key: list[str] = PAGE_KEY) -> DataFrame:
    """One row per block that has lines (image blocks give none)."""
    return (pages
            .select(*key, F.posexplode("blocks").alias("block_pos", "b"))
            .where(F.col("b.lines").isNotNull())
            .select(*key, "block_pos", F.col("b.number").alias("block_number"),
                    F.col("b.lines").alias("lines")))


def page_lines(pages: DataFrame, key: list[str] = PAGE_KEY) -> DataFrame:
    """One row per line of every text block, with its spans array."""
    return (text_blocks(pages, key)
            .select(*key, "block_pos", "block_number",
                    F.posexplode("lines").alias("line_index", "l"))
            .select(*key, "block_pos", "block_number", "line_index",
                    F.col("l.bbox").alias("line_bbox"), F.col("l.spans").alias("spans")))


def line_array(blocks: str, columns=lambda row: []) -> F.Column:
    """Every line of a page's text blocks as an array: block_pos, block_number,
    line_index and the ``columns`` that the function makes of a line."""
    def lines(block, block_pos):
        return F.transform(block["lines"], lambda row, index: F.struct(
            block_pos.alias("block_pos"), block["number"].alias("block_number"), index.alias("line_index"), *columns(row)))

    # Blocks of images have no lines.
    return F.flatten(F.filter(F.transform(blocks, lines), lambda found: found.isNotNull()))


def layout_spans(pages: DataFrame) -> DataFrame:
    """One row per span of every line of every text block, values unchanged."""
    return (page_lines(pages)
            .select(*PAGE_KEY, "block_number", "line_index",
                    F.posexplode("spans").alias("span_index", "s"))
            .select(*PAGE_KEY, "block_number", "line_index", "span_index",
                    F.col("s.text").alias("text"), F.col("s.size").alias("size"),
                    F.col("s.font").alias("font"),
                    F.get("s.bbox", 0).alias("x0"), F.get("s.bbox", 1).alias("y0"),
                    F.get("s.bbox", 2).alias("x1"), F.get("s.bbox", 3).alias("y1")))


def _joined_span_text(spans) -> F.Column:
    return F.coalesce(
        F.array_join(F.transform(spans, lambda s: F.coalesce(s["text"], F.lit(""))), ""),
        F.lit(""))


# ---------------------------------------------------------------------------
# heading-path lines
# ---------------------------------------------------------------------------

def _numbered(kept: DataFrame) -> DataFrame:
    """Add line_no (document reading order) and prev_y1 (y1 of the previous
    kept line of the document) without a document-wide window."""
    in_page = Window.partitionBy(*PAGE_KEY).orderBy("block_pos", "line_index")
    kept = (kept.withColumn("__pos", F.row_number().over(in_page) - 1)
            .withColumn("__lag_y1", F.struct(F.lag("y1").over(in_page).alias("y1"))))
    summary = (kept.groupBy(*PAGE_KEY)
               .agg(F.count(F.lit(1)).alias("__n"),
                    F.max_by(F.struct("y1"), "__pos").alias("__last")))
    summary = ordered.sum_before(summary, ["doc_id"], "page_number", "__n", "__offset")
    summary = ordered.last_before(summary, ["doc_id"], "page_number", "__last", "__prev")
    return (kept.join(summary.select(*PAGE_KEY, "__offset", "__prev"), PAGE_KEY, "left")
            .withColumn("line_no", (F.col("__offset") + F.col("__pos")).cast("int"))
            .withColumn("prev_y1", F.when(F.col("__pos") == 0, F.col("__prev.y1"))
                        .otherwise(F.col("__lag_y1.y1")))
            .drop("__pos", "__lag_y1", "__offset", "__prev"))


def layout_lines(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Lines for heading detection.

    text = span texts joined without separator, mis-decoded bullet and dash
    repaired, Unicode white space stripped; lines empty after that are
    dropped.  Typography from the first span (x1 from the last).  line_no =
    0-based reading order of kept lines in the document.  ``prev_y1`` is the
    y1 of the previous kept line (used for vertical gaps).  ``max_pages``
    restricts to the first pages before any work is done.
    """
    return _numbered(kept_layout_lines(pages, max_pages))


def layout_line_array(blocks: str = "blocks") -> F.Column:
    """The kept heading-path lines of a page before numbering, as one array."""
    def line(row):
        first, last = F.get(row["spans"], 0), F.get(row["spans"], F.size(row["spans"]) - 1)
        text = tx.strip_unicode(tx.repair_misdecoded(_joined_span_text(row["spans"])))
        return [text.alias("text"), first["size"].alias("font_size"), first["font"].alias("font"),
                tx.flag(first["font"].contains("Bold")).alias("bold"),
                F.get(first["bbox"], 0).alias("x0"), F.get(first["bbox"], 1).alias("y0"),
                F.get(last["bbox"], 2).alias("x1"), F.get(first["bbox"], 3).alias("y1")]

    return F.filter(line_array(blocks, line), lambda found: F.length(found["text"]) > 0)


def kept_layout_lines(pages: DataFrame, max_pages: int | None = None,
                      key: list[str] = PAGE_KEY) -> DataFrame:
    """The kept heading-path lines of ``layout_lines`` before numbering.

    ``pages`` have their trees in ``blocks`` or ``layout_line_array`` in ``layout_lines``.
    ``key`` names the columns of ``pages`` to carry along."""
    if max_pages is not None:
        pages = pages.where(F.col("page_number") <= F.lit(max_pages))
    return pages.select(*key, F.inline(F.col("layout_lines") if "layout_lines" in pages.columns else layout_line_array()))


LAYOUT_LINE_COLUMNS = ["doc_id", "page_number", "block_number", "line_index", "line_no",
                       "text", "font_size", "font", "bold", "x0", "y0", "x1", "y1"]


# ---------------------------------------------------------------------------
# paragraph-path lines
# ---------------------------------------------------------------------------

def para_line_array(blocks: str = "blocks") -> F.Column:
    """The kept lines of a page for paragraph rebuilding, as one array.

    text = joined span text stripped of Unicode white space (no other
    cleaning); y_position = smallest span y0 (0 without any span box);
    font_size = largest span size with null sizes as 12; the line's own box.
    ``block_pos`` is the block's position on the page.
    """
    def line(row):
        spans = row["spans"]
        y_pos = F.coalesce(F.array_min(F.transform(spans, lambda s: F.get(s["bbox"], 1))), F.lit(0.0))
        size = F.array_max(F.transform(spans, lambda s: F.coalesce(s["size"], F.lit(12.0))))
        return [tx.strip_unicode(_joined_span_text(spans)).alias("text"),
                y_pos.alias("y_position"), size.alias("font_size"),
                *[F.get(row["bbox"], k).alias(name) for k, name in enumerate(("x0", "y0", "x1", "y1"))]]

    return F.filter(line_array(blocks, line), lambda found: F.length(found["text"]) > 0)


def para_lines(pages: DataFrame) -> DataFrame:
    """One row per line of ``para_line_array``, with its height.

    ``pages`` have their trees in ``blocks`` or that array in ``para_lines``.
    order_in_block = rank by (y_position, line_index) within the block.
    """
    lines = F.col("para_lines") if "para_lines" in pages.columns else para_line_array()
    kept = pages.select(*PAGE_KEY, F.inline(lines)).withColumn("line_height", F.col("y1") - F.col("y0"))
    in_block = (Window.partitionBy(*PAGE_KEY, "block_number")
                .orderBy("y_position", "line_index"))
    return kept.withColumn("order_in_block", (F.row_number().over(in_block) - 1).cast("int"))


PARA_LINE_COLUMNS = ["doc_id", "page_number", "block_number", "line_index", "order_in_block",
                     "text", "y_position", "font_size", "x0", "y0", "x1", "y1", "line_height"]


def page_texts(plines: DataFrame) -> DataFrame:
    """Full text of each page: para-line texts in block and line order, one per line."""
    ordered_texts = F.array_sort(F.collect_list(F.struct("block_pos", "order_in_block", "text")))
    return (plines.groupBy(*PAGE_KEY)
            .agg(F.array_join(F.transform(ordered_texts, lambda x: x["text"]), "\n")
                 .alias("page_text")))
