"""Per-document and per-collection statistics of the corpus jobs.

All of these are grouped aggregations (partial aggregation before any
shuffle) over the page, span, line, paragraph and heading tables, joined on
document or collection keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions import text as tx
from pagewise.operators import pages as pg

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
QUANTILE_ACCURACY = 10000


def document_listing(pdf_files: DataFrame, suffix: str = ".pdf") -> DataFrame:
    """Catalogued documents whose file name ends with the suffix, any case."""
    return (pdf_files.where(tx.ends_with_ci("file_name", suffix))
            .select("doc_id", F.col("file_name").alias("document"),
                    tx.parent_folder("path").alias("folder"),
                    F.col("parse_error").isNotNull().alias("failed")))


def _count_by_doc(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("doc_id").agg(F.count(F.lit(1)).alias(name))


def doc_stats(listing: DataFrame, pdf_files: DataFrame, current: DataFrame,
              heading_path_lines: DataFrame, paragraphs: DataFrame,
              headings: DataFrame | None) -> DataFrame:
    """One row per listed document: paragraph and heading counts and status.

    status is 'error' for a parse error, no current page, or pages without
    any kept text line (``heading_path_lines``); otherwise 'success'.  With
    ``headings`` None the heading path is unavailable (no model) and every
    document is an error 'model missing'.
    """
    pages = _count_by_doc(current.select("doc_id"), "__pages")
    lines = _count_by_doc(heading_path_lines.select("doc_id"), "__lines")
    paras = _count_by_doc(paragraphs.select("doc_id"), "paragraphs")
    out = (listing.select("doc_id", "document")
           .join(pdf_files.select("doc_id", "parse_error"), "doc_id", "left")
           .join(pages, "doc_id", "left").join(lines, "doc_id", "left")
           .join(paras, "doc_id", "left"))
    if headings is not None:
        out = out.join(_count_by_doc(headings.select("doc_id"), "headings"), "doc_id", "left")
        error = (F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
                 .when(F.col("__pages").isNull(), F.lit("no pages"))
                 .when(F.col("__lines").isNull(), F.lit("no text lines")))
    else:
        out = out.withColumn("headings", F.lit(None).cast("long"))
        error = F.lit("model missing")
    return out.select(
        "doc_id", "document",
        F.coalesce("paragraphs", F.lit(0)).cast("long").alias("paragraphs"),
        F.coalesce("headings", F.lit(0)).cast("long").alias("headings"),
        F.when(error.isNull(), F.lit("success")).otherwise(F.lit("error")).alias("status"),
        error.alias("error"))


def run_totals(stats: DataFrame) -> DataFrame:
    """Exactly one row summarising doc_stats."""
    ok = F.sum(F.when(F.col("status") == "success", 1).otherwise(0))
    return (stats.agg(F.count(F.lit(1)).alias("total_documents"),
                      F.coalesce(ok, F.lit(0)).cast("long").alias("processed_successfully"),
                      F.coalesce(F.sum("paragraphs"), F.lit(0)).cast("long").alias("total_paragraphs"),
                      F.coalesce(F.sum("headings"), F.lit(0)).cast("long").alias("total_headings_found"))
            .select("total_documents", "processed_successfully",
                    (F.col("total_documents") - F.col("processed_successfully"))
                    .alias("failed_documents"),
                    "total_paragraphs", "total_headings_found"))


def page_layout_profile(current: DataFrame, pdf_files: DataFrame) -> DataFrame:
    """Per catalogued document: counts of pages, scanned pages, blocks, image
    blocks, lines, spans and characters of its current layout."""
    blocks = F.coalesce("blocks", F.array())
    zero = F.lit(0).cast("long")

    def line_spans(b):
        return F.aggregate(F.coalesce(b["lines"], F.array()), zero,
                           lambda acc, ln: acc + F.coalesce(F.size(ln["spans"]), F.lit(0)))

    def line_chars(b):
        return F.aggregate(
            F.coalesce(b["lines"], F.array()), zero,
            lambda acc, ln: acc + F.aggregate(
                F.coalesce(ln["spans"], F.array()), zero,
                lambda a2, s: a2 + F.coalesce(F.length(s["text"]), F.lit(0))))

    per_page = current.select(
        "doc_id", "page_number",
        F.size(blocks).cast("long").alias("blocks"),
        F.size(F.filter(blocks, lambda b: b["type"] == 1)).cast("long").alias("image_blocks"),
        (F.size(F.filter(blocks, lambda b: b["lines"].isNotNull())) == 0).alias("scanned"),
        F.aggregate(blocks, zero, lambda acc, b: acc + F.coalesce(F.size(b["lines"]), F.lit(0)))
        .alias("lines"),
        F.aggregate(blocks, zero, lambda acc, b: acc + line_spans(b)).alias("spans"),
        F.aggregate(blocks, zero, lambda acc, b: acc + line_chars(b)).alias("chars"))
    per_doc = per_page.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.col("scanned").cast("long")).alias("scanned_pages"),
        F.sum("blocks").alias("blocks"), F.sum("image_blocks").alias("image_blocks"),
        F.sum("lines").alias("lines"), F.sum("spans").alias("spans"),
        F.sum("chars").alias("chars"), F.max("page_number").alias("max_page"))
    counts = ["pages", "scanned_pages", "blocks", "image_blocks", "lines", "spans", "chars"]
    out = pdf_files.select("doc_id", "declared_pages").join(per_doc, "doc_id", "left")
    return out.select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.col("max_page").cast("int").alias("max_page"),
        (F.col("declared_pages").isNotNull()
         & (F.col("declared_pages") != F.coalesce("pages", F.lit(0)))).alias("declared_mismatch"))


def font_usage(spans: DataFrame) -> DataFrame:
    """Per document and font (null font its own group): spans, characters,
    share of the document's characters, bold flag and mean size."""
    per_font = spans.groupBy("doc_id", "font").agg(
        F.count(F.lit(1)).alias("spans"),
        F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("long").alias("chars"),
        F.avg("size").alias("avg_size"))
    totals = per_font.groupBy("doc_id").agg(F.sum("chars").alias("__total"))
    return (per_font.join(totals, "doc_id", "inner")
            .select("doc_id", "font", "spans", "chars",
                    F.when(F.col("__total") > 0, F.col("chars") / F.col("__total")).alias("share"),
                    F.coalesce(F.col("font").contains("Bold"), F.lit(False)).alias("bold"),
                    "avg_size"))


def duplicate_pages(texts: DataFrame) -> DataFrame:
    """Current pages whose full text equals that of at least one other page.

    Pages are grouped by the SHA-256 digest and length of their text, so the
    shuffles move a few dozen bytes per page instead of whole page texts.
    """
    texts = (texts.where(F.length("page_text") > 0)
             .select("doc_id", "page_number",
                     F.sha2("page_text", 256).alias("__digest"),
                     F.length("page_text").alias("__len")))
    key = ["__digest", "__len"]
    groups = (texts.groupBy(*key)
              .agg(F.count(F.lit(1)).alias("group_size"),
                   F.min(F.struct("doc_id", "page_number")).alias("__first"))
              .where(F.col("group_size") > 1))
    return (texts.join(groups, key, "inner")
            .select("doc_id", "page_number", "group_size",
                    F.col("__first.doc_id").alias("first_doc_id"),
                    F.col("__first.page_number").alias("first_page")))


def collection_stats(pdf_files: DataFrame, listing: DataFrame, stats: DataFrame,
                     profile: DataFrame) -> DataFrame:
    """Per collection: documents, listed, failed, current pages, paragraphs, headings."""
    docs = (pdf_files.select("doc_id", "collection")
            .join(listing.select("doc_id", F.lit(1).alias("__listed")), "doc_id", "left")
            .join(stats.select("doc_id", "status", "paragraphs", "headings"), "doc_id", "left")
            .join(profile.select("doc_id", "pages"), "doc_id", "left"))
    return docs.groupBy("collection").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("__listed").alias("listed"),
        F.sum(F.when(F.col("status") == "error", 1).otherwise(0)).cast("long").alias("failed"),
        F.coalesce(F.sum("pages"), F.lit(0)).cast("long").alias("pages"),
        F.coalesce(F.sum("paragraphs"), F.lit(0)).cast("long").alias("paragraphs"),
        F.coalesce(F.sum("headings"), F.lit(0)).cast("long").alias("headings"))


def heading_level_distribution(outline_rows: DataFrame, pdf_files: DataFrame) -> DataFrame:
    """Per collection and outline level: entries, documents and share."""
    rows = outline_rows.join(pdf_files.select("doc_id", "collection"), "doc_id", "inner")
    per_level = rows.groupBy("collection", "level").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("doc_id").alias("documents"))
    totals = per_level.groupBy("collection").agg(F.sum("entries").alias("__total"))
    return (per_level.join(totals, "collection", "inner")
            .select("collection", "level", "entries", "documents",
                    (F.col("entries") / F.col("__total")).alias("share")))


def line_gaps(plines: DataFrame) -> DataFrame:
    """Vertical gap of each para-line to the previous line of its block."""
    w = Window.partitionBy(*pg.PAGE_KEY, "block_number").orderBy("order_in_block")
    gap = F.col("y_position") - (F.lag("y_position").over(w) + F.lag("line_height").over(w))
    return (plines.withColumn("__has_prev", F.row_number().over(w) > 1)
            .withColumn("gap", gap)
            .where(F.col("__has_prev"))
            .select("doc_id", "page_number", "block_number", "line_index", "gap"))


def line_gap_quantiles(gaps: DataFrame, pdf_files: DataFrame, qs=QUANTILES,
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate gap quantiles per collection (rank error about n / accuracy)."""
    rows = gaps.join(pdf_files.select("doc_id", "collection"), "doc_id", "inner")
    agg = rows.groupBy("collection").agg(
        F.percentile_approx("gap", list(qs), accuracy).alias("__v"),
        F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("__v").alias("v"))
    return (agg.select("collection", "n", F.explode(pairs).alias("p"))
            .select("collection", F.col("p.q").alias("q"), F.col("p.v").alias("gap_q"), "n"))
