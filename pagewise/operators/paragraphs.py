"""Paragraph rebuilding from layout lines.

Within each text block, lines in vertical order are split into paragraph
groups where a line starts after a large gap, after a font-size change or an
indent that follows a complete sentence.  Member texts are joined (a
trailing hyphen before a lowercase continuation is removed), cleaned, and
short groups dropped.  Windows are per block and aggregations per group, all
inside the page partitioning, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions import text as tx
from pagewise.operators import pages as pg

MIN_LENGTH = 30
GAP_FACTOR = 1.5
MIN_GAP = 5.0
FONT_CHANGE = 2.0
INDENT = 15.0
SHORT_LINE = 25
# Plain prefixes (case matters) that mark a line as continuing the previous one.
CONTINUATION_PREFIXES = ("and", "or", "but", "when", "where", "that", "which", "who")

BLOCK_KEY = ["doc_id", "page_number", "block_number"]


def paragraph_breaks(plines: DataFrame) -> DataFrame:
    """is_break and group_no for every para-line within its block."""
    w = Window.partitionBy(*BLOCK_KEY).orderBy("order_in_block")
    p_y, p_h = F.lag("y_position").over(w), F.lag("line_height").over(w)
    p_size, p_x0, p_text = F.lag("font_size").over(w), F.lag("x0").over(w), F.lag("text").over(w)
    gap = F.col("y_position") - (p_y + p_h)
    large_gap = (gap > F.lit(GAP_FACTOR) * (p_h + F.col("line_height")) / F.lit(2.0)) & (gap > F.lit(MIN_GAP))
    font_change = F.abs(F.col("font_size") - p_size) > F.lit(FONT_CHANGE)
    indent = F.abs(F.col("x0") - p_x0) > F.lit(INDENT)
    incomplete = (F.length(p_text) < F.lit(SHORT_LINE)) | ~p_text.rlike(r"[.!?]$")
    continuation = tx.starts_lower("text")
    for prefix in CONTINUATION_PREFIXES:
        continuation = continuation | F.col("text").startswith(prefix)
    brk = (F.coalesce(large_gap, F.lit(False))
           | F.coalesce(font_change & ~incomplete & ~continuation, F.lit(False))
           | F.coalesce(indent & ~incomplete, F.lit(False)))
    first = F.row_number().over(w) == 1
    out = plines.withColumn("is_break", F.when(first, F.lit(False)).otherwise(brk))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("group_no", F.sum(F.col("is_break").cast("int")).over(running).cast("int"))


BREAK_COLUMNS = ["doc_id", "page_number", "block_number", "line_index", "order_in_block",
                 "is_break", "group_no"]


def _join_members(members) -> F.Column:
    """Join ordered member texts with one space; where the text so far ends
    with '-' and the next starts with a lowercase letter, drop the hyphen and
    join directly."""
    def step(acc, x):
        hyphen = acc.endswith("-") & x.rlike(r"^\p{javaLowerCase}")
        return (F.when(hyphen, F.concat(F.left(acc, F.length(acc) - 1), x))
                .otherwise(F.concat(acc, F.lit(" "), x)))
    rest = F.slice(members, 2, F.greatest(F.size(members) - 1, F.lit(1)))
    return F.aggregate(rest, F.get(members, 0), step)


def _hyphen_joins(texts) -> F.Column:
    """Number of consecutive member pairs joined by removing a hyphen."""
    positions = F.sequence(F.lit(2), F.greatest(F.size(texts), F.lit(2)))
    return F.size(F.filter(positions, lambda i: (i <= F.size(texts))
                           & F.get(texts, i - 2).endswith("-")
                           & F.get(texts, i - 1).rlike(r"^\p{javaLowerCase}")))


def paragraph_groups(breaks: DataFrame) -> DataFrame:
    """One row per paragraph group: raw joined text, cleaned text, bounding box,
    block position and the number of hyphen joins."""
    members = F.array_sort(F.collect_list(F.struct("order_in_block", "text")))
    texts = F.transform(members, lambda m: m["text"])
    grouped = (breaks.groupBy(*BLOCK_KEY, "group_no")
               .agg(texts.alias("__texts"),
                    F.min("block_pos").alias("block_pos"),
                    F.min("x0").alias("x0"), F.min("y0").alias("y0"),
                    F.max("x1").alias("x1"), F.max("y1").alias("y1")))
    raw = _join_members(F.col("__texts"))
    return (grouped
            .withColumn("raw", F.when(F.size("__texts") == 1, F.get("__texts", 0)).otherwise(raw))
            .withColumn("clean", tx.clean_paragraph_text("raw"))
            .withColumn("hyphen_joins", _hyphen_joins(F.col("__texts")).cast("long"))
            .drop("__texts"))


TEXT_CLEAN_COLUMNS = ["doc_id", "page_number", "block_number", "group_no", "raw", "clean"]


def paragraphs(groups: DataFrame, listed_pages: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Kept paragraphs of listed pages (doc_id, page_number, document): clean
    text of at least ``min_length`` characters; paragraph_id = rank on the page
    by block position, then group."""
    w = Window.partitionBy(*pg.PAGE_KEY).orderBy("block_pos", "block_number", "group_no")
    return (groups.where(F.length("clean") >= F.lit(min_length))
            .join(listed_pages.select(*pg.PAGE_KEY, "document").distinct(), pg.PAGE_KEY)
            .withColumn("paragraph_id", (F.row_number().over(w) - 1).cast("int"))
            .select("doc_id", "document", "page_number", "paragraph_id",
                    F.col("clean").alias("text"), "x0", "y0", "x1", "y1"))


PARAGRAPH_COLUMNS = ["doc_id", "document", "page_number", "paragraph_id", "text",
                     "x0", "y0", "x1", "y1"]


def length_profile(groups: DataFrame, listing: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Per listed document with groups: counts and clean-length statistics."""
    n = F.length("clean")
    return (groups.groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("groups"),
                 F.sum(F.when(n >= F.lit(min_length), 1).otherwise(0)).cast("long").alias("kept"),
                 F.min(n).cast("int").alias("min_chars"), F.max(n).cast("int").alias("max_chars"),
                 F.avg(n).alias("avg_chars"),
                 F.sum("hyphen_joins").cast("long").alias("hyphen_joins"))
            .join(listing.select("doc_id"), "doc_id", "left_semi"))
