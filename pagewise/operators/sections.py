"""Nearest heading above each paragraph: a backward as-of join.

A paragraph's section title is the heading of the same document with the
greatest (page_number, position_from_top) strictly below (page_number, y0)
of the paragraph, ties by larger group_no.  Spark SQL has no as-of join, so
it is computed in two steps that never put a whole document in one task:

1. same page: headings and paragraphs of a page in one window ordered by y,
   paragraphs sorting before headings at equal y (strictly above);
2. earlier pages: the last heading of the nearest earlier page that has one,
   carried forward over page-level rows (``pagewise.operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.operators import ordered
from pagewise.operators import pages as pg


PARAGRAPH_INPUT = ["doc_id", "page_number", "paragraph_id", "document", "y0"]


def section_titles(paragraphs: DataFrame, headings: DataFrame) -> DataFrame:
    """(doc_id, page_number, paragraph_id, section_title) for every paragraph."""
    paras = paragraphs.select(
        "doc_id", "page_number", "paragraph_id", "document",
        F.col("y0").alias("y"), F.lit(0).alias("kind"), F.lit(None).cast("int").alias("group_no"),
        F.lit(None).cast("string").alias("title"))
    heads = headings.select(
        "doc_id", "page_number", F.lit(None).cast("int").alias("paragraph_id"),
        F.lit(None).cast("string").alias("document"),
        F.col("position_from_top").alias("y"), F.lit(1).alias("kind"), "group_no",
        F.col("text").alias("title"))
    both = paras.unionByName(heads)
    w = (Window.partitionBy(*pg.PAGE_KEY).orderBy("y", "kind", "group_no")
         .rowsBetween(Window.unboundedPreceding, 0))
    marked = both.withColumn("same_page", F.last("title", ignorenulls=True).over(w))

    # One row per page with paragraphs or headings; the value at the page's
    # last row is its last heading.  Grouping keeps the window's partitioning,
    # so paragraphs and headings are shuffled once.
    pages = (marked.groupBy(*pg.PAGE_KEY)
             .agg(F.max_by("same_page", F.struct("y", "kind", "group_no")).alias("last_title")))
    pages = ordered.last_before(pages, ["doc_id"], "page_number", "last_title", "earlier")
    has_headings = (pages.groupBy("doc_id")
                    .agg(F.max(F.col("last_title").isNotNull()).alias("has_headings")))
    pages = pages.select(*pg.PAGE_KEY, "earlier").join(has_headings, "doc_id", "left")

    return (marked.where(F.col("kind") == 0)
            .join(pages, pg.PAGE_KEY, "left")
            .select("doc_id", "page_number", "paragraph_id",
                    F.coalesce(
                        "same_page", "earlier",
                        F.when(F.col("has_headings"),
                               F.concat(F.lit("Content from "), F.col("document"),
                                        F.lit(" - Page "), F.col("page_number").cast("string")))
                        .otherwise(F.concat(F.lit("Content from "), F.col("document"))))
                    .alias("section_title")))


LEVELS = ["TITLE", "H1", "H2", "H3"]
SECTION_COLUMNS = ["doc_id", "entry_no", "level", "title", "path", "n_paragraphs", "text"]


def entry_paths(entries: DataFrame) -> DataFrame:
    """``entries`` with ``path``: titles from the outermost heading to the entry.

    An entry's parent is the nearest earlier one of a higher level.  Of the
    last earlier entries of each level, those are its ancestors that no entry
    of a still higher level follows.
    """
    rank = F.array_position(F.array(*map(F.lit, LEVELS)), F.col("level"))
    rows = entries.withColumn("__rank", rank)
    lasts = [f"__last{k}" for k in range(1, len(LEVELS))]
    for k, last in enumerate(lasts, 1):
        own = F.when(F.col("__rank") == k, F.struct("entry_no", "text"))
        rows = ordered.last_before(rows.withColumn("__own", own), ["doc_id"], "entry_no",
                                   "__own", last).drop("__own")
    ancestors, latest = [], F.lit(-1)
    for k, last in enumerate(lasts, 1):
        at = F.col(f"{last}.entry_no")
        ancestors.append(F.when((F.col("__rank") > k) & (at > latest), F.array(f"{last}.text"))
                         .otherwise(F.array().cast("array<string>")))
        latest = F.greatest(latest, at)
    return (rows.withColumn("path", F.concat(*ancestors, F.array("text")))
            .drop("__rank", *lasts))


def paragraph_entries(paragraphs: DataFrame, entries: DataFrame) -> DataFrame:
    """``paragraphs`` with ``entry_no``: the last heading at or before their top,
    -1 if there is none.

    Entries are numbered through the document, so the number follows from how
    many headings earlier pages have and how many stand above on the page.
    """
    paras = paragraphs.select(*pg.PAGE_KEY, "paragraph_id", "text", F.col("y0").alias("y"),
                              F.lit(0).alias("heading"))
    heads = entries.select(*pg.PAGE_KEY, F.lit(None).cast("int").alias("paragraph_id"),
                           F.lit(None).cast("string").alias("text"), "y", F.lit(1).alias("heading"))
    both = paras.unionByName(heads)
    above = F.sum("heading").over(Window.partitionBy(*pg.PAGE_KEY).orderBy("y")
                                  .rangeBetween(Window.unboundedPreceding, 0))
    pages = both.groupBy(*pg.PAGE_KEY).agg(F.sum("heading").alias("__n"))
    pages = ordered.sum_before(pages, ["doc_id"], "page_number", "__n", "__before")
    return (both.withColumn("__above", above).where("heading = 0")
            .join(pages.select(*pg.PAGE_KEY, "__before"), pg.PAGE_KEY)
            .select(*pg.PAGE_KEY, "paragraph_id", "text",
                    (F.col("__before") + F.col("__above") - 1).cast("int").alias("entry_no")))


def document_sections(entries: DataFrame, paragraphs: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per heading of a listed document, with the text below it.

    ``entries`` are the outline entries with their position.  Entry -1 holds
    the paragraphs before the first heading; a document without headings has
    that entry alone.  Texts are joined page by page first, so a task gathers
    one row for each page of a section.
    """
    entries = entries.join(listing.select("doc_id"), "doc_id", "left_semi")

    def joined(order: str):
        parts = F.array_sort(F.collect_list(F.struct(order, "text")))
        return F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text")

    texts = (paragraph_entries(paragraphs, entries)
             .groupBy(*pg.PAGE_KEY, "entry_no").agg(joined("paragraph_id"), F.count("*").alias("n"))
             .groupBy("doc_id", "entry_no").agg(joined("page_number"), F.sum("n").alias("n")))
    untitled = (listing.select("doc_id").join(entries, "doc_id", "left_anti")
                .select("doc_id", F.lit(-1).alias("entry_no")))
    rows = entry_paths(entries).select("doc_id", "entry_no", "level", F.col("text").alias("title"), "path")
    return (rows.join(texts.unionByName(untitled, allowMissingColumns=True)
                      .groupBy("doc_id", "entry_no").agg(F.max("text").alias("text"), F.max("n").alias("n")),
                      ["doc_id", "entry_no"], "full")
            .select("doc_id", "entry_no", "level", "title",
                    F.coalesce("path", F.array().cast("array<string>")).alias("path"),
                    F.coalesce("n", F.lit(0)).cast("int").alias("n_paragraphs"),
                    F.coalesce("text", F.lit("")).alias("text")))
