"""Running headers and footers: first and last lines that recur on a document's pages.

Numbers are ignored, so page numbers recur too.  Only the two outer lines of each
page are compared, so a document with very many pages costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.operators import pages as pg

LEAST_PAGES = 3
PATTERN_KEY = ["doc_id", "place", "pattern"]


def outer_lines(lines: DataFrame) -> DataFrame:
    """The first and last line of each page as header and footer, with their
    pattern: the text with a # for every number."""
    line = F.struct("block_number", "line_index", F.regexp_replace("text", "[0-9]+", "#").alias("pattern"))
    places = F.array(F.struct(F.lit("header").alias("place"), F.min_by(line, "line_no").alias("line")),
                     F.struct(F.lit("footer").alias("place"), F.max_by(line, "line_no").alias("line")))
    return (lines.groupBy(*pg.PAGE_KEY).agg(places.alias("places"))
            .select(*pg.PAGE_KEY, F.inline("places")).select(*pg.PAGE_KEY, "place", "line.*"))


def running_lines(outer: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(doc_id, place, pattern, pages, first_page, last_page) of patterns on
    ``least_pages`` pages or more of a document."""
    return (outer.groupBy(*PATTERN_KEY)
            .agg(F.count(F.lit(1)).alias("pages"), F.min("page_number").alias("first_page"),
                 F.max("page_number").alias("last_page"))
            .where(F.col("pages") >= least_pages))


def without_running_lines(plines: DataFrame, outer: DataFrame, running: DataFrame) -> DataFrame:
    """Paragraph lines without those that are running headers or footers."""
    found = (outer.join(running.select(*PATTERN_KEY), PATTERN_KEY, "left_semi")
             .select(*pg.PAGE_KEY, "block_number", "line_index"))
    return plines.join(found, [*pg.PAGE_KEY, "block_number", "line_index"], "left_anti")
