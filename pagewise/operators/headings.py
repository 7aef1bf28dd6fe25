"""Heading groups, levels, outlines and the corpus heading table.

Heading lines close together on a page (vertical gap to the previous heading
line <= ``y_threshold`` points, chained) form one heading group whose
representative is its first line.  A level rule on the representative's x
position, boldness and size gives H1/H2/H3; the first group of a document is
the outline's TITLE.

All windows are per page; the document-wide outline order uses page-level
group counts (``pagewise.operators.ordered``), so a document with very many
pages never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.operators import ordered
from pagewise.operators import pages as pg

Y_THRESHOLD = 5.0
SWEEP_THRESHOLDS = (0.0, 2.0, 5.0, 10.0, 20.0)

# Level rule constants, in points: bold and at least 13 pt at the leftmost
# position is H1; bold or at least 11 pt there is H2; the second position is
# H2; anything else H3.  Positions match within 0.5.
H1_MIN_SIZE = 13.0
H2_MIN_SIZE = 11.0
X_TOLERANCE = 0.5


def heading_lines(features: DataFrame) -> DataFrame:
    """Heading lines from labelled or scored feature rows (label 1 / all rows).

    ``features`` must carry raw (``x0_raw``, ``font_size_raw``) and
    standardised (``x0``, ``font_size``) geometry.  y = distance_from_top.
    """
    return features.select(
        "doc_id", "page_number", "line_no", "text", "bold",
        F.col("distance_from_top").alias("y"),
        F.col("x0_raw"), F.col("font_size_raw"),
        F.col("x0").alias("x0_z"), F.col("font_size").alias("font_size_z"))


def _page_window() -> Window:
    return Window.partitionBy(*pg.PAGE_KEY).orderBy("y", "line_no")


def group_lines(hlines: DataFrame, y_threshold: float = Y_THRESHOLD) -> DataFrame:
    """Assign group_no to each heading line and the page's distinct x positions."""
    w = _page_window()
    new_group = (F.row_number().over(w) == 1) | ((F.col("y") - F.lag("y").over(w)) > F.lit(y_threshold))
    whole_page = Window.partitionBy(*pg.PAGE_KEY)
    return (hlines
            .withColumn("__new", F.when(new_group, F.lit(1)).otherwise(F.lit(0)))
            .withColumn("group_no", (F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
                        .cast("int"))
            .withColumn("xs_raw", F.array_sort(F.collect_set("x0_raw").over(whole_page)))
            .withColumn("xs_z", F.array_sort(F.collect_set("x0_z").over(whole_page)))
            .drop("__new"))


def heading_groups(hlines: DataFrame, y_threshold: float = Y_THRESHOLD) -> DataFrame:
    """One row per heading group: member texts joined by a space in order,
    representative (first line) geometry in raw and standardised form."""
    grouped = group_lines(hlines, y_threshold)
    members = F.array_sort(F.collect_list(F.struct("y", "line_no", "text")))
    rep = F.min_by(F.struct("x0_raw", "font_size_raw", "bold", "y", "x0_z", "font_size_z",
                            "line_no"),
                   F.struct("y", "line_no"))
    return (grouped.groupBy(*pg.PAGE_KEY, "group_no")
            .agg(F.array_join(F.transform(members, lambda m: m["text"]), " ").alias("text"),
                 rep.alias("r"),
                 F.count(F.lit(1)).cast("int").alias("n_lines"),
                 F.first("xs_raw").alias("xs_raw"), F.first("xs_z").alias("xs_z"))
            .select(*pg.PAGE_KEY, "group_no", "text",
                    F.col("r.x0_raw").alias("x0"), F.col("r.font_size_raw").alias("font_size"),
                    F.col("r.bold").alias("bold"), F.col("r.y").alias("y"), "n_lines",
                    F.col("r.x0_z").alias("x0_z"), F.col("r.font_size_z").alias("font_size_z"),
                    "xs_raw", "xs_z"))


GROUP_COLUMNS = ["doc_id", "page_number", "group_no", "text", "x0", "font_size", "bold", "y",
                 "n_lines"]


def page_x_positions(hlines: DataFrame) -> DataFrame:
    """Sorted distinct raw x0 of all heading lines of each page."""
    return (hlines.groupBy(*pg.PAGE_KEY)
            .agg(F.array_sort(F.collect_set("x0_raw")).alias("xs"))
            .withColumn("n_positions", F.size("xs").cast("int")))


def level_rule(x: Column, size: Column, bold: Column, xs: Column) -> Column:
    """H1/H2/H3 from position, size and boldness; position alone never gives H1."""
    near_first = F.abs(x - F.get(xs, 0)) < F.lit(X_TOLERANCE)
    near_second = (F.size(xs) >= 2) & (F.abs(x - F.get(xs, 1)) < F.lit(X_TOLERANCE))
    is_bold = bold == F.lit(1)
    return (F.when(near_first,
                   F.when(is_bold & (size >= F.lit(H1_MIN_SIZE)), F.lit("H1"))
                   .when(is_bold | (size >= F.lit(H2_MIN_SIZE)), F.lit("H2"))
                   .otherwise(F.lit("H3")))
            .when(near_second, F.lit("H2"))
            .otherwise(F.lit("H3")))


def heading_levels(groups: DataFrame, geometry: str = "normalized") -> DataFrame:
    """Level per heading group.  ``geometry='raw'`` applies the rule to sizes
    and positions in points; ``'normalized'`` to per-document standardised x0
    and font size (thresholds unchanged)."""
    if geometry == "raw":
        lvl = level_rule(F.col("x0"), F.col("font_size"), F.col("bold"), F.col("xs_raw"))
    elif geometry == "normalized":
        lvl = level_rule(F.col("x0_z"), F.col("font_size_z"), F.col("bold"), F.col("xs_z"))
    else:
        raise ValueError(f"geometry must be 'raw' or 'normalized', not {geometry!r}")
    return groups.withColumn("level", lvl)


def outline_entries(levels: DataFrame) -> DataFrame:
    """Heading groups with ``entry_no`` (by page, y, group_no); entry 0 has level TITLE."""
    per_page = levels.groupBy(*pg.PAGE_KEY).agg(F.count(F.lit(1)).alias("__n"))
    per_page = ordered.sum_before(per_page, ["doc_id"], "page_number", "__n", "__before")
    return (levels.join(per_page.select(*pg.PAGE_KEY, "__before"), pg.PAGE_KEY, "left")
            .withColumn("entry_no", (F.col("__before") + F.col("group_no")).cast("int"))
            .withColumn("level", F.when(F.col("entry_no") == 0, F.lit("TITLE"))
                        .otherwise(F.col("level")))
            .select("doc_id", "entry_no", "level", "text", "page_number", "y"))


def outline(levels: DataFrame) -> DataFrame:
    """Document outline: the level, text and page of each entry."""
    return outline_entries(levels).select(
        "doc_id", "entry_no", "level", "text", F.col("page_number").cast("int").alias("page"))


def outline_json(outline_rows: DataFrame, documents: DataFrame) -> DataFrame:
    """One JSON outline per document of ``documents`` (doc_id, document):
    {"outline": [{"level", "text", "page"}, ...]} in entry order."""
    entries = F.array_sort(F.collect_list(F.struct("entry_no", "level", "text", "page")))
    per_doc = (outline_rows.groupBy("doc_id")
               .agg(F.transform(entries, lambda e: F.struct(e["level"].alias("level"),
                                                            e["text"].alias("text"),
                                                            e["page"].alias("page")))
                    .alias("entries")))
    empty = F.array().cast("array<struct<level:string,text:string,page:int>>")
    return (documents.select("doc_id", "document")
            .join(per_doc, "doc_id", "left")
            .select("doc_id", "document",
                    F.to_json(F.struct(F.coalesce("entries", empty).alias("outline")))
                    .alias("json")))


def corpus_headings(levels: DataFrame, listing: DataFrame) -> DataFrame:
    """Heading groups of listed documents with name, level, raw y and
    standardised x and size, sorted by document, page and position."""
    return (levels.join(listing.select("doc_id", "document"), "doc_id", "inner")
            .select("doc_id", "document", "page_number", "group_no", "text", "level",
                    F.col("y").alias("position_from_top"),
                    F.col("x0_z").alias("x_position"),
                    F.col("font_size_z").alias("font_size")))


HEADING_COLUMNS = ["doc_id", "document", "page_number", "group_no", "text", "level",
                   "position_from_top", "x_position", "font_size"]
HEADING_SCHEMA = ("doc_id long, document string, page_number int, group_no int, text string, "
                  "level string, position_from_top double, x_position double, font_size double")


def sort_headings(headings: DataFrame) -> DataFrame:
    return headings.orderBy("document", "page_number", "position_from_top", "group_no")


def threshold_sweep(hlines: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Per document and threshold: groups that merging within the threshold
    would form, and heading lines; one pass over the lines."""
    w = _page_window()
    gap = F.col("y") - F.lag("y").over(w)
    lines = hlines.withColumn("__first", F.row_number().over(w) == 1).withColumn("__gap", gap)
    aggs = [F.sum(F.when(F.col("__first") | (F.col("__gap") > F.lit(t)), 1).otherwise(0))
            .cast("long").alias(f"g{i}") for i, t in enumerate(thresholds)]
    per_doc = lines.groupBy("doc_id").agg(F.count(F.lit(1)).alias("lines"), *aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                                           F.col(f"g{i}").alias("groups"))
                                  for i, t in enumerate(thresholds)]))
    return (per_doc.select("doc_id", "lines", stacked.alias("s"))
            .select("doc_id", "s.threshold", "s.groups", "lines"))
