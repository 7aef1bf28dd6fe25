"""Current human heading labels per layout line.

Labels arrive out of order and are sometimes repeated or conflicting.  The
current label of a line is the one with the latest ``labeled_at`` (ties by
larger ``label_id``); the result depends only on the set of labels.  Labels
that point at no line of the current page are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.operators import pages as pg

LINE_KEY = ["doc_id", "page_number", "block_number", "line_index"]
LABEL_COLUMNS = LINE_KEY + ["is_heading", "annotator", "labeled_at", "n_labels", "conflicting"]


def existing_line_keys(current: DataFrame) -> DataFrame:
    """(doc_id, page_number, block_number, line_index) of every line of every
    text block of the current pages, which have trees in ``blocks`` or a ``line_array`` in ``lines``."""
    lines = F.col("lines") if "lines" in current.columns else pg.line_array("blocks")
    return current.select(*pg.PAGE_KEY, F.inline(lines)).select(*LINE_KEY)


def resolve_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled line key: latest label wins; label counts and
    whether the labels disagree."""
    latest = F.max_by(F.struct("is_heading", "annotator", "labeled_at"),
                      F.struct("labeled_at", "label_id"))
    return (labels.groupBy(*LINE_KEY)
            .agg(latest.alias("__cur"),
                 F.count(F.lit(1)).cast("int").alias("n_labels"),
                 (F.min("is_heading") != F.max("is_heading")).alias("conflicting"))
            .select(*LINE_KEY, "__cur.is_heading", "__cur.annotator", "__cur.labeled_at",
                    "n_labels", "conflicting"))


def labels_of_lines(labels: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Current label of every labelled line that ``line_keys`` lists."""
    return resolve_labels(labels).join(line_keys, LINE_KEY, "left_semi").select(*LABEL_COLUMNS)


def label_upsert(labels: DataFrame, current: DataFrame) -> DataFrame:
    """Current label of every labelled line that exists in the current pages."""
    return labels_of_lines(labels, existing_line_keys(current))


def quarantined_labels(labels: DataFrame, current: DataFrame) -> DataFrame:
    """Labels whose line does not exist in the current pages."""
    return labels.join(existing_line_keys(current), LINE_KEY, "left_anti")


def labelled_features(features: DataFrame, current_labels: DataFrame) -> DataFrame:
    """Feature rows of labelled lines, with the current label as ``label``."""
    return (features.drop("label")
            .join(current_labels.select(*LINE_KEY, F.col("is_heading").alias("label")),
                  LINE_KEY, "inner"))


def carried_labels(labels: DataFrame, page_layouts: DataFrame) -> DataFrame:
    """Where the line of each label is on the current extraction of its page.

    A label belongs to the text that its annotator saw.  ``status`` says what
    became of that text: ``kept`` at its place, ``moved`` to the one other
    line that has it, ``ambiguous`` (several lines have it), ``lost`` (none
    has), or ``missing`` if the label pointed at no line from the start.
    ``new_block_number`` and ``new_line_index`` are set for kept and moved
    labels.
    """
    labelled = page_layouts.join(labels.select(*pg.PAGE_KEY).distinct(), pg.PAGE_KEY, "left_semi")
    seen_key = ["page_id", *LINE_KEY]
    seen = (pg.kept_layout_lines(labelled.join(labels.select("page_id").distinct(), "page_id", "left_semi")
                                 .dropDuplicates(["page_id"]), key=["page_id", *pg.PAGE_KEY])
            .select(*seen_key, "text"))
    place = F.struct(F.col("block_number").alias("new_block_number"),
                     F.col("line_index").alias("new_line_index"))
    # The lines of one page with one text.
    places = (pg.kept_layout_lines(pg.current_pages(labelled))
              .groupBy(*pg.PAGE_KEY, "text").agg(F.collect_set(place).alias("places")))
    same, count = F.array_contains("places", place), F.size("places")
    status = (F.when(F.col("text").isNull(), "missing").when(F.col("places").isNull(), "lost")
              .when(same, "kept").when(count == 1, "moved").otherwise("ambiguous"))
    new = F.when(F.col("status") == "kept", place).when(F.col("status") == "moved", F.get("places", F.lit(0)))
    return (labels.join(seen, seen_key, "left").join(places, [*pg.PAGE_KEY, "text"], "left")
            .withColumn("status", status).withColumn("new", new)
            .select("label_id", "text", "is_heading", "status", "new.new_block_number", "new.new_line_index"))
