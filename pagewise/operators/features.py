"""Typographic line features and their per-document standardisation.

Features are computed per kept layout line of the first ``max_pages`` pages.
``distance_above`` compares a line with the previous kept line of the whole
document (not reset at page starts), which ``layout_lines`` already carries
as ``prev_y1``.

Standardisation needs per-document means and population standard
deviations.  They come from a grouped aggregation (partial aggregation, so a
very large document costs no more than a small one) and are joined back
through a page-level table, so lines stay partitioned by page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions import text as tx
from pagewise.operators import pages as pg
from pagewise.schemas import ZSCORE_FEATURES

MAX_PAGES = 100
STD_FLOOR = 1e-5

FEATURE_COLUMNS = ["doc_id", "line_no", "page_number", "text", "font_size", "x0",
                   "distance_above", "line_height", "line_len", "bold", "first_caps",
                   "all_caps", "is_ending_with_fullstop", "distance_from_top", "label"]

# line key columns kept alongside the features for joins with labels
LINE_KEY = ["doc_id", "page_number", "block_number", "line_index"]


def line_features(lines: DataFrame) -> DataFrame:
    """Features in raw points from ``layout_lines`` rows (which carry prev_y1)."""
    return lines.select(
        "doc_id", "line_no", "page_number", "block_number", "line_index", "text",
        "font_size", "x0",
        F.coalesce(F.col("y0") - F.col("prev_y1"),
                   F.when(F.col("prev_y1").isNull() & (F.col("line_no") == 0), F.lit(0.0)))
        .alias("distance_above"),
        (F.col("y1") - F.col("y0")).alias("line_height"),
        (F.col("x1") - F.col("x0")).alias("line_len"),
        "bold",
        tx.flag(tx.starts_upper("text")).alias("first_caps"),
        tx.flag(tx.is_all_caps("text")).alias("all_caps"),
        F.when(F.col("text").endswith("."), F.lit(0)).otherwise(F.lit(1))
        .alias("is_ending_with_fullstop"),
        F.col("y0").alias("distance_from_top"),
        F.lit(0).alias("label"))


def document_stats(features: DataFrame, cols=ZSCORE_FEATURES) -> DataFrame:
    """Per document: mean and population standard deviation of each column,
    over its non-null values."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    return features.groupBy("doc_id").agg(*aggs)


def standardise(features: DataFrame, cols=ZSCORE_FEATURES, keep_raw: bool = False) -> DataFrame:
    """(value - mean) / std per document when std > 1e-5, else 0; null stays null.

    With ``keep_raw`` the raw values stay available as ``<col>_raw``.
    """
    stats = document_stats(features, cols)
    page_stats = (features.select(*pg.PAGE_KEY).distinct()
                  .join(stats, "doc_id", "inner"))
    out = features.join(page_stats, pg.PAGE_KEY, "left")
    for c in cols:
        mean, std = F.col(f"{c}__mean"), F.col(f"{c}__std")
        z = (F.when(F.col(c).isNull(), F.lit(None).cast("double"))
             .when(std > F.lit(STD_FLOOR), (F.col(c) - mean) / std)
             .otherwise(F.lit(0.0)))
        if keep_raw:
            out = out.withColumn(f"{c}_raw", F.col(c))
        out = out.withColumn(c, z).drop(f"{c}__mean", f"{c}__std")
    return out


def features_table(current: DataFrame, max_pages: int = MAX_PAGES,
                   standardised: bool = True, keep_raw: bool = True) -> DataFrame:
    """Feature rows (optionally standardised) for the current pages, with the
    line key (block_number, line_index) kept for joins with labels."""
    feats = line_features(pg.layout_lines(current, max_pages=max_pages))
    if standardised:
        feats = standardise(feats, keep_raw=keep_raw)
    return feats
