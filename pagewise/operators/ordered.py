"""Ordered scans over a document's pages without a document-wide window.

Several results need a running value across all pages of a document: the
number of kept lines before a page (line numbering), the last line of the
previous page (vertical gaps), the number of heading groups before a page
(outline order), the last heading of an earlier page (section titles).

A window partitioned by document alone would send every page of a large
document to one task.  These helpers scan in two levels instead:

1. within buckets of ``bucket_size`` consecutive page numbers, a window
   partitioned by (document, bucket);
2. across buckets, a window over one summary row per (document, bucket).

Inputs are small page-level summaries (one row per page), never lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1024


def _bucket(order_col: str, bucket_size: int):
    return F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long")


def sum_before(df: DataFrame, keys: list[str], order_col: str, value_col: str,
               out_col: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows of the same keys with a
    smaller ``order_col`` (exclusive running sum).  ``order_col`` must be
    integral and unique within the keys."""
    b = "__bucket"
    d = df.withColumn(b, _bucket(order_col, bucket_size))
    w_in = (Window.partitionBy(*keys, b).orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("__in", F.coalesce(F.sum(value_col).over(w_in), F.lit(0)))
    totals = d.groupBy(*keys, b).agg(F.sum(value_col).alias("__tot"))
    w_out = (Window.partitionBy(*keys).orderBy(b)
             .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(*keys, b, F.coalesce(F.sum("__tot").over(w_out), F.lit(0))
                           .alias("__out"))
    return (d.join(totals, [*keys, b], "left")
            .withColumn(out_col, (F.col("__in") + F.coalesce(F.col("__out"), F.lit(0)))
                        .cast("long"))
            .drop(b, "__in", "__out"))


def last_before(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                out_col: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out_col`` = the last non-null ``value_col`` among rows of the same
    keys with a smaller ``order_col`` (null if none).  ``value_col`` may be a
    struct, so several values travel together."""
    b = "__bucket"
    d = df.withColumn(b, _bucket(order_col, bucket_size))
    w_in = (Window.partitionBy(*keys, b).orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("__in", F.last(value_col, ignorenulls=True).over(w_in))
    lasts = (d.where(F.col(value_col).isNotNull())
             .groupBy(*keys, b)
             .agg(F.max_by(value_col, order_col).alias("__last")))
    w_out = (Window.partitionBy(*keys).orderBy(b)
             .rowsBetween(Window.unboundedPreceding, -1))
    buckets = d.select(*keys, b).distinct().join(lasts, [*keys, b], "left")
    buckets = buckets.select(*keys, b, F.last("__last", ignorenulls=True).over(w_out)
                             .alias("__out"))
    return (d.join(buckets, [*keys, b], "left")
            .withColumn(out_col, F.coalesce(F.col("__in"), F.col("__out")))
            .drop(b, "__in", "__out"))
