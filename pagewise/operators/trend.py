"""Typography over time from daily summaries.

The values of each collection and day are kept as a quantile sketch of bounded
size.  Sketches add up, so the quantiles of any range of days come from the
summaries alone; no page is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.operators import pages as pg

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
#: Rank errors stay near 0.15 % of the values; a sketch takes some 30 KB at most.
SKETCH_SIZE = 2000
DAYS = 28


def daily_summaries(page_layouts: DataFrame, pdf_files: DataFrame) -> DataFrame:
    """(collection, day, measure, n, sketch) of the lines of all extractions.

    Repeated deliveries count once, superseded extractions too.  ``day`` is the UTC
    date of the extraction.  ``measure`` is font_size, line_height or chars; nulls
    don't count in ``n``.  Pages of uncatalogued documents are left out.
    """
    # Each extraction is treated as a document of its own.
    day = F.to_date(F.to_utc_timestamp("extracted_at", F.current_timezone()))
    known = (page_layouts.select("page_id", *pg.PAGE_KEY, day.alias("day")).distinct()
             .join(pdf_files.select("doc_id", "collection"), "doc_id")
             .select(F.col("page_id").alias("doc_id"), "page_number", "collection", "day"))
    trees = (page_layouts.dropDuplicates(["page_id"]).drop("doc_id").withColumnRenamed("page_id", "doc_id"))
    values = F.map_from_arrays(F.array(*map(F.lit, ("font_size", "line_height", "chars"))),
                               F.array("font_size", "line_height", F.length("text").cast("double")))
    return (pg.para_lines(trees).select(*pg.PAGE_KEY, F.explode(values).alias("measure", "value"))
            .join(known, pg.PAGE_KEY).groupBy("collection", "day", "measure")
            .agg(F.count("value").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")))


def trend(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """Quantiles over the ``days`` up to each day on which a collection has lines."""
    own_days = summaries.select("collection", "day").distinct()
    covered = F.sequence("day", F.date_add("day", days - 1))
    merged = (summaries.withColumn("day", F.explode(covered)).join(own_days, ["collection", "day"], "left_semi")
              .groupBy("collection", "day", "measure")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch"))).alias("sketch")))
    ranks = F.array(*map(F.lit, QUANTILES.values()))
    found = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", ranks))
    return (merged.withColumn("found", found)
            .select("collection", "day", "measure", "n",
                    *[F.get("found", F.lit(k)).alias(name) for k, name in enumerate(QUANTILES)]))
