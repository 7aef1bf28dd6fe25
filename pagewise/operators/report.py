"""One JSON answer per valid request.

The answer holds the request metadata (listed file names, persona, task,
run timestamp), the ranked sections with their titles and the refined
subsection texts, at most ``max_entries`` of each, in rank order.  Arrays
are assembled per request from at most k ranked rows, so no unbounded group
is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ENTRIES = 20


def run_timestamp():
    """ISO-8601 UTC time of the run."""
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    return F.concat(F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
                    F.lit("+00:00"))


def analysis_output(valid: DataFrame, ranked: DataFrame, titles: DataFrame,
                    summaries: DataFrame, max_entries: int = MAX_ENTRIES) -> DataFrame:
    """(request_id, n_sections, json) for every valid request."""
    rows = (ranked.join(titles, ["doc_id", "page_number", "paragraph_id"], "left")
            .join(summaries, ["request_id", "rank"], "left")
            .where(F.col("rank") <= F.lit(max_entries)))
    entries = F.array_sort(F.collect_list(F.struct(
        "rank", "document", "section_title", "page_number", "refined_text")))
    per_request = rows.groupBy("request_id").agg(entries.alias("e"))
    sections = F.transform("e", lambda x: F.struct(
        x["document"].alias("document"), x["section_title"].alias("section_title"),
        x["rank"].alias("importance_rank"), x["page_number"].alias("page_number")))
    subsections = F.transform("e", lambda x: F.struct(
        x["document"].alias("document"), x["refined_text"].alias("refined_text"),
        x["page_number"].alias("page_number")))
    empty = F.array().cast("array<struct<rank:int,document:string,section_title:string,"
                           "page_number:int,refined_text:string>>")
    metadata = F.struct(
        F.transform(F.coalesce("documents", F.array()), lambda d: d["filename"])
        .alias("input_documents"),
        F.col("persona.role").alias("persona"),
        F.col("job_to_be_done.task").alias("job_to_be_done"),
        run_timestamp().alias("processing_timestamp"))
    return (valid.join(per_request, "request_id", "left")
            .withColumn("e", F.coalesce("e", empty))
            .select("request_id", F.size("e").cast("int").alias("n_sections"),
                    F.to_json(F.struct(metadata.alias("metadata"),
                                       sections.alias("extracted_sections"),
                                       subsections.alias("subsection_analysis")))
                    .alias("json")))
