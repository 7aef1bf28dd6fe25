"""Persona/task analysis requests: validation, document sets, paragraph filter.

Requests are deduplicated by ``request_id`` (redeliveries are copies).  A
request is valid when it has a persona role, a task and at least one listed
document.  Requests that list the same set of file names share one
``doc_set`` and therefore one fit of the term statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALIDATION_COLUMNS = ["request_id", "valid", "reason", "n_documents", "n_unknown"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def _filenames():
    return F.array_distinct(F.filter(F.transform(F.coalesce("documents", F.array()),
                                                 lambda d: d["filename"]),
                                     lambda f: f.isNotNull()))


def validate_requests(requests: DataFrame, pdf_files: DataFrame) -> DataFrame:
    """One row per request_id with valid / reason and document counts."""
    reqs = distinct_requests(requests)
    role, task = F.col("persona.role"), F.col("job_to_be_done.task")
    has_docs = F.coalesce(F.size("documents"), F.lit(0)) > 0
    reason = (F.when(role.isNull(), F.lit("missing persona"))
              .when(task.isNull(), F.lit("missing task"))
              .when(~has_docs, F.lit("no documents")))
    names = (reqs.select("request_id", F.explode(_filenames()).alias("filename")))
    known = pdf_files.select(F.col("file_name").alias("filename")).distinct()
    unknown = (names.join(known, "filename", "left_anti")
               .groupBy("request_id").agg(F.count(F.lit(1)).alias("n_unknown")))
    return (reqs.select("request_id", reason.alias("reason"),
                        F.size(_filenames()).cast("int").alias("n_documents"))
            .join(unknown, "request_id", "left")
            .select("request_id", F.col("reason").isNull().alias("valid"), "reason",
                    "n_documents", F.coalesce("n_unknown", F.lit(0)).cast("int").alias("n_unknown")))


def valid_requests(requests: DataFrame, pdf_files: DataFrame) -> DataFrame:
    """Distinct valid requests with their original columns."""
    ok = validate_requests(requests, pdf_files).where("valid").select("request_id")
    return distinct_requests(requests).join(ok, "request_id", "left_semi")


def request_documents(valid: DataFrame, pdf_files: DataFrame) -> DataFrame:
    """One row per (request_id, distinct filename) with the catalogued doc_id
    (exact name match) and the request's sorted document set."""
    return (valid.select("request_id", F.array_sort(_filenames()).alias("doc_set"))
            .select("request_id", "doc_set", F.explode("doc_set").alias("filename"))
            .join(pdf_files.select(F.col("file_name").alias("filename"), "doc_id"),
                  "filename", "left")
            .select("request_id", "filename", "doc_id", "doc_set"))


def doc_set_id(col="doc_set"):
    """Stable 64-bit id of a sorted file-name array."""
    return F.xxhash64(F.col(col))


def document_sets(req_docs: DataFrame) -> DataFrame:
    """Distinct document sets: (doc_set_id, doc_set) and the catalogued doc_ids
    of each, one row per (doc_set_id, doc_id)."""
    return (req_docs.where(F.col("doc_id").isNotNull())
            .select(doc_set_id().alias("doc_set_id"), "doc_id")
            .distinct())


def request_sets(req_docs: DataFrame) -> DataFrame:
    """(request_id, doc_set_id, doc_set) per request."""
    return (req_docs.select("request_id", "doc_set").distinct()
            .withColumn("doc_set_id", doc_set_id()))


def filter_paragraphs(req_docs: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Paragraphs of each request's listed documents, with the request's count."""
    rows = (req_docs.where(F.col("doc_id").isNotNull())
            .select("request_id", "doc_id")
            .join(paragraphs.select("doc_id", "document", "page_number", "paragraph_id"),
                  "doc_id", "inner"))
    counts = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_request_paragraphs"))
    return (rows.join(counts, "request_id", "inner")
            .select("request_id", "doc_id", "document", "page_number", "paragraph_id",
                    "n_request_paragraphs"))
