"""Page trees and requests that arrive as JSON files.

Files are read as text and parsed with the fixed schemas, so one broken file is
a row with a reason, not an error that stops the others.  The order of keys
doesn't matter, and unknown keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise import schemas
from pagewise.session import materialize

BROKEN = "not valid JSON"
#: A request is named by its file, ``<request_id>.json``, or by its folder.
REQUEST_NAME = r"(?:/|=)(\d+)(?:\.json|/[^/]*)$"


def _parsed(schema: T.StructType) -> Column:
    """The text ``value`` as a struct; ``broken`` holds a text that doesn't parse."""
    fields = T.StructType([*schema.fields, T.StructField("broken", T.StringType())])
    return F.from_json("value", fields, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"})


def read_page_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Pages of all files under ``path``, and the files set aside (``file``, ``reason``).

    A file holds one page object per line; empty lines are skipped.  A file with
    a line that isn't valid JSON, or that lacks a column, is set aside whole.
    """
    columns = schemas.PAGE_LAYOUTS.fieldNames()
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select(F.col("_metadata.file_path").alias("file"), "value").where(F.trim("value") != "")
             .select("file", _parsed(schemas.PAGE_LAYOUTS).alias("page")))
    missing = [F.when(F.col(f"page.{c}").isNull(), f"no {c}") for c in columns]
    reason = F.when(F.col("page").isNull() | F.col("page.broken").isNotNull(), BROKEN).otherwise(F.coalesce(*missing))
    arrived = materialize(lines.select("file", reason.alias("reason"), *[f"page.{c}" for c in columns]))
    # As a table of its own, whose size is known, a short list goes to the pages and not the pages to it.
    set_aside = materialize(arrived.where("reason is not null").groupBy("file").agg(F.max("reason").alias("reason")))
    return arrived.join(set_aside, "file", "left_anti").select(*columns), set_aside


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``request_id``, ``file``, ``readable`` and
    the columns of a request, null where the file has no such key.

    Each file holds one request.  Of files that name the same request, the last
    by path counts.
    """
    fields = [f for f in schemas.ANALYSIS_REQUESTS.fields if f.name != "request_id"]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.col("path").alias("file"), F.col("content").cast("string").alias("value"))
             .select("file", _parsed(T.StructType(fields)).alias("request")))
    readable = F.col("request").isNotNull() & F.col("request.broken").isNull()
    latest = files.groupBy(F.regexp_extract("file", REQUEST_NAME, 1).try_cast("long").alias("request_id")).agg(
        F.max_by(F.struct("file", readable.alias("readable"), "request"), "file").alias("latest"))
    return latest.select("request_id", "latest.file", "latest.readable",
                         *[f"latest.request.{f.name}" for f in fields])
