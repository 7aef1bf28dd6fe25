"""Analysis answers as JSON, and streaming upserts equal the batch tables."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pagewise.plans import queries as q


def test_analysis_output_json_shape(spark, small_dir):
    rows = q.analysis_output(spark, small_dir).collect()
    valid = q.request_validation(spark, small_dir).where("valid").count()
    assert len(rows) == valid
    for r in rows:
        doc = json.loads(r.json)
        assert list(doc) == ["metadata", "extracted_sections", "subsection_analysis"]
        assert set(doc["metadata"]) == {"input_documents", "persona", "job_to_be_done",
                                        "processing_timestamp"}
        ranks = [s["importance_rank"] for s in doc["extracted_sections"]]
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) == r.n_sections <= 20
        assert len(doc["subsection_analysis"]) == r.n_sections


def _split_into_files(spark, source, out, parts):
    """Rewrite a table as several files so a stream sees several batches."""
    df = spark.read.parquet(source)
    for i in range(parts):
        (df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i)
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(out, f"part{i}")))
    return [os.path.join(out, f"part{i}") for i in range(parts)]


def _arriving(spark, small_dir, tmp_path, table: str, parts: int = 4):
    """A folder to stream from, and a function that lets further files arrive there."""
    src = str(tmp_path / "src")
    os.makedirs(src)
    waiting = _split_into_files(spark, os.path.join(small_dir, f"{table}.parquet"), str(tmp_path / "parts"), parts)

    def arrive(count: int) -> None:
        for part in waiting[:count]:
            for name in os.listdir(part):
                if name.endswith(".parquet"):
                    os.link(os.path.join(part, name), os.path.join(src, f"{os.path.basename(part)}-{name}"))
        del waiting[:count]

    return src, arrive


def _files(folder) -> dict[str, float]:
    return {os.path.join(d, n): os.path.getmtime(os.path.join(d, n)) for d, _, names in os.walk(folder)
            for n in names if n.endswith(".parquet")}
