"""End-to-end jobs: read the inputs, run the plan, write the results.

Each job takes the input folder and an output folder.  Outputs are Parquet
tables (and JSON / CSV files where people read them); a job run twice on the
same input writes the same tables.  Per-document failures are data (a
status column), never an exception that stops the other documents.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise import schemas
from pagewise.operators import headings as hd
from pagewise.operators import labels as lb
from pagewise.operators import refresh as rf
from pagewise.operators import relevance as rv
from pagewise.operators import stats as st
from pagewise.operators import training as tr
from pagewise.plans.corpus import Corpus
from pagewise.session import materialize, path_exists
from pagewise.sources import json_files as jf
from pagewise.sources import pdf_files as pf
from pagewise.sources import tables as tb


# ---------------------------------------------------------------------------
# model helpers
# ---------------------------------------------------------------------------

def train_from_rows(rows: DataFrame, model_path: str, resume: bool = False,
                    epochs: int = tr.EPOCHS, seed: int = tr.SEED) -> dict:
    """Validate, split and fit labelled feature rows; save the best pass.

    Rows with a label that is probably wrong are neither learnt nor counted in
    loss and accuracy; ``train_rows`` and ``validation_rows`` are those of the split.
    With ``resume`` and a saved model at ``model_path``, training starts from
    its weights.  Returns run figures and the per-pass curve.
    """
    spark = rows.sparkSession
    split = tr.stratified_split(tr.validated_rows(rows), seed=seed).persist()
    try:
        trusted = materialize(tr.trusted_rows(split, seed))
        initial, baseline = None, None
        if resume and path_exists(spark, model_path):
            initial = PipelineModel.load(model_path)
            baseline = tr.evaluate_model(initial, trusted)[0]
        model, curve = tr.train_heading_model(trusted, epochs=epochs, seed=seed,
                                              initial=initial, model_path=model_path,
                                              loss_to_beat=baseline)
        spark.createDataFrame(curve).coalesce(1).write.mode("overwrite").json(f"{model_path}_losses")
        counts = {r["split"]: r["n"] for r in
                  split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        split.unpersist()
    best = next(r for r in curve if r["chosen"])
    return {"resumed": initial is not None, "baseline_logloss": baseline,
            "train_rows": counts.get("train", 0), "validation_rows": counts.get("validation", 0),
            "best_epoch": best["epoch"], "validation_logloss": best["validation_logloss"],
            "validation_accuracy": best["validation_accuracy"], "curve": curve}


def ensure_model(corpus: Corpus, model_path: str) -> PipelineModel:
    """The saved heading model; trained from the corpus's feature rows when absent."""
    if not path_exists(corpus.spark, model_path):
        train_from_rows(corpus.feature_rows, model_path)
    return PipelineModel.load(model_path)


def scored_headings(corpus: Corpus, model: PipelineModel) -> DataFrame:
    """Standardised lines the model predicts as headings (all feature columns kept)."""
    return tr.score_lines(model, corpus.features)


def no_headings(spark: SparkSession) -> DataFrame:
    """A heading table without rows."""
    return spark.createDataFrame([], hd.HEADING_SCHEMA)


def model_headings(corpus: Corpus, model: PipelineModel) -> DataFrame:
    """Corpus heading table built from model-predicted heading lines."""
    groups = corpus.heading_groups_from(scored_headings(corpus, model))
    return hd.corpus_headings(hd.heading_levels(groups, "normalized"), corpus.listing)


# ---------------------------------------------------------------------------
# jobs
# ---------------------------------------------------------------------------

def document_outline_job(spark: SparkSession, tables_dir: str, model_path: str,
                         out_dir: str) -> DataFrame:
    """Per-document outline JSON from model headings, one folder per document."""
    corpus = Corpus(spark, tables_dir)
    model = ensure_model(corpus, model_path)
    groups = corpus.heading_groups_from(scored_headings(corpus, model))
    outline = hd.outline(hd.heading_levels(groups, "normalized"))
    heads = hd.corpus_headings(hd.heading_levels(groups, "normalized"), corpus.listing)
    ok = corpus.doc_stats(heads).where(F.col("status") == "success")
    result = hd.outline_json(outline, ok)
    return write_outlines(result, out_dir)


def write_outlines(outlines: DataFrame, out_dir: str) -> DataFrame:
    """Write one JSON file per document beside the table of all outlines; returns the table."""
    outlines.write.mode("overwrite").parquet(f"{out_dir}/outlines")
    written = outlines.sparkSession.read.parquet(f"{out_dir}/outlines")
    tb.write_text_files(written.select("document", "json"), "document", f"{out_dir}/outline_json")
    return written


def write_answers(answers: DataFrame, out_dir: str) -> DataFrame:
    """Write one JSON file per request beside the table of all answers; returns the table."""
    answers.write.mode("overwrite").parquet(f"{out_dir}/answers")
    written = answers.sparkSession.read.parquet(f"{out_dir}/answers")
    tb.write_text_files(written.select(F.col("request_id").cast("string").alias("request"), "json"),
                        "request", f"{out_dir}/output_json")
    return written


def corpus_headings_job(spark: SparkSession, tables_dir: str, model_path: str,
                        out_dir: str) -> DataFrame:
    """Corpus heading table sorted by document, page and position, plus
    per-document counts and status and run totals for the heading path."""
    corpus = Corpus(spark, tables_dir)
    if path_exists(spark, model_path):
        heads = model_headings(corpus, PipelineModel.load(model_path))
        stats = corpus.doc_stats(heads)
    else:
        heads = no_headings(spark)
        stats = corpus.doc_stats(model_missing=True)
    hd.sort_headings(heads.select(*hd.HEADING_COLUMNS)).write.mode("overwrite").parquet(
        f"{out_dir}/headings")
    stats.write.mode("overwrite").parquet(f"{out_dir}/doc_stats")
    written_stats = spark.read.parquet(f"{out_dir}/doc_stats")
    st.run_totals(written_stats).write.mode("overwrite").parquet(f"{out_dir}/run_totals")
    return spark.read.parquet(f"{out_dir}/headings")


def paragraph_extraction_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Paragraphs of all listed documents, with per-document counts, status
    and run totals."""
    corpus = Corpus(spark, tables_dir)
    corpus.paragraphs.write.mode("overwrite").parquet(f"{out_dir}/paragraphs")
    paras = spark.read.parquet(f"{out_dir}/paragraphs")
    stats = st.doc_stats(corpus.listing, corpus.pdf_files, corpus.current,
                         corpus.current.select("doc_id"), paras, no_headings(spark))
    stats = stats.drop("headings")
    stats.write.mode("overwrite").parquet(f"{out_dir}/paragraph_stats")
    (spark.read.parquet(f"{out_dir}/paragraph_stats")
     .agg(F.count(F.lit(1)).alias("total_documents"),
          F.coalesce(F.sum("paragraphs"), F.lit(0)).alias("total_paragraphs"),
          F.coalesce(F.sum(F.when(F.col("status") == "success", 1).otherwise(0)), F.lit(0))
          .alias("processed_successfully"))
     .write.mode("overwrite").parquet(f"{out_dir}/paragraph_totals"))
    return paras


def pdf_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Uploaded PDF files to page trees, paragraphs and a status for each file.

    ``page_layouts`` and ``pdf_files`` are written as input tables, so every other
    query and job also runs on ``out_dir``.  A file that can't be read is a row
    with its error; one whose page tree is damaged has the pages before the damage.
    """
    uploads = tb.read_table(spark, tables_dir, "pdf_uploads")
    pages_path, files_path = (tb.table_path(out_dir, name) for name in ("page_layouts", "pdf_files"))
    pf.decode_uploads(uploads).write.mode("overwrite").parquet(pages_path)
    missing = lambda name: F.lit(None).cast(schemas.PDF_FILES[name].dataType).alias(name)
    known = {"file_name": F.col("file_name"), "path": F.col("file_name"), "byte_size": F.col("byte_size"),
             "doc_id": F.col("doc_id"), "uploaded_at": F.col("received_at"), "parse_error": F.col("error")}
    (pf.latest_uploads(uploads)
     .select(*[known[c].alias(c) if c in known else missing(c) for c in schemas.PDF_FILES.fieldNames()])
     .write.mode("overwrite").parquet(files_path))

    corpus = Corpus(spark, out_dir)
    corpus.paragraphs.write.mode("overwrite").parquet(f"{out_dir}/paragraphs")
    has_text = F.exists("blocks", lambda block: block["type"] == 0)
    pages = corpus.page_layouts.groupBy("doc_id").agg(
        F.count("*").alias("pages"), F.count_if(~has_text).alias("scanned_pages"))
    paragraphs = spark.read.parquet(f"{out_dir}/paragraphs").groupBy("doc_id").agg(F.count("*").alias("paragraphs"))
    (corpus.pdf_files.join(pages, "doc_id", "left").join(paragraphs, "doc_id", "left")
     .select("doc_id", "file_name", "byte_size",
             F.when(F.col("parse_error").isNull(), "success").otherwise("error").alias("status"),
             F.col("parse_error").alias("error"),
             *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("pages", "scanned_pages", "paragraphs")])
     .write.mode("overwrite").parquet(f"{out_dir}/upload_status"))
    return spark.read.parquet(f"{out_dir}/upload_status")


def persona_analysis_job(spark: SparkSession, tables_dir: str, model_path: str,
                         out_dir: str) -> DataFrame:
    """Validate requests (rejects written with reasons), rank, summarise,
    title with model headings when a model exists, write one JSON per request."""
    corpus = Corpus(spark, tables_dir)
    corpus.validation.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    corpus.paragraphs.write.mode("overwrite").parquet(f"{out_dir}/paragraphs")
    paras = spark.read.parquet(f"{out_dir}/paragraphs")
    corpus.__dict__["paragraphs"] = paras
    if path_exists(spark, model_path):
        heads = model_headings(corpus, PipelineModel.load(model_path))
    else:
        heads = no_headings(spark)
    heads.write.mode("overwrite").parquet(f"{out_dir}/headings")
    return write_answers(corpus.analysis_output(spark.read.parquet(f"{out_dir}/headings")), out_dir)


def request_files_job(spark: SparkSession, tables_dir: str, files: str, out_dir: str) -> DataFrame:
    """Answer the valid requests among the JSON files under ``files``, one answer
    file each; broken and incomplete files are reported by name."""
    found = materialize(jf.read_request_files(spark, files))
    corpus = Corpus(spark, tables_dir)
    corpus.__dict__["analysis_requests"] = found.where("readable").drop("file", "readable")
    answers = write_answers(corpus.analysis_output(), out_dir)
    status = (F.when(~F.col("readable"), "unreadable").when(F.col("valid"), "answered").otherwise("rejected"))
    (found.select("request_id", "file", "readable")
     .join(corpus.validation.select("request_id", "valid", "reason"), "request_id", "left")
     .join(answers, "request_id", "left").withColumn("status", status)
     .select("request_id", "file", "status", "reason", "n_sections", "json")
     .write.parquet(f"{out_dir}/requests"))
    requests = spark.read.parquet(f"{out_dir}/requests")
    requests.where("status <> 'answered'").select("file", "status", "reason").write.json(f"{out_dir}/problems")
    return requests


def answer_refresh_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Find requests whose ranking has changed since their submission, because pages
    were extracted later, and answer those again."""
    corpus = Corpus(spark, tables_dir)
    changed, then = rf.ranking_at_submission(corpus.valid_requests, corpus.request_documents,
                                             corpus.table("page_layouts"), corpus.listing, corpus.k)
    now = corpus.top_k.join(corpus.ranking.paragraphs.select(*rv.PARA_KEY, "text"), rv.PARA_KEY)
    rf.compare_rankings(corpus.valid_requests, changed, then, now).write.mode("overwrite").parquet(
        f"{out_dir}/comparison")
    compared = spark.read.parquet(f"{out_dir}/comparison")
    outdated = compared.where("outdated").select("request_id")
    write_answers(corpus.analysis_output(requests=outdated), out_dir)
    return compared


def annotation_training_job(spark: SparkSession, tables_dir: str, model_path: str,
                            out_dir: str, seed: int = tr.SEED) -> dict:
    """Export the feature file, balance and shuffle the labelled rows into a
    new file, then fit (resuming from a saved model) and save the best pass."""
    corpus = Corpus(spark, tables_dir)
    tb.write_feature_csv(corpus.features.select(
        "doc_id", "text", "font_size", "x0", "distance_above", "line_height", "line_len",
        "bold", "first_caps", "all_caps", "is_ending_with_fullstop", "distance_from_top",
        "page_number", F.lit(0).alias("label")), f"{out_dir}/feature_csv")
    labelled = lb.labelled_features(corpus.features, corpus.current_labels)
    rows = tr.validated_rows(labelled)
    balanced = tr.class_balance(rows, seed)
    tr.shuffled(balanced, seed).write.mode("overwrite").parquet(f"{out_dir}/balanced_shuffled")
    shuffled_rows = spark.read.parquet(f"{out_dir}/balanced_shuffled").drop("position")
    run = train_from_rows(shuffled_rows, model_path, resume=True, seed=seed)
    counts = {r["label"]: r["n"] for r in shuffled_rows.groupBy("label")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    run["positives"], run["negatives"] = counts.get(1, 0), counts.get(0, 0)
    return run
