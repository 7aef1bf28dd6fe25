"""Ready-made queries: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as Parquet
(page_layouts, pdf_files, line_labels, feature_rows, analysis_requests).
Queries that write files or train a model do so under the session's work
folder (``spark.checkpoint.dir``), in a fresh folder per run.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise import schemas
from pagewise.operators import features as ft
from pagewise.operators import headings as hd
from pagewise.operators import labels as lb
from pagewise.operators import pages as pg
from pagewise.operators import paragraphs as pa
from pagewise.operators import relevance as rv
from pagewise.operators import running as rl
from pagewise.operators import stats as st
from pagewise.operators import training as tr
from pagewise.operators import trend as td
from pagewise.plans import jobs
from pagewise.plans.corpus import Corpus
from pagewise.session import materialize, model_dir, run_dir
from pagewise.sources import json_files as jf
from pagewise.sources import pdf_files as pf
from pagewise.sources import tables as tb


def _c(spark, tables_dir) -> Corpus:
    return Corpus(spark, tables_dir)


def _written(spark: SparkSession, run: str, **tables: DataFrame) -> DataFrame:
    """Write ``tables`` to the folder of one run and return the first as written."""
    out = run_dir(spark, run)
    for name, rows in tables.items():
        rows.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/{next(iter(tables))}")


# pages, spans, lines --------------------------------------------------------

def pdf_layout_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page trees of all uploaded PDF files."""
    return pf.decode_uploads(tb.read_table(spark, tables_dir, "pdf_uploads"))


def page_layout_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current pages, and apart from them the extractions kept out."""
    return _written(spark, "page_layout_upsert", current_pages=_c(spark, tables_dir).current_catalogued,
                    quarantine=quarantined_pages(spark, tables_dir))


def load_page_files(spark: SparkSession, files: str) -> DataFrame:
    """Write the pages of all JSON files under ``files``, and the files set aside with the reason."""
    pages, set_aside = jf.read_page_files(spark, files)
    return _written(spark, "page_files", pages=pages, set_aside=set_aside)


def quarantined_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page extractions kept out of the current pages (uncatalogued document or
    parse error), one row per extraction, with the reason."""
    c = _c(spark, tables_dir)
    return (pg.quarantined_pages(c.page_layouts.select(
                "page_id", "doc_id", "page_number", "extracted_at"), c.pdf_files)
            .dropDuplicates(["page_id"])
            .select("page_id", "doc_id", "page_number", "extracted_at", "reason"))


def extraction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each page was extracted and delivered, and whether its content changed."""
    return pg.extraction_history(_c(spark, tables_dir).page_layouts)


def layout_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).spans


def layout_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).lines.select(*pg.LAYOUT_LINE_COLUMNS)


def para_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).para_lines.select(*pg.PARA_LINE_COLUMNS)


def line_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).raw_features.select(*ft.FEATURE_COLUMNS)


def zscore_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).features.select(*ft.FEATURE_COLUMNS)


def page_layout_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _c(spark, tables_dir)
    return st.page_layout_profile(c.current, c.pdf_files)


def font_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.font_usage(_c(spark, tables_dir).spans)


def duplicate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.duplicate_pages(pg.page_texts(_c(spark, tables_dir).para_lines))


# labels and features ----------------------------------------------------------

def label_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current labels, and apart from them those that point at no line."""
    c = _c(spark, tables_dir)
    return _written(spark, "label_upsert", current_labels=c.current_labels,
                    quarantine=lb.quarantined_labels(c.line_labels, c.current))


def label_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry labels over to the current extraction of their page by line text.

    Writes what became of each label, the carried labels at their new places,
    and the others with the reason."""
    c = _c(spark, tables_dir)
    all_labels = _written(spark, "label_carryover", labels=lb.carried_labels(c.line_labels, c.page_layouts))
    placed = F.col("status").isin("kept", "moved")
    at = c.line_labels.drop("block_number", "line_index", "is_heading")
    _written(spark, "label_carryover",
             carried=at.join(all_labels.where(placed), "label_id"), quarantine=all_labels.where(~placed))
    return all_labels


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).labelled.select(*ft.FEATURE_COLUMNS)


def feature_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-document feature CSV and read it back with its schema."""
    out = run_dir(spark, "feature_csv")
    tb.write_feature_csv(_c(spark, tables_dir).features.select(
        "doc_id", *schemas.FEATURE_CSV_COLUMNS), out)
    back = tb.read_feature_csv(spark, out)
    return back.select("doc_id", *schemas.FEATURE_CSV_COLUMNS)


# headings ------------------------------------------------------------------------

def heading_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).groups.select(*hd.GROUP_COLUMNS)


def page_x_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hd.page_x_positions(_c(spark, tables_dir).heading_lines)


def heading_levels_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_c(spark, tables_dir).levels("raw")
            .select("doc_id", "page_number", "group_no", "text", "level"))


def heading_levels_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_c(spark, tables_dir).levels("normalized")
            .select("doc_id", "page_number", "group_no", "text", "level"))


def outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).outline("normalized")


def outline_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _c(spark, tables_dir)
    ok = c.doc_stats().where(F.col("status") == "success")
    return jobs.write_outlines(hd.outline_json(c.outline("normalized"), ok), run_dir(spark, "outline_json"))


def headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the headings of the corpus, sorted by document, page and position."""
    heads = hd.sort_headings(_c(spark, tables_dir).headings.select(*hd.HEADING_COLUMNS))
    return hd.sort_headings(_written(spark, "headings", headings=heads))


def y_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hd.threshold_sweep(_c(spark, tables_dir).heading_lines)


def heading_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _c(spark, tables_dir)
    return st.heading_level_distribution(c.outline("normalized"), c.pdf_files)


# paragraphs -----------------------------------------------------------------------

def paragraph_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).breaks.select(*pa.BREAK_COLUMNS)


def paragraph_text_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).para_groups.select(*pa.TEXT_CLEAN_COLUMNS)


def paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the paragraphs with counts and status per document."""
    return (jobs.paragraph_extraction_job(spark, tables_dir, run_dir(spark, "paragraphs"))
            .select(*pa.PARAGRAPH_COLUMNS))


def running_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the running headers and footers, and the paragraphs as rebuilt without them."""
    c = _c(spark, tables_dir)
    outer = materialize(rl.outer_lines(pg.layout_lines(c.listed_current)))
    found = _written(spark, "running_lines", lines=rl.running_lines(outer))
    kept = rl.without_running_lines(pg.para_lines(c.listed_current), outer, found)
    _written(spark, "running_lines",
             paragraphs=pa.paragraphs(pa.paragraph_groups(pa.paragraph_breaks(kept)), c.listed_pages, c.min_length))
    return found


def document_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document cut into sections: headings, their parents and the text below."""
    return _written(spark, "document_sections", sections=_c(spark, tables_dir).sections)


def paragraph_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _c(spark, tables_dir)
    return pa.length_profile(c.listed_para_groups, c.listing)


def section_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).section_titles()


def line_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _c(spark, tables_dir)
    return st.line_gap_quantiles(st.line_gaps(c.para_lines), c.pdf_files)


def layout_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a summary of each day's lines; line sizes over four weeks, day by day, from those."""
    c = _c(spark, tables_dir)
    return td.trend(_written(spark, "layout_trend", summaries=td.daily_summaries(c.page_layouts, c.pdf_files)))


# documents and statistics -----------------------------------------------------------

def document_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).listing


def doc_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).doc_stats()


def run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.run_totals(_c(spark, tables_dir).doc_stats())


def collection_corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _c(spark, tables_dir)
    return st.collection_stats(c.pdf_files, c.listing, c.doc_stats(),
                               st.page_layout_profile(c.current, c.pdf_files))


# requests and relevance --------------------------------------------------------------

def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write which requests are valid, and the rejected ones with the reason."""
    checked = _c(spark, tables_dir).validation
    return _written(spark, "request_validation", checked=checked, rejects=checked.where("not valid"))


def request_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).request_documents


def document_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).ranking.filtered


def tfidf_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).ranking.vocabulary()


def paragraph_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _c(spark, tables_dir).ranking
    return (r.paragraph_weights()
            .join(r.req_sets.select("request_id", "doc_set_id"), "doc_set_id")
            .join(r.filtered.select("request_id", "doc_id", "page_number", "paragraph_id"),
                  ["request_id", "doc_id", "page_number", "paragraph_id"], "left_semi")
            .select("request_id", "doc_id", "page_number", "paragraph_id", "term", "weight"))


def query_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).ranking.query_weights().select("request_id", "term", "weight")


def paragraph_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).ranking.scores()


def tfidf_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).top_k


def approx_vocab_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequencies to within 1 % of a request's paragraphs, without the rarest terms."""
    return _c(spark, tables_dir).ranking.document_frequencies()


def approx_similarity_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_c(spark, tables_dir).top_k
            .select("request_id", "rank", "doc_id", "page_number", "paragraph_id",
                    F.col("tfidf_score").alias("score")))


def doc_set_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).ranking.set_fits()


def extractive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _c(spark, tables_dir).summaries


def document_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten documents for each request that match it best among those it doesn't list."""
    c = _c(spark, tables_dir)
    return rv.suggested_documents(c.valid_requests, c.paragraphs)


def analysis_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one JSON answer per valid request."""
    return jobs.write_answers(_c(spark, tables_dir).analysis_output(), run_dir(spark, "analysis_output"))


# training rows -----------------------------------------------------------------------

def training_csv_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.validated_rows(_c(spark, tables_dir).feature_rows)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _c(spark, tables_dir).feature_rows
    return tr.class_balance(rows.select(*schemas.REQUIRED_FEATURE_COLUMNS))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.stratified_split(tr.validated_rows(_c(spark, tables_dir).feature_rows))


def shuffled_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded permutation written to a new location, then read back."""
    out = run_dir(spark, "shuffled_training_rows")
    rows = _c(spark, tables_dir).feature_rows.select(*schemas.REQUIRED_FEATURE_COLUMNS)
    tr.shuffled(rows).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def import_labelled_csv(spark: SparkSession, files: str) -> DataFrame:
    """Write one training table from all labelled CSV files under ``files``, and
    the rejected files with their required and found columns."""
    rows, rejected = tb.import_labelled_csv(spark, files)
    return _written(spark, "labelled_csv", rows=rows, rejected_files=rejected)


# model ------------------------------------------------------------------------------

_RUN_SCHEMA = T.StructType([
    T.StructField("train_rows", T.LongType()), T.StructField("validation_rows", T.LongType()),
    T.StructField("best_epoch", T.IntegerType()),
    T.StructField("validation_logloss", T.DoubleType()),
    T.StructField("validation_accuracy", T.DoubleType())])


def _run_row(spark, run: dict, extra: dict | None = None, schema=_RUN_SCHEMA) -> DataFrame:
    row = {**(extra or {}), **{f.name: run[f.name] for f in _RUN_SCHEMA.fields}}
    return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)


def heading_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _c(spark, tables_dir)
    run = jobs.train_from_rows(c.feature_rows, model_dir(spark, tables_dir))
    return _run_row(spark, run)


def heading_model_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _c(spark, tables_dir)
    run = jobs.train_from_rows(c.feature_rows, model_dir(spark, tables_dir), resume=True)
    schema = T.StructType([T.StructField("resumed", T.BooleanType()), *_RUN_SCHEMA.fields])
    return _run_row(spark, run, {"resumed": run["resumed"]}, schema)


def model_epoch_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _c(spark, tables_dir)
    run = jobs.train_from_rows(c.feature_rows, model_dir(spark, tables_dir))
    schema = T.StructType([T.StructField("epoch", T.IntegerType()),
                           T.StructField("train_logloss", T.DoubleType()),
                           T.StructField("validation_logloss", T.DoubleType()),
                           T.StructField("chosen", T.BooleanType())])
    return spark.createDataFrame(
        [(r["epoch"], r["train_logloss"], r["validation_logloss"], r["chosen"])
         for r in run["curve"]], schema)


def _model(c: Corpus) -> PipelineModel:
    return jobs.ensure_model(c, model_dir(c.spark, c.root))


def heading_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _c(spark, tables_dir)
    return (jobs.scored_headings(c, _model(c))
            .select("doc_id", "line_no", "page_number", "text", "distance_from_top",
                    "probability"))


def validation_logloss(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _c(spark, tables_dir)
    scored = tr.heading_probability(_model(c), c.labelled)
    return tr.log_loss(scored.join(c.pdf_files.select("doc_id", "collection"), "doc_id"),
                       ["collection"])


def heading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _c(spark, tables_dir)
    return tr.quality_report(c.labelled, jobs.scored_headings(c, _model(c)), c.pdf_files)


# end-to-end jobs -----------------------------------------------------------------------

def document_outline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "document_outline_job")
    jobs.ensure_model(_c(spark, tables_dir), model_dir(spark, tables_dir))
    return jobs.document_outline_job(spark, tables_dir, model_dir(spark, tables_dir), out)


def corpus_headings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "corpus_headings_job")
    jobs.ensure_model(_c(spark, tables_dir), model_dir(spark, tables_dir))
    return jobs.corpus_headings_job(spark, tables_dir, model_dir(spark, tables_dir), out)


def pdf_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.pdf_ingest_job(spark, tables_dir, run_dir(spark, "pdf_ingest_job"))


def paragraph_extraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.paragraph_extraction_job(spark, tables_dir, run_dir(spark, "paragraphs"))


def persona_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "persona_analysis_job")
    jobs.ensure_model(_c(spark, tables_dir), model_dir(spark, tables_dir))
    return jobs.persona_analysis_job(spark, tables_dir, model_dir(spark, tables_dir), out)


def answer_request_files(spark: SparkSession, tables_dir: str, files: str) -> DataFrame:
    """Status and answer of each request file under ``files``."""
    return (jobs.request_files_job(spark, tables_dir, files, run_dir(spark, "request_files_job"))
            .select("request_id", "status", "reason", "n_sections", "json"))


def answer_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer requests again whose ranked sections changed after their submission."""
    return jobs.answer_refresh_job(spark, tables_dir, run_dir(spark, "answer_refresh_job"))


def annotation_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "annotation_training_job")
    run = jobs.annotation_training_job(spark, tables_dir, model_dir(spark, tables_dir) + "_annot",
                                       out)
    schema = T.StructType([T.StructField("positives", T.LongType()),
                           T.StructField("negatives", T.LongType()),
                           T.StructField("best_epoch", T.IntegerType()),
                           T.StructField("validation_logloss", T.DoubleType()),
                           T.StructField("validation_accuracy", T.DoubleType())])
    return spark.createDataFrame([(run["positives"], run["negatives"], run["best_epoch"],
                                   run["validation_logloss"], run["validation_accuracy"])], schema)
