"""The derived tables of one corpus, built lazily from a folder of inputs.

``Corpus`` wires the operators together the way the jobs use them: current
pages -> lines -> features -> labels -> heading groups -> levels -> outline
and headings; current pages -> para-lines -> paragraph groups -> paragraphs
-> section titles; requests -> document sets -> ranking -> answers.  Every
attribute is a lazy DataFrame; nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import features as ft
from pagewise.operators import headings as hd
from pagewise.operators import labels as lb
from pagewise.operators import pages as pg
from pagewise.operators import paragraphs as pa
from pagewise.operators import relevance as rv
from pagewise.operators import report as rp
from pagewise.operators import requests as rq
from pagewise.operators import sections as sc
from pagewise.operators import stats as st
from pagewise.operators import summaries as sm
from pagewise.session import materialize
from pagewise.sources import read_table
from pagewise.sources.tables import read_labelled_table


class Corpus:
    """Lazy derived tables over the input tables found under ``root``."""

    def __init__(self, spark: SparkSession, root: str, max_pages: int = ft.MAX_PAGES,
                 y_threshold: float = hd.Y_THRESHOLD, min_length: int = pa.MIN_LENGTH,
                 k: int = rv.TOP_K, documents: DataFrame | None = None):
        self.spark, self.root = spark, root
        self.max_pages, self.y_threshold = max_pages, y_threshold
        self.min_length, self.k = min_length, k
        self.documents = documents

    def restricted_to(self, documents: DataFrame) -> "Corpus":
        """The same corpus over the documents (doc_id rows) given only.

        Page trees and labels of other documents are dropped before the page
        shuffle.  Every per-document result (lines, features, headings,
        paragraphs) depends only on that document's own pages, so it is
        unchanged; only the work shrinks to the documents asked about.
        """
        return Corpus(self.spark, self.root, self.max_pages, self.y_threshold,
                      self.min_length, self.k, documents=documents.select("doc_id").distinct())

    def _restrict(self, df: DataFrame) -> DataFrame:
        if self.documents is None:
            return df
        return df.join(self.documents, "doc_id", "left_semi")

    # inputs ---------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def page_layouts(self) -> DataFrame:
        pages = self.table("page_layouts")
        if self.documents is None:
            return pages
        return pg.of_documents(pages, self.documents)

    @cached_property
    def pdf_files(self) -> DataFrame:
        return self.table("pdf_files")

    @cached_property
    def line_labels(self) -> DataFrame:
        return self._restrict(self.table("line_labels"))

    @cached_property
    def feature_rows(self) -> DataFrame:
        return read_labelled_table(self.spark, self.root)

    @cached_property
    def analysis_requests(self) -> DataFrame:
        return self.table("analysis_requests")

    # pages and lines --------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        """Current pages of every document (latest extraction per page)."""
        return pg.current_pages(self.page_layouts)

    @cached_property
    def current_catalogued(self) -> DataFrame:
        """Current pages of catalogued documents without a parse error."""
        return pg.current_pages(self.page_layouts, self.pdf_files)

    @cached_property
    def listing(self) -> DataFrame:
        return st.document_listing(self.pdf_files)

    @cached_property
    def listed_pages(self) -> DataFrame:
        """Pages of listed documents, with the document's name."""
        return pg.pages_of(self.page_layouts, self.listing.select("doc_id", "document"))

    @cached_property
    def listed_layouts(self) -> DataFrame:
        """All extractions of pages of listed documents."""
        return pg.of_documents(self.page_layouts, self.listing)

    @cached_property
    def listed_current(self) -> DataFrame:
        """Current pages of listed documents."""
        return pg.current_pages(self.listed_layouts)

    @cached_property
    def listed_para_lines(self) -> DataFrame:
        """Lines of the current pages of listed documents, for paragraphs."""
        return pg.para_lines(pg.current_arrays(self.listed_layouts, para_lines=pg.para_line_array()))

    @cached_property
    def current_layout_lines(self) -> DataFrame:
        """Current pages with their heading-path lines in place of trees."""
        return pg.current_arrays(self.page_layouts, layout_lines=pg.layout_line_array())

    @cached_property
    def spans(self) -> DataFrame:
        return pg.layout_spans(self.current)

    @cached_property
    def lines(self) -> DataFrame:
        return pg.layout_lines(self.current_layout_lines)

    @cached_property
    def para_lines(self) -> DataFrame:
        return pg.para_lines(pg.current_arrays(self.page_layouts, para_lines=pg.para_line_array()))

    # features and labels ----------------------------------------------------
    @cached_property
    def raw_features(self) -> DataFrame:
        """Raw line features of the first ``max_pages`` pages."""
        return ft.line_features(pg.layout_lines(self.current_layout_lines, max_pages=self.max_pages))

    @cached_property
    def features(self) -> DataFrame:
        """Standardised features with raw x0 / font_size kept as *_raw."""
        return ft.standardise(self.raw_features, keep_raw=True)

    @cached_property
    def current_labels(self) -> DataFrame:
        return lb.label_upsert(self.line_labels, pg.current_arrays(self.page_layouts, lines=pg.line_array("blocks")))

    @cached_property
    def labelled(self) -> DataFrame:
        """Standardised features of labelled lines with their current label.

        Only documents with labels can have labelled rows, and a document's
        features depend on its own lines only, so features are built for
        those documents alone.
        """
        sub = self.restricted_to(self.line_labels)
        return lb.labelled_features(sub.features, sub.current_labels)

    # headings -----------------------------------------------------------------
    def heading_groups_from(self, heading_rows: DataFrame) -> DataFrame:
        return hd.heading_groups(hd.heading_lines(heading_rows), self.y_threshold)

    @cached_property
    def heading_lines(self) -> DataFrame:
        """Labelled heading lines, computed once: groups, levels, outlines and
        titles all branch from this small table."""
        return materialize(hd.heading_lines(self.labelled.where(F.col("label") == 1)))

    @cached_property
    def groups(self) -> DataFrame:
        return hd.heading_groups(self.heading_lines, self.y_threshold)

    def levels(self, geometry: str = "normalized") -> DataFrame:
        return hd.heading_levels(self.groups, geometry)

    def outline(self, geometry: str = "normalized") -> DataFrame:
        return hd.outline(self.levels(geometry))

    @cached_property
    def headings(self) -> DataFrame:
        return hd.corpus_headings(self.levels("normalized"), self.listing)

    # paragraphs ---------------------------------------------------------------
    @cached_property
    def breaks(self) -> DataFrame:
        return pa.paragraph_breaks(self.para_lines)

    @cached_property
    def para_groups(self) -> DataFrame:
        return pa.paragraph_groups(self.breaks)

    @cached_property
    def listed_para_groups(self) -> DataFrame:
        return pa.paragraph_groups(pa.paragraph_breaks(self.listed_para_lines))

    @cached_property
    def paragraphs(self) -> DataFrame:
        return pa.paragraphs(self.listed_para_groups, self.listed_pages, self.min_length)

    def section_titles(self, headings: DataFrame | None = None) -> DataFrame:
        # Titling reads the paragraphs in two branches; compute them once.
        paras = materialize(self.paragraphs.select(*sc.PARAGRAPH_INPUT))
        return sc.section_titles(paras, self.headings if headings is None else headings)

    @cached_property
    def sections(self) -> DataFrame:
        """Every heading of every listed document with the text below it."""
        entries = materialize(hd.outline_entries(self.levels("normalized")))
        return sc.document_sections(entries, self.paragraphs, self.listing)

    # statistics ---------------------------------------------------------------
    def doc_stats(self, headings: DataFrame | None = None, model_missing: bool = False) -> DataFrame:
        heads = None if model_missing else (self.headings if headings is None else headings)
        return st.doc_stats(self.listing, self.pdf_files, self.current_layout_lines,
                            pg.kept_layout_lines(self.current_layout_lines).select("doc_id"),
                            self.paragraphs, heads)

    # requests and ranking -----------------------------------------------------
    @cached_property
    def validation(self) -> DataFrame:
        return rq.validate_requests(self.analysis_requests, self.pdf_files)

    @cached_property
    def valid_requests(self) -> DataFrame:
        return rq.valid_requests(self.analysis_requests, self.pdf_files)

    @cached_property
    def request_documents(self) -> DataFrame:
        return rq.request_documents(self.valid_requests, self.pdf_files)

    @cached_property
    def ranking(self) -> rv.Ranking:
        requested = self.request_documents.where(F.col("doc_id").isNotNull())
        paragraphs = self.restricted_to(requested).paragraphs
        return rv.Ranking(self.valid_requests, self.request_documents, paragraphs, self.k)

    @cached_property
    def top_k(self) -> DataFrame:
        """Ranked rows (at most k per request), computed once."""
        return materialize(self.ranking.top_k())

    @cached_property
    def summaries(self) -> DataFrame:
        return sm.extractive_summaries(self.top_k, self.ranking.paragraphs)

    def ranked_titles(self, headings: DataFrame | None = None) -> DataFrame:
        """Section titles of the ranked paragraphs only.

        A title depends only on the paragraph's own position and the headings
        of its document, so titling the ranked rows alone gives the same
        titles as titling the whole corpus, over far fewer rows.
        """
        keys = ["doc_id", "page_number", "paragraph_id"]
        ranked = self.top_k.select(*keys).distinct()
        paras = self.ranking.paragraphs.join(ranked, keys, "left_semi")
        ranked_docs = ranked.select("doc_id").distinct()
        if headings is None:
            heads = self.restricted_to(ranked_docs).headings
        else:
            heads = headings.join(ranked_docs, "doc_id", "left_semi")
        return sc.section_titles(paras, heads)

    def analysis_output(self, headings: DataFrame | None = None,
                        requests: DataFrame | None = None) -> DataFrame:
        """One answer per valid request, or per request_id of ``requests``."""
        valid, ranked = self.valid_requests, self.top_k
        if requests is not None:
            valid, ranked = (rows.join(requests, "request_id", "left_semi") for rows in (valid, ranked))
        return rp.analysis_output(valid, ranked, self.ranked_titles(headings), self.summaries)
